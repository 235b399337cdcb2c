"""Looking up phone numbers that arrive as a stream of files against a fixed snapshot day.

Valid numbers are deduplicated across the whole stream with Spark's
streaming deduplication, whose state is checkpointed, so each new number is
looked up once. The snapshot is a static table joined to the stream; its records
are stored first, so that they are unpacked once and not for every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import number_candidates, tag_numbers
from ..session import stored_table
from .inbox import read_inbox


def lookup_stream(stream: DataFrame, records: DataFrame, area_codes: DataFrame, salt: str) -> DataFrame:
    numbers = number_candidates(stream).where(F.col("number").isNotNull()).select("number")
    return tag_numbers(numbers.dropDuplicates(["number"]), records, area_codes, salt)


def run_stream_number_lookup(spark: SparkSession, inbox: str, records: DataFrame, area_codes: DataFrame,
                             salt: str, out_dir: str, checkpoint: str, files_per_batch: int | None = None,
                             until_done: bool = True):
    """Start (and with ``until_done`` finish) the lookup stream from ``inbox`` into ``out_dir``."""
    records = stored_table(records, "snapshot-records")
    writer = (lookup_stream(read_inbox(spark, inbox, files_per_batch), records, area_codes, salt).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()

"""Keeping every version of a list's records while new exports of it arrive as a stream of files.

The history is a stored table. Each batch of files adds the versions that it
starts, under an attempt number of its own, and is then noted as done. Readers
see noted attempts only, and a batch that runs again after a stop is skipped if
it was noted, so no version is lost or repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import new_versions
from ..sources.lines import DEFAULT_SEP, ORDER, field_names, trimmed_fields
from .inbox import read_inbox

PAST = -1


def _stored_versions(spark: SparkSession, history: str) -> DataFrame:
    done = spark.read.parquet(f"{history}/batches")
    return spark.read.parquet(f"{history}/versions").join(done, ["batch", "attempt"], "left_semi").drop("batch", "attempt")


def _latest(versions: DataFrame, values: list[str]) -> DataFrame:
    last = versions.groupBy("c0").agg(F.max(F.struct("version", *values)).alias("_last"))
    return last.select("c0", "_last.*")


def _add(lines: DataFrame, history: str, batch: int, width: int, sep: str) -> None:
    spark = lines.sparkSession
    values = field_names(width)[1:]
    if batch == PAST:
        latest = spark.createDataFrame([], ", ".join(["c0 string", "version bigint", *[f"{c} string" for c in values]]))
    else:
        if not spark.read.parquet(f"{history}/batches").where(F.col("batch") == batch).isEmpty():
            return
        latest = _latest(_stored_versions(spark, history), values)
    rows = trimmed_fields(lines, width, sep).where("c0 <> ''")
    attempt = uuid.uuid4().hex
    found = new_versions(rows, latest, "c0", values, ORDER)
    found.select("*", F.lit(batch).cast("bigint").alias("batch"), F.lit(attempt).alias("attempt")).write.mode("append").parquet(f"{history}/versions")
    spark.createDataFrame([(batch, attempt)], "batch bigint, attempt string").write.mode("append").parquet(f"{history}/batches")


def start_history(past: DataFrame, history: str, width: int = 5, sep: str = DEFAULT_SEP) -> None:
    """Begin the stored table ``history`` with the versions in past lines, which may be none."""
    _add(past, history, PAST, width, sep)


def run_record_history(spark: SparkSession, inbox: str, history: str, checkpoint: str, width: int = 5, sep: str = DEFAULT_SEP,
                       files_per_batch: int | None = None, until_done: bool = True):
    """Start (and with ``until_done`` finish) adding the files of ``inbox`` to a started history, in order of arrival."""
    writer = (read_inbox(spark, inbox, files_per_batch).writeStream.foreachBatch(lambda lines, batch: _add(lines, history, batch, width, sep))
              .option("checkpointLocation", checkpoint))
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """``(c0, version, c1, ..., current)``: every stored version; ``current`` marks the last one of its key."""
    versions = _stored_versions(spark, history)
    last = versions.groupBy("c0").agg(F.max("version").alias("_last"))
    return versions.join(last, "c0").withColumn("current", F.col("version") == F.col("_last")).drop("_last")

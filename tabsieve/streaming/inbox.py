"""Reading an inbox folder, where the files of a list arrive in list order, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "file_path string, line_no bigint, line string"

# Every batch has fixed costs, whatever it holds: it commits its state and may read stored
# tables. A backlog of many small files is therefore taken by size and not file by file.
BATCH_BYTES = 256 << 20


def read_inbox(spark: SparkSession, inbox: str, files_per_batch: int | None = None) -> DataFrame:
    """The arriving ``(file_path, line_no, line)`` rows, in batches of ``BATCH_BYTES`` or of a number of files."""
    size = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(LINE_SCHEMA).option(*size).parquet(inbox)

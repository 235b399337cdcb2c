"""Matching a list that arrives as a stream of files against a fixed watch list.

Files land in an inbox folder in list order; each holds ``(file_path,
line_no, line)`` rows. Rows are split and trimmed as they arrive, semi-joined
to the watch keys, and a row identical to one seen in an earlier line is
dropped however many files later it comes. Identical rows share their key, so
filtering by key first leaves the same first occurrences and keeps the state
to matching rows only. Results append to a Parquet table; the checkpoint lets
a stopped run resume without losing or repeating rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import stored_table
from ..sources.lines import DEFAULT_SEP, field_names, trimmed_fields
from .inbox import read_inbox


def _first_seen(width: int):
    cols = ["file_path", "line_no", *field_names(width)]

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches), ignore_index=True)
        if state.exists or rows.empty:
            return
        first = rows.sort_values(["file_path", "line_no"]).head(1)
        state.update((True,))
        yield first[cols]

    return run


def matching_stream(stream: DataFrame, watch: DataFrame, width: int, sep: str = DEFAULT_SEP) -> DataFrame:
    """First occurrences of arriving rows whose ``c0`` is a non-blank watch key."""
    rows = trimmed_fields(stream, width, sep)
    # Stored, so that the watch list is cleaned once and not for every batch.
    keys = stored_table(watch.where(F.col("c0") != "").select(F.col("c0").alias("_bk")).distinct(), "watch-keys")
    matched = rows.join(keys, F.col("c0") == F.col("_bk"), "left_semi")
    out_schema = ", ".join(["file_path string", "line_no bigint", *[f"{c} string" for c in field_names(width)]])
    return matched.groupBy(*field_names(width)).applyInPandasWithState(
        _first_seen(width), out_schema, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )


def run_stream_list_find(spark: SparkSession, inbox: str, watch: DataFrame, out_dir: str, checkpoint: str,
                         width: int = 5, sep: str = DEFAULT_SEP, files_per_batch: int | None = None,
                         until_done: bool = True):
    """Start (and with ``until_done`` finish) the stream from ``inbox`` into ``out_dir``."""
    stream = read_inbox(spark, inbox, files_per_batch)
    writer = (matching_stream(stream, watch, width, sep).writeStream.format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint).outputMode("append"))
    if until_done:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()

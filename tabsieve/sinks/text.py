"""Ordered, unquoted text output: one line per row, in an explicit order.

Rows are range-partitioned on the order columns and sorted within each
partition, so the part files' names sort in line order and no single task
holds the whole output. A header line and a UTF-8 byte-order mark can lead the
first part. A single file, when asked for, is the parts concatenated by the
file system, byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_lines(
    df: DataFrame,
    out_dir: str,
    order: Sequence[str],
    text: str = "text",
    header: str | None = None,
    bom: bool = True,
    parts: int | None = None,
    partition_by: str | None = None,
) -> int:
    """Write ``df[text]`` as lines in ``order`` to a folder of ordered part files.

    With ``partition_by`` each value gets its own sub-folder (``col=value``),
    still in order. Returns the number of data lines written, counted as they
    are written.
    """
    from pyspark.sql import Observation

    order = list(order)
    extra = [F.col(partition_by)] if partition_by else []
    rows = df.select(*[F.struct(F.lit(1).alias("_s"), F.col(c).alias("v")).alias(f"_o{i}")
                       for i, c in enumerate(order)], F.col(text).alias("value"), *extra)
    first_text = None
    if header is not None:
        if partition_by:
            raise ValueError("a header line goes with a single output, not per partition")
        first = df.sparkSession.createDataFrame([(header,)], "value string")
        lead = first.select(*[F.struct(F.lit(0).alias("_s"), F.lit(None).cast(df.schema[c].dataType).alias("v"))
                              .alias(f"_o{i}") for i, c in enumerate(order)], "value")
        rows = lead.unionByName(rows)
        first_text = header
    keys = [f"_o{i}" for i in range(len(order))]
    if bom:
        if first_text is not None:
            rows = rows.withColumn("value", F.when(F.col("_o0._s") == 0, F.concat(F.lit(BOM), "value"))
                                   .otherwise(F.col("value")))
        else:
            lowest = rows.agg(F.min(F.struct(*keys)).alias("m")).first()["m"]
            if lowest is not None:
                rows = rows.withColumn("value", F.when(_equals_lowest(keys, lowest), F.concat(F.lit(BOM), "value"))
                                       .otherwise(F.col("value")))
    n = parts or max(1, df.sparkSession.sparkContext.defaultParallelism)
    seen = Observation()
    sorted_rows = rows.repartitionByRange(n, *keys).sortWithinPartitions(*([partition_by] if partition_by else []), *keys)
    counted = sorted_rows.observe(seen, F.count(F.when(F.col("_o0._s") == 1, 1)).alias("lines"))
    writer = counted.select("value", *extra).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(out_dir)
    return int(seen.get["lines"])


def _equals_lowest(keys: list[str], lowest) -> F.Column:
    cond = F.lit(True)
    for i, k in enumerate(keys):
        v = lowest[i]["v"]
        cond = cond & (F.col(f"{k}.v").isNull() if v is None else (F.col(f"{k}.v") == F.lit(v)))
    return cond


def delimited_text(fields: Sequence[str], sep: str) -> F.Column:
    """Fields joined by ``sep`` with NULL as '', unquoted."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])


def write_line_files(lines: DataFrame, out_dir: str) -> None:
    """Write a line list ``(file_path, line_no, line)`` as UTF-8 text, one file for each source file.

    Each file lies in a folder named after its source path. Characters that a folder name
    can't hold are escaped, so no two sources share a file, and reading the folder as
    partitioned text gives the paths back. Lines end with LF, and null lines are empty.
    """
    (lines.select("file_path", "line_no", F.coalesce("line", F.lit("")).alias("value"))
     .repartition("file_path").sortWithinPartitions("file_path", "line_no")
     .select("file_path", "value").write.mode("overwrite").partitionBy("file_path").text(out_dir))


def concat_parts(spark: SparkSession, parts_dir: str, target: str) -> None:
    """Concatenate a folder's part files, in name order, into one file (JVM side)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src = jvm.org.apache.hadoop.fs.Path(parts_dir)
    fs = src.getFileSystem(conf)
    statuses = [s for s in fs.listStatus(src) if s.getPath().getName().startswith("part-")]
    statuses.sort(key=lambda s: s.getPath().getName())
    out = fs.create(jvm.org.apache.hadoop.fs.Path(target), True)
    try:
        for status in statuses:
            stream = fs.open(status.getPath())
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()

"""A path of its own for every written file, whatever its source is called."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import col_of
from ..session import stored_table

# Characters that some file system doesn't take in a name, the escape character first.
UNSAFE = '%:*?"<>|\\\t\r\n'


def safe_path(path: str | Column) -> Column:
    """A relative path that is unique to a source path: equal only for equal sources.

    Unsafe characters are escaped as ``%XX``. A plain ``%`` marks what a path can't keep:
    empty and dot segments, and ``%%`` sources without a leading slash.
    """
    escaped = col_of(path)
    for character in UNSAFE:
        escaped = F.replace(escaped, F.lit(character), F.lit(f"%{ord(character):02X}"))
    escaped = F.when(escaped.startswith("/"), F.substr(escaped, F.lit(2))).otherwise(F.concat(F.lit("%%/"), escaped))
    return F.regexp_replace(F.regexp_replace(escaped, r"(^|/)(?=/|$)", "$1%"), r"(^|/)(\.\.?)(?=/|$)", "$1%$2")


def safe_name(name: str | Column) -> Column:
    """A file name for any text; different texts can share one."""
    return F.translate(col_of(name), UNSAFE + "/", "_" * (len(UNSAFE) + 1))


def own_targets(sources: DataFrame, keys: Sequence[str], wanted: Column, own: Column) -> DataFrame:
    """``(keys, target)``: the ``wanted`` path where no other source wants it, else the ``own`` one.

    Wanted paths that differ only in case count as equal, as some file systems take them.
    Fails if two sources would still share a file.
    """
    named = stored_table(sources.select(*keys, wanted.alias("_wanted"), own.alias("_own")), "targets")
    shared = named.groupBy(F.lower("_wanted").alias("_alike")).agg(F.count("*").alias("_n")).where("_n > 1")
    targets = named.join(shared, F.lower("_wanted") == F.col("_alike"), "left").select(
        *keys, F.when(F.col("_n").isNull(), F.col("_wanted")).otherwise(F.col("_own")).alias("target"))
    targets = stored_table(targets, "targets")
    if clash := targets.groupBy("target").count().where("count > 1").first():
        raise ValueError(f"{clash['count']} sources would be written to {clash['target']}")
    return targets


def file_system(spark: SparkSession, folder: str) -> tuple[str, Callable[[], tuple[pafs.FileSystem, str]]]:
    """The folder with its scheme, and a function that opens it in a task.

    A path without a scheme belongs to the file system that Spark writes to by default.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    uri = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    uri = uri.replace("file:/", "file:///", 1) if uri.startswith("file:/") and not uri.startswith("file:///") else uri
    return uri, lambda: pafs.FileSystem.from_uri(uri)


def write_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Write each row ``(target, content)`` as a file under ``out_dir``; returns ``(target, size)``.

    A file appears under its name only once it is complete, so a repeated task leaves no damaged one.
    """
    _, opened = file_system(files.sparkSession, out_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = opened()
        for batch in batches:
            sizes = []
            for target, content in zip(batch.column("target").to_pylist(), batch.column("content")):
                with complete_file(fs, f"{root}/{target}") as out:
                    out.write(content.as_buffer())
                sizes.append(len(content.as_buffer()))
            yield pa.RecordBatch.from_arrays([batch.column("target"), pa.array(sizes, pa.int64())], ["target", "size"])

    return stored_table(files.select("target", "content").mapInArrow(run, "target string, size long"), "written-files")


class complete_file:
    """A file that is written under a name of its own and renamed at the end."""

    def __init__(self, fs: pafs.FileSystem, path: str):
        self.fs, self.path = fs, path

    def __enter__(self) -> pa.NativeFile:
        folder, name = self.path.rsplit("/", 1)
        self.fs.create_dir(folder, recursive=True)
        self.made = f"{folder}/.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.made)
        return self.out

    def __exit__(self, kind, error, trace) -> None:
        self.out.close()
        if kind is None:
            self.fs.move(self.made, self.path)
        else:
            self.fs.delete_file(self.made)

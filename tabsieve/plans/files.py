"""Jobs on an inbox of raw text files: which are readable, in which charset, and their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources import raw_files as rf
from ..sources.tables import read_table


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_files").select("file_path", "content")


def detect_encoding(spark: SparkSession, folder: str) -> DataFrame:
    return rf.detect_encoding(_files(spark, folder))


def transcode_files(spark: SparkSession, folder: str) -> DataFrame:
    return rf.transcode_lines(_files(spark, folder))


def validate_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return rf.validate_files(_files(spark, folder))


def clean_inbox_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every inbox file cleaned in its own charset, unusable ones with their status."""
    return rf.clean_files(_files(spark, folder))

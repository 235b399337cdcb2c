"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that it
keeps, with the same columns; the last returns the packed pieces. Results are written as
Parquet between stages, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsieve.llm import language, minhash, quality, queries
from tabsieve.session import stored_table
from tabsieve.sources.tables import read_table

LEAST_QUALITY = 0.3
LEAST_LANGUAGE_SCORE = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that compress like the ones labelled good.

    Null and empty texts are rated like others. Repeated rows share their fate.
    """
    model = queries.fitted_quality_model(spark, sf_dir, docs)
    return docs.filter(quality.quality_score(F.col("text"), model) >= LEAST_QUALITY)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; null texts and those without letters go."""
    found = language.language_of(F.col("text"), queries.fitted_language_model(docs))
    return docs.filter((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Rows are told apart by a number of their own, so repeated, equal and missing ids don't
    matter. Null texts and those without words have no copies, and all stay.
    """
    number = "row"
    while number in docs.columns:
        number += "_"
    numbered = stored_table(docs.withColumn(number, F.monotonically_increasing_id()), "numbered")
    copies = minhash.near_duplicates(numbered, number).filter("NOT kept").select(number)
    return numbered.join(copies, number, "left_anti").drop(number)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored_table(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)

"""Language and quality classifiers on small made-up texts."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tabsieve.llm import language, quality, queries
from tabsieve.llm.sample import bounded_sample


def test_language_of_odd_texts(spark):
    rows = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None)], "text string, lang string")
    model = language.fit_languages(rows)
    assert model.languages == ["de", "en"]
    texts = ["and the dog", "und der hund", None, "", "12 !!", "the cat " * 200_000]
    found = (spark.createDataFrame(list(enumerate(texts)), "n int, t string")
             .select("n", language.language_of(F.col("t"), model).alias("p")).orderBy("n").collect())
    assert [r["p"]["lang_pred"] for r in found] == ["en", "de", "und", "und", "und", "en"]
    assert all(0 <= r["p"]["score"] <= 1 for r in found)


def test_no_labels_know_no_language_and_no_quality(spark):
    none = spark.createDataFrame([], "text string, lang string, quality int")
    text = spark.createDataFrame([("some text",), (None,)], "t string")
    found = text.select(language.language_of(F.col("t"), language.fit_languages(none)).alias("p")).collect()
    assert {r["p"]["lang_pred"] for r in found} == {"und"}
    assert {r[0] for r in text.select(quality.quality_score(F.col("t"), quality.fit_quality(none))).collect()} == {0.5}


def test_all_of_a_long_text_is_rated():
    """Made-up words of two kinds: length does not wear the difference off, and the start alone does not decide."""
    pick = random.Random(5)
    good, bad = (["".join(pick.choices("abcdefghij", k=8)) for _ in range(2000)] for _ in range(2))
    text = lambda words, count: " ".join(pick.choices(words, k=count))
    difference = quality.SizeDifference(quality.QualityModel(" ".join(good).encode(), " ".join(bad).encode()))
    assert difference(text(good, 50_000)) > 0.8 * difference(text(good, 200)) > 0
    assert difference(text(bad, 50_000)) < 0.8 * difference(text(bad, 200)) < 0
    assert difference(text(bad, 5_000) + text(good, 50_000)) > 0.5 * difference(text(good, 200))


def test_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(20_000).withColumn("label", (F.col("id") % 4 == 0).cast("int"))
    sample = bounded_sample(rows, "label", "id", 1000)
    counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    assert all(850 < n < 1150 for n in counts.values())
    assert sample.exceptAll(bounded_sample(rows.repartition(3), "label", "id", 1000)).isEmpty()


@pytest.fixture(scope="module")
def folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_accuracy(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_language(spark, folder).filter("held_out").join(documents, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.99
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rated = queries.document_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    right = {r["quality"]: r["right"] for r in rated.groupBy("quality").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98 and right[0] > 0.7

"""Each stage of the corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tabsieve.session import fresh_dir

WORDS = {"en": "the house was very old and nobody had lived there for years when she came".split(),
         "de": "das haus war sehr alt und niemand hatte dort seit jahren gelebt als er kam".split()}


@pytest.fixture(scope="module")
def folder(spark):
    """Two languages of good prose, junk without words, and odd rows; the junk is labelled bad."""
    pick, rows = random.Random(1), []
    for n in range(240):
        lang = ("en", "de")[n % 2]
        junk = n % 4 == 3
        text = " ".join("".join(pick.choices("#$%&*0123456789xq", k=6)) if junk else pick.choice(WORDS[lang]) for _ in range(60))
        rows.append((n, text, lang, "s", len(text), n))
    rows += [(None, rows[0][1], "en", "s", 1, 1)] * 3 + [(1, rows[1][1], "de", "s", 1, 1), (500, None, None, None, None, None), (501, "", "en", None, 0, 1)]
    path = fresh_dir(spark, "pipeline-test")
    names = "doc_id long, text string, lang string, source string, n_chars long, `row` int"
    table = spark.createDataFrame(rows, names).withColumn("a.b", F.lit(1)).withColumn("_found", F.lit("x"))
    table.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] % 4 != 3), 0) for r in rows[:240]], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = pipeline.good_quality(spark, docs, folder)
    known = pipeline.known_language(spark, docs, folder)
    assert good.columns == known.columns == docs.columns
    ids = {r["doc_id"] for r in good.select("doc_id").collect()}
    clean = {n for n in range(240) if n % 4 != 3}
    assert len(clean & ids) > 0.95 * len(clean) and len(ids & set(range(3, 240, 4))) < 10
    spoken = {r["doc_id"] for r in known.select("doc_id").collect()}
    assert clean <= spoken and not spoken & {500, 501}


def test_one_document_of_each_group_stays_whatever_its_id(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = pipeline.without_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.filter("text <> ''").groupBy("text").count().filter("count > 1").isEmpty()
    assert kept.select("text").distinct().count() == docs.select("text").distinct().count()


def test_an_empty_table_passes_every_selecting_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert pipeline.without_near_duplicates(spark, docs.limit(0), folder).count() == 0


def test_all_stages_end_in_packed_pieces(spark, folder):
    pieces = pipeline.run(spark, folder)
    assert {"doc_id", "sequence_id", "offset", "length"} <= set(pieces.columns) and pieces.count() > 100

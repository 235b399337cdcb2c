"""Near-duplicates of texts and vectors against comparing all pairs, and fingerprints against plain winnowing."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tabsieve.llm import buckets, fingerprints, minhash, vectors
from tabsieve.operators.components import connected_components


def reachable(keys: list, links: list[tuple]) -> dict:
    """Smallest key reachable from each key."""
    least = {k: k for k in keys}
    for _ in keys:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def shingle_set(text: str | None) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def edited_copies() -> list[str | None]:
    """Made up for the test: texts with copies that differ in a few words, and odd ones."""
    pick = random.Random(4)
    texts: list[str | None] = [None, "", " \n", "one two", "ONE  two", "one two three four"]
    for group in range(12):
        words = [f"w{group}x{pick.randint(0, 99)}" for _ in range(80)]
        for _ in range(12):
            copy = list(words)
            for _ in range(pick.randint(0, 5)):
                copy[pick.randrange(80)] = f"e{pick.randint(0, 999)}"
            texts.append(" ".join(copy))
    return texts + texts[:30]


@pytest.mark.parametrize("block", [2048, 7])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_ROWS", block)
    texts = edited_copies()
    sets = [shingle_set(t) for t in texts]
    links = [(a, b) for b in range(len(texts)) for a in range(b) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least = reachable(list(range(len(texts))), links)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    found = {r["doc_id"]: r for r in minhash.near_duplicates(rows).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} == {
        i: (len(sets[i]), least[i], least[i] == i) for i in range(len(texts))}


def test_documents_without_keys_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (3, "a b c")], "doc_id long, text string")
    assert all(r["kept"] for r in minhash.near_duplicates(rows).collect())
    assert minhash.near_duplicates(rows.limit(0)).count() == 0


def test_near_vectors_equal_all_pairs(spark):
    pick, rows = random.Random(3), [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [1.0] * 7]
    for _ in range(30):
        base = [pick.gauss(0, 1) for _ in range(8)]
        rows += [[x + pick.gauss(0, 0.15) for x in base] for _ in range(6)] + [base] * 3
    usable = {i: v for i, v in enumerate(rows) if v and None not in v and all(map(math.isfinite, v)) and any(v)}
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    links = [(a, b) for b in usable for a in usable if a < b
             and dot(usable[a], usable[b]) / math.sqrt(dot(usable[a], usable[a]) * dot(usable[b], usable[b])) >= vectors.COSINE]
    least = reachable(list(range(len(rows))), links)
    found = vectors.near_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in found} == {
        i: (sum(i in link for link in links), least[i], least[i] == i) for i in range(len(rows))}


def test_vectors_of_different_length_never_meet(spark):
    rows = [(n, [1.0] * length) for n, length in enumerate([60, 64, 64, 1, 63, 33])] + [(9, [1.0] * 63 + [1.1])]
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: r["n_links"] for r in found.collect()} == {0: 0, 1: 2, 2: 2, 3: 0, 4: 0, 5: 0, 9: 2}
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == 101 and {r["component"] for r in found if r["node"] < 100} == {0}
    assert {r["component"] for r in found if r["node"] >= 100} == {100}


def test_every_pair_of_a_large_bucket_meets_once(spark):
    rows = spark.range(50).withColumn("bucket", F.lit(1))
    dealt = buckets.block_pairs(rows, "bucket", "id", 8).select("id", "group", "side")
    other = dealt.toDF("id2", "group", "side2")
    met = dealt.join(other, "group").filter("id < id2 AND (side IS NULL OR side <> side2)").groupBy("id", "id2").count()
    assert met.count() == 50 * 49 // 2 and met.filter("count > 1").isEmpty()


def test_fingerprint_selects_rightmost_minima(spark):
    pick = random.Random(2)
    text = " ".join(pick.choice("ab") for _ in range(300))  # few different runs, so many ties
    row = spark.createDataFrame([(text,)], "t string").select(fingerprints.fingerprint(F.col("t")).alias("f")).first()
    runs = [text[2 * i:2 * i + 7] for i in range(297)]
    hashed = {}
    for entry in row["f"]:
        hashed.setdefault(runs[entry["position"]], set()).add(entry["hash"])
    assert all(len(h) == 1 for h in hashed.values())
    picked = {e["position"] for e in row["f"]}
    for start in range(294):
        window = [p for p in range(start, start + 4) if p in picked]
        assert window
        least = min(next(iter(hashed[runs[p]])) for p in window)
        known = [p for p in range(start, start + 4) if runs[p] in hashed and next(iter(hashed[runs[p]])) == least]
        assert known[-1] in picked


def test_edited_texts_without_spaces_and_short_ones_stay_alike(spark):
    """Made-up texts whose end is replaced, and passages that stand elsewhere in another text."""
    pick = random.Random(6)
    run = lambda first, count: "".join(chr(first + pick.randrange(40)) for _ in range(count))
    pairs = []
    for first in (0x4E00, 0x3042, 0x0E01, 0x20000, 0x61):
        text = run(first, 400)
        pairs += [(text, text[:300] + run(first, 100)), (text, run(first, 33) + text[100:300] + run(first, 50))]
    words = [run(0x61, 5) for _ in range(60)]
    pairs += [("\u3000".join(words), "\u3000".join(words[:45])), ("one short sentence here", "one short sentence gone"), ("singleword", "singlewort")]
    own = lambda name: fingerprints.hashes(fingerprints.selected(F.col(name)))
    found = spark.createDataFrame(pairs, "a string, b string").select("a", fingerprints.likeness(own("a"), own("b")).alias("near")).collect()
    assert all(r["near"] > 0.3 for r in found), [(r["a"][:10], r["near"]) for r in found]


def test_likeness_does_not_jump_with_length_or_white_space(spark):
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("etaoinshrdlu") for _ in range(pick.randint(2, 9)))
    pairs = []
    for _ in range(40):
        words = [word() for _ in range(45)]
        pairs += [(n, " ".join(words[:n]), " ".join(words[:n + 1])) for n in range(4, 45)]
        pairs.append((0, " ".join(words), "\n ".join(words[:20]) + " \t" + "  ".join(words[20:])))
    own = lambda name: fingerprints.hashes(fingerprints.selected(F.col(name)))
    found = spark.createDataFrame(pairs, "n int, a string, b string").select("n", fingerprints.likeness(own("a"), own("b")).alias("near"))
    mean = {r["n"]: r["near"] for r in found.groupBy("n").agg(F.avg("near").alias("near")).collect()}
    assert mean.pop(0) == 1
    assert min(mean.values()) > 0.7, mean
    assert max(abs(mean[n] - mean[n + 1]) for n in range(4, 44)) < 0.15, sorted(mean.items())


def test_next_documents(spark):
    keys = [5, 9, 255, 256, 70_000, 1 << 40, None, -3]
    rows = spark.createDataFrame([(k, f"text {k}") for k in keys], "doc_id long, text string")
    found = {r["doc_id"]: r["next_text"] for r in fingerprints.with_next(rows, "doc_id", "text", {}).collect()}
    order = sorted(k for k in keys if k is not None)
    assert found == {None: None} | {k: f"text {order[(i + 1) % len(order)]}" for i, k in enumerate(order)}
    assert fingerprints.with_next(rows.limit(0), "doc_id", "text", {}).count() == 0

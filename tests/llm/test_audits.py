"""Source divergence, centroid clusters and secret scans against plain recomputation."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tabsieve.llm import centroids, divergence, secrets


def divergence_by_hand(rows):
    """All rows of the report by looping over terms and pairs of sources."""
    words = lambda text: [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    groups, report = defaultdict(list), set()
    for text, lang, source in rows:
        groups[lang or "", source or ""].append(words(text))
    for lang in {g[0] for g in groups}:
        own = {source: found for (l, source), found in groups.items() if l == lang}
        holding = Counter(w for found in own.values() for text in found for w in set(text))
        kept = sorted(w for w, n in holding.items() if n >= 10)
        counts = {source: Counter(w for text in found for w in text if holding[w] >= 10) for source, found in own.items()}
        total = sum(counts.values(), Counter())
        share = lambda count: {w: 1 + 10**9 * (count[w] + 2) // (sum(count.values()) + 2 * len(kept)) for w in kept}
        price = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {source: share(count) for source, count in counts.items()}, share(total)
        for source in own:
            pairs = [(sum(price(p[source][w], p[other][w]) for w in kept), other) for other in own if other != source]
            above = [(price(p[source][w], q[w]), w) for w in kept if counts[source][w] and p[source][w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", above, 10)):
                for rank, (value, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    report.add((lang, source, part, item, value, rank))
    return report


def test_divergence_equals_a_loop_over_terms_and_sources(spark, monkeypatch):
    monkeypatch.setattr(divergence, "WAITING_TERMS", 50)
    monkeypatch.setattr(divergence, "PIECE", 40)
    monkeypatch.setattr(divergence, "BLOCK_GROUPS", 3)
    pick = random.Random(3)
    vocabulary = ["Été", "the", "THE", "of", "ÄÖ", "日本", "x", *(f"w{chr(97 + i)}" for i in range(26)), *(f"rare{i}" for i in range(9))]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    rows = [(pick.choice([" ", "-", "\n9"]).join(pick.choices(vocabulary, weights, k=pick.randint(0, 60))),
             pick.choice(["en", "en", "de", None]), f"s{pick.randint(0, 7)}") for _ in range(400)]
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("only few words", "fr", None), ("x " * 300, "en", "s1")] + [rows[0]] * 3
    table = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).withColumn("total", F.lit(None).cast("int"))
    found = divergence.source_divergence(table)
    assert {tuple(r) for r in found.collect()} == divergence_by_hand(rows)
    assert divergence.source_divergence(table.limit(0)).collect() == []


def clusters_by_hand(rows, clusters, rounds, width):
    usable = [(key, [math.floor(64 * x) for x in v]) for key, v in rows
              if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted(usable, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [list(v) for _, v in order[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda k: (distance(v, centres[k]), k))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in usable:
            members[nearest(v)].append(v)
        for k, found in members.items():
            centres[k] = [sum(column) // len(found) for column in zip(*found)]
    found = [(key, nearest(v), distance(v, centres[nearest(v)])) for key, v in usable]
    return sorted(((key, k, d, sum(x[2] for x in found if x[1] == k), sum(x[2] for x in found), centres[k]) for key, k, d in found), key=repr)


@pytest.mark.parametrize("count", [300, 7, 1])
def test_clusters_equal_a_plain_recount(spark, count):
    pick = random.Random(count)
    rows = [(i, [round(pick.uniform(-1, 1), 2) for _ in range(5)]) for i in range(count)]
    rows += [(1000 + i, rows[0][1]) for i in range(20)] + [rows[0], (None, rows[0][1])]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 4), (2003, [None] * 5), (2004, [math.nan] * 5), (2005, [math.inf] * 5), (2006, [0.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x"))
    found = sorted((tuple(r) for r in centroids.cluster_vectors(table, width=5).collect()), key=repr)
    assert found == clusters_by_hand(rows + odd, 16, 3, 5)


def test_a_table_without_usable_vectors_has_no_clusters(spark):
    table = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id long, embedding array<float>")
    assert centroids.cluster_vectors(table).collect() == []


# The keys and passwords below are made up for the tests.
KEY = "q7Zk9-Xw2!mB4@tR"


@pytest.mark.parametrize("text", [
    f'db_pwd = "{KEY}"', f"export DB_PASSPHRASE='{KEY}'", f'{{"clientCredentials": "{KEY}"}}', f'cfg["private_key"] = "{KEY}"',
    f'a = "{KEY}"\nb = a\nconnect_pwd = b', f'pwd: ${{LATER}}\nLATER="{KEY}"', f'signingKey := `{KEY}`', f"pwd => '{KEY}'",
])
def test_literals_that_reach_a_telling_name(text):
    assert KEY in [text[f.start:f.end] for f in secrets.find_secrets(text) if f.kind == "literal"]


@pytest.mark.parametrize("text", [
    'greeting = "Hello, dear reader of this page"', 'pwd = "changeme"', 'pwd_file = "/etc/keys/4Fg7/x9Q"', "a = b\nb = a\npwd = a", "Note: the tide was low", "pwd =", "x == y: z",
    f'colour = "{KEY}"', "pwd = ''", "::: === :=",
])
def test_harmless_assignments(text):
    assert secrets.find_secrets(text) == []


def test_joined_parts_are_all_found():
    text = 'head = "q7Zk9-Xw"\nauth_key = head + "2!mB4@tR"'
    assert [text[f.start:f.end] for f in secrets.find_secrets(text)] == ["q7Zk9-Xw", "2!mB4@tR"]


def known_forms(text):
    """Spans of the known forms by their rules, a failing match being consumed like others."""
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secrets.KINDS[kind], start, end) for start, kind, end in sorted(found)]


def test_known_forms_keep_their_rules(spark):
    pick = random.Random(5)
    parts = ["password", "Token", "SECRET", "api_key", "apiKey", ":", "=", '"', "'", " ", "AKIA", "ABCDEFGH12345678", "deadbeef00", "0123456789abcdef", "é", "🎉", "\n", "x", "toKen", "ſecret", "abcdef"]
    made = [None, "", *("".join(pick.choices(parts, k=pick.randint(1, 30))) for _ in range(3000)), "f" * 100_000, "a" * 100_000 + " = '"]
    rows = spark.createDataFrame(list(enumerate(made)), "n int, t string").select("n", secrets.secret_spans(F.col("t")).alias("found"))
    for n, found in rows.collect():
        assert [(f["kind"], f["start"], f["end"]) for f in found if f["kind"] != "literal"] == known_forms(made[n] or "")

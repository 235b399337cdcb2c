"""Main text and archives of web pages made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabsieve.llm import html_text, tree_matching, warc
from tabsieve.session import fresh_dir


def text_of(html: str) -> str:
    return html_text.main_text(html, frozenset())


@pytest.mark.parametrize("html, expected", [
    ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>one<p>two <b>bold\n text", "one\ntwo bold text"),
    ('<script>var t="</p>";</script><p>a < b</p><!-- <p>no</p> -->', "a < b"),
    ('<nav>menu</nav><article><h1>Title</h1><div class="ad">buy</div><p>Body&nbsp;text</p><section id="comments"><p>hi</p></section></article><footer>f</footer>',
     "Title\nBody text"),
    ("<div>" * 5000 + "deep" + "</div>" * 5000, "deep"),
    ("<div><article>" + "<div>" * 200 + "deep" + "</div>" * 200 + "<p>after</p></article></div><p>outside</p>", "deep\nafter"),
    ("<div>" * 200 + "<nav>menu</nav><p>one</p><p>two</p><div class='ad'>buy</div>" + "</div>" * 200, "one\ntwo"), ("<ul><li>a<li>b</ul>", "a\nb"), ("</p></div>x", "x"),
])
def test_main_text(html, expected):
    assert text_of(html) == expected


def heaviest_alignment(a, b):
    """Weight of the best alignment by trying all of them; trees are ``(tag, children)``."""
    if a[0] != b[0]:
        return 0

    def best(left, right):
        if not left or not right:
            return 0
        return max(best(left[1:], right), best(left, right[1:]), heaviest_alignment(left[0], right[0]) + best(left[1:], right[1:]))

    return 3 if a == b else 1 + best(a[1], b[1])


def test_alignment_is_the_heaviest_that_keeps_order():
    pick = random.Random(3)

    class Tree:
        def __init__(self, tree):
            self.tag, self.digest, self.children = tree[0], hash(tree), [Tree(t) for t in tree[1]]

    grow = lambda depth: (pick.choice("ab"), tuple(grow(depth - 1) for _ in range(pick.randint(0, 3) if depth else 0)))
    for _ in range(300):
        a, b = ("r", (grow(2), grow(2))), ("r", (grow(2), grow(2), grow(1)))
        pairs = tree_matching.aligned(Tree(a), Tree(b), lambda node: node.children)
        assert all(x.tag == y.tag for x, y in pairs)
        assert sum(3 if x.digest == y.digest else 1 for x, y in pairs) == heaviest_alignment(a, b)


@pytest.mark.parametrize("html, expected", [
    ("<form><header>menu</header><div><article><p>Body</p></article></div></form>", "Body"),
    ("<body><form><p>Only text</p></form></body>", "Only text"),
    ("<h1>Title</h1><form><p>Your name</p></form>", "Title"),
    ("<p>Body</p><div class='topbar'>a</div><div id='sidebarLeft'>b</div><div class=legal>c</div>", "Body"),
])
def test_forms_and_names(html, expected):
    assert text_of(html) == expected


def test_pages_may_be_missing_and_columns_stay(spark):
    rows = spark.createDataFrame([(1, "http://h.example/", "<p>x</p>", "kept")], "page_id long, url string, html string, other string")
    assert html_text.with_main_text(rows).columns == [*rows.columns, "main_text"]
    assert html_text.with_main_text(rows.limit(0)).collect() == []


def test_text_that_all_pages_of_a_host_share_is_template(spark):
    page = lambda n: f"<body><div><p>Welcome to our site</p></div><div><h1>Story {n}</h1><p>Text {n * n}</p></div><div>All rights reserved</div></body>"
    rows = [(n, f"http://h.example/{n}", page(n)) for n in range(30)] + [(99, None, None), (98, "http://other.example/", page(7))]
    found = {r["page_id"]: r["main_text"] for r in html_text.with_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[n] == f"Story {n}\nText {n * n}" for n in range(30))
    assert found[99] == "" and found[98].startswith("Welcome")


def test_template_is_what_nearly_all_pages_hold(spark):
    """A heading on nine of ten pages is content, and neither an odd page nor long ones hide the template."""
    heading = lambda n: "<h2>Ingredients</h2>" if n % 10 else "<h2>Method</h2>"
    page = lambda n: (f"<body class='p{n}'><div><p>Welcome to our site</p></div><div>{heading(n)}<p>See <b>here</b> {n} {'long ' * (50_000 if n % 2 else 1)}</p>"
                      "</div></body>")
    rows = [(n, f"http://h.example/{n}", page(n)) for n in range(40)] + [(40, "http://h.example/gone", "<p>Not found</p>")]
    found = {r["page_id"]: r["main_text"].split("\n") for r in html_text.with_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found.pop(40) == ["Not found"]
    assert all(lines[0] == ("Ingredients" if n % 10 else "Method") and lines[1].startswith(f"See here {n} long") for n, lines in found.items())


def test_template_is_found_when_the_first_pages_lack_it(spark):
    """The pages that are aligned first are all error pages."""
    hashed = lambda htmls: [r[0] for r in spark.createDataFrame([(h,) for h in htmls], "html string").orderBy(F.xxhash64("html")).collect()]
    stories = hashed(f"<body><div><p>Welcome to our site</p></div><div><h1>Story {n}</h1></div></body>" for n in range(160))
    errors = hashed([stories[0], *(f"<p>Not found: {n}</p>" for n in range(6000))])[:html_text.ALIGNED_PAGES]
    assert stories[0] not in errors
    rows = [(n, f"http://h.example/{n}", html) for n, html in enumerate(stories + errors)]
    found = html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r["main_text"].startswith("Story" if r["page_id"] < len(stories) else "Not found") for r in found)


def test_all_runs_join_every_page_to_the_next(spark):
    rows = [(host, n * n * 70_000 - 10**9) for host, size in (("a", 1), ("b", 13), ("c", 2), ("d", 30)) for n in range(size)]
    runs = html_text.all_runs(spark.createDataFrame(rows, "_host string, _hash long")).collect()
    members = {(r["_host"], r["_run"]): sorted(x["_hash"] for x in runs if (x["_host"], x["_run"]) == (r["_host"], r["_run"])) for r in runs}
    pairs = sorted((host, *pair) for (host, _), hashes in members.items() for pair in zip(hashes, hashes[1:]))
    assert pairs == [(a[0], a[1], b[1]) for a, b in zip(rows, rows[1:]) if a[0] == b[0]]
    assert max(map(len, members.values())) <= html_text.ALIGNED_PAGES


def test_copies_of_one_page_are_no_template(spark):
    rows = [(n, "http://h.example/", f"<div class='ad'>Offer {n}</div><h1>Story</h1><p>Text</p>") for n in range(30)]
    found = html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["main_text"] for r in found.collect()} == {"Story\nText"}


def test_archives_round_trip(spark):
    payloads = [None, "", "same", "same", "crlf\r\n\r\nWARC/1.1\r\n", "é" * 2000, "same"]
    rows = spark.createDataFrame([(i, f"http://a.b.example/x y{i}", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    folder = fresh_dir(spark, "archives")
    warc.write_archives(rows, folder, F.lit("2026-01-01T00:00:00Z").cast("timestamp"))
    found = warc.capture_index(spark, folder).collect()
    first: dict[bytes, int] = {}
    for row in sorted(found, key=lambda r: r["page_id"]):
        raw = (payloads[row["page_id"]] or "").encode()
        response = first.setdefault(raw, row["page_id"])
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode() and row["payload_bytes"] == len(raw)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if response == row["page_id"] else ("revisit", response))
    keys = [(r["url_key"], r["captured_at"], r["page_id"]) for r in found]
    assert len(keys) == len(payloads) and keys == sorted(keys)


def test_loser_tree_merges_sorted_runs():
    pick = random.Random(1)
    for _ in range(100):
        runs = [sorted(pick.randint(0, 40) for _ in range(pick.randint(0, 9))) for _ in range(pick.randint(0, 7))]
        assert list(warc.LoserTree([iter(r) for r in runs])) == sorted(sum(runs, []))

"""Main text of web pages by wrapper induction.

Pages of one host are made from one template. The trees of neighbouring pages of each host
are aligned by simple tree matching: nodes that keep their content are proposed as template,
varying ones are slots for content. Proposals that nearly all pages of the host hold,
which is counted over all of them, are dropped from the pages. A few pages are aligned first,
all of them where elements that nearly all pages hold are not proposed yet. Of what varies,
navigation, adverts, forms, reader comments and the like are recognised by element and class
names; the rest is the text of the page.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.order import with_position
from ..session import stored_table
from .arrow import list_array, texts
from .tree_matching import aligned

LEAST_PAGES = 4  # with fewer different pages, agreement says little
CONSTANT_PERCENT = 95  # of a host's different pages hold an element of its template; the others may be error pages and the like
ALIGNED_PAGES = 6  # in a run, whose trees are aligned together
PAGE = 0  # the key that every page has

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math object xmp noembed noframes".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt "
                   "s samp small span strike strong sub sup time tt u var wbr".split())
# An opening tag closes an open element of these kinds, unless one of the fences lies between.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",), "body": ("head",)}
FENCES = frozenset("ul ol dl table article section div main aside nav form blockquote body html".split())

HIDDEN_TAGS = frozenset("nav footer aside form button select input dialog head menu".split()) | RAW
HIDDEN_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|masthead|topbar|footer|legal|sidebar|aside|"
    r"cookies?|consent|notice|gdpr|popup|modal|comments?|replies|respond|disqus|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|signup|login|search|toolbar|pagination|pager|widget)(?:$|[\s_-])", re.I)
HIDDEN_ROLE = frozenset("navigation banner contentinfo complementary search dialog alert form menu".split())

CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.S)
NAMES = re.compile(r"""\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)


class Node:
    """An element: its parts are texts and elements in order."""

    __slots__ = ("label", "tag", "hidden", "main", "parts", "digest", "filled", "article")

    def __init__(self, tag: str, attributes: str = "", inside_main: bool = False, hidden_tags: frozenset[str] = HIDDEN_TAGS):
        names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in NAMES.finditer(attributes)} if attributes else {}
        self.tag, self.label = tag, f"{tag}.{names.get('class', '')}"
        role = names.get("role", "").lower()
        self.main = tag in ("article", "main") or role == "main"
        self.hidden = not self.main and tag != "body" and tag != "html" and (
            tag in hidden_tags or role in HIDDEN_ROLE or "hidden" in names or names.get("aria-hidden") == "true"
            or (tag == "header" and not inside_main)
            or bool(names and HIDDEN_NAME.search(CAMEL.sub("-", f"{names.get('class', '')} {names.get('id', '')}"))))
        self.parts: list[str | Node] = []

    @property
    def elements(self) -> list[Node]:
        return [p for p in self.parts if not isinstance(p, str)]

    def close(self) -> None:
        """Digest of the element with all it shows, and whether that is any text, once it is complete."""
        self.article = self.main or self.tag == "h1" or any(e.article and not e.hidden for e in self.elements)
        if self.tag == "form" and self.article:
            self.hidden = False  # some sites wrap their whole pages in a form
        shown = [p for p in self.parts if isinstance(p, str) or not p.hidden]
        parts = [p if isinstance(p, str) else f"<{p.digest:x}>" for p in shown]
        self.digest = xxhash.xxh3_64_intdigest("\0".join([self.label, *parts]).encode("utf-8", "replace"))
        self.filled = any(has_text(p) if isinstance(p, str) else p.filled for p in shown)


def has_text(part: str) -> bool:
    return bool(unescape(part).strip())


def parsed(html: str, hidden_tags: frozenset[str] = HIDDEN_TAGS) -> Node:
    """The document tree, forgiving unclosed and misplaced tags. If all text lies in forms, they are shown."""
    root = Node("html")
    stack, at, inside = [root], 0, 0
    places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each name in the stack
    fences = [0]

    def innermost(tags: Iterable[str]) -> int:
        return max((places[t][-1] for t in tags if places[t]), default=0)

    def leave(depth: int) -> None:
        nonlocal inside
        while len(stack) > depth:
            node = stack.pop()
            places[node.tag].pop()
            if node.tag in FENCES:
                fences.pop()
            inside -= node.main
            node.close()

    while found := TOKEN.search(html, at):
        if found.start() > at:
            stack[-1].parts.append(html[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if found[1]:
            if depth := innermost((tag,)):
                leave(depth)
            continue
        closes = CLOSES.get(tag, ()) if tag in INLINE or tag in CLOSES else ("p",)
        if (depth := innermost(closes)) > fences[-1]:
            leave(depth)
        if tag == "html":
            continue
        node = Node(tag, found[3], inside > 0, hidden_tags)
        stack[-1].parts.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            node.close()
        elif tag in VOID or found[3].endswith("/") and tag not in FENCES and tag != "p":
            node.close()
        else:
            places[tag].append(len(stack))
            if tag in FENCES:
                fences.append(len(stack))
            stack.append(node)
            inside += node.main
    stack[-1].parts.append(html[at:])
    leave(1)
    root.close()
    if not root.filled and "form" in hidden_tags and re.search("<form", html, re.I):
        return parsed(html, hidden_tags - {"form"})
    return root


def shown_children(node: Node) -> list[Node]:
    return [e for e in node.elements if e.filled and not e.hidden]


def constant_keys(pages: list[Node]) -> set[int]:
    """Keys of the elements that keep their content where the trees of neighbouring pages are aligned."""
    constant = set()
    for page, other in zip(pages, pages[1:]):
        same = [node for node, match in aligned(page, other, shown_children) if node.digest == match.digest]
        within = set()
        while same:
            node = same.pop()
            within.add(id(node))
            same += shown_children(node)
        constant |= {key for node, key in shown_elements(page) if id(node) in within}
    return constant


def shown_elements(page: Node) -> Iterator[tuple[Node, int]]:
    """The elements that show text, with keys that are the same on pages where they hold the same.

    Equal elements of a page are numbered. Inline elements inside running text are part of it
    and left out.
    """
    seen: Counter[int] = Counter()
    waiting = [(page, False)]
    while waiting:
        node, running = waiting.pop()
        running = running and node.tag in INLINE or any(isinstance(p, str) and has_text(p) for p in node.parts)
        shown = shown_children(node)
        for element in shown:
            if not running or element.tag not in INLINE:
                seen[element.digest] += 1
                yield element, xxhash.xxh3_64_intdigest(f"{element.digest:x} {seen[element.digest]}")
        waiting += [(element, running) for element in reversed(shown)]


def blocks(node: Node, dropped: frozenset[int] | set[int]) -> Iterator[str]:
    """Texts of the blocks below a node in page order, without hidden and dropped elements."""
    line: list[str] = []

    def flushed() -> Iterator[str]:
        if line:
            text = " ".join(unescape("".join(line)).split())
            line.clear()
            if text:
                yield text

    waiting: list[str | Node | None] = node.parts[::-1]
    while waiting:
        part = waiting.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        block = part is None or part.tag not in INLINE  # None stands for the end of a block
        if block:
            yield from flushed()
        elif part.tag == "br":
            line.append(" ")
        if part and not part.hidden and id(part) not in dropped:
            waiting += [None] * block + part.parts[::-1]
    yield from flushed()


def main_nodes(node: Node) -> Iterator[Node]:
    """The outermost article or main elements that are shown."""
    waiting = node.elements[::-1]
    while waiting:
        element = waiting.pop()
        if element.main:
            yield element
        elif not element.hidden:
            waiting += element.elements[::-1]


def main_text(html: str, template: frozenset[int]) -> str:
    page = parsed(html)
    dropped = {id(element) for element, key in shown_elements(page) if key in template} if template else set()
    return "\n".join(text for region in list(main_nodes(page)) or [page] for text in blocks(region, dropped))


@F.arrow_udf(T.StringType())
def page_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for html, template in batches:
        learned = (frozenset(t.values.to_numpy().view("u8").tolist()) if t.is_valid else frozenset() for t in template)
        yield pa.array([main_text(page, keys) for page, keys in zip(texts(html), learned)], pa.string())


@F.arrow_udf(T.ArrayType(T.LongType()))
def page_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Keys of the elements that show text, after a ``PAGE`` that stands for the page; empty if there are none."""
    for batch in batches:
        keys = ([key for _, key in shown_elements(parsed(html))] for html in texts(batch))
        yield list_array([np.array([PAGE, *k] if k else [], "<u8").tobytes() for k in keys], "<i8")


@F.arrow_udf(T.ArrayType(T.LongType()))
def proposed_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Keys that the aligned trees of a host's pages propose as its template."""
    for batch in batches:
        found = (constant_keys([parsed(html) for html in texts(pages.values)]) for pages in batch)
        yield list_array([np.array(sorted(keys), "<u8").tobytes() for keys in found], "<i8")


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1), F.lit("")))


def proposals(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """``_host`` and ``_key`` of the elements that neighbouring pages in runs ``(_host, _hash, _run)`` propose as template."""
    htmls = pages.join(runs, ["_host", "_hash"]).groupBy("_host", "_run", "_hash").agg(F.first("html").alias("html"))
    in_order = F.array_sort(F.collect_list(F.struct("_hash", "html")))["html"]
    found = htmls.groupBy("_host", "_run").agg(in_order.alias("_htmls")).select("_host", proposed_keys("_htmls").alias("_keys"))
    return found.select("_host", F.explode_outer("_keys").alias("_key")).distinct()


def first_run(pages: DataFrame) -> DataFrame:
    """The first different pages of each host in the order of their hashes."""
    order = Window.partitionBy("_host").orderBy("_hash")
    ranked = pages.select("_host", "_hash").distinct().withColumn("_rank", F.row_number().over(order))
    return ranked.filter(F.col("_rank") <= ALIGNED_PAGES).select("_host", "_hash", F.lit(0).alias("_run"))


def all_runs(pages: DataFrame) -> DataFrame:
    """All different pages in the same order, in short runs; each ends with the page that begins the next."""
    placed = with_position(pages.select("_host", "_hash").distinct(), ["_host", "_hash"], "_at")
    run = [F.floor((F.col("_at") - back) / (ALIGNED_PAGES - 1)) for back in (0, 1)]
    return placed.select("_host", "_hash", F.explode(F.array_distinct(F.array(*run))).alias("_run"))


def constant_elements(pages: DataFrame) -> DataFrame:
    """``_host`` and ``_key`` of the elements that nearly all pages hold, of those that differ in what they show."""
    different = pages.select("_host", page_keys("html").alias("_keys")).distinct()
    # explode() would make Spark test the keys for emptiness first, and so parse all pages once more.
    held = stored_table(different.select("_host", F.explode_outer("_keys").alias("_key")).groupBy("_host", "_key")
                        .agg(F.count("*").alias("_holding")).filter(F.col("_holding") >= LEAST_PAGES), "page-elements")
    counted = held.filter(F.col("_key") == PAGE).select("_host", F.col("_holding").alias("_pages"))
    constant = (F.col("_key") != PAGE) & (100 * F.col("_holding") >= CONSTANT_PERCENT * F.col("_pages"))
    return stored_table(held.join(counted, "_host").filter(constant).select("_host", "_key"), "constant-elements")


def host_templates(pages: DataFrame) -> DataFrame:
    """``_host`` and the keys of its template's elements as ``_template``.

    These are the constant elements that any two neighbouring pages of the host propose.
    A few pages propose most of them; if a host has others, all its pages are aligned.
    """
    pages = pages.select(host_of(F.col("url")).alias("_host"), "html")
    constant = constant_elements(pages)
    hashed = pages.filter("html IS NOT NULL").withColumn("_hash", F.xxhash64("html"))

    def proposed(elements: DataFrame, runs: Callable[[DataFrame], DataFrame]) -> DataFrame:
        of_hosts = hashed.join(elements.select("_host").distinct(), "_host", "left_semi")
        return stored_table(elements.join(proposals(of_hosts, runs(of_hosts)), ["_host", "_key"]), "template-elements")

    template = proposed(constant, first_run)
    others = constant.join(template, ["_host", "_key"], "left_anti")
    if not others.isEmpty():
        template = template.unionByName(proposed(others, all_runs))
    return template.groupBy("_host").agg(F.collect_list("_key").alias("_template"))


def with_main_text(pages: DataFrame, name: str = "main_text") -> DataFrame:
    """Add the main text to rows with ``page_id``, ``url`` and ``html``.

    It is the article with its headings, one line for each block, white space folded
    and character references decoded; empty if there is none or the html is null. Pages
    whose url is null or has no host share one template, as do those of a host; repeated
    rows get equal texts.
    """
    templates = stored_table(host_templates(pages), "templates")
    joined = pages.withColumn("_host", host_of(F.col("url"))).join(templates, "_host", "left")
    return joined.withColumn(name, page_text("html", "_template")).drop("_host", "_template")

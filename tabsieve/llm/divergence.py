"""How far the sources of a language differ in their words, by one-hot level products.

The frequency of a term in a group of documents depends only on how often it occurs
there, so a group has few frequency levels. In a block of terms every pair of group and
level becomes an indicator column. The product of this matrix and its transpose counts,
for all pairs of groups at once, the terms with each combination of levels; every
combination that occurs is then priced once and weighted with its count. Terms of similar
frequency lie in the same block, so that they share levels.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored_table

LEAST_DOCUMENTS = 10
UNIT = 1_000_000_000  # frequencies are integers, in parts of this
TOP_TERMS = 10

PIECE = 1 << 20  # bytes of a text that are split into terms at a time
WAITING_TERMS = 400_000  # counts that a task holds before it passes them on
BLOCK_TERMS = 64  # rows of a one-hot matrix
BLOCK_GROUPS = 128  # groups on each side of a product

# Letters A-Z become lower case; other ASCII characters but letters separate terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, in lists of bounded size."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def counted_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term of a group; an empty term stands for the group itself."""

    def flushed() -> pa.RecordBatch:
        rows = [(lang, source, term, count, documents[lang, source][term])
                for (lang, source), found in occurrences.items() for term, count in found.items()]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        names = ["lang", "source", "term", "occurrences", "documents"]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    occurrences, documents, waiting = defaultdict(Counter), defaultdict(Counter), 0
    for batch in batches:
        keys = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        for key, text in zip(keys, batch.column("text").cast(pa.binary())):
            own, before = occurrences[key], len(occurrences[key])
            own[b""] += 0
            different = set()
            for some in terms(text.as_buffer().to_pybytes()):
                own.update(some)
                different.update(some)
            documents[key].update(different)
            waiting += len(own) - before
            if waiting >= WAITING_TERMS:
                yield flushed()
                occurrences, documents, waiting = defaultdict(Counter), defaultdict(Counter), 0
    yield flushed()


def difference(p, q):
    """The weight of two frequencies of a term: their squared difference over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def priced(levels: np.ndarray, left: range, right: range) -> np.ndarray:
    """Sums of ``difference`` over the rows of ``levels`` for each column in ``left`` and each in ``right``."""
    sums = np.zeros((len(left), len(right)), "i8")
    for at in range(0, len(levels), BLOCK_TERMS):
        hot = []
        for side in (left, right):
            block = levels[at:at + BLOCK_TERMS, side.start:side.stop]
            columns, which = np.unique(block + (np.arange(len(side)) << 32), return_inverse=True)
            matrix = np.zeros((len(block), len(columns)), "f4")
            np.put_along_axis(matrix, which.reshape(block.shape), 1, axis=1)
            hot.append((matrix, columns >> 32, columns & 0xFFFFFFFF))
            if left == right:
                hot *= 2
                break
        (a, a_group, a_level), (b, b_group, b_level) = hot
        joint = a.T @ b  # counts up to BLOCK_TERMS, exact in any float
        i, j = np.nonzero(joint)
        weights = joint[i, j] * difference(a_level[i], b_level[j]).astype("f8")  # whole numbers far below 2 ** 53
        sums += np.bincount(a_group[i] * len(right) + b_group[j], weights, sums.size).astype("i8").reshape(sums.shape)
    return sums


def pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(lang, a, b, value)`` for groups ``a < b`` from terms with their levels; ``absent`` holds each group's level of zero."""
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        ends = [*np.flatnonzero(langs[1:] != langs[:-1]) + 1, len(langs)]
        for start, end in zip([0, *ends], ends):
            if start == end:
                continue
            part = batch.slice(start, end - start)
            levels = part.column("absent").flatten().to_numpy().reshape(end - start, -1).copy()
            places = part.column("places")
            rows = np.repeat(np.arange(end - start), np.diff(places.offsets.to_numpy()))
            levels[rows, places.flatten().to_numpy()] = part.column("levels").flatten().to_numpy()
            blocks = [range(g, min(g + BLOCK_GROUPS, levels.shape[1])) for g in range(0, levels.shape[1], BLOCK_GROUPS)]
            for n, left in enumerate(blocks):
                for right in blocks[n:]:
                    sums = priced(levels, left, right)
                    a, b = np.nonzero(sums)
                    value, a, b = sums[a, b], a + left.start, b + right.start
                    once = a < b
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([langs[start]] * int(once.sum()), pa.string()), *(pa.array(c[once].astype("i8")) for c in (a, b, value))],
                        ["lang", "a", "b", "value"])


def frequency(count: Column, total: Column, terms: Column) -> Column:
    """A term's share of all occurrences, with two more of each term, in parts of ``UNIT`` and at least 1."""
    wide = "decimal(38,0)"
    return 1 + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * (count + 2).cast("decimal(27,0)"), (total + 2 * terms).cast(wide))


def ranked(rows: DataFrame) -> DataFrame:
    """Ranks within each group and part: largest value first, then by item."""
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def source_divergence(documents: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets each source of a language apart.

    Part ``pair`` compares a source with every other source of its language over all
    terms of the language that at least ``LEAST_DOCUMENTS`` of its documents hold. Part
    ``term`` lists up to ``TOP_TERMS`` terms that a source uses more than its language
    does. A term is a run of letters or of characters beyond ASCII, with A-Z in lower case.

    Null texts, languages and sources count as empty; a group without terms is compared
    like others. Equal values rank by item; repeated rows count each time. An empty table
    gives no rows; other columns are ignored.
    """
    read = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                              for c, n in ((text, "text"), (lang, "lang"), (source, "source"))))
    counts = (read.mapInArrow(counted_terms, "lang string, source string, term binary, occurrences long, documents long")
              .groupBy("lang", "source", F.col("term").cast("string").alias("term"))
              .agg(F.sum("occurrences").alias("count"), F.sum("documents").alias("documents")))
    counts = stored_table(counts, "term-counts")
    vocabulary = (counts.filter("term <> ''").groupBy("lang", "term")
                  .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents")).filter(F.col("documents") >= LEAST_DOCUMENTS))
    kept = stored_table(counts.drop("documents").join(vocabulary.drop("documents"), ["lang", "term"]), "kept-terms")

    # One row for each language, then one for each of its groups: few, however many documents there are.
    sizes = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("count").alias("lang_total"))
    groups = (counts.filter("term = ''").select("lang", "source")
              .join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
              .join(sizes, "lang", "left").na.fill(0))
    zero = F.when(F.col("terms") > 0, frequency(F.lit(0), F.col("total"), F.col("terms")))
    groups = groups.withColumn("zero", zero).withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    groups = stored_table(groups, "groups")
    langs = stored_table(groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "source", "zero"))).alias("all"))
                         .select("lang", F.col("all.source").alias("sources"), F.col("all.zero").alias("absent")), "langs")

    levels = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", "lang_count", frequency(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        frequency(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"))
    top = ranked(levels.filter("p > q").select("lang", "source", F.col("term").alias("item"), difference_column("p", "q").alias("value")))
    top = top.filter(F.col("rank") <= TOP_TERMS)

    by_term = (levels.groupBy("lang", "term", "lang_count").agg(F.collect_list(F.struct("place", "p")).alias("found"))
               .join(langs, "lang").sortWithinPartitions("lang", "lang_count")
               .select("lang", F.col("found.place").alias("places"), F.col("found.p").alias("levels"), "absent"))
    sums = (by_term.mapInArrow(pair_sums, "lang string, a long, b long, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
            .select("lang", F.explode(F.array(F.struct("a", "b", "value"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "value"))).alias("pair"))
            .select("lang", F.col("pair.a").alias("place"), F.col("pair.b").alias("other"), "pair.value"))
    pairs = (groups.select("lang", "source", "place").join(langs, "lang")
             .select("lang", "source", "place", F.posexplode("sources").alias("other", "item")).filter("place <> other")
             .join(sums, ["lang", "place", "other"], "left")
             .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (ranked(pairs).withColumn("part", F.lit("pair")).select(columns)
            .unionByName(top.withColumn("part", F.lit("term")).select(columns)))


def difference_column(p: str, q: str) -> Column:
    """``difference`` of two columns."""
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")

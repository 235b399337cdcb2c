"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian checks, exact confirmation.

Two documents are linked if their sets of five-word shingles overlap by at least
the threshold (Jaccard similarity). The work narrows in steps:

1. Documents with equal sets become one class, so exact copies cost one row.
2. Classes that share a band of their MinHash signatures are candidates.
3. Candidates are compared a batch of signature values at a time. After each
   batch the posterior probability of a similarity above the threshold is known
   from the number of equal values, and hopeless pairs are dropped.
4. Survivors are confirmed on their full shingle sets.

Large groups of near copies would make a square number of pairs. So a first pass through
the buckets confirms only the best match of each class, which joins most groups. A
second pass compares what still lies in different groups, confirms each pair where it
meets and returns one link for each class and group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import connected_components
from ..session import stored_table
from .arrow import list_array, texts
from .bpe import Remembered
from .buckets import block_pairs, by_group, matrix, whole_groups

SHINGLE_WORDS = 5
PERCENT = 75
HASHES, BAND = 128, 4  # a pair at the threshold shares none of the 32 bands with probability 5e-6
BATCH = 32
BLOCK_ROWS = 2048  # documents of a bucket compared in one group
MISS = 1e-6  # posterior probability at which a pair is given up

MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 63, HASHES, dtype="u8") * np.uint64(2) + np.uint64(1)


def shingles(text: str, words: Remembered) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles of a text.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    with fewer than five words is one shingle, one without words has none.
    """
    found = text.encode("utf-8", "replace").lower().split()
    values = np.fromiter(map(words.__getitem__, found), "u8", len(found))
    width = min(SHINGLE_WORDS, len(values))
    if not width:
        return values
    total = np.zeros(len(values) - width + 1, "u8")
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + values[i:len(values) - width + 1 + i]
    total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest value of a shingle set under each of the hash functions."""
    least = np.full(HASHES, np.iinfo("u8").max, "u8")
    for at in range(0, len(values), 2048):
        np.minimum(least, np.multiply.outer(MULTIPLIERS, values[at:at + 2048]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def word_hashes() -> Remembered:
    return Remembered(xxhash.xxh3_64_intdigest)


SKETCH = pa.struct([("set_id", pa.binary()), ("n_shingles", pa.int64()), ("signature", pa.binary())])


@F.arrow_udf(T.StructType([T.StructField("set_id", T.BinaryType()), T.StructField("n_shingles", T.LongType()),
                          T.StructField("signature", T.BinaryType())]))
def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Digest, size and signature of the shingle set of a text; the digest is null if the set is empty."""
    words = word_hashes()
    for batch in batches:
        sets = [shingles(t, words) for t in texts(batch)]
        yield pa.StructArray.from_arrays(
            [pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
             pa.array([len(s) for s in sets], pa.int64()),
             pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())], fields=list(SKETCH))


@F.arrow_udf(T.ArrayType(T.LongType()))
def shingle_set(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    words = word_hashes()
    for batch in batches:
        yield list_array([shingles(t, words).tobytes() for t in texts(batch)], "<i8")


def posterior_above(matches: int, compared: int, threshold: float) -> float:
    """Probability of a similarity above the threshold, given equal signature values, from a flat prior."""
    n = compared + 1
    return sum(math.comb(n, k) * threshold**k * (1 - threshold) ** (n - k) for k in range(matches + 1))


def matches_for(probability: float, compared: int, threshold: float) -> int:
    """Fewest equal values that make the posterior reach a probability."""
    return next((m for m in range(compared + 1) if posterior_above(m, compared, threshold) >= probability), compared + 1)


THRESHOLD = PERCENT / 100
FEWEST = {n: matches_for(MISS, n, THRESHOLD) for n in range(BATCH, HASHES + 1, BATCH)}


def survivors(left: np.ndarray, right: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of rows that no batch of signature values rules out, with their equal values."""
    matches = np.zeros(len(left), "i4")
    for end, fewest in FEWEST.items():
        part = slice(end - BATCH, end)
        matches += (signatures[left, part] == signatures[right, part]).sum(axis=1, dtype="i4")
        keep = matches >= fewest
        left, right, matches = left[keep], right[keep], matches[keep]
    return left, right, matches


def apart(sides: np.ndarray, row: int) -> np.ndarray:
    """Rows that a row of a group is to be compared with: those of the other block, if there are two."""
    return (sides != sides[row]) | (sides < 0)


def best_links(signatures: np.ndarray, sides: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The best match of each row among the rows before it; rows with any match are also paired with themselves, for 0 equal values."""
    matched = np.zeros(len(sides), bool)
    for row in range(1, len(sides)):
        before = np.flatnonzero(apart(sides[:row + 1], row)[:row])
        left, right, matches = survivors(before, np.full(len(before), row), signatures)
        if len(left):
            matched[left] = matched[row] = True
            best = matches.argmax()
            yield left[best:best + 1], right[best:best + 1], matches[best:best + 1]
    rows = np.flatnonzero(matched)
    yield rows, rows, 0 * rows


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two shingle sets overlap by at least the threshold."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def first_band(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The first band that each pair of signatures shares."""
    return (left == right).reshape(len(left), HASHES // BAND, BAND).all(axis=2).argmax(axis=1)


def crossing_links(table: pa.Table, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Confirmed links between components of one group: at most one for each row and component.

    A pair that shares several buckets is looked at in the first of them only.
    """
    rows = table.slice(start, end - start).combine_chunks()
    ids, components, band = rows.column("id").to_numpy(), rows.column("component").to_numpy(), rows.column("band")[0].as_py()
    signatures, sides = matrix(rows.column("signature"), "<u4"), rows.column("side").fill_null(-1).to_numpy()
    shingle_sets = rows.column("shingles")
    found, sizes = np.unique(components, return_counts=True)
    waiting = np.ones(len(ids), bool)
    for row in np.flatnonzero(components != found[sizes.argmax()]):
        waiting[row] = False
        others = np.flatnonzero(waiting & (components != components[row]) & apart(sides, row))
        _, others, matches = survivors(np.full(len(others), row), others, signatures)
        here = first_band(signatures[np.full(len(others), row)], signatures[others]) == band
        own, joined = shingle_sets[row].values.to_numpy() if here.any() else None, set()
        for other in others[here][np.argsort(-matches[here], kind="stable")]:
            if components[other] not in joined and linked(own, shingle_sets[other].values.to_numpy()):
                joined.add(components[other])
                yield ids[row], ids[other]


def crossing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches):
        links = [link for start, end in zip(starts, np.append(starts[1:], table.num_rows)) for link in crossing_links(table, start, end)]
        yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])


def best_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate links ``(a, b, matches)`` with ``a <= b``, the best of each row in each group."""
    for table, starts in whole_groups(batches):
        ids, signatures = table.column("id").to_numpy(), matrix(table.column("signature"), "<u4")
        sides, found = table.column("side").fill_null(-1).to_numpy(), [np.zeros((0, 3), "i8")]
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            order = start + np.argsort(ids[start:end], kind="stable")
            found += [np.column_stack([ids[order[a]], ids[order[b]], matches])
                      for a, b, matches in best_links(signatures[order], sides[order]) if len(a)]
        pairs = np.unique(np.concatenate(found), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in pairs.T.copy()], ["a", "b", "matches"])


def bucket_entries(classes: DataFrame) -> DataFrame:
    """Classes ``(id, signature)`` dealt into groups that share a band of their signatures."""
    bands = F.transform(F.sequence(F.lit(0), F.lit(HASHES // BAND - 1)),
                        lambda i: F.xxhash64(i, F.substring("signature", i * 4 * BAND + 1, F.lit(4 * BAND))))
    entries = classes.select("id", F.posexplode(bands).alias("band", "bucket"))
    return block_pairs(entries, "bucket", "id", BLOCK_ROWS).select("id", "band", "group", "side")


def confirmed(links: DataFrame, sets: DataFrame) -> DataFrame:
    """Candidate links whose full shingle sets overlap by at least the threshold."""
    both = (links.filter("a <> b").join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return both.filter(100 * common >= PERCENT * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def class_components(classes: DataFrame, documents: DataFrame) -> DataFrame:
    """``(node, component)`` of the linked ones among the classes ``(id, signature)``."""
    entries = stored_table(bucket_entries(classes), "buckets")

    # One link for each class is enough here, whatever the number of buckets it was found in.
    best = by_group(entries.join(classes, "id")).mapInArrow(best_matches, "a long, b long, matches long")
    best = stored_table(best.groupBy("b").agg(F.max_by("a", F.struct("matches", "a")).alias("a")), "candidates")
    matched = best.select(F.col("b").alias("id"))
    # The number of matched classes grows with the corpus, so they are never broadcast to the texts.
    sets = documents.join(matched.hint("merge"), "id").dropDuplicates(["id"]).select("id", shingle_set("text").alias("shingles"))
    sets = stored_table(sets, "shingles")
    links = stored_table(confirmed(best, sets), "links")
    joined = connected_components(links).withColumnRenamed("node", "id")
    components = sets.select("id").join(joined, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    placed = stored_table(entries.join(components, "id"), "placed")
    mixed = placed.groupBy("group").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least <> most")
    rows = placed.join(mixed, "group", "left_semi").join(classes, "id").join(sets, "id")
    return connected_components(links.unionByName(by_group(rows).mapInArrow(crossing, "a long, b long")))


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id, kept)`` for every document.

    The component is the smallest key reachable by links, the document's own
    included; the document with that key is kept. Texts that are null or hold no word
    have no shingles and link with nothing. A document with a null key links with
    nothing either and is kept. Keys are integers and should be unique: equal keys
    count as one document for near copies, and rows with one key share its fate.
    """
    keyed = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = stored_table(keyed.select("id", sketch("text").alias("s")).select("id", "s.*"), "sketches")
    usable = sketches.filter("id IS NOT NULL AND set_id IS NOT NULL")
    classes = stored_table(usable.groupBy("set_id").agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "classes")
    joined = class_components(classes.select("id", "signature"), keyed)
    component = classes.select("set_id", "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "set_id", F.coalesce("component", "id").alias("component"))
    found = sketches.select("id", "n_shingles", F.when(F.col("id").isNotNull(), F.col("set_id")).alias("set_id"))
    return found.join(component, "set_id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))

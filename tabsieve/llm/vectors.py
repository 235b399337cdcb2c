"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A vector is turned by a pseudo-random rotation (three rounds of sign flips and a fast
Hadamard transform) and hashed to its largest coordinate and that coordinate's sign.
``ROTATIONS`` such hashes make a bucket, and ``TABLES`` independent buckets give close
vectors many chances to meet. Multiprobe also enters each vector under its second-largest
coordinates. Vectors that share a bucket are compared exactly, in double precision.

A pair often meets in several buckets. It counts only in the first one that both
vectors share, which each worker can tell from their hashes, so no list of pairs is
ever made: a group returns the number of links of each vector and a few links that
connect the same components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import stored_table
from .arrow import list_array
from .buckets import block_pairs, by_group, matrix, whole_groups

COSINE = 0.95
ROTATIONS, TABLES = 2, 8  # a pair at the threshold misses all tables with probability 3e-6
PROBES = 1 + ROTATIONS  # the own bucket, and one with each hash replaced by its runner-up
STRIPE = 512  # rows compared with a whole group at a time


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), width)
        half *= 2
    return rows


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """Codes of the buckets of each vector, ``PROBES`` for each table."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    random, rows, codes = np.random.default_rng(11), np.arange(len(vectors)), []
    for _ in range(TABLES):
        best, second = [], []
        for _ in range(ROTATIONS):
            turned = padded
            for _ in range(3):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width))
            size = np.abs(turned)
            for found in (best, second):
                at = size.argmax(axis=1)
                found.append(2 * at + (turned[rows, at] < 0))
                size[rows, at] = -1
        for probe in range(PROBES):
            code = np.zeros(len(vectors), "i8")
            for k in range(ROTATIONS):
                code = code * 2 * width + (second if probe == k + 1 else best)[k]
            codes.append(code)
    return np.column_stack(codes).astype("<i4") if codes else np.zeros((len(vectors), 0), "<i4")


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors and bucket codes of the rows ``(id, vector)`` that have a direction."""
    for batch in batches:
        ids, column = batch.column("id"), batch.column("vector")
        widths = np.diff(column.offsets.to_numpy())
        for width in set(widths.tolist()) - {0}:
            rows = np.flatnonzero(widths == width)
            taken = column.take(pa.array(rows))
            vectors = taken.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
            with np.errstate(all="ignore"):
                unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            usable = np.isfinite(unit).all(axis=1)
            unit, kept = unit[usable], ids.take(pa.array(rows[usable]))
            codes = bucket_codes(unit)
            yield pa.RecordBatch.from_arrays(
                [kept, pa.array([u.tobytes() for u in unit], pa.binary()), list_array([c.tobytes() for c in codes])],
                ["id", "unit", "codes"])


def first_shared(left: np.ndarray, right: np.ndarray, table: int, code: int) -> np.ndarray:
    """Whether table and code name the first bucket that the rows of both code matrices share."""
    first = np.ones(len(left), bool)
    for t in range(table + 1):
        part = slice(t * PROBES, (t + 1) * PROBES)
        rows = np.flatnonzero(first)
        equal = left[rows, part][:, :, None] == right[rows, part][:, None, :]
        if t == table:
            equal &= left[rows, part][:, :, None] < code
        first[rows] = ~equal.any(axis=(1, 2))
    return first


def joined_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest label reachable from each row by the links between ``left`` and ``right``."""
    labels, before = labels.copy(), None
    while before is None or (labels != before).any():
        before = labels.copy()
        np.minimum.at(labels, right, labels[left])
        np.minimum.at(labels, left, labels[right])
    return labels


def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(id, links, other)``: links of a vector that count in a group, or another vector of its component."""
    for table, starts in whole_groups(batches):
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        sides, places = table.column("side").fill_null(-1).to_numpy(), table.column("place").to_numpy()
        codes = np.concatenate([c.flatten().to_numpy() for c in table.column("codes").chunks]).reshape(len(ids), -1)
        units, links, joins = table.column("unit"), np.zeros(len(ids), "i8"), []
        for start, end in zip(starts, np.append(starts[1:], len(ids))):
            unit, owned, labels = matrix(units[start:end], "<f8"), codes[start:end], ids[start:end]
            own, side, number = labels, sides[start:end], copies[start:end]
            for at in range(0, end - start, STRIPE):
                i, j = np.nonzero(unit[at:at + STRIPE] @ unit.T >= COSINE)
                i += at
                fit = (own[i] < own[j]) & ((side[i] != side[j]) | (side[i] < 0))
                i, j = i[fit], j[fit]
                if len(i):
                    now = joined_labels(labels, i, j)
                    joins.append(np.column_stack([labels, now])[labels != now])
                    labels = now
                    fit = first_shared(owned[i], owned[j], places[start] // PROBES, owned[0, places[start]])
                    np.add.at(links, start + i[fit], number[j[fit]])
                    np.add.at(links, start + j[fit], number[i[fit]])
        some = np.flatnonzero(links)
        pairs = np.unique(np.concatenate([np.zeros((0, 2), "i8"), *joins]), axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([ids[some], pairs[:, 0]])), pa.array(np.concatenate([links[some], 0 * pairs[:, 0]])),
             pa.array([None] * len(some) + pairs[:, 1].tolist(), pa.int64())], ["id", "links", "other"])


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(key, n_links, component_id, kept)`` for every vector.

    Vectors are linked if their cosine is at least ``COSINE``. The component is the
    smallest key reachable by links; the vector with that key is kept. Vectors that are
    null, empty, zero or hold a null or non-finite component link with nothing, and so do
    vectors of different length and rows with a null key. Equal vectors are compared once
    and counted by their number, so copies cost nothing. Keys are unique integers.
    """
    keyed = vectors.select(F.col(key).cast("long").alias("_id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = keyed.filter("_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")
    classes = stored_table(usable.groupBy("vector").agg(F.min("_id").alias("id"), F.count("*").alias("copies")), "vectors")
    hashes = classes.select("id", "vector").mapInArrow(hashed, "id long, unit binary, codes array<int>")
    hashes = stored_table(hashes.join(classes.select("id", "copies"), "id"), "hashes")
    entries = hashes.select("id", "unit", F.posexplode("codes").alias("place", "code")).select(
        "id", "place", F.xxhash64(F.length("unit"), F.floor(F.col("place") / PROBES), "code").alias("bucket"))
    dealt = by_group(block_pairs(entries, "bucket", "id").select("id", "place", "group", "side").join(hashes, "id"))
    found = stored_table(dealt.mapInArrow(compared, "id long, links long, other long"), "links")

    links = found.filter("other IS NULL").groupBy("id").agg(F.sum("links").alias("links"))
    joined = connected_components(found.filter("other IS NOT NULL").select(F.col("id").alias("a"), F.col("other").alias("b")))
    of_class = (hashes.select("id", "copies").join(links, "id", "left").join(joined.withColumnRenamed("node", "id"), "id", "left")
                .select("id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("component")))
    members = usable.join(classes.select("vector", "id"), "vector").join(of_class, "id").select("_id", "links", "component")
    return keyed.select("_id").join(members, "_id", "left").select(
        F.col("_id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("_id"), F.lit(True)).alias("kept"))

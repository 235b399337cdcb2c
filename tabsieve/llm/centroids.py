"""Centroid clustering of integer vectors by scalar lookup tables.

Components are turned into integers, so each dimension holds few different values. A
worker tabulates, for every dimension, value that occurs and centroid, the squared
difference, once for each block of vectors. The distances of the block to all centroids
are then sums of table rows, without any arithmetic on the vectors themselves, and exact.

Each task sums the vectors of each centroid before the shuffle. Only the centroids and
these sums, whose number does not depend on the table, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored_table

CLUSTERS, ROUNDS = 16, 3
SCALE = 64  # integers for each unit of a component
LARGEST = 1 << 27  # integers up to this size have distances that fit 64 bits at WIDEST dimensions
WIDEST = 64
BLOCK_ROWS = 4096  # vectors that share one set of tables


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each integer vector to each centroid."""
    total = np.zeros((len(vectors), len(centroids)), "i8")
    for dimension in range(vectors.shape[1]):
        values, which = np.unique(vectors[:, dimension], return_inverse=True)
        table = (values[:, None].astype("i8") - centroids[None, :, dimension]) ** 2
        total += table[which]
    return total


def nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of a batch with their vectors, nearest centroids (the smaller number if tied) and distances."""
    for at in range(0, batch.num_rows, BLOCK_ROWS):
        block = batch.slice(at, BLOCK_ROWS)
        vectors = block.column("values").flatten().to_numpy().reshape(block.num_rows, -1)
        found = distances(vectors, centroids)
        cluster = found.argmin(axis=1)
        yield block, vectors, cluster, found[np.arange(len(found)), cluster]


def summing(centroids: np.ndarray) -> Callable:
    """Per task: the number of vectors of each centroid and their sum in each dimension."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), "i8"), np.zeros(centroids.shape, "i8")
        for batch in batches:
            for _, vectors, cluster, _ in nearest(batch, centroids):
                counts += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    totals[number] += vectors[cluster == number].sum(axis=0, dtype="i8")
        cluster, dimension = np.indices(centroids.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel()), pa.array(dimension.ravel()), pa.array(np.repeat(counts, centroids.shape[1])), pa.array(totals.ravel())],
            ["cluster", "dimension", "count", "total"])

    return sums


def assigning(centroids: np.ndarray) -> Callable:
    """Each vector's cluster and distance."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, _, cluster, distance in nearest(batch, centroids):
                yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(cluster.astype("i4")), pa.array(distance)],
                                                 ["id", "cluster", "distance"])

    return assigned


def integer_vectors(vectors: DataFrame, key: str, vector: str, width: int) -> DataFrame:
    """``(id, values)``: vectors of ``width`` finite components, each as ``floor(SCALE * x)``."""
    component = F.col("_vector")
    usable = (F.size(component) == width) & ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) * SCALE >= LARGEST))
    return (vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("_vector")).filter(usable)
            .select("id", F.transform(component, lambda x: F.floor(x * SCALE).cast("int")).alias("values")))


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors; empty ones stay."""
    sums = rows.mapInArrow(summing(centroids), "cluster long, dimension long, count long, total long")
    sums = sums.groupBy("cluster", "dimension").agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
    after = centroids.copy()
    for cluster, dimension, count, total in sums.filter("count > 0").collect():  # one row for each centroid and dimension
        after[cluster, dimension] = total // count
    return after


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64,
                    clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``(key, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable vector.

    The ``clusters`` vectors whose keys have the smallest SHA-256 start as centroids;
    after ``rounds`` rounds each vector is assigned to the nearest one. Inertia is the
    sum of the squared distances in a cluster, or in all. Tied distances go to the
    smaller number.

    Vectors that are null, of another length, or hold a null, non-finite or enormous
    component (about two million and more) are left out. Repeated rows count each time.
    With fewer vectors than clusters each one starts a cluster, and an empty table gives
    no rows. Rows with a null key are clustered, but start no centroid while others can.
    Other columns are ignored.
    """
    if not 0 < width <= WIDEST:
        raise ValueError(f"width must be from 1 to {WIDEST}")
    rows = stored_table(integer_vectors(vectors, key, vector, width), "vectors")
    digest = F.sha2(F.concat(F.lit("1:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(digest.asc_nulls_last(), "values").limit(clusters).collect()
    centroids = np.array([r["values"] for r in first], "i8").reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = moved(rows, centroids)

    key_type = dict(rows.dtypes)["id"]
    assigned = stored_table(rows.mapInArrow(assigning(centroids), f"id {key_type}, cluster int, distance long"), "assigned") if first else (
        rows.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")))
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    numbers = [(i, sums.get(i, 0), sum(sums.values()), c.tolist()) for i, c in enumerate(centroids)]
    about = vectors.sparkSession.createDataFrame(numbers, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")

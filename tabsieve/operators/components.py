"""Connected components of a link table, without ever holding a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored_table


def smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each node ``a`` the smallest of itself and its neighbours ``b``, joined to every link of it."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; the component is its smallest node.

    Alternates two steps that hang the neighbours of each node onto the smallest of
    them, first the larger ones, then the smaller ones, until the links are stars
    around the smallest nodes. The number of steps grows with the logarithm of the
    largest component. Every step is stored in the shared folder.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = stored_table(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = smallest_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smaller = smallest_neighbour(larger)
        links = stored_table(smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                             .filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

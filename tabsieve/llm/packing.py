"""Best-fit packing of token sequences, planned on the histogram of their lengths.

Packing documents one by one would need all of them in one place. But documents
of equal length are interchangeable, so the plan only needs to know how many
there are of each length: at most ``capacity`` counts, whatever the corpus size.
The driver runs best-fit-decreasing over these counts and writes ranges of slots;
each document then takes the slot of its rank among the documents of its length.

Ranks are counted in two steps, within salted groups and then over the group
sizes, so that a length shared by a third of all documents does not end up in
one task.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored_table
from .arrow import texts
from .bpe import MergingBpe, loaded

# Rows that one salted group of equal lengths holds on average, at most.
GROUP_ROWS = 50_000

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PLAN = "length long, first_rank long, last_rank long, per_sequence long, first_sequence long, first_offset long"


def token_pieces(text: Column, definition: Broadcast, capacity: int, end_id: int) -> Column:
    """The pieces of at most ``capacity`` tokens that a document is cut into.

    A document is its token ids followed by ``end_id``; a null text counts as empty.
    Only a document longer than ``capacity`` is cut, and only its last piece may be shorter.
    """
    end = np.array([end_id], "<i4").tobytes()

    @F.arrow_udf(PIECES)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = loaded(definition, MergingBpe)
        for batch in batches:
            rows = []
            for text in texts(batch):
                ids = memoryview(tokenizer.encode(text) + end)
                parts = [ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
                rows.append([{"piece": k, "start": k * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                             for k, part in enumerate(parts)])
            yield pa.array(rows, pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                                                     ("ids_crc32", pa.int64())])))

    return cut(text)


def best_fit_plan(counts: Iterable[tuple[int, int]], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Ranges of slots for each length, by best-fit-decreasing over ``(length, count)`` pairs.

    Each row ``(length, first_rank, last_rank, per_sequence, first_sequence, first_offset)`` places
    the items of that length with ranks from ``first_rank`` to ``last_rank``: ``per_sequence`` of them
    side by side in one sequence, then as many in the next.
    """
    open_bins: dict[int, list[tuple[int, int]]] = {}  # free space: runs of (first sequence, sequences)
    spaces: list[int] = []  # sorted free spaces
    plan, sequences = [], 0

    def leave(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in open_bins:
                bisect.insort(spaces, space)
                open_bins[space] = []
            open_bins[space].append((first, count))

    for length, count in sorted(counts, reverse=True):
        rank = 0
        while rank < count:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, bins = open_bins[space].pop()
                if not open_bins[space]:
                    del open_bins[space], spaces[at]
            else:
                space, first, bins = capacity, sequences, -(-(count - rank) // (capacity // length))
                sequences += bins
            each = space // length
            full = min(bins, (count - rank) // each)
            if full:
                plan.append((length, rank, rank + full * each - 1, each, first, capacity - space))
                rank += full * each
                leave(space - each * length, first, full)
            if full < bins:
                rest = count - rank
                if rest:
                    plan.append((length, rank, count - 1, rest, first + full, capacity - space))
                    rank = count
                    leave(space - rest * length, first + full, 1)
                leave(space, first + full + bool(rest), bins - full - bool(rest))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Every row gets a place of its own, repeated rows included; sequences fill gapless
    from offset 0. An empty table stays empty. A null length or one outside the range
    is an error, since such a row has no place. Older columns ``sequence_id`` and ``offset``
    are replaced. The rows are stored once in the shared
    folder, so that counting and placing see the same ranks after a lost executor.
    """
    length = F.col("length")
    valid = F.when(length.between(1, capacity), length).otherwise(F.raise_error(F.lit("a length is outside 1 to the capacity")))
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset", "_spread")]
    rows = stored_table(pieces.withColumn("length", valid.cast("long"))
                        .select(*[F.col(f"`{c}`") for c in kept], F.xxhash64(F.rand()).alias("_spread")), "pieces")
    spark = rows.sparkSession
    salts = 1 + rows.count() // GROUP_ROWS
    salted = rows.withColumn("_salt", F.pmod("_spread", F.lit(salts)))
    sizes = salted.groupBy("length", "_salt").count()
    histogram = [tuple(r) for r in sizes.groupBy("length").agg(F.sum("count")).collect()]  # capacity rows at most

    by_length = Window.partitionBy("length").orderBy("_salt")
    before = sizes.select("length", "_salt", (F.sum("count").over(by_length) - F.col("count")).alias("_before"))
    in_group = Window.partitionBy("length", "_salt").orderBy("_spread")
    ranked = (salted.withColumn("_in_group", F.row_number().over(in_group) - 1).join(before, ["length", "_salt"])
              .withColumn("_rank", F.col("_before") + F.col("_in_group")))
    plan = spark.createDataFrame(best_fit_plan(histogram, capacity), PLAN).withColumnRenamed("length", "_length")
    turn = F.col("_rank") - F.col("first_rank")
    placed = ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length"))
                         & F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
    return placed.select(*[F.col(f"`{c}`") for c in kept],
                         (F.col("first_sequence") + F.floor(turn / F.col("per_sequence"))).cast("long").alias("sequence_id"),
                         (F.col("first_offset") + turn % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"))

"""Document fingerprints by winnowing, in plain DataFrame expressions.

The words of a text give one hash for each run of ``GRAM`` words; of every ``WINDOW``
neighbouring hashes the smallest is selected, the rightmost among equals. Any passage of
``GRAM + WINDOW - 1`` words that two texts share therefore leaves a common hash in both
fingerprints, wherever it stands, and the kept positions tell where.

White space of any amount separates words and counts for nothing else. Scripts without
spaces between words, and words too long to be words, count character by character, so a
passage inside them is found as well.

An edit can touch all of the few runs of words in a short text. Fingerprints therefore also
hold hashes of runs of characters, all of them in a text of a few words and a share that
falls with the cube of its length in others, so that texts of similar length are always
comparable. In a text of ``FADED`` words less than one is left, and longer ones go without.

Run hashes and window minima are built by doubling: the hash of four words joins two
hashes of two, and the minimum of four values is the smaller of two minima. That takes
two passes over the array instead of four lookups for each word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored_table

GRAM = WINDOW = 4
POSITION_BITS = 24

# In both classes one comparison with a range spares most characters the rest.
SPACE = r"[ \t\n\x0B\f\r\x{85}\x{A0}[\x{1680}-\x{3000}&&[\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]]]"
UNSPACED = r"[\x{E00}-\x{3FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]]"
LONGEST_WORD = 32  # characters
SHORT = GRAM + WINDOW  # words; shorter texts keep all runs of characters
FADED = 4 * SHORT
SHARES = 1 << 20

# Documents whose ids agree but for these low bits are handled together.
NEIGHBOUR_BITS = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for an expression that uses it several times."""
    return F.transform(F.array(value), use)[0]


def paired(values: Column, apart: int, join: Callable[[Column, Column], Column]) -> Column:
    """Join each array element with the one ``apart`` places on, or with null at the end."""
    return let(values, lambda v: F.zip_with(v, F.slice(v, apart + 1, F.greatest(F.size(v), F.lit(1))),
                                            lambda a, b: join(a, b)))


def full_runs(values: Column, length: int) -> Column:
    """Leave out the runs that reach over the end, but for a single one in a short array."""
    return let(values, lambda v: F.slice(v, 1, F.greatest(F.size(v) - (length - 1), F.lit(1))))


def units(text: Column) -> Column:
    """The words of a text, or its characters where words are not told apart."""
    words = F.split(text, SPACE + "+")
    fine = F.flatten(F.transform(words, lambda word: F.when((F.length(word) > LONGEST_WORD) | word.rlike(UNSPACED), F.split(word, ""))
                                 .otherwise(F.array(word))))
    return F.when(text.rlike(UNSPACED) | text.rlike(rf"\S{{{LONGEST_WORD + 1}}}"), fine).otherwise(words)


def winnowed(values: Column, before: Column) -> Column:
    """Selected hashes of the runs of ``values``, with their positions after ``before`` others in the low bits.

    The position is stored inverted, so that the smaller of two equal hashes is the one further right.
    """
    last = (1 << POSITION_BITS) - 1
    hashed = F.transform(values, lambda value: F.xxhash64(value))
    grams = full_runs(paired(paired(hashed, 1, F.xxhash64), 2, F.xxhash64), GRAM)
    placed = F.transform(grams, lambda gram, at: gram.bitwiseAND(F.lit(~last)).bitwiseOR(F.lit(last) - (at + before) % last))
    return F.array_distinct(full_runs(paired(paired(placed, 1, F.least), 2, F.least), WINDOW))


def selected(text: Column) -> Column:
    """Selected hashes in text order as ``array<long>``, with their positions in the low bits."""
    text = F.coalesce(text, F.lit(""))

    def with_characters(found: Column) -> Column:
        count = F.size(found)
        share = F.lit(SHARES) * F.pow(F.lit(SHORT) / F.greatest(count, F.lit(SHORT)), F.lit(3))
        fine = F.filter(winnowed(F.split(F.regexp_replace(text, SPACE + "+", ""), ""), count),
                        lambda x: F.pmod(F.xxhash64(F.shiftright(x, POSITION_BITS)), F.lit(SHARES)) < share)
        return F.when(count < FADED, F.concat(winnowed(found, F.lit(0)), fine)).otherwise(winnowed(found, F.lit(0)))

    return let(units(text), with_characters)


def fingerprint(text: Column) -> Column:
    """``array<struct<position:long,hash:long>>``: selected hashes and the positions of their first words.

    Null counts as empty. Positions count words, and each character of unspaced scripts and
    over-long words; those of a short text's runs of characters follow its words. They repeat
    after 16.7 million.
    """
    last = (1 << POSITION_BITS) - 1
    return F.transform(selected(text), lambda x: F.struct((F.lit(last) - x.bitwiseAND(F.lit(last))).alias("position"),
                                                          F.shiftright(x, POSITION_BITS).alias("hash")))


def hashes(picked: Column) -> Column:
    """The distinct selected hashes without their positions."""
    return F.array_distinct(F.transform(picked, lambda x: F.shiftright(x, POSITION_BITS)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes in two sets of hashes, from 0 to 1."""
    return 2 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))


def following(values: DataFrame, name: str, bits: int) -> DataFrame:
    """``(name, next)`` for distinct integers of so many bits; null after the last.

    Values are ordered within groups that share all but 16 bits, and the groups in the
    same way, so no task orders more than 65,536 values.
    """
    if bits <= 16:
        return values.withColumn("next", F.lead(name).over(Window.orderBy(name)))
    upper = f"{name}_upper"
    grouped = values.withColumn(upper, F.shiftright(name, 16))
    first = grouped.groupBy(upper).agg(F.min(name).alias("_first"))
    after = (following(first.select(upper), upper, bits - 16)
             .join(first.select(F.col(upper).alias("next"), "_first"), "next", "left").select(upper, "_first"))
    inside = Window.partitionBy(upper).orderBy(name)
    return (grouped.withColumn("next", F.lead(name).over(inside)).join(after, upper)
            .select(name, F.coalesce("next", "_first").alias("next")))


def with_next(documents: DataFrame, key: str, text: str, derived: dict[str, Column]) -> DataFrame:
    """Add ``derived`` columns, and the text and derived columns of the next document as ``next_*``.

    Documents are ordered by their integer key; the first follows the last. Neighbours are
    brought together in small groups, to which the first document of the next group is sent
    as well, so each text is shuffled once. A document without a key has no next document.
    Of equal keys, each row but the last is followed by another row of that key.
    """
    group = F.shiftright(key, NEIGHBOUR_BITS)
    rows = documents.withColumn(key, F.col(key).cast("long"))
    first = stored_table(rows.filter(F.col(key).isNotNull()).groupBy(group.alias("_group")).agg(F.min(key).alias("_first")), "groups")
    start = first.agg(F.min("_group")).first()[0]
    guests = (following(first.select("_group"), "_group", 64 - NEIGHBOUR_BITS)
              .select(F.col("_group").alias("_guest_of"), F.coalesce("next", F.lit(start)).alias("_group"))
              .join(first, "_group").select(F.col("_first").alias(key), "_guest_of"))
    own = F.struct(F.coalesce(group, F.xxhash64(text)).alias("_group"), F.lit(False).alias("_guest"))
    guest = F.when(F.col("_guest_of").isNotNull(), F.struct(F.col("_guest_of").alias("_group"), F.lit(True).alias("_guest")))
    dealt = (rows.join(guests, key, "left").withColumn("_place", F.explode(F.array_compact(F.array(own, guest))))
             .withColumn("_lone", F.col(key).isNull()).select("*", "_place.*").drop("_place", "_guest_of")
             .repartition("_group", "_lone").withColumns(derived))
    neighbours = Window.partitionBy("_group", "_lone").orderBy("_guest", key)
    for name in (text, *derived):
        dealt = dealt.withColumn(f"next_{name}", F.when(~F.col("_lone"), F.lead(name).over(neighbours)))
    return dealt.filter("NOT _guest").drop("_group", "_guest", "_lone")

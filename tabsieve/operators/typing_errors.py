"""Finding texts that are one typing error apart, without comparing all pairs.

Two texts are one edit apart exactly if they agree once a character is taken
out of the longer one, or out of both at the same place. Every text is spread
into those shortened forms, and one equality join finds the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = 0


def _without(text: Column, place: Column) -> Column:
    """The text without its character at a 1-based place."""
    return F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1))


def _forms(text: str, shortened_role: str, whole_role: str) -> Column:
    """Hashes of a text and its shortened forms, each with the edit and place at which another text may equal it."""
    c = F.col(text)
    places = F.when(F.length(c) > 0, F.sequence(F.lit(1), F.length(c))).otherwise(F.array().cast("array<int>"))

    def form(value: Column, edit: str, place: Column) -> Column:
        return F.struct(F.xxhash64(value, F.lit(edit), place).alias("form"), F.lit(edit).alias("edit"))

    replaced = F.transform(places, lambda i: form(_without(c, i), "replace", i))
    shortened = F.transform(places, lambda i: form(_without(c, i), shortened_role, F.lit(WHOLE)))
    return F.array_distinct(F.concat(replaced, shortened, F.array(form(c, whole_role, F.lit(WHOLE)))))


def one_edit_apart(wrong: DataFrame, right: DataFrame) -> DataFrame:
    """``(wrong, right, edit)`` for each pair of texts where one edit turns ``wrong`` into ``right``.

    Both tables have one column of distinct, non-null texts. ``edit`` is 'insert',
    'remove' or 'replace'. Texts of a length that no text of the other side comes near
    are left out before they are spread; the table of lengths has one row for each length.
    """
    wrong, right = wrong.toDF("wrong"), right.toDF("right")
    lengths = wrong.select(F.length("wrong").alias("n")).distinct()
    near = lengths.select(F.explode(F.array(F.col("n") - 1, F.col("n"), F.col("n") + 1)).alias("n")).distinct()
    right = right.join(near, F.length("right") == F.col("n"), "left_semi")
    left_forms = wrong.select("wrong", F.inline(_forms("wrong", "remove", "insert")))
    right_forms = right.select("right", F.inline(_forms("right", "insert", "remove")))
    # Spark estimates the size of the texts, not of their many forms, and would broadcast them.
    pairs = left_forms.hint("merge").join(right_forms, ["form", "edit"]).where("wrong <> right")
    # Equal hashes of different forms are possible, so every pair is confirmed.
    return pairs.where(F.levenshtein("wrong", "right", 1) == 1).select("wrong", "right", "edit")

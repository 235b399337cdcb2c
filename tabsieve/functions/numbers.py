"""Exact decimals from number texts, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, is_number


def exact_decimal(c: str | Column, whole: int = 12, fraction: int = 4) -> Column:
    """The value of a number text, or NULL unless it is one that needs at most so many digits.

    ``whole`` and ``fraction`` bound the digits before and after the point. The value
    counts, not its spelling: ``1e3``, ``0001.50000`` and ``.5`` all have few digits. The
    digits are moved as text, so nothing is rounded on the way. The type is
    ``decimal(38, fraction)``, so that sums stay exact.
    """
    text = col_of(c)
    kind = f"decimal(38,{fraction})"
    mantissa = F.regexp_replace(text, "^[+-]|[eE][\\s\\S]*", "")
    before = F.substring_index(mantissa, ".", 1)
    digits = F.replace(mantissa, F.lit("."), F.lit(""))
    leading = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
    value = F.btrim(digits, F.lit("0"))
    exponent = F.coalesce(F.nullif(F.regexp_extract(text, "[eE]([+-]?[0-9]+)", 1), F.lit("")), F.lit("0")).try_cast("bigint")
    point = F.length(before) - leading + exponent
    fits = (point <= whole) & (F.length(value) - point <= fraction)
    sign = F.when(text.startswith("-"), "-").otherwise("")
    number = F.concat(sign, value, F.lit("E"), (point - F.length(value)).cast("string")).try_cast(kind)
    return F.when(is_number(text), F.when(value == "", F.lit(0).cast(kind)).when(fits, number))

"""Column functions for text cells: trimming, splitting, counting and case."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The space characters a cell is trimmed of: U+0020, U+00A0, U+1680,
# U+2000-U+200A, U+202F, U+205F and U+3000. Tabs and carriage returns stay.
CELL_SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Every character Python's str.isspace() accepts: tab, LF, VT, FF, CR,
# U+001C-U+001F, space, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction or a bare
# fraction, and an optional exponent. A line end after it is not part of a number,
# but "$" would allow one.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?(?![\s\S])"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ztrim(c: str | Column) -> Column:
    """Trim the cell space characters from both ends (NULL stays NULL)."""
    return F.btrim(col_of(c), F.lit(CELL_SPACES))


def clean_cell(c: str | Column) -> Column:
    """Trimmed text with NULL as ''."""
    return F.coalesce(ztrim(c), F.lit(""))


def strip_whitespace(c: str | Column) -> Column:
    """Trim every Unicode white-space character from both ends, as str.strip() does."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def is_blank_text(c: str | Column) -> Column:
    """True when the text holds only white space (or nothing)."""
    return strip_whitespace(c) == ""


def java_literal(text: str) -> str:
    """A Java regex that matches ``text`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def split_literal(c: str | Column, sep: str) -> Column:
    """Split on a literal, possibly multi-character separator, keeping empty fields."""
    if not sep:
        raise ValueError("separator must not be empty")
    return F.split(col_of(c), java_literal(sep), -1)


def field(parts: Column, i: int) -> Column:
    """The i-th (0-based) element, NULL past the end."""
    return F.get(parts, F.lit(i))


def count_occurrences(c: str | Column, needle: str) -> Column:
    """Non-overlapping occurrences of ``needle``, found left to right."""
    if needle == "":
        return F.lit(0).cast("bigint")
    c = col_of(c)
    removed = F.length(c) - F.length(F.replace(c, F.lit(needle), F.lit("")))
    return (removed / F.lit(len(needle))).cast("bigint")


# Characters whose full upper case is longer than one character, with their
# one-to-one form: sharp s has a capital, Greek letters with iota a title case,
# and the others (ligatures, letters with a mark) none, so they stay.
_UPPER_FIXES = {c: c.title() if len(c.title()) == 1 else c for c in map(chr, range(0x10000)) if len(c.upper()) > 1} | {"ß": "ẞ"}
# Private characters that stand for them while the rest is upper-cased.
_HELD = "".join(chr(0xF0000 + i) for i in range(len(_UPPER_FIXES)))

# Characters whose Java lower-case form differs from the one-to-one Unicode
# mapping: dotted capital I lower-cases to i, and capital sigma always to small sigma.
_LOWER_FIXES = {"İ": "i", "Σ": "σ"}


def unicode_upper(c: str | Column) -> Column:
    """Upper case, one character to one character."""
    held = F.upper(F.translate(col_of(c), "".join(_UPPER_FIXES), _HELD))
    return F.translate(held, _HELD, "".join(_UPPER_FIXES.values()))


def unicode_lower(c: str | Column) -> Column:
    """Lower case, one character to one character."""
    src = "".join(_LOWER_FIXES)
    dst = "".join(_LOWER_FIXES.values())
    return F.lower(F.translate(col_of(c), src, dst))


def any_nonblank(cols: list[str]) -> Column:
    """True when at least one of the (already cleaned) columns is not ''."""
    return reduce(or_, [F.col(c) != "" for c in cols])


def is_number(c: str | Column) -> Column:
    return col_of(c).rlike(NUMBER_PATTERN)

"""Sheet and column names: positional codes, safe sheet names and file base names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of, strip_whitespace

LETTERS = "abcdefghijklmnopqrstuvwxyz"
MAX_SHEET_NAME = 31
DEFAULT_SHEET = "Sheet"
# Names a workbook reserves; a sheet may not be called so.
RESERVED_NAMES = ("历史记录",)
RESERVED_LOWER = ("history",)
# Characters a sheet name may not hold; each becomes '_'.
ILLEGAL_SHEET_CHARS = "\\/:*?[]"


def sheet_letters(idx: str | Column) -> Column:
    """Spreadsheet-style letters of a 0-based int index: 0 'a', 25 'z', 26 'aa', 27 'ab'."""
    i = col_of(idx).cast("bigint")
    out, before = F.lit(""), 0
    for length in range(1, 8):  # seven letters cover every int
        digits = [F.floor((i - before) / 26**d) % 26 for d in reversed(range(length))]
        out = F.when(i >= before, F.concat(*[F.substr(F.lit(LETTERS), (d + 1).cast("int"), F.lit(1)) for d in digits])).otherwise(out)
        before += 26**length
    return out


def auto_names(idx: str | Column, width: str | Column) -> Column:
    """``letters + N`` for N = 1..width."""
    letters = sheet_letters(idx)
    return F.transform(F.array_repeat(F.lit(0), col_of(width).cast("int")),
                       lambda _x, i: F.concat(letters, (i + 1).cast("string")))


def sanitize_sheet_name(name: str | Column, default: str = DEFAULT_SHEET) -> Column:
    """A name a workbook accepts: trimmed, no illegal characters, no outer quotes, not reserved, 31 chars."""
    n = col_of(name)
    s = strip_whitespace(n)
    s = F.translate(s, ILLEGAL_SHEET_CHARS, "_" * len(ILLEGAL_SHEET_CHARS))
    s = F.regexp_replace(s, "^'+|'+$", "")
    reserved = s.isin(*RESERVED_NAMES) | F.lower(s).isin(*RESERVED_LOWER)
    s = F.when(reserved, F.concat(F.lit("_"), s)).otherwise(s)
    s = F.substr(s, F.lit(1), F.lit(MAX_SHEET_NAME))
    blank = n.isNull() | (strip_whitespace(n) == "")
    return F.when(blank | (s == ""), F.lit(default)).otherwise(s)


def file_base_name(path: str | Column) -> Column:
    """The file name without folders and without the text from its last '.'."""
    name = F.regexp_extract(col_of(path), r"([^/\\]*)$", 1)
    return F.regexp_replace(name, r"\.[^.]*$", "")


def promoted_names(header: str | Column) -> Column:
    """Header texts as column names: '' at position N is 'col_N'; a repeat gets '_k'."""
    h = col_of(header)
    filled = F.transform(h, lambda x, i: F.when(x == "", F.concat(F.lit("col_"), (i + 1).cast("string"))).otherwise(x))

    def rename(x, i):
        before = F.size(F.filter(F.slice(filled, 1, i), lambda y: y == x))
        return F.when(before > 0, F.concat(x, F.lit("_"), before.cast("string"))).otherwise(x)

    return F.transform(filled, rename)

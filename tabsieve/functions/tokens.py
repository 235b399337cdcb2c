"""Phone numbers and their salted tokens, as Column expressions (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col_of

# Token alphabet: the digits, then upper-case, then lower-case ASCII letters.
TOKEN_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
TOKEN_LENGTH = 10

# A valid mobile number: 11 ASCII digits starting with 1.
MOBILE_PATTERN = r"^1[0-9]{10}$"


def digits_only(c: str | Column) -> Column:
    """Keep only Unicode decimal digits (full-width ones included)."""
    return F.regexp_replace(col_of(c), r"[^\p{Nd}]", "")


def normalize_mobile(c: str | Column) -> Column:
    """The 11-digit number, or NULL when the digits do not form one."""
    return F.nullif(F.regexp_extract(digits_only(c), MOBILE_PATTERN, 0), F.lit(""))


def salted_token(number: str | Column, salt: str, alphabet: str = TOKEN_ALPHABET) -> Column:
    """Ten characters from the MD5 of ``number + salt``.

    The first 30 hex digits are cut into ten groups of three; each group's
    value modulo the alphabet size picks one character.
    """
    digest = F.md5(F.concat(col_of(number), F.lit(salt)))
    size = len(alphabet)

    def char_at(i: Column) -> Column:
        group = F.conv(F.substr(digest, i * 3 + 1, F.lit(3)), 16, 10).cast("int")
        return F.substr(F.lit(alphabet), group % size + 1, F.lit(1))

    # The digest appears once in the expression, so filters the optimizer
    # derives from it stay cheap.
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(TOKEN_LENGTH - 1)), char_at), "")

"""Content-hash surrogate keys and the text cleaning the warehouse merge applies.

A key is the integer written by the first 20 hex digits (80 bits) of the MD5
of the value's UTF-8 bytes.  80 bits do not fit a long, so the key is built
from two 40-bit halves in ``decimal(38,0)``; a single ``conv`` of 20 digits
would overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_TYPE = "decimal(38,0)"

# 2**40: the weight of the high 10 hex digits.
_HALF = 1099511627776

# The two quote characters the merge strips from every loaded string.
QUOTES = "'\""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: Column | str) -> Column:
    """80-bit MD5 key of a string column as ``decimal(38,0)``; null gives null."""
    digest = F.md5(_col(c).cast("string"))
    hi = F.conv(F.substring(digest, 1, 10), 16, 10).cast("decimal(13,0)")
    lo = F.conv(F.substring(digest, 11, 10), 16, 10).cast("decimal(13,0)")
    return (hi * F.lit(_HALF).cast("decimal(13,0)") + lo).cast(KEY_TYPE)


def concat_key(*parts: Column | str) -> Column:
    """Key of the parts joined with no separator; null when any part is null.

    ``concat`` (not ``concat_ws``) is used on purpose: ``concat_ws`` skips nulls
    and would give a key to a half-missing pair.
    """
    return surrogate_key(F.concat(*[_col(p).cast("string") for p in parts]))


def clean(c: Column | str) -> Column:
    """Missing text becomes '' and both quote characters are removed."""
    return F.translate(F.coalesce(_col(c).cast("string"), F.lit("")), QUOTES, "")

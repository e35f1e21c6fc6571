"""Parsing of landed text: money, ratings, channel list literals, dates and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# A channel list literal: [] or a comma-separated list of single- or
# double-quoted strings, blanks allowed around items and commas.
_QUOTED = r"""(?:'[^']*'|"[^"]*")"""
CHANNEL_LIST_PATTERN = r"^\[\s*(?:" + _QUOTED + r"\s*(?:,\s*" + _QUOTED + r"\s*)*,?\s*)?\]$"
CHANNEL_ITEM_PATTERN = _QUOTED

# A decimal number: optional sign, digits, optional point and digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

COLOUR_ID_LENGTH = 36

# Marks the end of a text that is wrapped to check it.
_END_KEY = "end of checked text"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json(c: Column | str) -> Column:
    """Whether a text is exactly one JSON value; repeated keys are allowed.

    Spark's JSON readers stop at the end of the first value.  So the text is put
    before a last field of an object: that field is found only if the text ends
    where its value does."""
    wrapped = F.concat(F.lit('{"text":'), _col(c), F.lit(f',"{_END_KEY}":1}}'))
    return F.coalesce(F.json_object_keys(wrapped) == F.array(F.lit("text"), F.lit(_END_KEY)), F.lit(False))


def money(c: Column | str) -> Column:
    """A landed float amount rounded half up to ``decimal(18,2)``.

    The double goes through its shortest decimal text (Spark's double to
    decimal cast), so 254.91000000000003 gives 254.91 and 2.675 gives 2.68.
    """
    exact = _col(c).try_cast("decimal(38,10)")
    return F.round(exact, 2).try_cast(MONEY_TYPE)


def round_int(c: Column | str) -> Column:
    """A landed float amount rounded half up to an integer."""
    return F.round(_col(c).try_cast("decimal(38,10)"), 0).try_cast("int")


def parse_rating(c: Column | str) -> Column:
    """First whitespace-separated word as ``decimal(18,2)``; null if not a number."""
    word = F.regexp_extract(_col(c), r"^\s*(\S+)", 1)
    numeric = F.when(word.rlike(NUMBER_PATTERN), word)
    return F.round(numeric.try_cast("decimal(38,18)"), 2).try_cast(MONEY_TYPE)


def parse_channels(c: Column | str) -> Column:
    """A list literal such as ``['App', "Web"]`` as ``array<string>``.

    Items keep their text exactly and in order, repeats included; ``[]`` gives
    an empty array and anything that is not a list of quoted strings gives null.
    """
    text = _col(c)
    items = F.regexp_extract_all(text, F.lit(CHANNEL_ITEM_PATTERN), 0)
    unquoted = F.transform(items, lambda x: F.substring(x, 2, F.length(x) - 2))
    return F.when(text.rlike(CHANNEL_LIST_PATTERN), unquoted)


def valid_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` text naming a real calendar day as a date, else null."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def date_text_parts(c: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day as the last three '-'-separated pieces of a text.

    A piece that is not all digits gives null, as does text with fewer than
    three pieces.
    """
    pieces = F.split(_col(c), "-")
    n = F.size(pieces)

    def piece(back: int) -> Column:
        p = F.when(n >= 3, F.element_at(pieces, -back))
        return F.when(p.rlike(r"^[0-9]+$"), p.try_cast("int"))

    return piece(3), piece(2), piece(1)


def colour_id(uid: Column | str) -> Column:
    """The colourway id: the last 36 characters of a uid (all of it if shorter)."""
    return F.right(_col(uid), F.lit(COLOUR_ID_LENGTH))

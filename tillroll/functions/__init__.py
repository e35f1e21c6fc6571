"""Column expressions shared by every job.  All are native Spark expressions,
so they stay inside whole-stage code generation."""

from tillroll.functions.keys import clean, concat_key, surrogate_key
from tillroll.functions.parsing import (
    colour_id,
    date_text_parts,
    money,
    parse_channels,
    parse_rating,
    round_int,
    valid_date,
)

__all__ = [
    "clean",
    "colour_id",
    "concat_key",
    "date_text_parts",
    "money",
    "round_int",
    "valid_date",
]

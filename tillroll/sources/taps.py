"""Tap logs: JSON lines with a date, a user id and screen coordinates.

A line is kept when it is a JSON object whose ``date`` is a yyyy-MM-dd string
naming a real day and whose ``user_id`` is a JSON integer.  Coordinates are
doubles, null when missing, null or not a number; extra keys are ignored.
Every other line goes to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import is_json, valid_date
from tillroll.sources.csv_files import write_csv

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")

TAP_CSV_COLUMNS = ("user_id", "x_coordinate", "y_coordinate", "year", "month", "day")


TAP_FIELDS = "date variant, user_id variant, x_coordinate variant, y_coordinate variant"


def _type_of(field: str):
    return F.schema_of_variant(f"_tap.{field}")


def _number(field: str):
    kind = _type_of(field)
    is_number = F.lit(False)
    for p in _NUMBER_PREFIXES:
        is_number = is_number | kind.startswith(p)
    return F.when(is_number, F.try_variant_get(f"_tap.{field}", "$", "double"))


def parse_taps(taps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable taps with year, month and day; quarantined lines)."""
    doc = taps.withColumn("_tap", F.from_json("raw", TAP_FIELDS))
    is_object = is_json("raw") & F.json_object_keys("raw").isNotNull()
    date_text = F.when(_type_of("date") == "STRING", F.try_variant_get("_tap.date", "$", "string"))
    day = valid_date(date_text)
    user = F.when(_type_of("user_id").isin(*_INTEGER_TYPES), F.try_variant_get("_tap.user_id", "$", "bigint"))
    checked = doc.withColumns({"_ok_obj": is_object, "_day": day, "_user": user})
    ok = F.col("_ok_obj") & F.col("_day").isNotNull() & F.col("_user").isNotNull()
    good = checked.where(ok).select(
        "source_file",
        "line_no",
        F.col("_user").alias("user_id"),
        _number("x_coordinate").alias("x_coordinate"),
        _number("y_coordinate").alias("y_coordinate"),
        F.year("_day").alias("year"),
        F.month("_day").alias("month"),
        F.dayofmonth("_day").alias("day"),
    )
    bad = checked.where(~ok).select("source_file", "line_no", "raw")
    return good, bad


def write_taps_csv(good: DataFrame, path: str) -> None:
    """Readable taps as CSV with a header."""
    write_csv(good.select(*TAP_CSV_COLUMNS), path)

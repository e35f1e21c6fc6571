"""Catalog snapshot files: typed reading of landed rows, and snapshot writers.

A snapshot file is named ``catalog_<ddMMMyyyy_HHmm>.csv``; the label is the
crawl's run time with the month in upper-case English.  Path order is not time
order, which is why merges order by path explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.parsing import money, parse_channels, parse_rating
from tillroll.sources.csv_files import read_csv, write_csv

# The landed catalog row layout (file path, index, then the 44 catalog columns).
CATALOG_ROW_DDL = (
    "source_file string, row_idx bigint, uid string, cloud_prod_id string, product_id string, "
    "short_id string, color_num int, title string, subtitle string, category string, "
    "product_type string, currency string, full_price double, current_price double, sale boolean, "
    "top_color string, channel string, short_description string, rating string, customizable boolean, "
    "extended_sizing boolean, in_stock boolean, coming_soon boolean, best_seller boolean, "
    "excluded boolean, gift_card boolean, jersey boolean, launch boolean, member_exclusive boolean, "
    "nba boolean, nfl boolean, sustainable boolean, label string, prebuild_id string, prod_url string, "
    "color_id string, color_description string, color_full_price double, color_current_price double, "
    "color_discount boolean, color_best_seller boolean, color_in_stock boolean, "
    "color_member_exclusive boolean, color_new boolean, color_label string, color_image_url string"
)

SNAPSHOT_LABEL_PATTERN = r"(\d{2}[A-Za-z]{3}\d{4}_\d{4})\.csv$"
UID_LENGTH = 72
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")


def snapshot_label(source_file: Column | str) -> Column:
    """The ``ddMMMyyyy_HHmm`` part of a snapshot file name ('' when absent)."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, SNAPSHOT_LABEL_PATTERN, 1)


def snapshot_date(source_file: Column | str) -> Column:
    """The day named by a snapshot label (English month, any case)."""
    label = snapshot_label(source_file)
    return F.try_to_date(F.substring(label, 1, 9), "ddMMMyyyy")


def run_label(ts: Column | str) -> Column:
    """A landing or run time as a snapshot label, e.g. ``31MAR2023_2120``."""
    day, minute = time_part(ts, 9, 2), F.concat(time_part(ts, 12, 2), time_part(ts, 15, 2))
    month = F.element_at(F.array(*map(F.lit, MONTHS)), time_part(ts, 6, 2).cast("int"))
    return F.concat(day, month, time_part(ts, 1, 4), F.lit("_"), minute)


def time_part(ts: Column | str, start: int, length: int) -> Column:
    """Characters of a time written ``yyyy-MM-dd HH:mm:ss``: its own, in no time zone."""
    return F.substring((F.col(ts) if isinstance(ts, str) else ts).cast("string"), start, length)


def channel_literal(channels: Column | str) -> Column:
    """An ``array<string>`` written as a list literal such as ``['App', 'Web']``;
    items holding a single quote are written in double quotes."""
    c = F.col(channels) if isinstance(channels, str) else channels
    quoted = F.transform(
        c, lambda x: F.when(F.instr(x, "'") > 0, F.concat(F.lit('"'), x, F.lit('"'))).otherwise(F.concat(F.lit("'"), x, F.lit("'")))
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def typed_catalog(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed catalog rows typed: channel lists parsed, rating and prices as
    decimals.  Rows with a malformed uid or channel text go to the quarantine
    (source_file, row_idx, reason)."""
    uid_ok = (F.length("uid") == UID_LENGTH) & (F.col("uid") == F.concat("cloud_prod_id", "color_id"))
    uid_ok = F.coalesce(uid_ok, F.lit(False))
    parsed = parse_channels("channel")
    checked = rows.withColumns({"_uid_ok": uid_ok, "_channels": parsed})
    # A missing channel stays null; text that is not a list literal is rejected.
    chan_ok = F.col("channel").isNull() | F.col("_channels").isNotNull()
    good = checked.where(F.col("_uid_ok") & chan_ok).withColumns(
        {
            "channel": F.col("_channels"),
            "rating": parse_rating("rating"),
            "full_price": money("full_price"),
            "current_price": money("current_price"),
            "color_full_price": money("color_full_price"),
            "color_current_price": money("color_current_price"),
        }
    ).drop("_uid_ok", "_channels")
    bad = checked.where(~(F.col("_uid_ok") & chan_ok)).select(
        "source_file",
        "row_idx",
        F.when(~F.col("_uid_ok"), F.lit("bad_uid")).otherwise(F.lit("bad_channel")).alias("reason"),
    )
    return good, bad


def read_catalog_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed catalog CSV below ``root``, with ``source_file`` set to each file's path."""
    df = read_csv(spark, root, CATALOG_ROW_DDL.removeprefix("source_file string, "), recursiveFileLookup="true", pathGlobFilter="*.csv")
    return df.select(F.col("_metadata.file_path").alias("source_file"), *df.columns)


def write_snapshots(rows: DataFrame, root: str, mode: str = "errorifexists") -> None:
    """Catalog rows as CSV under ``snapshot=<label>`` folders."""
    labelled = rows.withColumn("snapshot", snapshot_label("source_file"))
    write_csv(labelled, root, mode=mode, partition_by=["snapshot"])


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows back from ``write_snapshots`` output, with ``snapshot``."""
    df = read_csv(spark, root, CATALOG_ROW_DDL, basePath=root, recursiveFileLookup="false")
    return df.withColumn("snapshot", F.regexp_extract(F.col("_metadata.file_path"), r"snapshot=([^/]+)/", 1))


def write_by_category(rows: DataFrame, root: str, group: str = "source_file", mode: str = "errorifexists") -> None:
    """Rows of each snapshot split into one folder per category.

    The folder names carry the snapshot and category; the category text is
    also kept inside the files, exactly as landed.
    """
    split = rows.withColumns({"snapshot_file": F.col(group), "category_folder": F.col("category")})
    write_csv(split, root, mode=mode, partition_by=["snapshot_file", "category_folder"])


def read_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Catalog rows back from the per-category folders."""
    return read_csv(spark, root, CATALOG_ROW_DDL, basePath=root)

"""Sales generation: expand a catalog into daily tickets.

Every random draw is a hash of (seed, uid, day, ticket number, purpose), so the
same parameters give the same rows whatever the partitioning or retry.  Each
(uid, day) pair sells with probability ``1/chance``; a selling pair has
``min_sales..max_sales`` tickets, each with quantity 1..5 and a ticket number
1..``max_ticket``.  The calendar is an explode of the date range on each
catalog row (a generator, not a join).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordering import first_rows

DEFAULT_FIRST_DAY = dt.date(2023, 1, 1)
DEFAULT_LAST_DAY = dt.date(2023, 3, 31)
MAX_TICKET = 1_000_000

_UNIT = float(2**53)


def _uniform(seed: int, purpose: str, *cols: Column) -> Column:
    """A deterministic draw in [0, 1) from the hash of the inputs."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *cols)
    return F.pmod(h, F.lit(2**53)).cast("double") / F.lit(_UNIT)


def _uniform_int(seed: int, purpose: str, low: int, high: int, *cols: Column) -> Column:
    """A deterministic integer drawn uniformly from low..high."""
    span = high - low + 1
    return (F.lit(low) + F.floor(_uniform(seed, purpose, *cols) * F.lit(span))).cast("int")


def catalog_calendar(uids: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every row of ``uids`` paired with every day from first to last (both
    included); a reversed range gives no days."""
    if last_day < first_day:
        return uids.withColumn("day", F.lit(None).cast("date")).where(F.lit(False))
    days = F.sequence(F.lit(first_day), F.lit(last_day), F.expr("interval 1 day"))
    return uids.withColumn("day", F.explode(days))


def first_catalog_rows(catalog: DataFrame) -> DataFrame:
    """The first row per uid in load order: the price source for generation."""
    return first_rows(catalog.select("source_file", "row_idx", "uid", "currency", "current_price"), ["uid"])


def generate_sales(
    catalog: DataFrame,
    first_day: dt.date = DEFAULT_FIRST_DAY,
    last_day: dt.date = DEFAULT_LAST_DAY,
    min_sales: int = 1,
    max_sales: int = 1,
    chance: int = 2,
    seed: int = 0,
    max_ticket: int = MAX_TICKET,
) -> DataFrame:
    """Tickets for every (uid, day) of one catalog row per uid.

    ``catalog`` holds uid, currency and current_price (one row per uid).
    """
    if min_sales < 0 or max_sales < min_sales or chance < 1:
        raise ValueError("need 0 <= min_sales <= max_sales and chance >= 1")
    pairs = catalog_calendar(catalog.select("uid", "currency", "current_price"), first_day, last_day)
    uid, day = F.col("uid"), F.col("day").cast("string")
    sells = _uniform(seed, "sell", uid, day) < F.lit(1.0 / chance)
    count = _uniform_int(seed, "count", min_sales, max_sales, uid, day)
    selling = pairs.where(sells).withColumn("_n", count)
    tickets = selling.select("*", F.posexplode(F.array_repeat(F.lit(0), F.col("_n"))).alias("_t", "_z"))
    t = F.col("_t")
    quantity = _uniform_int(seed, "quantity", 1, 5, uid, day, t)
    number = _uniform_int(seed, "ticket", 1, max_ticket, uid, day, t)
    digits = len(str(max_ticket)) if max_ticket > 9_999_999 else 7
    return tickets.select(
        F.concat(F.date_format("day", "yyyyMMdd"), F.lpad(number.cast("string"), digits, "0")).cast("bigint").alias("ticket_id"),
        "uid",
        "currency",
        F.round(F.col("current_price").try_cast("decimal(38,10)") * quantity, 2).try_cast("decimal(18,2)").alias("sales"),
        quantity.alias("quantity"),
        F.col("day").alias("date"),
    )

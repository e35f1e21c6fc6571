"""Catalog snapshots over time: prices, listing periods and product versions.

Each landed catalog file is one snapshot, dated by the label in its name.  The
warehouse keeps the first row that it loads for a key; these operators show
what later snapshots say.  Windows run over the snapshots of one key, whose
number doesn't grow with the rows in a file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import colour_id, money, valid_date
from tillroll.operators import warehouse as wh
from tillroll.operators.ordering import LOAD_ORDER, first_rows
from tillroll.sources.catalog_files import snapshot_date, snapshot_label

SNAPSHOT_ORDER = ("snapshot_at", "source_file")


def snapshot_time(source_file: Column | str = "source_file") -> Column:
    """The time in a snapshot's file name as written, in no time zone; null if there is none."""
    clock = F.right(snapshot_label(source_file), F.lit(4))
    text = F.concat(snapshot_date(source_file).cast("string"), F.lit(" "), F.left(clock, F.lit(2)), F.lit(":"), F.right(clock, F.lit(2)))
    return text.try_cast("timestamp_ntz")


def latest_before(events: DataFrame, states: DataFrame, key: str, time: str, order: Sequence[str]) -> DataFrame:
    """Each event with the latest state of its key whose ``time`` is not after the event's.

    ``order`` tells the later of a key's states of one time.  The state is added
    as the struct ``state``, null if there is none, as for a null key.  Both
    sides meet in one window per key, so no event is joined with all earlier states."""
    marked = states.where(F.col(key).isNotNull()).select(F.col(key), F.col(time), F.struct(*order, *[c for c in states.columns if c not in (key, time, *order)]).alias("state"))
    both = events.withColumn("_event", F.lit(True)).unionByName(marked, allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(time, F.col("_event").asc_nulls_first(), *[F.col("state")[c] for c in order]).rowsBetween(Window.unboundedPreceding, 0)
    return both.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("_event").drop("_event")


def colour_price_history(snapshots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each colourway's price in every snapshot that lists it, beside the one before and the warehouse's.

    ``catalog`` holds the rows that the warehouse is loaded from."""
    rows = snapshots.select(*LOAD_ORDER, colour_id("uid").alias("color_id"), money("color_current_price").alias("current_price"))
    prices = first_rows(rows, ["color_id", "source_file"], order=["row_idx"], columns=["color_id", "source_file", "current_price"])
    before = Window.partitionBy("color_id").orderBy(*SNAPSHOT_ORDER)
    history = prices.withColumn("snapshot_at", snapshot_time()).withColumn("previous_price", F.lag("current_price").over(before))
    kept = wh.dim_color(catalog, columns=("id", "current_price")).select(F.col("id").alias("_id"), F.col("current_price").alias("warehouse_price"))
    return history.join(kept, F.col("color_id") == F.col("_id"), "left").select(
        "color_id", "source_file", "snapshot_at", "current_price", "previous_price", "warehouse_price",
        (~F.col("current_price").eqNullSafe(F.col("warehouse_price"))).alias("differs"),
    )


def sales_at_price_in_force(catalog: DataFrame, tickets: DataFrame) -> DataFrame:
    """What the tickets of each colourway billed under each catalog price, against that price.

    A sale's price is that of the latest snapshot that lists the colourway and
    is dated on the sale day or earlier.  Tickets are summed per colourway and
    day first, so a colourway with many sales is a row per day."""
    valid = tickets.withColumn("day", valid_date("sale_date")).where(F.col("day").isNotNull())
    sold = first_rows(valid, ["ticket_id", "sale_date"], columns=["uid", "day", "quantity", "sales"])
    both = F.col("quantity").isNotNull() & F.col("billed").isNotNull()
    per_day = sold.withColumn("billed", money("sales")).groupBy("uid", "day").agg(
        F.count("*").alias("tickets"), F.sum(F.when(both, F.col("quantity"))).alias("quantity"), F.sum(F.when(both, F.col("billed"))).alias("billed")
    )
    listed = first_rows(catalog, ["uid", "source_file"], order=["row_idx"], columns=["uid", "source_file", "current_price"])
    prices = listed.withColumn("snapshot_at", snapshot_time()).where(F.col("snapshot_at").isNotNull()).select(
        "uid", F.to_date("snapshot_at").alias("day"), *SNAPSHOT_ORDER, money("current_price").alias("unit_price")
    )
    priced = latest_before(per_day, prices, "uid", "day", SNAPSHOT_ORDER)
    summed = priced.groupBy("uid", F.col("state.source_file").alias("price_file"), F.col("state.unit_price").alias("unit_price")).agg(
        F.sum("tickets").alias("tickets"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("quantity"), F.coalesce(F.sum("billed"), F.lit(0)).cast("decimal(28,2)").alias("billed")
    )
    expected = (F.col("unit_price") * F.col("quantity")).cast("decimal(28,2)")
    return summed.withColumn("expected", expected).withColumn("difference", (F.col("billed") - F.col("expected")).cast("decimal(28,2)"))


def listing_periods(snapshots: DataFrame) -> DataFrame:
    """When each shop listed each colourway: its longest runs of consecutive snapshots."""
    shop = F.regexp_extract("source_file", r"products/([^/]+)/", 1)
    listed = snapshots.select(shop.alias("shop"), "uid", "source_file").distinct()
    in_shop = Window.partitionBy("shop").orderBy(*SNAPSHOT_ORDER)
    files = (
        listed.select("shop", "source_file").distinct().withColumn("snapshot_at", snapshot_time())
        .withColumns({"place": F.row_number().over(in_shop), "next_at": F.lead("snapshot_at").over(in_shop)})
    )
    of_colour = Window.partitionBy("shop", "uid").orderBy("place")
    # Within a run, the snapshot's place and the row's number grow together.
    runs = listed.join(files, ["shop", "source_file"]).withColumn("run", F.col("place") - F.row_number().over(of_colour))
    periods = runs.groupBy("shop", "uid", "run").agg(
        F.min(F.struct("place", "snapshot_at")).alias("first"), F.max(F.struct("place", "snapshot_at", "next_at")).alias("last"), F.count("*").alias("snapshots")
    )
    return periods.select(
        "shop", "uid", F.row_number().over(Window.partitionBy("shop", "uid").orderBy("run")).alias("period_no"),
        F.col("first.snapshot_at").alias("listed_from"), F.col("last.snapshot_at").alias("last_seen"), "snapshots", F.col("last.next_at").alias("missing_from"),
    )


def product_versions(catalog: DataFrame) -> DataFrame:
    """Every version of each product and the time from which it held until the next one."""
    values = [c for c in wh.table_schema("product_dim").fieldNames() if c != "id"]
    versions = Window.partitionBy("id").orderBy(*SNAPSHOT_ORDER)
    seen = wh.product_rows(catalog, ["id", "source_file"]).withColumns({"snapshot_at": snapshot_time(), "values": F.struct(*values)})
    before = seen.withColumns({"earlier": F.row_number().over(versions) > 1, "before": F.lag("values").over(versions)})
    changed = before.where(~F.col("earlier") | ~F.col("values").eqNullSafe(F.col("before")))
    return changed.select(
        "id", F.row_number().over(versions).alias("version"), F.col("snapshot_at").alias("valid_from"), F.lead("snapshot_at").over(versions).alias("valid_to"), *values
    )


def dropped_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets that differ from the one kept under their id, with where both first landed.

    Equal tickets are counted before those of one id are compared."""
    content = ["uid", "currency", "quantity", "sales"]
    valid = tickets.where(valid_date("sale_date").isNotNull()).withColumn("sales", money("sales"))
    distinct = valid.groupBy("ticket_id", "sale_date", *content).agg(F.min(F.struct(*LOAD_ORDER)).alias("first"), F.count("*").alias("landings"))
    kept = F.min(F.struct("first", "sales")).over(Window.partitionBy("ticket_id", "sale_date"))
    return distinct.withColumn("kept", kept).where(F.col("first") != F.col("kept.first")).select(
        "ticket_id", valid_date("sale_date").alias("sale_date"), *content, "first.source_file", "first.row_idx", "landings",
        F.col("kept.first.source_file").alias("kept_source_file"), F.col("kept.first.row_idx").alias("kept_row_idx"), F.col("kept.sales").alias("kept_sales"),
    )

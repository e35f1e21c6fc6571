"""Sales generation jobs and the end-to-end runs built on them."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.parsing import money
from tillroll.operators import generate as gen
from tillroll.operators import reports
from tillroll.plans.catalog import crawl_catalog_snapshot
from tillroll.plans.load import load_warehouse_tables, read_tables
from tillroll.session import scratch_dir
from tillroll.sources import catalog_files as cf
from tillroll.sources import sales_files as sf
from tillroll.sources.landed import catalog_rows


def catalog_calendar(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = gen.DEFAULT_FIRST_DAY,
    last_day: dt.date = gen.DEFAULT_LAST_DAY,
) -> DataFrame:
    """Every distinct catalog uid paired with every day of the range, both ends included."""
    uids = catalog_rows(spark, data_dir).select("uid").distinct()
    return gen.catalog_calendar(uids, first_day, last_day).select("uid", "day")


def _written_sales(tickets: DataFrame, output_dir: str, first_day: dt.date, last_day: dt.date, files_per_day: int = 1) -> DataFrame:
    """``tickets``, stored by day and written as one sales file a day."""
    spark = tickets.sparkSession
    stage = scratch_dir(spark, "tickets-by-day")
    tickets.hint("rebalance", F.col("date")).write.partitionBy("date").parquet(stage)
    stored = spark.read.schema(tickets.schema).parquet(stage)
    sf.write_day_files(stored, output_dir, first_day, last_day, files_per_day)
    return stored


def generate_daily_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = gen.DEFAULT_FIRST_DAY,
    last_day: dt.date = gen.DEFAULT_LAST_DAY,
    min_sales: int = 1,
    max_sales: int = 1,
    chance: int = 2,
    seed: int = 0,
    output_dir: str | None = None,
    files_per_day: int = 1,
) -> DataFrame:
    """Tickets from the first catalog row per uid, written as one file per day
    (a rewrite replaces only the days of its range).  Returns the tickets."""
    output_dir = output_dir or scratch_dir(spark, "generated-sales")
    source = gen.first_catalog_rows(catalog_rows(spark, data_dir))
    tickets = gen.generate_sales(source, first_day, last_day, min_sales, max_sales, chance, seed)
    return _written_sales(tickets, output_dir, first_day, last_day, files_per_day)


def regenerate_sales_days(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = gen.DEFAULT_FIRST_DAY,
    last_day: dt.date = gen.DEFAULT_LAST_DAY,
    again_from: dt.date = dt.date(2023, 2, 1),
    again_to: dt.date = dt.date(2023, 2, 7),
    seeds: tuple[int, int] = (0, 1),
    min_sales: int = 1,
    max_sales: int = 1,
    chance: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Generate daily sales files, generate some days again with another seed, and
    report every day's file as read back, days without tickets included."""
    output_dir = output_dir or scratch_dir(spark, "generated-sales")
    for (first, last), seed in zip(((first_day, last_day), (again_from, again_to)), seeds):
        generate_daily_sales(spark, data_dir, first, last, min_sales, max_sales, chance, seed, output_dir)
    read = sf.read_sales_files(spark, output_dir).groupBy(sf.folder_date("source_file").alias("sale_date")).agg(
        F.count("*").alias("tickets"), F.max("row_idx").alias("last_row_idx"), F.sum("quantity").alias("quantity"), F.sum(money("sales")).alias("sales")
    )
    days = gen.catalog_calendar(spark.range(1), first_day, last_day).select(F.col("day").alias("sale_date"))
    return days.join(read, "sale_date", "left").select(
        "sale_date", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) if c != "last_row_idx" else c for c in ("tickets", "last_row_idx", "quantity")),
        F.coalesce("sales", F.lit(0)).cast("decimal(28,2)").alias("sales"), F.col("sale_date").between(again_from, again_to).alias("regenerated"),
    )


def crawl_and_generate_sales(
    spark: SparkSession,
    data_dir: str,
    first_day: dt.date = gen.DEFAULT_FIRST_DAY,
    last_day: dt.date = gen.DEFAULT_LAST_DAY,
    min_sales: int = 1,
    max_sales: int = 1,
    chance: int = 2,
    seed: int = 0,
    output_dir: str | None = None,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Crawl the landed pages into a snapshot, then expand that snapshot into
    daily sales files.  Returns the generated tickets."""
    output_dir = output_dir or scratch_dir(spark, "crawler-run")
    snapshot = crawl_catalog_snapshot(spark, data_dir, output_dir=f"{output_dir}/catalog", run_time=run_time)
    tickets = gen.generate_sales(
        snapshot.select("uid", "currency", "current_price"), first_day, last_day, min_sales, max_sales, chance, seed
    )
    return _written_sales(tickets, f"{output_dir}/sales", first_day, last_day)


def _landed_catalog_from_csv(spark: SparkSession, root: str) -> DataFrame:
    return cf.read_snapshots(spark, root).drop("snapshot")


def crawl_to_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: dt.date = gen.DEFAULT_FIRST_DAY,
    last_day: dt.date = gen.DEFAULT_LAST_DAY,
    seed: int = 0,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """The whole flow: crawl, generate sales files, read both back as landed
    files, load the warehouse and answer the five reports.

    Returns the reports in one long table: report, position, key, name,
    subtitle and total.
    """
    output_dir = output_dir or scratch_dir(spark, "full-flow")
    snapshot = crawl_catalog_snapshot(spark, data_dir, output_dir=f"{output_dir}/catalog", run_time=run_time)
    tickets = gen.generate_sales(snapshot.select("uid", "currency", "current_price"), first_day, last_day, seed=seed)
    _written_sales(tickets, f"{output_dir}/sales", first_day, last_day)
    catalog = _landed_catalog_from_csv(spark, f"{output_dir}/catalog/snapshots")
    sales = sf.read_sales_files(spark, f"{output_dir}/sales")
    warehouse_dir = f"{output_dir}/warehouse"
    load_warehouse_tables(spark, catalog, sales, warehouse_dir)
    return five_reports(read_tables(spark, warehouse_dir))


def five_reports(tables) -> DataFrame:
    """The five ranking reports stacked into one long table.

    ``position`` counts from 1 within a report; within a category it is the
    product's rank there, which ties share."""
    def numbered(df: DataFrame, report: str, key: str | None, name: str | None, subtitle: str | None, total: str, ascending: bool = False) -> DataFrame:
        texts = {"key": key, "name": name, "subtitle": subtitle}
        rows = df.select("*", F.lit(report).alias("report"), *(F.col(c).cast("string").alias(f"_{t}") if c else F.lit(None).cast("string").alias(f"_{t}") for t, c in texts.items()))
        if "category_rank" in df.columns:
            position = F.col("category_rank")
        else:  # a report of a few rows
            first = F.col(total).asc_nulls_last() if ascending else F.col(total).desc_nulls_last()
            position = F.row_number().over(Window.partitionBy("report").orderBy(first, *(F.col(f"_{t}").asc_nulls_last() for t in texts)))
        return rows.select("report", position.alias("position"), *(F.col(f"_{t}").alias(t) for t in texts), F.col(total).cast("decimal(28,2)").alias("total"))

    per_category = reports.top_products_per_category(tables).withColumn("both_ids", F.concat_ws("|", F.col("category_id").cast("string"), F.col("product_id")))
    parts = [
        numbered(reports.top_products(tables), "top_products", "product", "title", None, "total_sales"),
        numbered(reports.top_categories(tables), "top_categories", "category", None, None, "sum_category_sales"),
        numbered(reports.bottom_categories(tables), "bottom_categories", "category", None, None, "sum_category_sales", ascending=True),
        numbered(reports.top_titles(tables), "top_titles", None, "title", "subtitle", "sum_product_sales"),
        numbered(per_category, "top_products_per_category", "both_ids", "product_name", "category_name", "total_sales"),
    ]
    return reduce(DataFrame.unionByName, parts)

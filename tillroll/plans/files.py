"""Sources and sinks: typed reads of landed rows, CSV and Parquet writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.keys import surrogate_key
from tillroll.functions.parsing import parse_channels, valid_date
from tillroll.operators import warehouse as wh
from tillroll.session import checkpoint_root, scratch_dir, set_aside
from tillroll.sources import catalog_files as cf
from tillroll.sources import sales_files as sf
from tillroll.sources.landed import catalog_rows, tap_events, ticket_lines
from tillroll.sources.lineage import source_lineage as lineage
from tillroll.sources.taps import parse_taps, write_taps_csv


def read_catalog_csv(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Landed catalog rows typed (channels, rating, prices); malformed rows go to the quarantine folder."""
    good, bad = cf.typed_catalog(catalog_rows(spark, data_dir))
    set_aside(bad, "catalog", quarantine_dir)
    return good


def catalog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed catalog rows the typed reader rejects, with the reason."""
    _, bad = cf.typed_catalog(catalog_rows(spark, data_dir))
    return bad


def sales_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sales rows whose sale_date is not a valid yyyy-MM-dd date."""
    _, bad = sf.typed_sales(ticket_lines(spark, data_dir))
    return bad


def tap_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tap log lines that cannot be read (not an object, bad date or user id)."""
    _, bad = parse_taps(tap_events(spark, data_dir))
    return bad


def read_sales_csv(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Landed sales rows typed, with the folder date of their file; rows with invalid dates go to the quarantine folder."""
    good, bad = sf.typed_sales(ticket_lines(spark, data_dir))
    set_aside(bad, "sales", quarantine_dir)
    return good


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed catalog and sales file with its size, index range, load rank and date."""
    return lineage(catalog_rows(spark, data_dir), ticket_lines(spark, data_dir))


def write_catalog(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Catalog rows as CSV under ``snapshot=<label>``; returns the rows read
    back per label with the declared schema."""
    output_dir = output_dir or scratch_dir(spark, "catalog-csv")
    cf.write_snapshots(catalog_rows(spark, data_dir), output_dir)
    back = cf.read_snapshots(spark, output_dir)
    return back.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"))


def write_catalog_by_category(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Writes each snapshot's rows into one folder per category; returns the rows per folder."""
    output_dir = output_dir or scratch_dir(spark, "catalog-by-category")
    cf.write_by_category(catalog_rows(spark, data_dir), output_dir)
    back = cf.read_by_category(spark, output_dir)
    return back.groupBy("source_file", "category").agg(F.count(F.lit(1)).alias("rows"))


def write_daily_sales(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Sales rows into one folder per sale day (replacing only those days);
    returns each day's row count read back from its folder."""
    output_dir = output_dir or scratch_dir(spark, "daily-sales")
    rows = ticket_lines(spark, data_dir)
    good = rows.withColumn("_day", valid_date("sale_date")).where(F.col("_day").isNotNull())
    bad = rows.where(valid_date("sale_date").isNull())
    bad.write.mode("overwrite").parquet(f"{output_dir}/_quarantine")
    sf.write_daily(good.drop("_day").withColumn("sale_date", valid_date("sale_date")), f"{output_dir}/days")
    back = spark.read.schema(
        "source_file string, row_idx bigint, ticket_id bigint, uid string, currency string, "
        "sales double, quantity int, sale_date date"
    ).options(header="true", multiLine="true", escape='"').csv(f"{output_dir}/days")
    return back.groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"))


def json_date_parts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Readable tap records with the date split; writes them as CSV with a
    header, and the unreadable lines to a quarantine."""
    output_dir = output_dir or scratch_dir(spark, "taps")
    good, bad = parse_taps(tap_events(spark, data_dir))
    checkpoint_root(spark)
    good = good.checkpoint()
    write_taps_csv(good, f"{output_dir}/csv")
    bad.write.mode("errorifexists").parquet(f"{output_dir}/quarantine")
    return good


def _channel_pairs(catalog: DataFrame, second: str) -> DataFrame:
    lists = catalog.select("source_file", "channel", "cloud_prod_id").distinct()
    members = lists.select("source_file", "cloud_prod_id", F.explode(parse_channels("channel")).alias("member"))
    if second == "member":
        return members.select("source_file", surrogate_key("member").alias("id"), F.col("member").alias("name")).distinct()
    return members.select("source_file", surrogate_key("member").alias("channel"), F.col("cloud_prod_id").alias("product")).distinct()


def publish_processed_zone(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the staged catalog and sales rows and the per-file channel
    datasets under ``processed/``; returns the rows written per dataset and
    source file."""
    output_dir = output_dir or scratch_dir(spark, "lake")
    root = f"{output_dir}/processed"
    catalog = catalog_rows(spark, data_dir)
    tickets = ticket_lines(spark, data_dir)
    datasets = {
        "products_staged": wh.stage_products(catalog),
        "sales_staged": tickets.withColumns(wh.sales_stage_columns()),
        "channel": _channel_pairs(catalog, "member"),
        "product_channel": _channel_pairs(catalog, "product"),
    }
    counts = None
    for name, df in datasets.items():
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        back = spark.read.parquet(f"{root}/{name}").groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
        part = back.select(F.lit(name).alias("dataset"), "source_file", "row_count")
        counts = part if counts is None else counts.unionByName(part)
    return counts

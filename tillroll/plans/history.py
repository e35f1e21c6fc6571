"""Jobs that show what the insert-only warehouse leaves out: price changes,
delisted colourways, product versions and dropped tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import snapshots as snap
from tillroll.operators.warehouse import quarantined_sales
from tillroll.session import scratch_dir, set_aside
from tillroll.sources.landed import catalog_recrawls, catalog_rows, ticket_lines


def all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all catalog files, with the columns that every crawl has."""
    recrawls = catalog_recrawls(spark, data_dir)
    return catalog_rows(spark, data_dir).select(*recrawls.columns).unionByName(recrawls)


def colour_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each colourway's price in every snapshot, to find changes that the warehouse ignores."""
    return snap.colour_price_history(all_snapshots(spark, data_dir), catalog_rows(spark, data_dir))


def sales_at_price_in_force(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Billed sales against the catalog price of the sale day, to find colourways sold at outdated prices."""
    tickets = ticket_lines(spark, data_dir)
    set_aside(quarantined_sales(tickets), "sales", quarantine_dir)
    return snap.sales_at_price_in_force(catalog_rows(spark, data_dir), tickets)


def listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each colourway was on sale in a shop, was delisted and came back."""
    return snap.listing_periods(all_snapshots(spark, data_dir))


def product_versions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each product, written as a table."""
    table_dir = table_dir or scratch_dir(spark, "product-versions")
    versions = snap.product_versions(catalog_rows(spark, data_dir))
    versions.write.parquet(table_dir)
    return spark.read.schema(versions.schema).parquet(table_dir)


def dropped_tickets(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Landed tickets that the sales fact drops although they differ from the one it keeps."""
    tickets = ticket_lines(spark, data_dir)
    set_aside(quarantined_sales(tickets), "sales", quarantine_dir)
    return snap.dropped_tickets(tickets)

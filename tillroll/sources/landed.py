"""The landed tables of a shop, one Parquet dataset per table under a folder.

``search_terms``   configured feed categories with their precedence.
``feed_pages``     one landed feed response per (category, page) fetch.
``product_pages``  fetched product detail pages.
``catalog_rows``   rows of landed catalog snapshot CSV files.
``ticket_lines``   rows of landed daily sales CSV files.
``tap_events``     lines of landed JSON tap logs.
``catalog_recrawls``  price columns of further catalog snapshot files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "search_terms",
    "feed_pages",
    "product_pages",
    "catalog_rows",
    "ticket_lines",
    "tap_events",
    "catalog_recrawls",
)

# Columns of catalog_rows in file order.
CATALOG_COLUMNS = (
    "source_file", "row_idx", "uid", "cloud_prod_id", "product_id", "short_id", "color_num",
    "title", "subtitle", "category", "product_type", "currency", "full_price", "current_price",
    "sale", "top_color", "channel", "short_description", "rating", "customizable",
    "extended_sizing", "in_stock", "coming_soon", "best_seller", "excluded", "gift_card",
    "jersey", "launch", "member_exclusive", "nba", "nfl", "sustainable", "label", "prebuild_id",
    "prod_url", "color_id", "color_description", "color_full_price", "color_current_price",
    "color_discount", "color_best_seller", "color_in_stock", "color_member_exclusive",
    "color_new", "color_label", "color_image_url",
)

TICKET_COLUMNS = ("source_file", "row_idx", "ticket_id", "uid", "currency", "sales", "quantity", "sale_date")


def table_path(data_dir: str, name: str) -> str:
    """The Parquet dataset of one landed table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table.  Parquet keeps the scan columnar, so later projections
    and filters are pruned and pushed into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed catalog snapshot rows."""
    return read_table(spark, data_dir, "catalog_rows")


def ticket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows, the largest landed table."""
    return read_table(spark, data_dir, "ticket_lines")


def feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed responses."""
    return read_table(spark, data_dir, "feed_pages")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The configured feed categories."""
    return read_table(spark, data_dir, "search_terms")


def product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched product detail pages."""
    return read_table(spark, data_dir, "product_pages")


def tap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed tap log lines."""
    return read_table(spark, data_dir, "tap_events")


def catalog_recrawls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price columns of the catalog files crawled between those in catalog_rows."""
    return read_table(spark, data_dir, "catalog_recrawls")

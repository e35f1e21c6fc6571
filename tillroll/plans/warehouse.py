"""Warehouse jobs: the ten tables from landed catalog and sales rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import warehouse as wh
from tillroll.session import set_aside
from tillroll.sources.landed import catalog_rows, ticket_lines


def landed_tables(spark: SparkSession, data_dir: str, columns=None) -> dict[str, DataFrame]:
    """The ten tables as one full load over every landed row would leave them,
    as lazy DataFrames (nothing is written).  ``columns`` maps tables to the
    columns the caller reads."""
    return wh.build_tables(catalog_rows(spark, data_dir), ticket_lines(spark, data_dir), columns)


def currency_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The currency dimension over every landed catalog row."""
    return wh.dim_currency(catalog_rows(spark, data_dir))


def product_type_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product type dimension over every landed catalog row."""
    return wh.dim_product_type(catalog_rows(spark, data_dir))


def label_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label dimension (parent labels only) over every landed catalog row."""
    return wh.dim_label(catalog_rows(spark, data_dir))


def category_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category dimension: one row per (search category, product type) key."""
    return wh.dim_category(catalog_rows(spark, data_dir))


def channel_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales channel dimension: one row per distinct channel list member."""
    return wh.dim_channel(catalog_rows(spark, data_dir))


def product_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product dimension: one row per parent product from its first landed row."""
    return wh.dim_product(catalog_rows(spark, data_dir))


def product_channel_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product to channel bridge: distinct (channel key, product) pairs."""
    return wh.bridge_product_channel(catalog_rows(spark, data_dir))


def color_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The colourway dimension: one row per colour id from its first landed row."""
    return wh.dim_color(catalog_rows(spark, data_dir))


def date_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension: one row per day with a sale."""
    return wh.dim_date(ticket_lines(spark, data_dir))


def sales_fact(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """The sales fact: one row per (ticket key, ticket id) from its first landed row.

    Rows with invalid dates go to the quarantine folder."""
    tickets = ticket_lines(spark, data_dir)
    set_aside(wh.quarantined_sales(tickets), "sales-fact", quarantine_dir)
    return wh.fact_sales(tickets)


def date_dim_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date rows from sales file names, one per valid day named by a file."""
    return wh.dim_date_from_path(ticket_lines(spark, data_dir))


def sales_fact_daily_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older fact: the day's first ticket per colourway uid."""
    return wh.fact_sales_daily_first(ticket_lines(spark, data_dir))


def staged_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row's derived keys and main-colour flag."""
    staged = wh.stage_products(catalog_rows(spark, data_dir))
    return staged.select("source_file", "row_idx", *wh.product_stage_columns())


def staged_sales(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every sales row's derived keys and date parts; rows with invalid dates go to the quarantine folder."""
    good, bad = wh.stage_sales(ticket_lines(spark, data_dir))
    set_aside(bad, "staged-sales", quarantine_dir)
    return good.select("source_file", "row_idx", *wh.sales_stage_columns())


def product_table_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog row projected onto the product table's columns, before dedup."""
    return wh.product_projection(catalog_rows(spark, data_dir))

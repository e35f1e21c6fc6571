"""Report jobs over the warehouse that a full load of the landed rows builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import reports
from tillroll.plans import warehouse
from tillroll.plans.load import read_tables
from tillroll.session import checkpoint_root

# Columns the reports read from the first-row tables: the totals need the
# fact's product and sales; the per-sale joins also show the fact key.
TOTALS = {
    "sales_fact": ("product", "sales"),
    "color_dim": ("id", "product"),
    "product_dim": ("id", "title", "subtitle", "category"),
}
PER_MONTH = {**TOTALS, "sales_fact": ("currency", "date", "product", "sales", "quantity")}
PER_SALE = {**TOTALS, "sales_fact": ("id", "ticket_id", "product", "sales")}


def landed_tables(spark: SparkSession, data_dir: str, columns=TOTALS, warehouse_dir: str | None = None):
    """The warehouse the reports read: the loaded Parquet tables when
    ``warehouse_dir`` is given, else the tables a full load of the landed rows
    in ``data_dir`` would write (built lazily, nothing written)."""
    if warehouse_dir is not None:
        return read_tables(spark, warehouse_dir)
    return warehouse.landed_tables(spark, data_dir, columns)


def top_products(spark: SparkSession, data_dir: str, n: int = 5, warehouse_dir: str | None = None) -> DataFrame:
    """The n parent products with the most revenue, with titles; unknown colourways compete as one null product."""
    return reports.top_products(landed_tables(spark, data_dir, TOTALS, warehouse_dir), n)


def top_categories(spark: SparkSession, data_dir: str, n: int = 5, warehouse_dir: str | None = None) -> DataFrame:
    """The n category keys with the most revenue; sales without a category compete as one null group."""
    return reports.top_categories(landed_tables(spark, data_dir, TOTALS, warehouse_dir), n)


def bottom_categories(spark: SparkSession, data_dir: str, n: int = 5, warehouse_dir: str | None = None) -> DataFrame:
    """The n category keys with the least revenue among those with a sale."""
    return reports.bottom_categories(landed_tables(spark, data_dir, TOTALS, warehouse_dir), n)


def top_titles(spark: SparkSession, data_dir: str, n: int = 5, warehouse_dir: str | None = None) -> DataFrame:
    """The top products by revenue shown by title and subtitle (one row per product)."""
    return reports.top_titles(landed_tables(spark, data_dir, TOTALS, warehouse_dir), n)


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 3, warehouse_dir: str | None = None) -> DataFrame:
    """Ranks 1..k per category, ties included, with names, ordered by category and rank."""
    return reports.top_products_per_category(landed_tables(spark, data_dir, TOTALS, warehouse_dir), k)


def rank_in_category(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every product's revenue rank within its category."""
    return reports.rank_in_category(landed_tables(spark, data_dir, TOTALS, warehouse_dir))


def sales_by_product(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue per parent product; unknown colourways form the null product."""
    return reports.sales_by_product(landed_tables(spark, data_dir, TOTALS, warehouse_dir))


def sales_by_category(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue per category key; missing links form the null category."""
    return reports.sales_by_category(landed_tables(spark, data_dir, TOTALS, warehouse_dir))


def sales_by_title_subtitle(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Revenue per stored (title, subtitle); products sharing both add up."""
    return reports.sales_by_title_subtitle(landed_tables(spark, data_dir, TOTALS, warehouse_dir))


def sales_by_day(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Tickets and revenue per sale day."""
    daily = {**TOTALS, "sales_fact": ("date", "sales")}
    return reports.sales_by_day(landed_tables(spark, data_dir, daily, warehouse_dir))


def join_sales_colour(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every fact row with the parent product of its colourway."""
    return reports.join_sales_colour(landed_tables(spark, data_dir, PER_SALE, warehouse_dir))


def join_sales_product(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Every fact row with its parent product and the product's category key."""
    return reports.join_sales_product(landed_tables(spark, data_dir, PER_SALE, warehouse_dir))


def join_report_labels(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Per-product revenue with title, subtitle, category key and category name."""
    return reports.join_report_labels(landed_tables(spark, data_dir, TOTALS, warehouse_dir))


def sales_reconciliation(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """One row: fact total against product, category and title totals."""
    return reports.sales_reconciliation(landed_tables(spark, data_dir, TOTALS, warehouse_dir))


def _monthly(spark: SparkSession, data_dir: str, warehouse_dir: str | None):
    """The tables and their monthly sums, which are stored since several reports read them."""
    checkpoint_root(spark)
    tables = landed_tables(spark, data_dir, PER_MONTH, warehouse_dir)
    return tables, reports.sales_by_month(tables).checkpoint()


def monthly_reports(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The five ranking reports for every sales month, each row with its position."""
    return reports.monthly_reports(*_monthly(spark, data_dir, warehouse_dir))


def sales_cube(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Sales per currency at every combination of month, category and channel, for dashboards that read one table."""
    return reports.sales_cube(*_monthly(spark, data_dir, warehouse_dir))

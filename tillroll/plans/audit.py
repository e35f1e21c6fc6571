"""Audit jobs over the warehouse that a full load of the landed rows builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit
from tillroll.plans.warehouse import landed_tables
from tillroll.sources.landed import catalog_rows, ticket_lines


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate primary keys and orphan foreign keys in the warehouse a full load builds."""
    return audit.audit_keys(landed_tables(spark, data_dir))


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null and length violations among the rows a load would insert, per table and column."""
    return audit.audit_columns(catalog_rows(spark, data_dir), ticket_lines(spark, data_dir))


def warehouse_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the row count of each of the ten tables a full load builds."""
    narrow = {"sales_fact": ("ticket_id",), "color_dim": ("id",), "product_dim": ("id",)}
    return audit.row_counts(landed_tables(spark, data_dir, narrow))

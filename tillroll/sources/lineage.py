"""Landed file inventory: which file a row came from decides which duplicate
wins in merges, so every file is listed with its size, index range, date and
its rank in load order (path in binary order)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_desc
from tillroll.sources.catalog_files import snapshot_date
from tillroll.sources.sales_files import folder_date


def file_inventory(rows: DataFrame, dataset: str, date_of_file) -> DataFrame:
    """Per file: rows, index range, load rank within the dataset and file date."""
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row_idx").alias("min_row_idx"),
        F.max("row_idx").alias("max_row_idx"),
    ).withColumn("dataset", F.lit(dataset))
    ranked = rank_desc(per_file, "dataset", "source_file", "load_rank", descending=False)
    return ranked.select(
        "dataset",
        "source_file",
        "rows",
        "min_row_idx",
        "max_row_idx",
        F.col("load_rank").cast("int").alias("load_rank"),
        date_of_file(F.col("source_file")).alias("file_date"),
    )


def source_lineage(catalog: DataFrame, tickets: DataFrame) -> DataFrame:
    """The file inventory of catalog and sales files."""
    return file_inventory(catalog, "catalog", snapshot_date).unionByName(
        file_inventory(tickets, "sales", folder_date)
    )

"""Insert-only merge jobs on catalog keys across snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.parsing import colour_id
from tillroll.operators.merge import anti_join_new_keys, merge_into
from tillroll.operators.ordering import LOAD_ORDER, first_rows
from tillroll.session import scratch_dir
from tillroll.sources.catalog_files import snapshot_label
from tillroll.sources.landed import catalog_rows

COLOUR_ROW_DDL = "color_id string, source_file string, row_idx bigint"


def _first_file_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of the first file in binary order, rows of every other file).

    The first file is found by an aggregate joined back on its name, so the
    split stays one distributed plan."""
    first = rows.agg(F.min("source_file").alias("_first"))
    marked = rows.join(F.broadcast(first), rows["source_file"] == first["_first"], "left")
    in_first = marked.where(F.col("_first").isNotNull()).drop("_first")
    others = marked.where(F.col("_first").isNull()).drop("_first")
    return in_first, others


def merge_insert_new(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge colourway keys of the later catalog files into a table seeded
    with the first file's colourways; returns the rows the merge appended.
    A second merge of the same rows appends nothing."""
    table_dir = table_dir or scratch_dir(spark, "colour-keys")
    rows = catalog_rows(spark, data_dir).select(*LOAD_ORDER, colour_id("uid").alias("color_id"))
    seed, incoming = _first_file_rows(rows)
    seed_rows = first_rows(seed, ["color_id"], columns=["color_id", *LOAD_ORDER])
    schema = StructType.fromDDL(COLOUR_ROW_DDL)
    merge_into(spark, seed_rows, table_dir, ["color_id"], schema)
    seeded = spark.read.parquet(table_dir).select("source_file").distinct()
    candidates = first_rows(incoming, ["color_id"], columns=["color_id", *LOAD_ORDER])
    merge_into(spark, candidates, table_dir, ["color_id"], schema)
    merge_into(spark, candidates, table_dir, ["color_id"], schema)
    table = spark.read.parquet(table_dir)
    return table.join(seeded, "source_file", "left_anti").select("color_id", *LOAD_ORDER)


def anti_join_new_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of later snapshots whose (cloud_prod_id, color_id) is not in the
    snapshots with the earliest label in time."""
    rows = catalog_rows(spark, data_dir).select(*LOAD_ORDER, "cloud_prod_id", "color_id")
    stamp = F.try_to_timestamp(snapshot_label("source_file"), F.lit("ddMMMyyyy_HHmm"))
    stamped = rows.withColumn("_t", stamp)
    earliest = stamped.agg(F.min("_t").alias("_e"))
    marked = stamped.join(F.broadcast(earliest), stamped["_t"] == earliest["_e"], "left")
    target = marked.where(F.col("_e").isNotNull())
    incoming = marked.where(F.col("_e").isNull())
    return anti_join_new_keys(incoming, target, ["cloud_prod_id", "color_id"]).select(
        *LOAD_ORDER, "cloud_prod_id", "color_id"
    )


WATCHED_FIELDS = ("cloud_prod_id", "color_description", "color_full_price", "color_current_price")


def ignored_colour_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later rows whose colourway values differ from the row the merge kept."""
    rows = catalog_rows(spark, data_dir).select(*LOAD_ORDER, colour_id("uid").alias("color_id"), *WATCHED_FIELDS)
    kept = first_rows(rows, ["color_id"]).select(
        F.col("color_id").alias("_cid"),
        F.col("source_file").alias("kept_source_file"),
        F.col("row_idx").alias("kept_row_idx"),
        *[F.col(f).alias(f"_k_{f}") for f in WATCHED_FIELDS],
    )
    joined = rows.join(kept, rows["color_id"] == kept["_cid"])
    later = joined.where(
        (F.col("source_file") != F.col("kept_source_file")) | (F.col("row_idx") != F.col("kept_row_idx"))
    )
    changed = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_k_{f}")), F.lit(f)) for f in WATCHED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    return (
        later.withColumn("changed", changed)
        .where(F.size("changed") > 0)
        .select("color_id", *LOAD_ORDER, "kept_source_file", "kept_row_idx", "changed")
    )

"""Streams that keep the sales fact and the colour dimension up to date.

Each table is stored with the load-order columns of the row it holds
(``source_file``, ``row_idx``) and a partition column, so a merge rewrites
only the partitions it changes: the sale day for the fact, a hash bucket of the
colour id for the colour dimension.  The fact's keys are long hashes of what a
sales line says; they are worked out when the table is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.parsing import colour_id, valid_date
from tillroll.operators import warehouse as wh
from tillroll.operators.ordering import LOAD_ORDER
from tillroll.sources.catalog_files import CATALOG_ROW_DDL
from tillroll.streaming.first_row_table import FirstRowTable, run_file_stream

TICKET_FILE_DDL = (
    "source_file string, row_idx bigint, ticket_id bigint, uid string, currency string, "
    "sales double, quantity int, sale_date string"
)

# What the fact's columns are worked out from.
FACT_LINE_DDL = "ticket_id bigint, uid string, currency string, sales double, quantity int, sale_date string"

COLOUR_BUCKETS = 64


def _with_lineage(ddl: str, partition: str) -> StructType:
    return StructType.fromDDL(f"source_file string, row_idx bigint, {ddl}, {partition}")


def sales_fact_table(path: str) -> FirstRowTable:
    """The streamed fact's table: the first line of each ticket, partitioned by sale day."""
    return FirstRowTable(path, _with_lineage(FACT_LINE_DDL, "sale_day date"), ["ticket_id", "sale_date"], LOAD_ORDER, "sale_day")


def colour_dim_table(path: str) -> FirstRowTable:
    """The streamed colour dimension's table, partitioned by hash bucket."""
    schema = _with_lineage(wh.TABLE_DDL["color_dim"], "bucket int")
    return FirstRowTable(path, schema, wh.TABLE_KEYS["color_dim"], LOAD_ORDER, "bucket")


def prepare_sales(lines: DataFrame) -> DataFrame:
    """Landed sales lines with the sale-day partition; of the uid, the fact needs the colourway id.

    Rows with an invalid sale_date are left out, as the batch fact does."""
    return lines.withColumns({"uid": colour_id("uid"), "sale_day": valid_date("sale_date")}).where(F.col("sale_day").isNotNull())


def prepare_colours(rows: DataFrame) -> DataFrame:
    """Landed catalog rows as colour rows with lineage and a hash bucket."""
    colours = wh.color_projection(rows)
    return colours.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(COLOUR_BUCKETS)).cast("int"))


def start_sales_fact_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = 100,
    available_now: bool = True,
):
    """Start the stream that keeps the sales fact from landed sales files."""
    return run_file_stream(
        spark, landing_dir, StructType.fromDDL(TICKET_FILE_DDL), prepare_sales, sales_fact_table(table_dir),
        checkpoint_dir, file_format, max_files_per_trigger, available_now,
    )


def start_colour_dim_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = 100,
    available_now: bool = True,
):
    """Start the stream that keeps the colour dimension from landed catalog files."""
    return run_file_stream(
        spark, landing_dir, StructType.fromDDL(CATALOG_ROW_DDL), prepare_colours, colour_dim_table(table_dir),
        checkpoint_dir, file_format, max_files_per_trigger, available_now,
    )


def sales_fact_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained fact with the fact's own columns."""
    lines = sales_fact_table(table_dir).read(spark)
    return wh.fact_projection(lines).select(*wh.table_schema("sales_fact").fieldNames())


def colour_dim_view(spark: SparkSession, table_dir: str) -> DataFrame:
    """The maintained colour dimension with its own columns."""
    return colour_dim_table(table_dir).read(spark).select(*wh.table_schema("color_dim").fieldNames())

"""Physical warehouse loads into Parquet tables.

``load_warehouse``     all ten tables from every landed row, parents first,
                       insert-only; a rerun changes nothing.
``resume_load``        the same merge run over whatever a stopped run left:
                       missing tables are created, present keys skipped.
``load_in_batches``    landed files merged in arrival batches.
``load_older``         the older variant (dates from file names, a
                       four-column daily-first fact).

Tables live at ``<warehouse_dir>/<table_name>``.  Each merge is an anti-join
against the table's keys and an append, so a job that dies part way is
finished by running it again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.keys import surrogate_key
from tillroll.functions.parsing import valid_date
from tillroll.operators import warehouse as wh
from tillroll.operators.catalog import CRAWL_ORDER, SNAPSHOT_COLUMNS, crawled_rows
from tillroll.operators.merge import ensure_table, merge_into, path_exists, read_target
from tillroll.plans.catalog import run_time_label, snapshot_for_csv
from tillroll.session import scratch_dir, side_by_side
from tillroll.sources.catalog_files import read_catalog_files
from tillroll.sources.csv_files import INDEX_HEADER, write_csv
from tillroll.sources.landed import catalog_rows, feed_pages, search_terms, ticket_lines
from tillroll.sources.sales_files import folder_date, read_sales_files

COUNT_SCHEMA = "table_name string, row_count bigint"


def table_location(warehouse_dir: str, name: str) -> str:
    """The folder of one warehouse table."""
    return f"{warehouse_dir.rstrip('/')}/{name}"


def merge_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    warehouse_dir: str,
    schemas: Mapping[str, StructType] | None = None,
    keys: Mapping[str, Sequence[str]] | None = None,
    partitions: Mapping[str, str] | None = None,
    touched: Mapping[str, Sequence] | None = None,
) -> dict[str, int]:
    """Merge each table's rows into its Parquet table, parents before the
    tables that point to them.  Returns the rows appended per table.
    ``touched`` may give, per partitioned table, the partition values the rows
    fall in."""
    keys = {**wh.TABLE_KEYS, **(keys or {})}
    partitions = wh.TABLE_PARTITIONS if partitions is None else partitions

    def merge(name: str) -> int:
        schema = (schemas or {}).get(name) or wh.table_schema(name)
        return merge_into(
            spark, tables[name], table_location(warehouse_dir, name), keys[name], schema, partitions.get(name),
            (touched or {}).get(name),
        )

    added = {}
    for step in wh.load_steps(tables):
        added.update(zip(step, side_by_side(merge, step)))
    return added


def read_table(
    spark: SparkSession, warehouse_dir: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """A warehouse table with its declared column types."""
    return read_target(spark, table_location(warehouse_dir, name), schema or wh.table_schema(name))


def read_tables(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """All ten warehouse tables with their declared types."""
    return {n: read_table(spark, warehouse_dir, n) for n in wh.TABLE_NAMES}


def table_counts(
    spark: SparkSession,
    warehouse_dir: str,
    names: Sequence[str] = wh.TABLE_NAMES,
    schemas: Mapping[str, StructType] | None = None,
) -> DataFrame:
    """One row per table: its name and current row count."""
    counts = side_by_side(lambda name: read_table(spark, warehouse_dir, name, (schemas or {}).get(name)).count(), names)
    return spark.createDataFrame(list(zip(names, counts)), COUNT_SCHEMA)


def fact_days(tickets: DataFrame) -> DataFrame:
    """The partitions of the sales fact that the rows fall in: one per valid sale date."""
    day = valid_date("sale_date")
    return tickets.select("sale_date").distinct().where(day.isNotNull()).select(surrogate_key(F.date_format(day, "yyyyMMdd")).alias("date")).distinct()


def load_warehouse_tables(
    spark: SparkSession, catalog: DataFrame, tickets: DataFrame, warehouse_dir: str
) -> DataFrame:
    """Merge all ten tables, parents first.  Sales rows with an invalid date
    are set aside in ``quarantine_sales`` (insert-only as well, keyed by
    file and row)."""
    days = {"sales_fact": [r[0] for r in fact_days(tickets).collect()]}
    merge_tables(spark, wh.build_tables(catalog, tickets), warehouse_dir, touched=days)
    bad = wh.quarantined_sales(tickets).dropDuplicates(["source_file", "row_idx"])
    merge_into(spark, bad, table_location(warehouse_dir, "quarantine_sales"), ["source_file", "row_idx"], bad.schema)
    return table_counts(spark, warehouse_dir)


def load_warehouse(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load every landed catalog and sales row; returns the ten row counts."""
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse")
    return load_warehouse_tables(spark, catalog_rows(spark, data_dir), ticket_lines(spark, data_dir), warehouse_dir)


def load_warehouse_files(spark: SparkSession, catalog_dir: str, sales_dir: str, warehouse_dir: str) -> DataFrame:
    """Load the CSV files that shops land, in all folders below the two given; returns the ten row counts."""
    return load_warehouse_tables(spark, read_catalog_files(spark, catalog_dir), read_sales_files(spark, sales_dir), warehouse_dir)


def _staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Rows written as Parquet once, since each table reads them again."""
    path = scratch_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_landed_csv(spark: SparkSession, root: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the CSV files below ``root``, catalogs in ``products`` and sales in ``sales``, and
    return what each file added to each table: (source_file, table_name, rows_added).

    ``source_file`` is the path below ``root``.  Loading the same files again changes no table."""
    root = root.rstrip("/")
    below = F.substring_index("source_file", f"{root}/", -1)
    catalog = _staged(read_catalog_files(spark, f"{root}/products").withColumn("source_file", below), "landed-catalog")
    tickets = _staged(read_sales_files(spark, f"{root}/sales").withColumn("source_file", below), "landed-sales")
    load_warehouse_tables(spark, catalog, tickets, warehouse_dir or scratch_dir(spark, "warehouse"))
    return wh.rows_added_by_file(catalog, tickets)


def quick_crawl_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run_time: dt.datetime | None = None
) -> DataFrame:
    """Crawl the feed without product pages, write the snapshot as CSV and load the eight
    catalog tables from it, for a fast first load.  Returns the loaded product dimension.

    Below ``output_dir``: ``quarantine`` (unreadable feed pages), ``products`` and ``warehouse``."""
    output_dir = output_dir or scratch_dir(spark, "quick-load")
    rows, bad = crawled_rows(feed_pages(spark, data_dir), search_terms(spark, data_dir))
    bad.write.parquet(f"{output_dir}/quarantine")
    # The order of the crawl is the load order, so the earliest listed category wins a product.
    numbered = rows.orderBy(*CRAWL_ORDER).withColumn("row_idx", F.monotonically_increasing_id())
    snapshot = snapshot_for_csv(numbered).select(F.col("row_idx").alias(INDEX_HEADER), *SNAPSHOT_COLUMNS)
    write_csv(snapshot, f"{output_dir}/products/catalog_{run_time_label(spark, run_time)}.csv")
    catalog = _staged(read_catalog_files(spark, f"{output_dir}/products"), "crawled-catalog")
    merge_tables(spark, {name: build(catalog) for name, build in wh.CATALOG_BUILDERS.items()}, f"{output_dir}/warehouse")
    return read_table(spark, f"{output_dir}/warehouse", "product_dim")


def resume_load(spark: SparkSession, data_dir: str, warehouse_dir: str) -> DataFrame:
    """Finish a stopped load: every table ends as one uninterrupted load leaves
    it.  Tables already complete are left unchanged."""
    return load_warehouse(spark, data_dir, warehouse_dir)


def older_schemas() -> dict[str, StructType]:
    """Declared schemas that differ in the older load: its four-column fact."""
    return {"sales_fact": wh.table_schema("sales_fact_daily_first")}


def load_older(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The older loader: dates from sales file names, daily-first fact."""
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse-older")
    tables = wh.build_older_tables(catalog_rows(spark, data_dir), ticket_lines(spark, data_dir))
    schemas = older_schemas()
    # The older fact's date key can be null, so it is not partitioned.
    merge_tables(spark, tables, warehouse_dir, schemas, keys={"sales_fact": ("id",)}, partitions={})
    return table_counts(spark, warehouse_dir, schemas=schemas)


# --------------------------------------------------------------------------- arrival batches


def default_batches(spark: SparkSession, catalog: DataFrame, tickets: DataFrame) -> list[list[str]]:
    """One batch per sales folder day in date order; every catalog file joins
    the first batch.  Only the file list reaches the driver."""
    days = (
        tickets.select("source_file").distinct().withColumn("d", folder_date("source_file"))
        .groupBy("d").agg(F.sort_array(F.collect_list("source_file")).alias("files"))
        .orderBy(F.col("d").asc_nulls_last())
        .collect()
    )
    batches = [list(r["files"]) for r in days] or [[]]
    batches[0] = _file_list(catalog) + batches[0]
    return batches


def _file_list(rows: DataFrame) -> list[str]:
    return [r[0] for r in rows.select("source_file").distinct().orderBy("source_file").collect()]


def stage_batches(
    spark: SparkSession,
    rows: DataFrame,
    batches: Sequence[Sequence[str]],
    path: str,
) -> DataFrame:
    """Tag every row with the batches its file belongs to and write them once,
    partitioned by batch number.  Each batch then reads only its own
    partition instead of scanning and filtering the whole table."""
    pairs = sorted({(f, n) for n, files in enumerate(batches, start=1) for f in files})
    batch_map = spark.createDataFrame(pairs or [("", 0)], "source_file string, batch_no int")
    rows.join(batch_map, "source_file").write.mode("errorifexists").partitionBy("batch_no").parquet(path)
    return spark.read.parquet(path)


def load_in_batches(
    spark: SparkSession,
    catalog: DataFrame,
    tickets: DataFrame,
    warehouse_dir: str,
    batches: Sequence[Sequence[str]],
    staging_dir: str | None = None,
) -> DataFrame:
    """Merge each batch's rows into the existing tables.  A key's row comes from
    the earliest batch holding it, and within the batch from the first row in
    load order.  Returns (batch_no, table_name, rows_added, row_count)."""
    for name in wh.TABLE_NAMES:
        ensure_table(spark, table_location(warehouse_dir, name), wh.table_schema(name), wh.TABLE_PARTITIONS.get(name))
    counts = {n: read_table(spark, warehouse_dir, n).count() for n in wh.TABLE_NAMES}
    catalog_files, sales_files = set(_file_list(catalog)), set(_file_list(tickets))
    staging_dir = staging_dir or scratch_dir(spark, "batches")
    cat_batches = [[f for f in files if f in catalog_files] for files in batches]
    sale_batches = [[f for f in files if f in sales_files] for files in batches]
    staged_cat = stage_batches(spark, catalog, cat_batches, f"{staging_dir}/catalog")
    staged_sales = stage_batches(spark, tickets, sale_batches, f"{staging_dir}/sales")
    # The fact's date keys per batch, found in one pass over the staged rows.
    day = valid_date("sale_date")
    fact_days: dict[int, list] = {}
    for r in (
        staged_sales.where(day.isNotNull())
        .select("batch_no", "sale_date").distinct()
        .select("batch_no", surrogate_key(F.date_format(day, "yyyyMMdd")).alias("k")).distinct()
        .collect()
    ):
        fact_days.setdefault(r.batch_no, []).append(r.k)
    added: dict[tuple[int, str], int] = {}

    def merge_batch(batch_no: int, fact: bool) -> None:
        """Merge a batch into the sales fact, or into all other tables."""
        tables = {}
        if not fact and cat_batches[batch_no - 1]:
            cat = staged_cat.where(F.col("batch_no") == batch_no).drop("batch_no")
            tables.update({n: b(cat) for n, b in wh.CATALOG_BUILDERS.items()})
        if sale_batches[batch_no - 1]:
            sales = staged_sales.where(F.col("batch_no") == batch_no).drop("batch_no")
            tables.update({n: b(sales) for n, b in wh.SALES_BUILDERS.items() if (n == "sales_fact") == fact})
        new = merge_tables(spark, tables, warehouse_dir, touched={"sales_fact": fact_days.get(batch_no, [])})
        added.update({(batch_no, name): n for name, n in new.items()})

    # The fact points to all other tables, so it gets a batch after they have it: while they get the next one.
    for batch_no in range(1, len(batches) + 2):
        turns = [(batch_no - 1, True), (batch_no, False)]
        side_by_side(lambda turn: merge_batch(*turn), [turn for turn in turns if 1 <= turn[0] <= len(batches)])
    report = []
    for batch_no in range(1, len(batches) + 1):
        for name in wh.TABLE_NAMES:
            n_added = added.get((batch_no, name), 0)
            counts[name] += n_added
            report.append((batch_no, name, n_added, counts[name]))
    return spark.createDataFrame(report, "batch_no int, table_name string, rows_added bigint, row_count bigint")


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    batches: Sequence[Sequence[str]] | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Merge the landed files in arrival batches (default: one per sales day); report what each batch added."""
    catalog, tickets = catalog_rows(spark, data_dir), ticket_lines(spark, data_dir)
    batches = batches if batches is not None else default_batches(spark, catalog, tickets)
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse-batches")
    return load_in_batches(spark, catalog, tickets, warehouse_dir, batches)


# --------------------------------------------------------------------------- table DDL


def create_tables(spark: SparkSession, warehouse_dir: str, database: str = "default") -> None:
    """Register the ten tables, with their declared types, over their folders."""
    for name, ddl in wh.TABLE_DDL.items():
        location = table_location(warehouse_dir, name)
        part = wh.TABLE_PARTITIONS.get(name)
        by = f" PARTITIONED BY ({part})" if part else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet{by} LOCATION '{location}'")
        if part:
            # Register the partitions already in the folder.
            spark.sql(f"MSCK REPAIR TABLE {database}.{name}")


def truncate_table(spark: SparkSession, name: str, database: str = "default") -> None:
    """Remove every row, keeping the table and its declared columns.

    Spark refuses ``TRUNCATE TABLE`` on tables over an external location, so
    the table is overwritten with no rows instead."""
    table = f"{database}.{name}"
    schema = spark.table(table).schema
    # Under dynamic overwrite, no rows would replace no partition.
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        spark.createDataFrame([], schema).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)


def drop_tables(spark: SparkSession, database: str = "default") -> None:
    """Drop the ten registered tables (their folders stay)."""
    for name in wh.TABLE_NAMES:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{name}")


def warehouse_tables(spark: SparkSession, data_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Create the ten tables, load them, read them, truncate them and drop
    them; returns per table its declared columns and the rows seen after
    the load and after the truncate."""
    warehouse_dir = warehouse_dir or scratch_dir(spark, "warehouse-ddl")
    database = "tillroll_" + uuid.uuid4().hex[:12]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{warehouse_dir.rstrip('/')}/_catalog'")
    for name in wh.TABLE_NAMES:
        ensure_table(spark, table_location(warehouse_dir, name), wh.table_schema(name), wh.TABLE_PARTITIONS.get(name))
    create_tables(spark, warehouse_dir, database)
    load_warehouse(spark, data_dir, warehouse_dir)
    report = []
    for name in wh.TABLE_NAMES:
        table = f"{database}.{name}"
        if name in wh.TABLE_PARTITIONS:
            # Partitions written by path are unknown to the catalog until recovered.
            spark.sql(f"MSCK REPAIR TABLE {table}")
        spark.sql(f"REFRESH TABLE {table}")
        loaded = spark.table(table).count()
        truncate_table(spark, name, database)
        spark.sql(f"REFRESH TABLE {table}")
        remaining = spark.table(table).count()
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.table(table).schema.fields)
        report.append((name, ddl, loaded, remaining))
    drop_tables(spark, database)
    spark.sql(f"DROP DATABASE IF EXISTS {database}")
    return spark.createDataFrame(
        report, "table_name string, columns string, rows_loaded bigint, rows_after_truncate bigint"
    )

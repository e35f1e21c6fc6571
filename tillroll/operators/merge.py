"""Insert-only merge into Parquet tables.

Parquet tables have no MERGE statement, so the merge is an anti-join of the
incoming rows against the target's keys, followed by an append.  Keys already
present are never updated, and merging the same rows again appends nothing.
Standard equi-join semantics apply: a null key part never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.operators.ordering import LOAD_ORDER, first_rows


def anti_join_new_keys(incoming: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Incoming rows whose key has no match in the target (all rows kept)."""
    return incoming.join(target.select(*keys).distinct(), list(keys), "left_anti")


def new_rows(
    incoming: DataFrame,
    target: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str] = LOAD_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The rows an insert-only merge appends: per absent key, its first incoming row."""
    firsts = first_rows(incoming, keys, order, columns)
    return firsts if target is None else anti_join_new_keys(firsts, target, keys)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None) -> None:
    """Create an empty Parquet table with the declared schema if it is missing."""
    if not path_exists(spark, path):
        writer = spark.createDataFrame([], schema).write.mode("errorifexists")
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)


def read_target(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table read with its declared schema and column order
    (partition columns are typed and put back in place)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path).select(*schema.fieldNames())


def merge_into(
    spark: SparkSession,
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    schema: StructType,
    partition_by: str | None = None,
    touched: Sequence | None = None,
) -> int:
    """Append to the table at ``path`` the given rows whose key is absent.

    ``rows`` must already hold one row per key.  Returns the number of rows
    appended.  The table is created with ``schema`` when missing, so a failed
    run is finished by running again.  If no row is new, nothing is written.

    With ``partition_by`` (a column the key determines, such as the sale day
    of a ticket key), the table is partitioned by it and the anti-join reads
    only the partitions the incoming rows touch: a daily batch costs the size
    of its days, not of the whole table.  ``touched`` may name those
    partition values; otherwise the rows are computed once more to find them.
    """
    existed = path_exists(spark, path)
    ensure_table(spark, path, schema, partition_by)
    fresh = rows.select(*schema.fieldNames())
    if existed and partition_by is not None and touched is None:
        touched = [r[0] for r in fresh.select(partition_by).distinct().collect()]

    def target() -> DataFrame:
        table = read_target(spark, path, schema)
        if not existed or partition_by is None:
            return table
        return table.where(F.col(partition_by).isin(list(touched))) if touched else table.where(F.lit(False))

    before = 0
    if existed:
        keys = list(keys) + ([partition_by] if partition_by and partition_by not in keys else [])
        fresh = anti_join_new_keys(fresh, target(), keys)
        # A write without rows would still leave a file, unless the table is partitioned.
        if partition_by is None and fresh.isEmpty():
            return 0
        before = target().count()
    # Spark sizes the files from what it shuffles: large partitions are split, small ones put together.
    if partition_by is None:
        fresh.hint("rebalance").write.mode("append").parquet(path)
    else:
        fresh.hint("rebalance", F.col(partition_by)).write.mode("append").partitionBy(partition_by).parquet(path)
    # Counting reads no column, only the row counts that Parquet files hold.
    return target().count() - before

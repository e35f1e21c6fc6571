"""A table holding the first row per key, maintained from a file stream.

Files may arrive in any order, so a later file can hold an earlier row (in
load order) for a key already stored.  Each micro-batch is therefore added to
the rows that wait beside the table.  Once as many wait as the table holds, they
are merged, so that a partition is not written anew for each batch:

1. waiting and stored rows of the partitions they share are reduced to the first
   row per key and written to a staging folder;
2. exactly those table partitions that change are overwritten from there.

Readers see the first row per key of both.  If a run dies while partitions are
being replaced, the stream replays the batch, which first publishes the staged
partitions again: no earlier row is lost and none is written twice.  The stream's
checkpoint records which files were processed, so a restart repeats no file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from tillroll.operators.merge import path_exists
from tillroll.operators.ordering import first_rows

# Tables of up to so many rows are merged with every batch, which takes little time.
SMALL_TABLE = 1_000_000

# A partition with more rows than this is merged by several tasks.
TASK_ROWS = 1_000_000


class FirstRowTable:
    """The first row per ``keys`` by ``order``, stored as Parquet partitioned
    by ``partition``, which the keys determine.  ``staging_path`` keeps the
    partitions that the last merge changed, ``waiting_path`` the batches that
    are not merged yet."""

    def __init__(
        self,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        partition: str,
        staging_path: str | None = None,
        waiting_path: str | None = None,
        small: int = SMALL_TABLE,
    ) -> None:
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order)
        self.partition = partition
        self.staging_path = staging_path or f"{path.rstrip('/')}_staged"
        self.waiting_path = waiting_path or f"{path.rstrip('/')}_waiting"
        self.small = small

    def read(self, spark: SparkSession) -> DataFrame:
        stored, waiting = self._stored(spark), self._waiting(spark)
        shared = list(self._sizes(waiting))
        if not shared:
            return stored
        both = F.col(self.partition).isin(shared)
        return stored.where(~both | F.col(self.partition).isNull()).unionByName(self._merged(stored.where(both), waiting).drop("_new"))

    def _rows(self, spark: SparkSession, path: str) -> DataFrame:
        if not path_exists(spark, path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", path).parquet(path).select(*self.schema.fieldNames())

    def _stored(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, self.path)

    def _waiting(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, self.waiting_path)

    def _sizes(self, rows: DataFrame) -> dict:
        """Rows per partition value; days or buckets are few."""
        return {r[0]: r[1] for r in rows.groupBy(self.partition).count().collect()}

    def _merged(self, stored: DataFrame, waiting: DataFrame) -> DataFrame:
        """The first row per key of both, and whether it was waiting.

        Rows are dealt out by partition, so that one shuffle serves the pick and the write."""
        rows = stored.withColumn("_new", F.lit(False)).unionByName(waiting.withColumn("_new", F.lit(True)))
        shares = 1 + max(self._sizes(rows).values(), default=0) // TASK_ROWS
        dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*self.keys), F.lit(shares))).repartition(self.partition, "_share")
        return first_rows(dealt, [self.partition, "_share", *self.keys], [*self.order, "_new"], [*self.schema.fieldNames(), "_new"])

    def _staged(self, spark: SparkSession) -> DataFrame:
        fields = [StructField("batch_id", LongType()), StructField("_new", BooleanType())]
        return spark.read.schema(StructType(self.schema.fields + fields)).parquet(self.staging_path)

    def _replace(self, rows: DataFrame) -> None:
        """Replace the table's partitions that the rows fall in."""
        writer = rows.select(*self.schema.fieldNames()).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.option("compression", "zstd").partitionBy(self.partition).parquet(self.path)

    def _is_replay(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether the staged partitions are complete and come from this batch."""
        if not path_exists(spark, f"{self.staging_path}/_SUCCESS"):
            return False
        first = self._staged(spark).select("batch_id").first()
        return first is not None and first[0] == batch_id

    def _keep_waiting(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch to the waiting rows; a replay replaces what it wrote before."""
        writer = batch.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy("batch_id").parquet(self.waiting_path)

    def _merge_waiting(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the waiting rows into the partitions that they change; none wait afterwards."""
        waiting, stored = self._waiting(spark), self._stored(spark)
        arrived, held = list(self._sizes(waiting)), set(self._sizes(stored))
        there = F.col(self.partition).isin([value for value in arrived if value in held])
        if not held.issuperset(arrived):
            # Nothing is lost if this write stops half way: the rows still wait.
            self._replace(self._merged(stored.limit(0), waiting.where(~there)))
        if held.intersection(arrived):
            merged = self._merged(stored.where(there), waiting.where(there)).withColumn("batch_id", F.lit(batch_id).cast("long"))
            merged.write.mode("overwrite").option("compression", "zstd").parquet(self.staging_path)
            changed = [r[0] for r in self._staged(spark).where("_new").select(self.partition).distinct().collect()]
            if changed:
                self._replace(self._staged(spark).where(F.col(self.partition).isin(changed)))
        nothing = spark.createDataFrame([], StructType(self.schema.fields + [StructField("batch_id", LongType())]))
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("batch_id").parquet(self.waiting_path)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self._is_replay(spark, batch_id):
            self._replace(self._staged(spark))
        if batch_id == 0:
            # Batches that wait from an earlier stream have the same numbers as those of this one.
            self._merge_waiting(spark, batch_id)
        self._keep_waiting(batch, batch_id)
        if self._stored(spark).count() <= max(self.small, self._waiting(spark).count()):
            self._merge_waiting(spark, batch_id)


def run_file_stream(
    spark: SparkSession,
    landing_dir: str,
    file_schema: StructType,
    prepare: Callable[[DataFrame], DataFrame],
    table: FirstRowTable,
    checkpoint_dir: str,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = 100,
    available_now: bool = True,
):
    """Start a stream over the files landing in ``landing_dir`` that merges
    each micro-batch (after ``prepare``) into ``table``.  Returns the query."""
    reader = spark.readStream.schema(file_schema).format(file_format)
    if file_format == "csv":
        reader = reader.option("header", "true").option("multiLine", "true").option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = prepare(reader.load(landing_dir))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

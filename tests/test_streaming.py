"""The first-row table a stream maintains: out-of-order batches, replays, and
recovery of a partition whose rewrite was interrupted."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tillroll.streaming.first_row_table import FirstRowTable

SCHEMA = StructType([
    StructField("source_file", StringType()),
    StructField("row_idx", LongType()),
    StructField("k", StringType()),
    StructField("v", StringType()),
    StructField("part", IntegerType()),
])


def table():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return FirstRowTable(f"{root}/t", SCHEMA, ["k"], ["source_file", "row_idx"], "part")


def batch(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def state(spark, t):
    return sorted((r.k, r.v) for r in t.read(spark).collect())


def test_later_file_with_earlier_rows_wins(spark):
    t = table()
    # Made-up rows: file "b" arrives before file "a", which sorts first.
    t.merge(batch(spark, [("b", 0, "x", "from b", 1), ("b", 1, "y", "only b", 2)]), 0)
    assert state(spark, t) == [("x", "from b"), ("y", "only b")]
    t.merge(batch(spark, [("a", 5, "x", "from a", 1)]), 1)
    assert state(spark, t) == [("x", "from a"), ("y", "only b")]
    t.merge(batch(spark, [("a", 5, "x", "from a", 1)]), 1)
    assert state(spark, t) == [("x", "from a"), ("y", "only b")]


def test_replay_restores_an_interrupted_rewrite(spark):
    t = table()
    t.merge(batch(spark, [("a", 0, "x", "x1", 1), ("a", 1, "z", "z1", 1)]), 0)
    t.merge(batch(spark, [("b", 0, "w", "w1", 1)]), 1)
    # Replace partition 1 by a part of its rows, as a rewrite that died part way would leave it.
    partial = batch(spark, [("a", 0, "x", "x1", 1)])
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(t.path)
    assert state(spark, t) == [("x", "x1")]
    t.merge(batch(spark, [("b", 0, "w", "w1", 1)]), 1)
    assert state(spark, t) == [("w", "w1"), ("x", "x1"), ("z", "z1")]


def test_a_batch_rewrites_only_partitions_that_change(spark):
    t = table()
    t.merge(batch(spark, [("b", 0, "x", "x1", 1), ("b", 1, "y", "y1", 2)]), 0)
    before = {path: path.stat().st_mtime_ns for path in Path(t.path).rglob("*.parquet")}
    # A later row for x changes nothing; z is new in partition 2.
    t.merge(batch(spark, [("c", 0, "x", "later", 1), ("c", 1, "z", "z1", 2)]), 1)
    t.merge(batch(spark, [("d", 0, "y", "later", 2)]), 2)
    assert state(spark, t) == [("x", "x1"), ("y", "y1"), ("z", "z1")]
    after = {path: path.stat().st_mtime_ns for path in Path(t.path).rglob("*.parquet")}
    assert {p: n for p, n in before.items() if "part=1" in str(p)} == {p: n for p, n in after.items() if "part=1" in str(p)}


def test_a_batch_that_died_before_publishing_is_finished(spark):
    t = table()
    t.merge(batch(spark, [("a", 0, "x", "x1", 1)]), 0)
    # What a run leaves that staged its batch but died while removing the old partition.
    staged = batch(spark, [("a", 0, "x", "x1", 1), ("b", 0, "w", "w1", 1)]).withColumn("batch_id", F.lit(1).cast("long"))
    staged.write.mode("overwrite").parquet(t.staging_path)
    batch(spark, [("b", 9, "w", "other", 1)]).write.mode("overwrite").partitionBy("part").parquet(t.path)
    t.merge(batch(spark, [("b", 0, "w", "w1", 1)]), 1)
    assert state(spark, t) == [("w", "w1"), ("x", "x1")]


def test_batches_wait_until_they_are_as_many_as_the_stored_rows(spark):
    t = table()
    t.small = 0
    # Made-up rows: four keys of one partition, then batches of one and two rows for it.
    t.merge(batch(spark, [("b", n, key, f"{key}1", 1) for n, key in enumerate("wxyz")]), 0)
    before = {path: path.stat().st_mtime_ns for path in Path(t.path).rglob("*.parquet")}
    t.merge(batch(spark, [("a", 0, "x", "earlier", 1)]), 1)
    t.merge(batch(spark, [("c", 0, "y", "later", 1), ("c", 1, "v", "v1", 1)]), 2)
    expected = [("v", "v1"), ("w", "w1"), ("x", "earlier"), ("y", "y1"), ("z", "z1")]
    assert state(spark, t) == expected
    assert {path: path.stat().st_mtime_ns for path in Path(t.path).rglob("*.parquet")} == before
    t.merge(batch(spark, [("c", 1, "v", "v1", 1), ("c", 2, "u", "u1", 2)]), 3)
    assert state(spark, t) == [("u", "u1"), *expected]
    assert spark.read.parquet(t.path).count() == 6


def test_a_new_stream_keeps_what_waits_from_the_one_before(spark):
    t = table()
    t.small = 0
    t.merge(batch(spark, [("b", n, key, f"{key}1", 1) for n, key in enumerate("wxyz")]), 0)
    t.merge(batch(spark, [("c", 0, "v", "v1", 1)]), 1)
    for n, key in enumerate("tu"):
        t.merge(batch(spark, [("d", n, key, f"{key}1", 1)]), n)
    assert state(spark, t) == [(key, f"{key}1") for key in "tuvwxyz"]


def test_colour_batches_merge_with_their_own_columns(spark):
    from tillroll.streaming.tables import colour_dim_table

    t = colour_dim_table(tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    # Made-up colourways; the dimension has a column is_new of its own.
    for n, (file, new) in enumerate([("b", True), ("a", False), ("c", True)]):
        row = {"source_file": file, "row_idx": 0, "id": "x", "is_new": new, "bucket": 1}
        t.merge(spark.createDataFrame([tuple(row.get(c) for c in t.schema.fieldNames())], t.schema), n)
    assert [(r.source_file, r.is_new) for r in t.read(spark).collect()] == [("a", False)]

"""The skew-safe rank gives exactly Spark's rank() on random groups, with a
hot group, ties and null values."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import rank_desc


def test_rank_desc_equals_window_rank(spark):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        group = "hot" if i % 3 else rng.choice(["a", "b", None, "c"])
        value = None if rng.random() < 0.05 else Decimal(rng.randint(0, 400)) / 4
        rows.append((f"p{i}", group, value))
    df = spark.createDataFrame(rows, "item string, grp string, total decimal(28,2)")
    ours = rank_desc(df.repartition(5), "grp", "total", "r").select("item", "r")
    w = Window.partitionBy("grp").orderBy(F.col("total").desc_nulls_last())
    theirs = df.withColumn("r", F.rank().over(w)).select("item", "r")
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, theirs.collect()))


def test_rank_desc_single_row_and_all_ties(spark):
    df = spark.createDataFrame([("x", "g", Decimal(1)), ("y", "h", Decimal(2)), ("z", "h", Decimal(2))],
                               "item string, grp string, total decimal(28,2)")
    got = {r.item: r.r for r in rank_desc(df, "grp", "total", "r").collect()}
    assert got == {"x": 1, "y": 1, "z": 1}

"""Rank within groups without sorting a whole group in one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sends every row of a group to
one task.  When one group holds a large share of the rows, that task holds it
all.  ``rank_desc`` gives the same ranks (1 plus the number of rows in the group
with a greater value; ties share a rank and leave gaps; null values rank
last) from Spark's distributed sort:

1. count rows per distinct (group, value), combined map-side;
2. sort those counts globally by (group, value descending).  The sort is
   range-partitioned, so a large group is split over several partitions;
   each row's partition is recorded and the result checkpointed, so every
   later step sees the same placement;
3. per row, the rows of its group before it in its own partition (a window
   over one slice of one partition);
4. per (partition, group) slice, the rows of the group in earlier
   partitions (a window over at most one row per partition);
5. rank = 1 + both counts, joined back on (group, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root


def rank_desc(df: DataFrame, group: str, value: str, out: str = "rank", descending: bool = True) -> DataFrame:
    """``df`` with ``out``: the rank of ``value`` within ``group``, greatest
    first (least first when not ``descending``); null values rank last.

    ``df`` is used twice, so it is checkpointed first: rank small, aggregated
    rows."""
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    direction = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.orderBy(F.col(group).asc_nulls_last(), direction)
    placed = ordered.withColumn("_part", F.spark_partition_id()).checkpoint()

    in_slice = Window.partitionBy("_part", group).orderBy(direction).rowsBetween(Window.unboundedPreceding, -1)
    within = placed.withColumn("_above", F.coalesce(F.sum("_n").over(in_slice), F.lit(0)))

    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("_part", group)
        .agg(F.sum("_n").alias("_slice"))
        .withColumn("_offset", F.coalesce(F.sum("_slice").over(earlier), F.lit(0)))
        .select(F.col("_part").alias("_p2"), F.col(group).alias("_g2"), "_offset")
    )
    ranks = within.join(slices, (F.col("_part") == F.col("_p2")) & F.col(group).eqNullSafe(F.col("_g2"))).select(
        F.col(group).alias("_rg"),
        F.col(value).alias("_rv"),
        (F.col("_offset") + F.col("_above") + 1).cast("int").alias(out),
    )
    joined = df.join(ranks, df[group].eqNullSafe(ranks["_rg"]) & df[value].eqNullSafe(ranks["_rv"]), "left")
    return joined.drop("_rg", "_rv")

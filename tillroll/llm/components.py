"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored


def _lowest(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours."""
    return links.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node from which a smaller one can be reached.

    ``links`` has long columns ``a`` and ``b``; direction, repeats, nulls and
    links of a node to itself do not matter.  A component is named by its
    smallest node, which has no row itself.

    Alternates two steps until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours as well.  The
    number of steps grows with the logarithm of the graph, no step holds a
    node's neighbours in memory, and each step's links are written to the
    shared checkpoint folder.
    """
    stars = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    before = None
    while (state := stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()) != before:
        before = state
        both = stars.union(stars.select("root", "node"))
        large = (
            both.where("root > node").join(_lowest(both), "node").select(F.col("root").alias("node"), F.col("low").alias("root")).distinct()
        )
        small = large.join(_lowest(large), "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("root")), F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("link")
        )
        stars = stored(small.select("link.*").where("node <> root").distinct(), "components")
    return stars.select("node", F.col("root").alias("component"))

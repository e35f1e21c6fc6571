"""Mix sources to target weights by repeating or leaving out documents.

A source whose target is ``r`` times its size keeps each document ``r`` times
on average.  The whole part of ``r`` is certain; the fraction is settled by
pivotal sampling: two documents of a source exchange probability, weighted by
their sizes, until one of them is certainly in or out, and the other goes on
to the next.  So a source's words miss its target by one document at most.

The exchange runs inside groups of bounded size.  What one group leaves
undecided enters the next level's groups, so a source of any size is settled
in a few levels.  All of it is DataFrame expressions on (id, source, size)
rows; texts are joined back once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import WORD, stored, whole_text

GROUP_ROWS = 256


def text_sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the number of words in each document."""
    return docs.select("doc_id", "source", F.regexp_count(whole_text(), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, max_repeats: int = 3) -> DataFrame:
    """(source, n_docs, source_size, target), one row per source.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3, ... and
    share the size of the whole corpus.  No target exceeds ``max_repeats``
    times the source's size; what is cut off goes to the others by weight.
    The share per weight is the level at which the sources, filled in order of
    their limit per weight, use up the corpus size.
    """
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    all_sources = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
        .withColumn("cap", F.col("source_size") * max_repeats)
        .withColumn("place", F.row_number().over(fill))
        .withColumn("full", F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open_weight", F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(all_sources) - F.col("full")) / F.col("open_weight"))
        # The level of the first source that it does not fill holds for all.
        .withColumn("reached", F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("place", "level")))
        .withColumn("level", F.min("reached").over(all_sources)["level"])
        .select("source", "n_docs", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))
    )


def _chance(*columns: Column) -> Column:
    """A number in [0, 1) that depends on the columns only."""
    return F.xxhash64(*columns).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))


def _exchange(state: Column, item: Column, seed: int) -> Column:
    """One pivotal step: the open document meets ``item`` and one of them is settled."""
    open_, settled = state["open"], state["settled"]
    size_a, size_b, p_a, p_b = open_["size"], item["size"], open_["p"], item["p"]
    to_b = F.least(size_a * p_a, size_b * (1 - p_b))
    to_a = F.least(size_b * p_b, size_a * (1 - p_a))
    give_b = _chance(F.lit(seed), open_["id"], item["id"]) * (to_a + to_b) < to_a
    # Whichever side the minimum came from has nothing left to give or take.
    a_done = F.when(give_b, size_a * p_a <= size_b * (1 - p_b)).otherwise(size_a * (1 - p_a) <= size_b * p_b)
    moved = F.when(give_b, to_b).otherwise(-to_a)

    def entry(of: Column, p: Column) -> Column:
        return F.struct(of["size"].alias("size"), of["id"].alias("id"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), p)).alias("p"))

    def certain(of: Column, taken: Column) -> Column:
        return entry(of, F.when(taken, 1.0).otherwise(0.0))

    met = F.struct(
        F.when(a_done, entry(item, p_b + moved / size_b)).otherwise(entry(open_, p_a - moved / size_a)).alias("open"),
        F.array_append(settled, F.when(a_done, certain(open_, ~give_b)).otherwise(certain(item, give_b))).alias("settled"),
    )
    return F.when(open_.isNull(), F.struct(item.alias("open"), settled.alias("settled"))).otherwise(met)


def _settle(rows: DataFrame, group_rows: float, seed: int) -> DataFrame:
    """Run the exchange in groups of about as many documents of a source as the level allows."""
    entry = f"struct<size:double,id:{rows.schema['id'].dataType.simpleString()},p:double>"
    start = F.struct(F.lit(None).cast(entry).alias("open"), F.array().cast(f"array<{entry}>").alias("settled"))
    group = F.pmod(F.xxhash64(F.lit(seed), "id"), F.ceil(F.col("n_docs") / F.lit(group_rows)))
    return stored(
        rows.groupBy("source", "n_docs", group.alias("group"))
        # From large to small, so that the document left open at the end tends to be a small one.
        .agg(F.sort_array(F.collect_list(F.struct("size", "id", "p")), asc=False).alias("items"))
        .select("source", "n_docs", F.aggregate("items", start, lambda state, item: _exchange(state, item, seed)).alias("state")),
        "mix-level",
    )


def draw_copies(sizes: DataFrame, seed: int = 17, max_repeats: int = 3) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often each document is taken.

    ``sizes`` has doc_id, source and size.  Rows that repeat a doc_id within a
    source are one document, whose size is their sum.  A document without words
    is drawn on its own.  Equal input gives equal draws, however it is
    partitioned.
    """
    documents = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    targets = source_targets(documents, max_repeats).withColumnRenamed("source", "_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = stored(
        documents.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(F.col("doc_id").alias("id"), "source", "size", "n_docs", "source_size", "target", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("p")),
        "mix-rates",
    )
    level = rated.where("p > 0 and size > 0").select("id", "source", "n_docs", F.col("size").cast("double").alias("size"), "p")
    most = rated.agg(F.max("n_docs")).first()[0] or 0
    alone = (_chance(F.lit(seed), "id", "source") < F.col("p")).cast("int")
    drawn, group_rows = rated.where("p > 0 and size = 0").select("id", "source", alone.alias("extra")), 1
    while group_rows < most:
        group_rows *= GROUP_ROWS
        done = _settle(level, float(group_rows), seed + group_rows)
        drawn = drawn.union(done.select("source", F.explode("state.settled").alias("item")).select("item.id", "source", F.col("item.p").cast("int")))
        level = done.where("state.open is not null").select("state.open.id", "source", "n_docs", "state.open.size", "state.open.p")
    # What is left is one document per source, which goes to the nearer side.
    drawn = drawn.union(level.select("id", "source", (F.col("p") >= 0.5).cast("int"))).select(F.col("id").alias("_id"), F.col("source").alias("_source"), "extra")
    same = F.col("id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return rated.join(drawn, same, "left").select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"),
    )


def mix_sources(docs: DataFrame, seed: int = 17, max_repeats: int = 3) -> DataFrame:
    """The documents of the mixed corpus, each repeated as often as it is taken.

    Needs doc_id, source and text; other columns pass through.  A null text has
    no words, null sources are one source, and rows that repeat a doc_id within
    a source are taken together.
    """
    copies = draw_copies(stored(text_sizes(docs), "mix-sizes"), seed, max_repeats).where("copies > 0")
    drawn = copies.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("copies").alias("_copies"))
    joined = docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_id"]) & docs["source"].eqNullSafe(drawn["_source"]))
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies")))
    return repeated.select(*(docs[f"`{c}`"] for c in docs.columns))

"""Near-duplicate embeddings by cosine, from int8 tile products.

Vectors are compared within their label.  A label's vectors are dealt into
tiles of bounded size, and each pair of tiles is one task's work: the int8
codes of both tiles are multiplied as matrices.  Rounding a vector to int8
moves it by a known distance, which bounds the error of each product.  Pairs
surely above or below the threshold are settled by it; only the others are
computed again in double precision.

A task returns each vector's number of links and a spanning forest of them, so
what leaves a tile pair is no longer than the tiles, however many pairs link.
Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.frames import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TILE_ROWS = 2048
# Slack for the rounding of 32-bit products of unit vectors.
ROUNDING = 1e-5


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, the scale of each, and how far each was moved."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` have a cosine of at least ``threshold``.

    Rows are finite and not zero."""
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    codes_a, scale_a, moved_a = quantised(a / norm_a[:, None])
    codes_b, scale_b, moved_b = quantised(b / norm_b[:, None])
    # Products of int8 codes are whole numbers that 32-bit floats hold exactly up to 1040 dimensions.
    exact = np.float32 if a.shape[1] <= 1040 else np.float64
    product = (codes_a.astype(exact) @ codes_b.astype(exact).T) * scale_a[:, None].astype(exact) * scale_b.astype(exact)
    error = (moved_a[:, None] + moved_b + moved_a[:, None] * moved_b + ROUNDING).astype(exact)
    links = product - error >= threshold
    rows, columns = np.nonzero((product + error >= threshold) & ~links)
    for start in range(0, len(rows), 1 << 16):
        i, j = rows[start : start + (1 << 16)], columns[start : start + (1 << 16)]
        links[i, j] = np.einsum("nd,nd->n", a[i], b[j]) / (norm_a[i] * norm_b[j]) >= threshold
    return links


def _tile_links(threshold: float):
    def rows(tiles: pa.Table) -> pa.Table:
        ids = tiles["id"].to_numpy()
        copies = tiles["copies"].to_numpy()
        first = tiles["first"].to_numpy(zero_copy_only=False)
        same_tile = tiles["i"][0].as_py() == tiles["j"][0].as_py()
        vectors = tiles["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
        a = np.arange(len(ids)) if same_tile else np.flatnonzero(first)
        b = a if same_tile else np.flatnonzero(~first)
        links = linked(vectors[a], vectors[b], threshold)
        if same_tile:
            np.fill_diagonal(links, False)
        count = np.zeros(len(ids), np.int64)
        count[a] = links @ copies[b]
        if not same_tile:
            count[b] = copies[a] @ links
        # Each vector takes the smallest id among its links until none changes.
        root, none = ids.copy(), np.iinfo(np.int64).max
        rows_linked, columns_linked = np.flatnonzero(links.any(1)), np.flatnonzero(links.any(0))
        links = links[np.ix_(rows_linked, columns_linked)]
        a, b = a[rows_linked], b[columns_linked]
        while len(a):
            before = root.copy()
            root[b] = np.minimum(root[b], np.where(links, root[a][:, None], none).min(0))
            root[a] = np.minimum(root[a], np.where(links, root[b], none).min(1))
            if (root == before).all():
                break
        found = count > 0
        return pa.table({"id": ids[found], "links": count[found], "root": root[found]})

    return rows


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Needs a long vec_id, an array column embedding and label.  Vectors link if
    their labels and dimensions are equal and their cosine is at least
    ``threshold``.  A vector whose label or vec_id is null, or that is null,
    zero or holds null or non-finite components, links with nothing.  Of rows
    that repeat a vec_id, the smallest (label, embedding) counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        vectors.select(F.col("vec_id").alias("id"), F.struct("label", "embedding").alias("row"))
        .where("id is not null").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
        .where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    )
    usable = stored(usable, "vectors")
    distinct = stored(
        usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn("size", F.size("embedding")),
        "distinct-vectors",
    )
    tiles = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / F.lit(tile_rows)).alias("tiles"))
    dealt = distinct.join(tiles, ["label", "size"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    pairs = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))).select(
        "label", "size", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), (F.col("tile") <= F.col("other")).alias("first"), "id", "copies", "embedding"
    )
    found = stored(pairs.groupBy("label", "size", "i", "j").applyInArrow(_tile_links(threshold), "id long, links long, root long"), "vector-links")
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(links, "id", "left").join(groups, distinct["id"] == groups["node"], "left")
        .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
        .where("n_links > 0")
    )
    members = usable.join(named, ["label", "embedding"]).select(F.col("id").alias("_id"), "n_links", "component_id")
    return vectors.select("vec_id").join(members, F.col("vec_id") == F.col("_id"), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )

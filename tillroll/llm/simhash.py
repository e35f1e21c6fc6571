"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: set if most of the
text's word shingles have it set.  Texts that differ in few words get
fingerprints that differ in few bits.

Close fingerprints are found by the pigeonhole principle: cut into four
blocks, two fingerprints that differ in at most two bits agree in at least two
blocks.  So they are joined on each pair of blocks, and the distance of every
pair found is then verified.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.frames import stored, text_slices, utf8

# Executors need not have this package: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[text_slices.__module__])
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASH_SEED = 42
BLOCK_BITS = 16
BLOCKS = 4
MAX_BITS = 2
# Fingerprints that may share two blocks before they are linked by neighbours instead.
JOIN_ROWS = 64


def fingerprint(text: bytes, shingle_words: int, byte_bits: np.ndarray) -> int:
    """The SimHash of a text in UTF-8, as a signed 64-bit number; 0 without words.

    ``byte_bits`` holds the eight bits of each byte value."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, HASH_SEED) for s in shingles), ">u8", len(shingles))
    # Count the bytes at each of the eight positions, then the bits they hold.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ byte_bits
    return int(np.packbits(2 * counts.ravel() > len(shingles)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; a null text is empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8).reshape(-1, 1), axis=1).astype(np.int64)
        for part in text_slices(batches):
            prints = [fingerprint(text, shingle_words, byte_bits) for text in utf8(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, fingerprint long")


def close_pairs(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all fingerprints differing in at most two bits.

    ``prints`` has distinct fingerprints and their ids.  Where few share a pair
    of blocks, they are joined and verified.  Where many do, comparing all of
    them would take the square of their number.  Each of those is placed at
    itself and its 64 neighbours instead: two of them meet at one place exactly
    if they differ in at most two bits, and at most 65 meet at any place.
    """
    block = {i: F.shiftrightunsigned("fingerprint", i * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)) for i in range(BLOCKS)}
    keys = F.array(*(
        F.shiftleft(F.lit(n).cast("long"), 2 * BLOCK_BITS).bitwiseOR(F.shiftleft(block[i], BLOCK_BITS)).bitwiseOR(block[j])
        for n, (i, j) in enumerate(combinations(range(BLOCKS), BLOCKS - MAX_BITS))
    ))
    placed = prints.select("id", "fingerprint", F.explode(keys).alias("key"))
    crowded = placed.groupBy("key").count().where(F.col("count") > JOIN_ROWS).select("key")
    few, many = placed.join(crowded, "key", "left_anti"), placed.join(crowded, "key", "left_semi")
    left, right = few.alias("left"), few.alias("right")
    joined = left.join(right, "key").where(
        (F.col("left.id") < F.col("right.id")) & (F.bit_count(F.col("left.fingerprint").bitwiseXOR(F.col("right.fingerprint"))) <= MAX_BITS)
    )
    neighbours = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    met = (
        many.select("id", "fingerprint").distinct()
        .select("id", F.explode(neighbours).alias("flip"), "fingerprint")
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"))
        .agg(F.min("id").alias("a"), F.collect_list("id").alias("ids"))
        .where(F.size("ids") > 1)
    )
    return joined.select(F.col("left.id").alias("a"), F.col("right.id").alias("b")).union(met.select("a", F.explode("ids").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link if their fingerprints differ in at most two bits;
    ``component_id`` is the smallest doc_id reachable by links, itself
    included.  Needs a long doc_id and text.  Texts without words share the
    fingerprint 0.  Rows without a doc_id belong to the group of their
    fingerprint but never name it.
    """
    rows = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    found = components(close_pairs(distinct.where("id is not null")))
    groups = distinct.join(found, distinct["id"] == found["node"], "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the smallest doc_id.

    Rows that repeat a doc_id are kept once; rows without one are all kept."""
    kept = near_duplicates(docs, shingle_words).where("doc_id = component_id").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null"))

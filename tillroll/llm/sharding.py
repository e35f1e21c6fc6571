"""Place rows on shards by a lookup table that changes little when shards do.

Each shard has its own order of preference over the slots of a table of prime
size: a start and a step, both hashed from its name.  The shards take turns, and
each claims the first free slot of its order, so they get equally many slots up
to one.  A row's key is hashed to a slot, and the slot names its shard.  When a
shard goes, its slots are claimed by the others and nearly all other slots keep
their shard.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import replace_columns

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the position in ``shards`` of the shard that holds it.

    ``size`` is a prime well above the number of shards; names are distinct."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names and at least one slot each")
    if size < 2 or any(size % n == 0 for n in range(2, int(size**0.5) + 1)):
        raise ValueError("the table's size must be prime, so that every step reaches every slot")
    slots = [-1] * size
    at = [zlib.crc32(f"start {name}".encode()) % size for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (size - 1) + 1 for name in shards]
    for turn in range(size):
        shard = turn % len(shards)
        while slots[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        slots[at[shard]] = shard
    return slots


def place(rows: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``shard``, the name of the shard that each row's key is placed on.

    Equal keys share a shard.  Rows whose key is null are placed by all their
    values instead, so that many of them do not meet on one shard.  An input
    column named ``shard`` is replaced.  The table is broadcast: its size is
    fixed by ``size``, whatever the data.
    """
    table = rows.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, size))], "_slot long, _shard string"
    )
    hashable = [f"`{name}`" for name, kind in rows.dtypes if "map<" not in kind and "variant" not in kind]
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*hashable))
    placed = rows.withColumn("_key_slot", F.pmod(hashed, F.lit(size))).join(F.broadcast(table), F.col("_key_slot") == F.col("_slot"))
    return replace_columns(placed, shard=F.col("_shard")).drop("_slot", "_shard", "_key_slot")

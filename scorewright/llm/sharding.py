"""Placement of documents in shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table: it
starts at a slot and steps by a fixed stride, both hashed from its name. Shards take
turns, each claiming the first slot of its order that is still free, until none is. The
shards then hold equal shares, give or take one slot, and adding or removing a shard
moves few slots of the others. A document's key is hashed to a slot, and a broadcast of
the table gives its shard.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the owning shard for each slot; ``slots`` must be a prime number."""
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct, and from one to as many as there are slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: not a prime number")
    wanted = [zlib.crc32(f"start {s}".encode()) % slots for s in shards]
    stride = [zlib.crc32(f"stride {s}".encode()) % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[wanted[shard]] >= 0:
            wanted[shard] = (wanted[shard] + stride[shard]) % slots
        owner[wanted[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard``: one row per slot."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` as a struct column ``row``, with ``slot`` and ``shard`` beside it.

    Rows of one key share a slot, so a key should be as fine as a document's id. Rows
    with a null key are spread by the hash of the whole row instead.
    """
    whole = F.xxhash64(F.to_json(F.struct(*(F.col(f"`{c}`") for c in rows.columns))))
    hashed = F.coalesce(F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key).cast("string"))), whole)
    placed = rows.select(F.struct("*").alias("row"), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    table = lookup_table(rows.sparkSession, shards, slots)
    return placed.join(F.broadcast(table), "slot").select("row", "slot", "shard")


def write_shards(rows: DataFrame, key: str, shards: list[str], path: str) -> None:
    """Write ``rows`` as one Parquet folder ``shard=<name>`` per shard, without a shuffle.

    A column of ``rows`` that is itself called ``shard`` gives way to the new one.
    """
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c.lower() != "shard"]
    placed = assign_shards(rows, key, shards).select(*kept, "shard")
    placed.write.partitionBy("shard").parquet(path)

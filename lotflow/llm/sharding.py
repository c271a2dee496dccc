"""Places documents on shards through a lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  Shards take turns claiming their next free slot until the table is full, so
they hold nearly equal parts, and adding or removing one moves few documents.  A
document's slot comes from its id, which makes placement one lookup.

The table's size is fixed, so it may be sent to every task.  A document without an
id is placed by its text, which keeps such documents from piling up on one shard.
"""

from __future__ import annotations

import json
import math
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 65537
SHARDS = 64


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard (its place in the list) that holds each slot; ``slots`` must be prime."""
    if not 0 < len(set(shards)) == len(shards) <= slots or any(slots % d == 0 for d in range(2, math.isqrt(slots) + 1)):
        raise ValueError("needs different shard names and a prime number of slots that is not smaller")
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    table, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            table[at[shard]] = shard
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``, the name of each document's shard."""
    # A constant of fixed size, unfolded where the join sends it to every task.
    table = docs.sparkSession.range(1).select(F.posexplode(
        F.from_json(F.lit(json.dumps(fill_table(shards, slots))), "array<int>")).alias("_slot", "_shard"))
    names = F.from_json(F.lit(json.dumps(shards)), "array<string>")
    table = table.select("_slot", F.element_at(names, F.col("_shard") + 1).alias("_name"))
    key = F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).otherwise(F.xxhash64(docs["doc_id"]))
    placed = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "shard"]).alias("_row"),
                         F.pmod(key, F.lit(slots)).cast("int").alias("_slot"))
    return placed.join(F.broadcast(table), "_slot").select("_row.*", F.col("_name").alias("shard"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, [f"shard-{i:03d}" for i in range(SHARDS)]).select("doc_id", "shard")

"""Shards of near equal size: a minimax contiguous partition of ordered atomic groups."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored

#: Atomic groups. Equal texts are always in one; each holds about 1/65,536 of the other texts.
GROUPS = 1 << 16
#: Bytes that a document takes besides its text.
OVERHEAD = 8


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where to cut ordered sizes into contiguous shards so that the largest is as small as possible.

    Binary search finds the smallest capacity at which greedy filling needs no more than
    `shards`. Within that capacity each cut lies as near as possible to an even share of what
    is left, so that one huge group doesn't leave other shards empty. Returns the first
    group of each shard but the first.
    """
    until = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    n = len(sizes)

    def furthest(start: int, capacity: int) -> int:
        return int(np.searchsorted(until, until[start] + capacity, "right")) - 1

    def feasible(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = furthest(at, capacity)
        return at == n

    low, high = int(sizes.max(initial=0)), int(until[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    # From the right: the earliest start from which the remaining shards can hold the rest.
    earliest = [n]
    for _ in range(shards - 1):
        earliest.append(int(np.searchsorted(until, until[earliest[-1]] - low, "left")))
    found, at = [], 0
    for left in range(shards, 1, -1):
        even = until[at] + (until[-1] - until[at]) / left
        nearest = int(np.searchsorted(until, even))
        if nearest > at and even - until[nearest - 1] < until[min(nearest, n)] - even:
            nearest -= 1
        at = min(max(nearest, earliest[left - 1], at), furthest(at, low))
        found.append(at)
    return np.array(found, np.int64)


def shard_documents(docs: DataFrame, shards: int, text: Column | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard) of every row.

    Equal texts share a shard. Null texts count as empty; repeated rows get a slot each. The
    texts are read once; only the sizes of GROUPS groups reach the driver.
    """
    text = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"),
        F.spark_partition_id().alias("part"),
    )
    rows = stored(rows, "sized")
    sizes = np.zeros(GROUPS, np.int64)
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    starts = F.array(*(F.lit(int(s)) for s in cuts(sizes, shards))).cast("array<int>")
    rows = rows.withColumn("shard", F.size(F.filter(starts, lambda start: F.col("group") >= start)))
    # Slots: numbers within the rows of one input partition, after those of the earlier ones.
    before = "coalesce(sum(n) over (partition by shard order by part rows between unbounded preceding and 1 preceding), 0)"
    offsets = rows.groupBy("shard", "part").agg(F.count("*").alias("n")).select("shard", "part", F.expr(before).alias("before"))
    number = F.expr("row_number() over (partition by shard, part order by doc_id, text_crc32) - 1")
    return rows.withColumn("number", number).join(offsets, ["shard", "part"]).select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("number")).alias("slot"))


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write the documents, sharded by size, to one folder `shard=N` for each shard under path."""
    placed = shard_documents(docs, shards).select("doc_id", "text_crc32", "shard").distinct()
    crc = F.crc32(F.coalesce("text", F.lit("")))
    rows = docs.join(placed, docs.doc_id.eqNullSafe(placed.doc_id) & (crc == placed.text_crc32)).select(docs["*"], "shard")
    rows.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def place_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shards 0 to 23 of near equal bytes for all documents."""
    found = shard_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), 24)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))

"""Deal documents into shards of nearly equal size, keeping equal texts together.

Documents are ordered by a hash of their text and form atomic groups: all texts whose hash
falls into the same of a fixed number of bins. The smallest capacity at which consecutive
groups fit the shards is found by binary search, with a greedy check of each candidate.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window, functions as F

from moodwire.llm.tables import saved

BINS = 1 << 16
"""Number of atomic groups, and so the most rows that the driver ever reads."""
BLOCK_ROWS = 1_000_000
ROW_OVERHEAD = 16
"""Bytes counted for a row besides its text."""


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """The least capacity at which `sizes`, in order, fit into `shards` consecutive parts."""
    ends = [0, *accumulate(sizes)]

    def fits(capacity: int) -> bool:
        at = 0
        for _ in range(shards):
            at = bisect_right(ends, ends[at] + capacity) - 1
            if at == len(sizes):
                return True
        return False

    low, high = max([0, *sizes, -(-ends[-1] // shards)]), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def cuts(sizes: list[int], shards: int) -> list[int]:
    """The first group of each shard after the first: no shard exceeds the smallest capacity, and
    each cut lies as near to its even share as that allows."""
    ends, capacity = [0, *accumulate(sizes)], smallest_capacity(sizes, shards)
    least = [len(sizes)]  # the earliest cuts from which the rest still fits, from the last backwards
    for _ in range(shards - 1):
        least.append(bisect_left(ends, ends[least[-1]] - capacity))
    found = [0]
    for k, lowest in zip(range(1, shards), least[:0:-1]):
        even = ends[-1] * k / shards
        at = bisect_left(ends, even)
        at -= at > 0 and even - ends[at - 1] < ends[min(at, len(sizes))] - even
        furthest = bisect_right(ends, ends[found[-1]] + capacity) - 1
        found.append(max(found[-1], lowest, min(at, furthest)))
    return found[1:]


def assign_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of `docs` (doc_id, text).

    `size` is the text's length in UTF-8 bytes plus 16; a null text counts as empty. Rows with
    equal texts share a shard, however many they are, so one text that outweighs an even share
    fills its shard alone. `slot` numbers the rows of a shard from 0 without gaps. An empty table
    gives no rows; with fewer texts than shards, some shards stay empty.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    rows = saved(docs.select(
        docs["doc_id"], (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(BINS)).cast("int").alias("bin")))
    groups = rows.groupBy("bin").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy("bin").collect()
    starts = cuts([g["size"] for g in groups], shards) if groups else []
    bounds = [groups[at]["bin"] if at < len(groups) else BINS for at in starts]
    shard = sum(((F.col("bin") >= b).cast("int") for b in bounds), F.lit(0))
    # Rows are numbered in blocks that one task can sort, and blocks are numbered by their counts.
    blocks = max(1, sum(g["n"] for g in groups) // BLOCK_ROWS)
    placed = rows.withColumns({"shard": shard, "block": F.pmod(F.xxhash64("doc_id", "text_crc32", F.lit(1)), F.lit(blocks)).cast("int")})
    return _numbered(placed)


def _numbered(placed: DataFrame) -> DataFrame:
    inside = Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
    offsets = counts.select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    return placed.withColumn("at", F.row_number().over(inside) - 1).join(offsets, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("at") + F.col("offset")).alias("slot"))

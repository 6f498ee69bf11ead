"""Shards of near-equal size that never separate equal texts.

Documents are atomic groups: rows with equal texts stay together. Groups are put
in the order of a hash and neighbouring groups joined into at most ``units``
ordered units, whose sizes fit on the driver at any scale. A unit larger than an even
share gets a shard of its own. For the others, the smallest capacity for which they fit
into contiguous shards is found by binary search, each guess checked by filling shards
greedily. Within that capacity each cut is made as near as possible to an even share of
what is left.

Only the text's size and hashes leave the first scan. Null texts count as empty.
Equal rows get different slots of one shard; extra columns are not carried.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeshift.llm.text import text_of
from lakeshift.session import saved

#: Bytes that each row takes besides its text.
ROW_BYTES = 8


def oversized(sizes: list[int], shards: int) -> list[int]:
    """Places of the sizes above an even share of what the larger ones leave."""
    out, left = [], sum(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if sizes[i] * (shards - len(out)) <= left:
            break
        out.append(i)
        left -= sizes[i]
    return out


def cut_evenly(sizes: list[int], shards: int) -> list[int]:
    """Starts of the shards after the first, for the smallest largest shard."""
    ends = [0, *accumulate(sizes)]

    def cuts(capacity: int) -> list[int]:
        out, used = [], 0
        while len(out) < shards and used + capacity < ends[-1]:
            out.append(bisect_right(ends, used + capacity) - 1)
            used = ends[out[-1]]
        return out

    if not sizes:
        return []
    low, high = max(sizes), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if len(cuts(middle)) < shards else (middle + 1, high)
    # From the end: where each shard must start at the earliest for the rest to fit.
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low) if ends[earliest[-1]] > low else 0)
    out, at = [], 0
    for left in range(shards, 1, -1):
        even = ends[at] + (ends[-1] - ends[at]) / left
        near = bisect_left(ends, even)
        near -= even - ends[near - 1] < ends[near] - even
        at = min(max(near, at + 1, earliest[left - 1]), bisect_right(ends, ends[at] + low) - 1)
        if at >= len(sizes):
            break
        out.append(at)
    return out


def assign_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id", text: str = "text",
                  units: int = 1 << 16) -> DataFrame:
    """Per row: its id, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    rows = saved(docs.select(
        F.col(id_column), (F.octet_length(text_of(text)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text_of(text), "UTF-8")).alias("text_crc32"),
        F.pmod(F.xxhash64(text_of(text)), F.lit(units)).alias("unit")), "shards")
    sized = rows.groupBy("unit").agg(F.sum("size").alias("size")).orderBy("unit").collect()
    alone = [sized[i].unit for i in oversized([r.size for r in sized], shards)]
    others = [r for r in sized if r.unit not in alone]
    starts = [others[i].unit for i in cut_evenly([r.size for r in others], shards - len(alone))]
    listed = lambda units: F.array(*map(F.lit, units)).cast("array<long>")
    own = F.array_position(listed(alone), F.col("unit"))
    shard = (F.when(own > 0, own - 1)
             .otherwise(len(alone) + F.size(F.filter(listed(starts), lambda s: s <= F.col("unit")))).cast("int"))
    # Spreading each shard over several partitions by a random key splits large groups too.
    placed = saved(
        rows.withColumn("shard", shard).withColumn("_spread", F.rand(7))
        .repartitionByRange("shard", "_spread").sortWithinPartitions("shard")
        .select(id_column, "size", "text_crc32", "shard", F.spark_partition_id().alias("_part"),
                F.monotonically_increasing_id().alias("_at")), "slots")
    # One row per partition and shard at most, whatever the number of documents.
    pieces = placed.groupBy("shard", "_part").agg(F.min("_at").alias("_from"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("shard").orderBy("_part")) - F.col("_n")
    offsets = pieces.select("shard", "_part", (before - F.col("_from")).alias("_offset"))
    return (placed.join(F.broadcast(offsets), ["shard", "_part"])
            .select(id_column, "size", "text_crc32", "shard", (F.col("_at") + F.col("_offset")).alias("slot")))

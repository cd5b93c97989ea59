"""Shards of nearly equal size that never separate equal texts.

Equal texts fall into the same of ``BUCKETS`` ordered buckets, so a bucket is an atomic group and the plan's size does
not depend on the corpus. The buckets are cut into contiguous shards: the smallest shard capacity for which a greedy
cut needs no more than the given number of shards is found by binary search over the bucket sizes, and the cuts are then
placed as evenly as that capacity allows. A bucket that alone outweighs an even share of the rest (a text that a third
of all rows repeat) gets a shard of its own first, since no cut could balance it.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.tables import fresh, numbered, read, staged

SHARDS = 40
BUCKETS = 1 << 14
ROW_BYTES = 16      # what a row takes besides its text


def _greedy_shards(ends: list[int], capacity: int, limit: int) -> int:
    """Contiguous shards of at most ``capacity`` that a greedy cut makes, counted up to one above ``limit``."""
    used, at = 0, 0
    while at < len(ends) - 1 and used <= limit:
        at = bisect_right(ends, ends[at] + capacity) - 1
        used += 1
    return used


def contiguous_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where shards 1, 2, ... begin in ``sizes`` so that the largest shard is as small as possible."""
    ends = [0, *accumulate(sizes)]
    largest = max(sizes, default=0)
    low = max(largest, -(-ends[-1] // shards))
    high = low + largest
    while low < high:
        middle = (low + high) // 2
        if _greedy_shards(ends, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    fits = [len(sizes)]      # fits[k]: first item from which k shards hold all the rest
    for _ in range(shards - 1):
        fits.append(bisect_left(ends, ends[fits[-1]] - low))
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        even = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        near = bisect_left(ends, even)
        if near and even - ends[near - 1] < ends[min(near, len(sizes))] - even:
            near -= 1
        at = min(max(near, fits[left], at), bisect_right(ends, ends[at] + low) - 1)
        cuts.append(at)
    return cuts


def shard_of_buckets(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """(buckets with a shard of their own, first bucket of each further shard among the rest)."""
    alone: dict[int, int] = {}
    rest = sum(sizes.values())
    for bucket in sorted(sizes, key=lambda b: (-sizes[b], b)):
        left = shards - len(alone)
        if left == 1 or sizes[bucket] * left < rest:
            break
        alone[bucket] = left - 1
        rest -= sizes[bucket]
    ordered = sorted(b for b in sizes if b not in alone)
    cuts = contiguous_cuts([sizes[b] for b in ordered], shards - len(alone))
    return alone, [ordered[c] if c < len(ordered) else BUCKETS for c in cuts]


def _looked_up(bucket: Column, alone: dict[int, int], begins: list[int]) -> Column:
    shard = sum(((bucket >= b).cast("int") for b in begins), F.lit(0))
    for own, number in alone.items():
        shard = F.when(bucket == own, number).otherwise(shard)
    return shard.cast("int")


def balanced_shards(docs: DataFrame, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, size, text_crc32, shard, slot), one row for every row of ``docs``.

    ``size`` is the UTF-8 bytes of the text and ``ROW_BYTES``. ``slot`` counts the rows of a shard from 0 in order of
    the key. A null text has no bytes and goes where empty texts go. Rows with the same key have slots of their own.
    """
    body = F.coalesce(text, F.lit(""))
    rows = staged(docs.select(
        key, (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        F.pmod(F.xxhash64(body), F.lit(BUCKETS)).cast("int").alias(bucket := fresh("bucket"))))
    sizes = dict(rows.groupBy(bucket).agg(F.sum("size")).collect())
    rows = rows.withColumn("shard", _looked_up(F.col(bucket), *shard_of_buckets(sizes, shards))).drop(bucket)
    ordered = staged(rows.repartitionByRange("shard", key, "text_crc32").sortWithinPartitions("shard", key, "text_crc32"))
    placed = numbered(ordered, at := fresh("at"))
    first = dict(placed.groupBy("shard").agg(F.min(at)).collect())
    begin = F.get(F.lit([first.get(s, 0) for s in range(shards)]), F.col("shard"))
    return placed.withColumn("slot", F.col(at) - begin).drop(at)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its shard and its place there; shards have nearly equal bytes."""
    return balanced_shards(read(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints within ``radius`` differing bits are linked, exactly: of ``radius + 1`` segments of the 64 bits, two such
fingerprints agree in one at least. Distinct fingerprints that agree in a segment form a group, and a group is
compared in tiles: sorted by population count, exclusive-or and bit counts over whole tiles, and no comparison of tiles
whose population counts lie further apart than the radius. A group beyond ``GROUP_ROWS`` is dealt to one task for each
pair of its parts, so no task holds more than two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.components import components
from fleetkit.llm.tables import fresh, read, staged
from fleetkit.llm.tiles import by_unit, groups_of, merge_roots, paired_parts

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
GROUP_ROWS = 8192
TILE = 512


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority of the bits of the XXH64 of all word shingles; zero without words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()     # of bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-shingle_words] + 1))
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in zip(
        starts.tolist(), ends[shingle_words - 1:].tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for low in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[low: low + (1 << 14)].astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint as a signed long) for every row."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words)
                                 for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))],
                                             names=[key, "fingerprint"])

    return docs.select(key, text).mapInArrow(
        compute, f"`{key}` {docs.schema[key].dataType.simpleString()}, fingerprint long")


def _roots_within(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each of the (sorted by population count) fingerprints, the index of one it is connected to, the same for all
    that are connected among themselves."""
    count = np.bitwise_count(prints)
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if int(count[j]) - int(count[min(i + TILE, len(prints)) - 1]) > radius:
                break
            near = np.bitwise_count(prints[i: i + TILE, None] ^ prints[None, j: j + TILE]) <= radius
            a, b = np.nonzero(near)
            root = merge_roots(root, a + i, b + j)
    return root


def near_fingerprints(prints: DataFrame, radius: int = RADIUS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links (a, b) among distinct fingerprints (a column ``fingerprint``) that connect all those within ``radius``."""
    borders = [64 * k // (radius + 1) for k in range(radius + 2)]
    segments = [F.struct(F.lit(k).alias("segment"), F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high),
                                                                         64 - high + low).alias("bits"))
                for k, (low, high) in enumerate(zip(borders, borders[1:]))]
    keyed = prints.select(F.explode(F.array(*segments)).alias("key"), "fingerprint")
    dealt = by_unit(paired_parts(keyed, "key", "fingerprint", group_rows).select("unit", "fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            prints = np.unique(group.column("fingerprint").to_numpy()).view(np.uint64)
            prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
            root = _roots_within(prints, radius)
            linked = np.flatnonzero(root != np.arange(len(root)))
            if len(linked):
                yield pa.RecordBatch.from_arrays([pa.array(prints[linked].view(np.int64)),
                                                  pa.array(prints[root[linked]].view(np.int64))], names=["a", "b"])

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """(key, fingerprint, component_id): the smallest key reachable over links of ``radius`` or fewer differing bits.

    One row for every row of ``docs``. Texts without words (null, empty, white space) have fingerprint zero and link
    like any other. Shorter texts than a shingle are one shingle.
    """
    found = staged(fingerprints(docs, key, text, shingle_words))
    distinct = staged(found.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = components(near_fingerprints(distinct, radius))
    member = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = member.groupBy("root").agg(F.min("first").alias("component_id"))
    named = member.join(lowest, "root").select("fingerprint", "component_id")
    return found.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document id of its group of near copies."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the near copies: of each group the row with the smallest key stays. A row with a null key has
    no place in that order and stays; rows with the same key stay or go together."""
    copies = near_duplicates(docs, key, text).filter(F.col(key) != F.col("component_id")).select(
        F.col(key).alias(gone := fresh("gone")))
    return docs.join(copies, docs[key] == copies[gone], "left_anti")

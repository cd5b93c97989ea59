"""Finding benchmark passages in documents.

A benchmark item is cut into windows of ``WINDOW`` words (a shorter item is one window), and a window occurs in a
document where all its words stand in a row. That is a containment join of shingle sets: a document can only hold a
window if it holds its rarest shingle, so the join needs no other one. How rare a shingle is, is counted over all
documents first. Where the rarest shingle of a window is found, the window's place in the document is known; it must lie
within the document, and its words are then compared one by one.

Benchmarks are taken in blocks of at most ``BLOCK_WINDOWS`` distinct windows. A block is small enough for every task to
hold, whatever the size of the benchmarks; each block reads the documents once more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.tables import fresh, read, staged
from fleetkit.llm.words import ALPHANUMERIC, Words, run_hashes, slices, span_hashes, split_words

WINDOW = 10
SHINGLE = 3
BLOCK_WINDOWS = 250_000
_FILTER_BITS = 20      # size of the table that turns most shingles away at once

HITS = "array<struct<item:string,spans:array<struct<low:long,high:long>>>>"


def _windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """(window as space-joined words, items that hold it), each distinct window once. Items without words have none."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, borders in slices(batch.column(1)):
                found = split_words(data, borders, ALPHANUMERIC)
                for row in range(low, high):
                    words = [found.data[a:b].tobytes() for a, b in zip(*(
                        side[found.first[row - low]: found.first[row - low + 1]].tolist()
                        for side in (found.starts, found.ends)))]
                    runs = {b" ".join(words[i: i + window]) for i in range(max(1, len(words) - window + 1)) if words}
                    if runs:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([batch.column(0)[row].as_py()] * len(runs), pa.string()),
                             pa.array(list(runs), pa.binary())], names=["item", "words"])

    named = items.select(F.coalesce(F.col(key).cast("string"), F.lit("")), text)
    return named.mapInArrow(cut, "item string, words binary").groupBy("words").agg(F.collect_set("item").alias("items"))


@dataclass
class _Shingles:
    """Shingle hashes of consecutive texts for one shingle length, and the word each starts with."""

    hashes: np.ndarray
    starts: np.ndarray


def _shingles(words: Words, hashes: np.ndarray, n: int, seek: np.ndarray) -> _Shingles:
    """Those shingles of ``n`` words within one text that may be among the sorted hashes ``seek``."""
    runs = run_hashes(hashes, n)
    rough = np.zeros(1 << _FILTER_BITS, bool)
    shift = np.uint64(64 - _FILTER_BITS)
    rough[seek >> shift] = True
    at = np.flatnonzero(rough[runs >> shift])
    at = at[np.searchsorted(words.first, at, "right") == np.searchsorted(words.first, at + n - 1, "right")]
    place = np.searchsorted(seek, runs[at])
    at = at[seek[np.minimum(place, len(seek) - 1)] == runs[at]]
    return _Shingles(runs[at], at)


def _word_hashes(window: bytes) -> np.ndarray:
    data = np.frombuffer(window, np.uint8)
    ends = np.append(np.flatnonzero(data == 0x20), len(data))
    return span_hashes(data, np.concatenate(([0], ends[:-1] + 1)), ends)


class _Block:
    """A block of windows, and the shingle by which each is looked up."""

    def __init__(self, windows: list[tuple[bytes, list[str]]], shingle: int):
        self.windows = windows
        self.lengths = [w.count(b" ") + 1 for w, _ in windows]
        self.runs = [(n := min(shingle, length), run_hashes(_word_hashes(w), n))
                     for length, (w, _) in zip(self.lengths, windows)]

    def all_shingles(self) -> dict[int, np.ndarray]:
        found = defaultdict(list)
        for n, runs in self.runs:
            found[n].append(runs)
        return {n: np.unique(np.concatenate(runs)) for n, runs in found.items()}

    def by_rarest(self, counts: dict[int, int]) -> dict[int, tuple[np.ndarray, dict[int, list[tuple[int, int]]]]]:
        """For each shingle length: the sorted prefix hashes, and (window, words before the shingle) for each hash."""
        found: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for window, (n, runs) in enumerate(self.runs):
            rarest, before = min((counts.get(h, 0), h, i) for i, h in enumerate(runs.tolist()))[1:]
            found[n][rarest].append((window, before))
        return {n: (np.array(sorted(at), np.uint64), dict(at)) for n, at in found.items()}


def _shingle_counts(docs: DataFrame, text: str, seek: dict[int, np.ndarray]) -> dict[int, int]:
    """How often each shingle in ``seek`` occurs in all documents; one number per shingle of a block comes back."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, borders in slices(batch.column(0)):
                words = split_words(data, borders, ALPHANUMERIC)
                hashes = span_hashes(words.data, words.starts, words.ends)
                for n, wanted in seek.items():
                    found, times = np.unique(_shingles(words, hashes, n, wanted).hashes, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())],
                                                     names=["hash", "n"])

    rows = docs.select(text).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n")).collect()
    return {h % (1 << 64): n for h, n in rows}


def _joined_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for low, high in sorted(spans):
        if out and low <= out[-1]["high"]:
            out[-1]["high"] = max(high, out[-1]["high"])
        else:
            out.append({"low": low, "high": high})
    return out


def _occurrences(words: Words, hashes: np.ndarray, block: _Block, prefixes: dict) -> dict[int, dict[str, list]]:
    """For each text of a slice with a hit: the items and the word spans where their windows occur."""
    found: dict[int, dict[str, list]] = defaultdict(lambda: defaultdict(list))
    for n, (seek, windows) in prefixes.items():
        candidates = _shingles(words, hashes, n, seek)
        rows = np.searchsorted(words.first, candidates.starts, "right") - 1
        for h, at, row in zip(candidates.hashes.tolist(), candidates.starts.tolist(), rows.tolist()):
            first, last = int(words.first[row]), int(words.first[row + 1])
            for window, before in windows[h]:
                low = at - before
                high = low + block.lengths[window]
                if low < first or high > last:
                    continue
                own = b" ".join([words.data[a:b].tobytes() for a, b in zip(
                    words.starts[low:high].tolist(), words.ends[low:high].tolist())])
                if own == block.windows[window][0]:
                    for item in block.windows[window][1]:
                        found[row][item].append((low - first, high - first))
    return found


def benchmark_hits(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", window: int = WINDOW, shingle: int = SHINGLE,
                   block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(key, n_words, hits) for every key of ``docs``: per benchmark item the spans of document words (from, up to) in
    which its windows occur.

    Rows with the same key count as one document that has the most words and the hits of all. Null and empty texts
    have no words; items without words occur nowhere.
    """
    windows = staged(_windows(items, item_key, item_text, window))
    blocks = max(1, -(-windows.count() // block_windows))
    kind = docs.schema[key].dataType.simpleString()
    parts = []
    for number in range(blocks):
        own = windows.filter(F.pmod(F.xxhash64("words"), F.lit(blocks)) == number)
        block = _Block([(bytes(w), sorted(i)) for w, i in own.collect()], shingle)
        prefixes = block.by_rarest(_shingle_counts(docs, text, block.all_shingles()) if block.windows else {})
        sent = docs.sparkSession.sparkContext.broadcast((block, prefixes))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            block, prefixes = sent.value
            for batch in batches:
                for low, high, data, borders in slices(batch.column(1)):
                    words = split_words(data, borders, ALPHANUMERIC)
                    found = _occurrences(words, span_hashes(words.data, words.starts, words.ends), block, prefixes)
                    hits = [[{"item": item, "spans": _joined_spans(spans)} for item, spans in found[i].items()]
                            if i in found else [] for i in range(high - low)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(low, high - low), pa.array(np.diff(words.first), pa.int64()),
                         pa.array(hits, pa.list_(pa.struct([("item", pa.string()), ("spans", pa.list_(pa.struct(
                             [("low", pa.int64()), ("high", pa.int64())])))])))], names=[key, "n_words", "hits"])

        parts.append(docs.select(key, text).mapInArrow(search, f"`{key}` {kind}, n_words long, hits {HITS}"))
    together = parts[0]
    for part in parts[1:]:
        together = together.unionAll(part)
    return together.groupBy(key).agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"))


def _hit_words(hits: Column) -> Column:
    """Number of words in the union of all spans."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    spans = F.array_sort(F.flatten(F.transform(hits, lambda h: h["spans"])))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        F.greatest(s["end"], x["high"]).alias("end"),
        (s["n"] + F.greatest(F.lit(0), x["high"] - F.greatest(s["end"], x["low"]))).alias("n")), lambda s: s["n"])


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words belong to benchmark passages, and to which items."""
    found = benchmark_hits(read(spark, root, "documents"), read(spark, root, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item"])))
    return (found.withColumns({"n_hit": _hit_words(F.col("hits")), "items": items})
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def without_benchmarks(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents in which a benchmark window occurs. Rows with a null key stay."""
    found = benchmark_hits(docs, items, key, text).filter(F.size("hits") > 0).select(F.col(key).alias(gone := fresh("gone")))
    return docs.join(found, docs[key] == found[gone], "left_anti")

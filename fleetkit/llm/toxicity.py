"""Toxic passages by maximum-scoring segments of word log-odds.

Words are taken by their first ``STEM`` characters, which joins inflected forms. Log-odds of a stem between toxic and
clean documents get a Dirichlet prior in proportion to how common the stem is, so rare stems say little; those beyond
``DEVIATIONS`` standard deviations form the model, each with its log-odds less one deviation. A scan in linear time
finds all maximal segments of a text, where model stems add that and every other word takes ``DRIFT`` off. How high a segment scores by chance in a
text of that many words follows an extreme-value law; the excess over it, summed over the significant segments and
added to the base rate's log-odds, is the document's log-odds of being toxic.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.simhash import near_duplicates
from fleetkit.llm.tables import fresh, read
from fleetkit.llm.words import Words, byte_class, slices, span_hashes, split_words

STEM = 5
TRAINING_ROWS = 40_000      # labelled documents that the model is fitted on at most
MODEL_STEMS = 50_000        # stems that the model keeps at most, the surest ones
PRIOR = 10_000              # documents' worth of stems that the prior weighs
DEVIATIONS = 2.5
DRIFT = 0.1
REJECT = 0.3

LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))


def _stems(words: Words) -> np.ndarray:
    """Hash of the first ``STEM`` characters of each word."""
    heads = np.flatnonzero((words.data & 0xC0) != 0x80)
    after = np.append(heads, [len(words.data)] * STEM)[np.searchsorted(heads, words.starts) + STEM]
    return span_hashes(words.data, words.starts, np.minimum(after, words.ends))


@dataclass
class Model:
    """Log-odds by stem (hashes sorted), the rate of the extreme-value law, and the log-odds of the base rate."""

    stems: np.ndarray
    odds: np.ndarray
    rate: float
    base: float


def _chance_rate(odds: np.ndarray, clean: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 for a word of clean text."""
    low, high = 0.0, 50.0 / max(odds.max(initial=1.0), 1.0)
    for _ in range(60):
        rate = (low + high) / 2
        total = (clean * np.exp(rate * odds)).sum() + (1 - clean.sum()) * math.exp(-rate * DRIFT)
        low, high = (rate, high) if total < 1 else (low, rate)
    return low


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        rows: int = TRAINING_ROWS) -> Model:
    """A model of at most ``rows`` labelled documents, chosen by a hash of their key.

    Copies and near copies with the same label count once: copies of one toxic text would make all its words look
    toxic. Texts that only share a part, such as their opening, all count. Rows without a label are not used; without toxic or without clean documents, no stem is toxic.
    """
    named = fresh("key")
    chosen = labels.filter(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias(named), (F.col(label) > 0).alias("toxic")).orderBy(F.xxhash64(named), named).limit(rows)
    known = docs.join(F.broadcast(chosen), docs[key] == chosen[named]).select(
        docs[text].alias("text"), "toxic", F.xxhash64(docs[text]).alias("id"))
    group = near_duplicates(known, "id", "text").select("id", "component_id").distinct()
    first = known.select("id", "toxic").join(group, "id").groupBy("component_id", "toxic").agg(F.min("id").alias("id"))
    known = known.join(first, ["id", "toxic"], "left_semi").dropDuplicates(["id", "toxic"]).select("text", "toxic")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for low, high, data, borders in slices(batch.column(0)):
                words = split_words(data, borders, LETTERS)
                pairs = np.unique(np.stack([np.repeat(np.arange(high - low), np.diff(words.first)).astype(np.uint64),
                                            _stems(words)]), axis=1)
                own = toxic[low:high][pairs[0].astype(np.int64)]
                stems, at = np.unique(pairs[1], return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.append(stems.view(np.int64), 0)), *(pa.array(np.append(np.bincount(
                        at, side, len(stems)).astype(np.int64), total)) for side, total in (
                            (own, toxic[low:high].sum()), (~own, (~toxic[low:high]).sum())))],
                    names=["stem", "toxic", "clean"])

    counts = known.mapInArrow(count, "stem long, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return _model(counts)


def _model(counts: DataFrame) -> Model:
    """``counts`` has the documents with each stem, and at stem 0 the number of all documents."""
    every = counts.filter("stem = 0").first()
    toxic_docs, clean_docs = (every.toxic, every.clean) if every else (0, 0)
    n = counts.filter("stem != 0").agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    prior = F.lit(float(PRIOR)) * (F.col("toxic") + F.col("clean")) / max(1, n[0] + n[1])
    side = lambda column, total: F.log((column + prior) / (total + PRIOR - column - prior))
    odds = side(F.col("toxic"), n[0]) - side(F.col("clean"), n[1])
    error = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior))
    sure = counts.filter("stem != 0").select("stem", (odds - error).alias("odds"), (odds / error).alias("sure"), (
        (F.col("clean") + prior) / (n[1] + PRIOR)).alias("rate")).filter(F.col("sure") > DEVIATIONS)
    kept = sure.orderBy(F.desc("sure"), "stem").limit(MODEL_STEMS if toxic_docs and clean_docs else 0).collect()
    kept.sort(key=lambda r: r.stem % (1 << 64))
    stems, scores = np.array([r.stem for r in kept], np.int64).view(np.uint64), np.array([r.odds for r in kept], float)
    return Model(stems, scores, _chance_rate(scores, np.array([r.rate for r in kept], float)),
                 math.log((toxic_docs + 1) / (clean_docs + 1)))


def segments(at: list[int], scores: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, word after the last, score) of a text whose words at ``at`` have the
    positive ``scores`` and whose other words have ``-drift``; one pass with a stack."""
    found: list[tuple[int, int, float, float]] = []      # and the sum of all scores before and after the segment
    total, last = 0.0, 0
    for place, score in zip(at, scores):
        before = total - drift * (place - last)
        total, last = before + score, place + 1
        start, low, high = place, before, total
        while found:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
        found.append((start, place + 1, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def passages(model: Model, at: np.ndarray, scores: np.ndarray, words: int) -> tuple[float, list[tuple[int, int, float]]]:
    """(probability of being toxic, significant segments with their excess over chance) of a text."""
    chance = math.log(max(words, 1))
    excess = [(a, b, model.rate * s - chance) for a, b, s in segments(at.tolist(), scores.tolist())]
    toxic = [s for s in excess if s[2] > 0]
    total = model.base + (sum(s[2] for s in toxic) if toxic else max((s[2] for s in excess), default=-chance))
    return 1 / (1 + math.exp(-max(-500.0, min(500.0, total)))), toxic


def _scores(column: pa.Array, model: Model) -> Iterator[tuple[float, list[tuple[int, int, float]]]]:
    for low, high, data, borders in slices(column):
        words = split_words(data, borders, LETTERS)
        stems = _stems(words)
        place = np.minimum(np.searchsorted(model.stems, stems), max(0, len(model.stems) - 1))
        hit = np.flatnonzero(model.stems[place] == stems) if len(model.stems) else np.zeros(0, np.int64)
        odds = model.odds[place[hit]] if len(hit) else np.zeros(0)
        edges = np.searchsorted(hit, words.first)
        for row in range(high - low):
            own = slice(edges[row], edges[row + 1])
            yield passages(model, hit[own] - words.first[row], odds[own], int(words.first[row + 1] - words.first[row]))


def toxic_passages(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, passages) for every row: the probability of being toxic, and the word spans of toxic passages with
    their excess over chance. A text without words has the base rate's score and no passages."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("low", pa.int64()), ("high", pa.int64()), ("excess", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_scores(batch.column(1), sent.value))
            spans = [[dict(zip(("low", "high", "excess"), s)) for s in toxic] for _, toxic in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in found], pa.float64()),
                                              pa.array(spans, pa.list_(span))], names=[key, "score", "passages"])

    return docs.select(key, text).mapInArrow(
        score, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double, "
               "passages array<struct<low:long,high:long,excess:double>>")


def held_out(key: str = "doc_id") -> Column:
    """A quarter of all keys, which no model is fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic, by a model that never saw the held-out labels."""
    docs = read(spark, root, "documents")
    model = fit(docs, read(spark, root, "labels").filter(~held_out()))
    return toxic_passages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, model: Model, text: str = "text", reject: float = REJECT) -> DataFrame:
    """``docs`` without the rows whose text scores ``reject`` or more."""
    sent = docs.sparkSession.sparkContext.broadcast(model)
    column = docs.columns.index(text)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([s < reject for s, _ in _scores(batch.column(column), sent.value)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)

"""Segments against all spans of a text, and held-out accuracy on made-up insults."""

from __future__ import annotations

import random

import pytest

from fleetkit.llm.toxicity import fit, held_out, segments, toxic_passages, without_toxic


def _maximal(scores):
    """All maximal scoring segments by definition: take the best span, then what is left on both sides of it."""
    spans = [(sum(scores[a:b]), -(b - a), -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not spans or max(spans)[0] <= 0:
        return []
    _, length, start = max(spans)
    a, b = -start, -start - length
    return _maximal(scores[:a]) + [(a, b)] + [(b + x, b + y) for x, y in _maximal(scores[b:])]


@pytest.mark.parametrize("seed", range(40))
def test_segments_are_maximal(seed):
    rng = random.Random(seed)
    scores = [rng.choice([-1, -1, -1, 0.53, 1.37, 2.71, 4.19]) for _ in range(14)]
    at = [i for i, s in enumerate(scores) if s > 0]
    found = segments(at, [scores[i] for i in at], drift=1)
    assert [(a, b) for a, b, _ in found] == _maximal(scores)
    assert all(abs(s - sum(scores[a:b])) < 1e-9 for a, b, s in found)


@pytest.fixture(scope="module")
def corpus(spark, documents):
    rng = random.Random(1)    # made-up words and insults
    plain = ["".join(rng.choice("aeioubcdfg") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(900):
        words = [rng.choice(plain) for _ in range(rng.randint(20, 200))]
        toxic.append(int(i % 6 == 0))
        for _ in range(4 * toxic[-1]):
            words.insert(rng.randrange(len(words)), rng.choice(["zounderhead", "ZOUNDERly", "muppétish"]))
        texts.append(" ".join(words))
    docs = documents([*texts, None, "", "..."])
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic)] + [(900, None), (None, 1), (0, 1)],
                                   "doc_id long, toxic int")
    return docs, labels, toxic


def test_held_out_accuracy(corpus):
    docs, labels, toxic = corpus
    model = fit(docs, labels.filter(~held_out()))
    rows = toxic_passages(docs, model).withColumn("held_out", held_out()).collect()
    assert len(rows) == 903 and all(0 <= r.score <= 1 for r in rows)
    wrong = [r.doc_id for r in rows if r.held_out and r.doc_id < 900 and (r.score >= 0.3) != toxic[r.doc_id]]
    assert len(wrong) <= 4
    kept = without_toxic(docs, model)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows if r.score < 0.3)


def test_without_labels_nothing_is_toxic(corpus):
    docs, labels, _ = corpus
    assert without_toxic(docs, fit(docs, labels.filter("toxic = 0"))).count() == 903
    assert without_toxic(docs.filter("false"), fit(docs, labels.filter("false"))).count() == 0


def test_texts_with_the_same_opening_all_count(spark, documents):
    rng = random.Random(2)    # made-up words and insults
    texts = ["all pages of this site begin with these words " + " ".join(
        [f"w{rng.choice('aeiou')}{rng.choice('bcdfg')}" for _ in range(30)] + ["zounderhead"] * (i % 4 == 0)) for i in range(400)]
    docs = documents(texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows = toxic_passages(docs, fit(docs, labels)).filter("doc_id >= 300").collect()
    assert [r.doc_id for r in rows if (r.score >= 0.3) != (r.doc_id % 4 == 0)] == []

"""Targets against repeated resharing by hand, and draws against their targets."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from fleetkit.llm.mixing import draws, mixed, source_targets


def _targets(sizes):
    """Shares what is left by weight among the sources below their limit, until none exceeds it."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = [s for s in order if s not in full]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        if not over:
            return share | {s: 3.0 * sizes[s] for s in full}
        full |= over


@pytest.mark.parametrize("seed", range(6))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice([0, 1, 10, 300, 5000]) for s in ["b", "a", "é", "", "Z", "zz", None]}
    sizes["a"] = 7
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(_targets(sizes))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    rows = [(i, rng.choice(["big"] * 8 + ["mid", "tiny", None]), " word\t" * rng.randint(0, 20)) for i in range(3000)]
    rows += [(5000, "big", None), (5001, None, ""), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, source string, text string").selectExpr("*", "1 as size", "2 as block")


def test_taken_words_come_near_the_target(docs):
    rows = draws(docs, shards=4).collect()
    assert len(rows) == 3003
    taken, targets, size = Counter(), {}, Counter()
    for r in rows:
        assert r["size"] == len((r.doc.text or "").split()) and len(r.shards) <= 3
        taken[r.doc.source] += r["size"] * len(r.shards)
        size[r.doc.source] += r["size"]
        targets[r.doc.source] = r.target
    assert targets == pytest.approx(_targets(size))
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets)


def test_mix_is_repeatable_and_even(docs):
    once, again = (sorted((r.doc.doc_id, tuple(r.shards)) for r in draws(d, shards=4).collect())
                   for d in (docs, docs.repartition(7)))
    assert once == again
    counts = Counter(s for _, shards in once for s in shards)
    assert sorted(counts) == [0, 1, 2, 3] and max(counts.values()) - min(counts.values()) < 8
    rows = mixed(docs, shards=4)
    assert rows.columns == docs.columns
    assert Counter(r.doc_id for r in rows.collect()) == Counter(i for i, shards in once for _ in shards)


def test_empty_table(docs):
    assert draws(docs.filter("false")).count() == 0 and mixed(docs.filter("false")).count() == 0

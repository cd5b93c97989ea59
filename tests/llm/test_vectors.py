"""Links and components of embeddings against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from fleetkit.llm.vectors import near_vectors


def _expected(rows, cosine=0.98):
    links, low = {i: 0 for i, _, _ in rows}, {i: i for i, _, _ in rows}
    sound = [(i, np.array(v, float), k) for i, v, k in rows if v and k is not None and None not in v
             and np.isfinite(np.array(v, float)).all() and any(v)]
    pairs = [(i, j) for i, v, k in sound for j, w, m in sound
             if i < j and k == m and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= cosine]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    while any(low[i] != low[j] for i, j in pairs):
        for i, j in pairs:
            low[i] = low[j] = min(low[i], low[j])
    return {i: (links[i], low[i]) for i in links}


def _rows():
    random = np.random.default_rng(2)
    rows = []
    for size in (12, 64):
        for _ in range(25):
            base = random.normal(size=size)
            for _ in range(random.integers(1, 9)):
                rows.append((base + random.normal(size=size) * random.choice([0, 0.02, 0.1])).astype(np.float32).tolist())
    hub = random.normal(size=64)
    rows += [(hub + random.normal(size=64) * 0.08).astype(np.float32).tolist() for _ in range(80)]
    rows += [rows[0], rows[0], (np.array(rows[0]) * 3).tolist(), None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12,
             [float("inf")] + [1.0] * 11, [1.0], [2.0], [-1.0]]
    return [(1000 - i, v, None if i % 41 == 7 else i % 2 if i < 60 else 1) for i, v in enumerate(rows)]


@pytest.mark.parametrize("part", [2048, 16])
def test_links_equal_all_pairs(spark, part):
    rows = _rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as copies")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(table.repartition(3), part_rows=part).collect()}
    expected = _expected([(i, v, k) for i, v, k in rows])
    assert {i: (found[i], e) for i, e in expected.items() if found[i] != e} == {}


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

"""Shards keep equal texts together, are as even as possible, and number their rows without gaps."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from fleetkit.llm.sharding import balanced_shards, contiguous_cuts


@pytest.mark.parametrize("seed", range(30))
def test_cuts_reach_the_smallest_capacity(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 5, 9, 40]) for _ in range(rng.randint(1, 9))]
    shards = rng.randint(1, 4)

    def largest(cuts):
        ends = [0, *cuts, len(sizes)]
        return max(sum(sizes[a:b]) for a, b in zip(ends, ends[1:]))

    cuts = contiguous_cuts(sizes, shards)
    assert cuts == sorted(cuts) and len(cuts) == shards - 1
    borders = [c for c in range(len(sizes) + 1) for _ in range(shards)]
    assert largest(cuts) == min(largest(sorted(c)) for c in combinations(borders, shards - 1))


def _check(docs, texts, shards):
    rows = balanced_shards(docs, shards).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    homes, slots, sizes = defaultdict(set), defaultdict(list), Counter()
    for r in rows:
        body = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(body) + 16, zlib.crc32(body))
        homes[body].add(r.shard)
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_even_shards(documents):
    rng = random.Random(3)
    texts = [None, "", ""] + ["é" * rng.randint(0, 60) + str(i % 900) for i in range(2000)]
    sizes = _check(documents(texts), texts, 8)
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_text_that_outweighs_a_shard(documents):
    texts = ["hot text"] * 600 + [f"text {i}" for i in range(1200)]
    sizes = _check(documents(texts), texts, 10)
    rest = sorted(sizes.values())[:-1]
    assert len(rest) == 9 and rest[-1] < 1.1 * rest[0]


def test_few_and_no_rows(documents):
    assert len(_check(documents(["a", "b"]), ["a", "b"], 5)) == 2
    assert balanced_shards(documents(["a"]).filter("false")).count() == 0

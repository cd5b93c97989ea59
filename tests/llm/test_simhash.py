"""Similarity fingerprints and their groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import xxhash

from fleetkit.llm.simhash import near_duplicates, near_fingerprints, one_of_each_group
from fleetkit.llm.components import components


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints: dict[int, int], radius: int = 2) -> dict[int, int]:
    """Smallest id reachable, by repeated passes over all pairs."""
    low = {i: i for i in prints}
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= radius]
    while any(low[a] != low[b] for a, b in pairs):
        for a, b in pairs:
            low[a] = low[b] = min(low[a], low[b])
    return low


def _texts() -> list[str | None]:
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeÄé ") for _ in range(rng.randint(1, 6)))
    texts: list[str | None] = [None, "", "\n \t", "one", "ONE", "one two", "one two three", "one  two\tthree"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice([5, 60, 900]))]
        for _ in range(4):
            near = list(base)
            near[rng.randrange(len(near))] = word()
            texts.append(" ".join(near))
        texts.append(" ".join(base).upper())
    return texts


def test_groups_equal_all_pairs(documents):
    texts = _texts()
    found = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in near_duplicates(documents(texts)).collect()}
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    low = _groups(prints)
    assert found == {i: (prints[i], low[i]) for i in prints}


def test_large_groups_in_parts(spark):
    """Groups beyond the part size meet in pairs of parts, whatever the part size."""
    rng = random.Random(7)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for p in list(prints) for _ in range(20)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = _groups({s: s % (1 << 64) for s in signed})
    rows = spark.createDataFrame([(s,) for s in signed], "fingerprint long")
    for part in (5, 100_000):
        found = {r.node: r.root for r in components(near_fingerprints(rows, group_rows=part)).collect()}
        assert {s: found.get(s, s) for s in signed} == expected


def test_one_document_of_each_group_stays(documents):
    texts = ["a b c d e f", "A b c d e f", "g h i", None, "", "a b c d e f"]
    docs = documents(texts)
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2, 3]
    assert one_of_each_group(docs.filter("false")).count() == 0

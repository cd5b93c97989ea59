"""Benchmark windows in documents against a plain search through all windows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from fleetkit.llm import decontamination as D

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(texts, items):
    out = {}
    for i, text in enumerate(texts):
        words, hit, found = _words(text), set(), set()
        for key, item in items:
            own = _words(item)
            n = min(10, len(own))
            wanted = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
            for k in range(len(words) - n + 1 if n else 0):
                if tuple(words[k:k + n]) in wanted:
                    hit |= set(range(k, k + n))
                    found.add(str(key))
        listed = ",".join(sorted(found))
        out[i] = (len(words), len(hit), len(found), hashlib.sha256(listed.encode()).hexdigest(), bool(hit))
    return out


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(11)
    word = lambda: rng.choice(["a", "b", "the", "Of", "é", "x1", "漢", "zeta", "eta"])
    items = [(k, " ".join(word() for _ in range(n))) for k, n in enumerate([40, 10, 9, 3, 2, 25, 0, 60])]
    items += [(100, None), (5, "the the the the"), (7, items[0][1]), (101, "rare-Word"), (101, "rare-Word")]
    texts = [None, "", "rareword", "... rare, WORD!"]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randint(0, 30)))]
        if rng.random() < 0.6:
            passage = rng.choice(items)[1] or ""
            parts += [passage[rng.randint(0, 10):] if rng.random() < 0.5 else passage, word()]
        texts.append(",\n".join(parts))
    return texts + [texts[-1]], items


@pytest.mark.parametrize("block", [250_000, 20])
def test_hits_equal_plain_search(spark, documents, corpus, monkeypatch, block):
    texts, items = corpus
    tables = {"documents": documents(texts), "benchmark": spark.createDataFrame(items, "item_id long, text string")}
    monkeypatch.setattr(D, "read", lambda _, root, name: tables[name])
    hits = D.benchmark_hits
    monkeypatch.setattr(D, "benchmark_hits", lambda docs, items: hits(docs, items, block_windows=block))
    found = {r[0]: tuple(r)[1:] for r in D.document_contamination(spark, "").collect()}
    assert found == _expected(texts, items)


def test_clean_documents_stay(spark, documents):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    docs = documents(["zero one, two three FOUR", "one two three", None, ""])
    kept = D.without_benchmarks(docs, items)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]
    assert D.without_benchmarks(docs, items.filter("false")).count() == 4
    assert D.without_benchmarks(docs.filter("false"), items).count() == 0

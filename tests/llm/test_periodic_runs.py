"""Periodic runs against a search of every period from every word, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np

from fleetkit.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words):
    """Every (start, length, period), found by comparing each word with the one a period behind it."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            run = words[start: start + length]
            if length >= max(6, 4 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def periodic_words(rng, most):
    words = []
    while len(words) < most:
        phrase = [f"w{rng.randint(0, rng.choice([1, 2, 5, 50]))}" for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 40]))]
        words += (phrase * rng.randint(1, 9))[:rng.randint(1, 150)]
    return words


def test_finds_every_run_of_several_texts():
    rng = random.Random(5)
    for _ in range(60):
        texts = [periodic_words(rng, rng.choice([0, 0, 3, 30, 300])) for _ in range(rng.randint(0, 5))]
        borders = np.cumsum([0, *map(len, texts)])
        _, ids = np.unique([w for t in texts for w in t] or np.zeros(0), return_inverse=True)
        found = list(zip(*(a.tolist() for a in find_runs(ids, borders))))
        assert found == [(low + start, length, period) for low, t in zip(borders.tolist(), texts)
                         for start, length, period in all_runs(t)]


def test_documents(documents):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "A a A a A a A a", " go  on\ngo on\tgo on go on ",
             "é é é é é é é é", "no repeats here at all", "x y " * 40 + "end", *[" ".join(periodic_words(rng, 200)) for _ in range(30)]]
    rows = {r["doc_id"]: r for r in periodic_runs(documents(texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = all_runs(words)
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"] == collapsed(words, runs)


def test_very_long_text_and_repeated_rows(documents):
    """A text of 400,000 words is searched whole, and each of two equal rows has its own result."""
    text = " ".join(f"w{i}" for i in range(100_000)) + " "
    docs = documents([text * 4, "b b b b b b b"])
    rows = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], len(r["collapsed"])) for r in periodic_runs(docs.union(docs)).collect())
    assert rows == [(0, [(0, 400_000, 100_000)], len(text) - 1)] * 2 + [(1, [(0, 7, 1)], 1)] * 2


def test_empty_table(documents):
    assert periodic_runs(documents(["a"]).limit(0)).count() == 0

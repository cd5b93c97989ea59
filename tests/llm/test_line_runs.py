"""Deleted lines against a search for every run of lines of any length at every place."""

from __future__ import annotations

import random
import re

import pytest

from fleetkit.llm.line_runs import without_repeated_runs


def _expected(texts, min_words):
    lines = {i: t.split("\n") for i, t in enumerate(texts) if t is not None}
    gone = {i: set() for i in range(len(texts))}
    for length in range(1, max(map(len, lines.values())) + 1):
        seen = set()
        for i, own in lines.items():
            for k in range(len(own) - length + 1):
                run = tuple(own[k:k + length])
                if len(re.findall(r"[^\x20\x09-\x0D]+", " ".join(run))) >= min_words and run in seen:
                    gone[i] |= set(range(k, k + length))
                seen.add(run)
    return {i: (None if t is None else "\n".join(x for k, x in enumerate(lines[i]) if k not in gone[i]), len(gone[i]))
            for i, t in enumerate(texts)}


@pytest.mark.parametrize("seed, min_words", [(1, 5), (2, 12), (3, 1)])
def test_equals_plain_search(documents, seed, min_words):
    rng = random.Random(seed)
    pool = ["", "one", "two words", "three short words", " ".join(["long"] * 13), "é\ttab", "x y"]
    texts = [None, "", "\n\n\n\n"]
    for _ in range(40):
        own = [rng.choice(pool + [f"only {rng.random()}"] * 3) for _ in range(rng.randint(1, 20))]
        if rng.random() < 0.5 and texts[-1]:
            own += texts[-1].split("\n")[rng.randint(0, 3):]
        texts.append("\n".join(own))
    texts.append(texts[-1])
    docs = documents(texts)
    kept = without_repeated_runs(docs, min_words=min_words)
    assert kept.columns == [*docs.columns, "deleted_lines"]
    assert {r.doc_id: (r.text, r.deleted_lines) for r in kept.collect()} == _expected(texts, min_words)


@pytest.mark.parametrize("count, words", [(3, 20), (7, 12)])
def test_runs_between_powers_of_two(documents, count, words):
    passage = [" ".join([f"line{i}"] * words) for i in range(count)]
    texts = ["\n".join(["before", *passage, "after"]), "\n".join(["other", *passage, "", "end"])]
    rows = without_repeated_runs(documents(texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {0: texts[0], 1: "other\n\nend"}


def test_empty_table(documents):
    assert without_repeated_runs(documents(["a"]).filter("false")).count() == 0

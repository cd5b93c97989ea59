"""The trie of conversations against a dictionary of every beginning. The chats are made up."""

from __future__ import annotations

import operator
import random

import pytest

from fleetkit.llm.conversation_trie import ROOT, Trie, conversation_paths, conversation_trie, handle, path_end


def beginnings(conversations):
    """{beginning: (first, n_convs, n_children, n_leaves, saved)} of {id: [(role, text), ...]}, counted one by one."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), set()).add(conv)
    result = {}
    for node, convs in members.items():
        under = [n for n in members if n[:len(node)] == node]
        children = [n for n in under if len(n) == len(node) + 1]
        leaves = [n for n in under if not any(m[:len(n)] == n and len(m) > len(n) for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)
        result[node] = (min(convs), len(convs), len(children), len(leaves), saved)
    return result


def random_chats(rng, count):
    chats = {}
    for conv in range(count):
        chat = list(rng.choice(list(chats.values()))) if chats and rng.random() < 0.7 else []
        chat = chat[:rng.randint(0, len(chat))]
        chat += [(rng.choice(["user", "assistant"]), rng.choice(["hi", "ok", "", "né?"])) for _ in range(rng.choice([0, 1, 2, 9]))]
        chats[conv] = chat
    return chats


def table(spark, chats):
    rows = [(c, i, r, t, "x") for c, chat in chats.items() for i, (r, t) in enumerate(chat)]
    random.Random(0).shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string")
    return turns, spark.createDataFrame([(c,) for c in chats], "conv_id long")


def as_rows(df):
    return sorted((r["depth"], r["first"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved"]) for r in df.collect())


def expected_rows(chats):
    return sorted((len(node), *values) for node, values in beginnings(chats).items())


def test_handles():
    assert [handle(low, high) for low, high in [(0, 1), (0, 7), (4, 7), (5, 7), (6, 7), (7, 9), (-1, 0)]] == [1, 4, 6, 6, 7, 8, 0]


@pytest.mark.parametrize("seed", range(30))
def test_paths_in_any_order(seed):
    """Every beginning of every path has one entry with the number of paths through it."""
    rng = random.Random(seed)
    paths = [tuple(t for _, t in chat) for chat in random_chats(rng, 60).values()]
    rng.shuffle(paths)
    trie, expected = Trie([operator.add, min]), {}
    for i, path in enumerate(paths):
        chain = [ROOT] + [repr(path[:d]).encode() for d in range(1, len(path) + 1)]
        trie.add(chain, [1, i])
        for node in chain:
            count, first = expected.get(node, (0, i))
            expected[node] = (count + 1, first)
    rows = [(node, tuple(sums)) for _, node, _, sums in trie.expanded()]
    assert len(rows) == len(expected) and dict(rows) == expected


def test_same_as_counting_every_beginning(spark, monkeypatch):
    chats = random_chats(random.Random(3), 150)
    paths = conversation_paths(*table(spark, chats))
    assert as_rows(conversation_trie(paths)) == expected_rows(chats)
    ends = {r[0]: r[1] for r in paths.select("conv_id", path_end()).collect()}
    assert len(set(ends.values())) == len({tuple(c) for c in chats.values()})


def test_many_copies_and_a_very_long_conversation(spark):
    chats = {i: [("user", "same"), ("assistant", "answer")] for i in range(300)}
    chats[300] = [("user", "same"), ("assistant", "answer")] + [("user", str(i)) for i in range(1500)]
    rows = {r["depth"]: r for r in conversation_trie(conversation_paths(*table(spark, chats))).collect()}
    assert len(rows) == 1503
    assert tuple(rows[2])[2:] == (2, 0, 0, 301, 1, 1, 1800) and tuple(rows[1502])[2:] == (1502, 300, 300, 1, 0, 1, 0)
    assert rows[0]["saved"] == 300 * 10 and rows[0]["above"] is None


def test_nulls_ties_and_empty_table(spark):
    rows = [(1, None, "user", None), (1, 1, None, "b"), (1, 1, None, "a"), (2, None, "user", ""), (2, 1, "", "a"), (2, 1, "", "b"),
            (None, 1, "user", "nobody's")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [r[1:4] for r in as_rows(conversation_trie(conversation_paths(turns)))] == [(1, 2, 1)] * 3 + [(1, 2, 0)]
    assert conversation_trie(conversation_paths(turns.limit(0))).count() == 0

"""Exact round trip from texts to records in training order and back."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetkit.llm import token_shards as S

FILE = os.path.join(os.environ["TOKENIZER_DIR"], S.VOCABULARY)


@pytest.mark.parametrize("count", [1, 2, 3, 5, 64, 1000, 4097])
def test_permutation(count):
    slots = S.permuted(np.arange(count), count)
    assert sorted(slots.tolist()) == list(range(count))
    assert count < 64 or slots.tolist() != S.permuted(np.arange(count), count, key=1).tolist()


def test_round_trip(spark, documents, tmp_path, monkeypatch):
    rng = random.Random(4)
    words = ["word", " and", "  two", "é", "漢字", "\n\n", " 12", "'s", "<|endoftext|>", " x"]
    texts = [None, "", "same", "same"] + ["".join(rng.choice(words) for _ in range(rng.randint(1, 900))) for _ in range(40)]
    ordered = S.training_order(S.token_sequences(documents(texts), FILE, length=64), shard_sequences=10)
    S.write_shards(ordered, str(tmp_path / "shards"))
    rows = S.read_from(spark, str(tmp_path / "shards"), 0, 10).collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    assert all(len(r.tokens) == 128 and (r.shard, r.record) == (r.slot // 10, r.slot % 10) for r in rows)
    encoding, parts = S._encoding(open(FILE).read()), defaultdict(dict)
    for r in rows:
        parts[r.doc_id][r.part] = np.frombuffer(r.tokens, "<u2")[: r.n_tokens].tolist()
    for i, text in enumerate(texts):
        tokens = [t for part in sorted(parts[i]) for t in parts[i][part]]
        assert tokens == [*encoding.encode_ordinary(text or ""), S.END]
    assert [r.slot for r in S.read_from(spark, str(tmp_path / "shards"), 25, 10).collect()] == list(range(25, len(rows)))


def test_pieces_encode_alike(monkeypatch):
    encoding, rng = S._encoding(open(FILE).read()), random.Random(8)
    text = "".join(rng.choice(["ab", " cd", "  ", "\n", " ...", "'s", " 7", "é"]) for _ in range(2000))
    monkeypatch.setattr(S, "PIECE", 50)
    pieces = list(S._pieces(text))
    assert len(pieces) > 20 and "".join(pieces) == text
    assert [t for p in pieces for t in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_slots_do_not_follow_the_files(spark, documents, tmp_path):
    """Other partitions and another order of the rows change no slot, and reading can go on from any."""
    docs = documents([None, "", "same", "same"] + [f"text {i} " * (i * 40) for i in range(60)])
    docs = docs.unionByName(docs.filter("doc_id = 7").withColumn("text", F.lit("another text with this key")))
    rows = []
    for n, layout in enumerate((docs.coalesce(1), docs.repartition(7, "text"), docs.orderBy(F.desc("doc_id")))):
        returned = S.binary_sequences(layout, path := str(tmp_path / str(n)))
        rows.append(sorted((r.slot, r.doc_id, r.part, bytes(r.tokens)) for r in returned.collect()))
    assert rows[0] == rows[1] == rows[2]
    assert [r[0] for r in rows[0]] == list(range(len(rows[0])))
    rest = S.read_from(spark, path, 30).collect()
    assert [(r.slot, r.doc_id, r.part, bytes(r.tokens)) for r in rest] == rows[0][30:]


def test_no_shuffle_files_stay(spark, documents, tmp_path):
    """The texts' and the sequences' shuffles would otherwise lie on disk together with the shards."""
    folders = [Path(str(f)) for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]
    shuffled = lambda: {f.name for folder in folders for f in folder.rglob("shuffle_*.data")}
    docs, before = documents([f"text {i} " * 50 for i in range(40)]).localCheckpoint(), shuffled()
    S.binary_sequences(docs, str(tmp_path / "shards"))
    assert not shuffled() - before


def test_empty_table(documents):
    assert S.training_order(S.token_sequences(documents(["a"]).filter("false"), FILE)).count() == 0

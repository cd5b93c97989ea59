"""Token counts against the tokenizer itself, and the splicing of overlapping chunks."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetkit.llm.token_counts import VOCABULARY, encode_long, token_counts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(FILE)

    def run(text):
        found = tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.int64), np.array([o[0] for o in found.offsets], np.int64)
    return run


def _text(seed: int, pieces: int) -> str:
    rng = random.Random(seed)
    parts = ["hello", "don't", " ", "  ", "\n", "\t", "<|endoftext|>", "é", "é", "Σ", "漢字", "🙂", "12345", "...",
             "'", "re", "antidisestablishment", " the", " and", " ", "x" * 40]
    return "".join(rng.choice(parts) for _ in range(pieces))


@pytest.mark.parametrize("seed", range(12))
@pytest.mark.parametrize("chunk, overlap", [(40, 4), (100, 20), (1000, 64)])
def test_spliced_chunks_equal_one_encoding(encode, seed, chunk, overlap):
    text = _text(seed, 600)
    assert np.concatenate(list(encode_long(text, encode, chunk, overlap))).tolist() == encode(text)[0].tolist()


def test_text_without_white_space(encode):
    text = "abcde" * 300
    assert sum(map(len, encode_long(text, encode, 64, 8))) == len(encode(text)[0])


def test_counts_of_odd_rows(spark, documents, encode):
    texts = [None, "", " ", "one two", "one two", _text(1, 300), _text(2, 3000)]
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(documents(texts), FILE, chunk=500).collect()}
    assert found == {i: (len((t or "").encode()), len(encode(t or "")[0])) for i, t in enumerate(texts)}


def test_empty_table(documents):
    assert token_counts(documents(["x"]).filter("false"), FILE).count() == 0

"""Token counts of whole documents, however long they are.

A document beyond ``CHUNK`` characters is encoded in overlapping chunks, so memory stays bounded. Two neighbouring
encodings are spliced where both start a token right after white space and then agree on every token up to the last
white space they share: no token of such a vocabulary reaches over white space, so what follows does not depend on
what came before. Where the encodings do not align (no white space in the overlap, for example), the overlap is
widened, and the chunks with it, until they do or the rest of the text is one chunk.

By the same rule the words of a shorter document, parted by white space, are encoded on their own, and a task remembers
how many tokens the words it met have. Most words of a corpus are repeats, and looking one up is far cheaper.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.tables import read

CHUNK = 1 << 15         # characters encoded at once
OVERLAP = 1 << 8        # characters that neighbouring chunks share at first
REMEMBERED = 1 << 20    # words whose token counts a task keeps
CONTEXT_TOKENS = 2048   # longest training sequence
VOCABULARY = "word_bpe_49k.json"

#: Token ids and the character where each token starts.
Encoded = tuple[np.ndarray, np.ndarray]


def _shared_border(text: str, low: int, high: int, left: Encoded, right: Encoded) -> int | None:
    """First position in ``text[low:high]`` from which both encodings are proven to go on alike."""
    first = min((p for p in (text.find(" ", low, high), text.find("\n", low, high)) if p >= 0), default=high)
    last = max(text.rfind(" ", low, high), text.rfind("\n", low, high))
    starts = np.intersect1d(left[1], right[1])
    for cut in starts[(starts > first) & (starts < last)]:
        if text[cut - 1] in " \n":
            a, b = ((ids[(at >= cut) & (at < last)], at[(at >= cut) & (at < last)]) for ids, at in (left, right))
            return int(cut) if np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1]) else None
    return None


def encode_long(text: str, encode: Callable[[str], Encoded], chunk: int = CHUNK, overlap: int = OVERLAP
                ) -> Iterator[np.ndarray]:
    """Token ids of ``text`` in order, piece by piece, equal to encoding it at once."""
    def part(low: int, high: int) -> Encoded:
        ids, at = encode(text[low:high])
        return ids, at + low

    start, taken, size, shared = 0, 0, chunk, overlap
    left = part(0, size)
    while start + size < len(text):
        end = start + size
        right_size = max(chunk, 2 * shared)
        right = part(end - shared, end - shared + right_size)
        cut = _shared_border(text, end - shared, end, left, right)
        if cut is not None and cut > taken:
            yield left[0][(left[1] >= taken) & (left[1] < cut)]
            start, taken, size, shared, left = end - shared, cut, right_size, overlap, right
        else:
            shared *= 2
            if 2 * shared > size:
                size *= 2
                left = part(start, start + size)
    yield left[0][left[1] >= taken]


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    """The tokenizer, and the token counts of words that it has encoded so far in this worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition), {}


def _lengths(texts: list[str], definition: str, chunk: int) -> Iterator[int]:
    tokenizer, known = _tokenizer(definition)

    def encode(text: str) -> Encoded:
        found = tokenizer.encode(text, add_special_tokens=False)
        return np.array(found.ids, np.int64), np.array([o[0] for o in found.offsets], np.int64)

    for text in texts:
        if len(text) > chunk:
            yield sum(map(len, encode_long(text, encode, chunk)))
            continue
        words = text.replace("\n", " ").split(" ")
        if new := [w for w in set(words) if w not in known]:
            if len(known) > REMEMBERED:
                known.clear()
                new = list(set(words))
            starts = np.cumsum([0, *(len(w) + 1 for w in new)])
            known.update(zip(new, np.diff(np.searchsorted(encode(" ".join(new))[1], starts)).tolist()))
        yield sum(map(known.__getitem__, words))


def token_counts(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", chunk: int = CHUNK
                 ) -> DataFrame:
    """(key, n_bytes, n_tokens), one row for every row of ``docs``, repeated or not.

    ``tokenizer_file`` is a definition of the tokenizers library, read once where Spark's driver runs and sent to the
    tasks. No begin, end or other special tokens are added. A null or empty text has no bytes and no tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [n for low in range(0, len(batch), 256) for n in _lengths(
                [t or "" for t in batch.column(2).slice(low, 256).to_pylist()], definition.value, chunk)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(lengths, pa.int64())],
                                             names=[key, "n_bytes", "n_tokens"])

    rows = docs.select(F.col(key), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text)
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = token_counts(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)

"""Token sequences in training order, in shards of records with a fixed stride.

Documents become token ids, cut into sequences of ``LENGTH``. Sequences are numbered in order of their documents' keys, so
a rerun on another cluster or over other files numbers them alike. A keyed Feistel network permutes the numbers: it is a
bijection on the next even power of two, and walking its cycle until a number below the count comes up makes it one on
the sequences. That number is the sequence's slot in training order, and can be computed again from the key.

Shard ``s`` holds the slots from ``s * SHARD_SEQUENCES`` on, in order, and each record has the same number of tokens, so a
reader that stopped at a slot knows the shard and the record to go on from.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.tables import fresh, numbered, read, short_lived_shuffles, staged
from fleetkit.session import warehouse_dir

LENGTH = 1024
SHARD_SEQUENCES = 1 << 16   # 128 MB
TURNS = 2                   # shards are written in so many turns
ROUNDS = 6
KEY = 0x5DEECE66D
END = 50_256                # free in the vocabulary: ends a document and fills its last sequence
VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE = 1 << 16             # characters encoded at once


def permuted(numbers: np.ndarray, count: int, key: int = KEY) -> np.ndarray:
    """The slots of ``numbers``, a permutation of 0 to ``count`` - 1."""
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> shift, x & mask
        for r in range(ROUNDS):
            mix = (right + np.uint64((key + r * 0x9E3779B97F4A7C15) % (1 << 64))) * np.uint64(0xD6E8FEB86659FD93)
            mix = (mix ^ (mix >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mix >> np.uint64(32)) & mask)
        return (left << shift) | right

    slots = once(numbers.astype(np.uint64))
    while len(outside := np.flatnonzero(slots >= count)):
        slots[outside] = once(slots[outside])
    return slots.astype(np.int64)


@lru_cache(maxsize=2)
def _encoding(ranks: str):
    import base64

    import tiktoken
    from tiktoken_ext.openai_public import r50k_pat_str

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("documents", pat_str=r50k_pat_str, mergeable_ranks=table, special_tokens={})


def _pieces(text: str) -> Iterator[str]:
    """``text`` in parts that end before the space of a new word, where the split pattern always starts a token."""
    low = 0
    while len(text) - low > PIECE:
        cut = low + PIECE
        while cut < len(text) and not (text[cut] == " " and text[cut - 1].isalnum() and text[cut + 1: cut + 2].isalnum()):
            cut += 1
        yield text[low:cut]
        low = cut
    yield text[low:]


def in_key_order(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keys and texts sorted over all partitions, so that rows numbered in this order have the same numbers however the
    table's files are cut. Rows with equal keys are ordered by a hash of their texts."""
    rows = docs.select(F.col(key), F.col(text), F.xxhash64(text).alias(tie := fresh("tie")))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, key, tie).sortWithinPartitions(key, tie).drop(tie)


def token_sequences(docs: DataFrame, ranks_file: str, key: str = "doc_id", text: str = "text", length: int = LENGTH
                    ) -> DataFrame:
    """(key, part, tokens, n_tokens): the sequences of every row, ``tokens`` as unsigned 16-bit little-endian numbers.

    Every document ends with ``END``, which also fills up its last sequence; ``n_tokens`` counts what comes before the
    filling. A null or empty text is one sequence with only that end.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for batch in batches:
            for row, text in enumerate(batch.column(1)):
                tokens = array("H")   # filled from lists several times faster than a numpy array
                for piece in _pieces(text.as_py() or ""):
                    tokens.extend(encoding.encode_ordinary(piece))
                tokens.append(END)
                parts = -(-len(tokens) // length)
                filled = np.full(parts * length, END, "<u2")
                filled[: len(tokens)] = tokens
                used = [length] * (parts - 1) + [len(tokens) - (parts - 1) * length]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([row] * parts)), pa.array(range(parts), pa.int32()),
                     pa.array([r.tobytes() for r in filled.reshape(parts, length)], pa.binary()),
                     pa.array(used, pa.int32())], names=[key, "part", "tokens", "n_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(encode, f"`{key}` {kind}, part int, tokens binary, n_tokens int")


def training_order(sequences: DataFrame, key: int = KEY, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Adds ``slot``, ``shard`` and ``record`` (the place in the shard) to sequences, which are numbered as they come."""
    rows = numbered(staged(sequences), "number")
    count = rows.count()

    @F.pandas_udf("long")
    def slot(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, key))

    return rows.withColumn("slot", slot("number")).drop("number").withColumns({
        "shard": F.floor(F.col("slot") / shard_sequences).cast("int"), "record": F.pmod("slot", F.lit(shard_sequences)).cast("int")})


def write_shards(placed: DataFrame, path: str) -> None:
    """A folder for each shard at ``path``, its records in order of their slots.

    Every other shard is written first and then the rest, so that only half of the sequences are in a shuffle at once.
    """
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for turn in range(TURNS):
        part = placed.filter(F.col("shard") % TURNS == turn)
        part = part.repartitionById(parts, F.floor(F.col("shard") / TURNS).cast("int"))   # dealt out evenly
        part.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            path, mode="append" if turn else "error", compression="zstd")


def read_from(spark: SparkSession, path: str, slot: int, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The sequences from ``slot`` on, in order; shards before it are not read."""
    rows = spark.read.parquet(path).filter((F.col("shard") >= slot // shard_sequences) & (F.col("slot") >= slot))
    return rows.repartitionByRange("slot").sortWithinPartitions("slot")


def binary_sequences(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Writes the documents' token sequences as shards in training order, and returns what the shards hold.

    ``path`` must not exist yet; by default it is a new folder in the warehouse. :func:`read_from` goes on from any slot."""
    spark = docs.sparkSession
    path = path or f"{warehouse_dir(spark)}/training-order-{uuid.uuid4().hex}"
    with short_lived_shuffles(spark):
        sequences = token_sequences(in_key_order(docs), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
        write_shards(placed := training_order(sequences), path)
    return spark.read.schema(placed.schema).parquet(path)


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as fixed-stride token records in training order."""
    return binary_sequences(read(spark, root, "documents"))

"""Near-duplicate embeddings by spherical-cap filters.

Filter directions are the sums of one codeword from each half of a randomly rotated space, ``CODEWORDS`` squared in all.
Every vector is decoded to the list of directions whose cap it lies in: those it exceeds ``THRESHOLD`` with, and its
``LEAST`` nearest ones at any rate, so no vector is without filters. Only the few codewords that can be part of such a
sum are combined. Vectors that share a filter and a label are compared exactly, in bounded parts.

Equal vectors are one vector with a number of copies. A pair is counted in the first filter that its two vectors share,
so links are summed where they are found and never listed: what a cluster of near copies sends on grows with its
vectors, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.llm.components import components
from fleetkit.llm.tables import read, staged
from fleetkit.llm.tiles import by_unit, groups_of, merge_roots, paired_parts

COSINE = 0.98
CODEWORDS = 256
THRESHOLD = 3.36       # in standard deviations of a random unit vector's product with a direction
LEAST = 16
PART_ROWS = 2048
SEED = 7


@lru_cache(maxsize=8)
def _code(dimensions: int, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """A random rotation (signs and Hadamard transforms, zero padding to a power of two) and two unit codebooks."""
    random = np.random.default_rng(SEED)
    hadamard = np.ones((1, 1))
    while len(hadamard) < max(2, dimensions):
        hadamard = np.block([[hadamard, hadamard], [hadamard, -hadamard]])
    size = len(hadamard)
    signs = random.choice([-1.0, 1.0], size=(2, size))
    rotation = (signs[0][:, None] * hadamard * signs[1]) @ hadamard / size
    books = random.normal(size=(2, codewords, size // 2))
    return rotation[:dimensions], books / (np.linalg.norm(books, axis=2, keepdims=True) * np.sqrt(2))


def filters_of(vectors: np.ndarray, codewords: int = CODEWORDS, threshold: float = THRESHOLD, least: int = LEAST
               ) -> list[np.ndarray]:
    """For each unit vector the sorted numbers of all filter directions that it exceeds."""
    rotation, books = _code(vectors.shape[1], codewords)
    left, right = np.split(vectors @ rotation, 2, axis=1)
    found = []
    for a, b in zip(left @ books[0].T, right @ books[1].T):
        best_a, best_b = np.sort(a)[-least:], np.sort(b)[-least:]
        limit = min(threshold / np.sqrt(len(rotation[0])), np.sort((best_a[:, None] + best_b).ravel())[-least])
        i, j = np.flatnonzero(a >= limit - best_b[-1]), np.flatnonzero(b >= limit - best_a[-1])
        u, v = np.nonzero(a[i][:, None] + b[j] >= limit)
        found.append(np.sort(i[u] * codewords + j[v]))
    return found


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)    # no overflow in the squares
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _with_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = np.diff(batch.column("vector").offsets.to_numpy())
        for size in np.unique(lengths):
            part = batch.filter(pa.array(lengths == size))
            found = filters_of(_unit(_matrix(part.column("vector"))))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(pa.int32()))],
                                             names=[*part.schema.names, "filters"])


def _seen_before(filters: list[np.ndarray], own: int) -> np.ndarray:
    """Which rows of a unit share a filter before their common one ``own``."""
    rows = np.repeat(np.arange(len(filters)), [np.searchsorted(f, own) for f in filters])
    names, columns = np.unique(np.concatenate([f[: np.searchsorted(f, own)] for f in filters]), return_inverse=True)
    held = np.zeros((len(filters), len(names)), np.float32)
    held[rows, columns] = 1
    return held @ held.T > 0


def _links(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            ids, copies, part = (group.column(c).to_numpy() for c in ("id", "copies", "part"))
            vectors = _unit(_matrix(group.column("vector")))
            near = vectors @ vectors.T >= cosine
            np.fill_diagonal(near, False)
            if not near.any():
                continue
            if part.min() != part.max():
                near &= part[:, None] != part
            filters = [np.array(f) for f in group.column("filters").to_pylist()]
            near &= ~_seen_before(filters, group.column("filter")[0].as_py())
            root = merge_roots(np.arange(len(ids)), *np.nonzero(near))
            linked = near.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[linked]), pa.array((near @ copies)[linked]), pa.array(ids[root[linked]])],
                names=["id", "links", "other"])
    return compare


def near_vectors(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 cosine: float = COSINE, part_rows: int = PART_ROWS) -> DataFrame:
    """(key, n_links, component_id): rows with the same label and a cosine of at least ``cosine`` are linked.

    Vectors that are null, empty, zero, or hold a null or a number that isn't finite, and rows without a label, link
    with nothing and are their own component. So do vectors of different lengths. Every link reported is exact; a link
    is missed where two vectors share no filter, fewer than one in a hundred at the given cosine.
    """
    plain = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    sound = (F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
             & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    distinct = staged(plain.filter(sound).groupBy("label", "vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")))
    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema.fields}
    listed = staged(distinct.select("id", "label", "vector", "copies").mapInArrow(
        _with_filters, f"id {kinds['id']}, label {kinds['label']}, vector {kinds['vector']}, copies long, filters array<int>"))
    caps = listed.select("id", F.explode(F.transform("filters", lambda f: F.struct(
        "label", F.size("vector").alias("size"), f.alias("filter")))).alias("cap"))
    units = paired_parts(caps, "cap", "id", part_rows).select("unit", "part", "id", "cap.filter")
    found = staged(by_unit(units.join(listed.drop("label"), "id")).mapInArrow(
        _links(cosine), f"id {kinds['id']}, links long, other {kinds['id']}"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    named = distinct.join(links, "id", "left").join(
        components(found.select("id", "other")).withColumnRenamed("node", "id"), "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    return plain.join(named, ["label", "vector"], "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its number of links, its component, and whether it is the one of its component to keep."""
    return near_vectors(read(spark, root, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))

"""Similarity search over route fingerprints.

* ``similar_routes`` — exact top-k by cosine similarity to one anchor: the
  anchor's 128 floats become a literal, so the search is a single scan.
* ``approximate_similar_routes`` — approximate k nearest neighbours of every
  route by cells: the fingerprint space is cut into cells around centres that
  are fitted on a bounded sample, about as many as the square root of the
  number of different fingerprints. Each fingerprint belongs to its nearest
  cell and is compared with all of the ``probes`` cells nearest to it, in
  parts of bounded size, so nothing in a cell is left out however many routes
  it has. Routes with equal fingerprints are searched once; as they are
  interchangeable, the first k + 1 of them by key suffice as neighbours.
  Recall@k is measured against exact search for ``checked`` routes chosen by
  a hash of their key; a neighbour counts as found when it is at least as
  similar as the checked route's k-th exact neighbour.
"""

from __future__ import annotations

import datetime as dt
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkit.plans.optimize import VECTOR_DIM, Plan

ROUTE_KEY = ["route_date", "vehicle_id"]
SAMPLE = 50_000      # fingerprints that the cells are fitted on
PROBES = 16          # cells that each fingerprint is compared with
PART = 4096          # fingerprints on either side of one comparison

# The comparison runs in Python workers; ship its code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def route_vectors(spark: SparkSession, src: str) -> DataFrame:
    """Fingerprint of every optimised route."""
    return Plan(spark, src).routes().select("route_date", "vehicle_id", "depot_id", "num_stops", "route_vector")


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)


def _cosine(a: Column, b: Column) -> Column:
    den = F.sqrt(_dot(a, a)) * F.sqrt(_dot(b, b))
    return F.when(den > 0, _dot(a, b) / den)


def _literal_vector(values) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def similar_routes(spark: SparkSession, src: str, route_date: dt.date | None = None, vehicle_id: int | None = None,
                   k: int = 5) -> DataFrame:
    """The k routes most similar to the anchor route (anchor included, similarity 1).

    Default anchor: the first route with deliveries by (route_date, vehicle_id).
    """
    vecs = route_vectors(spark, src)
    if route_date is None or vehicle_id is None:
        anchor = vecs.filter(F.col("num_stops") > 0).orderBy(*ROUTE_KEY).select("route_vector").first()
    else:
        anchor = vecs.filter((F.col("route_date") == F.lit(route_date)) & (F.col("vehicle_id") == vehicle_id)).select(
            "route_vector").first()
    if anchor is None:
        return vecs.select(*ROUTE_KEY, "depot_id", F.lit(None).cast("double").alias("similarity")).limit(0)
    a = _literal_vector(anchor["route_vector"])
    return (
        vecs.select(*ROUTE_KEY, "depot_id", _cosine(F.col("route_vector"), a).alias("similarity"))
        .orderBy(F.desc_nulls_last("similarity"), *ROUTE_KEY)
        .limit(k)
    )


def fit_cells(vecs: DataFrame, sample: int = SAMPLE, rounds: int = 5) -> np.ndarray:
    """Centres of cells, one per row, fitted by k-means on up to ``sample`` fingerprints that a hash picks."""
    count = vecs.count()
    picked = vecs.select("route_vector").orderBy(F.xxhash64("route_vector")).limit(sample).toArrow()["route_vector"]
    points = _unit(picked)
    centres = points[: min(len(points), max(1, round(count ** 0.5)))]
    for _ in range(rounds):
        nearest = np.argmax(points @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Fingerprints as rows of length one; a fingerprint of zeros stays as it is."""
    flat = pa.concat_arrays(vectors.chunks) if isinstance(vectors, pa.ChunkedArray) and vectors.num_chunks else vectors
    rows = (flat.flatten().to_numpy(zero_copy_only=False) if len(vectors) else np.zeros(0)).astype(float).reshape(-1, VECTOR_DIM)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def nearest_fingerprints(vecs: DataFrame, centres: np.ndarray, k: int, probes: int = PROBES, part: int = PART) -> DataFrame:
    """(id, other, similarity): the k most similar of all fingerprints in the ``probes`` cells nearest to each.

    ``vecs`` has a number ``id`` and a ``route_vector`` for each different fingerprint. A fingerprint is its own nearest.
    """
    sent = vecs.sparkSession.sparkContext.broadcast(centres)
    probes = min(probes, len(centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.argsort(-(_unit(batch.column(1)) @ sent.value.T), axis=1, kind="stable")[:, :probes].astype(np.int32)
            cells = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * probes, pa.int32()), pa.array(near.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=["id", "route_vector", "cells"])

    def compare(asking: pa.Table, held: pa.Table) -> pa.Table:
        similar = _unit(asking["route_vector"]) @ _unit(held["held_vector"]).T
        best = np.argsort(-similar, axis=1, kind="stable")[:, :k]
        rows = np.repeat(np.arange(len(best)), best.shape[1])
        return pa.table({"id": asking["id"].take(pa.array(rows)), "other": held["held"].take(pa.array(best.ravel())),
                         "similarity": similar[rows, best.ravel()]})

    placed = vecs.select("id", "route_vector").mapInArrow(place, "id long, route_vector array<float>, cells array<int>").checkpoint()
    asking = placed.select("id", "route_vector", F.explode("cells").alias("cell"))
    held = placed.select("id", "route_vector", F.col("cells")[0].alias("cell"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / part).cast("int").alias(name))

    # One row per cell. Either side of a cell is dealt into parts, and every pair of parts is compared.
    sizes = parts(asking, "askers").join(parts(held, "holders"), "cell").checkpoint()
    own, other = F.pmod(F.xxhash64("id"), F.col("askers")), F.pmod(F.xxhash64("id"), F.col("holders"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    asking = asking.join(sizes, "cell").select("id", "route_vector", "cell", own.alias("a"), every("holders").alias("h"))
    held = held.join(sizes, "cell").select(F.col("id").alias("held"), F.col("route_vector").alias("held_vector"), "cell", every("askers").alias("a"), other.alias("h"))
    found = asking.groupBy("cell", "a", "h").cogroup(held.groupBy("cell", "a", "h")).applyInArrow(
        compare, "id long, other long, similarity double")
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).drop("rank")


def neighbours(vecs: DataFrame, k: int, probes: int = PROBES) -> DataFrame:
    """Approximate k most similar other routes of each route, ranked by similarity, then by key."""
    first = Window.partitionBy("route_vector").orderBy(*ROUTE_KEY)
    known = vecs.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    # A fingerprint is named by the hash of its first route.
    groups = known.filter("n = 1").select("route_vector", F.xxhash64(*ROUTE_KEY).alias("id")).checkpoint()
    near = nearest_fingerprints(groups, fit_cells(groups), k + 1, probes)
    members = known.join(groups, "route_vector").select(
        F.col("id").alias("other"), F.col("route_date").alias("other_date"), F.col("vehicle_id").alias("other_vehicle"))
    # The k + 1 best routes for each fingerprint, then for each route that has it without the route itself.
    ranked = Window.partitionBy("id").orderBy(F.desc("similarity"), "other_date", "other_vehicle")
    lists = near.join(members, "other").withColumn("n", F.row_number().over(ranked)).filter(F.col("n") <= k + 1)
    pairs = vecs.join(groups, "route_vector").select(*ROUTE_KEY, "id").join(lists.drop("other", "n"), "id").drop("id")
    return _top_k(pairs.filter("other_date != route_date OR other_vehicle != vehicle_id"), k, ROUTE_KEY)


def _top_k(pairs: DataFrame, k: int, key: list[str]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(F.desc_nulls_last("similarity"), "other_date", "other_vehicle")
    return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def exact_neighbours(vecs: DataFrame, rows: list, k: int) -> DataFrame:
    """Exact top-k (other than itself) for each of a few routes, in one scan: a task keeps the best of every batch."""
    asked = _unit(pa.array([r["route_vector"] for r in rows], pa.list_(pa.float32())))
    days, vehicles = pa.array([r["route_date"] for r in rows]), pa.array([r["vehicle_id"] for r in rows], pa.int64())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = asked @ _unit(batch.column(2)).T
            best = np.argsort(-similar, axis=1, kind="stable")[:, : k + 1]
            row, found = pa.array(np.repeat(np.arange(len(best)), best.shape[1])), pa.array(best.ravel())
            yield pa.RecordBatch.from_arrays(
                [days.take(row), vehicles.take(row), batch.column(0).take(found), batch.column(1).take(found),
                 pa.array(similar[row.to_numpy(), best.ravel()])],
                names=[*ROUTE_KEY, "other_date", "other_vehicle", "similarity"])

    pairs = vecs.select(*ROUTE_KEY, "route_vector").mapInArrow(
        compare, "route_date date, vehicle_id long, other_date date, other_vehicle long, similarity double")
    return _top_k(pairs.filter("other_date != route_date OR other_vehicle != vehicle_id"), k, ROUTE_KEY)


def recall(vecs: DataFrame, approx: DataFrame, k: int, checked: int = 50) -> float:
    """Share of the exact k nearest routes of ``checked`` routes that ``approx`` has, or as similar ones."""
    rows = (vecs.withColumn("_h", F.xxhash64(*ROUTE_KEY)).orderBy("_h", *ROUTE_KEY).limit(checked)
            .select(*ROUTE_KEY, "route_vector").collect())
    if not rows:
        return 1.0
    kth = exact_neighbours(vecs, rows, k).groupBy(*ROUTE_KEY).agg(F.min("similarity").alias("_kth"), F.count("*").alias("_n"))
    found = kth.join(approx, ROUTE_KEY, "left").groupBy(*ROUTE_KEY, "_n").agg(
        F.count(F.when(F.col("similarity") >= F.col("_kth") - F.lit(1e-12), 1)).alias("_hit"))
    row = found.agg(F.sum(F.least("_hit", "_n")).alias("hit"), F.sum("_n").alias("all")).first()
    return row["hit"] / row["all"] if row["all"] else 1.0


def approximate_similar_routes(spark: SparkSession, src: str, k: int = 5, probes: int = PROBES, checked: int = 50) -> DataFrame:
    """Approximate k nearest routes of every route, with recall@k against exact search.

    Columns: route key, rank, neighbour key, similarity, and ``recall_at_k``, the same value on every row.
    """
    vecs = route_vectors(spark, src).select(*ROUTE_KEY, "route_vector").filter(F.col("route_vector").isNotNull()).checkpoint()
    approx = neighbours(vecs, k, probes).checkpoint()
    return approx.select(*ROUTE_KEY, "rank", "other_date", "other_vehicle", "similarity",
                         F.lit(recall(vecs, approx, k, checked)).alias("recall_at_k"))

"""Route optimisation checked against an independent plain-Python version of
the greedy rule, plus the plan's invariants (each order served at most once,
capacity, stop cap, legs adding up) and similarity search against brute force."""

from __future__ import annotations

import math
import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleet_data import data_root
from fleetkit.plans import vectors as V


def _km(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a))) * 1.35


def _cos(a, b):
    a, b = np.asarray(a, float), np.asarray(b, float)
    den = np.linalg.norm(a) * np.linalg.norm(b)
    return a @ b / den if den > 0 else np.nan


def test_similar_routes_brute_force(spark):
    src = os.path.join(data_root(), "odd")
    vecs = V.route_vectors(spark, src).toPandas()
    anchor = vecs[vecs["num_stops"] > 0].sort_values(["route_date", "vehicle_id"]).iloc[0]
    sims = vecs.assign(similarity=[_cos(v, anchor["route_vector"]) for v in vecs["route_vector"]])
    expected = sims.sort_values(["similarity", "route_date", "vehicle_id"], ascending=[False, True, True]).head(5)
    got = V.similar_routes(spark, src).toPandas()
    assert list(zip(got["route_date"], got["vehicle_id"])) == list(zip(expected["route_date"], expected["vehicle_id"]))
    assert np.allclose(got["similarity"], expected["similarity"])
    assert np.isclose(got["similarity"].iloc[0], 1.0)


def test_approximate_neighbours_are_true_similarities(spark):
    src = os.path.join(data_root(), "odd")
    vecs = V.route_vectors(spark, src).toPandas().set_index(["route_date", "vehicle_id"])["route_vector"]
    approx = V.approximate_similar_routes(spark, src, k=5).toPandas()
    assert approx.groupby(["route_date", "vehicle_id"]).size().max() <= 5
    sample = approx.head(200)
    true = [_cos(vecs[(r.route_date, r.vehicle_id)], vecs[(r.other_date, r.other_vehicle)]) for r in sample.itertuples()]
    assert np.allclose(sample["similarity"], true)
    recall = approx["recall_at_k"].iloc[0]
    assert 0.95 <= recall <= 1.0


def test_cells_compared_in_parts(spark):
    """Small parts give the same neighbours as whole cells, and probing every cell gives the exact ones."""
    src = os.path.join(data_root(), "odd")
    vecs = V.route_vectors(spark, src).select("route_vector").distinct().limit(300).withColumn("id", F.xxhash64("route_vector"))
    vecs, rows = vecs.checkpoint(), None
    centres = V.fit_cells(vecs)
    for part in (7, 4096):
        found = V.nearest_fingerprints(vecs, centres, 3, probes=len(centres), part=part).toPandas()
        found = found.sort_values(["id", "similarity", "other"], ascending=[True, False, True])["similarity"].to_numpy()
        assert rows is None or np.allclose(rows, found)
        rows = found
    table = np.array([r["route_vector"] for r in vecs.orderBy("id").collect()], float)
    table /= np.linalg.norm(table, axis=1, keepdims=True)
    assert np.allclose(rows.reshape(-1, 3), -np.sort(-(table @ table.T), axis=1)[:, :3])

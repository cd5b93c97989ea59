"""The k-nearest operator against brute force, with points near the sites,
inside their extent and far from all of them (0/0, swapped coordinates)."""

from __future__ import annotations

import math
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetkit.operators.spatial import k_nearest


def _km(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("k", [1, 3, 7])
def test_k_nearest_equals_brute_force(spark, k):
    rng = np.random.default_rng(5)
    sites = [(i, float(x), float(y)) for i, (x, y) in
             enumerate(zip(rng.uniform(-88.2, -87.5, 40), rng.uniform(41.7, 42.1, 40)))]
    pts = [(i, float(x), float(y)) for i, (x, y) in
           enumerate(zip(rng.uniform(-88.5, -87.3, 200), rng.uniform(41.6, 42.2, 200)))]
    # Far points: made-up bad coordinates (origin, swapped lon/lat, other continents).
    pts += [(1000, 0.0, 0.0), (1001, 41.9, -87.7), (1002, 151.2, -33.9), (1003, -87.9, 89.9), (1004, 179.9, 0.1)]
    sdf = spark.createDataFrame(sites, "site_id long, s_lon double, s_lat double")
    pdf = spark.createDataFrame(pts, "pid long, lon double, lat double")
    got = k_nearest(pdf, ["pid"], sdf, "site_id", k=k).toPandas()
    for pid, x, y in pts:
        d = sorted((_km(x, y, sx, sy), sid) for sid, sx, sy in sites)[:k]
        g = got[got["pid"] == pid].sort_values("rank")
        assert list(g["site_id"]) == [sid for _, sid in d], pid
        assert np.allclose(g["distance_km"], [dist for dist, _ in d])


def test_k_nearest_single_site(spark):
    sdf = spark.createDataFrame([(7, -87.6, 41.8)], "site_id long, s_lon double, s_lat double")
    pdf = spark.createDataFrame([(1, -87.6, 41.8), (2, 0.0, 0.0)], "pid long, lon double, lat double")
    got = k_nearest(pdf, ["pid"], sdf, "site_id", k=3).toPandas()
    assert sorted(got["pid"]) == [1, 2] and set(got["site_id"]) == {7} and set(got["rank"]) == {1}


def _made_up_sites(n):
    """Sites as dense as one spot in a thin countryside, some at the same place, some on both sides of 180 degrees."""
    rng = np.random.default_rng(8)
    lon = np.concatenate([rng.normal(-87.6, 1e-4, n // 2), rng.uniform(-88.5, -87.3, n // 2 - 60), np.full(40, -87.9),
                          rng.uniform(179.5, 180, 10), rng.uniform(-180, -179.5, 10)])
    lat = np.concatenate([rng.normal(41.8, 1e-4, n // 2), rng.uniform(41.6, 42.2, n // 2 - 60), np.full(40, 41.9),
                          rng.uniform(-1, 1, 20)])
    return lon, lat


@pytest.mark.parametrize("k", [1, 3, 20])
def test_k_nearest_in_uneven_density(spark, k):
    s_lon, s_lat = _made_up_sites(1200)
    rng = np.random.default_rng(9)
    lon = np.concatenate([rng.uniform(-88.5, -87.3, 150), rng.normal(-87.6, 1e-4, 50), [-87.9, 180.0, -179.9, 0.0, 41.9]])
    lat = np.concatenate([rng.uniform(41.6, 42.2, 150), rng.normal(41.8, 1e-4, 50), [41.9, 0.0, 0.5, 0.0, -87.7]])
    sdf = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(s_lon, s_lat))], "site_id long, s_lon double, s_lat double")
    pdf = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(zip(lon, lat))], "pid long, lon double, lat double")
    got = {(r.pid, r.rank): (r.site_id, r.distance_km) for r in k_nearest(pdf, ["pid"], sdf, "site_id", k=k).collect()}
    assert len(got) == k * len(lon)
    for pid, (x, y) in enumerate(zip(lon, lat)):
        want = sorted((_km(x, y, sx, sy), i) for i, (sx, sy) in enumerate(zip(s_lon, s_lat)))[:k]
        assert np.allclose([got[pid, r + 1][1] for r in range(k)], [km for km, _ in want], atol=1e-7), pid
        if pid == 200:   # all at the same place: the smaller keys
            assert [got[pid, r + 1][0] for r in range(k)] == [i for _, i in want]


def test_k_nearest_of_many_far_points_is_quick(spark):
    """A point far from all sites costs about what any other does: weighing summaries of all sites took minutes here."""
    sdf = spark.range(1600).selectExpr("id AS site_id", "-88.5 + id % 40 / 34 AS s_lon", "41.6 + id div 40 / 67 AS s_lat")
    far = spark.range(4000).selectExpr("id AS pid", "41.5 + id / 5000 AS lon", "-88.0 + id / 9000 AS lat")
    start = time.monotonic()
    assert k_nearest(far, ["pid"], sdf, "site_id", k=1).agg(F.sum("rank")).first()[0] == 4000
    assert time.monotonic() - start < 60

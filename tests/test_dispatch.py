"""The search for a vehicle that can help after a breakdown, on made-up pings."""

from __future__ import annotations

import time

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from fleetkit.plans.dispatch import nearest_helpers

PINGS = "telemetry_id long, vehicle_id long, recorded_at timestamp, lon double, lat double, broken boolean"
KEY = ["vehicle_id", "route_date"]


def _broken(pings):
    return pings.filter("broken").select("vehicle_id", F.to_date("recorded_at").alias("route_date"),
                                         F.col("recorded_at").alias("broken_at"), F.col("lon").alias("b_lon"), F.col("lat").alias("b_lat"))


def test_nearest_helper_equals_all_pairs(spark):
    rng = np.random.default_rng(3)
    n = 4000
    p = pd.DataFrame({"telemetry_id": range(n), "vehicle_id": rng.integers(0, 600, n), "minute": rng.integers(0, 400, n),
                      "lon": rng.normal(-87.6, 0.2, n), "lat": rng.normal(41.8, 0.1, n), "broken": False})
    p.loc[p.drop_duplicates("vehicle_id").index[:80], "broken"] = True
    p.loc[p[p.broken].index[:2], ["lon", "lat"]] = [[0.0, 0.0], [179.9, 10.0]]   # made-up bad positions
    p["recorded_at"] = pd.Timestamp("2026-01-05 06:00") + pd.to_timedelta(p.minute, unit="min")
    pings = spark.createDataFrame(p[[c.split()[0] for c in PINGS.split(", ")]], PINGS)
    got = {r.vehicle_id: (r.rescue_vehicle_id, r.distance_km) for r in
           nearest_helpers(_broken(pings), pings.union(pings), pings.select("vehicle_id")).collect()}
    want = {}
    for b in p[p.broken].itertuples():
        seen = p[(p.minute <= b.minute) & (p.minute >= b.minute - 60) & (p.vehicle_id != b.vehicle_id)]
        last = seen.sort_values(["minute", "telemetry_id"]).groupby("vehicle_id").tail(1)
        last = last[~last.broken]
        if len(last):
            x, y = np.radians(last.lon - b.lon), np.radians(last.lat - b.lat)
            a = np.sin(y / 2) ** 2 + np.cos(np.radians(b.lat)) * np.cos(np.radians(last.lat)) * np.sin(x / 2) ** 2
            km = 2 * 6371.0 * np.arcsin(np.sqrt(a))
            want[b.vehicle_id] = (int(last.vehicle_id[km.idxmin()]), km.min())
    assert {v: h for v, (h, _) in got.items()} == {v: h for v, (h, _) in want.items()}
    assert all(abs(got[v][1] - want[v][1]) < 1e-6 for v in want)


def test_a_large_fleet_is_not_paired_with_every_breakdown(spark):
    """20,000 vehicles and 10,000 breakdowns in one hour: 200 million pairs, of which a search near by needs few."""
    pings = spark.range(30_000).selectExpr(
        "id AS telemetry_id", "id AS vehicle_id", "timestamp '2026-01-05 10:00:00' + make_dt_interval(0, 0, 0, id % 3000) AS recorded_at",
        "-88.5 + id * 7919 % 30011 / 25000 AS lon", "41.6 + id * 104729 % 30013 / 50000 AS lat", "id % 3 = 0 AS broken")
    start = time.monotonic()
    assert nearest_helpers(_broken(pings), pings, pings.select("vehicle_id")).count() > 9_900
    assert time.monotonic() - start < 60


def test_no_pings_no_helpers(spark):
    pings = spark.createDataFrame([], PINGS)
    assert nearest_helpers(_broken(pings), pings, pings.select("vehicle_id")).count() == 0

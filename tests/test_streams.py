"""Ping stream jobs over a landing folder the test builds from the small
feed copy (nulls, resends, late and shuffled pings): the feed is cut into
four files in arrival order, the job processes the first two one file per
trigger, stops, and is restarted from its checkpoint after the other two
land. The final tables must equal the batch statement of each result."""

from __future__ import annotations

import os
import shutil
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest

from fleet_data import assert_same, data_root, duck_for
from fleetkit.plans import telemetry as T
from fleetkit.streaming import pings as S

MASTERS = ["fleet_vehicles", "fleet_traffic_zones", "fleet_depots"]


def _build_landing(root, src, in_arrival_order: bool):
    for m in MASTERS:
        shutil.copy(os.path.join(src, f"{m}.parquet"), root / f"{m}.parquet")
    feed = pq.read_table(os.path.join(src, "fleet_telemetry.parquet"))
    if in_arrival_order:
        feed = feed.sort_by([("received_at", "ascending"), ("telemetry_id", "ascending")])
    n = feed.num_rows
    cuts = [0, n // 4, n // 2, 3 * n // 4, n]
    chunks = [feed.slice(a, b - a) for a, b in zip(cuts, cuts[1:])]
    (root / "fleet_telemetry.parquet").mkdir()
    (root / "staged").mkdir()
    for i, c in enumerate(chunks):
        pq.write_table(c, root / "staged" / f"part-{i}.parquet")
    return root, src


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    """A source folder whose ping table is a folder of files that land over time (file order as given)."""
    return _build_landing(tmp_path_factory.mktemp("landing"), os.path.join(data_root(), "odd"), False)


@pytest.fixture(scope="module")
def landing_sorted(tmp_path_factory):
    """The same, with the feed cut in arrival order (received_at, telemetry_id)."""
    return _build_landing(tmp_path_factory.mktemp("landing_sorted"), os.path.join(data_root(), "odd"), True)


def _land(root, parts):
    for i in parts:
        target = root / "fleet_telemetry.parquet" / f"part-{i}.parquet"
        if not target.exists():
            shutil.copy(root / "staged" / f"part-{i}.parquet", target)
            t = time.time() - 1000 + i * 10
            os.utime(target, (t, t))


def test_geofence_query_over_shuffled_feed(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    actual = S.stream_geofence_entries(spark, src, str(tmp_path)).toPandas()
    expected = duck_for(src).execute(S.GEOFENCE_ENTRIES_SQL).df()
    assert_same(actual, expected, ["telemetry_id", "zone_id"])


ACTIVITY = [("time_in_status", T.STATUS_DWELL_TIME_SQL, ["vehicle_id", "day", "status"]),
            ("idle_sessions", T.IDLE_SESSIONS_SQL, ["vehicle_id", "session_start"]),
            ("alert_windows", T.ALERTS_SLIDING_WINDOW_SQL, ["vehicle_id", "window_start"])]


def _ping(i, vehicle, minute, status="IDLE", day=5, fuel=50.0):
    """A made-up ping of January 2026."""
    at = pd.Timestamp(2026, 1, day, tz="UTC") + pd.Timedelta(minutes=minute)
    return {"telemetry_id": i, "vehicle_id": vehicle, "recorded_at": at, "status": status, "fuel_level_pct": fuel,
            "engine_temp_c": 80.0, "speed_kmh": 0.0}

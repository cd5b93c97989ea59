"""Tables that jobs write beside their results, several sources in one warehouse, and other time zones of the program."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest

from fleet_data import assert_same, data_root, duck_for
from fleetkit.plans import baseline as B
from fleetkit.plans import dispatch as D
from fleetkit.plans import quality as Q
from fleetkit.plans import telemetry as T

ODD, SMALL = (os.path.join(data_root(), f) for f in ("odd", "sf0.001"))


@pytest.fixture
def chicago(monkeypatch):
    monkeypatch.setenv("TZ", "America/Chicago")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def _ids(df):
    return sorted(r["telemetry_id"] for r in df.select("telemetry_id").collect())


def test_baseline_tables_after_two_runs(spark, tmp_path):
    for _ in range(2):
        B.baseline_stops(spark, SMALL, str(tmp_path))
        B.baseline_routes(spark, SMALL, str(tmp_path))
    stops = spark.read.parquet(str(tmp_path / "route_stops")).filter("route_type = 'BASELINE'").select(*B.STOP_COLUMNS).toPandas()
    routes = spark.read.parquet(str(tmp_path / "routes_baseline")).select(*B.ROUTE_COLUMNS).toPandas()
    assert_same(stops, duck_for(SMALL).execute(B.BASELINE_STOPS_SQL).df(), ["route_date", "vehicle_id", "stop_sequence"])
    assert_same(routes, duck_for(SMALL).execute(B.BASELINE_ROUTES_SQL).df(), ["route_date", "vehicle_id"])


def test_stop_visits_after_two_runs(spark, tmp_path):
    for _ in range(2):
        returned = D.plan_adherence(spark, ODD, str(tmp_path)).toPandas()
    written = spark.read.parquet(str(tmp_path / "stop_visits")).select(*returned.columns).toPandas()
    assert_same(written, returned, ["stop_id"])


def test_track_windows_of_two_sources(spark, chicago):
    """Neither the pings of the other source nor the program's time zone change a window."""
    for src in (ODD, SMALL, ODD):
        expected = sorted(r[0] for r in duck_for(src).execute(T.VEHICLE_TRACK_WINDOW_SQL).fetchall())
        assert expected and _ids(T.vehicle_track_window(spark, src)) == expected
    day = dt.datetime(2026, 1, 12)
    expected = duck_for(ODD).execute(
        "SELECT DISTINCT telemetry_id FROM fleet_telemetry WHERE vehicle_id = (SELECT min(vehicle_id) FROM fleet_telemetry)"
        " AND recorded_at >= '2026-01-12 00:00:00+00' AND recorded_at < '2026-01-14 00:00:00+00'").fetchall()
    assert _ids(T.vehicle_track_window(spark, ODD, t0=day, t1=day + dt.timedelta(days=2))) == sorted(r[0] for r in expected)


def test_fingerprints_of_the_wrong_size(spark):
    day = dt.date(2026, 1, 5)
    rows = spark.createDataFrame([(day, 1, [0.5] * 128), (day, 2, [0.5] * 127), (day, 3, None)],
                                 "route_date date, vehicle_id long, route_vector array<float>")
    assert sorted(r["vehicle_id"] for r in Q.broken_fingerprints(rows).collect()) == [2, 3]

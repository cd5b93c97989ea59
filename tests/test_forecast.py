"""The demand forecast against the real demand of its four weeks, and what it may depend on."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleet_data import data_root
from fleetkit.plans import forecast as P
from fleetkit.sources.tables import FleetTables


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.1"])
def test_better_than_repeating_the_last_week(spark, folder, tmp_path):
    src = os.path.join(data_root(), folder)
    rows = P.depot_demand_forecast(spark, src, out=str(tmp_path)).collect()
    demand = {(r["depot_id"], r["day"]): r for r in P.depot_demand(FleetTables(spark, src)).collect()}
    last = max(day for _, day in demand)
    start = last - dt.timedelta(days=27)
    depots = {depot for depot, day in demand if day < start}
    assert len(rows) == 28 * len(depots)
    assert {(r["depot_id"], r["forecast_date"]) for r in rows} == {(d, start + dt.timedelta(days=n)) for d in depots for n in range(28)}
    errors = spark.read.parquet(str(tmp_path / "demand_forecast_errors")).first()
    for m in P.MEASURES:
        def real(depot, day, m=m):
            return demand[depot, day][m] if (depot, day) in demand else 0.0

        ours = naive = 0.0
        for r in rows:
            truth = real(r["depot_id"], r["forecast_date"])
            week_before = start - dt.timedelta(days=7 - (r["forecast_date"] - start).days % 7)
            assert r[m] >= 0
            ours += (r[m] - truth) ** 2
            naive += (real(r["depot_id"], week_before) - truth) ** 2
        assert ours < naive
        assert errors[f"{m}_error"] == pytest.approx((ours / len(rows)) ** 0.5)
        assert errors[f"{m}_error_last_week"] == pytest.approx((naive / len(rows)) ** 0.5)


def test_later_demand_changes_nothing(spark):
    day = dt.date(2026, 3, 2)
    past = [(d, day - dt.timedelta(days=n), float(n % 5 + d), 10.0 * n) for d in (1, 2) for n in range(1, 40, 1 + d)]
    later = [(d, day + dt.timedelta(days=n), 900.0, 900.0) for d in (1, 3) for n in range(9)]
    schema = "depot_id long, day date, orders double, weight_kg double"
    with_later, without = (sorted(P.forecast_demand(spark.createDataFrame(rows, schema), day).collect()) for rows in (past + later, past))
    assert [tuple(r)[:2] for r in with_later] == [tuple(r)[:2] for r in without]
    assert all(a[2:] == pytest.approx(b[2:]) for a, b in zip(with_later, without))
    assert {r["depot_id"] for r in without} == {1, 2}


def test_no_orders(spark):
    none = spark.createDataFrame([], "depot_id long, day date, orders double, weight_kg double")
    assert P.forecast_demand(none, dt.date(2026, 3, 2)).count() == 0

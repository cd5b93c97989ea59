"""Real delivery times, congestion delays, planner feasibility and status history against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pytest

from fleet_data import assert_same, data_root, duck_for
from fleetkit.plans import deliveries, feasibility, status_history
from fleetkit.sources.tables import FleetTables

ODD = os.path.join(data_root(), "odd")


def _km(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(a)))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_delivery_times_match_all_pairs(spark, folder, tmp_path):
    src = os.path.join(data_root(), folder)
    expected = duck_for(src).execute(deliveries.ACTUAL_DELIVERY_TIMES_SQL).df()
    for _ in range(2):
        actual = deliveries.actual_delivery_times(spark, src, str(tmp_path)).toPandas()
    assert expected["vehicle_id"].notna().any() and expected["vehicle_id"].isna().any()
    assert_same(actual, expected, ["order_id"])
    written = spark.read.parquet(str(tmp_path / "delivery_times")).select(*actual.columns).toPandas()
    assert_same(written, expected, ["order_id"])


def _status_periods(orders, changes):
    """Changes applied one by one in order of their time."""
    history = {o: [(s, None, None)] for o, s in {(r["order_id"], (r["status"] or "PENDING").strip().upper()) for r in orders}}
    gone = set()
    for c in sorted({tuple(r) for r in changes}, key=lambda c: (c[3], c[0])):
        change_id, order_id, op, changed_at, _, _, doc = c
        op = (op or "").strip().upper()
        try:
            fields = json.loads(doc)
        except (TypeError, ValueError):
            fields = None
        if op == "DELETE":
            if order_id not in history:
                continue
            status = "DELETED"
        elif op == "UPSERT" and isinstance(fields, dict) and fields.get("_id") == order_id:
            if "status" in fields:
                status = (fields["status"] or "PENDING").strip().upper()
            else:
                status = "PENDING" if order_id in gone or order_id not in history else history[order_id][-1][0]
        else:
            continue
        (gone.add if op == "DELETE" else gone.discard)(order_id)
        periods = history.setdefault(order_id, [])
        if not periods or periods[-1][0] != status:
            periods.append((status, changed_at, change_id))
    return {(o, i + 1, s, since, periods[i + 1][1] if i + 1 < len(periods) else None, change)
            for o, periods in history.items() for i, (s, since, change) in enumerate(periods)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_status_history_in_one_batch_or_several(spark, folder, tmp_path):
    t = FleetTables(spark, os.path.join(data_root(), folder))
    expected = _status_periods(t.orders.collect(), t.order_changes.collect())
    whole = status_history.order_status_history(spark, t.root, str(tmp_path / "whole"))
    assert {tuple(r) for r in whole.collect()} == expected and whole.count() == len(expected)
    parts = t.order_changes.randomSplit([1.0, 1.0], seed=3)
    for part in (parts[1], parts[0], parts[1]):
        history = status_history.add_to_history(spark, part, t.orders, str(tmp_path / "parts"))
    assert {tuple(r) for r in history.collect()} == expected and history.count() == len(expected)


def test_a_deleted_order_comes_back_as_pending(spark):
    at = lambda hour: dt.datetime(2026, 1, 5, hour)
    # Made-up changes: a delete of an unknown order, a new order without a status, a delete, and two changes without one.
    events = spark.createDataFrame(
        [(1, at(1), 1, True, None), (1, at(2), 2, False, None), (1, at(3), 3, False, "SENT"), (1, at(4), 4, False, None),
         (1, at(5), 5, True, None), (1, at(5), 6, True, None), (1, at(6), 7, False, None), (1, at(7), 8, False, None)],
        "order_id long, changed_at timestamp, change_id long, deletes boolean, status string")
    rows = status_history.status_periods(FleetTables(spark, ODD).orders.limit(0), events).orderBy("period").collect()
    assert [(r["status"], r["change_id"]) for r in rows] == [("PENDING", 2), ("SENT", 3), ("DELETED", 5), ("PENDING", 7)]

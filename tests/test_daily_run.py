"""The daily batch publishes only after every step succeeded."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from fleet_data import data_root
from fleetkit.plans import daily_run as R

START, END = dt.date(2026, 1, 5), dt.date(2026, 1, 18)


def test_run_publishes_every_table(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    out = str(tmp_path)
    summary = R.full_daily_run(spark, src, out, START, END).toPandas()
    assert len(summary) == len(R.daily_steps(spark, src, START, END))
    routes = spark.read.parquet(os.path.join(out, "routes_optimized"))
    days = {r[0] for r in routes.select("route_date").distinct().collect()}
    assert days and all(START <= d <= END for d in days)
    assert summary.set_index("table_name").loc["routes_optimized", "rows"] == routes.count()


def test_failing_step_publishes_nothing(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    out = str(tmp_path)
    steps = R.daily_steps(spark, src, START, END)[:3]

    def broken():
        raise RuntimeError("step failed")

    with pytest.raises(RuntimeError):
        R.run_daily(spark, src, out, START, END, steps=[*steps, ("report", "broken", None, broken)])
    assert not os.path.exists(os.path.join(out, "depots"))


def test_scale_settings_grow_with_input():
    from fleetkit.session import scale_settings

    small = scale_settings(10 << 20, cores=8)
    big = scale_settings(100 << 40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (128 << 20)

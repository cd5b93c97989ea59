"""Idempotent keyed appends and the hour-range predicate they push down."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetkit.sources import writers as W


def test_hour_ranges_cover_every_row_and_stay_bounded(spark):
    base = dt.datetime(2026, 1, 5)
    stamps = [base + dt.timedelta(hours=h, minutes=7) for h in (0, 1, 2, 10, 30, 31, 100, 400, 401)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(stamps)], "id long, ts timestamp")
    for cap in (64, 3, 1):
        pred = W._hour_ranges(rows, "ts", max_ranges=cap)
        assert rows.filter(pred).count() == len(stamps)
    far = spark.createDataFrame([(0, base + dt.timedelta(days=100))], "id long, ts timestamp")
    assert far.filter(W._hour_ranges(rows, "ts")).count() == 0
    assert far.filter(W._hour_ranges(rows, "ts", max_ranges=1)).count() == 0


def test_append_new_is_idempotent(spark, tmp_path):
    rows = spark.createDataFrame(
        [(1, dt.datetime(2026, 1, 5, 7)), (2, dt.datetime(2026, 1, 6, 8)), (2, dt.datetime(2026, 1, 6, 8))],
        "id long, ts timestamp").dropDuplicates(["id"]).withColumn("day", F.to_date("ts"))
    path = str(tmp_path / "t")
    assert W.append_new(spark, rows, path, ["id"], ["day"], "ts") == 2
    assert W.append_new(spark, rows, path, ["id"], ["day"], "ts") == 0
    assert spark.read.parquet(path).count() == 2

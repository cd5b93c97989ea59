"""The daily batch: ingest, baseline and optimised plans, telemetry and
spatial analytics, reports and the document export for a range of dates.

Every step writes its table into a staging folder of this run; a failing
step stops the run at once and nothing is published. Only when all steps
have succeeded are the staged tables published to the output folder:
tables partitioned by date replace just the dates of the run (dynamic
partition overwrite), the others are replaced whole. A failed or interrupted
run therefore leaves the previously published tables as they were.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import time
import uuid
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.clock import utc
from fleetkit.plans import changes, documents, optimize, quality, reports, spatial, telemetry
from fleetkit.session import apply_scale_settings, checkpoint_dir, warehouse_dir
from fleetkit.sources import ingest
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import overwrite, overwrite_partitions

log = logging.getLogger(__name__)

ORDER_DOCUMENTS = "order_documents_daily"    # JSON lines, a folder per delivery date


class CurrentTables(FleetTables):
    """The input tables with the change feed applied to the orders, merged once for all steps of a run."""

    @cached_property
    def orders(self) -> DataFrame:
        checkpoint_dir(self.spark)
        return changes.merge_changes(super().orders, self.order_changes).checkpoint()


SUMMARY_SCHEMA = "step string, table_name string, partition_column string, rows long, seconds double"


def _in_range(df: DataFrame, col: str, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        df = df.filter(F.col(col) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(col) <= F.lit(end))
    return df


def _day(col: str) -> F.Column:
    return F.to_date(F.col(col))


def daily_steps(spark: SparkSession, src: str, start: dt.date | None, end: dt.date | None
                ) -> list[tuple[str, str, str | None, Callable[[], DataFrame]]]:
    """(step, table, date partition column or None, builder) in run order."""
    t = CurrentTables(spark, src)
    pings = _in_range(t.telemetry, "recorded_at", utc(dt.datetime.combine(start, dt.time())) if start else None,
                      utc(dt.datetime.combine(end, dt.time.max)) if end else None)
    plan_box: dict[str, optimize.Plan] = {}

    def plan() -> optimize.Plan:
        if "p" not in plan_box:
            plan_box["p"] = optimize.Plan(spark, src, start=start, end=end, tables=t)
        return plan_box["p"]

    def clean_pings() -> DataFrame:
        return telemetry.split_pings(pings, t.vehicles)[0]

    return [
        ("ingest", "depots", None, lambda: ingest.clean_depots(t.depots)),
        ("ingest", "customers", None, lambda: ingest.split_customers(t.customers)[0]),
        ("ingest", "vehicles", None, lambda: ingest.split_vehicles(t.vehicles, t.depots)[0]),
        ("ingest", "zones", None, lambda: ingest.clean_zones(t.zones)),
        ("ingest", "orders", "delivery_date",
         lambda: _in_range(ingest.split_orders(t.orders, t.customers, t.depots)[0], "delivery_date", start, end)),
        ("ingest", "pings", "day", clean_pings),
        ("quality", "quality_report", None, lambda: quality.violations(FleetTables(spark, src))),
        ("baseline", "baseline_routes", "route_date", lambda: plan().baseline_routes()),
        ("optimise", "optimized_stops", "route_date", lambda: plan().stops.select(*optimize.OPT_STOP_COLUMNS)),
        ("optimise", "routes_optimized", "route_date", lambda: plan().routes()),
        ("optimise", "unserved_orders", "route_date", lambda: plan().unserved()),
        ("report", "route_comparison_daily", "route_date",
         lambda: optimize.compare_daily(plan().baseline_routes(), plan().routes())),
        ("telemetry", "status_counts_hourly", "day",
         lambda: telemetry.hourly_counts_of(pings).withColumn("day", _day("window_start"))),
        ("telemetry", "alerts", "day",
         lambda: telemetry.classify_alerts(telemetry.distinct_pings(pings)).withColumn("day", _day("recorded_at"))),
        ("spatial", "zone_ping_counts", "day", lambda: spatial.zone_ping_counts_of(pings, t.zones)),
        ("spatial", "customers_near_depot", None, lambda: spatial.customers_near_depot(spark, src)),
        ("spatial", "zone_customer_density", None, lambda: spatial.zone_customer_density(spark, src)),
        ("report", "route_savings", "route_date", lambda: optimize.savings(plan().routes(), plan().baseline_routes())),
        ("report", "fleet_overview_by_depot", None, lambda: reports.fleet_overview(t.depots, t.vehicles)),
        ("report", "order_summary_by_priority", "delivery_date",
         lambda: _in_range(reports.order_summary(t.orders), "delivery_date", start, end)),
        ("export", ORDER_DOCUMENTS, "delivery_date", lambda: _in_range(t.orders, "delivery_date", start, end).join(
            documents.rich_document(t.orders, t.customers), "order_id").select("order_id", "delivery_date", "doc")),
    ]


def run_daily(spark: SparkSession, src: str, out: str | None = None, start: dt.date | None = None,
              end: dt.date | None = None, steps: list | None = None) -> DataFrame:
    """Run every step into staging, then publish; returns one summary row per table."""
    out = out or warehouse_dir(spark)
    stage = os.path.join(out, "_staging", f"{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}")
    summary, staged = [], {}
    for step, table, part, build in steps or daily_steps(spark, src, start, end):
        t0 = time.perf_counter()
        path = os.path.join(stage, table)
        df = build()
        overwrite(df, path, [part] if part else None)
        staged[table] = spark.read.schema(df.schema).parquet(path)    # a table without rows has no file to tell its schema
        rows = staged[table].count()
        summary.append((step, table, part, rows, round(time.perf_counter() - t0, 3)))
        log.info("daily run %s/%s: %d rows", step, table, rows)
    for _, table, part, _, _ in summary:
        final = os.path.join(out, table)
        if table == ORDER_DOCUMENTS:
            documents.export_by_date(staged[table], final)
        elif part:
            overwrite_partitions(staged[table], final, [part])
        else:
            overwrite(staged[table], final)
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def full_daily_run(spark: SparkSession, src: str, out: str | None = None, start: dt.date | None = None,
                   end: dt.date | None = None, size_session: bool = True) -> DataFrame:
    """The whole daily batch over ``src`` for the given delivery dates (default: all); returns its summary.

    As the batch's entry point it first sizes the session for the input
    (``apply_scale_settings``: split size, shuffle width, adaptive skew
    handling), unless ``size_session`` is false.
    """
    if size_session:
        apply_scale_settings(spark, src)
    return run_daily(spark, src, out, start, end)

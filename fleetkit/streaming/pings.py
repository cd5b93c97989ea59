"""Structured Streaming jobs over the vehicle ping feed.

Every job reads the feed as a file stream (arrival order, declared schema),
keeps its progress in a checkpoint under ``spark.checkpoint.dir`` and can be
stopped and restarted at any point without losing or doubling rows:

* ``ingest``: each micro-batch is split into clean and quarantined pings and
  appended to day-partitioned tables; a key check against the recorded hours
  the batch touches (a resent ping keeps its recorded_at) drops resent pings
  however late and makes a replayed batch a no-op.
* ``latest state``: a streaming ``max(struct(recorded_at, telemetry_id, ...))``
  per vehicle; Spark keeps one state row per vehicle and the state table is
  rewritten from it every trigger.
* ``alert feed``: threshold alerts of each batch, appended once per
  (telemetry_id, alert) with the same key check.
* ``hourly status counts``: an event-time pipeline (watermark on recorded_at,
  de-duplication, per-vehicle then per-status hourly windows) in append mode,
  so a window is written once, when the watermark has passed it, and its state
  is dropped then. When the feed ends, ``close_hourly_windows`` writes the
  windows still inside the lateness bound.
* ``geofence entries``: each batch's pings are matched to the CBD zones (grid
  cell join + ring test) and kept by day of arrival; entries are derived again
  from the earliest day that the batch touches, so a ping that is read late
  still takes its place in its vehicle's order.

Every ``stream_*`` query function runs its job with an ``availableNow``
trigger over what the feed holds and returns the resulting table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetkit.functions.geo import strictly_inside
from fleetkit.functions.text import norm_code
from fleetkit.operators.sequence import hour_bucket, with_neighbor
from fleetkit.operators.spatial import _cell, polygon_cells
from fleetkit.plans.sqltext import PINGS_CTE, ZONES_CTE, inside
from fleetkit.plans.telemetry import PING_COLUMNS, PING_FIELDS, classify_alerts, hourly_counts_of, split_pings
from fleetkit.sources.ingest import split_zones
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import append_new, overwrite, overwrite_partitions, table_exists
from fleetkit.streaming.common import run_to_end, stream_home, table_stream

FEED = "fleet_telemetry"
LATENESS = "4 days"


# ------------------------------------------------------------------ ingest
def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, vehicles: DataFrame, out: str) -> dict:
    """Append one micro-batch of raw pings to the ping table and the quarantine; log its counters."""
    batch = batch.persist()
    try:
        clean, quarantine = split_pings(batch, vehicles)
        written = append_new(spark, clean, os.path.join(out, "pings"), ["telemetry_id"], ["day"], "recorded_at")
        held = append_new(spark, quarantine, os.path.join(out, "pings_quarantine"), ["telemetry_id"], ["day"],
                          "recorded_at")
        raw = batch.count()
        counters = {"batch_id": batch_id, "raw_rows": raw, "written": written, "quarantined": held,
                    "repeats_dropped": raw - written - held}
        row = spark.createDataFrame([counters], "batch_id long, raw_rows long, written long, quarantined long, "
                                               "repeats_dropped long")
        append_new(spark, row.withColumn("logged_at", F.current_timestamp()), os.path.join(out, "ingest_counters"),
                   ["batch_id"], [])
        return counters
    finally:
        batch.unpersist()


def start_ingest(spark: SparkSession, src: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    vehicles = FleetTables(spark, src).vehicles.select("vehicle_id")
    w = (
        table_stream(spark, src, FEED, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, vehicles, out))
        .option("checkpointLocation", os.path.join(checkpoint, "ingest"))
    )
    return w.trigger(availableNow=True).start() if available_now else w.start()


def telemetry_ingest_stream(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Stream the feed into the day-partitioned ping table; return that table."""
    base, ckpt = stream_home(spark, "telemetry_ingest", src, out)
    run_to_end(start_ingest(spark, src, base, ckpt))
    path = os.path.join(base, "pings")
    if not table_exists(path):   # no ping was usable
        tables = FleetTables(spark, src)
        return split_pings(tables.telemetry.limit(0), tables.vehicles)[0].select(*PING_COLUMNS)
    return spark.read.parquet(path).select(*PING_COLUMNS)


# ------------------------------------------------------------ latest state
STATE_COLUMNS = ["vehicle_id", *PING_FIELDS]


def latest_state_stream(pings: DataFrame) -> DataFrame:
    row = F.struct(
        "recorded_at", "telemetry_id", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
        "speed_kmh", "fuel_level_pct", "engine_temp_c", "status", "alert_code")
    return pings.groupBy("vehicle_id").agg(F.max(row).alias("p")).select(
        "vehicle_id", *[F.col("p." + c).alias(c) for c in PING_FIELDS])


def start_latest_state(spark: SparkSession, src: str, out: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    path = os.path.join(out, "vehicle_state")
    w = (
        latest_state_stream(table_stream(spark, src, FEED, max_files_per_trigger)).writeStream
        .outputMode("complete")
        .foreachBatch(lambda df, bid: overwrite(df, path))
        .option("checkpointLocation", os.path.join(checkpoint, "latest_state"))
    )
    return w.trigger(availableNow=True).start() if available_now else w.start()


def stream_latest_state(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Keep the per-vehicle latest-ping table current from the feed; return it."""
    base, ckpt = stream_home(spark, "latest_state", src, out)
    run_to_end(start_latest_state(spark, src, base, ckpt))
    return spark.read.parquet(os.path.join(base, "vehicle_state")).select(*STATE_COLUMNS)


# -------------------------------------------------------------- alert feed
ALERT_COLUMNS = ["telemetry_id", "alert", "vehicle_id", "recorded_at", "value"]


def alert_batch(spark: SparkSession, batch: DataFrame, out: str) -> int:
    alerts = classify_alerts(batch.dropDuplicates(["telemetry_id"])).withColumn("day", F.to_date("recorded_at"))
    return append_new(spark, alerts, os.path.join(out, "alerts"), ["telemetry_id", "alert"], ["day"], "recorded_at")


def start_alert_feed(spark: SparkSession, src: str, out: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True):
    w = (
        table_stream(spark, src, FEED, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, bid: alert_batch(spark, df, out))
        .option("checkpointLocation", os.path.join(checkpoint, "alert_feed"))
    )
    return w.trigger(availableNow=True).start() if available_now else w.start()


def stream_alert_feed(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Append threshold alerts from the feed, once per (ping, alert); return the alert table."""
    base, ckpt = stream_home(spark, "alert_feed", src, out)
    run_to_end(start_alert_feed(spark, src, base, ckpt))
    path = os.path.join(base, "alerts")
    if not table_exists(path):
        return classify_alerts(FleetTables(spark, src).telemetry.limit(0))
    return spark.read.parquet(path).select(*ALERT_COLUMNS)


# --------------------------------------------------- hourly status counts
HOURLY_COLUMNS = ["window_start", "status", "pings", "alerts", "vehicles"]
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("pings", T.LongType()),
    T.StructField("alerts", T.LongType()),
    T.StructField("vehicles", T.LongType()),
])


def hourly_status_stream(pings: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Closed one-hour windows per normalised status: pings, device alerts, distinct vehicles.

    Resent pings are identical (same recorded_at), so de-duplication on
    (telemetry_id, recorded_at) under the watermark drops them with bounded state.
    Distinct vehicles come from a per-(window, status, vehicle) stage.
    """
    p = (
        pings.withWatermark("recorded_at", lateness)
        .dropDuplicates(["telemetry_id", "recorded_at"])
        .withColumn("status", norm_code("status"))
    )
    per_vehicle = p.groupBy(F.window("recorded_at", "1 hour"), "status", "vehicle_id").agg(
        F.count(F.lit(1)).alias("pings"), F.count("alert_code").alias("alerts"))
    return per_vehicle.groupBy("window", "status").agg(
        F.sum("pings").alias("pings"), F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("vehicles"),
    ).select(F.col("window.start").alias("window_start"), "status", "pings", "alerts", "vehicles")


def start_hourly_status(spark: SparkSession, src: str, out: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    w = (
        hourly_status_stream(table_stream(spark, src, FEED, max_files_per_trigger)).writeStream
        .format("parquet").outputMode("append")
        .option("path", os.path.join(out, "hourly_closed"))
        .option("checkpointLocation", os.path.join(checkpoint, "hourly_status"))
    )
    return w.trigger(availableNow=True).start() if available_now else w.start()


def close_hourly_windows(spark: SparkSession, src: str, out: str) -> str:
    """At the end of the feed, write the windows still open (inside the lateness bound).

    Every window before the latest closed one is closed too, so the open
    windows all start after it; only that tail of the feed is read (the
    recorded_at filter reaches the Parquet scan).
    """
    closed_path = os.path.join(out, "hourly_closed")
    feed = FleetTables(spark, src).telemetry
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(closed_path) if table_exists(closed_path) else None
    if closed is not None:
        last = closed.agg(F.max("window_start")).first()[0]
        if last is not None:
            feed = feed.filter(F.col("recorded_at") >= F.lit(last + dt.timedelta(hours=1)))
    tail = hourly_counts_of(feed)
    if closed is not None:
        c = closed.select(F.col("window_start").alias("_w"), F.col("status").alias("_s"))
        tail = tail.join(c, (tail["window_start"] == c["_w"]) & tail["status"].eqNullSafe(c["_s"]), "left_anti")
    return overwrite(tail.select(*HOURLY_COLUMNS), os.path.join(out, "hourly_open"))


def stream_hourly_status_counts(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Hourly ping, alert and vehicle counts per status from the feed (closed windows, then the end-of-feed tail)."""
    base, ckpt = stream_home(spark, "hourly_status", src, out)
    run_to_end(start_hourly_status(spark, src, base, ckpt))
    close_hourly_windows(spark, src, base)
    return hourly_table(spark, base)


def hourly_table(spark: SparkSession, base: str) -> DataFrame:
    """Closed windows plus the end-of-feed tail written under ``base``.

    A window written at the end of the feed and later closed by a resumed
    stream is taken from the closed windows only.
    """
    closed_path, open_path = os.path.join(base, "hourly_closed"), os.path.join(base, "hourly_open")
    closed = spark.read.schema(HOURLY_SCHEMA).parquet(closed_path) if table_exists(closed_path) else None
    tail = spark.read.schema(HOURLY_SCHEMA).parquet(open_path) if table_exists(open_path) else None
    if closed is None and tail is None:
        return spark.createDataFrame([], HOURLY_SCHEMA)
    if tail is None:
        return closed.select(*HOURLY_COLUMNS)
    if closed is None:
        return tail.select(*HOURLY_COLUMNS)
    c = closed.select(F.col("window_start").alias("_w"), F.col("status").alias("_s"))
    tail = tail.join(c, (tail["window_start"] == c["_w"]) & tail["status"].eqNullSafe(c["_s"]), "left_anti")
    return closed.select(*HOURLY_COLUMNS).unionByName(tail.select(*HOURLY_COLUMNS))


# -------------------------------------------------------- geofence entries
ENTRY_SCHEMA = T.StructType([
    T.StructField("telemetry_id", T.LongType()),
    T.StructField("zone_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("entered_at", T.TimestampType()),
])


def cbd_zones(zones: DataFrame) -> DataFrame:
    return split_zones(zones)[0].filter(F.col("zone_type") == "CBD")


def pings_with_zone(pings: DataFrame, zones: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Located pings, each with every zone strictly containing it (one row, zone_id null, when none)."""
    cells = polygon_cells(zones, cell_deg).select(
        F.col("_cx").alias("_zx"), F.col("_cy").alias("_zy"), "zone_id", "ring", "min_lon", "max_lon", "min_lat",
        "max_lat")
    p = (
        pings.filter(F.col("location.lon").isNotNull() & F.col("location.lat").isNotNull())
        .select("vehicle_id", "telemetry_id", "recorded_at", "received_at",
                F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"))
        .withColumn("_cx", _cell("lon", cell_deg)).withColumn("_cy", _cell("lat", cell_deg))
    )
    cond = (
        (p["_cx"] == cells["_zx"]) & (p["_cy"] == cells["_zy"])
        & p["lon"].between(cells["min_lon"], cells["max_lon"]) & p["lat"].between(cells["min_lat"], cells["max_lat"])
        & strictly_inside(p["lon"], p["lat"], cells["ring"])
    )
    return p.join(cells, cond, "left").select(
        "vehicle_id", "telemetry_id", "recorded_at", "received_at", "zone_id")


def fence_batch(spark: SparkSession, batch: DataFrame, zones: DataFrame, out: str) -> None:
    """Add one micro-batch to the located pings, and derive the entries from its earliest day of arrival on.

    In a feed that arrives in order that is the last day; a ping read days late brings back the days since. Each
    vehicle's last ping before them is its state: the zones it was in. It comes from a table of last pings by day, so
    earlier pings are not read again. A replayed batch changes nothing.
    """
    batch = batch.persist()
    try:
        days = [r[0] for r in batch.select(F.to_date("received_at")).distinct().collect()]
        if not days:
            return
        first = min(days)
        located = pings_with_zone(batch, zones).groupBy("vehicle_id", "telemetry_id", "recorded_at", "received_at").agg(
            F.collect_set("zone_id").alias("zones")).withColumn("day", F.to_date("received_at"))
        path, states = os.path.join(out, "located_pings"), os.path.join(out, "last_pings")
        append_new(spark, located, path, ["telemetry_id"], ["day"])
        if not table_exists(path):
            return
        fields = ["received_at", "telemetry_id", "recorded_at", "zones"]
        since = spark.read.parquet(path).filter(F.col("day") >= F.lit(first)).select("vehicle_id", *fields, "day")
        last = since.filter(F.col("day").isin(days)).groupBy("vehicle_id", "day").agg(F.max(F.struct(*fields)).alias("p"))
        overwrite_partitions(last, states, ["day"])
        before = spark.read.schema(last.schema).parquet(states).filter(F.col("day") < F.lit(first)).groupBy("vehicle_id").agg(
            F.max(F.struct("p", "day")).alias("s")).select("vehicle_id", "s.p.*", "s.day")
        placed = with_neighbor(before.unionByName(since), ["vehicle_id"], ["received_at", "telemetry_id"], ["zones"],
                               hour_bucket("received_at"), "prev")
        entries = placed.withColumn("new", F.array_except("zones", F.coalesce("prev_zones", F.array().cast(
            "array<bigint>")))).filter(F.col("day") >= F.lit(first))
        # One row without an entry per day replaces the day's former entries where none are left.
        rows = entries.select("telemetry_id", F.explode("new").alias("zone_id"), "vehicle_id",
                              F.col("recorded_at").alias("entered_at"), "day")
        days = since.select("day").distinct().select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in ENTRY_SCHEMA), "day")
        overwrite_partitions(rows.unionByName(days), os.path.join(out, "geofence_entries"), ["day"])
    finally:
        batch.unpersist()


def start_geofence(spark: SparkSession, src: str, out: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True):
    zones = cbd_zones(FleetTables(spark, src).zones)
    w = (
        table_stream(spark, src, FEED, max_files_per_trigger).writeStream
        .foreachBatch(lambda df, _: fence_batch(spark, df, zones, out))
        .option("checkpointLocation", os.path.join(checkpoint, "geofence"))
    )
    return w.trigger(availableNow=True).start() if available_now else w.start()


def geofence_entries(spark: SparkSession, out: str) -> DataFrame:
    """The entry table that the geofence job keeps under ``out``."""
    path = os.path.join(out, "geofence_entries")
    if not table_exists(path):
        return spark.createDataFrame([], ENTRY_SCHEMA)
    return spark.read.parquet(path).filter(F.col("telemetry_id").isNotNull()).select(*ENTRY_SCHEMA.names)


def stream_geofence_entries(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Each entry of a vehicle into a CBD zone, detected from the feed; return the entry table."""
    base, ckpt = stream_home(spark, "geofence", src, out)
    run_to_end(start_geofence(spark, src, base, ckpt))
    return geofence_entries(spark, base)


# SQL statements of the final tables, for tests over bounded copies of the feed.
LATEST_STATE_SQL = """
SELECT vehicle_id, p.telemetry_id, p.recorded_at, p.lon, p.lat, p.speed_kmh, p.fuel_level_pct, p.engine_temp_c,
       p.status, p.alert_code
FROM (
  SELECT vehicle_id,
         arg_max({'telemetry_id': telemetry_id, 'recorded_at': recorded_at, 'lon': location.lon, 'lat': location.lat,
                  'speed_kmh': speed_kmh, 'fuel_level_pct': fuel_level_pct, 'engine_temp_c': engine_temp_c,
                  'status': status, 'alert_code': alert_code}, (recorded_at, telemetry_id)) AS p
  FROM fleet_telemetry GROUP BY vehicle_id)
"""

GEOFENCE_ENTRIES_SQL = f"""
WITH {PINGS_CTE}, {ZONES_CTE},
located AS (SELECT * FROM pings WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL),
seq AS (
  SELECT *, lag(telemetry_id) OVER (PARTITION BY vehicle_id ORDER BY received_at, telemetry_id) AS prev_id
  FROM located
),
cbd AS (SELECT zone_id, ring FROM zones_clean WHERE zone_type = 'CBD'),
inside_pairs AS (
  SELECT l.telemetry_id, z.zone_id FROM located l, cbd z WHERE {inside('l.location.lon', 'l.location.lat', 'z.ring')}
)
SELECT s.telemetry_id, i.zone_id, s.vehicle_id, s.recorded_at AS entered_at
FROM seq s JOIN inside_pairs i ON i.telemetry_id = s.telemetry_id
WHERE NOT EXISTS (SELECT 1 FROM inside_pairs j WHERE j.telemetry_id = s.prev_id AND j.zone_id = i.zone_id)
"""

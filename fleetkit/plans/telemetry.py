"""Batch analytics over the vehicle ping feed.

The feed is the largest table and one vehicle (a 1 Hz logger) sends about a
tenth of it, so nothing here puts all pings of one vehicle into one task:

* per-vehicle "latest" questions are ``max(struct(...))`` aggregates, which
  Spark combines map-side;
* counts per window/status/day are plain grouped aggregates (partial
  aggregation before the shuffle);
* questions about consecutive pings (gaps, dwell, tracks, sessions) use the
  hour-bucketed neighbour and numbering helpers of
  ``fleetkit.operators.sequence``: window functions run per (vehicle, hour)
  and bucket borders are fixed from a per-bucket summary.

Resent pings are identical copies; they are removed by ``distinct_pings``
(a shuffle on telemetry_id, which is evenly spread) or ignored where a
max/min aggregate makes copies harmless.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.clock import utc
from fleetkit.functions.geo import haversine_km
from fleetkit.functions.text import norm_code, plain_number
from fleetkit.operators.sequence import hour_bucket, row_number_bucketed, with_neighbor
from fleetkit.plans.sqltext import PINGS_CTE, hav
from fleetkit.session import warehouse_dir
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import overwrite, overwrite_partitions

# Threshold alerts: fuel below, engine temperature above, speed above (all strict).
FUEL_LOW_PCT = 15.0
ENGINE_HOT_C = 95.0
SPEED_LIMIT_KMH = 90.0

IDLE_GAP_SECONDS = 600          # a gap longer than this between idle pings starts a new session
DWELL_CAP_SECONDS = 900         # a ping lasts until the next one, at most this long
ALERT_WINDOW_MIN, ALERT_SLIDE_MIN = 15, 5
RESAMPLE_SECONDS = 300          # resampled track every five minutes
LATE_AFTER_SECONDS = 3600       # a ping received more than an hour after recording is late
MICROS = 1_000_000


def distinct_pings(telemetry: DataFrame) -> DataFrame:
    """One row per telemetry_id (resent pings are verbatim copies)."""
    return telemetry.dropDuplicates(["telemetry_id"])


def _micros(c: str | Column) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def _located(df: DataFrame) -> Column:
    return F.col("location.lon").isNotNull() & F.col("location.lat").isNotNull()


# ------------------------------------------------------------ latest ping
PING_FIELDS = ["telemetry_id", "recorded_at", "lon", "lat", "speed_kmh", "fuel_level_pct", "engine_temp_c",
               "status", "alert_code"]


def latest_pings(telemetry: DataFrame) -> DataFrame:
    """Per vehicle, the ping with the largest (recorded_at, telemetry_id)."""
    row = F.struct(
        "recorded_at", "telemetry_id", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
        "speed_kmh", "fuel_level_pct", "engine_temp_c", "status", "alert_code")
    return telemetry.groupBy("vehicle_id").agg(F.max(row).alias("p")).select(
        "vehicle_id", *[F.col("p." + c).alias(c) for c in PING_FIELDS])


def latest_ping_per_vehicle(spark: SparkSession, src: str) -> DataFrame:
    """Every vehicle with its latest ping (ping columns null when it never sent one)."""
    t = FleetTables(spark, src)
    return t.vehicles.select("vehicle_id", "vehicle_code", "vehicle_type", "depot_id").join(
        latest_pings(t.telemetry), "vehicle_id", "left")


LATEST_CTE = """lp AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at DESC, telemetry_id DESC) AS rn
    FROM fleet_telemetry) WHERE rn = 1
)"""

LATEST_PING_PER_VEHICLE_SQL = f"""
WITH {LATEST_CTE}
SELECT v.vehicle_id, v.vehicle_code, v.vehicle_type, v.depot_id, lp.telemetry_id, lp.recorded_at,
       lp.location.lon AS lon, lp.location.lat AS lat, lp.speed_kmh, lp.fuel_level_pct, lp.engine_temp_c,
       lp.status, lp.alert_code
FROM fleet_vehicles v LEFT JOIN lp ON lp.vehicle_id = v.vehicle_id
"""


# ---------------------------------------------------------------- alerts
def classify_alerts(pings: DataFrame) -> DataFrame:
    """One row per (ping, threshold crossed): FUEL, TEMP or SPD with the measured value."""
    rules = F.array(
        F.when(F.col("fuel_level_pct") < FUEL_LOW_PCT, F.struct(F.lit("FUEL").alias("alert"), F.col("fuel_level_pct").alias("value"))),
        F.when(F.col("engine_temp_c") > ENGINE_HOT_C, F.struct(F.lit("TEMP").alias("alert"), F.col("engine_temp_c").alias("value"))),
        F.when(F.col("speed_kmh") > SPEED_LIMIT_KMH, F.struct(F.lit("SPD").alias("alert"), F.col("speed_kmh").alias("value"))),
    )
    return (
        pings.select("telemetry_id", "vehicle_id", "recorded_at",
                     F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("a"))
        .select("telemetry_id", F.col("a.alert").alias("alert"), "vehicle_id", "recorded_at",
                F.col("a.value").alias("value"))
    )


def alert_classification(spark: SparkSession, src: str) -> DataFrame:
    """Threshold alerts of every distinct ping, independent of what the device reported."""
    return classify_alerts(distinct_pings(FleetTables(spark, src).telemetry))


ALERT_CLASSIFICATION_BODY = f"""{PINGS_CTE},
alerts AS (
  SELECT telemetry_id, 'FUEL' AS alert, vehicle_id, recorded_at, fuel_level_pct AS value FROM pings WHERE fuel_level_pct < 15
  UNION ALL SELECT telemetry_id, 'TEMP', vehicle_id, recorded_at, engine_temp_c FROM pings WHERE engine_temp_c > 95
  UNION ALL SELECT telemetry_id, 'SPD', vehicle_id, recorded_at, speed_kmh FROM pings WHERE speed_kmh > 90
)"""

ALERT_CLASSIFICATION_SQL = f"WITH {ALERT_CLASSIFICATION_BODY}\nSELECT * FROM alerts"


def alert_text(code: str = "alert_code") -> Column:
    """Readable description of a device alert code from the ping's measures."""
    def num(c: str) -> Column:
        return F.coalesce(plain_number(c), F.lit(""))

    c = F.col(code)
    return (
        F.when(c == "FUEL", F.concat(F.lit("Low fuel – "), num("fuel_level_pct"), F.lit("% remaining")))
        .when(c == "TEMP", F.concat(F.lit("Engine overheating – "), num("engine_temp_c"), F.lit("°C")))
        .when(c == "SPD", F.concat(F.lit("Speed violation – "), num("speed_kmh"), F.lit(" km/h")))
        .otherwise(F.lit("Unknown alert"))
    )


def alert_feed(spark: SparkSession, src: str) -> DataFrame:
    """Vehicles whose latest ping carries a device alert, with a readable description."""
    return latest_ping_per_vehicle(spark, src).filter(F.col("alert_code").isNotNull()).select(
        "vehicle_id", "vehicle_code", "vehicle_type", "alert_code",
        alert_text().alias("alert_description"), F.col("recorded_at").alias("alert_time"))


def _plain_sql(x: str) -> str:
    return f"coalesce(rtrim(rtrim(CAST(CAST({x} AS DECIMAL(38,18)) AS VARCHAR), '0'), '.'), '')"


ALERT_FEED_SQL = f"""
WITH {LATEST_CTE}
SELECT v.vehicle_id, v.vehicle_code, v.vehicle_type, lp.alert_code,
       CASE lp.alert_code
         WHEN 'FUEL' THEN 'Low fuel – ' || {_plain_sql('lp.fuel_level_pct')} || '% remaining'
         WHEN 'TEMP' THEN 'Engine overheating – ' || {_plain_sql('lp.engine_temp_c')} || '°C'
         WHEN 'SPD' THEN 'Speed violation – ' || {_plain_sql('lp.speed_kmh')} || ' km/h'
         ELSE 'Unknown alert' END AS alert_description,
       lp.recorded_at AS alert_time
FROM fleet_vehicles v JOIN lp ON lp.vehicle_id = v.vehicle_id
WHERE lp.alert_code IS NOT NULL
"""


# ------------------------------------------------------- status summaries
def status_summary(spark: SparkSession, src: str, since: dt.datetime | None = None) -> DataFrame:
    """Pings, mean speed, mean fuel and device alerts per normalised status since ``since``."""
    tel = FleetTables(spark, src).telemetry
    if since is not None:
        tel = tel.filter(F.col("recorded_at") >= F.lit(utc(since)))
    return distinct_pings(tel).groupBy(norm_code("status").alias("status")).agg(
        F.count("*").alias("pings"), F.avg("speed_kmh").alias("avg_speed_kmh"),
        F.avg("fuel_level_pct").alias("avg_fuel_pct"), F.count("alert_code").alias("alerts"))


STATUS_SUMMARY_SQL = f"""
WITH {PINGS_CTE}
SELECT upper(trim(status)) AS status, count(*) AS pings, avg(speed_kmh) AS avg_speed_kmh,
       avg(fuel_level_pct) AS avg_fuel_pct, count(alert_code) AS alerts
FROM pings GROUP BY 1
"""


def status_counts_hourly(spark: SparkSession, src: str) -> DataFrame:
    """Tumbling one-hour windows per normalised status: pings, device alerts, distinct vehicles."""
    return hourly_counts_of(FleetTables(spark, src).telemetry)


def hourly_counts_of(telemetry: DataFrame) -> DataFrame:
    """Per UTC hour and normalised status of the distinct pings: pings, device alerts, distinct vehicles."""
    return (
        distinct_pings(telemetry)
        .groupBy(F.date_trunc("hour", "recorded_at").alias("window_start"), norm_code("status").alias("status"))
        .agg(F.count("*").alias("pings"), F.count("alert_code").alias("alerts"),
             F.countDistinct("vehicle_id").alias("vehicles"))
    )


STATUS_COUNTS_HOURLY_SQL = f"""
WITH {PINGS_CTE}
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', recorded_at))) AS window_start, upper(trim(status)) AS status,
       count(*) AS pings, count(alert_code) AS alerts, count(DISTINCT vehicle_id) AS vehicles
FROM pings GROUP BY 1, 2
"""


def alerts_sliding_window(spark: SparkSession, src: str, length_min: int = ALERT_WINDOW_MIN, slide_min: int = ALERT_SLIDE_MIN
                          ) -> DataFrame:
    """Threshold alerts per vehicle in windows of ``length_min`` sliding every ``slide_min`` minutes."""
    return sliding_alert_counts(distinct_pings(FleetTables(spark, src).telemetry), length_min, slide_min)


def sliding_alert_counts(pings: DataFrame, length_min: int = ALERT_WINDOW_MIN, slide_min: int = ALERT_SLIDE_MIN) -> DataFrame:
    """Threshold alerts of distinct pings, per vehicle and sliding window.

    Each alert is placed in the windows that cover it (length/slide of
    them) by arithmetic on its timestamp, then counted with one grouped
    aggregate.
    """
    slide, n = slide_min * 60 * MICROS, length_min // slide_min
    alerts = classify_alerts(pings)
    last_start = F.floor(_micros("recorded_at") / F.lit(slide)) * F.lit(slide)
    w = alerts.withColumn("_s", F.explode(F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                                                      lambda k: last_start - k * F.lit(slide))))
    return (
        w.groupBy("vehicle_id", "_s")
        .agg(F.count("*").alias("alerts"),
             F.count(F.when(F.col("alert") == "FUEL", 1)).alias("fuel"),
             F.count(F.when(F.col("alert") == "TEMP", 1)).alias("temp"),
             F.count(F.when(F.col("alert") == "SPD", 1)).alias("spd"))
        .select("vehicle_id", F.timestamp_micros("_s").alias("window_start"),
                F.timestamp_micros(F.col("_s") + F.lit(length_min * 60 * MICROS)).alias("window_end"),
                "alerts", "fuel", "temp", "spd")
    )


ALERTS_SLIDING_WINDOW_SQL = f"""
WITH {ALERT_CLASSIFICATION_BODY},
w AS (
  SELECT a.*, (floor(epoch_us(recorded_at) / 300000000) - k) * 300000000 AS s
  FROM alerts a, range(0, 3) r(k))
SELECT vehicle_id, make_timestamptz(CAST(s AS BIGINT)) AS window_start,
       make_timestamptz(CAST(s + 900000000 AS BIGINT)) AS window_end,
       count(*) AS alerts, count(*) FILTER (WHERE alert = 'FUEL') AS fuel,
       count(*) FILTER (WHERE alert = 'TEMP') AS temp, count(*) FILTER (WHERE alert = 'SPD') AS spd
FROM w GROUP BY vehicle_id, s
"""


# ------------------------------------------------------------ idle sessions
def idle_sessions(spark: SparkSession, src: str, gap_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """Runs of idle pings per vehicle split where consecutive idle pings are more than ``gap_seconds`` apart."""
    return idle_runs(distinct_pings(FleetTables(spark, src).telemetry), gap_seconds)


def idle_runs(pings: DataFrame, gap_seconds: int = IDLE_GAP_SECONDS) -> DataFrame:
    """The idle sessions among distinct pings.

    A ping starts a session when the previous idle ping is too far back and
    ends one when the next is too far ahead. The i-th start of a vehicle
    pairs with its i-th end; ping counts come from the running ping index.
    Every step is hour-bucketed, so a vehicle idling all day is spread out.
    """
    idle = pings.filter(norm_code("status") == "IDLE").select("vehicle_id", "recorded_at", "telemetry_id")
    order = ["recorded_at", "telemetry_id"]
    bkt = hour_bucket("recorded_at")
    gap = F.lit(gap_seconds * MICROS)
    x = with_neighbor(idle, ["vehicle_id"], order, [], bkt, "prev")
    x = with_neighbor(x, ["vehicle_id"], order, [], bkt, "next")
    x = row_number_bucketed(x, ["vehicle_id"], order, bkt, out="idx").withColumns({
        "_start": F.col("prev_recorded_at").isNull() | ((_micros("recorded_at") - _micros("prev_recorded_at")) > gap),
        "_end": F.col("next_recorded_at").isNull() | ((_micros("next_recorded_at") - _micros("recorded_at")) > gap),
    })
    starts = row_number_bucketed(x.filter("_start"), ["vehicle_id"], order, bkt, out="sn").select(
        "vehicle_id", "sn", F.col("recorded_at").alias("session_start"), F.col("idx").alias("i0"))
    ends = row_number_bucketed(x.filter("_end"), ["vehicle_id"], order, bkt, out="sn").select(
        "vehicle_id", "sn", F.col("recorded_at").alias("session_end"), F.col("idx").alias("i1"))
    return starts.join(ends, ["vehicle_id", "sn"]).select(
        "vehicle_id", "session_start", "session_end",
        (F.col("i1") - F.col("i0") + 1).cast("long").alias("pings"),
        ((_micros("session_end") - _micros("session_start")) / F.lit(60.0 * MICROS)).alias("idle_minutes"))


IDLE_SESSIONS_SQL = f"""
WITH {PINGS_CTE},
i AS (SELECT vehicle_id, recorded_at, telemetry_id FROM pings WHERE upper(trim(status)) = 'IDLE'),
g AS (SELECT *, CASE WHEN lag(recorded_at) OVER w IS NULL
                       OR epoch_us(recorded_at) - epoch_us(lag(recorded_at) OVER w) > 600000000 THEN 1 ELSE 0 END AS st
      FROM i WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, telemetry_id)),
s AS (SELECT *, sum(st) OVER (PARTITION BY vehicle_id ORDER BY recorded_at, telemetry_id ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT vehicle_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end, count(*) AS pings,
       (epoch_us(max(recorded_at)) - epoch_us(min(recorded_at))) / 60000000.0 AS idle_minutes
FROM s GROUP BY vehicle_id, sid
"""


# ----------------------------------------------------------- status dwell
def status_dwell_time(spark: SparkSession, src: str, cap_seconds: int = DWELL_CAP_SECONDS) -> DataFrame:
    """Seconds per vehicle, day and status: each ping lasts until the next one (capped), the last 0."""
    return time_in_status(distinct_pings(FleetTables(spark, src).telemetry), cap_seconds)


def time_in_status(pings: DataFrame, cap_seconds: int = DWELL_CAP_SECONDS) -> DataFrame:
    """Pings and seconds per vehicle, day and status of distinct pings."""
    p = pings.select("vehicle_id", "recorded_at", "telemetry_id", norm_code("status").alias("status"))
    p = with_neighbor(p, ["vehicle_id"], ["recorded_at", "telemetry_id"], [], hour_bucket("recorded_at"), "next")
    secs = F.coalesce(
        F.least((_micros("next_recorded_at") - _micros("recorded_at")) / F.lit(float(MICROS)), F.lit(float(cap_seconds))),
        F.lit(0.0))
    return p.groupBy("vehicle_id", F.to_date("recorded_at").alias("day"), "status").agg(
        F.count("*").alias("pings"), F.sum(secs).alias("seconds"))


STATUS_DWELL_TIME_SQL = f"""
WITH {PINGS_CTE},
d AS (SELECT vehicle_id, recorded_at, upper(trim(status)) AS status,
             coalesce(least((epoch_us(lead(recorded_at) OVER w) - epoch_us(recorded_at)) / 1000000.0, 900.0), 0.0) AS secs
      FROM pings WINDOW w AS (PARTITION BY vehicle_id ORDER BY recorded_at, telemetry_id))
SELECT vehicle_id, CAST(timezone('UTC', recorded_at) AS DATE) AS day, status, count(*) AS pings, sum(secs) AS seconds
FROM d GROUP BY 1, 2, 3
"""


# ------------------------------------------------------------ ping tracks
def _located_pings(telemetry: DataFrame) -> DataFrame:
    return distinct_pings(telemetry.filter(_located(telemetry))).select(
        "vehicle_id", "recorded_at", "telemetry_id", F.col("location.lon").alias("lon"),
        F.col("location.lat").alias("lat"), F.to_date("recorded_at").alias("day"))


def ping_track_length(spark: SparkSession, src: str) -> DataFrame:
    """Per vehicle and UTC day: pings, first/last time and haversine length along consecutive pings."""
    p = with_neighbor(_located_pings(FleetTables(spark, src).telemetry), ["vehicle_id", "day"],
                      ["recorded_at", "telemetry_id"], ["lon", "lat"], hour_bucket("recorded_at"), "next")
    leg = F.coalesce(haversine_km("lon", "lat", "next_lon", "next_lat"), F.lit(0.0))
    return p.groupBy("vehicle_id", "day").agg(
        F.count("*").alias("pings"), F.min("recorded_at").alias("first_ping"),
        F.max("recorded_at").alias("last_ping"), F.sum(leg).alias("track_km"))


LOCATED_PINGS_CTE = f"""{PINGS_CTE},
lp AS (SELECT vehicle_id, recorded_at, telemetry_id, location.lon AS lon, location.lat AS lat,
              CAST(timezone('UTC', recorded_at) AS DATE) AS day
       FROM pings WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL)"""

PING_TRACK_LENGTH_SQL = f"""
WITH {LOCATED_PINGS_CTE},
l AS (SELECT *, lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat
      FROM lp WINDOW w AS (PARTITION BY vehicle_id, day ORDER BY recorded_at, telemetry_id))
SELECT vehicle_id, day, count(*) AS pings, min(recorded_at) AS first_ping, max(recorded_at) AS last_ping,
       sum(coalesce({hav('lon', 'lat', 'nlon', 'nlat')}, 0.0)) AS track_km
FROM l GROUP BY vehicle_id, day
"""


def trajectory_resample(spark: SparkSession, src: str, step_seconds: int = RESAMPLE_SECONDS) -> DataFrame:
    """Positions every ``step_seconds`` per vehicle and day, interpolated linearly between pings."""
    step = step_seconds * MICROS
    p = with_neighbor(_located_pings(FleetTables(spark, src).telemetry), ["vehicle_id", "day"],
                      ["recorded_at", "telemetry_id"], ["lon", "lat"], hour_bucket("recorded_at"), "next")
    t0, t1 = _micros("recorded_at"), _micros("next_recorded_at")
    first_k = F.ceil(t0 / F.lit(step))
    last_k = F.when(F.col("next_recorded_at").isNull(),
                    F.when(t0 % F.lit(step) == 0, t0 / F.lit(step)).cast("long"))
    last_k = F.when(F.col("next_recorded_at").isNotNull(), F.floor((t1 - 1) / F.lit(step))).otherwise(last_k)
    ks = F.when(last_k >= first_k, F.sequence(first_k, last_k))
    x = p.select("vehicle_id", "recorded_at", "next_recorded_at", "lon", "lat", "next_lon", "next_lat",
                 F.explode(ks).alias("_k"))
    ts = F.col("_k") * F.lit(step)
    frac = F.when(F.col("next_recorded_at").isNull(), F.lit(0.0)).otherwise((ts - t0) / (t1 - t0))
    return x.select(
        "vehicle_id", F.timestamp_micros(ts).alias("ts"),
        (F.col("lon") + F.coalesce(F.col("next_lon") - F.col("lon"), F.lit(0.0)) * frac).alias("lon"),
        (F.col("lat") + F.coalesce(F.col("next_lat") - F.col("lat"), F.lit(0.0)) * frac).alias("lat"))


TRAJECTORY_RESAMPLE_SQL = f"""
WITH {LOCATED_PINGS_CTE},
l AS (SELECT *, epoch_us(recorded_at) AS t0, epoch_us(lead(recorded_at) OVER w) AS t1,
             lead(lon) OVER w AS nlon, lead(lat) OVER w AS nlat
      FROM lp WINDOW w AS (PARTITION BY vehicle_id, day ORDER BY recorded_at, telemetry_id)),
pairs AS (
  SELECT vehicle_id, t0, t1, lon, lat, nlon, nlat, k * 300000000 AS t
  FROM l, range(CAST(ceil(t0 / 300000000) AS BIGINT), CAST(floor((t1 - 1) / 300000000) AS BIGINT) + 1) r(k)
  WHERE t1 IS NOT NULL AND t1 > t0),
lasts AS (SELECT vehicle_id, t0 AS t, lon, lat FROM l WHERE t1 IS NULL AND t0 % 300000000 = 0)
SELECT vehicle_id, make_timestamptz(CAST(t AS BIGINT)) AS ts,
       lon + (nlon - lon) * (t - t0) / (t1 - t0) AS lon, lat + (nlat - lat) * (t - t0) / (t1 - t0) AS lat
FROM pairs
UNION ALL SELECT vehicle_id, make_timestamptz(CAST(t AS BIGINT)), lon, lat FROM lasts
"""


# ------------------------------------------------------------ ingest counters
def ingest_counters(spark: SparkSession, src: str, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC day of recording: raw rows, distinct pings, vehicles, device alerts and late pings.

    Copies are first folded per telemetry_id (keeping their number), so
    the daily aggregate sees each ping once.
    """
    tel = FleetTables(spark, src).telemetry
    per_ping = tel.groupBy("telemetry_id").agg(
        F.count("*").alias("copies"), F.first("vehicle_id").alias("vehicle_id"),
        F.first("recorded_at").alias("recorded_at"), F.first("received_at").alias("received_at"),
        F.first("alert_code").alias("alert_code"))
    late = (_micros("received_at") - _micros("recorded_at")) > F.lit(late_after_seconds * MICROS)
    return per_ping.groupBy(F.to_date("recorded_at").alias("day")).agg(
        F.sum("copies").alias("raw_rows"), F.count("*").alias("pings"),
        F.countDistinct("vehicle_id").alias("vehicles"), F.count("alert_code").alias("device_alerts"),
        F.count(F.when(late, 1)).alias("late_pings"))


INGEST_COUNTERS_SQL = f"""
WITH {PINGS_CTE},
raw AS (SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, count(*) AS raw_rows FROM fleet_telemetry GROUP BY 1),
d AS (SELECT CAST(timezone('UTC', recorded_at) AS DATE) AS day, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles,
             count(alert_code) AS device_alerts,
             count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(recorded_at) > 3600000000) AS late_pings
      FROM pings GROUP BY 1)
SELECT raw.day, raw.raw_rows, d.pings, d.vehicles, d.device_alerts, d.late_pings FROM raw JOIN d USING (day)
"""


# ------------------------------------------------------------- ping ingest
PING_COLUMNS = ["telemetry_id", "vehicle_id", "recorded_at", "received_at", "lon", "lat", "speed_kmh", "heading_deg",
                "fuel_level_pct", "engine_temp_c", "odometer_km", "status", "alert_code", "day"]


def split_pings(telemetry: DataFrame, vehicles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean distinct pings of known vehicles with a location; the rest with a reason."""
    known = vehicles.select("vehicle_id").distinct().withColumn("_known", F.lit(True))
    p = distinct_pings(telemetry).join(known, "vehicle_id", "left").withColumns({
        "lon": F.col("location.lon"), "lat": F.col("location.lat"),
        "day": F.to_date("recorded_at"),
        "reason": F.when(F.col("_known").isNull(), F.lit("unknown_vehicle"))
                   .when(F.col("location.lon").isNull() | F.col("location.lat").isNull(), F.lit("no_location")),
    })
    clean = p.filter(F.col("reason").isNull()).withColumn("status", norm_code("status")).select(*PING_COLUMNS)
    quarantine = p.filter(F.col("reason").isNotNull()).select(*PING_COLUMNS, "reason")
    return clean, quarantine


def telemetry_ingest_batch(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Write clean pings partitioned by day (only the days present are replaced) and the quarantine."""
    out = out or warehouse_dir(spark)
    t = FleetTables(spark, src)
    clean, quarantine = split_pings(t.telemetry, t.vehicles)
    overwrite_partitions(clean, os.path.join(out, "pings"), ["day"])
    overwrite_partitions(quarantine, os.path.join(out, "pings_quarantine"), ["day"])
    return clean


TELEMETRY_INGEST_BATCH_SQL = f"""
WITH {PINGS_CTE}
SELECT telemetry_id, vehicle_id, recorded_at, received_at, location.lon AS lon, location.lat AS lat, speed_kmh,
       heading_deg, fuel_level_pct, engine_temp_c, odometer_km, upper(trim(status)) AS status, alert_code,
       CAST(timezone('UTC', recorded_at) AS DATE) AS day
FROM pings
WHERE vehicle_id IN (SELECT vehicle_id FROM fleet_vehicles) AND location.lon IS NOT NULL AND location.lat IS NOT NULL
"""


# --------------------------------------------------------- track window
def stage_pings_by_day(spark: SparkSession, src: str, path: str) -> str:
    """Distinct raw pings (columns as given) written as a day-partitioned table at ``path``, replacing all it had."""
    p = distinct_pings(FleetTables(spark, src).telemetry).withColumn("day", F.to_date("recorded_at"))
    overwrite(p, path, ["day"])
    return path


def read_track_window(spark: SparkSession, path: str, vehicle_id: int, t0: dt.datetime, t1: dt.datetime) -> DataFrame:
    """One vehicle's pings in [t0, t1) from a day-partitioned ping table; only overlapping days are read."""
    t0, t1 = utc(t0), utc(t1)
    first_day, last_day = t0.date(), (t1 - dt.timedelta(microseconds=1)).date()
    return (
        spark.read.parquet(path)
        .filter(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        .filter((F.col("vehicle_id") == vehicle_id)
                & (F.col("recorded_at") >= F.lit(t0)) & (F.col("recorded_at") < F.lit(t1)))
        .select("telemetry_id", "recorded_at", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
                "speed_kmh", "heading_deg", "fuel_level_pct", "status")
    )


def vehicle_track_window(spark: SparkSession, src: str, vehicle_id: int | None = None,
                         t0: dt.datetime | None = None, t1: dt.datetime | None = None,
                         table: str | None = None) -> DataFrame:
    """Pings of one vehicle in [t0, t1) read with day pruning.

    Defaults: the smallest vehicle_id of the feed, t0 = midnight UTC of the
    earliest ping, t1 = t0 + 7 days; times without a zone are UTC. ``table``
    names an existing day-partitioned ping table; without it the feed is
    staged first, in a folder of its own for each source.
    """
    if vehicle_id is None or t0 is None:
        tel = FleetTables(spark, src).telemetry
        row = tel.agg(F.min("vehicle_id").alias("v"), F.min(F.to_date("recorded_at")).alias("day")).first()
        if row["v"] is None:
            return spark.createDataFrame([], "telemetry_id bigint, recorded_at timestamp, lon double, lat double, "
                                             "speed_kmh double, heading_deg double, fuel_level_pct double, status string")
        vehicle_id = row["v"] if vehicle_id is None else vehicle_id
        t0 = t0 or dt.datetime.combine(row["day"], dt.time())
    t1 = t1 or t0 + dt.timedelta(days=7)
    if table is None:
        tag = hashlib.sha1(src.encode()).hexdigest()[:10]
        table = stage_pings_by_day(spark, src, os.path.join(warehouse_dir(spark), "pings_raw_by_day", tag))
    return read_track_window(spark, table, vehicle_id, t0, t1)


VEHICLE_TRACK_WINDOW_SQL = f"""
WITH {PINGS_CTE},
b AS (SELECT min(vehicle_id) AS v, date_trunc('day', timezone('UTC', min(recorded_at))) AS t0 FROM fleet_telemetry)
SELECT telemetry_id, recorded_at, location.lon AS lon, location.lat AS lat, speed_kmh, heading_deg, fuel_level_pct, status
FROM pings, b
WHERE vehicle_id = b.v AND timezone('UTC', recorded_at) >= b.t0 AND timezone('UTC', recorded_at) < b.t0 + INTERVAL 7 DAY
"""


# ------------------------------------------------------- vehicle snapshot
def snapshot_vehicles(vehicles: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Vehicles with location, status and update time taken from their latest located ping."""
    located = telemetry.filter(_located(telemetry))
    latest = located.groupBy("vehicle_id").agg(
        F.max(F.struct("recorded_at", "telemetry_id", "location")).alias("p"))
    return vehicles.join(latest, "vehicle_id", "left").select(
        "vehicle_id", "depot_id", "vehicle_code",
        F.when(F.col("p").isNotNull(), F.col("p.location")).otherwise(F.col("current_location")).alias("current_location"),
        F.when(F.col("p").isNotNull(), F.lit("IN_ROUTE")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("p").isNotNull(), F.col("p.recorded_at")).otherwise(F.col("last_updated")).alias("last_updated"))


def vehicle_snapshot_update(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Overwrite the vehicle snapshot table from the latest located pings."""
    t = FleetTables(spark, src)
    snap = snapshot_vehicles(t.vehicles, t.telemetry)
    overwrite(snap, os.path.join(out or warehouse_dir(spark), "vehicle_snapshot"))
    return snap


VEHICLE_SNAPSHOT_UPDATE_SQL = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY recorded_at DESC, telemetry_id DESC) AS rn
    FROM fleet_telemetry WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL) WHERE rn = 1)
SELECT v.vehicle_id, v.depot_id, v.vehicle_code,
       CASE WHEN l.vehicle_id IS NOT NULL THEN l.location ELSE v.current_location END AS current_location,
       CASE WHEN l.vehicle_id IS NOT NULL THEN 'IN_ROUTE' ELSE v.status END AS status,
       CASE WHEN l.vehicle_id IS NOT NULL THEN l.recorded_at ELSE v.last_updated END AS last_updated
FROM fleet_vehicles v LEFT JOIN l ON l.vehicle_id = v.vehicle_id
"""

"""Stops as they were sent to the drivers, held against what the vehicles did.

``plan_adherence`` tells when each stop was reached and which were missed; ``breakdown_rescue`` finds, for the stops that a
broken vehicle leaves behind, the nearest vehicle that could take them over.
"""

from __future__ import annotations

import math
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkit.functions.geo import haversine_km
from fleetkit.functions.text import norm_code
from fleetkit.operators.sequence import hour_bucket, with_neighbor
from fleetkit.operators.spatial import _cell, clear_km
from fleetkit.plans.sqltext import hav
from fleetkit.session import computed, warehouse_dir
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import overwrite_partitions

SEEN_WITHIN_MIN = 60   # a vehicle not heard of for longer can't be sent to help
PINGS_PER_CELL = 8       # an hour, in the smallest cells that a breakdown searches for help
FEW_BREAKDOWNS = 5_000   # so many are sent to the pings rather than both being shuffled


def stop_visits(stops: DataFrame, links: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Every dispatched stop with its first and last ping, its delay and its place in the order really driven.

    ``links`` names the stop of a ping; only pings of the stop's own vehicle count. Earliest and latest ignore repeated
    links and resent pings, so neither is removed first."""
    own = links.join(stops.select("stop_id", "vehicle_id"), "stop_id")
    times = own.join(telemetry.select("telemetry_id", "vehicle_id", "recorded_at"), ["telemetry_id", "vehicle_id"]).groupBy(
        "stop_id").agg(F.min("recorded_at").alias("actual_arrival"), F.max("recorded_at").alias("actual_departure"))
    visited = F.col("actual_arrival").isNotNull()
    driven = Window.partitionBy("route_id", visited).orderBy("actual_arrival", "stop_sequence", "stop_id")
    delay = (F.unix_micros("actual_arrival") - F.unix_micros("planned_arrival")) / F.lit(60_000_000)
    return stops.join(times, "stop_id", "left").select(
        "stop_id", "route_id", "route_date", "vehicle_id", "order_id", "stop_sequence",
        F.when(visited, F.row_number().over(driven)).alias("visit_sequence"),
        "planned_arrival", "actual_arrival", "actual_departure", delay.alias("delay_min"))


def plan_adherence(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Find when each dispatched stop was reached, write the stops by route date, and return them."""
    t = FleetTables(spark, src)
    visits = computed(stop_visits(t.dispatch_stops, t.ping_stops, t.telemetry))
    overwrite_partitions(visits, os.path.join(out or warehouse_dir(spark), "stop_visits"), ["route_date"])
    return visits


STOP_VISITS_BODY = """times AS (
  SELECT s.stop_id, min(p.recorded_at) AS actual_arrival, max(p.recorded_at) AS actual_departure
  FROM fleet_dispatch_stops s JOIN fleet_ping_stops l ON l.stop_id = s.stop_id
  JOIN fleet_telemetry p ON p.telemetry_id = l.telemetry_id AND p.vehicle_id = s.vehicle_id
  GROUP BY s.stop_id),
visits AS (
  SELECT s.stop_id, route_id, route_date, vehicle_id, order_id, stop_sequence,
         CASE WHEN actual_arrival IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY route_id ORDER BY actual_arrival NULLS LAST, stop_sequence, s.stop_id) AS INT) END AS visit_sequence,
         planned_arrival, actual_arrival, actual_departure,
         (epoch_us(actual_arrival) - epoch_us(planned_arrival)) / 60000000.0 AS delay_min
  FROM fleet_dispatch_stops s LEFT JOIN times t ON t.stop_id = s.stop_id)"""

PLAN_ADHERENCE_SQL = f"WITH {STOP_VISITS_BODY}\nSELECT * FROM visits"


def breakdowns(pings: DataFrame) -> DataFrame:
    """(vehicle_id, route_date, broken_at, b_lon, b_lat): each vehicle's first breakdown of each UTC day."""
    first = F.min(F.struct("recorded_at", "telemetry_id", "lon", "lat")).alias("b")
    return pings.filter("broken").groupBy("vehicle_id", F.to_date("recorded_at").alias("route_date")).agg(first).select(
        "vehicle_id", "route_date", F.col("b.recorded_at").alias("broken_at"), F.col("b.lon").alias("b_lon"), F.col("b.lat").alias("b_lat"))


def standing(pings: DataFrame) -> DataFrame:
    """Where and from when each vehicle stood ready: its pings, each with the time of the next, by hour.

    Of pings sent twice or at the same time only the last is kept, and none that says BREAKDOWN."""
    order = ["recorded_at", "telemetry_id"]
    return with_neighbor(pings, ["helper"], order, [], hour_bucket("recorded_at")).filter(
        "NOT broken AND (next_recorded_at IS NULL OR next_recorded_at > recorded_at)").select(
        "helper", "recorded_at", "next_recorded_at", "lon", "lat", hour_bucket("recorded_at").alias("hour"))


def nearest_helpers(broken: DataFrame, pings: DataFrame, vehicles: DataFrame, seen_within_min: int = SEEN_WITHIN_MIN) -> DataFrame:
    """(vehicle_id, route_date, rescue_vehicle_id, distance_km) for the breakdowns that some other vehicle can reach.

    A breakdown looks for help in the grid cells around it, which hold a few pings an hour. Where the nearest vehicle
    found could be beaten by one outside them, it looks again in larger cells, and at last everywhere. So the fleet's size
    doesn't change how many vehicles a breakdown meets."""
    key = ["vehicle_id", "route_date"]
    fleet = vehicles.select(F.col("vehicle_id").alias("helper")).distinct()
    ready = computed(standing(pings.withColumnRenamed("vehicle_id", "helper").join(fleet, "helper", "left_semi")))
    span = ready.agg(F.count("*").alias("n"), F.approx_count_distinct("hour").alias("hours"), *[
        F.percentile_approx(c, [0.05, 0.95]).alias(c) for c in ("lon", "lat")]).first()
    since = F.col("broken_at") - F.make_dt_interval(mins=F.lit(seen_within_min))
    pending = broken.withColumn("since", since)
    found = [broken.sparkSession.createDataFrame([], "vehicle_id long, route_date date, rescue_vehicle_id long, distance_km double")]
    if not span["n"]:
        return found[0]
    width, height = (max(span[c][1] - span[c][0], 1e-4) for c in ("lon", "lat"))
    cell = max(math.sqrt(width * height * PINGS_PER_CELL * span["hours"] / span["n"]), 1e-4)
    km = haversine_km("b_lon", "b_lat", "lon", "lat").alias("km")
    while left := pending.count():
        everywhere = cell >= min(max(width, height), 45.0)
        hours = F.sequence(hour_bucket("since"), hour_bucket("broken_at"))
        looking, there, on = pending.withColumn("hour", F.explode(hours)), ready, ["hour"]
        if not everywhere:
            for c, at, b_at in (("cx", "lon", "b_lon"), ("cy", "lat", "b_lat")):
                around = F.sequence(_cell(b_at, cell) - 1, _cell(b_at, cell) + 1)
                looking, there, on = looking.withColumn(c, F.explode(around)), there.withColumn(c, _cell(at, cell)), [*on, c]
        met = there.join(F.broadcast(looking) if left <= FEW_BREAKDOWNS else looking, on).filter(
            (F.col("helper") != F.col("vehicle_id")) & F.col("recorded_at").between(F.col("since"), F.col("broken_at"))
            & (F.col("next_recorded_at").isNull() | (F.col("next_recorded_at") > F.col("broken_at"))))
        near = met.groupBy(*key, "b_lon", "b_lat").agg(F.min(F.struct(km, "helper")).alias("near"))
        sure = F.lit(True) if everywhere else F.col("near.km") < clear_km("b_lon", "b_lat", cell)
        found.append(computed(near.filter(sure).select(
            *key, F.col("near.helper").alias("rescue_vehicle_id"), F.col("near.km").alias("distance_km"))))
        if everywhere:
            break
        pending = computed(pending.join(found[-1], key, "left_anti"))
        cell *= 4
    return reduce(DataFrame.unionByName, found)


def stops_to_rescue(visits: DataFrame, telemetry: DataFrame, vehicles: DataFrame) -> DataFrame:
    """The stops that vehicles had not reached when they broke down, each with the nearest vehicle that could help."""
    pings = telemetry.select(
        "telemetry_id", "vehicle_id", "recorded_at", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
        F.coalesce(norm_code("status") == "BREAKDOWN", F.lit(False)).alias("broken")).filter("lon IS NOT NULL AND lat IS NOT NULL")
    key = ["vehicle_id", "route_date"]
    left = computed(visits.join(breakdowns(pings), key).filter("actual_arrival IS NULL OR actual_arrival > broken_at"))
    broken = computed(left.select(*key, "broken_at", "b_lon", "b_lat").distinct())
    return left.join(nearest_helpers(broken, pings, vehicles), key, "left").select(
        "stop_id", "route_id", "order_id", "vehicle_id", "broken_at", "rescue_vehicle_id", "distance_km")


def breakdown_rescue(spark: SparkSession, src: str) -> DataFrame:
    """Stops left behind by broken vehicles, with the nearest vehicle that could take them over."""
    t = FleetTables(spark, src)
    return stops_to_rescue(stop_visits(t.dispatch_stops, t.ping_stops, t.telemetry), t.telemetry, t.vehicles)


BREAKDOWN_RESCUE_SQL = f"""
WITH {STOP_VISITS_BODY},
p AS (SELECT DISTINCT telemetry_id, vehicle_id, recorded_at, location.lon AS lon, location.lat AS lat,
             coalesce(upper(trim(status)) = 'BREAKDOWN', false) AS broken
      FROM fleet_telemetry WHERE location.lon IS NOT NULL AND location.lat IS NOT NULL),
b AS (SELECT vehicle_id, CAST(timezone('UTC', recorded_at) AS DATE) AS day, recorded_at AS broken_at, lon, lat
      FROM p WHERE broken
      QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY recorded_at, telemetry_id) = 1),
h AS (SELECT b.vehicle_id, b.day, p.vehicle_id AS helper, p.broken, {hav('b.lon', 'b.lat', 'p.lon', 'p.lat')} AS km
      FROM b JOIN p ON p.vehicle_id <> b.vehicle_id AND p.recorded_at BETWEEN b.broken_at - INTERVAL 60 MINUTE AND b.broken_at
      WHERE p.vehicle_id IN (SELECT vehicle_id FROM fleet_vehicles)
      QUALIFY row_number() OVER (PARTITION BY b.vehicle_id, b.day, p.vehicle_id
                                 ORDER BY p.recorded_at DESC, p.telemetry_id DESC) = 1),
n AS (SELECT * FROM h WHERE NOT broken QUALIFY row_number() OVER (PARTITION BY vehicle_id, day ORDER BY km, helper) = 1)
SELECT v.stop_id, v.route_id, v.order_id, v.vehicle_id, b.broken_at, n.helper AS rescue_vehicle_id, n.km AS distance_km
FROM visits v JOIN b ON b.vehicle_id = v.vehicle_id AND b.day = v.route_date
LEFT JOIN n ON n.vehicle_id = b.vehicle_id AND n.day = b.day
WHERE v.actual_arrival IS NULL OR v.actual_arrival > b.broken_at
"""

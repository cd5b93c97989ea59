"""Naive round-robin baseline plan: stops, route costs, daily totals, shapes.

Order k of a day (by order_id) goes to the vehicle with index
((k-1) mod n) + 1 and becomes its ((k-1) div n) + 1-th delivery, so the
stop sequence follows from the rank alone. The rank itself is computed per
(day, order-id block) so that a heavy day is spread over many tasks.
Legs, cumulative distance and the schedule are running windows over one
route (one vehicle-day).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkit.functions.clock import at_clock, plus_seconds
from fleetkit.functions.geo import haversine_km, road_km
from fleetkit.functions.text import norm_code
from fleetkit.operators.sequence import row_number_bucketed
from fleetkit.plans.pools import ORDER_POOL_BODY, VEHICLE_POOL_SQL, build_order_pool, build_vehicle_pool
from fleetkit.plans.sqltext import ORDERS_CTE, hav
from fleetkit.session import computed, warehouse_dir
from fleetkit.sources.ingest import ORDER_STATUS_DEFAULT, distinct_orders
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import overwrite, overwrite_partitions

BASELINE_START_HOUR = 7       # routes leave the depot at 07:00 UTC
BASELINE_SPEED_KMH = 35.0     # average road speed of the baseline plan
FUEL_LITRES_PER_KM = 0.28     # consumption used for every vehicle type
ORDER_ID_BLOCK = 1 << 16      # order ids per ranking bucket

STOP_COLUMNS = ["route_date", "vehicle_id", "stop_sequence", "stop_type", "order_id", "lon", "lat",
                "planned_arrival", "planned_departure", "leg_km", "cumulative_km"]


def _route_dates(pool: DataFrame) -> DataFrame:
    return pool.select(F.col("delivery_date").alias("route_date")).distinct()


def vehicle_days(vehicles: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per (vehicle, date): the vehicle pool spread over the date range, kept for dates in ``dates``."""
    rng = dates.agg(F.min("route_date").alias("lo"), F.max("route_date").alias("hi")).first()
    if rng["lo"] is None:
        return vehicles.withColumn("route_date", F.lit(None).cast("date")).limit(0)
    spread = vehicles.withColumn(
        "route_date", F.explode(F.sequence(F.lit(rng["lo"]), F.lit(rng["hi"]), F.expr("interval 1 day"))))
    return spread.join(dates, "route_date", "left_semi")


def schedule_stops(stops: DataFrame, start: str, speed_kmh: float) -> DataFrame:
    """Legs, cumulative distance and planned times along each route.

    ``stops`` has route_date, vehicle_id, stop_sequence, lon, lat,
    service_minutes (0 at depots) and the route start timestamp ``start``.
    Arrival = previous departure + leg/speed rounded to whole seconds;
    departure = arrival + service minutes.
    """
    w = Window.partitionBy("route_date", "vehicle_id").orderBy("stop_sequence")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    prev_lon, prev_lat = F.lag("lon").over(w), F.lag("lat").over(w)
    s = (
        stops.withColumn("leg_km", F.when(F.col("stop_sequence") == 0, F.lit(0.0))
                         .otherwise(road_km(prev_lon, prev_lat, "lon", "lat")))
        .withColumn("hav_km", F.when(F.col("stop_sequence") == 0, F.lit(0.0))
                    .otherwise(haversine_km(prev_lon, prev_lat, "lon", "lat")))
        .withColumn("leg_sec", F.round(F.col("leg_km") / speed_kmh * 3600.0))
    )
    s = (
        s.withColumn("cumulative_km", F.sum("leg_km").over(run))
        .withColumn("_sec", F.sum("leg_sec").over(run))
        .withColumn("_svc_before", F.sum("service_minutes").over(run) - F.col("service_minutes"))
    )
    arrival = plus_seconds(start, F.col("_sec") + F.col("_svc_before") * 60)
    return (
        s.withColumn("planned_arrival", arrival)
        .withColumn("planned_departure", plus_seconds("planned_arrival", F.col("service_minutes") * 60))
        .drop("_sec", "_svc_before")
    )


def build_baseline_stops(pool: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Stop rows of the round-robin plan (with helper columns kept for costing)."""
    n = vehicles.count()
    dates = _route_dates(pool)
    if n == 0:
        return pool.sparkSession.createDataFrame(
            [], "route_date date, vehicle_id bigint, stop_sequence int, stop_type string, order_id bigint, "
                "lon double, lat double, planned_arrival timestamp, planned_departure timestamp, leg_km double, "
                "cumulative_km double, service_minutes int, hav_km double")
    ranked = row_number_bucketed(
        pool, ["delivery_date"], ["order_id"], F.floor(F.col("order_id") / F.lit(ORDER_ID_BLOCK)), out="k")
    deliveries = ranked.select(
        F.col("delivery_date").alias("route_date"),
        (((F.col("k") - 1) % n) + 1).cast("int").alias("vehicle_index"),
        (((F.col("k") - 1) / n).cast("int") + 1).alias("stop_sequence"),
        F.lit("DELIVERY").alias("stop_type"), "order_id", "lon", "lat", "service_minutes",
    ).join(vehicles.select("vehicle_index", "vehicle_id"), "vehicle_index").drop("vehicle_index")
    per_day = ranked.groupBy(F.col("delivery_date").alias("route_date")).agg(F.count("*").alias("m"))
    routes = (
        vehicle_days(vehicles.select("vehicle_id", "vehicle_index", "depot_lon", "depot_lat"), dates)
        .join(per_day, "route_date")
        .withColumn("s", F.when(F.col("vehicle_index") <= F.col("m"),
                                ((F.col("m") - F.col("vehicle_index")) / n).cast("int") + 1).otherwise(F.lit(0)))
    )
    def depot_stop(seq, kind):
        return routes.select(
            "route_date", "vehicle_id", seq.cast("int").alias("stop_sequence"), F.lit(kind).alias("stop_type"),
            F.lit(None).cast("long").alias("order_id"), F.col("depot_lon").alias("lon"),
            F.col("depot_lat").alias("lat"), F.lit(0).alias("service_minutes"))

    stops = depot_stop(F.lit(0), "DEPOT_START").unionByName(deliveries).unionByName(
        depot_stop(F.col("s") + 1, "DEPOT_END"))
    stops = stops.withColumn("_start", at_clock("route_date", BASELINE_START_HOUR))
    return schedule_stops(stops, "_start", BASELINE_SPEED_KMH).drop("_start", "leg_sec")


def _inputs(spark: SparkSession, src: str) -> tuple[DataFrame, DataFrame, FleetTables]:
    t = FleetTables(spark, src)
    return build_order_pool(t.orders, t.customers), build_vehicle_pool(t.vehicles, t.depots), t


def baseline_stops(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Stop rows of the baseline plan, also written by route type and date; a rerun replaces the dates it covers."""
    pool, vp, _ = _inputs(spark, src)
    stops = computed(build_baseline_stops(pool, vp).select(*STOP_COLUMNS))
    overwrite_partitions(stops.withColumn("route_type", F.lit("BASELINE")),
                         os.path.join(out or warehouse_dir(spark), "route_stops"), ["route_type", "route_date"])
    return stops


def cost_routes(stops: DataFrame, vehicles: DataFrame, speed_kmh: float, start_hour: int, start_minute: int = 0) -> DataFrame:
    """Route headers from stop rows: distance, driving + service time, fuel, cost, CO2, deliveries."""
    agg = stops.groupBy("route_date", "vehicle_id").agg(
        F.sum("leg_km").alias("total_distance_km"),
        (F.sum(F.col("leg_km") / speed_kmh * 60.0) + F.sum("service_minutes")).alias("total_time_min"),
        F.count(F.when(F.col("stop_type") == "DELIVERY", 1)).cast("int").alias("num_stops"),
        F.max(F.when(F.col("stop_type") == "DEPOT_END", F.col("planned_arrival"))).alias("route_end"),
    )
    rates = vehicles.select("vehicle_id", "fuel_cost_per_km", "emissions_kg_per_km")
    return agg.join(rates, "vehicle_id").select(
        "route_date", "vehicle_id",
        at_clock("route_date", start_hour, start_minute).alias("route_start"),
        F.coalesce("route_end", at_clock("route_date", start_hour, start_minute)).alias("route_end"),
        "total_distance_km", F.col("total_time_min").cast("double").alias("total_time_min"),
        (F.col("total_distance_km") * FUEL_LITRES_PER_KM).alias("total_fuel_liters"),
        (F.col("total_distance_km") * F.col("fuel_cost_per_km").cast("double")).alias("fuel_cost"),
        (F.col("total_distance_km") * F.col("emissions_kg_per_km").cast("double")).alias("co2_kg"),
        "num_stops",
    )


ROUTE_COLUMNS = ["route_date", "vehicle_id", "route_start", "route_end", "total_distance_km", "total_time_min",
                 "total_fuel_liters", "fuel_cost", "co2_kg", "num_stops"]


def costed_baseline(spark: SparkSession, src: str) -> DataFrame:
    """Route headers of the baseline plan."""
    pool, vp, _ = _inputs(spark, src)
    return cost_routes(build_baseline_stops(pool, vp), vp, BASELINE_SPEED_KMH, BASELINE_START_HOUR).select(*ROUTE_COLUMNS)


def baseline_routes(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Route headers of the baseline plan, also written by date; a rerun replaces the dates it covers."""
    routes = computed(costed_baseline(spark, src))
    overwrite_partitions(routes, os.path.join(out or warehouse_dir(spark), "routes_baseline"), ["route_date"])
    return routes


def summarize_routes(routes: DataFrame) -> DataFrame:
    return routes.groupBy("route_date").agg(
        F.count("*").alias("routes"), F.sum("num_stops").cast("long").alias("stops"),
        F.sum("total_distance_km").alias("total_km"), F.sum("fuel_cost").alias("total_cost"),
        F.sum("co2_kg").alias("total_co2"))


def baseline_summary(spark: SparkSession, src: str) -> DataFrame:
    return summarize_routes(costed_baseline(spark, src))


def route_shape(stops: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Centroid of each route's deliveries and its distance to the depot (5 km when no deliveries)."""
    agg = stops.groupBy("route_date", "vehicle_id").agg(
        F.avg(F.when(F.col("stop_type") == "DELIVERY", F.col("lon"))).alias("centroid_lon"),
        F.avg(F.when(F.col("stop_type") == "DELIVERY", F.col("lat"))).alias("centroid_lat"))
    return agg.join(vehicles.select("vehicle_id", "depot_lon", "depot_lat"), "vehicle_id").select(
        "route_date", "vehicle_id", "centroid_lon", "centroid_lat",
        F.coalesce(haversine_km("centroid_lon", "centroid_lat", "depot_lon", "depot_lat"), F.lit(5.0)).alias("spread_km"))


def baseline_route_shape(spark: SparkSession, src: str) -> DataFrame:
    pool, vp, _ = _inputs(spark, src)
    return route_shape(build_baseline_stops(pool, vp), vp)


def route_path(stops: DataFrame) -> DataFrame:
    """Ordered path of each route's stops and its straight-line length."""
    agg = stops.groupBy("route_date", "vehicle_id").agg(
        F.array_sort(F.collect_list(F.struct("stop_sequence", "lon", "lat"))).alias("_pts"),
        F.sum("hav_km").alias("path_km"))
    return agg.select(
        "route_date", "vehicle_id",
        F.transform("_pts", lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat"))).alias("path"),
        F.size("_pts").cast("int").alias("points"), "path_km")


def baseline_route_path(spark: SparkSession, src: str) -> DataFrame:
    pool, vp, _ = _inputs(spark, src)
    return route_path(build_baseline_stops(pool, vp))


def order_status_after(orders: DataFrame, stops: DataFrame) -> DataFrame:
    """Status snapshot: orders delivered by a plan become ASSIGNED, the rest keep their (normalised) status."""
    placed = stops.filter(F.col("stop_type") == "DELIVERY").select("order_id").distinct().withColumn("_placed", F.lit(True))
    return distinct_orders(orders).join(placed, "order_id", "left").select(
        "order_id",
        F.when(F.col("_placed"), F.lit("ASSIGNED"))
        .otherwise(F.coalesce(norm_code("status"), F.lit(ORDER_STATUS_DEFAULT))).alias("status"))


def baseline_order_status(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Order status after the baseline plan; the snapshot table is overwritten."""
    pool, vp, t = _inputs(spark, src)
    status = order_status_after(t.orders, build_baseline_stops(pool, vp))
    overwrite(status, os.path.join(out or warehouse_dir(spark), "order_status_baseline"))
    return status


# ------------------------------------------------------------------ SQL
BASELINE_STOPS_BODY = f"""
pool AS ({VEHICLE_POOL_SQL}),
nveh AS (SELECT count(*) AS n FROM pool),
op AS ({ORDER_POOL_BODY}),
ranked AS (SELECT op.*, row_number() OVER (PARTITION BY delivery_date ORDER BY order_id) AS k FROM op),
deliv AS (
  SELECT r.delivery_date AS route_date, p.vehicle_id, CAST((r.k - 1) // nveh.n + 1 AS INTEGER) AS stop_sequence,
         'DELIVERY' AS stop_type, r.order_id, r.lon, r.lat, r.service_minutes
  FROM ranked r CROSS JOIN nveh JOIN pool p ON p.vehicle_index = (r.k - 1) % nveh.n + 1),
dates AS (SELECT DISTINCT delivery_date AS route_date FROM op),
cnt AS (SELECT route_date, vehicle_id, count(*) AS s FROM deliv GROUP BY ALL),
routes AS (
  SELECT d.route_date, p.vehicle_id, p.depot_lon, p.depot_lat, coalesce(c.s, 0) AS s
  FROM dates d CROSS JOIN pool p LEFT JOIN cnt c ON c.route_date = d.route_date AND c.vehicle_id = p.vehicle_id),
stops AS (
  SELECT route_date, vehicle_id, 0 AS stop_sequence, 'DEPOT_START' AS stop_type, CAST(NULL AS BIGINT) AS order_id,
         depot_lon AS lon, depot_lat AS lat, 0 AS service_minutes FROM routes
  UNION ALL SELECT route_date, vehicle_id, stop_sequence, stop_type, order_id, lon, lat, service_minutes FROM deliv
  UNION ALL SELECT route_date, vehicle_id, CAST(s + 1 AS INTEGER), 'DEPOT_END', NULL, depot_lon, depot_lat, 0 FROM routes),
legs AS (
  SELECT *, CASE WHEN stop_sequence = 0 THEN 0.0
                 ELSE 1.35 * {hav('lag(lon) OVER w', 'lag(lat) OVER w', 'lon', 'lat')} END AS leg_km,
            CASE WHEN stop_sequence = 0 THEN 0.0
                 ELSE {hav('lag(lon) OVER w', 'lag(lat) OVER w', 'lon', 'lat')} END AS hav_km
  FROM stops WINDOW w AS (PARTITION BY route_date, vehicle_id ORDER BY stop_sequence)),
timed AS (
  SELECT *, sum(leg_km) OVER w AS cumulative_km, sum(round(leg_km / 35.0 * 3600.0)) OVER w AS cum_sec,
            sum(service_minutes) OVER w - service_minutes AS svc_before
  FROM legs WINDOW w AS (PARTITION BY route_date, vehicle_id ORDER BY stop_sequence ROWS UNBOUNDED PRECEDING)),
bstops AS (
  SELECT route_date, vehicle_id, stop_sequence, stop_type, order_id, lon, lat,
         timezone('UTC', CAST(route_date AS TIMESTAMP) + INTERVAL 7 HOUR
                  + to_microseconds(CAST((cum_sec + 60 * svc_before) * 1000000 AS BIGINT))) AS planned_arrival,
         timezone('UTC', CAST(route_date AS TIMESTAMP) + INTERVAL 7 HOUR
                  + to_microseconds(CAST((cum_sec + 60 * svc_before + 60 * service_minutes) * 1000000 AS BIGINT))) AS planned_departure,
         leg_km, cumulative_km, service_minutes, hav_km
  FROM timed)
"""

BASELINE_STOPS_SQL = f"""WITH {ORDERS_CTE}, {BASELINE_STOPS_BODY}
SELECT route_date, vehicle_id, stop_sequence, stop_type, order_id, lon, lat, planned_arrival, planned_departure,
       leg_km, cumulative_km FROM bstops
"""

BASELINE_ROUTES_BODY = f"""{BASELINE_STOPS_BODY},
broutes AS (
  SELECT s.route_date, s.vehicle_id,
         timezone('UTC', CAST(s.route_date AS TIMESTAMP) + INTERVAL 7 HOUR) AS route_start,
         max(CASE WHEN s.stop_type = 'DEPOT_END' THEN s.planned_arrival END) AS route_end,
         sum(s.leg_km) AS total_distance_km,
         sum(s.leg_km / 35.0 * 60.0) + sum(s.service_minutes) AS total_time_min,
         sum(s.leg_km) * 0.28 AS total_fuel_liters,
         sum(s.leg_km) * CAST(max(v.fuel_cost_per_km) AS DOUBLE) AS fuel_cost,
         sum(s.leg_km) * CAST(max(v.emissions_kg_per_km) AS DOUBLE) AS co2_kg,
         CAST(count(CASE WHEN s.stop_type = 'DELIVERY' THEN 1 END) AS INTEGER) AS num_stops
  FROM bstops s JOIN fleet_vehicles v ON v.vehicle_id = s.vehicle_id
  GROUP BY s.route_date, s.vehicle_id)
"""

BASELINE_ROUTES_SQL = f"""WITH {ORDERS_CTE}, {BASELINE_ROUTES_BODY}
SELECT * FROM broutes
"""

BASELINE_SUMMARY_SQL = f"""WITH {ORDERS_CTE}, {BASELINE_ROUTES_BODY}
SELECT route_date, count(*) AS routes, sum(num_stops) AS stops, sum(total_distance_km) AS total_km,
       sum(fuel_cost) AS total_cost, sum(co2_kg) AS total_co2
FROM broutes GROUP BY route_date
"""

BASELINE_ROUTE_SHAPE_SQL = f"""WITH {ORDERS_CTE}, {BASELINE_STOPS_BODY},
c AS (SELECT route_date, vehicle_id, avg(CASE WHEN stop_type = 'DELIVERY' THEN lon END) AS centroid_lon,
             avg(CASE WHEN stop_type = 'DELIVERY' THEN lat END) AS centroid_lat
      FROM bstops GROUP BY route_date, vehicle_id)
SELECT c.route_date, c.vehicle_id, c.centroid_lon, c.centroid_lat,
       coalesce({hav('c.centroid_lon', 'c.centroid_lat', 'p.depot_lon', 'p.depot_lat')}, 5.0) AS spread_km
FROM c JOIN pool p ON p.vehicle_id = c.vehicle_id
"""

BASELINE_ROUTE_PATH_SQL = f"""WITH {ORDERS_CTE}, {BASELINE_STOPS_BODY}
SELECT route_date, vehicle_id, list({{'lon': lon, 'lat': lat}} ORDER BY stop_sequence) AS path,
       CAST(count(*) AS INTEGER) AS points, sum(hav_km) AS path_km
FROM bstops GROUP BY route_date, vehicle_id
"""

BASELINE_ORDER_STATUS_SQL = f"""WITH {ORDERS_CTE}, {BASELINE_STOPS_BODY}
SELECT o.order_id,
       CASE WHEN o.order_id IN (SELECT order_id FROM bstops WHERE stop_type = 'DELIVERY') THEN 'ASSIGNED'
            ELSE coalesce(upper(trim(o.status)), 'PENDING') END AS status
FROM orders_d o
"""

"""When orders were really delivered, found from the pings of the vehicles.

A delivery is a ping with status DELIVERING near the order's delivery point on its delivery date. Pings and delivery
points meet in a join on day and grid cell. Before it, a vehicle's pings from one point on one day are folded to the first
and the last of them: a vehicle stands still while it delivers, so a data logger's many pings become few rows, and
resent pings, being equal, change nothing. Delivery points are those of customers, not of orders, so a customer with very
many orders a day is matched once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.clock import at_clock, plus_seconds
from fleetkit.functions.text import norm_code
from fleetkit.operators.spatial import within_distance_join
from fleetkit.plans.pools import ORDER_POOL_BODY, build_order_pool
from fleetkit.plans.sqltext import ORDERS_CTE, hav
from fleetkit.session import computed, warehouse_dir
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import overwrite_partitions

DELIVERY_RADIUS_KM = 0.5


def delivery_stands(telemetry: DataFrame) -> DataFrame:
    """Per vehicle, UTC day and point: the first and the last ping with status DELIVERING."""
    stands = telemetry.filter(norm_code("status") == "DELIVERING").select(
        "vehicle_id", F.to_date("recorded_at").alias("delivery_date"), F.col("location.lon").alias("p_lon"),
        F.col("location.lat").alias("p_lat"), "recorded_at", "telemetry_id")
    return stands.filter("p_lon IS NOT NULL AND p_lat IS NOT NULL").groupBy(
        "vehicle_id", "delivery_date", "p_lon", "p_lat").agg(
        F.min(F.struct("recorded_at", "telemetry_id")).alias("first"), F.max("recorded_at").alias("last"))


def delivery_times(pool: DataFrame, telemetry: DataFrame, radius_km: float = DELIVERY_RADIUS_KM) -> DataFrame:
    """Each order of the pool with the vehicle that first came to deliver, its times there, and whether it was on time."""
    points = pool.select("customer_id", "delivery_date", "lon", "lat").distinct()
    near = within_distance_join(delivery_stands(telemetry), points, radius_km, "p_lon", "p_lat", "lon", "lat", on=["delivery_date"])
    visits = near.groupBy("customer_id", "delivery_date", "vehicle_id").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    visit = visits.groupBy("customer_id", "delivery_date").agg(F.min(F.struct("first", "vehicle_id", "last")).alias("v"))
    closes = plus_seconds(at_clock("delivery_date", 0), F.col("window_close_min") * 60)
    arrival = F.col("v.first.recorded_at")
    return pool.join(visit, ["customer_id", "delivery_date"], "left").select(
        "order_id", "customer_id", "delivery_date", F.col("v.vehicle_id").alias("vehicle_id"),
        arrival.alias("actual_arrival"), F.col("v.last").alias("actual_departure"),
        F.when(arrival <= closes, "Y").when(arrival > closes, "N").alias("on_time"))


def actual_delivery_times(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Find when each order was delivered, write the times by delivery date, and return them."""
    t = FleetTables(spark, src)
    times = computed(delivery_times(build_order_pool(t.orders, t.customers), t.telemetry))
    overwrite_partitions(times, os.path.join(out or warehouse_dir(spark), "delivery_times"), ["delivery_date"])
    return times


ACTUAL_DELIVERY_TIMES_SQL = f"""
WITH {ORDERS_CTE}, pool AS ({ORDER_POOL_BODY}),
p AS (SELECT DISTINCT telemetry_id, vehicle_id, recorded_at, location.lon AS p_lon, location.lat AS p_lat
      FROM fleet_telemetry
      WHERE upper(trim(status)) = 'DELIVERING' AND location.lon IS NOT NULL AND location.lat IS NOT NULL),
m AS (SELECT o.order_id, p.* FROM pool o JOIN p ON CAST(timezone('UTC', p.recorded_at) AS DATE) = o.delivery_date
      WHERE {hav('p.p_lon', 'p.p_lat', 'o.lon', 'o.lat')} <= 0.5),
f AS (SELECT order_id, arg_min(vehicle_id, (recorded_at, telemetry_id)) AS vehicle_id, min(recorded_at) AS arrival
      FROM m GROUP BY order_id),
l AS (SELECT f.order_id, max(m.recorded_at) AS departure FROM f JOIN m USING (order_id, vehicle_id) GROUP BY f.order_id)
SELECT o.order_id, o.customer_id, o.delivery_date, f.vehicle_id, f.arrival AS actual_arrival, l.departure AS actual_departure,
       CASE WHEN f.arrival IS NULL THEN NULL
            WHEN timezone('UTC', f.arrival) <= CAST(o.delivery_date AS TIMESTAMP) + to_minutes(o.window_close_min) THEN 'Y'
            ELSE 'N' END AS on_time
FROM pool o LEFT JOIN f USING (order_id) LEFT JOIN l USING (order_id)
"""

"""Routable pools and the nearest-depot assignment that routing starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.clock import hhmm_to_minutes
from fleetkit.functions.geo import haversine_km
from fleetkit.operators.sequence import row_number_bucketed
from fleetkit.operators.spatial import k_nearest
from fleetkit.plans.sqltext import ORDERS_CTE, hav
from fleetkit.sources.ingest import (
    PRIORITY_DEFAULT, SERVICE_MINUTES_DEFAULT, WINDOW_CLOSE_DEFAULT, WINDOW_OPEN_DEFAULT, distinct_orders,
)
from fleetkit.sources.tables import FleetTables

# Payload safety cap per vehicle, kg.
MAX_PAYLOAD_KG = 9000


def build_vehicle_pool(vehicles: DataFrame, depots: DataFrame) -> DataFrame:
    """Vehicles of known depots with the depot point, capped payload and a
    dense index 1..n by (depot_id, vehicle_id)."""
    d = depots.select("depot_id", F.col("location.lon").alias("depot_lon"), F.col("location.lat").alias("depot_lat"))
    v = vehicles.join(d, "depot_id").select(
        "vehicle_id", "depot_id", "depot_lon", "depot_lat",
        F.least(F.col("max_payload_kg"), F.lit(MAX_PAYLOAD_KG).cast("decimal(8,2)")).cast("decimal(8,2)").alias("payload_cap_kg"),
        "fuel_cost_per_km", "emissions_kg_per_km",
    )
    return row_number_bucketed(v, [], ["vehicle_id"], F.col("depot_id"), out="vehicle_index")


def vehicle_pool(spark: SparkSession, src: str) -> DataFrame:
    t = FleetTables(spark, src)
    return build_vehicle_pool(t.vehicles, t.depots)


VEHICLE_POOL_SQL = """
SELECT v.vehicle_id, v.depot_id, d.location.lon AS depot_lon, d.location.lat AS depot_lat,
       CAST(least(v.max_payload_kg, 9000) AS DECIMAL(8,2)) AS payload_cap_kg,
       v.fuel_cost_per_km, v.emissions_kg_per_km,
       CAST(row_number() OVER (ORDER BY v.depot_id, v.vehicle_id) AS INTEGER) AS vehicle_index
FROM fleet_vehicles v JOIN fleet_depots d ON d.depot_id = v.depot_id
"""


def build_order_pool(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders of located customers with service time, priority and window minutes."""
    c = customers.filter(F.col("location.lon").isNotNull() & F.col("location.lat").isNotNull()).select(
        "customer_id", F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
        F.coalesce("service_minutes", F.lit(SERVICE_MINUTES_DEFAULT)).alias("service_minutes"),
        hhmm_to_minutes(F.coalesce("time_window_open", F.lit(WINDOW_OPEN_DEFAULT))).alias("window_open_min"),
        hhmm_to_minutes(F.coalesce("time_window_close", F.lit(WINDOW_CLOSE_DEFAULT))).alias("window_close_min"),
    )
    o = distinct_orders(orders).select(
        "order_id", "customer_id", "delivery_date",
        F.coalesce("priority", F.lit(PRIORITY_DEFAULT)).alias("priority"), "weight_kg",
    )
    return o.join(c, "customer_id").select(
        "order_id", "customer_id", "delivery_date", "lon", "lat", "service_minutes", "priority",
        F.col("window_open_min").cast("int").alias("window_open_min"),
        F.col("window_close_min").cast("int").alias("window_close_min"), "weight_kg",
    )


def order_pool(spark: SparkSession, src: str) -> DataFrame:
    t = FleetTables(spark, src)
    return build_order_pool(t.orders, t.customers)


ORDER_POOL_BODY = """
SELECT o.order_id, o.customer_id, o.delivery_date, c.location.lon AS lon, c.location.lat AS lat,
       coalesce(c.service_minutes, 15) AS service_minutes, coalesce(o.priority, 3) AS priority,
       CAST((coalesce(c.time_window_open, 800) // 100) * 60 + coalesce(c.time_window_open, 800) % 100 AS INTEGER) AS window_open_min,
       CAST((coalesce(c.time_window_close, 1700) // 100) * 60 + coalesce(c.time_window_close, 1700) % 100 AS INTEGER) AS window_close_min,
       o.weight_kg
FROM orders_d o JOIN fleet_customers c ON c.customer_id = o.customer_id
WHERE c.location.lon IS NOT NULL AND c.location.lat IS NOT NULL
"""

ORDER_POOL_SQL = f"WITH {ORDERS_CTE}\n{ORDER_POOL_BODY}"


def assign_nearest_depot(pool: DataFrame, vehicles: DataFrame, depots: DataFrame) -> DataFrame:
    """Each pool order with its nearest depot among depots owning a pool vehicle.

    The search runs once per distinct customer point (customers are far
    fewer than orders) and the answer is joined back to the orders.
    """
    owning = vehicles.select("depot_id").distinct()
    sites = depots.join(owning, "depot_id", "left_semi").select(
        "depot_id", F.col("location.lon").alias("s_lon"), F.col("location.lat").alias("s_lat"))
    points = pool.select("customer_id", "lon", "lat").distinct()
    near = k_nearest(points, ["customer_id"], sites, "depot_id", k=1).select("customer_id", "depot_id", "distance_km")
    return pool.join(near, "customer_id")


def nearest_depot_assignment(spark: SparkSession, src: str) -> DataFrame:
    t = FleetTables(spark, src)
    pool = build_order_pool(t.orders, t.customers)
    vp = build_vehicle_pool(t.vehicles, t.depots)
    return assign_nearest_depot(pool, vp, t.depots).select("order_id", "delivery_date", "depot_id", "distance_km")


NEAREST_DEPOT_BODY = f"""
pool AS ({ORDER_POOL_BODY}),
sites AS (SELECT d.depot_id, d.location.lon AS s_lon, d.location.lat AS s_lat FROM fleet_depots d
          WHERE d.depot_id IN (SELECT v.depot_id FROM fleet_vehicles v JOIN fleet_depots d2 ON d2.depot_id = v.depot_id)),
cand AS (SELECT p.*, s.depot_id AS near_depot, {hav('p.lon', 'p.lat', 's.s_lon', 's.s_lat')} AS distance_km,
                row_number() OVER (PARTITION BY p.order_id ORDER BY {hav('p.lon', 'p.lat', 's.s_lon', 's.s_lat')}, s.depot_id) AS rn
         FROM pool p, sites s),
nda AS (SELECT * FROM cand WHERE rn = 1)
"""

NEAREST_DEPOT_ASSIGNMENT_SQL = f"""WITH {ORDERS_CTE}, {NEAREST_DEPOT_BODY}
SELECT order_id, delivery_date, near_depot AS depot_id, distance_km FROM nda
"""


def depot_capacity_check(spark: SparkSession, src: str) -> DataFrame:
    """Per day and depot: weight of the orders nearest to it against its vehicles' capped payload."""
    t = FleetTables(spark, src)
    pool = build_order_pool(t.orders, t.customers)
    vp = build_vehicle_pool(t.vehicles, t.depots)
    nda = assign_nearest_depot(pool, vp, t.depots)
    demand = nda.groupBy("delivery_date", "depot_id").agg(
        F.count("*").alias("orders"), F.sum("weight_kg").cast("decimal(18,2)").alias("total_weight_kg"))
    supply = vp.groupBy("depot_id").agg(F.sum("payload_cap_kg").cast("decimal(18,2)").alias("capped_payload_kg"))
    return demand.join(supply, "depot_id", "left").select(
        "delivery_date", "depot_id", "orders", "total_weight_kg",
        F.coalesce("capped_payload_kg", F.lit(0).cast("decimal(18,2)")).alias("capped_payload_kg"),
        F.greatest(F.col("total_weight_kg") - F.coalesce("capped_payload_kg", F.lit(0)), F.lit(0))
        .cast("decimal(18,2)").alias("shortfall_kg"),
    )


DEPOT_CAPACITY_CHECK_SQL = f"""WITH {ORDERS_CTE}, {NEAREST_DEPOT_BODY},
supply AS (SELECT v.depot_id, sum(least(v.max_payload_kg, 9000)) AS cap
           FROM fleet_vehicles v JOIN fleet_depots d ON d.depot_id = v.depot_id GROUP BY v.depot_id)
SELECT n.delivery_date, n.near_depot AS depot_id, count(*) AS orders,
       CAST(sum(n.weight_kg) AS DECIMAL(18,2)) AS total_weight_kg,
       CAST(coalesce(max(s.cap), 0) AS DECIMAL(18,2)) AS capped_payload_kg,
       CAST(greatest(sum(n.weight_kg) - coalesce(max(s.cap), 0), 0) AS DECIMAL(18,2)) AS shortfall_kg
FROM nda n LEFT JOIN supply s ON s.depot_id = n.near_depot
GROUP BY n.delivery_date, n.near_depot
"""


def filed_vs_nearest_depot(spark: SparkSession, src: str) -> DataFrame:
    """Orders whose filed depot differs from the nearest vehicle-owning depot, with both distances."""
    t = FleetTables(spark, src)
    pool = build_order_pool(t.orders, t.customers)
    vp = build_vehicle_pool(t.vehicles, t.depots)
    nda = assign_nearest_depot(pool, vp, t.depots).select(
        "order_id", "delivery_date", "lon", "lat", F.col("depot_id").alias("nearest_depot_id"),
        F.col("distance_km").alias("nearest_km"))
    filed = distinct_orders(t.orders).select("order_id", F.col("depot_id").alias("filed_depot_id"))
    dep = t.depots.select(F.col("depot_id").alias("filed_depot_id"), F.col("location.lon").alias("f_lon"),
                          F.col("location.lat").alias("f_lat"))
    return (
        nda.join(filed, "order_id")
        .filter(F.col("filed_depot_id") != F.col("nearest_depot_id"))
        .join(dep, "filed_depot_id", "left")
        .select("order_id", "delivery_date", "filed_depot_id", "nearest_depot_id",
                haversine_km("lon", "lat", "f_lon", "f_lat").alias("filed_km"), "nearest_km")
    )


FILED_VS_NEAREST_DEPOT_SQL = f"""WITH {ORDERS_CTE}, {NEAREST_DEPOT_BODY}
SELECT n.order_id, n.delivery_date, o.depot_id AS filed_depot_id, n.near_depot AS nearest_depot_id,
       {hav('n.lon', 'n.lat', 'd.location.lon', 'd.location.lat')} AS filed_km, n.distance_km AS nearest_km
FROM nda n JOIN orders_d o ON o.order_id = n.order_id
LEFT JOIN fleet_depots d ON d.depot_id = o.depot_id
WHERE o.depot_id <> n.near_depot
"""

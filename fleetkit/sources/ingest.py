"""Ingest jobs for the fleet masters and the order extract.

Each job has a pure part (``clean_*`` returning the clean rows and the
quarantined rows with the rules they break) and a ``run_*`` part that
writes both tables. Reference checks against other tables are semi/anti
joins on keys, so Spark broadcasts small masters and shuffles large ones.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.geo import close_ring, in_layer, ring_bbox, usable_ring
from fleetkit.functions.text import norm_code, norm_key, trimmed
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import overwrite, overwrite_partitions

# Documented defaults of the input tables.
DEPOT_OPEN_DEFAULT, DEPOT_CLOSE_DEFAULT = 600, 2000
WINDOW_OPEN_DEFAULT, WINDOW_CLOSE_DEFAULT = 800, 1700
SERVICE_MINUTES_DEFAULT = 15
PRIORITY_DEFAULT = 3
ORDER_STATUS_DEFAULT = "PENDING"
VEHICLE_STATUS_DEFAULT = "AVAILABLE"


def rule_list(*rules: tuple[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true (null conditions break nothing)."""
    return F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull()
    )


# ---------------------------------------------------------------- depots
def clean_depots(depots: DataFrame) -> DataFrame:
    return depots.select(
        "depot_id", "depot_name", "city", "address",
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
        "capacity_m3", "vehicle_slots",
        F.coalesce("operating_open", F.lit(DEPOT_OPEN_DEFAULT)).alias("operating_open"),
        F.coalesce("operating_close", F.lit(DEPOT_CLOSE_DEFAULT)).alias("operating_close"),
        "depot_meta", "created_at",
    )


def run_ingest_depots(spark: SparkSession, src: str, out: str) -> DataFrame:
    clean = clean_depots(FleetTables(spark, src).depots)
    overwrite(clean, os.path.join(out, "depots"))
    return clean


# ------------------------------------------------------------- customers
def split_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    good = in_layer("location.lon", "location.lat")
    clean = customers.filter(good).select(
        "customer_id",
        trimmed("customer_name").alias("customer_name"),
        norm_key("neighborhood").alias("neighborhood"),
        "city", "address",
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
        F.coalesce("time_window_open", F.lit(WINDOW_OPEN_DEFAULT)).alias("time_window_open"),
        F.coalesce("time_window_close", F.lit(WINDOW_CLOSE_DEFAULT)).alias("time_window_close"),
        F.coalesce("service_minutes", F.lit(SERVICE_MINUTES_DEFAULT)).alias("service_minutes"),
        F.coalesce("priority", F.lit(PRIORITY_DEFAULT)).alias("priority"),
        "contact_phone", "created_at",
    )
    quarantine = customers.filter(~F.coalesce(good, F.lit(False))).withColumn("reason", F.lit("bad_point"))
    return clean, quarantine


def run_ingest_customers(spark: SparkSession, src: str, out: str) -> DataFrame:
    clean, quarantine = split_customers(FleetTables(spark, src).customers)
    overwrite(clean, os.path.join(out, "customers"))
    overwrite(quarantine, os.path.join(out, "customers_quarantine"))
    return clean


# -------------------------------------------------------------- vehicles
def split_vehicles(vehicles: DataFrame, depots: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = depots.select("depot_id").distinct().withColumn("_known", F.lit(True))
    v = vehicles.join(known, "depot_id", "left")
    cols = [
        "vehicle_id", "depot_id", "vehicle_code", "vehicle_type", "max_payload_kg", "max_volume_m3",
        norm_code("fuel_type").alias("fuel_type"), "fuel_cost_per_km", "emissions_kg_per_km",
        "current_location",
        F.coalesce(norm_code("status"), F.lit(VEHICLE_STATUS_DEFAULT)).alias("status"),
        "last_updated", "vehicle_meta",
    ]
    clean = v.filter(F.col("_known")).select(*cols)
    quarantine = v.filter(F.col("_known").isNull()).select(*vehicles.columns).withColumn(
        "reason", F.lit("unknown_depot")
    )
    return clean, quarantine


def run_ingest_vehicles(spark: SparkSession, src: str, out: str) -> DataFrame:
    t = FleetTables(spark, src)
    clean, quarantine = split_vehicles(t.vehicles, t.depots)
    overwrite(clean, os.path.join(out, "vehicles"))
    overwrite(quarantine, os.path.join(out, "vehicles_quarantine"))
    return clean


# ----------------------------------------------------------------- zones
def split_zones(zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    ok = usable_ring("zone_boundary")
    z = zones.withColumn("ring", close_ring("zone_boundary"))
    bbox = ring_bbox("ring")
    clean = z.filter(ok).select(
        "zone_id",
        trimmed("zone_name").alias("zone_name"),
        norm_code("zone_type").alias("zone_type"),
        "ring",
        bbox["min_lon"].alias("min_lon"), bbox["max_lon"].alias("max_lon"),
        bbox["min_lat"].alias("min_lat"), bbox["max_lat"].alias("max_lat"),
        F.coalesce("peak_am_factor", F.lit(1).cast("decimal(4,2)")).alias("peak_am_factor"),
        F.coalesce("peak_pm_factor", F.lit(1).cast("decimal(4,2)")).alias("peak_pm_factor"),
        F.coalesce("avg_speed_kmh", F.lit(40).cast("decimal(5,2)")).alias("avg_speed_kmh"),
        "zone_notes",
    )
    quarantine = zones.filter(~F.coalesce(ok, F.lit(False))).withColumn("reason", F.lit("unusable_polygon"))
    return clean, quarantine


def clean_zones(zones: DataFrame) -> DataFrame:
    return split_zones(zones)[0]


def run_ingest_zones(spark: SparkSession, src: str, out: str) -> DataFrame:
    clean, quarantine = split_zones(FleetTables(spark, src).zones)
    overwrite(clean, os.path.join(out, "zones"))
    overwrite(quarantine, os.path.join(out, "zones_quarantine"))
    return clean


# ---------------------------------------------------------------- orders
ORDER_COLUMNS = [
    "order_id", "customer_id", "depot_id", "order_ref", "order_date", "delivery_date", "weight_kg",
    "volume_m3", "priority", "status", "delivery_notes", "order_meta",
]


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (repeated extract rows are identical copies)."""
    return orders.dropDuplicates(["order_id"])


def split_orders(orders: DataFrame, customers: DataFrame, depots: DataFrame) -> tuple[DataFrame, DataFrame]:
    cust = customers.select("customer_id").distinct().withColumn("_cust", F.lit(True))
    dep = depots.select("depot_id").distinct().withColumn("_dep", F.lit(True))
    o = (
        distinct_orders(orders)
        .join(cust, "customer_id", "left")
        .join(dep, "depot_id", "left")
        .withColumn(
            "rules",
            rule_list(
                ("orphan_customer", F.col("_cust").isNull()),
                ("orphan_depot", F.col("_dep").isNull()),
                ("nonpositive_weight", F.col("weight_kg") <= 0),
                ("order_after_delivery", F.col("order_date") > F.col("delivery_date")),
            ),
        )
    )
    clean = o.filter(F.size("rules") == 0).select(
        *[
            F.coalesce("priority", F.lit(PRIORITY_DEFAULT)).alias("priority") if c == "priority"
            else F.coalesce(norm_code("status"), F.lit(ORDER_STATUS_DEFAULT)).alias("status") if c == "status"
            else F.col(c)
            for c in ORDER_COLUMNS
        ]
    )
    quarantine = o.filter(F.size("rules") > 0).select(*ORDER_COLUMNS, "rules")
    return clean, quarantine


def run_ingest_orders(spark: SparkSession, src: str, out: str) -> DataFrame:
    t = FleetTables(spark, src)
    clean, quarantine = split_orders(t.orders, t.customers, t.depots)
    overwrite_partitions(clean, os.path.join(out, "orders"), ["delivery_date"])
    overwrite(quarantine, os.path.join(out, "orders_quarantine"))
    return clean


# ------------------------------------------------------- query entry points
def _out(spark: SparkSession, out: str | None) -> str:
    from fleetkit.session import warehouse_dir

    return out or warehouse_dir(spark)


def ingest_depots(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Clean depots (default hours, flattened point), written to ``<out>/depots``."""
    return run_ingest_depots(spark, src, _out(spark, out))


def ingest_customers(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Clean customers inside the service area; the rest written to a quarantine table."""
    return run_ingest_customers(spark, src, _out(spark, out))


def ingest_vehicles(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Clean vehicles of known depots; vehicles of unknown depots quarantined."""
    return run_ingest_vehicles(spark, src, _out(spark, out))


def ingest_zones(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Zones with closed rings and bounding boxes; zones without a usable polygon quarantined."""
    return run_ingest_zones(spark, src, _out(spark, out))


def ingest_orders(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Distinct valid orders written by delivery date; invalid ones quarantined with their rule names."""
    return run_ingest_orders(spark, src, _out(spark, out))


INGEST_DEPOTS_SQL = """
SELECT depot_id, depot_name, city, address, location.lon AS lon, location.lat AS lat, capacity_m3, vehicle_slots,
       coalesce(operating_open, 600) AS operating_open, coalesce(operating_close, 2000) AS operating_close,
       depot_meta, created_at
FROM fleet_depots
"""

INGEST_CUSTOMERS_SQL = """
SELECT customer_id, trim(customer_name) AS customer_name,
       upper(regexp_replace(trim(neighborhood), '\\s+', ' ', 'g')) AS neighborhood, city, address,
       location.lon AS lon, location.lat AS lat,
       coalesce(time_window_open, 800) AS time_window_open, coalesce(time_window_close, 1700) AS time_window_close,
       coalesce(service_minutes, 15) AS service_minutes, coalesce(priority, 3) AS priority, contact_phone, created_at
FROM fleet_customers
WHERE location.lon BETWEEN -88.50 AND -87.30 AND location.lat BETWEEN 41.60 AND 42.20
"""

INGEST_VEHICLES_SQL = """
SELECT vehicle_id, depot_id, vehicle_code, vehicle_type, max_payload_kg, max_volume_m3, upper(trim(fuel_type)) AS fuel_type,
       fuel_cost_per_km, emissions_kg_per_km, current_location, coalesce(upper(trim(status)), 'AVAILABLE') AS status,
       last_updated, vehicle_meta
FROM fleet_vehicles WHERE depot_id IN (SELECT depot_id FROM fleet_depots)
"""

INGEST_ZONES_SQL = """
WITH z AS (
  SELECT *, CASE WHEN zone_boundary[len(zone_boundary)] <> zone_boundary[1]
                 THEN list_append(zone_boundary, zone_boundary[1]) ELSE zone_boundary END AS ring
  FROM fleet_traffic_zones
  WHERE zone_boundary IS NOT NULL AND len(list_distinct(zone_boundary)) >= 3)
SELECT zone_id, trim(zone_name) AS zone_name, upper(trim(zone_type)) AS zone_type, ring,
       list_min(list_transform(ring, lambda p: p.lon)) AS min_lon, list_max(list_transform(ring, lambda p: p.lon)) AS max_lon,
       list_min(list_transform(ring, lambda p: p.lat)) AS min_lat, list_max(list_transform(ring, lambda p: p.lat)) AS max_lat,
       coalesce(peak_am_factor, 1.00) AS peak_am_factor, coalesce(peak_pm_factor, 1.00) AS peak_pm_factor,
       coalesce(avg_speed_kmh, 40.00) AS avg_speed_kmh, zone_notes
FROM z
"""

INGEST_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM fleet_orders)
SELECT order_id, customer_id, depot_id, order_ref, order_date, delivery_date, weight_kg, volume_m3,
       coalesce(priority, 3) AS priority, coalesce(upper(trim(status)), 'PENDING') AS status, delivery_notes, order_meta
FROM o
WHERE customer_id IN (SELECT customer_id FROM fleet_customers)
  AND depot_id IN (SELECT depot_id FROM fleet_depots)
  AND weight_kg > 0 AND (order_date IS NULL OR order_date <= delivery_date)
"""

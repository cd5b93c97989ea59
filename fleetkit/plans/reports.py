"""Fleet and order reports: small grouped aggregates over the masters and the
order extract. Both are one partial-aggregate + shuffle on the group key;
vehicles are pre-aggregated per depot before the key join to depots, so the
join input is one row per depot however skewed vehicles per depot are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.text import norm_code, priority_label
from fleetkit.sources.ingest import distinct_orders
from fleetkit.sources.tables import FleetTables


def fleet_overview(depots: DataFrame, vehicles: DataFrame) -> DataFrame:
    fuel = norm_code("fuel_type")
    per_depot = vehicles.groupBy("depot_id").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.count(F.when(fuel == "ELECTRIC", 1)).alias("electric"),
        F.count(F.when(fuel == "HYBRID", 1)).alias("hybrid"),
        F.count(F.when(fuel == "DIESEL", 1)).alias("diesel"),
        F.sum("max_payload_kg").alias("_kg"),
    )
    return depots.select("depot_id", "depot_name").join(per_depot, "depot_id").select(
        "depot_id", "depot_name", "vehicles", "electric", "hybrid", "diesel",
        F.round(F.col("_kg") / 1000, 1).cast("decimal(20,1)").alias("payload_tonnes"),
    )


def fleet_overview_by_depot(spark: SparkSession, src: str) -> DataFrame:
    """Per depot with vehicles: vehicle count, counts by fuel type and total payload in tonnes."""
    t = FleetTables(spark, src)
    return fleet_overview(t.depots, t.vehicles)


FLEET_OVERVIEW_BY_DEPOT_SQL = """
SELECT d.depot_id, d.depot_name, count(*) AS vehicles,
       count(*) FILTER (WHERE upper(trim(v.fuel_type)) = 'ELECTRIC') AS electric,
       count(*) FILTER (WHERE upper(trim(v.fuel_type)) = 'HYBRID') AS hybrid,
       count(*) FILTER (WHERE upper(trim(v.fuel_type)) = 'DIESEL') AS diesel,
       CAST(round(sum(v.max_payload_kg) / 1000, 1) AS DECIMAL(20,1)) AS payload_tonnes
FROM fleet_depots d JOIN fleet_vehicles v USING (depot_id)
GROUP BY d.depot_id, d.depot_name
"""


def order_summary(orders: DataFrame) -> DataFrame:
    return (
        distinct_orders(orders)
        .groupBy("delivery_date", "priority")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("weight_kg").alias("_kg"),
            F.sum("volume_m3").alias("_m3"),
        )
        .select(
            "delivery_date", "priority", priority_label("priority").alias("priority_label"), "orders",
            F.round(F.col("_kg") / 1000, 2).cast("decimal(20,2)").alias("total_tonnes"),
            F.round("_m3", 1).cast("decimal(20,1)").alias("total_m3"),
        )
    )


def order_summary_by_priority(spark: SparkSession, src: str) -> DataFrame:
    """Distinct orders per delivery date and priority: count, tonnes and cubic metres."""
    return order_summary(FleetTables(spark, src).orders)


ORDER_SUMMARY_BY_PRIORITY_SQL = """
SELECT delivery_date, priority,
       CASE priority WHEN 1 THEN 'URGENT' WHEN 2 THEN 'HIGH' ELSE 'NORMAL' END AS priority_label,
       count(*) AS orders,
       CAST(round(sum(weight_kg) / 1000, 2) AS DECIMAL(20,2)) AS total_tonnes,
       CAST(round(sum(volume_m3), 1) AS DECIMAL(20,1)) AS total_m3
FROM (SELECT DISTINCT * FROM fleet_orders)
GROUP BY delivery_date, priority
"""

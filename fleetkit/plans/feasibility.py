"""How much of each depot's daily orders the planner serves, and why the rest stays behind.

The planner's stops tell where, when and how loaded each vehicle ended its last delivery. Every unserved order is held
against the vehicles of its own depot and day, which are few, and counts for the mildest reason among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.geo import road_km
from fleetkit.plans.optimize import OPT_SPEED_KMH, Plan

REASONS = ["capacity", "window", "stop_cap"]   # from the hardest to the mildest


def vehicle_ends(plan: Plan) -> DataFrame:
    """Per vehicle and day of the plan: its place, minute of the day and payload left after its last delivery."""
    stops = plan.stops.filter("stop_type != 'DEPOT_END'").join(plan.assigned.select("order_id", "weight_kg"), "order_id", "left")
    ends = stops.groupBy("route_date", "depot_id", "vehicle_id").agg(
        F.max(F.struct("stop_sequence", "lon", "lat", "planned_departure")).alias("end"),
        F.coalesce(F.sum("weight_kg"), F.lit(0)).alias("load"))
    minute = F.floor((F.unix_micros("end.planned_departure") - F.unix_micros(F.to_timestamp("route_date"))) / F.lit(60_000_000))
    return ends.join(plan.vehicles.select("vehicle_id", "payload_cap_kg"), "vehicle_id").select(
        "route_date", "depot_id", "vehicle_id", F.col("end.lon").alias("v_lon"), F.col("end.lat").alias("v_lat"),
        minute.alias("minute"), (F.col("payload_cap_kg") - F.col("load")).alias("payload_left"))


def unserved_reasons(plan: Plan) -> DataFrame:
    """(order_id, delivery_date, depot_id, reason) of every order that the plan leaves.

    ``stop_cap``: a vehicle could still take it but for the limit of orders per vehicle. ``window``: one has payload
    left for it, but would come too late. ``capacity``: none has."""
    served = plan.stops.filter("stop_type = 'DELIVERY'").select("order_id")
    left = plan.assigned.join(served, "order_id", "left_anti").withColumnRenamed("delivery_date", "route_date")
    pairs = left.join(vehicle_ends(plan), ["route_date", "depot_id"], "left")
    arrival = F.col("minute") + road_km("v_lon", "v_lat", "lon", "lat") / OPT_SPEED_KMH * 60
    fits = F.col("weight_kg") <= F.col("payload_left")
    rank = F.when(fits & (arrival <= F.col("window_close_min")), 2).when(fits, 1).otherwise(0)
    worst = pairs.groupBy("order_id", F.col("route_date").alias("delivery_date"), "depot_id").agg(F.max(rank).alias("rank"))
    return worst.withColumn("reason", F.get(F.array(*map(F.lit, REASONS)), F.col("rank"))).drop("rank")


def plan_feasibility_report(spark: SparkSession, src: str) -> DataFrame:
    """Orders assigned, served and unserved by reason, per depot and day."""
    plan = Plan(spark, src)
    reasons = unserved_reasons(plan).groupBy("delivery_date", "depot_id").agg(
        F.count("*").alias("unserved"), *[F.count(F.when(F.col("reason") == r, 1)).alias(f"unserved_{r}") for r in REASONS])
    assigned = plan.assigned.groupBy("delivery_date", "depot_id").agg(F.count("*").alias("assigned"))
    report = assigned.join(reasons, ["delivery_date", "depot_id"], "left").fillna(0)
    return report.select("delivery_date", "depot_id", "assigned", (F.col("assigned") - F.col("unserved")).alias("served"),
                         "unserved", *[f"unserved_{r}" for r in REASONS])

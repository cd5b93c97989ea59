"""Declared schemas of the fleet input tables and readers that use them.

Tables are read with their declared schema, never by inference, so a file
with a drifted type fails loudly instead of silently changing a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

DEPOTS = T.StructType([
    T.StructField("depot_id", T.LongType()),
    T.StructField("depot_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("location", POINT),
    T.StructField("capacity_m3", T.DecimalType(10, 2)),
    T.StructField("vehicle_slots", T.IntegerType()),
    T.StructField("operating_open", T.IntegerType()),
    T.StructField("operating_close", T.IntegerType()),
    T.StructField("depot_meta", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

VEHICLES = T.StructType([
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("vehicle_code", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("max_payload_kg", T.DecimalType(8, 2)),
    T.StructField("max_volume_m3", T.DecimalType(6, 2)),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("fuel_cost_per_km", T.DecimalType(6, 4)),
    T.StructField("emissions_kg_per_km", T.DecimalType(7, 5)),
    T.StructField("current_location", POINT),
    T.StructField("status", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
    T.StructField("vehicle_meta", T.StringType()),
])

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("location", POINT),
    T.StructField("time_window_open", T.IntegerType()),
    T.StructField("time_window_close", T.IntegerType()),
    T.StructField("service_minutes", T.IntegerType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("contact_phone", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("depot_id", T.LongType()),
    T.StructField("order_ref", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("weight_kg", T.DecimalType(8, 2)),
    T.StructField("volume_m3", T.DecimalType(6, 3)),
    T.StructField("priority", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("delivery_notes", T.StringType()),
    T.StructField("order_meta", T.StringType()),
])

ORDER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("source", T.StringType()),
    T.StructField("doc", T.StringType()),
])

TELEMETRY = T.StructType([
    T.StructField("telemetry_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("recorded_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("location", POINT),
    T.StructField("speed_kmh", T.DoubleType()),
    T.StructField("heading_deg", T.DoubleType()),
    T.StructField("fuel_level_pct", T.DoubleType()),
    T.StructField("engine_temp_c", T.DoubleType()),
    T.StructField("odometer_km", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("alert_code", T.StringType()),
])

ZONES = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("zone_type", T.StringType()),
    T.StructField("zone_boundary", T.ArrayType(POINT)),
    T.StructField("peak_am_factor", T.DecimalType(4, 2)),
    T.StructField("peak_pm_factor", T.DecimalType(4, 2)),
    T.StructField("avg_speed_kmh", T.DecimalType(5, 2)),
    T.StructField("zone_notes", T.StringType()),
])

DISPATCH_STOPS = T.StructType([
    T.StructField("stop_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("vehicle_id", T.LongType()),
    T.StructField("route_date", T.DateType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("planned_arrival", T.TimestampType()),
    T.StructField("planned_departure", T.TimestampType()),
])

PING_STOPS = T.StructType([
    T.StructField("telemetry_id", T.LongType()),
    T.StructField("stop_id", T.LongType()),
])

SCHEMAS = {
    "fleet_depots": DEPOTS,
    "fleet_vehicles": VEHICLES,
    "fleet_customers": CUSTOMERS,
    "fleet_orders": ORDERS,
    "fleet_order_changes": ORDER_CHANGES,
    "fleet_telemetry": TELEMETRY,
    "fleet_traffic_zones": ZONES,
    "fleet_dispatch_stops": DISPATCH_STOPS,
    "fleet_ping_stops": PING_STOPS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one fleet input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class FleetTables:
    """Lazy accessors for the fleet input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def depots(self) -> DataFrame:
        return self._read("fleet_depots")

    @property
    def vehicles(self) -> DataFrame:
        return self._read("fleet_vehicles")

    @property
    def customers(self) -> DataFrame:
        return self._read("fleet_customers")

    @property
    def orders(self) -> DataFrame:
        return self._read("fleet_orders")

    @property
    def order_changes(self) -> DataFrame:
        return self._read("fleet_order_changes")

    @property
    def telemetry(self) -> DataFrame:
        return self._read("fleet_telemetry")

    @property
    def zones(self) -> DataFrame:
        return self._read("fleet_traffic_zones")

    @property
    def dispatch_stops(self) -> DataFrame:
        return self._read("fleet_dispatch_stops")

    @property
    def ping_stops(self) -> DataFrame:
        return self._read("fleet_ping_stops")

"""Data-quality rules of the fleet input tables.

Every rule is a filter (row rules) or a key join / grouped count (reference
and uniqueness rules) that yields (table_name, row_key, rule); the union is
made distinct so a rule broken by several copies of a key appears once.
Reference checks are anti joins on the key, so Spark broadcasts a small
master and shuffles a large one; duplicate checks are a grouped count with
map-side partial aggregation, so a hot key costs one partial row per task.
"""

from __future__ import annotations

import hashlib
import logging
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.geo import in_layer
from fleetkit.functions.text import norm_code
from fleetkit.plans.optimize import VECTOR_DIM
from fleetkit.session import computed, warehouse_dir
from fleetkit.sources.tables import FleetTables, read_table
from fleetkit.sources.writers import overwrite, table_exists

log = logging.getLogger(__name__)


def _rows(df: DataFrame, table: str, key: str, rule: str, cond: Column | None = None) -> DataFrame:
    if cond is not None:
        df = df.filter(cond)
    return df.select(F.lit(table).alias("table_name"), F.col(key).cast("long").alias("row_key"),
                     F.lit(rule).alias("rule"))


def _duplicates(df: DataFrame, table: str, key: str) -> DataFrame:
    dup = df.groupBy(key).count().filter(F.col("count") > 1)
    return _rows(dup, table, key, "duplicate_key")


def _orphans(df: DataFrame, table: str, key: str, ref: DataFrame, ref_key: str, rule: str) -> DataFrame:
    fk = df.select(key, ref_key).filter(F.col(ref_key).isNotNull())
    return _rows(fk.join(ref.select(ref_key), ref_key, "left_anti"), table, key, rule)


def violations(t: FleetTables) -> DataFrame:
    orders, customers, vehicles, depots, pings = t.orders, t.customers, t.vehicles, t.depots, t.telemetry
    parts = [
        _duplicates(orders, "fleet_orders", "order_id"),
        _orphans(orders, "fleet_orders", "order_id", customers, "customer_id", "orphan_customer"),
        _orphans(orders, "fleet_orders", "order_id", depots, "depot_id", "orphan_depot"),
        _rows(orders, "fleet_orders", "order_id", "order_after_delivery", F.col("order_date") > F.col("delivery_date")),
        _rows(orders, "fleet_orders", "order_id", "nonpositive_weight", F.col("weight_kg") <= 0),
        _rows(customers, "fleet_customers", "customer_id", "bad_point",
              ~F.coalesce(in_layer("location.lon", "location.lat"), F.lit(False))),
        _rows(customers, "fleet_customers", "customer_id", "window_inverted",
              F.col("time_window_open") > F.col("time_window_close")),
        _orphans(vehicles, "fleet_vehicles", "vehicle_id", depots, "depot_id", "orphan_depot"),
        _duplicates(pings, "fleet_telemetry", "telemetry_id"),
        _orphans(pings, "fleet_telemetry", "telemetry_id", vehicles, "vehicle_id", "orphan_vehicle"),
        _rows(pings, "fleet_telemetry", "telemetry_id", "no_location",
              F.col("location").isNull() | F.col("location.lon").isNull() | F.col("location.lat").isNull()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def dq_violations(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Every (table, key, rule) broken by a row of the fleet input tables, written to
    ``<out>/dq_violations/<source tag>``; counts per table and rule go to the job log.

    Each source has a folder of its own, so the returned table stays that
    source's even after another source is checked."""
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    path = overwrite(violations(FleetTables(spark, src)),
                     os.path.join(out or warehouse_dir(spark), "dq_violations", tag))
    written = spark.read.parquet(path)
    # One row per (table, rule): a dozen rows at most, whatever the data size.
    for r in written.groupBy("table_name", "rule").count().orderBy("table_name", "rule").collect():
        log.info("dq %s %s: %d", r["table_name"], r["rule"], r["count"])
    return written


DQ_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'fleet_orders' AS table_name, order_id AS row_key, 'duplicate_key' AS rule
    FROM fleet_orders GROUP BY order_id HAVING count(*) > 1
  UNION ALL SELECT 'fleet_orders', order_id, 'orphan_customer' FROM fleet_orders o
    WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet_customers c WHERE c.customer_id = o.customer_id)
  UNION ALL SELECT 'fleet_orders', order_id, 'orphan_depot' FROM fleet_orders o
    WHERE depot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet_depots d WHERE d.depot_id = o.depot_id)
  UNION ALL SELECT 'fleet_orders', order_id, 'order_after_delivery' FROM fleet_orders WHERE order_date > delivery_date
  UNION ALL SELECT 'fleet_orders', order_id, 'nonpositive_weight' FROM fleet_orders WHERE weight_kg <= 0
  UNION ALL SELECT 'fleet_customers', customer_id, 'bad_point' FROM fleet_customers
    WHERE location.lon IS NULL OR location.lat IS NULL OR location.lon NOT BETWEEN -88.50 AND -87.30
       OR location.lat NOT BETWEEN 41.60 AND 42.20
  UNION ALL SELECT 'fleet_customers', customer_id, 'window_inverted' FROM fleet_customers
    WHERE time_window_open > time_window_close
  UNION ALL SELECT 'fleet_vehicles', vehicle_id, 'orphan_depot' FROM fleet_vehicles v
    WHERE depot_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fleet_depots d WHERE d.depot_id = v.depot_id)
  UNION ALL SELECT 'fleet_telemetry', telemetry_id, 'duplicate_key' FROM fleet_telemetry
    GROUP BY telemetry_id HAVING count(*) > 1
  UNION ALL SELECT 'fleet_telemetry', telemetry_id, 'orphan_vehicle' FROM fleet_telemetry t
    WHERE NOT EXISTS (SELECT 1 FROM fleet_vehicles v WHERE v.vehicle_id = t.vehicle_id)
  UNION ALL SELECT 'fleet_telemetry', telemetry_id, 'no_location' FROM fleet_telemetry
    WHERE location IS NULL OR location.lon IS NULL OR location.lat IS NULL
)
"""


# ------------------------------------------------ declared values and lengths
#: Columns with the values that the schema lists for them; outer white space and case don't matter.
LISTED = {
    "fleet_vehicles": {"vehicle_type": ["HEAVY_TRUCK", "BOX_TRUCK", "ELECTRIC_VAN", "VAN"],
                       "fuel_type": ["DIESEL", "ELECTRIC", "HYBRID"],
                       "status": ["AVAILABLE", "IN_ROUTE", "MAINTENANCE", "OFFLINE"]},
    "fleet_orders": {"status": ["PENDING", "ASSIGNED", "IN_TRANSIT", "DELIVERED", "FAILED"], "priority": ["1", "2", "3"]},
    "fleet_customers": {"priority": ["1", "2", "3"]},
    "fleet_telemetry": {"status": ["DRIVING", "IDLE", "DELIVERING", "BREAKDOWN", "REFUELLING"],
                        "alert_code": ["SPD", "FUEL", "TEMP", "DEVRT"]},
    "fleet_traffic_zones": {"zone_type": ["CBD", "RESIDENTIAL", "INDUSTRIAL", "HIGHWAY", "AIRPORT"]},
}
#: Columns with the number of characters that the schema allows.
LONGEST = {
    "fleet_depots": {"depot_name": 100, "address": 250},
    "fleet_vehicles": {"vehicle_code": 20},
    "fleet_customers": {"customer_name": 100, "neighborhood": 100, "address": 250, "contact_phone": 20},
    "fleet_orders": {"order_ref": 30, "delivery_notes": 500},
    "fleet_traffic_zones": {"zone_name": 100, "zone_notes": 300},
}


def value_violations(rows: DataFrame, table: str) -> DataFrame:
    """Values of ``table`` that are not listed or too long. All rules are checked in one pass over the rows, and only
    what breaks one is compared for repeats."""
    def broken(column: str, rule: str, bad: Column) -> Column:
        value = F.col(column).cast("string")
        return F.when(bad, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"), value.alias("value")))

    rules = [broken(c, "not_listed", ~norm_code(F.col(c).cast("string")).isin(v)) for c, v in LISTED.get(table, {}).items()]
    rules += [broken(c, "too_long", F.char_length(c) > n) for c, n in LONGEST.get(table, {}).items()]
    found = F.explode(F.array_compact(F.array(*rules)))
    return rows.select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_key"), found.alias("v")).select(
        "table_name", "row_key", "v.*").dropDuplicates(["row_key", "column_name"])


def broken_fingerprints(routes: DataFrame) -> DataFrame:
    """Stored routes whose fingerprint has not exactly as many numbers as it should."""
    return routes.filter(F.coalesce(F.size("route_vector"), F.lit(-1)) != VECTOR_DIM).select("route_date", "vehicle_id")


def declared_value_violations(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Write and return the values outside the declared lists and lengths; also report stored routes with a fingerprint
    of the wrong size, where routes have been written."""
    base, parts = out or warehouse_dir(spark), []
    for table in sorted(LISTED | LONGEST):
        parts.append(value_violations(read_table(spark, src, table), table))
    found = computed(reduce(DataFrame.unionByName, parts))
    overwrite(found, os.path.join(base, "declared_value_violations", hashlib.sha1(src.encode()).hexdigest()[:10]))
    if table_exists(routes := os.path.join(base, "routes_optimized")):
        broken = broken_fingerprints(spark.read.parquet(routes))
        overwrite(broken, os.path.join(base, "broken_fingerprints"))
    return found


def _declared_values_sql() -> str:
    def key(table: str) -> str:
        return {"fleet_telemetry": "telemetry_id", "fleet_traffic_zones": "zone_id"}.get(table, table[6:-1] + "_id")

    def rule(table: str, column: str, name: str, bad: str) -> str:
        return (f"SELECT DISTINCT '{table}' AS table_name, {key(table)} AS row_key, '{column}' AS column_name, "
                f"'{name}' AS rule, CAST({column} AS VARCHAR) AS value FROM {table} WHERE {bad}")

    listed = [rule(t, c, "not_listed", f"upper(trim(CAST({c} AS VARCHAR))) NOT IN ({', '.join(map(repr, v))})")
              for t, columns in LISTED.items() for c, v in columns.items()]
    long = [rule(t, c, "too_long", f"length({c}) > {n}") for t, columns in LONGEST.items() for c, n in columns.items()]
    return "\nUNION ALL ".join(listed + long)


DECLARED_VALUE_VIOLATIONS_SQL = _declared_values_sql()

"""The history of each order's status, from the order extract and its change feed.

Accepted changes are kept in a log by change, so a run adds those that are new and periods are always derived from all of
them: neither the order of arrival, nor the split into batches, nor running a batch again matters. A change that names
no status carries on the last one that was named, unless the order was deleted since.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetkit.functions.text import norm_code
from fleetkit.plans.changes import split_changes
from fleetkit.session import warehouse_dir
from fleetkit.sources.ingest import ORDER_STATUS_DEFAULT, distinct_orders
from fleetkit.sources.tables import FleetTables
from fleetkit.sources.writers import append_new, overwrite, table_exists

DELETED = "DELETED"


def status_events(changes: DataFrame) -> DataFrame:
    """(order_id, changed_at, change_id, deletes, status) of the accepted changes; status is null where none is named."""
    at = F.coalesce("deleted_k", "written_k")
    named = F.coalesce(norm_code("status.v"), F.lit(ORDER_STATUS_DEFAULT))
    return split_changes(changes)[0].select(
        "order_id", at["changed_at"].alias("changed_at"), at["change_id"].alias("change_id"),
        F.col("deleted_k").isNotNull().alias("deletes"), F.when(F.col("status").isNotNull(), named).alias("status"))


def status_periods(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Periods of equal status per order, numbered from 1. The extract's status comes before every change."""
    first = distinct_orders(orders).select(
        "order_id", F.lit(False).alias("deletes"), F.coalesce(norm_code("status"), F.lit(ORDER_STATUS_DEFAULT)).alias("status"))
    rows = events.unionByName(first, allowMissingColumns=True)
    order = Window.partitionBy("order_id").orderBy(F.col("changed_at").asc_nulls_first(), "change_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    known = F.coalesce(F.max(~F.col("deletes")).over(before), F.lit(False))
    rows = rows.withColumn("known", known).filter("known OR NOT deletes")
    told = F.when(F.col("deletes") | F.col("status").isNotNull(), F.struct("deletes", "status"))
    last = F.last(told, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("last", last).withColumn("status", F.when(F.col("deletes"), DELETED).when(
        F.col("status").isNotNull(), F.col("status")).when(F.col("last.deletes"), ORDER_STATUS_DEFAULT).otherwise(
        F.coalesce("last.status", F.lit(ORDER_STATUS_DEFAULT))))
    opened = rows.withColumn("former", F.lag("status").over(order)).filter("former IS NULL OR former != status")
    return opened.select(
        "order_id", F.row_number().over(order).alias("period"), "status", F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(order).alias("valid_to"), "change_id")


def add_to_history(spark: SparkSession, changes: DataFrame, orders: DataFrame, out: str) -> DataFrame:
    """Log a batch of changes under ``out`` and write the history of all orders anew; returns that table."""
    log = os.path.join(out, "status_changes")
    events = status_events(changes)
    append_new(spark, events, log, ["change_id"], [])
    logged = spark.read.parquet(log) if table_exists(log) else events
    return spark.read.parquet(overwrite(status_periods(orders, logged), os.path.join(out, "status_history")))


def order_status_history(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Which status each order had, from when until when. Each source has a log and a history of its own."""
    t = FleetTables(spark, src)
    home = os.path.join(out or warehouse_dir(spark), "order_status", hashlib.sha1(src.encode()).hexdigest()[:10])
    return add_to_history(spark, t.order_changes, t.orders, home)

"""Apply the order change feed (upserts and deletes of partial documents) to
the order table.

Each order's state is kept as one last-writer-wins register per column (the
key ``(changed_at, change_id)`` of the change that last set it, and the value
it set) plus the key of its latest delete and of its latest write. Applying
changes in key order is then the same as taking, per order, the maximum of
every register over all events, and a column set before the latest delete
reads as null. Because that is a plain ``max`` aggregate:

* Spark folds the feed with one partial aggregation per task and one shuffle
  on order_id, so an order with very many changes costs one row per task;
* the state is a commutative, idempotent merge: applying the feed in several
  batches, in any order, or applying a batch twice gives the same snapshot,
  which is what makes reruns safe.

The rows of the order table enter as events with a key below every change.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkit.functions.text import norm_code
from fleetkit.plans.documents import distinct_changes, parse_change_doc
from fleetkit.session import warehouse_dir
from fleetkit.sources.ingest import ORDER_COLUMNS, distinct_orders
from fleetkit.sources.tables import ORDERS, FleetTables
from fleetkit.sources.writers import append, append_new, newest_version, overwrite

# Columns an upsert may set, and the order-table type each is stored as.
UPDATABLE = {
    "status": "string",
    "priority": "int",
    "weight_kg": "decimal(8,2)",
    "delivery_date": "date",
    "delivery_notes": "string",
    "customer_id": "bigint",
    "volume_m3": "decimal(6,3)",
}
VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]
STATE_COLUMNS = ["order_id", "deleted_k", "written_k", *VALUE_COLUMNS]


def _key(tier: int, ts: Column, change_id: Column) -> Column:
    return F.struct(F.lit(tier).alias("tier"), ts.alias("changed_at"), change_id.alias("change_id"))


def _scaled(v: Column, type_name: str) -> Column:
    """Round half up to the column's scale, then store in the column's type."""
    if type_name.startswith("decimal"):
        scale = int(type_name.rstrip(")").split(",")[1])
        return F.round(v, scale).try_cast(type_name)
    return v.cast(type_name)


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted changes as events, and rejected changes with their reason."""
    f = parse_change_doc()
    op = norm_code("op")
    reason = (
        F.when(~op.isin("UPSERT", "DELETE") | op.isNull(), F.lit("unknown_op"))
        .when((op == "UPSERT") & ~f["doc_valid"], F.lit("invalid_doc"))
        .when((op == "UPSERT") & (f["doc_id"] != F.col("order_id")), F.lit("id_mismatch"))
    )
    c = distinct_changes(changes).withColumn("_op", op).withColumn("reason", reason)
    rejected = c.filter(F.col("reason").isNotNull()).drop("_op")
    ok = c.filter(F.col("reason").isNull())
    k = _key(1, F.col("changed_at"), F.col("change_id"))
    upsert = F.col("_op") == "UPSERT"
    regs = []
    for name in VALUE_COLUMNS:
        if name in UPDATABLE:
            present = upsert & F.coalesce(F.array_contains(f["keys"], name), F.lit(False))
            regs.append(F.when(present, F.struct(k.alias("k"), _scaled(f[name], UPDATABLE[name]).alias("v"))).alias(name))
        else:
            regs.append(F.lit(None).cast(f"struct<k:{k_type()},v:{ORDERS[name].dataType.simpleString()}>").alias(name))
    events = ok.select(
        "order_id",
        F.when(F.col("_op") == "DELETE", k).alias("deleted_k"),
        F.when(upsert, k).alias("written_k"),
        *regs,
    )
    return events, rejected


def k_type() -> str:
    return "struct<tier:int,changed_at:timestamp,change_id:bigint>"


def order_events(orders: DataFrame) -> DataFrame:
    """Rows of the order table as events that precede every change."""
    k = _key(0, F.lit(None).cast("timestamp"), F.lit(None).cast("bigint"))
    return distinct_orders(orders).select(
        "order_id",
        F.lit(None).cast(k_type()).alias("deleted_k"),
        k.alias("written_k"),
        *[F.struct(k.alias("k"), F.col(c).alias("v")).alias(c) for c in VALUE_COLUMNS],
    )


def fold(events: DataFrame) -> DataFrame:
    """Merge events (or earlier states) into one state row per order."""
    return events.groupBy("order_id").agg(*[F.max(c).alias(c) for c in STATE_COLUMNS[1:]])


def visible_orders(state: DataFrame) -> DataFrame:
    """The orders a state describes: written after their latest delete; columns set before it read as null."""
    dk = F.col("deleted_k")
    live = F.col("written_k").isNotNull() & (dk.isNull() | (F.col("written_k") > dk))
    return state.filter(live).select(
        "order_id",
        *[F.when(dk.isNull() | (F.col(c)["k"] > dk), F.col(c)["v"]).alias(c) for c in VALUE_COLUMNS],
    ).select(*ORDER_COLUMNS)


def merge_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    events, _ = split_changes(changes)
    return visible_orders(fold(order_events(orders).unionByName(events)))


def merged_orders(spark: SparkSession, src: str) -> DataFrame:
    """The order snapshot after applying the whole change feed to the order extract (no writes)."""
    t = FleetTables(spark, src)
    return merge_changes(t.orders, t.order_changes)


def order_changes_merge(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Apply the change feed to the orders of ``src``, write the snapshot, state,
    rejected changes and applied-change log, and return the snapshot.

    State lives in a folder of its own per source, so a rerun over the same
    source re-applies the feed to its own state (a no-op) and two sources
    never mix.
    """
    tag = hashlib.sha1(src.encode()).hexdigest()[:10]
    home = os.path.join(out or warehouse_dir(spark), "order_changes", tag)
    t = FleetTables(spark, src)
    return apply_change_batch(spark, t.order_changes, home, orders=t.orders)


def apply_change_batch(spark: SparkSession, changes: DataFrame, out: str, orders: DataFrame) -> DataFrame:
    """Apply one batch of changes to the state kept under ``out`` and rewrite the snapshot.

    ``order_state`` holds the changes of all batches so far, folded to one row per order, in numbered versions: a run
    that breaks off leaves the last complete one in force. The snapshot ``orders_merged`` is that state over the
    ``orders`` as they are now, so orders that the extract gains or changes between runs are in it. Also appends
    rejected changes to ``order_changes_rejected`` and the batch's latest applied change key to
    ``order_changes_applied``. A rerun of the same batch leaves the state as it was.
    """
    state_path = os.path.join(out, "order_state")
    events, rejected = split_changes(changes)
    version = newest_version(state_path)
    prior = spark.read.parquet(f"{state_path}/{version}") if version else events.limit(0)
    current = overwrite(fold(prior.unionByName(events)), f"{state_path}/{version + 1}")
    whole = fold(order_events(orders).unionByName(spark.read.parquet(current)))
    merged = overwrite(visible_orders(whole), os.path.join(out, "orders_merged"))
    append_new(spark, rejected, os.path.join(out, "order_changes_rejected"), ["change_id"], [])
    applied = events.agg(F.max(F.greatest("deleted_k", "written_k")).alias("last_applied"),
                         F.current_timestamp().alias("applied_at"))
    append(applied, os.path.join(out, "order_changes_applied"))
    return spark.read.parquet(merged)


def _json_num(field: str, type_name: str) -> str:
    return f"CAST(round(CAST(doc->>'$.{field}' AS DECIMAL(38,10)), {type_name.rstrip(')').split(',')[1]}) AS {type_name.upper()})"


_SQL_VALUES = {
    "status": "doc->>'$.status'",
    "priority": "CASE WHEN json_type(doc->'$.priority') IN ('UBIGINT','BIGINT') THEN CAST(doc->>'$.priority' AS INTEGER) END",
    "weight_kg": _json_num("weight_kg", "decimal(8,2)"),
    "delivery_date": "CASE WHEN regexp_matches(doc->>'$.delivery_date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
                     "THEN try_strptime(doc->>'$.delivery_date', '%Y-%m-%d')::DATE END",
    "delivery_notes": "doc->>'$.delivery_notes'",
    "customer_id": "CASE WHEN json_type(doc->'$.customer_id') IN ('UBIGINT','BIGINT') THEN CAST(doc->>'$.customer_id' AS BIGINT) END",
    "volume_m3": _json_num("volume_m3", "decimal(6,3)"),
}


def _merge_sql() -> str:
    sets = ",\n  ".join(
        f"bool_or(json_exists(doc, '$.{c}')) AS has_{c}, "
        f"arg_max_null({v}, (changed_at, change_id)) FILTER (WHERE json_exists(doc, '$.{c}')) AS {c}"
        for c, v in _SQL_VALUES.items()
    )
    cols = ",\n  ".join(
        f"CASE WHEN f.has_{c} THEN f.{c} WHEN d.dk IS NULL THEN o.{c} END AS {c}" if c in _SQL_VALUES
        else f"CASE WHEN d.dk IS NULL THEN o.{c} END AS {c}"
        for c in VALUE_COLUMNS
    )
    return f"""
WITH o AS (SELECT DISTINCT * FROM fleet_orders),
c AS (SELECT DISTINCT * FROM fleet_order_changes),
a AS (
  SELECT order_id, upper(trim(op)) AS op, changed_at, change_id, doc FROM c
  WHERE upper(trim(op)) = 'DELETE'
     OR (upper(trim(op)) = 'UPSERT' AND json_valid(doc) AND json_type(doc) = 'OBJECT'
         AND json_type(doc->'$._id') IN ('UBIGINT', 'BIGINT') AND CAST(doc->>'$._id' AS BIGINT) = order_id)
),
d AS (SELECT order_id, max((changed_at, change_id)) AS dk FROM a WHERE op = 'DELETE' GROUP BY order_id),
u AS (
  SELECT a.* FROM a LEFT JOIN d USING (order_id)
  WHERE a.op = 'UPSERT' AND (d.dk IS NULL OR (a.changed_at, a.change_id) > d.dk)
),
ids AS (
  SELECT o.order_id FROM o LEFT JOIN d USING (order_id) WHERE d.dk IS NULL
  UNION SELECT order_id FROM u
),
f AS (SELECT order_id,
  {sets}
  FROM u GROUP BY order_id)
SELECT ids.order_id,
  {cols}
FROM ids LEFT JOIN o USING (order_id) LEFT JOIN d USING (order_id) LEFT JOIN f USING (order_id)
"""


ORDER_CHANGES_MERGE_SQL = _merge_sql()

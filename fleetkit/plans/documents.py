"""Order documents: orders as JSON, path filters over them, the decomposed
order change feed and the JSON-lines export.

Documents are built with ``to_json`` over struct columns, so the whole job
stays in whole-stage code; each order document depends on its own row only
(plus a key join to the customer for the rich form), so the work spreads over
the order table's partitions without any grouping. Reading the change feed
uses ``from_json`` with a declared schema (a field of the wrong type becomes
null on its own) and ``json_object_keys`` to tell a readable object from
truncated or non-object text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetkit.functions.clock import hhmm_text
from fleetkit.functions.text import norm_code, priority_label
from fleetkit.session import warehouse_dir
from fleetkit.sources.ingest import distinct_orders
from fleetkit.sources.tables import FleetTables

KEEP_NULLS = {"ignoreNullFields": "false"}
DROP_NULLS = {"ignoreNullFields": "true"}


# ------------------------------------------------------------- flat form
def flat_document(orders: DataFrame) -> DataFrame:
    """One JSON object per order with its ten core fields in camel case; nulls written as JSON null."""
    doc = F.struct(
        F.col("order_id").alias("_id"),
        F.col("order_ref").alias("orderRef"),
        F.date_format("delivery_date", "yyyy-MM-dd").alias("deliveryDate"),
        F.col("status"),
        F.col("priority"),
        F.col("weight_kg").alias("weightKg"),
        F.col("volume_m3").alias("volumeM3"),
        F.col("customer_id").alias("customerId"),
        F.col("depot_id").alias("depotId"),
        F.col("delivery_notes").alias("deliveryNotes"),
    )
    return orders.select("order_id", F.to_json(doc, KEEP_NULLS).alias("doc"))


def order_documents(spark: SparkSession, src: str) -> DataFrame:
    """Flat JSON document of every distinct order."""
    return flat_document(distinct_orders(FleetTables(spark, src).orders))


ORDER_DOCUMENTS_SQL = """
SELECT order_id,
       to_json({'_id': order_id, 'orderRef': order_ref, 'deliveryDate': strftime(delivery_date, '%Y-%m-%d'),
                'status': status, 'priority': priority, 'weightKg': weight_kg, 'volumeM3': volume_m3,
                'customerId': customer_id, 'depotId': depot_id, 'deliveryNotes': delivery_notes}) AS doc
FROM (SELECT DISTINCT * FROM fleet_orders)
"""


# ------------------------------------------------------------- rich form
def rich_document(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Nested order document with a priority label, the customer's contact
    block and a formatted delivery window; null fields are left out."""
    cust = customers.select(
        "customer_id",
        F.struct(
            F.col("customer_name").alias("name"),
            "neighborhood", "city", "address", "contact_phone",
            F.concat(hhmm_text("time_window_open"), F.lit(" - "), hhmm_text("time_window_close")).alias("time_window"),
            "service_minutes",
        ).alias("customer"),
    )
    doc = F.struct(
        "order_id", "order_ref", "status", "priority",
        priority_label("priority").alias("priority_label"),
        F.date_format("delivery_date", "yyyy-MM-dd").alias("delivery_date"),
        "weight_kg", "volume_m3",
        F.coalesce("delivery_notes", F.lit("None")).alias("delivery_notes"),
        "customer",
    )
    return orders.join(cust, "customer_id").select("order_id", F.to_json(doc, DROP_NULLS).alias("doc"))


def order_documents_rich(spark: SparkSession, src: str) -> DataFrame:
    """Rich JSON document of every distinct order whose customer is known."""
    t = FleetTables(spark, src)
    return rich_document(distinct_orders(t.orders), t.customers)


def _hhmm_sql(c: str) -> str:
    return f"lpad(CAST(coalesce({c}, 0) // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST(coalesce({c}, 0) % 100 AS VARCHAR), 2, '0')"


ORDER_DOCUMENTS_RICH_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM fleet_orders),
d AS (
  SELECT o.order_id,
         json_object('order_id', o.order_id, 'order_ref', o.order_ref, 'status', o.status, 'priority', o.priority,
           'priority_label', CASE o.priority WHEN 1 THEN 'URGENT' WHEN 2 THEN 'HIGH' ELSE 'NORMAL' END,
           'delivery_date', strftime(o.delivery_date, '%Y-%m-%d'), 'weight_kg', o.weight_kg, 'volume_m3', o.volume_m3,
           'delivery_notes', coalesce(o.delivery_notes, 'None'),
           'customer', json_object('name', c.customer_name, 'neighborhood', c.neighborhood, 'city', c.city,
               'address', c.address, 'contact_phone', c.contact_phone,
               'time_window', {_hhmm_sql('c.time_window_open')} || ' - ' || {_hhmm_sql('c.time_window_close')},
               'service_minutes', c.service_minutes)) AS j
  FROM o JOIN fleet_customers c USING (customer_id)
)
SELECT order_id, json_merge_patch('{{}}', j) AS doc FROM d
"""


# ------------------------------------------------------------ path filter
def filter_by_path(docs: DataFrame, conditions: dict[str, object], first: int | None = None,
                   order_path: str = "$._id") -> DataFrame:
    """Documents whose JSON path values equal the given values (compared as
    text), optionally only the ``first`` few by ``order_path`` (a top-k, not a
    sort of the whole set)."""
    keep = F.lit(True)
    for path, value in conditions.items():
        keep = keep & (F.get_json_object("doc", path) == F.lit(str(value)))
    out = docs.filter(keep)
    if first is not None:
        out = out.orderBy(F.get_json_object("doc", order_path).cast("long")).limit(first)
    return out


def _pretty(doc: Column, schema: T.StructType) -> Column:
    return F.to_json(F.from_json(doc, schema), {"pretty": "true", "ignoreNullFields": "false"})


FLAT_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("orderRef", T.StringType()),
    T.StructField("deliveryDate", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("weightKg", T.DecimalType(8, 2)),
    T.StructField("volumeM3", T.DecimalType(6, 3)),
    T.StructField("customerId", T.LongType()),
    T.StructField("depotId", T.LongType()),
    T.StructField("deliveryNotes", T.StringType()),
])


def documents_by_path(spark: SparkSession, src: str, status: str = "ASSIGNED", priority: int = 1,
                      first: int = 3) -> DataFrame:
    """The first ``first`` order documents (by id) with the given status and priority, pretty printed."""
    docs = order_documents(spark, src)
    out = filter_by_path(docs, {"$.status": status, "$.priority": priority}, first=first)
    return out.select("order_id", _pretty(F.col("doc"), FLAT_DOC_SCHEMA).alias("doc"))


DOCUMENTS_BY_PATH_SQL = f"""
WITH docs AS ({ORDER_DOCUMENTS_SQL})
SELECT order_id, doc FROM docs
WHERE doc->>'$.status' = 'ASSIGNED' AND (doc->>'$.priority') = '1'
ORDER BY CAST(doc->>'$._id' AS BIGINT) LIMIT 3
"""


# ------------------------------------------------------- change documents
CHANGE_DOC_SCHEMA = T.StructType([
    T.StructField("_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("weight_kg", T.StringType()),       # raw number text, cast exactly later
    T.StructField("delivery_date", T.StringType()),
    T.StructField("delivery_notes", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("volume_m3", T.StringType()),
    T.StructField("driver", T.StructType([T.StructField("code", T.StringType())])),
])

CHANGE_FIELDS = ["status", "priority", "weight_kg", "delivery_date", "delivery_notes", "customer_id", "volume_m3"]


def parse_change_doc(doc: str = "doc") -> dict[str, Column]:
    """Typed columns of an order change document.

    ``doc_valid``: the text is a JSON object whose ``_id`` (exact case) holds
    an integer. ``keys``: the keys present in the object (null when the text
    is not an object), which tells an absent field from a JSON null.
    """
    p = F.from_json(F.col(doc), CHANGE_DOC_SCHEMA)
    keys = F.json_object_keys(F.col(doc))
    valid = keys.isNotNull() & p["_id"].isNotNull()
    date_text = p["delivery_date"]
    return {
        "doc_valid": F.coalesce(valid, F.lit(False)),
        "keys": keys,
        "doc_id": p["_id"],
        "status": p["status"],
        "priority": p["priority"],
        "weight_kg": p["weight_kg"].try_cast("decimal(38,10)"),
        "delivery_date": F.when(date_text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_text, "yyyy-MM-dd")),
        "delivery_notes": p["delivery_notes"],
        "customer_id": p["customer_id"],
        "volume_m3": p["volume_m3"].try_cast("decimal(38,10)"),
        "driver_code": p["driver"]["code"],
    }


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id (repeated messages are verbatim copies)."""
    return changes.dropDuplicates(["change_id"])


DECOMPOSED_COLUMNS = ["change_id", "order_id", "op", "changed_at", "received_at", "doc_valid", "doc_id", "status",
                      "priority", "weight_kg", "delivery_date", "delivery_notes", "customer_id", "volume_m3",
                      "driver_code"]


def decompose_changes(changes: DataFrame) -> DataFrame:
    f = parse_change_doc()
    valid = f["doc_valid"]
    typed = {
        "weight_kg": f["weight_kg"].cast("double"),
        "volume_m3": f["volume_m3"].cast("double"),
    }
    cols = [
        F.col("change_id"), F.col("order_id"), norm_code("op").alias("op"), F.col("changed_at"),
        F.col("received_at"), valid.alias("doc_valid"), F.when(valid, f["doc_id"]).alias("doc_id"),
    ]
    for name in ["status", "priority", "weight_kg", "delivery_date", "delivery_notes", "customer_id", "volume_m3",
                 "driver_code"]:
        cols.append(F.when(valid, typed.get(name, f[name])).alias(name))
    return distinct_changes(changes).select(*cols)


def order_changes_decompose(spark: SparkSession, src: str) -> DataFrame:
    """Each distinct order change with its document split into typed columns."""
    return decompose_changes(FleetTables(spark, src).order_changes)


ORDER_CHANGES_DECOMPOSE_SQL = """
WITH c AS (SELECT DISTINCT * FROM fleet_order_changes),
p AS (
  SELECT *, CASE WHEN json_valid(doc) AND json_type(doc) = 'OBJECT'
                      AND json_type(doc->'$._id') IN ('UBIGINT', 'BIGINT') THEN true ELSE false END AS ok
  FROM c
)
SELECT change_id, order_id, upper(trim(op)) AS op, changed_at, received_at, ok AS doc_valid,
       CASE WHEN ok THEN CAST(doc->>'$._id' AS BIGINT) END AS doc_id,
       CASE WHEN ok AND json_type(doc->'$.status') <> 'NULL' THEN doc->>'$.status' END AS status,
       CASE WHEN ok AND json_type(doc->'$.priority') IN ('UBIGINT', 'BIGINT') THEN CAST(doc->>'$.priority' AS INTEGER) END AS priority,
       CASE WHEN ok AND json_type(doc->'$.weight_kg') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(doc->>'$.weight_kg' AS DOUBLE) END AS weight_kg,
       CASE WHEN ok AND regexp_matches(doc->>'$.delivery_date', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN try_strptime(doc->>'$.delivery_date', '%Y-%m-%d')::DATE END AS delivery_date,
       CASE WHEN ok AND json_type(doc->'$.delivery_notes') <> 'NULL' THEN doc->>'$.delivery_notes' END AS delivery_notes,
       CASE WHEN ok AND json_type(doc->'$.customer_id') IN ('UBIGINT', 'BIGINT') THEN CAST(doc->>'$.customer_id' AS BIGINT) END AS customer_id,
       CASE WHEN ok AND json_type(doc->'$.volume_m3') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(doc->>'$.volume_m3' AS DOUBLE) END AS volume_m3,
       CASE WHEN ok AND json_type(doc->'$.driver.code') <> 'NULL' THEN doc->>'$.driver.code' END AS driver_code
FROM p
"""


# ----------------------------------------------------------------- export
def export_documents(docs: DataFrame, path: str) -> str:
    """Write documents as JSON lines (one object per line), replacing any earlier export at ``path``."""
    docs.select("doc").write.mode("overwrite").text(path)
    return path


def export_by_date(docs: DataFrame, path: str) -> str:
    """Write documents as JSON lines in a folder per delivery date, replacing only the dates present."""
    (docs.select("doc", "delivery_date").hint("rebalance", "delivery_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("delivery_date").text(path))
    return path


def order_document_export(spark: SparkSession, src: str, out: str | None = None) -> DataFrame:
    """Export the rich order documents to ``<out>/order_documents`` and return them."""
    docs = order_documents_rich(spark, src)
    export_documents(docs, os.path.join(out or warehouse_dir(spark), "order_documents"))
    return docs

"""The order change merge against DuckDB applying the same rules, and the
batch form against the one-shot form: any split of the feed, applied batch
by batch with a batch applied twice, gives the same snapshot."""

from __future__ import annotations

import os

import pytest

from fleet_data import assert_same, data_root, duck_for
from fleetkit.plans import changes as C
from fleetkit.sources.tables import FleetTables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_merge_matches_sql(spark, folder):
    src = os.path.join(data_root(), folder)
    actual = C.order_changes_merge(spark, src).toPandas()
    assert_same(C.merged_orders(spark, src).toPandas(), actual, ["order_id"])
    expected = duck_for(src).execute(C.ORDER_CHANGES_MERGE_SQL).df()
    assert_same(actual, expected, ["order_id"])


def test_batches_and_reruns_give_the_same_snapshot(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    t = FleetTables(spark, src)
    parts = t.order_changes.randomSplit([1.0, 1.0, 1.0], seed=11)
    out = str(tmp_path)
    for p in [parts[2], parts[0], parts[1], parts[0]]:
        C.apply_change_batch(spark, p.cache(), out, orders=t.orders)
    batched = spark.read.parquet(os.path.join(out, "orders_merged")).toPandas()
    whole = C.merged_orders(spark, src).toPandas()
    assert_same(batched, whole, ["order_id"])
    rejected = spark.read.parquet(os.path.join(out, "order_changes_rejected"))
    assert set(r["reason"] for r in rejected.select("reason").distinct().collect()) <= {
        "unknown_op", "invalid_doc", "id_mismatch"}


def test_rerun_takes_in_new_orders(spark, tmp_path):
    """The extract grows between two runs over the same changes: the snapshot equals merging everything at once."""
    t = FleetTables(spark, os.path.join(data_root(), "sf0.001"))
    some = t.orders.filter("order_id % 3 != 0")
    C.apply_change_batch(spark, t.order_changes, str(tmp_path), orders=some)
    second = C.apply_change_batch(spark, t.order_changes, str(tmp_path), orders=t.orders).toPandas()
    assert_same(second, C.merge_changes(t.orders, t.order_changes).toPandas(), ["order_id"])


def test_delete_then_upsert_recreates_with_only_named_columns(spark):
    # Made-up rows for this test: order 1 is deleted, then re-created by a partial upsert.
    orders = spark.createDataFrame(
        [(1, 10, 7, "R1", None, None, None, None, 3, "PENDING", "note", "{}")],
        C.ORDERS,
    )
    changes = spark.createDataFrame(
        [(100, 1, "DELETE", "2026-01-01 10:00:00", "2026-01-01 10:00:00", "s", None),
         (101, 1, " upsert", "2026-01-01 11:00:00", "2026-01-01 11:00:00", "s", '{"_id": 1, "status": "NEW", "weight_kg": 1.005}'),
         (102, 1, "MERGE", "2026-01-01 12:00:00", "2026-01-01 12:00:00", "s", '{"_id": 1, "status": "X"}'),
         (103, 2, "UPSERT", "2026-01-01 12:00:00", "2026-01-01 12:00:00", "s", '{"_id": 3, "status": "X"}')],
        "change_id long, order_id long, op string, changed_at string, received_at string, source string, doc string",
    ).selectExpr("change_id", "order_id", "op", "timestamp(changed_at) AS changed_at",
                 "timestamp(received_at) AS received_at", "source", "doc")
    rows = C.merge_changes(orders, changes).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["order_id"], r["status"], str(r["weight_kg"]), r["customer_id"], r["delivery_notes"]) == (
        1, "NEW", "1.01", None, None)

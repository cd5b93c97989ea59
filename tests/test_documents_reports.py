"""Order documents, reports and data-quality rules against DuckDB running
the plain-SQL statement of each result over the same Parquet tables
(the small copy with nulls and repeated keys, and the 0.01 scale tables).
JSON documents are compared parsed, so key order and number spelling don't
matter."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from fleet_data import assert_same, data_root, duck_for
from fleetkit.plans import documents as D
from fleetkit.plans import quality as Q
from fleetkit.plans import reports as R

CASES = {
    "order_documents": (D.order_documents, D.ORDER_DOCUMENTS_SQL, ["order_id"]),
    "order_documents_rich": (D.order_documents_rich, D.ORDER_DOCUMENTS_RICH_SQL, ["order_id"]),
    "documents_by_path": (D.documents_by_path, D.DOCUMENTS_BY_PATH_SQL, ["order_id"]),
    "order_changes_decompose": (D.order_changes_decompose, D.ORDER_CHANGES_DECOMPOSE_SQL, ["change_id"]),
    "fleet_overview_by_depot": (R.fleet_overview_by_depot, R.FLEET_OVERVIEW_BY_DEPOT_SQL, ["depot_id"]),
    "order_summary_by_priority": (R.order_summary_by_priority, R.ORDER_SUMMARY_BY_PRIORITY_SQL,
                                  ["delivery_date", "priority"]),
    "dq_violations": (Q.dq_violations, Q.DQ_VIOLATIONS_SQL, ["table_name", "row_key", "rule"]),
}

FOLDERS = ["odd", "sf0.01"]


def _parsed(doc):
    if doc is None:
        return None
    return json.dumps(json.loads(doc, parse_float=lambda t: Decimal(t).normalize()), sort_keys=True, default=str)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    src = os.path.join(data_root(), folder)
    query, sql, key = CASES[name]
    actual = query(spark, src).toPandas()
    expected = duck_for(src).execute(sql).df()
    if "doc" in actual.columns:
        actual["doc"] = actual["doc"].map(_parsed)
        expected["doc"] = expected["doc"].map(_parsed)
    assert_same(actual, expected, key)


def test_documents_by_path_is_pretty_printed(spark):
    src = os.path.join(data_root(), "sf0.01")
    docs = D.documents_by_path(spark, src).collect()
    assert docs, "sf0.01 holds assigned urgent orders"
    assert all("\n  " in r["doc"] for r in docs)


def test_export_replaces_earlier_collection(spark, tmp_path):
    src = os.path.join(data_root(), "odd")
    out = str(tmp_path)
    first = D.order_document_export(spark, src, out)
    D.order_document_export(spark, src, out)
    lines = spark.read.text(os.path.join(out, "order_documents")).collect()
    ids = [json.loads(r["value"])["order_id"] for r in lines]
    assert len(ids) == len(set(ids)) == first.count()

"""Quarantined orders that wait for their customers. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from pyspark.sql import functions as F

from brewline.operators.orders import HEAD_COLUMNS
from brewline.plans.order_retries import check_orders, retry_orders, retry_quarantined_orders
from brewline.plans.order_reports import quarantine_orders
from brewline.sources.versions import VersionedTables


def test_orders_are_accepted_once_their_customer_is_loaded(spark, tmp_path):
    spark.createDataFrame([(1, "Ann", "1", dt.datetime(2026, 1, 1))], "id long, name string, phone_number string, updated_at timestamp_ntz").write.parquet(
        str(tmp_path / "members"))
    heads = [(key, dt.datetime(2026, 2, 1), store, customer, 1, 1, None) for key, store, customer in [
        ("known", 1, 1), ("waits", 1, 2), ("unknown", 1, 3), ("no store", 9, 2)]]
    landing = [(n, "export/customers_1.csv", n, text) for n, text in enumerate(
        ["id,name,phone_number,updated_at", "2,Bob,22,2026-01-01 00:00:00", "1,Ann,1,2026-01-01 00:00:00"], 1)]
    one = spark.createDataFrame([(1,)], "id long")
    data = SimpleNamespace(
        members=spark.read.parquet(str(tmp_path / "members")), shops=one, pay_methods=one, products=spark.createDataFrame([("tea",)], "id string"),
        heads=spark.createDataFrame(heads, "id string, timestamp timestamp_ntz, store_id long, customer_id long, payment_method_id long, num_product int, status string"),
        lines=spark.createDataFrame([(h[0], "tea", 1, 0, 5, False) for h in heads for _ in range(2)],
                                    "order_id string, product_id string, quantity int, discount_percent int, subtotal int, is_suggestion boolean"),
        landing=spark.createDataFrame(landing, "line_id long, path string, line_no int, line string"))
    tables = VersionedTables(spark, str(tmp_path / "tables"))

    def stored():
        return {name: sorted(r[0] for r in tables.read(name).select(key).collect()) for name, key in (
            ("customers", "id"), ("orders", "id"), ("order_details", "order_id"), ("quarantined_orders", "id"), ("quarantined_lines", "order_id"))}

    first = {r.order_id: r.reasons for r in check_orders(tables, data).collect()}
    assert first == {"known": [], "waits": ["fk_customer"], "unknown": ["fk_customer"], "no store": ["fk_customer", "fk_store"]}
    second = {r.order_id: r.reasons for r in retry_orders(tables, data).collect()}
    assert second == {"waits": [], "unknown": ["fk_customer"], "no store": ["fk_store"]}
    after = stored()
    assert after == {"customers": [1, 2], "orders": ["known", "waits"], "order_details": ["known"] * 2 + ["waits"] * 2,
                     "quarantined_orders": ["no store", "unknown"], "quarantined_lines": ["no store"] * 2 + ["unknown"] * 2}
    assert set(HEAD_COLUMNS) <= set(tables.read("quarantined_orders").columns)
    assert retry_orders(tables, data).filter(F.size("reasons") == 0).isEmpty() and stored() == after


def test_stored_orders(spark, sf0001):
    rows = retry_quarantined_orders(spark, sf0001).collect()
    assert {r.order_id: r.reasons_before for r in rows} == {r.order_id: r.reasons for r in quarantine_orders(spark, sf0001).collect()}
    assert all(set(r.reasons_before) - set(r.reasons_after) <= {"fk_customer"} and r.accepted == (not r.reasons_after) for r in rows)

"""Sales tied to the versions of their time, and daily revenue restated. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from brewline.functions.timefns import ltz_epoch_millis
from brewline.operators import cdc
from brewline.plans.change_feed_jobs import store_hourly_revenue
from brewline.plans.change_feed_sql import RESTATED_DAYS, SALES_LINES
from brewline.plans.restated_revenue import restate_closed_days, restate_days
from brewline.plans.sales_mart import build_sales_mart, write_mart
from oracle import assert_same
from test_cdc import Feed

DAY = 86_400_000
START = 1767225600000  # 2026-01-01; the feed helper's time at log position 0


def order(key, at, store=1, customer=7):
    return {"id": key, "timestamp": at, "store_id": store, "customer_id": customer, "payment_method_id": 1, "num_product": 1, "status": "NEW"}


def line(key, subtotal=100, product="tea"):
    return {"order_id": key, "product_id": product, "quantity": 1, "discount_percent": 0, "subtotal": subtotal, "is_suggestion": 0}


def test_lines_name_the_versions_of_their_time(spark, tmp_path):
    feed = Feed()
    tea = {"id": "tea", "name": "Tea", "category_id": 1, "unit_price": 5, "updated_at": 1}
    feed.add("products", {"id": "tea"}, "c", None, tea, pos=100)
    feed.add("products", {"id": "tea"}, "u", tea, {**tea, "updated_at": 2}, pos=200)  # no new version
    feed.add("products", {"id": "tea"}, "u", tea, {**tea, "unit_price": 6}, pos=300)
    feed.add("products", {"id": "tea"}, "d", {**tea, "unit_price": 6}, None, pos=400)
    feed.add("products", {"id": "tea"}, "c", None, {**tea, "unit_price": 6}, pos=500)
    feed.rows.append(feed.rows[0])  # delivered again
    for n, at in enumerate([50, 100, 299, 300, 450, 900]):
        feed.add("orders", {"id": str(n)}, "c", None, order(str(n), START + at), pos=1000 + n)
        feed.add("order_details", {}, "c", None, line(str(n)), pos=2000 + n)
    feed.add("order_details", {}, "c", None, line("5"), pos=2100)  # an identical line
    feed.add("order_details", {}, "c", None, line("nobody's"), pos=2101)
    rows = write_mart(cdc.shop_changes(feed.df(spark)), str(tmp_path)).orderBy("order_id").collect()
    first = dt.datetime(2026, 1, 1)
    assert [(r.order_id, (r.product_from - first) // dt.timedelta(milliseconds=1)) for r in rows] == [
        ("0", 100), ("1", 100), ("2", 100), ("3", 300), ("4", 300), ("5", 500), ("5", 500)]
    assert {(r.customer_from, r.store_from) for r in rows} == {(None, None)}
    assert spark.read.parquet(str(tmp_path / "product_versions")).count() == 3


def test_a_day_is_restated(spark):
    feed, arrived = Feed(), []

    def add(table, op, before, after, day):
        feed.add(table, {}, op, before, after, pos=len(arrived) + 1)
        arrived.append(START + int(day * DAY))

    for key in ("kept", "gone", "moved", "late line"):
        add("orders", "c", None, order(key, START), 0.1)
        add("order_details", "c", None, line(key), 1 if key == "late line" else 0.2)  # at midnight the day has closed
    add("orders", "d", order("gone", START), None, 1.5)
    add("orders", "u", order("moved", START), order("moved", START + DAY, store=2), 1.2)
    add("order_details", "u", line("kept"), line("kept", 70), 3)
    add("orders", "c", None, order("late", START), 2)
    add("orders", "c", None, order("no time", None), 0.3)
    feed.rows += feed.rows  # delivered again, much later
    arrived += [START + 9 * DAY] * len(arrived)
    rows = [(*r[:5], dt.datetime.fromtimestamp(at / 1000, dt.timezone.utc), r[6]) for r, at in zip(feed.rows, arrived)]
    changes = cdc.shop_changes(spark.createDataFrame(rows, feed.df(spark).schema)).withColumn("arrived", ltz_epoch_millis("timestamp"))
    assert {tuple(r) for r in restate_days(changes).collect()} == {
        (1, dt.date(2026, 1, 1), 4, 300, 3, 170), (2, dt.date(2026, 1, 2), 1, 100, 1, 100)}


def test_a_day_closed_before_a_new_snapshot_keeps_its_lines(spark):
    feed = Feed()
    feed.add("orders", {}, "c", None, order("a", START), pos=1)
    feed.add("order_details", {}, "c", None, line("a"), pos=2)
    feed.add("order_details", {}, "r", None, line("a", 40), pos=3)
    changes = cdc.shop_changes(feed.df(spark)).withColumn("arrived", F.lit(START) + F.when(F.col("op") == "r", DAY).otherwise(0))
    assert [tuple(r) for r in restate_days(changes).collect()] == [(1, dt.date(2026, 1, 1), 1, 100, 1, 40)]


def test_stored_feed(spark, sf0001, sf001):
    assert_same(build_sales_mart(spark, sf0001), SALES_LINES, sf0001)
    days = restate_closed_days(spark, sf001)
    assert_same(days, RESTATED_DAYS, sf001)
    hourly = store_hourly_revenue(spark, sf001).groupBy("store_id", F.to_date("hour_start").alias("order_date")).agg(F.sum("orders"), F.sum("revenue"))
    final = days.filter("orders_final > 0").select("store_id", "order_date", "orders_final", "revenue_final")
    assert hourly.exceptAll(final).isEmpty() and final.exceptAll(hourly).isEmpty()

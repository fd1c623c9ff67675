"""Order tables that a second snapshot renews. All records are made up for the tests."""

from __future__ import annotations

import random

from brewline.plans.change_feed_sql import RENEWED_ORDERS
from brewline.streaming.order_mirror import OrderMirror, renew_order_mirror
from oracle import assert_same
from test_cdc import Feed
from test_restated_sales import START, line, order


def test_a_snapshot_replaces_rows_that_vanished_unseen(spark, tmp_path):
    feed, root, folder = Feed(), str(tmp_path / "mirror"), str(tmp_path / "feed")

    def deliver(rows):
        spark.createDataFrame(rows, feed.df(spark).schema).coalesce(1).write.mode("append").parquet(folder)

    def state():
        mirror = OrderMirror(spark, root)  # a new object each time, as after a restart
        mirror.run(folder)
        return {r.id: (r.lines, r.subtotal) for r in mirror.summary().collect()}

    for n, key in enumerate(["stays", "vanishes", "deleted"]):
        feed.add("orders", {}, "c", None, order(key, START), pos=10 + n)
        feed.add("order_details", {}, "c", None, line(key), pos=20 + n)
    feed.add("orders", {}, "d", order("deleted", START), None, pos=30)
    old = list(feed.rows)
    deliver(old[:4])
    assert state() == {"stays": (1, 100), "vanishes": (1, 100)}
    deliver(old[4:] + old[:3])
    assert state() == {"stays": (1, 100), "vanishes": (1, 100)}

    before = len(feed.rows)
    feed.add("orders", {}, "r", None, order("stays", START), pos=50)
    for _ in range(2):
        feed.add("order_details", {}, "r", None, line("stays", 60), pos=50)  # two equal lines
    deliver(feed.rows[before:])
    assert state() == {"stays": (1, 100), "vanishes": (1, 100)}  # more of the snapshot may follow

    before = len(feed.rows)
    feed.add("order_details", {}, "c", None, line("stays", 5), pos=60)
    feed.add("orders", {}, "c", None, order("no lines", START), pos=61)
    deliver(feed.rows[before:] + random.Random(3).sample(old, len(old)))
    assert state() == {"stays": (3, 125), "no lines": (0, 0)}
    versions = OrderMirror(spark, root).tables.versions()
    deliver(feed.rows[before:])
    assert state() == {"stays": (3, 125), "no lines": (0, 0)}
    assert len(OrderMirror(spark, root).tables.versions()) == len(versions) + 1
    OrderMirror(spark, root).run(folder)  # nothing new
    assert len(OrderMirror(spark, root).tables.versions()) == len(versions) + 1


def test_stored_feeds(spark, sf001):
    assert_same(renew_order_mirror(spark, sf001), RENEWED_ORDERS, sf001)

"""Sketch-based reports stay within their stated error against exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from brewline.functions.timefns import round_to_second
from brewline.plans import order_jobs as jobs
from brewline.plans.order_reports import verdict_for


def test_distinct_customers_within_error(spark, sf001):
    heads = verdict_for(spark, sf001).accepted_heads
    month = F.trunc(F.to_date(round_to_second("timestamp")), "month")
    exact = {(r.store_id, r.month): r.n for r in heads.groupBy("store_id", month.alias("month"))
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    got = {(r.store_id, r.month): r.customers
           for r in jobs.approx_distinct_customers_per_store(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= max(0.05 * n, 2) for k, n in exact.items())


def test_quantiles_within_rank_error(spark, sf001):
    heads = verdict_for(spark, sf001).accepted_heads.filter("n_lines > 0")
    values = {}
    for r in heads.select("store_id", "revenue").collect():
        values.setdefault(r.store_id, []).append(r.revenue)
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        vals = values[r.store_id]
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_heavy_customers(spark, sf001):
    heads = verdict_for(spark, sf001).accepted_heads
    n = heads.count()
    exact = {r.customer_id: r["count"] for r in heads.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.orders for r in jobs.approx_heavy_customers(spark, sf001).collect()}
    assert all(c in got for c, k in exact.items() if k >= 0.01 * n)
    assert all(exact[c] >= 0.005 * n and abs(got[c] - exact[c]) <= 0.001 * n for c in got)


def test_sample_is_repeatable_and_sized(spark, sf001):
    heads = verdict_for(spark, sf001).accepted_heads
    n = heads.count()
    a = {r.id for r in jobs.sample_orders_per_store(spark, sf001, seed=3).collect()}
    b = {r.id for r in jobs.sample_orders_per_store(spark, sf001, seed=3).collect()}
    assert a == b
    assert abs(len(a) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5

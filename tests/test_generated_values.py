"""Values that the generators, the load stamp and the database round trip must give."""

from __future__ import annotations

import collections
import datetime as dt
import math

from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.operators import sampling as smp
from brewline.plans import generators as gen
from brewline.plans import order_jobs


def evenly(counts, values, n):
    p = 1 / len(values)
    return set(counts) == set(values) and all(abs(c / n - p) <= 4 * math.sqrt(p * (1 - p) / n) for c in counts.values())


def test_the_load_time_replaces_stored_ones(spark, sf0001):
    before = ShopData(spark, sf0001).products
    after = order_jobs.stamp_load_time(spark, sf0001, dt.datetime(2026, 3, 4, 5, 6, 7, 999_999))
    assert {r.updated_at for r in after.collect()} == {dt.datetime(2026, 3, 4, 5, 6, 7)}
    same = [c for c in after.columns if c != "updated_at"]
    assert sorted(after.select(same).collect()) == sorted(before.select(same).collect())


def test_keys_are_even_and_reach_both_bounds(spark):
    n = 400_000
    keys = gen.draw_keys(spark.range(n).select(F.col("id").cast("string").alias("id")), "id", 42).cache()
    for column, bounds in (("store_id", gen.STORE_IDS), ("payment_method_id", gen.PAYMENT_METHOD_IDS), ("house_no", gen.HOUSE_NUMBERS)):
        counts = {r[0]: r[1] for r in keys.groupBy(column).count().collect()}
        assert (min(counts), max(counts)) == bounds and len(counts) == bounds[1]
        expected = n / bounds[1]
        assert sum((c - expected) ** 2 / expected for c in counts.values()) < bounds[1] + 5 * math.sqrt(2 * bounds[1])
    low, high, mean = keys.agg(F.min("customer_id"), F.max("customer_id"), F.avg("customer_id")).first()
    first, last = gen.CUSTOMER_IDS
    assert first <= low < 100 and last - 100 < high <= last and abs(mean - last / 2) < 4 * last / math.sqrt(12 * n)


def test_store_names_and_addresses(spark, sf0001):
    shops = {r.id: r for r in ShopData(spark, sf0001).shops.collect()}
    made = gen.compose_strings(spark, sf0001, "Some Brand").collect()
    assert len(made) == len(shops)
    assert all((r.address, r.store_name) == (shops[r.id].address, f"Some Brand {shops[r.id].district}") for r in made)


def test_given_names_and_phone_numbers(spark):
    rows = gen.contacts(spark.range(30_000), "id", 7, ["Ann", "Bob", "Eve"]).collect()
    assert evenly(collections.Counter(r.name for r in rows), ["Ann", "Bob", "Eve"], len(rows))
    for place in range(9):
        assert evenly(collections.Counter(r.phone_number[place] for r in rows), "0123456789", len(rows))


def test_times_reach_both_bounds(spark, sf0001):
    start, end = "2026-01-01 23:59:58", "2026-01-02 00:00:01"
    days = spark.range(4000)
    for include_end, seconds in ((True, 4), (False, 3)):
        got = collections.Counter(r.t for r in days.select(smp.seconds_between(1, "t", "id", start, end, include_end).alias("t")).collect())
        assert evenly(got, [dt.datetime(2026, 1, 1, 23, 59, 58) + dt.timedelta(seconds=s) for s in range(seconds)], 4000)
    rows = gen.timestamp_between(spark, sf0001).collect()
    assert all(r.ts_text == str(r.ts) and gen.START <= r.ts_text <= gen.END for r in rows)


def test_new_customers_follow_the_stored_ones(spark, sf0001):
    members = ShopData(spark, sf0001).members.select("id", "name", "phone_number", "updated_at")
    n = 3000
    rows = gen.synthesize_customers(spark, sf0001, n=n)
    made = rows.filter(F.col("id") > gen.CUSTOMER_ID_OFFSET).collect()
    assert sorted(r.id for r in made) == list(range(gen.CUSTOMER_ID_OFFSET + 1, gen.CUSTOMER_ID_OFFSET + n + 1))
    assert evenly(collections.Counter(r.tier for r in made), gen.TIERS, n)
    old = rows.filter(F.col("id") <= gen.CUSTOMER_ID_OFFSET)
    assert old.filter("tier is not null").isEmpty() and old.drop("tier").exceptAll(members).isEmpty() and old.count() == members.count()


def test_all_rows_go_to_the_database_and_back(spark, sf0001):
    data = ShopData(spark, sf0001)
    want = {"store": data.shops, "payment_method": data.pay_methods, "product_category": data.categories, "products": data.products,
            "customers": data.members}
    got = [tuple(r) for r in order_jobs.jdbc_table_io(spark, sf0001).collect()]
    assert sorted(got) == sorted((name, df.count(), df.count()) for name, df in want.items())

"""Whole-order validation and order operators on hand-made orders."""

from __future__ import annotations

import datetime as dt


from brewline.catalog import ORDER_DETAILS
from brewline.functions.timefns import round_to_second
from brewline.operators import constraints as cons
from brewline.operators.orders import count_order_lines, price_lines, validate_orders

HEAD = ("id string, timestamp timestamp_ntz, store_id bigint, customer_id bigint, "
        "payment_method_id bigint, num_product int, status string")
LINE = ("order_id string, product_id string, quantity int, discount_percent int, "
        "subtotal int, is_suggestion boolean")
T = dt.datetime(2026, 1, 5, 10, 0, 0)


def dims(spark):
    shops = spark.createDataFrame([(1,), (2,)], "id bigint")
    members = spark.createDataFrame([(1,), (7,)], "id bigint")
    pays = spark.createDataFrame([(1,)], "id bigint")
    products = spark.createDataFrame([("BR01", 100), ("TE01", 50)], "id string, unit_price int")
    return shops, members, pays, products


def test_each_rule_rejects_the_whole_order(spark):
    heads = spark.createDataFrame([
        ("ok", T, 1, 1, 1, 2, None),
        ("ok", T, 1, 1, 1, 2, None),            # identical repeat counts once
        ("unknown_customer", T, 1, 99, 1, 1, None),
        ("bad_line", T, 1, 1, 1, 3, None),
        ("conflict", T, 1, 1, 1, 1, None),
        ("conflict", T, 2, 1, 1, 1, None),
        ("null_store", T, None, 1, 1, 1, None),
        ("no_lines", T, 2, 7, 1, 1, "DONE"),
    ], HEAD)
    lines = spark.createDataFrame([
        ("ok", "BR01", 1, 0, 100, False), ("ok", "BR01", 1, 0, 100, False),
        ("unknown_customer", "BR01", 1, 0, 100, False),
        ("bad_line", "BR01", 1, 0, 100, False), ("bad_line", "XX01", 1, 0, 1, False),
        ("bad_line", "br01 ", 1, 0, 1, None),
        ("orphan", "BR01", 1, 0, 100, False),
    ], LINE)
    v = validate_orders(heads, lines, *dims(spark))
    rejected = {r.order_id: (r.reasons, r.n_heads, r.n_lines) for r in v.rejected.collect()}
    assert rejected == {
        "unknown_customer": (["fk_customer"], 1, 1),
        "bad_line": (["fk_product", "line_null_is_suggestion"], 1, 3),
        "conflict": (["pk_conflict"], 2, 0),
        "null_store": (["null_store_id"], 1, 0),
        "orphan": (["no_header"], 0, 1),
    }
    accepted = {r.id: r.n_lines for r in v.accepted_heads.collect()}
    assert accepted == {"ok": 2, "no_lines": 0}
    assert v.accepted_lines.count() == 2
    assert v.rejected_lines.count() == 5


def test_empty_input_gives_empty_output_with_schema(spark):
    heads = spark.createDataFrame([], HEAD)
    lines = spark.createDataFrame([], LINE)
    v = validate_orders(heads, lines, *dims(spark))
    assert v.accepted_heads.count() == 0 and v.rejected.count() == 0
    assert "reasons" in v.rejected.columns


def test_price_and_count_lines(spark):
    lines = spark.createDataFrame([
        ("o1", "BR01", 2, 0, 1, False), ("o1", "BR01", 2, 0, 1, False),
        ("o1", "TE01", None, 0, 1, False), ("o2", "br01 ", 1, 0, 1, False),
        ("o3", "TE01", 2_000_000_000, 0, 1, False)], LINE)
    _, _, _, products = dims(spark)
    priced = {(r.order_id, r.product_id, r.quantity): r.subtotal
              for r in price_lines(lines, products).collect()}
    assert priced[("o1", "BR01", 2)] == 200
    assert priced[("o1", "TE01", None)] is None
    assert ("o2", "br01 ", 1) not in priced
    assert priced[("o3", "TE01", 2_000_000_000)] == 100_000_000_000
    counts = {r.order_id: (r.num_product, r.units, r.distinct_products)
              for r in count_order_lines(lines).collect()}
    assert counts["o1"] == (3, 4, 2)


def test_round_half_up_without_zone_shift(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2025, 12, 31, 23, 59, 59, 500000),),
                                    (dt.datetime(2025, 12, 31, 23, 59, 59, 499999),)],
                                   "t timestamp_ntz")
        got = [r.r for r in df.select(round_to_second("t").alias("r")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [dt.datetime(2026, 1, 1), dt.datetime(2025, 12, 31, 23, 59, 59)]


def test_defaults_fill_absent_columns_only(spark):
    absent = spark.createDataFrame([("o1", "BR01", 1, 100)],
                                   "order_id string, product_id string, quantity int, subtotal int")
    filled = cons.apply_defaults(absent, ORDER_DETAILS).first()
    assert filled.discount_percent == 0 and filled.is_suggestion is False
    explicit = spark.createDataFrame([("o1", "BR01", 1, None, 100, None)], LINE)
    kept = cons.apply_defaults(explicit, ORDER_DETAILS).first()
    assert kept.discount_percent is None and kept.is_suggestion is None


def test_cascade_and_restrict(spark):
    lines = spark.createDataFrame([("o1", "A", 1, 0, 1, False), ("o1", "B", 1, 0, 1, False),
                                   ("o2", "A", 1, 0, 1, False), ("o3", "C", 1, 0, 1, False)], LINE)
    left = cons.delete_cascade(lines, spark.createDataFrame([("o1",)], "id string"), "order_id")
    left = cons.delete_cascade(left, spark.createDataFrame([("A",)], "id string"), "product_id")
    assert [r.order_id for r in left.collect()] == ["o3"]
    heads = spark.createDataFrame([("o1", T, 1, 1, 1, 1, None)], HEAD)
    report = {r.id: (r.n_children, r.blocked) for r in cons.delete_restrict(
        spark.createDataFrame([(1,), (2,)], "id bigint"), heads, "store_id", "store").collect()}
    assert report == {1: (1, True), 2: (0, False)}


def test_orphans_count_child_rows(spark):
    child = spark.createDataFrame([(1,), (5,), (5,), (None,)], "store_id bigint")
    parent = spark.createDataFrame([(1,)], "id bigint")
    got = [tuple(r) for r in cons.orphans(child, "store_id", parent, "id", "fk").collect()]
    assert got == [("fk", "5", 2)]
    assert cons.missing_required(
        spark.createDataFrame([(1, None)], "a int, b int"), ["a", "b"]).first().missing == ["b"]


def test_accepted_plus_rejected_cover_every_order(spark, sf001):
    from pyspark.sql import functions as F

    from brewline.catalog import ShopData
    from brewline.plans.order_reports import verdict_for
    d = ShopData(spark, sf001)
    v = verdict_for(spark, sf001)
    accepted = v.accepted_heads.count()
    rejected_with_header = v.rejected.filter(F.col("n_heads") > 0).count()
    assert accepted + rejected_with_header == d.heads.select("id").distinct().count()
    ids = d.heads.select("id").union(d.lines.select(F.col("order_id").alias("id"))).distinct()
    assert accepted + v.rejected.count() == ids.count()
    assert v.accepted_lines.count() + v.rejected_lines.count() == d.lines.count()


def test_appended_batches_stay_and_a_repeated_batch_replaces_itself(spark, tmp_path):
    from brewline.plans.order_jobs import append_order_lines
    items = "order_id string, items array<struct<product_id: string, quantity: int, subtotal: int>>"
    heads = spark.createDataFrame([("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 1, 2))], "id string, timestamp timestamp_ntz")
    for batch_id, order in ((1, "a"), (2, "b"), (2, "b")):
        baskets = spark.createDataFrame([(order, [("P", 1, 10), ("Q", 2, 20)])], items)
        assert append_order_lines(spark, baskets, heads, str(tmp_path), batch_id).count() == 2
    got = spark.read.parquet(str(tmp_path / "order_lines")).select("order_id", "product_id").collect()
    assert sorted(map(tuple, got)) == [("a", "P"), ("a", "Q"), ("b", "P"), ("b", "Q")]

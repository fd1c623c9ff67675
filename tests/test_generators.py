"""Synthetic data: exact layout rules and distributions at scale."""

from __future__ import annotations

import collections
import csv
import io
import math
import os
import re

from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.plans import generators as gen
from brewline.sources.export import csv_lines, write_csv_export
from brewline.sources.landing import csv_scan_positional

UUID = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")


def test_orders_follow_the_weights(spark, sf001):
    products = ShopData(spark, sf001).products
    heads, lines = gen.make_orders(spark, products, 100_000, seed=11)
    h = heads.agg(F.count("*").alias("n"), F.avg("num_product").alias("m"),
                  F.countDistinct("id").alias("ids"),
                  F.min("store_id"), F.max("store_id"), F.min("payment_method_id"),
                  F.max("payment_method_id")).first()
    assert h.n == 100_000 and h.ids == 100_000 and abs(h.m - 1.85) <= 0.02
    assert (h[3], h[4], h[5], h[6]) == (1, 1000, 1, 12)
    sizes = collections.Counter(r.num_product for r in heads.select("num_product").collect())
    for k, w in zip([1, 2, 3, 4], gen.LINE_COUNT_WEIGHTS):
        assert abs(sizes[k] / 100_000 - w) <= 0.01
    agg = lines.groupBy("order_id").agg(F.count("*").alias("n"),
                                        F.countDistinct("product_id").alias("d"))
    joined = agg.join(heads.select(F.col("id").alias("order_id"), "num_product"), "order_id")
    assert joined.filter((F.col("n") != F.col("d")) | (F.col("n") != F.col("num_product"))).count() == 0
    q = lines.agg(F.avg("quantity")).first()[0]
    assert abs(q - 1.55) <= 0.02
    priced = lines.join(products.select(F.col("id").alias("product_id"), "unit_price"), "product_id")
    assert priced.filter(F.col("subtotal") != F.col("unit_price") * F.col("quantity")).count() == 0


def test_same_seed_same_rows_under_any_partitioning(spark, sf001):
    products = ShopData(spark, sf001).products
    a, _ = gen.make_orders(spark, products, 3000, seed=5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b, _ = gen.make_orders(spark, products.repartition(4), 3000, seed=5)
        rows_b = sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(tuple(r) for r in a.collect()) == rows_b
    assert all(UUID.match(r.id) for r in a.collect())


def test_store_export_regions_and_names(spark, sf001):
    shops = ShopData(spark, sf001).shops
    stores = gen.make_stores(spark, gen.store_hierarchy(shops), 20000, seed=3)
    hier = {tuple(r) for r in gen.store_hierarchy(shops).collect()}
    rows = stores.collect()
    assert all((r.region, r.city, r.address.split(" ", 1)[1]) in hier for r in rows)
    regions = collections.Counter(r.region for r in rows)
    total = sum(gen.REGION_WEIGHTS.values())
    for region, w in gen.REGION_WEIGHTS.items():
        p = w / total
        assert abs(regions[region] / 20000 - p) <= 4 * math.sqrt(p * (1 - p) / 20000)
    assert all(r.shop_name == f"{gen.BRAND} {r.city}" for r in rows)


def test_csv_export_quotes_only_what_needs_it(spark, tmp_path):
    odd = ["plain", " spaces ", "a,b", 'q"x', '"', "cr\rx", "lf\nx", "", None, "#hash", "\\back", "\\\"", "caf\u00e9\u00a0"]
    df = spark.createDataFrame([(v, n, v) for n, v in enumerate(odd)], "a string, n int, b string").coalesce(1)
    write_csv_export(df, str(tmp_path / "odd"))
    (file,) = (tmp_path / "odd").glob("*.csv")
    text = file.read_bytes().decode("utf-8")
    assert text == "\ufeffa,n,b\n" + "".join(f"{r.line}\n" for r in csv_lines(df).orderBy("n").collect())
    assert [r[0] for r in csv.reader(io.StringIO(text, newline=""))][1:] == [v or "" for v in odd]


def test_csv_export_round_trip(spark, sf001, tmp_path):
    shops = ShopData(spark, sf001).shops
    out = str(tmp_path / "store")
    write_csv_export(shops, out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    lines = []
    for f in files:
        with open(os.path.join(out, f), encoding="utf-8") as fh:
            text = fh.read().split("\n")
        assert text[0] == "\ufeffid,name,address,district,city,updated_at"
        lines += [(f, i + 1, t) for i, t in enumerate(text) if t != ""]
    landing = spark.createDataFrame([(n, f, i, t) for n, (f, i, t) in enumerate(lines)],
                                    "line_id bigint, path string, line_no int, line string")
    back = {r.fields[0]: r.fields for r in csv_scan_positional(landing).collect()}
    want = csv_lines(shops).collect()
    assert len(back) == len(want) == shops.count()
    for r in want:
        fields = back[str(r.id)]
        assert fields[1:5] == [r.name, r.address, r.district, r.city]

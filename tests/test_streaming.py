"""Streams equal their batch jobs across several batches, restarts and redelivery."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.functions import parallel
from brewline.plans.order_jobs import accepted_for_append
from brewline.plans.order_reports import verdict_for
from brewline.streaming.jobs import (HourlyOrders, ReadyOrders, TillOrderStream, read_feed_records,
                                     run_hourly_orders, run_till_order_stream)


def split_into_files(df, folder, parts, column):
    """Write ``df`` as one Parquet file per range of ``column``."""
    bounds = df.agg(F.min(column), F.max(column)).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part_{i:03d}")
        (df.filter((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
         .coalesce(1).write.parquet(path))
        paths.append(path)
    return paths


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_record_copy_is_exactly_once(spark, sf0001, tmp_path):
    feed = ShopData(spark, sf0001).feed
    incoming = str(tmp_path / "feed")
    feed.filter(F.col("partition") < 3).write.parquet(os.path.join(incoming, "a"))
    root = str(tmp_path / "copy")
    read_feed_records(spark, incoming + "/*", root)
    feed.filter(F.col("partition") >= 3).write.parquet(os.path.join(incoming, "b"))
    out = read_feed_records(spark, incoming + "/*", root)
    assert out.count() == feed.count()
    assert out.select("topic", "partition", "offset").distinct().count() == feed.count()


def test_till_stream_equals_batch_ingest(spark, sf0001, tmp_path):
    d = ShopData(spark, sf0001)
    heads_dir, lines_dir = str(tmp_path / "heads"), str(tmp_path / "lines")
    # Lines arrive in the first files and headers later, so many lines come
    # before their header.
    hs = d.heads.withColumn("_h", F.abs(F.hash("id")) % 3)
    ls = d.lines.withColumn("_h", F.abs(F.hash("order_id")) % 3)
    for i in range(3):
        ls.filter(F.col("_h") == i).drop("_h").write.parquet(os.path.join(lines_dir, f"p{i}"))
        hs.filter(F.col("_h") == (i + 1) % 3).drop("_h").write.parquet(os.path.join(heads_dir, f"p{i}"))
    got = run_till_order_stream(spark, sf0001, heads_dir + "/*", lines_dir + "/*",
                                str(tmp_path / "till"), max_files_per_trigger=1)
    verdict = verdict_for(spark, sf0001)
    want = accepted_for_append(verdict.accepted_heads)
    assert sorted_rows(got) == sorted_rows(want)
    job = TillOrderStream(spark, str(tmp_path / "till"), None, None, None, None, None, None)
    assert job.table("orders").count() == want.count()
    assert job.table("order_lines").count() == verdict.accepted_lines.count()
    assert (job.table("rejected_orders").count()
            == verdict.rejected_heads.count() + verdict.rejected_lines.count())


def test_till_stream_starts_with_headers_only(spark, sf0001, tmp_path):
    d = ShopData(spark, sf0001)
    job = TillOrderStream(spark, str(tmp_path), d.shops, d.members, d.pay_methods, d.products,
                          d.heads.schema, d.lines.schema)
    heads = d.heads.withColumn("_kind", F.lit("head"))
    lines = d.lines.withColumn("_kind", F.lit("line"))
    job.process(heads.unionByName(lines.limit(0), allowMissingColumns=True), 0)
    job.process(lines.unionByName(heads.limit(0), allowMissingColumns=True), 1)
    want = accepted_for_append(verdict_for(spark, sf0001).accepted_heads)
    assert sorted_rows(job.accepted()) == sorted_rows(want)


def test_hourly_stream_equals_one_batch(spark, sf0001, tmp_path):
    feed = ShopData(spark, sf0001).feed
    incoming = str(tmp_path / "feed")
    for i in range(3):
        feed.filter(F.col("partition") % 3 == i).write.parquet(os.path.join(incoming, f"p{i}"))
    root = str(tmp_path / "hourly")
    streamed = run_hourly_orders(spark, incoming + "/*", root, max_files_per_trigger=1)
    single = HourlyOrders(spark, str(tmp_path / "one"))
    single.process(feed, 0)
    assert sorted_rows(streamed) == sorted_rows(single.result())


def test_customer_files_stream_equals_batch_load(spark, sf0001, tmp_path):
    from brewline.plans import reference_loads as loads
    from brewline.streaming.jobs import load_customer_files
    d = ShopData(spark, sf0001)
    lines = (d.landing.filter(F.col("path").startswith("export/customers_"))
             .orderBy("line_id").collect())
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.path, []).append(r.line)
    for path, text in by_file.items():
        (incoming / path.replace("/", "_")).write_text("\n".join(text) + "\n", encoding="utf-8")
    got = load_customer_files(spark, str(incoming), d.members, str(tmp_path / "load"),
                              max_files_per_trigger=1)
    want = loads.rows_of(loads.load_all(d.landing, d.members)["customers"], None)
    cols = ["id", "name", "phone_number"]
    assert sorted_rows(got.select(*cols)) == sorted_rows(want.select(*cols))


def test_snapshot_then_changes_takes_a_new_snapshot_only_when_position_is_lost(spark, sf0001,
                                                                               tmp_path):
    from brewline.plans.change_feed_jobs import cdc_snapshot_then_stream
    from brewline.streaming.jobs import catalogue_snapshot_then_changes
    d = ShopData(spark, sf0001)
    feed = str(tmp_path / "feed")
    d.feed.write.parquet(os.path.join(feed, "a"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    first = catalogue_snapshot_then_changes(spark, d.products, feed + "/*", out, ckpt)
    assert sorted_rows(first) == sorted_rows(cdc_snapshot_then_stream(spark, sf0001))
    again = catalogue_snapshot_then_changes(spark, d.products, feed + "/*", out, ckpt)
    assert again.filter("op = 'r'").count() == d.products.count()
    lost = catalogue_snapshot_then_changes(spark, d.products, feed + "/*", out,
                                           str(tmp_path / "new_ckpt"))
    assert sorted_rows(lost) == sorted_rows(first)


@pytest.mark.parametrize("make", [
    ReadyOrders,
])
def test_a_batch_is_cached_in_tasks_of_bounded_size(spark, tmp_path, monkeypatch, make):
    from test_cdc import Feed
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 10)
    feed, mirror, sizes = Feed(), make(spark, str(tmp_path)), []
    for pos in range(400):
        feed.add("orders", {"id": str(pos)}, "c", None, {"id": str(pos), "num_product": 1}, pos=pos)
    store = mirror._add_keyed

    def noted(changes, tables, batch_id):
        sizes.extend(r["count"] for r in changes.groupBy(F.spark_partition_id()).count().collect())
        store(changes, tables, batch_id)

    monkeypatch.setattr(mirror, "_add_keyed", noted)
    mirror.process(feed.df(spark), 0)
    assert sum(sizes) == mirror.current("orders").count() == 400 and max(sizes) < 40

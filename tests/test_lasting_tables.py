"""Tables that are kept across batches: monthly orders, and current rows from the change stream. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random

from brewline.operators import cdc
from brewline.streaming.current_table import CurrentTable
from test_cdc import Feed, customer

HEADS = "id string, timestamp timestamp_ntz, store_id long, customer_id long, payment_method_id long, num_product int, status string"
LINES = "order_id string, product_id string, quantity int, discount_percent int, subtotal int, is_suggestion boolean"


def test_current_rows_equal_a_rebuild_after_every_batch_and_restart(spark, tmp_path):
    draw, feed = random.Random(3), Feed()
    for pos in range(120):
        i, op = draw.randint(1, 12), draw.choice("ucdr")
        feed.add("customers", {"id": i}, op, customer(i, str(pos)) if op != "c" else None, None if op == "d" else customer(i, str(pos)), pos=pos)
        if op == "d":
            feed.tombstone("customers", {"id": i})
    rows = feed.rows + draw.sample(feed.rows, 40)  # some are delivered again
    draw.shuffle(rows)
    source, root = tmp_path / "feed", str(tmp_path / "state")
    for part in range(3):
        spark.createDataFrame(rows[part::3], feed.df(spark).schema).coalesce(1).write.mode("append").parquet(str(source))
        got = CurrentTable(spark, "customers", str(source), root, audit=True).run(max_files_per_trigger=1)  # goes on where the last one stopped
        want = cdc.compact(cdc.shop_changes(spark.read.parquet(str(source))), "customers")
        assert sorted(got.collect()) == sorted(want.collect()) and want.count()

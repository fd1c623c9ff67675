"""The relay of change records on made-up rows."""

from __future__ import annotations

import json

import pytest

from brewline.streaming.relay import Endpoint, Relay
from test_cdc import FEED_SCHEMA, Feed, customer, line


def order(i, store):
    return {"id": i, "timestamp": 1767225600000, "store_id": store, "customer_id": 1, "payment_method_id": 1, "num_product": 1, "status": None}


def test_relay_is_the_same_for_any_batches_and_restarts(spark, tmp_path):
    f = Feed()
    f.add("orders", {"id": "é1"}, "c", None, order("é1", 3), pos=1, wrapped=True)
    f.add("orders", {"id": "é1"}, "u", order("é1", 3), order("é1", None), pos=2)
    f.add("orders", {"id": "é1"}, "d", order("é1", 3), None, pos=3)
    f.tombstone("orders", {"id": "é1"})
    f.add("order_details", {"order_id": "é1"}, "c", None, line("é1"), pos=4)
    f.add("customers", {"id": 7}, "r", None, customer(7), pos=5, db="shopdb_staging")
    f.add("customers", {"id": 7}, "c", None, customer(7), pos=5, db="elsewhere")
    f.add("customers", {"id": 8}, "c", None, None, pos=6, raw_value='{"op":"c"')
    rows = f.rows + [(*f.rows[0][:4], 50, *f.rows[0][5:])]  # delivered again
    want = {(0, "relay.shopdb.orders", '{"store_id":3,"id":"é1"}', "c"), (1, "relay.shopdb.orders", '{"store_id":null,"id":"é1"}', "u"),
            (2, "relay.shopdb.orders", '{"store_id":3,"id":"é1"}', "d"), (4, "relay.shopdb.order_details", '{"order_id":"é1"}', "c"),
            (5, "relay.shopdb_staging.customers", '{"id":7}', "r"), (50, "relay.shopdb.orders", '{"store_id":3,"id":"é1"}', "c")}
    source = tmp_path / "feed"

    def relay(rules="orders:store_id,id; order_details:order_id"):
        return Relay(spark, Endpoint(path=str(source)), Endpoint(path=str(tmp_path / "topics")), str(tmp_path / "state"),
                     ["shopdb", "shopdb_staging"], rules)

    for wrong in ("orders:shop_id", "nothing:id", "orders:"):
        with pytest.raises(ValueError):
            relay(wrong)
    for part in range(2):
        spark.createDataFrame(rows[part::2], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(source))
        relay().run()
    found = relay().published().collect()
    assert {(r.offset, r.topic, r.key, r.op) for r in found if r.seq == 0} == want and len(found) == len(want) + 1
    stone = next(r for r in found if r.seq == 1)
    assert (stone.offset, stone.key, stone.value) == (2, '{"store_id":3,"id":"é1"}', None)
    assert all(set(json.loads(r.value)) == {"before", "after", "source", "op", "ts_ms"} for r in found if r.seq == 0)
    places = {}
    for r in found:
        assert places.setdefault((r.topic, r.key), r.target_partition) == r.target_partition

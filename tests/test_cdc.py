"""Change-feed decoding and replay on hand-made records."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from brewline.functions import parallel
from brewline.operators import cdc
from brewline.plans.change_feed_jobs import cdc_publish, cdc_route, rebuild_order_details

FEED_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
               "timestamp timestamp, timestampType int")


class Feed:
    """Builds change records in the broker layout (values made up for tests)."""

    def __init__(self):
        self.rows = []
        self.offset = 0

    def add(self, table, key, op, before, after, pos, row=0, db="shopdb", wrapped=False,
            raw_value=None):
        source = {"db": db, "table": table, "file": "binlog.000003", "pos": pos, "row": row,
                  "snapshot": "true" if op == "r" else "false", "ts_ms": 1767225600000 + pos}
        env = {"before": before, "after": after, "source": source, "op": op,
               "ts_ms": 1767225600100 + pos}
        value = raw_value if raw_value is not None else (
            json.dumps({"schema": {}, "payload": env}) if wrapped else json.dumps(env))
        self._append(table, key, value, db)

    def tombstone(self, table, key, db="shopdb"):
        self._append(table, key, None, db)

    def _append(self, table, key, value, db):
        self.rows.append((json.dumps(key).encode(), value.encode() if value is not None else None,
                          f"cdc.{db}.{table}", 0, self.offset,
                          dt.datetime(2026, 1, 1, 0, 0, 1), 0))
        self.offset += 1

    def df(self, spark):
        return spark.createDataFrame(self.rows, FEED_SCHEMA)


# Customer and line images made up for the tests.
def customer(i, phone="111", name="Ann"):
    return {"id": i, "name": name, "phone_number": phone, "updated_at": 1767225600000}


def line(order, product="P1", qty=1, sug=0):
    return {"order_id": order, "product_id": product, "quantity": qty, "discount_percent": 0,
            "subtotal": 100 * qty, "is_suggestion": sug}


def test_decode_statuses_and_fields(spark):
    f = Feed()
    f.add("customers", {"id": 1}, "r", None, customer(1), pos=4, wrapped=True)
    f.add("customers", {"id": 2}, "c", None, customer(2), pos=10)
    f.tombstone("customers", {"id": 2})
    f.add("customers", {"id": 3}, "c", None, customer(3), pos=11, raw_value='{"before":null,"af')
    f.add("customers", {"id": 4}, "c", None, customer(4), pos=12, db="shopdb_staging")
    f.add("orders", {"id": "o1", "x": 1}, "c", None, None, pos=13,
          raw_value='{"source":{"db":"shopdb"},"ddl":"ALTER TABLE orders ADD COLUMN note int"}')
    decoded = {r.offset: r for r in cdc.decode(f.df(spark)).collect()}
    assert decoded[0].status == "change" and decoded[0].op == "r" and decoded[0].file_no == 3
    assert decoded[0].key_value == "1"
    assert decoded[1].pos == 10 and decoded[1].table_name == "customers"
    assert decoded[2].status == "tombstone"
    assert decoded[3].status == "malformed"
    assert decoded[4].status == "change" and decoded[4].db == "shopdb_staging"
    assert decoded[5].status == "other" and decoded[5].key_value is None
    kept = {r.offset: r.kind for r in cdc.keep_shop_records(cdc.decode(f.df(spark))).collect()}
    assert kept == {0: "change", 1: "change", 2: "tombstone"}
    rejects = cdc.rejects(cdc.decode(f.df(spark))).collect()
    assert [r.offset for r in rejects] == [3] and rejects[0].value == '{"before":null,"af'


def test_compaction_last_position_wins_and_deletes_stick(spark):
    f = Feed()
    f.add("customers", {"id": 1}, "u", customer(1), customer(1, "333"), pos=30)
    f.add("customers", {"id": 1}, "r", None, customer(1, "111"), pos=4)
    f.add("customers", {"id": 1}, "u", customer(1), customer(1, "222"), pos=20)
    f.add("customers", {"id": 2}, "c", None, customer(2), pos=40)
    f.add("customers", {"id": 2}, "d", customer(2), None, pos=41)
    f.tombstone("customers", {"id": 2})
    f.add("customers", {"id": 2}, "c", None, customer(2), pos=40)   # redelivered later
    rows = cdc.compact(cdc.shop_changes(f.df(spark)), "customers").collect()
    assert [(r.id, r.phone_number) for r in rows] == [(1, "333")]
    assert rows[0].updated_at == dt.datetime(2026, 1, 1)


def test_epoch_millis_do_not_shift_with_session_zone(spark):
    f = Feed()
    f.add("customers", {"id": 1}, "c", None, customer(1), pos=4)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Ho_Chi_Minh")
    try:
        rows = cdc.compact(cdc.shop_changes(f.df(spark)), "customers").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0].updated_at == dt.datetime(2026, 1, 1)


def test_keyless_replay_counts_images(spark):
    f = Feed()
    for i, p in enumerate(["A", "B", "C"]):
        f.add("order_details", {"order_id": "o1"}, "c", None, line("o1", p), pos=100 + i)
    f.add("order_details", {"order_id": "o2"}, "c", None, line("o2", "A", sug=1), pos=200)
    f.add("order_details", {"order_id": "o2"}, "c", None, line("o2", "A", sug=True), pos=201)
    f.add("order_details", {"order_id": "o2"}, "d", line("o2", "A", sug=False and 1), None, pos=202)
    f.add("order_details", {"order_id": "o2"}, "d", line("o2", "A", sug=1), None, pos=203)
    f.add("order_details", {"order_id": "o1"}, "c", None, line("o1", "A"), pos=100)  # redelivery
    rows = cdc.replay_keyless(cdc.shop_changes(f.df(spark))).collect()
    got = sorted((r.order_id, r.product_id, r.is_suggestion) for r in rows)
    assert got == [("o1", "A", False), ("o1", "B", False), ("o1", "C", False), ("o2", "A", True)]


def test_order_delete_removes_lines_but_unknown_orders_stay(spark):
    f = Feed()
    f.add("order_details", {"order_id": "o9"}, "c", None, line("o9"), pos=5)  # before header
    order = {"id": "o9", "timestamp": 1767225600000, "store_id": 1, "customer_id": 1,
             "payment_method_id": 1, "num_product": 1, "status": None}
    f.add("orders", {"id": "o9"}, "c", None, order, pos=6)
    f.add("order_details", {"order_id": "o8"}, "c", None, line("o8"), pos=7)
    f.add("orders", {"id": "o9"}, "d", order, None, pos=8)
    rows = rebuild_order_details(cdc.shop_changes(f.df(spark))).collect()
    assert [r.order_id for r in rows] == ["o8"]


def test_capture_then_apply_gives_second_version(spark):
    a = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y")],
                              "id bigint, name string, note string")
    b = spark.createDataFrame([(1, "a", None), (2, "B", "x"), (4, "d", None)],
                              "id bigint, name string, note string")
    changes = {r.id: (r.op, r.before, r.after) for r in cdc.capture_changes(a, b, "id").collect()}
    assert set(changes) == {2, 3, 4}
    assert changes[2][0] == "u" and changes[3][0] == "d" and changes[4][0] == "c"
    applied = {r.id: tuple(r) for r in a.collect()}
    for key, (op, _, after) in changes.items():
        if op == "d":
            applied.pop(key)
        else:
            applied[key] = tuple(after)
    assert sorted(applied.values()) == sorted(tuple(r) for r in b.collect())


def test_published_json_parses_back(spark):
    f = Feed()
    f.add("customers", {"id": 1}, "u", customer(1), {"id": 1, "name": None, "phone_number": "9",
                                                   "updated_at": None}, pos=9, wrapped=True)
    row = cdc.publish(cdc.shop_changes(f.df(spark))).select("key_json_out", "value_json").first()
    value = json.loads(row.value_json)
    assert json.loads(row.key_json_out) == {"id": 1}
    assert value["after"] == {"id": 1, "name": None, "phone_number": "9", "updated_at": None}
    assert set(value) == {"before", "after", "source", "op", "ts_ms"}


def test_rekey_keeps_one_key_in_one_partition(spark):
    f = Feed()
    for i in range(20):
        f.add("order_details", {"order_id": f"o{i % 3}"}, "c", None, line(f"o{i % 3}", f"P{i}"), pos=i)
    rows = cdc.rekey(cdc.shop_changes(f.df(spark))).select("new_key", "new_partition").collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r.new_key, set()).add(r.new_partition)
    assert all(len(v) == 1 for v in by_key.values())
    assert set(by_key) == {'{"order_id":"o0"}', '{"order_id":"o1"}', '{"order_id":"o2"}'}
    assert all(0 <= p < 6 for v in by_key.values() for p in v)


def test_new_snapshot_replaces_keyless_rows_and_keeps_keyed_ones(spark):
    f = Feed()
    f.add("customers", {"id": 1}, "r", None, customer(1), pos=4)
    f.add("customers", {"id": 2}, "r", None, customer(2), pos=4)
    f.add("customers", {"id": 1}, "r", None, customer(1, "999"), pos=500)   # new snapshot
    f.add("customers", {"id": 3}, "c", None, customer(3), pos=501)
    f.add("order_details", {"order_id": "o1"}, "c", None, line("o1", "A"), pos=10)
    f.add("order_details", {"order_id": "o2"}, "r", None, line("o2", "B"), pos=600)
    f.add("order_details", {"order_id": "o3"}, "c", None, line("o3", "C"), pos=601)
    changes = cdc.shop_changes(f.df(spark))
    got = sorted((r.id, r.phone_number) for r in cdc.compact(changes, "customers").collect())
    assert got == [(1, "999"), (2, "111"), (3, "111")]
    lines = sorted(r.order_id for r in cdc.replay_keyless(changes).collect())
    assert lines == ["o2", "o3"]


def test_joined_objects_and_single_quotes_are_malformed_and_a_null_schema_is_unwrapped(spark):
    texts = ['{"op":"c"}{"op":"u"}', "{'op':'c'}", '{"schema":null,"payload":{"op":"d","before":{"id":1}}}', '{"op":"u"}']
    rows = [("k", v, "t", 0, n, None) for n, v in enumerate(texts)]
    feed = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    got = {r.offset: (r.status, r.op) for r in cdc.decode(feed).collect()}
    assert got == {0: ("malformed", None), 1: ("malformed", None), 2: ("change", "d"), 3: ("change", "u")}


def test_a_wrapped_key_with_a_null_schema_is_unwrapped(spark):
    keys = ['{"schema":null,"payload":{"id":7}}', '{"schema":{},"payload":{"id":7}}', '{"payload":7}', '{"id":7}']
    rows = [(k, '{"op":"u"}', "t", 0, n, None) for n, k in enumerate(keys)]
    feed = spark.createDataFrame(rows, "key string, value string, topic string, partition int, offset long, timestamp timestamp")
    assert {r.key_value for r in cdc.decode(feed).collect()} == {"7"}


def test_rekey_puts_a_snapshot_record_before_a_change_at_its_position(spark):
    f = Feed()
    for op in ("u", "r", "c"):
        f.add("customers", {"id": 1}, op, None, customer(1), pos=5)
    f.add("customers", {"id": 1}, "u", None, customer(1), pos=4)
    assert [r.op for r in cdc.rekey(cdc.shop_changes(f.df(spark))).collect()][:2] == ["u", "r"]


def test_recovered_changes_can_be_replayed_from_their_records(spark):
    """The customers are made up."""
    row = "struct<id:bigint,name:string,phone_number:string,updated_at:timestamp_ntz>"
    missed = spark.sql(f"""SELECT 1L AS id, 'c' AS op, CAST(null AS {row}) AS before,
        named_struct('id', 1L, 'name', 'An', 'phone_number', '1', 'updated_at', TIMESTAMP_NTZ '2026-01-02 03:04:05') AS after""")
    place = {"file": "log.000007", "pos": 40, "row": 0, "ts_ms": 9}
    records = cdc.change_records(missed, "id", "shopdb", "customers", datetime_columns=("updated_at",), place=place)
    feed = records.selectExpr("CAST(key AS BINARY) AS key", "CAST(value AS BINARY) AS value", "topic", "0 AS partition",
                              "0L AS offset", "current_timestamp() AS timestamp")
    changes = cdc.shop_changes(feed, ("customers",))
    assert changes.select("file_no", "pos", "source_ts_ms").first() == (7, 40, 9)
    assert cdc.compact(changes, "customers").collect() == missed.select("after.*").collect()


def test_checksums_find_the_changes_of_a_full_comparison(spark, tmp_path):
    rows = spark.range(20_000).selectExpr("id", "if(id % 3 = 0, null, concat('n', id % 50)) AS name", "if(id % 3 = 1, null, concat('n', id % 50)) AS phone")
    rows.write.parquet(str(tmp_path / "a"))
    a = spark.read.parquet(str(tmp_path / "a"))
    changed = a.filter("id % 4001 <> 7").selectExpr(  # some rows gone, some with the values of two columns exchanged, some new
        "id", "if(id % 3000 IN (0, 1), phone, name) AS name", "if(id % 3000 IN (0, 1), name, phone) AS phone").unionByName(
        a.filter("id < 5").withColumn("id", a.id + 1_000_000))
    want = cdc.capture_changes(a, changed, "id").collect()
    assert {r.op for r in want} == {"c", "u", "d"}
    for buckets in (1, 64, cdc.CHECKSUM_BUCKETS):
        assert sorted(cdc.capture_few_changes(a, changed, "id", buckets).collect(), key=lambda r: r.id) == sorted(want, key=lambda r: r.id)
    assert cdc.capture_few_changes(a, a, "id").isEmpty()
    assert cdc.capture_few_changes(a.limit(0), a.filter("id < 3"), "id").count() == 3


def test_topic_folders_are_written_by_tasks_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 10)
    feed = Feed()
    for pos in range(400):
        feed.add("customers", {"id": pos}, "c", None, customer(pos), pos=pos)
    feed.df(spark).write.parquet(str(tmp_path / "change_feed.parquet"))
    for job in (cdc_route, cdc_publish):
        sizes = [r["count"] for r in job(spark, str(tmp_path)).groupBy(F.input_file_name()).count().collect()]
        assert sum(sizes) == 400 and max(sizes) < 40

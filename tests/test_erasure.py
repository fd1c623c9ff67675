"""Erasing customers from versioned tables. All customers, phones and records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

from brewline.plans.erasure import erase_customers
from brewline.sources.versions import VersionedTables
from test_cdc import Feed, customer

LANDING = "line_id long, path string, line_no int, line string"


def stored(spark, tmp_path, feed: Feed):
    """Four small tables; customers lie in four files of ten rows, under a folder whose name needs escaping."""
    folder = tmp_path / "shop data"
    when = dt.datetime(2026, 1, 1)
    for part in range(4):
        rows = [(i, f"Name {i}", f"{i:09d}", when) for i in range(part * 10, part * 10 + 10)]
        spark.createDataFrame(rows, "id long, name string, phone_number string, updated_at timestamp_ntz").coalesce(1).write.mode(
            "append").parquet(str(folder / "members"))
    lines = [(1, "export/customers_1.csv", 1, "3"), (2, "export/customers_1.csv", 2, '"3","An, B",111'), (3, "export/customers_1.csv", 3, "03,C,222"),
             (4, "export/customers_1.csv", 4, "33,D,333\r"), (5, "seed/store.csv", 1, "id"), (6, "seed/store.csv", 2, "3,Shop")]
    spark.createDataFrame(lines, LANDING).write.parquet(str(folder / "landing_files"))
    feed.df(spark).write.parquet(str(folder / "change_feed"))
    Feed().df(spark).write.parquet(str(folder / "customer_feed"))
    tables = VersionedTables(spark, str(tmp_path / "versions of it"))
    tables.register({n: spark.read.parquet(str(folder / n)) for n in ("members", "landing_files", "change_feed", "customer_feed")})
    return tables


def test_requested_customers_leave_no_name_or_phone(spark, tmp_path):
    feed = Feed()
    feed.add("customers", {"id": 3}, "u", {**customer(3), "note": 1.5, "old": None}, customer(3, "222"), pos=1)
    feed.add("customers", {"id": 3}, "c", None, customer(3), pos=2, wrapped=True, db="other")
    feed.add("customers", {"id": 4}, "c", None, customer(4), pos=3)
    feed.tombstone("customers", {"id": 3})
    feed.add("customers", {"id": 3}, "c", None, None, pos=4, raw_value='{"after":{"id":3,"name":"An')
    feed.add("orders", {"id": 3}, "c", None, {"id": 3, "name": "kept"}, pos=5)
    tables = stored(spark, tmp_path, feed)
    before, first = tables.files(), tables.versions()
    asked = spark.createDataFrame([(3,), (3,), (99,), (None,)], "id long")
    log = {tuple(r) for r in erase_customers(tables, asked, str(tmp_path / "log")).collect()}
    topic = "cdc.shopdb.customers:0:"
    assert log == {("members", "3", 3, "blanked"), ("landing_files", "2", 3, "removed"), ("change_feed", topic + "0", 3, "blanked"),
                   ("change_feed", "cdc.other.customers:0:1", 3, "blanked"), ("change_feed", topic + "4", 3, "removed")}

    people = {r.id: (r.name, r.phone_number) for r in tables.read("members").collect()}
    assert people == {i: ("", "") if i == 3 else (f"Name {i}", f"{i:09d}") for i in range(40)}
    assert sorted(r.line_id for r in tables.read("landing_files").collect()) == [1, 3, 4, 5, 6]
    now = {r.offset: r.value and json.loads(r.value) for r in tables.read("change_feed").collect()}
    was = {r[4]: r[1] and json.loads(r[1]) for r in feed.rows if r[4] != 4}
    for image in (was[0]["before"], was[0]["after"], was[1]["payload"]["after"]):
        image.update(name="", phone_number="")
    assert now == was

    # Three of the four customer files and the empty feed are used as they were; earlier readers keep theirs.
    after = tables.files()
    assert len(set(before["members"]) & set(after["members"])) == 3 and after["customer_feed"] == before["customer_feed"]
    assert tables.read("members", first[-1]).where("name = ''").count() == 0
    assert set(tables.replaced()) == {f for n in before for f in before[n]} - {f for n in after for f in after[n]}

    again = erase_customers(tables, asked, str(tmp_path / "log again"))
    assert again.count() == 0 and tables.files() == after and len(tables.versions()) == 2


def test_an_unfinished_version_is_not_read(spark, tmp_path):
    tables = stored(spark, tmp_path, Feed())
    os.makedirs(tmp_path / "versions of it" / "versions" / "1")
    assert tables.versions() == [0] and tables.read("members").count() == 40
    log = erase_customers(tables, spark.range(2, 3), str(tmp_path / "log"))
    assert log.count() == 1 and tables.versions() == [0, 2] and tables.read("members").where("name = ''").count() == 1

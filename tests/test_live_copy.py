"""A copy of the customer table, taken while it changes. All customers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

from brewline.operators import cdc
from brewline.plans.live_copy import copy_while_changing, current_copy, last_states, publish_copy
from brewline.plans.live_copy_sql import COPIED_CUSTOMERS
from oracle import assert_same
from test_cdc import Feed, customer

READS = "read_id long, range_start long, id long, name string, phone_number string, updated_at timestamp_ntz"
START = 1767225600000  # the feed helper's time at log position 0


def test_copy_equals_the_table_whatever_happens_between_reads(spark, tmp_path):
    draw, feed, reads = random.Random(11), Feed(), []
    table = {i: "first" for i in range(0, 60, 2)}
    begun = {20 + 60 * k: range(15 * k, 15 * k + 15) for k in range(4)}  # four ranges of ids, one after another
    waiting = []
    for now in range(1, 330):
        if now in begun:
            waiting += [(now + draw.randint(0, 50), now, i) for i in begun[now]]
        i = draw.randrange(60)
        old, op = table.get(i), "c" if i not in table else draw.choice("uud")
        if op == "d":
            del table[i]
        else:
            table[i] = str(now)
        feed.add("customers", {"id": i}, op, old and customer(i, old), None if op == "d" else customer(i, table[i]), pos=now)
        reads += [(len(reads) + k, START + start, i, "Ann", table[i], dt.datetime(2026, 1, 1))
                  for k, (due, start, i) in enumerate(waiting) if due == now and i in table]
        waiting = [w for w in waiting if w[0] != now]
    rows = feed.rows + draw.sample(feed.rows, 50)  # some are delivered again
    draw.shuffle(rows)
    reads.append((9999, START + 20, None, "no id", "0", None))
    states = last_states(spark.createDataFrame(reads, READS), cdc.shop_changes(spark.createDataFrame(rows, feed.df(spark).schema))).checkpoint()
    copy = current_copy(states).collect()
    assert {r.id: r.phone_number for r in copy} == table and {r.origin for r in copy} == {"read", "change"}

    publish_copy(states, str(tmp_path / "topics"))
    last = {}
    for r in spark.read.parquet(str(tmp_path / "topics")).orderBy("seq").collect():
        last[r.id] = json.loads(r.value)
    assert {i: v["after"]["phone_number"] for i, v in last.items() if v["op"] != "d"} == table


def test_without_reads_there_is_no_copy(spark):
    feed = Feed()
    feed.add("customers", {"id": 1}, "c", None, customer(1), pos=1)
    assert current_copy(last_states(spark.createDataFrame([], READS), cdc.shop_changes(feed.df(spark)))).count() == 0


def test_stored_reads(spark, sf0001):
    assert_same(copy_while_changing(spark, sf0001), COPIED_CUSTOMERS, sf0001)

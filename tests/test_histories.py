"""Histories, groups and reconciliation against brute-force versions."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os

import pytest

from brewline.catalog import ShopData
from brewline.operators import cdc
from brewline.plans import change_feed_jobs as jobs
from brewline.plans.order_reports import verdict_for

EPOCH = dt.datetime(1970, 1, 1)


def kept_records(spark, folder, table):
    rows = (cdc.shop_changes(ShopData(spark, folder).feed)
            .filter(f"table_name = '{table}'")
            .select("op", "file_no", "pos", "row", "source_ts_ms", "before", "after").collect())
    seen, out = set(), []
    for r in rows:
        key = (r.file_no, r.pos, r.row, r.op, r.after if r.op == "r" else None)
        if key not in seen:
            seen.add(key)
            out.append(r)
    out.sort(key=lambda r: (r.file_no, r.pos, r.row, 0 if r.op == "r" else 1))
    return out


def brute_periods(records, key, fields):
    by_key = collections.defaultdict(list)
    for r in records:
        img = json.loads(r.after or r.before)
        by_key[img[key]].append(r)
    out = []
    for k, recs in by_key.items():
        current, opened = None, None
        events = []
        for r in recs:
            t = EPOCH + dt.timedelta(milliseconds=r.source_ts_ms)
            if r.op == "d":
                if current is not None:
                    events.append(("close", t, None))
                current = None
                continue
            value = tuple(json.loads(r.after).get(f) for f in fields)
            if current is None or value != current:
                events.append(("open", t, value))
                current = value
        for i, (kind, t, value) in enumerate(events):
            if kind == "open":
                end = events[i + 1][1] if i + 1 < len(events) else None
                out.append((k, *value, t, end))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history_matches_brute_force(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = brute_periods(kept_records(spark, path, "products"), "id", ["unit_price"])
    got = sorted((tuple(r) for r in jobs.product_price_history(spark, path).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phone_history_matches_brute_force(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    want = brute_periods(kept_records(spark, path, "customers"), "id", ["name", "phone_number"])
    got = sorted((tuple(r)[:5] for r in jobs.customer_phone_history(spark, path).collect()), key=repr)
    assert got == want


def test_groups_match_union_find(spark, sf001):
    members = ShopData(spark, sf001).members.select("id", "phone_number").collect()
    held = [(r.id, r.phone_number) for r in members]
    for r in kept_records(spark, sf001, "customers"):
        for img in (r.before, r.after):
            if img:
                j = json.loads(img)
                held.append((j["id"], j["phone_number"]))
    by_phone = collections.defaultdict(set)
    for i, p in held:
        if i is not None and p is not None:
            by_phone[p].add(i)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for ids in by_phone.values():
        ids = sorted(ids)
        for i in ids[1:]:
            a, b = find(ids[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for i in parent:
        comps[find(i)].append(i)
    want = sorted((i, min(g), len(g)) for g in comps.values() if len(g) >= 2 for i in g)
    got = sorted(tuple(r) for r in jobs.duplicate_customer_groups(spark, sf001).collect())
    assert got == want


def test_reconcile_sides(spark, sf001):
    rows = {r.id: r for r in jobs.feed_order_reconcile(spark, sf001).collect()}
    heads = verdict_for(spark, sf001).accepted_heads.filter(
        "timestamp >= TIMESTAMP_NTZ '2026-02-01 00:00:00'").collect()
    for h in heads:
        assert rows[h.id].in_tills and rows[h.id].till_lines == h.n_lines
    feed_ids = {json.loads(r.after or r.before)["id"] for r in kept_records(spark, sf001, "orders")}
    assert {i for i, r in rows.items() if r.in_feed} == feed_ids
    assert all(r.in_feed or r.in_tills for r in rows.values())


def test_late_lines_match_brute_force(spark, sf001):
    rows = (cdc.shop_changes(ShopData(spark, sf001).feed)
            .filter("table_name in ('order_details', 'orders')")
            .select("table_name", "op", "timestamp", "before", "after").collect())
    first_line, header = {}, {}
    for r in rows:
        img = json.loads(r.after or r.before)
        if r.table_name == "order_details":
            k = img["order_id"]
            first_line[k] = min(first_line.get(k, r.timestamp), r.timestamp)
        elif r.op == "c":
            k = img["id"]
            header[k] = min(header.get(k, r.timestamp), r.timestamp)
    want = {k for k in first_line if k in header and first_line[k] < header[k]}
    got = {r.order_id: r.delay_ms for r in jobs.late_line_report(spark, sf001).collect()}
    assert set(got) == want
    assert all(d > 0 for d in got.values())


def test_price_at_order_time_matches_brute_force(spark, sf001):
    periods = collections.defaultdict(list)
    for r in jobs.product_price_history(spark, sf001).collect():
        periods[r.id].append((r.valid_from, r.valid_to, r.unit_price))
    catalogue = {r.id: r.unit_price for r in ShopData(spark, sf001).products.collect()}
    v = verdict_for(spark, sf001)
    heads = {r.id: r.timestamp for r in v.accepted_heads.select("id", "timestamp").collect()}
    want = []
    for r in v.accepted_lines.collect():
        t = heads[r.order_id]
        ps = periods.get(r.product_id, [])
        price = next((p for a, b, p in ps if a <= t and (b is None or t < b)), None)
        if price is None and (not ps or t < min(a for a, _, _ in ps)):
            price = catalogue.get(r.product_id)
        expected = None if price is None or r.quantity is None else price * r.quantity
        matches = None if expected is None or r.subtotal is None else r.subtotal == expected
        want.append((r.order_id, r.product_id, r.quantity, t, price, expected, r.subtotal, matches))
    got = [tuple(r) for r in jobs.price_at_order_time(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)

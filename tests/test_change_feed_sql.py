"""Change-feed jobs against reference SQL over the stored feed."""

from __future__ import annotations

import os

import pytest

from brewline.plans import change_feed_jobs as jobs
from brewline.plans import change_feed_sql as sql
from oracle import assert_same

CASES = [
    ("cdc_filter", sql.CDC_FILTER),
    ("cdc_route", sql.CDC_ROUTE),
    ("cdc_rejects", sql.CDC_REJECTS),
    ("cdc_broker_lag", sql.CDC_BROKER_LAG),
    ("cdc_compact", sql.CDC_COMPACT),
    ("cdc_rebuild_orders", sql.CDC_REBUILD_ORDERS),
    ("cdc_replay_keyless", sql.CDC_REPLAY_KEYLESS),
    ("cdc_rebuild_order_details", sql.CDC_REBUILD_ORDER_DETAILS),
    ("cdc_snapshot_then_stream", sql.CDC_SNAPSHOT_THEN_STREAM),
    ("store_hourly_revenue", sql.STORE_HOURLY_REVENUE),
    ("order_completion_times", sql.ORDER_COMPLETION_TIMES),
    ("recover_missed_changes", sql.RECOVER_MISSED_CHANGES),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_feed_job_matches_sql(spark, sf001, name, query):
    assert_same(getattr(jobs, name)(spark, sf001), query, sf001)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_feed_job_on_odd_rows(spark, name, query):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(jobs, name)(spark, odd), query, odd)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.cdc_decode(spark, path), sql.CDC_DECODE, path)


def test_streamed_status_counts_match_sql(spark, sf001):
    from brewline.streaming.jobs import stream_order_status_counts
    assert_same(stream_order_status_counts(spark, sf001), sql.STREAM_ORDER_STATUS_COUNTS, sf001)


def test_mirror_row_counts_match_sql(spark, sf001):
    from brewline.streaming.jobs import cdc_mirror_database
    assert_same(cdc_mirror_database(spark, sf001), sql.CDC_MIRROR_DATABASE, sf001)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.feed_order_reconcile(spark, path), sql.FEED_ORDER_RECONCILE, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_history_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.product_price_history(spark, path), sql.PRODUCT_PRICE_HISTORY, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phone_history_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.customer_phone_history(spark, path), sql.CUSTOMER_PHONE_HISTORY, path)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_at_order_time_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.price_at_order_time(spark, path), sql.PRICE_AT_ORDER_TIME, path)


def test_phone_groups_match_sql(spark, sf001):
    assert_same(jobs.duplicate_customer_groups(spark, sf001), sql.DUPLICATE_CUSTOMER_GROUPS, sf001)

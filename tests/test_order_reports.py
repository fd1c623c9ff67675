"""Order reports against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from brewline.plans import order_reports as reports
from brewline.plans import order_reports_sql as sql
from oracle import assert_same

CASES = [
    ("order_value_per_order", sql.ORDER_VALUE_PER_ORDER),
    ("quarantine_orders", sql.REJECTED_ORDERS),
    ("quantity_distribution", sql.QUANTITY_DISTRIBUTION),
    ("basket_size_distribution", sql.BASKET_SIZE_DISTRIBUTION),
    ("hourly_order_profile", sql.HOURLY_ORDER_PROFILE),
    ("suggestion_uptake", sql.SUGGESTION_UPTAKE),
    ("customer_order_summary", sql.CUSTOMER_ORDER_SUMMARY),
    ("customer_monthly_cohorts", sql.CUSTOMER_MONTHLY_COHORTS),
    ("store_daily_sales", sql.STORE_DAILY_SALES),
    ("product_daily_sales", sql.PRODUCT_DAILY_SALES),
    ("category_region_revenue", sql.CATEGORY_REGION_REVENUE),
    ("payment_mix_by_city", sql.PAYMENT_MIX_BY_CITY),
    ("top_products_per_store", sql.TOP_PRODUCTS_PER_STORE),
    ("store_rank_in_region", sql.STORE_RANK_IN_REGION),
    ("num_product_audit", sql.NUM_PRODUCT_AUDIT),
    ("product_pair_counts", sql.PRODUCT_PAIR_COUNTS),
    ("price_lines", sql.PRICE_LINES),
    ("count_order_lines", sql.COUNT_ORDER_LINES),
    ("scan_products", sql.SCAN_PRODUCTS),
]


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, name, query):
    assert_same(getattr(reports, name)(spark, sf001), query, sf001)


@pytest.mark.parametrize("name,query", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, name, query):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(getattr(reports, name)(spark, odd), query, odd)


def test_forecast_is_no_worse_than_the_mean_day(spark, sf001):
    import datetime as dt
    first = dt.date(2026, 5, 1)
    got = reports.forecast_product_demand(spark, sf001).collect()
    sales = reports.product_daily_sales(spark, sf001).collect()
    start = min(r.order_date for r in sales)
    sold = {(r.product_id, r.order_date): r.units for r in sales}
    mean = {}
    for (product, day), units in sold.items():
        if day < first:
            mean[product] = mean.get(product, 0) + units / (first - start).days
    assert len({(r.product_id, r.day) for r in got}) == len(got) == 31 * len({r.product_id for r in got})
    assert all(r.actual == sold.get((r.product_id, r.day), 0) and r.forecast >= 0 for r in got)
    error = sum(abs(r.forecast - r.actual) for r in got)
    plain = sum(abs(mean.get(r.product_id, 0) - r.actual) for r in got)
    print("forecast", error / len(got), "plain", plain / len(got))
    assert error <= 1.05 * plain

"""Sales reports over accepted till orders.

Every report starts from the same whole-order validation
(:func:`brewline.operators.orders.validate_orders`): only orders that pass
every key, null and reference rule count, with all of their lines. Times are
header timestamps rounded to whole seconds (halves up) as zone-free clock
times. Order-level figures come from the per-order sums computed during
validation; product-level figures join accepted lines to their header once.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.functions.joins import bounded_broadcast
from brewline.functions.timefns import round_to_second
from brewline.operators import orders as ops
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.tables import write_table


def verdict_for(spark: SparkSession, folder: str) -> ops.OrderVerdict:
    d = ShopData(spark, folder)
    return ops.validate_orders(d.heads, d.lines, d.shops, d.members, d.pay_methods, d.products)


def _rounded_heads(v: ops.OrderVerdict) -> DataFrame:
    return (v.accepted_heads.withColumn("ts", round_to_second("timestamp"))
            .withColumn("order_date", F.to_date("ts")))


def _lines_with_head(v: ops.OrderVerdict, *head_columns: str) -> DataFrame:
    heads = _rounded_heads(v).select(F.col("id").alias("order_id"), *head_columns)
    return v.lines.join(heads, "order_id", "inner")


def order_value_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each accepted order with lines: its line rows and value at catalogue prices."""
    d = ShopData(spark, folder)
    v = verdict_for(spark, folder)
    return ops.order_value(v.accepted_lines, d.products).select(
        "order_id", "num_product", "order_total")


def quarantine_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected orders with every reason. Rejected header and line rows are
    written with their reasons; accepted headers and lines stay available on
    the verdict (``accepted_heads``, ``accepted_lines``)."""
    v = verdict_for(spark, folder)
    run = new_run_dir(spark, "quarantine")
    ensure_checkpoint_dir(spark)
    v = ops.OrderVerdict(verdicts=v.verdicts.checkpoint(), lines=v.lines, _heads=v._heads)
    v.rejected_heads.write.parquet(os.path.join(run, "rejected_heads"))
    v.rejected_lines.write.parquet(os.path.join(run, "rejected_lines"))
    return write_table(v.rejected, os.path.join(run, "rejected_orders"))


def scan_products(spark: SparkSession, folder: str) -> DataFrame:
    return ops.scan_products(ShopData(spark, folder).products)


def price_lines(spark: SparkSession, folder: str) -> DataFrame:
    d = ShopData(spark, folder)
    return ops.price_lines(d.lines, d.products)


def count_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.count_order_lines(ShopData(spark, folder).lines)


def quantity_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How often each quantity occurs on accepted lines, with its share."""
    lines = verdict_for(spark, folder).accepted_lines
    counts = lines.groupBy("quantity").agg(F.count(F.lit(1)).alias("lines"))
    total = counts.select(F.sum("lines")).scalar()
    return counts.select("quantity", "lines", (F.col("lines") / total).cast("double").alias("share"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders with lines by their number of line rows."""
    heads = verdict_for(spark, folder).accepted_heads.filter(F.col("n_lines") > 0)
    counts = heads.groupBy(F.col("n_lines").alias("size")).agg(F.count(F.lit(1)).alias("orders"))
    total = counts.select(F.sum("orders")).scalar()
    return counts.select("size", "orders", (F.col("orders") / total).cast("double").alias("share"))


def hourly_order_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders and their revenue by weekday (1 Monday) and hour."""
    heads = _rounded_heads(verdict_for(spark, folder))
    return (heads.groupBy((F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").cast("bigint").alias("revenue")))


def suggestion_uptake(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: accepted lines, suggested lines, their share and revenue."""
    lines = verdict_for(spark, folder).accepted_lines
    sug = F.col("is_suggestion")
    agg = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(sug, 1)).alias("suggested"),
        F.coalesce(F.sum(F.when(sug, F.col("subtotal").cast("bigint"))), F.lit(0)).alias(
            "suggested_revenue"))
    return agg.select("product_id", "lines", "suggested",
                      (F.col("suggested") / F.col("lines")).cast("double").alias("suggested_share"),
                      "suggested_revenue")


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: accepted orders, revenue, first and last order, stores."""
    heads = _rounded_heads(verdict_for(spark, folder))
    return heads.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").cast("bigint").alias("revenue"),
        F.min("ts").alias("first_order"),
        F.max("ts").alias("last_order"),
        F.count_distinct("store_id").alias("stores"),
    )


def customer_monthly_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of customers by the month of their first order."""
    heads = _rounded_heads(verdict_for(spark, folder))
    active = heads.select("customer_id", F.trunc("order_date", "month").alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    cells = (active.join(first, "customer_id")
             .withColumn("month_offset", F.months_between("month", "cohort").cast("int"))
             .groupBy("cohort", "month_offset")
             .agg(F.count(F.lit(1)).alias("customers")))
    # One row per cohort month; a window over a cohort holds at most one row
    # per calendar month, so it stays small whatever the order volume.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort"))
    return cells.select("cohort", "month_offset", "customers",
                        (F.col("customers") / size).cast("double").alias("retention"))


def store_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per store and day: accepted orders, lines, units and stored revenue."""
    heads = _rounded_heads(verdict_for(spark, folder))
    return heads.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("n_lines").cast("bigint").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("bigint").alias("revenue"),
    )


def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and day: distinct orders, lines, units and stored revenue."""
    lines = _lines_with_head(verdict_for(spark, folder), "order_date")
    return lines.groupBy("product_id", "order_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("subtotal").cast("bigint")).alias("revenue"),
    )


def category_region_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly lines, units and revenue per product category and store region."""
    d = ShopData(spark, folder)
    lines = _lines_with_head(verdict_for(spark, folder), "store_id", "order_date")
    products = bounded_broadcast(d.products.select(F.col("id").alias("product_id"), "category_id"))
    categories = bounded_broadcast(d.categories.select(
        F.col("id").alias("category_id"), F.col("name").alias("category")))
    regions = bounded_broadcast(d.shops.select(F.col("id").alias("store_id"),
                                               F.col("city").alias("region")))
    enriched = (lines.join(products, "product_id", "left")
                .join(categories, "category_id", "left")
                .join(regions, "store_id", "left"))
    return enriched.groupBy("category", "region",
                            F.trunc("order_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("subtotal").cast("bigint")).alias("revenue"),
    )


def payment_mix_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Share of accepted orders and revenue per payment method in each city."""
    d = ShopData(spark, folder)
    heads = verdict_for(spark, folder).accepted_heads
    cities = bounded_broadcast(d.shops.select(F.col("id").alias("store_id"),
                                              F.col("district").alias("city")))
    methods = bounded_broadcast(d.pay_methods.select(
        F.col("id").alias("payment_method_id"), "method_name", "bank"))
    cells = (heads.join(cities, "store_id", "left")
             .groupBy("city", "payment_method_id")
             .agg(F.count(F.lit(1)).alias("orders"),
                  F.sum("revenue").cast("bigint").alias("revenue")))
    # At most one row per payment method in a city's window.
    city_orders = F.sum("orders").over(Window.partitionBy("city"))
    return (cells.join(methods, "payment_method_id", "left")
            .select("city", "payment_method_id", "method_name", "bank", "orders", "revenue",
                    (F.col("orders") / city_orders).cast("double").alias("share")))


def top_products_per_store(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Each store's k best-selling products by units (ties by product id)."""
    lines = _lines_with_head(verdict_for(spark, folder), "store_id")
    sales = lines.groupBy("store_id", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.sum(F.col("subtotal").cast("bigint")).alias("revenue"))
    # A store's window holds one row per product it sold, bounded by the
    # catalogue; the rank filter lets Spark keep only k rows per store early.
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (sales.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("store_id", F.col("rank").cast("int"), "product_id", "units", "revenue"))


def store_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """Stores ranked by stored revenue within their region, with revenue share."""
    d = ShopData(spark, folder)
    heads = verdict_for(spark, folder).accepted_heads
    per_store = heads.groupBy("store_id").agg(F.sum("revenue").cast("bigint").alias("revenue"))
    regions = bounded_broadcast(d.shops.select(F.col("id").alias("store_id"),
                                               F.col("city").alias("region")))
    stores = per_store.join(regions, "store_id", "left")
    # One row per store in a region's window.
    by_region = Window.partitionBy("region")
    ranked = Window.partitionBy("region").orderBy(F.col("revenue").desc())
    region_revenue = F.sum("revenue").over(by_region)
    return stores.select(
        "store_id", "region", "revenue", F.rank().over(ranked).cast("int").alias("rank"),
        F.when(region_revenue == 0, F.lit(0.0))
         .otherwise(F.col("revenue") / region_revenue).cast("double").alias("share"))


def num_product_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted orders whose header line count differs from the lines received."""
    heads = verdict_for(spark, folder).accepted_heads
    return (heads.filter(F.col("num_product") != F.col("n_lines"))
            .select("id", "num_product", "n_lines",
                    (F.col("num_product").cast("bigint") - F.col("n_lines")).alias("gap")))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders holding both products of each pair, with the pair's lift.

    Orders are first reduced to their basket (sorted distinct products) and
    identical baskets are counted together, so pairs are emitted once per
    distinct basket rather than once per order. A basket's pairs are bounded
    by its distinct products, which the catalogue bounds.
    """
    lines = verdict_for(spark, folder).accepted_lines
    baskets = (lines.select("order_id", "product_id").distinct()
               .groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    n_orders = baskets.select(F.sum("n")).scalar()
    singles = (baskets.select(F.explode("basket").alias("product"), "n")
               .groupBy("product").agg(F.sum("n").alias("orders_x")))
    pairs = baskets.select(
        F.inline(F.flatten(F.transform(
            "basket",
            lambda a, i: F.transform(F.slice("basket", i + 2, F.size("basket")),
                                     lambda b: F.struct(a.alias("product_a"),
                                                        b.alias("product_b")))))),
        "n")
    counts = pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("orders"))
    sa = singles.select(F.col("product").alias("product_a"), F.col("orders_x").alias("orders_a"))
    sb = singles.select(F.col("product").alias("product_b"), F.col("orders_x").alias("orders_b"))
    return (counts.join(sa, "product_a").join(sb, "product_b")
            .select("product_a", "product_b", F.col("orders").cast("bigint"),
                    (F.col("orders").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b")))
                    .cast("double").alias("lift")))


def basket_rules(lines: DataFrame, top: int = 3) -> DataFrame:
    """Association rules product -> suggestion from accepted baskets.

    For every ordered pair of products bought together: support (orders
    holding both), confidence (support over orders holding the first) and
    lift. The ``top`` suggestions per product rank by confidence, then lift,
    then product id. Pairs come from distinct baskets, as in the pair counts.
    """
    baskets = (lines.select("order_id", "product_id").distinct()
               .groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
               .groupBy("basket").agg(F.count(F.lit(1)).alias("n")))
    n_orders = baskets.select(F.sum("n")).scalar()
    singles = (baskets.select(F.explode("basket").alias("product_id"), "n")
               .groupBy("product_id").agg(F.sum("n").alias("orders_x")))
    pairs = baskets.select(
        F.inline(F.flatten(F.transform(
            "basket", lambda a: F.transform(F.filter("basket", lambda b: b != a),
                                            lambda b: F.struct(a.alias("product_id"),
                                                               b.alias("suggestion")))))),
        "n").groupBy("product_id", "suggestion").agg(F.sum("n").alias("support"))
    sb = singles.select(F.col("product_id").alias("suggestion"), F.col("orders_x").alias("orders_b"))
    rules = (pairs.join(singles, "product_id").join(sb, "suggestion")
             .select("product_id", "suggestion", "support",
                     (F.col("support") / F.col("orders_x")).alias("confidence"),
                     (F.col("support").cast("double") * n_orders / (F.col("orders_x").cast("double") * F.col("orders_b")))
                     .alias("lift")))
    # One product's window holds at most one row per other catalogue product.
    w = Window.partitionBy("product_id").orderBy(F.col("confidence").desc(), F.col("lift").desc(),
                                                 F.col("suggestion"))
    return (rules.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("product_id", F.col("rank").cast("int"), "suggestion", "support",
                    F.col("confidence").cast("double"), F.col("lift").cast("double")))


def basket_recommender(spark: SparkSession, folder: str) -> DataFrame:
    """Top suggestions per product, learned from accepted orders."""
    return basket_rules(verdict_for(spark, folder).accepted_lines)


def forecast_product_demand(spark: SparkSession, folder: str, first_day: dt.date = dt.date(2026, 5, 1),
                            last_day: dt.date = dt.date(2026, 5, 31), prior_weeks: float = 52.0) -> DataFrame:
    """Units of each product to expect per day, and the units sold, to bake and stock ahead.

    The forecast is the product's mean on that weekday before ``first_day``,
    drawn towards its mean over all days as if ``prior_weeks`` more weeks had
    shown that. Days without sales count as zero; a product never sold gets 0.
    """
    ensure_checkpoint_dir(spark)
    v = verdict_for(spark, folder)
    units = _lines_with_head(v, "order_date").groupBy("product_id", F.col("order_date").alias("day")).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units")).checkpoint()
    start = _rounded_heads(v).agg(F.min("order_date")).first()[0] or first_day
    before = {k: 0 for k in range(7)}
    for k in range((first_day - start).days):
        before[(start + dt.timedelta(days=k)).weekday()] += 1
    known_days = max(sum(before.values()), 1)
    history = units.filter(F.col("day") < F.lit(first_day)).groupBy("product_id", F.weekday("day").alias("weekday")).agg(
        F.sum("units").alias("units"))
    means = history.groupBy("product_id").agg(
        (F.sum("units") / known_days).alias("mean"), F.map_from_entries(F.collect_list(F.struct("weekday", "units"))).alias("by_weekday"))
    seen = F.element_at(F.array(*[F.lit(before[k]) for k in range(7)]), F.weekday("day") + 1)
    sold = F.coalesce(F.try_element_at("by_weekday", F.weekday("day")), F.lit(0))
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    return (ShopData(spark, folder).products.select(F.col("id").alias("product_id")).distinct().select("product_id", days.alias("day"))
            .join(means, "product_id", "left").join(units, ["product_id", "day"], "left")
            .select("product_id", "day",
                    F.greatest(F.coalesce((sold + prior_weeks * F.col("mean")) / (seen + prior_weeks), F.lit(0.0)), F.lit(0.0)).alias("forecast"),
                    F.coalesce("units", F.lit(0)).alias("actual")))

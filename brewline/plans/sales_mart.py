"""Reporting tables from the change feed: every version of products, customers and stores, and sales lines that point to them.

A version is known by its id and the time it took effect. A sales line names the
versions that were valid when its order was placed, so a report on past sales
shows names, prices and addresses as they were then.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.functions.joins import fits_broadcast
from brewline.functions.timefns import ntz_from_epoch_millis
from brewline.operators import cdc
from brewline.operators.history import periods
from brewline.plans.change_feed_jobs import dedupe_positions
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.tables import write_table


def row_versions(changes: DataFrame, table: str) -> DataFrame:
    """Versions of a table's rows: id, all other columns but updated_at, valid_from and valid_to (null while current).

    A record that changes nothing but updated_at starts no version.
    """
    values = [c for c in cdc.image_columns(table) if c not in ("id", "updated_at")]
    records = cdc.with_images(dedupe_positions(changes.filter(F.col("table_name") == table)), table).select(
        "op", "file_no", "pos", "row", "source_ts_ms", F.col("_key").alias("id"), *[F.col(f"_after.{c}").alias(c) for c in values])
    return periods(records, "id", values, ntz_from_epoch_millis("source_ts_ms"))


def with_version(rows: DataFrame, key: str, versions: DataFrame, column: str) -> DataFrame:
    """``rows`` with ``column``: when the version of ``key`` began that was valid at order_ts.

    An order older than the first version gets the first; an id without
    versions gets null. The starts of one id travel as one array, so a product
    in very many lines is joined without gathering those lines in a window.
    """
    starts = versions.groupBy(F.col("id").alias(key)).agg(F.collect_set("valid_from").alias("_starts"))
    if fits_broadcast(versions):
        starts = F.broadcast(starts)
    begun = F.array_max(F.filter("_starts", lambda start: start <= F.col("order_ts")))
    return rows.join(starts, key, "left").withColumn(column, F.coalesce(begun, F.array_min("_starts"))).drop("_starts")


def write_mart(changes: DataFrame, root: str) -> DataFrame:
    """Write product_versions, customer_versions, store_versions and sales_lines under ``root``; returns the sales lines."""
    versions = {name: write_table(row_versions(changes, table), os.path.join(root, f"{name}_versions"))
                for name, table in (("product", "products"), ("customer", "customers"), ("store", "store"))}
    orders = cdc.compact(changes, "orders").select(
        F.col("id").alias("order_id"), F.col("timestamp").alias("order_ts"), "customer_id", "store_id")
    for name in ("customer", "store"):
        orders = with_version(orders, f"{name}_id", versions[name], f"{name}_from")
    lines = cdc.replay_keyless(changes, "order_details").select("order_id", "product_id", "quantity", "subtotal")
    sales = with_version(lines.join(orders, "order_id"), "product_id", versions["product"], "product_from")
    return write_table(sales.select("order_id", "product_id", "quantity", "subtotal", "order_ts", "product_from", "customer_from",
                                    "store_from"), os.path.join(root, "sales_lines"))


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The reporting tables of the stored feed, written to a folder of this run; returns the sales lines."""
    ensure_checkpoint_dir(spark)
    changes = cdc.shop_changes(ShopData(spark, folder).feed, ("orders", "order_details", "products", "customers", "store")).select(
        "table_name", "op", "file_no", "pos", "row", "source_ts_ms", "before", "after").checkpoint()
    return write_mart(changes, new_run_dir(spark, "sales-mart"))

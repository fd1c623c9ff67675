"""Till order jobs: checks, whole-order ingestion, appends, exports, samples.

Jobs that write take a target folder; the ``(spark, folder)`` entry points
write under a fresh folder of the run inside the session's shared checkpoint
folder and return the rows they wrote.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import ORDERS, ORDER_DETAILS, ShopData
from brewline.functions.draws import uniform
from brewline.functions.timefns import round_to_second as round_ts
from brewline.operators import constraints as cons
from brewline.operators.orders import HEAD_COLUMNS, LINE_COLUMNS, OrderVerdict
from brewline.plans.order_reports import verdict_for
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.export import csv_lines, write_csv_export


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Header rows with a null in a required column, naming the columns."""
    heads = ShopData(spark, folder).heads.select(*HEAD_COLUMNS)
    return cons.missing_required(heads, [c for c in ORDERS.required])


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan values of the six foreign keys of the shop schema."""
    d = ShopData(spark, folder)
    checks = [
        (d.heads, "store_id", d.shops, "order_heads.store_id"),
        (d.heads, "customer_id", d.members, "order_heads.customer_id"),
        (d.heads, "payment_method_id", d.pay_methods, "order_heads.payment_method_id"),
        (d.lines, "order_id", d.heads, "order_lines.order_id"),
        (d.lines, "product_id", d.products, "order_lines.product_id"),
        (d.products, "category_id", d.categories, "products.category_id"),
    ]
    parts = [cons.orphans(child, col, parent, "id", name) for child, col, parent, name in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def round_to_second(spark: SparkSession, folder: str) -> DataFrame:
    heads = ShopData(spark, folder).heads
    return heads.select("id", "timestamp", round_ts("timestamp").alias("rounded"))


def stamp_load_time(spark: SparkSession, folder: str,
                    as_of: dt.datetime | None = None) -> DataFrame:
    products = ShopData(spark, folder).products.select(
        "id", "name", "category_id", "unit_price", "updated_at")
    return cons.stamp_load_time(products, as_of or dt.datetime.now())


def accepted_for_append(heads: DataFrame) -> DataFrame:
    """Accepted headers as the orders table stores them: whole-second time,
    its date, status unset (the insert never writes it)."""
    rounded = round_ts("timestamp")
    return heads.select(
        "id", rounded.alias("timestamp"), "store_id", "customer_id", "payment_method_id",
        "num_product", F.lit(None).cast("string").alias("status"),
        F.to_date(rounded).alias("order_date"), "n_lines")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch as ``<path>/batch_id=<id>/order_date=<date>/``.

    Each batch owns its folder and overwrites only that folder, so a retried
    batch replaces its own files and nothing else; readers of ``path`` see
    both batch_id and order_date as partition columns and prune on dates.
    The rebalance hint lets adaptive execution gather each date into few
    files and split a very large date over several tasks.
    """
    (df.hint("rebalance", "order_date")
     .write.mode("overwrite").partitionBy("order_date")
     .parquet(os.path.join(path, f"batch_id={batch_id}")))


def ingest_orders(v: OrderVerdict, target: str, batch_id: int) -> DataFrame:
    """Write accepted lines, then accepted headers, then rejected orders.

    Lines go first so that a reader who sees a header also sees its lines.
    The per-order verdicts are checkpointed once to the shared checkpoint
    folder, so the three writes and the returned headers reuse one
    validation, and a lost executor does not repeat it. Returns the accepted
    headers with their line counts.
    """
    v = OrderVerdict(verdicts=v.verdicts.checkpoint(), lines=v.lines, _heads=v._heads)
    heads = accepted_for_append(v.accepted_heads)
    dates = heads.select(F.col("id").alias("order_id"), "order_date")
    lines = v.lines.join(dates, "order_id")
    _write_batch(lines, os.path.join(target, "order_lines"), batch_id)
    _write_batch(heads.drop("n_lines"), os.path.join(target, "orders"), batch_id)
    rejected = (v.rejected_heads.withColumn("kind", F.lit("header"))
                .select("id", "reasons", "kind", F.to_json(F.struct(*HEAD_COLUMNS)).alias("row"))
                .unionByName(v.rejected_lines.select(
                    F.col("order_id").alias("id"), "reasons", F.lit("line").alias("kind"),
                    F.to_json(F.struct(*LINE_COLUMNS)).alias("row"))))
    rejected.write.mode("overwrite").parquet(
        os.path.join(target, "rejected_orders", f"batch_id={batch_id}"))
    return heads


def ingest_till_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, write and return the accepted till orders of the stored tables."""
    target = new_run_dir(spark, "till-ingest")
    ensure_checkpoint_dir(spark)
    return ingest_orders(verdict_for(spark, folder), target, 0)


def append_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Append the stored tables' accepted headers to a new orders table."""
    return append_accepted(spark, verdict_for(spark, folder), new_run_dir(spark, "orders-append"), 0)


def append_accepted(spark: SparkSession, v: OrderVerdict, target: str, batch_id: int) -> DataFrame:
    """Append accepted headers to the orders table under ``target``, partitioned by order date.

    Every batch needs an id of its own; repeating a batch replaces its rows
    only. Returns the rows of the batch as written.
    """
    heads = accepted_for_append(v.accepted_heads).drop("n_lines")
    return _written_batch(spark, heads, os.path.join(target, "orders"), batch_id)


def _written_batch(spark: SparkSession, df: DataFrame, path: str, batch_id: int) -> DataFrame:
    _write_batch(df, path, batch_id)
    return spark.read.schema(df.schema).parquet(os.path.join(path, f"batch_id={batch_id}")).select(df.columns)


def flatten_baskets(baskets: DataFrame) -> DataFrame:
    """One order line per basket item with the column defaults applied."""
    flat = baskets.select("order_id", F.inline("items"))
    return cons.apply_defaults(flat, ORDER_DETAILS)


def append_order_lines(spark: SparkSession, baskets: DataFrame, heads: DataFrame,
                       target: str, batch_id: int) -> DataFrame:
    """Flatten baskets (order_id, items of product_id, quantity, subtotal)
    into order lines and append them under their header's order date.

    Every batch needs an id of its own; repeating a batch replaces its rows
    only. Returns the appended rows as written; lines whose header is unknown
    go to a null date partition.
    """
    rows = flatten_baskets(baskets)
    dates = heads.select(F.col("id").alias("order_id"),
                         F.to_date(round_ts("timestamp")).alias("order_date")).groupBy(
        "order_id").agg(F.min("order_date").alias("order_date"))
    return _written_batch(spark, rows.join(dates, "order_id", "left"), os.path.join(target, "order_lines"),
                          batch_id).select(rows.columns)


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the store table as CSV with a BOM and header; return the lines."""
    shops = ShopData(spark, folder).shops
    target = new_run_dir(spark, "store-export")
    write_csv_export(shops, os.path.join(target, "store"))
    return csv_lines(shops).select("id", "line")


def approx_distinct_customers_per_store(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per store and month (HyperLogLog++)."""
    heads = verdict_for(spark, folder).accepted_heads
    month = F.trunc(F.to_date(round_ts("timestamp")), "month")
    return heads.groupBy("store_id", month.alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd=0.01).alias("customers"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of order value per store (sketch)."""
    heads = verdict_for(spark, folder).accepted_heads.filter(F.col("n_lines") > 0)
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], 10000)
    return (heads.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("store_id", "orders", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def approx_heavy_customers(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Customers holding at least ``share`` of all accepted orders.

    Counts per customer come from a partially aggregated group-by, so a
    customer with a third of all orders costs one counter per task; the
    counts returned are exact, well within the allowed error.
    """
    heads = verdict_for(spark, folder).accepted_heads
    per = heads.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    total = heads.select(F.count(F.lit(1))).scalar()
    return per.filter(F.col("orders") >= total * F.lit(share))


def sample_orders_per_store(spark: SparkSession, folder: str, seed: int = 7,
                            fraction: float = 0.01) -> DataFrame:
    """A repeatable sample: each accepted order kept with probability
    ``fraction`` by a hash of seed and order id alone."""
    heads = verdict_for(spark, folder).accepted_heads
    return (heads.filter(uniform(seed, "sample", "id") < F.lit(fraction))
            .select("id", "store_id", round_ts("timestamp").alias("timestamp")))


def delete_orders_and_products(heads: DataFrame, lines: DataFrame, products: DataFrame,
                               order_ids: DataFrame, product_ids: DataFrame,
                               target: str | None = None) -> DataFrame:
    """Delete orders and products with all their lines (ON DELETE CASCADE).

    Headers keep num_product as it was. When ``target`` is given, new
    versions of the three tables are written to a fresh version folder
    under it; the inputs are never overwritten. Returns the lines left.
    """
    left = cons.delete_cascade(lines, order_ids, "order_id")
    left = cons.delete_cascade(left, product_ids, "product_id").select(*lines.columns)
    if target is not None:
        version = os.path.join(target, f"version={dt.datetime.now():%Y%m%d%H%M%S%f}")
        heads.join(order_ids.select(F.col(order_ids.columns[0]).alias("id")), "id",
                   "left_anti").write.parquet(os.path.join(version, "orders"))
        products.join(product_ids.select(F.col(product_ids.columns[0]).alias("id")), "id",
                      "left_anti").write.parquet(os.path.join(version, "products"))
        left.write.parquet(os.path.join(version, "order_lines"))
    return left


# Parent tables that refuse a delete while rows reference them: parent name,
# stored table, and the (child table, column) pairs that reference it.
RESTRICTING = [
    ("store", "shops", [("order_heads", "store_id")]),
    ("payment_method", "pay_methods", [("order_heads", "payment_method_id")]),
    ("customers", "members", [("order_heads", "customer_id")]),
    ("product_category", "categories", [("products", "category_id")]),
]


def restrict_deletes(spark: SparkSession, folder: str, requests: dict[str, DataFrame],
                     target: str | None = None) -> DataFrame:
    """Report delete requests per parent as blocked or allowed; with a
    ``target``, write new parent versions without the allowed keys."""
    d = ShopData(spark, folder)
    reports = []
    for parent, stored, refs in RESTRICTING:
        if parent not in requests:
            continue
        children = None
        for child_table, column in refs:
            part = d.table(child_table).select(F.col(column).alias("_ref"))
            children = part if children is None else children.unionByName(part)
        report = cons.delete_restrict(requests[parent], children, "_ref", parent)
        reports.append(report)
        if target is not None:
            allowed = report.filter(~F.col("blocked")).select("id")
            (d.table(stored).join(allowed, "id", "left_anti")
             .write.mode("overwrite").parquet(os.path.join(target, parent)))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# In-process database used when no shop database is configured: embedded
# Derby in memory, visible to this Spark driver's JVM only (no server, no port).
EMBEDDED_DB_URL = "jdbc:derby:memory:brewline;create=true"
EMBEDDED_DB_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"


def jdbc_table_io(spark: SparkSession, folder: str) -> DataFrame:
    """Write the shop's reference tables to new trial tables of the configured
    database and read them back in parallel ranges; per table the rows written
    and read. Without a configured database, a local session uses an embedded one."""
    from brewline.sources.jdbc import JdbcSettings, round_trip_counts
    local = spark.sparkContext.master.startswith("local")
    settings = JdbcSettings.from_env(*((EMBEDDED_DB_URL, EMBEDDED_DB_DRIVER) if local else ()))
    d = ShopData(spark, folder)
    tables = {"store": d.shops, "payment_method": d.pay_methods,
              "product_category": d.categories, "products": d.products,
              "customers": d.members}
    return round_trip_counts(spark, settings, tables)

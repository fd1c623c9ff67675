"""Keep rejected till orders in quarantine, and accept them once the customers they name have been loaded.

Customers, accepted orders and the quarantine are published together: a reader
finds an order either in quarantine or in the order tables, never in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.operators.orders import HEAD_COLUMNS, LINE_COLUMNS, OrderVerdict, validate_orders
from brewline.plans.order_jobs import accepted_for_append
from brewline.plans.reference_loads import load_table, load_time, rows_of
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.versions import VersionedTables


def _check(tables: VersionedTables, customers: list[str], heads: DataFrame, lines: DataFrame, data: ShopData) -> DataFrame:
    """Judge orders against the customers in the given files, then publish those files, the accepted orders and the new quarantine.

    Returns order_id and reasons of every order judged.
    """
    members = tables.spark.read.parquet(*customers)
    judged = validate_orders(heads, lines, data.shops, members, data.pay_methods, data.products)
    verdict = OrderVerdict(judged.verdicts.checkpoint(), judged.lines, heads.select(*HEAD_COLUMNS))
    stored = tables.files()
    tables.publish({
        "customers": customers,
        "orders": stored.get("orders", []) + tables.write("orders", accepted_for_append(verdict.accepted_heads).drop("n_lines")),
        "order_details": stored.get("order_details", []) + tables.write("order_details", verdict.accepted_lines),
        "quarantined_orders": tables.write("quarantined_orders", verdict.rejected_heads),
        "quarantined_lines": tables.write("quarantined_lines", verdict.rejected_lines)})
    return verdict.verdicts.select("order_id", "reasons")


def check_orders(tables: VersionedTables, data: ShopData) -> DataFrame:
    """Judge all till orders against the stored customers and start the tables with them."""
    tables.register({"customers": data.members})
    return _check(tables, tables.files()["customers"], data.heads, data.lines, data)


def retry_orders(tables: VersionedTables, data: ShopData) -> DataFrame:
    """Append the customers that wait in the landing files, then judge the quarantined orders again.

    Running it again finds no new customer and accepts nothing more.
    """
    customers = tables.read("customers")
    waiting = rows_of(load_table(data.landing, "customers", stored=customers), load_time())
    added = tables.write("customers", waiting.select(*[F.col(name).cast(kind) for name, kind in customers.dtypes]))
    return _check(tables, tables.files()["customers"] + added, tables.read("quarantined_orders").select(*HEAD_COLUMNS),
                  tables.read("quarantined_lines").select(*LINE_COLUMNS), data)


def retry_quarantined_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each order rejected at first, with its reasons before and after the waiting customers were loaded."""
    ensure_checkpoint_dir(spark)
    data = ShopData(spark, folder)
    tables = VersionedTables(spark, new_run_dir(spark, "order-retries"))
    before = check_orders(tables, data).filter(F.size("reasons") > 0).withColumnRenamed("reasons", "reasons_before")
    after = retry_orders(tables, data).withColumnRenamed("reasons", "reasons_after")
    return before.join(after, "order_id").withColumn("accepted", F.size("reasons_after") == 0)

"""Load the landing CSV files into the five reference tables.

Files are read from the landing table, split positionally, conformed to the
shop schema and checked: categories first, then payment methods and stores,
then products against the categories accepted in the same load, then
customers against the stored customer table. All five tables carry one load
time. A full load is listed as published only after every table is written, so
readers never see part of a load.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import (CUSTOMERS, PAYMENT_METHOD, PRODUCT_CATEGORY, PRODUCTS, STORE,
                              ShopData, TableSpec, create_tables)
from brewline.functions.timefns import ntz_literal
from brewline.operators.conform import LoadResult, apply_load_rules, conform
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.landing import csv_scan_positional, data_lines, infer_types
from brewline.sources.tables import list_children, write_table

STORE_FILE = "export/store.csv"
CUSTOMER_FILES = "export/customers_"
PRODUCT_FILE = "seed/products.csv"
PAYMENT_FILE = "seed/payment_method.csv"
CATEGORY_FILE = "seed/product_category.csv"

# Positional binding of each file's fields to table columns. The store file's
# fourth and fifth fields (city, region) land in district and city.
BINDINGS = {
    "store": ["id", "name", "address", "district", "city"],
    "customers": ["id", "name", "phone_number", "updated_at"],
    "products": ["id", "name", "category_id", "unit_price"],
    "payment_method": ["id", "method_name", "bank"],
    "product_category": ["id", "name"],
}
LOAD_ORDER = ["product_category", "payment_method", "store", "products", "customers"]


def load_time(as_of: dt.datetime | None = None) -> dt.datetime:
    """The one load time of a load, cut to whole seconds (read once)."""
    return (as_of or dt.datetime.now()).replace(microsecond=0)


def _lines(landing: DataFrame, table: str) -> DataFrame:
    if table == "customers":
        return data_lines(landing, F.col("path").startswith(CUSTOMER_FILES))
    path = {"store": STORE_FILE, "products": PRODUCT_FILE, "payment_method": PAYMENT_FILE,
            "product_category": CATEGORY_FILE}[table]
    return data_lines(landing, F.col("path") == path)


def _spec(table: str) -> TableSpec:
    return {"store": STORE, "customers": CUSTOMERS, "products": PRODUCTS,
            "payment_method": PAYMENT_METHOD, "product_category": PRODUCT_CATEGORY}[table]


def load_table(landing: DataFrame, table: str, categories: DataFrame | None = None,
               stored: DataFrame | None = None) -> LoadResult:
    """Verdict for every data line of one reference table's files."""
    spec = _spec(table)
    bind = BINDINGS[table]
    conformed = conform(_lines(landing, table), spec, bind)
    fk = [("category_id", categories)] if table == "products" and categories is not None else []
    order = "line_id" if table == "customers" else "line_no"
    columns = [c for c in bind if c != "updated_at"]
    return apply_load_rules(conformed, table, "id", order, fk_checks=fk, stored_keys=stored,
                            columns=columns)


def rows_of(result: LoadResult, as_of: dt.datetime) -> DataFrame:
    """Accepted rows in table layout, stamped with the load time."""
    spec = _spec(result.table)
    cols = [F.col(c) for c in result.columns]
    stamp = ntz_literal(load_time(as_of))
    return result.accepted.select(*cols, stamp.alias("updated_at")) \
        .select(*spec.column_names)


def load_all(landing: DataFrame, members: DataFrame,
             stored: dict[str, DataFrame] | None = None) -> dict[str, LoadResult]:
    """Verdicts for all five tables in key order.

    ``stored`` holds tables already loaded; their keys count as duplicates,
    so loading the same files again accepts nothing.
    """
    stored = dict(stored or {})
    results: dict[str, LoadResult] = {}
    cats = load_table(landing, "product_category", stored=stored.get("product_category"))
    results["product_category"] = cats
    accepted_cats = cats.accepted.select("id")
    if "product_category" in stored:
        accepted_cats = accepted_cats.unionByName(stored["product_category"].select("id"))
    results["payment_method"] = load_table(landing, "payment_method",
                                           stored=stored.get("payment_method"))
    results["store"] = load_table(landing, "store", stored=stored.get("store"))
    results["products"] = load_table(landing, "products", categories=accepted_cats,
                                     stored=stored.get("products"))
    customer_keys = members.select("id")
    if "customers" in stored:
        customer_keys = customer_keys.unionByName(stored["customers"].select("id"))
    results["customers"] = load_table(landing, "customers", stored=customer_keys)
    return results


def summary(results: dict[str, LoadResult]) -> DataFrame:
    """Per table: data lines, accepted, rejected and warned lines."""
    parts = [r.lines.select(F.lit(name).alias("table_name"), "accepted", "warnings")
             for name, r in results.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count(F.when(F.col("accepted") & (F.size("warnings") > 0), 1)).alias("warned"))


def _tagged(results: dict[str, LoadResult], accepted: bool) -> DataFrame:
    parts = [r.lines.filter(F.col("accepted") == accepted)
             .select("path", "line_no", F.lit(name).alias("table_name"), "reasons", "warnings")
             for name, r in results.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union


def rejected_lines(results: dict[str, LoadResult]) -> DataFrame:
    """Refused lines of all tables with their reasons."""
    return _tagged(results, False).select("path", "line_no", "table_name", "reasons")


REFERENCE_SPECS = (PRODUCT_CATEGORY, PAYMENT_METHOD, STORE, PRODUCTS, CUSTOMERS)


def load_database(target: str) -> str:
    """Catalog database of the reference tables stored under ``target``."""
    return "shop_" + hashlib.sha1(target.encode()).hexdigest()[:10]


def create_load_tables(spark: SparkSession, target: str) -> None:
    """Create the catalog's reference tables under ``target`` where missing.

    Each load adds a partition to ``<table>_loads``. The tables that readers
    use are views of the loads listed in ``published_loads``, so one new row
    there makes all tables of a load visible at once.
    """
    database = load_database(target)
    create_tables(spark, database, target, tuple(replace(spec, name=f"{spec.name}_loads") for spec in REFERENCE_SPECS), "load_id")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.published_loads (load_id STRING, as_of STRING) USING parquet "
              f"LOCATION '{target.rstrip('/')}/published_loads'")
    for spec in REFERENCE_SPECS:
        spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{spec.name}` AS SELECT {', '.join(spec.column_names)}, load_id "
                  f"FROM `{database}`.`{spec.name}_loads` WHERE load_id IN (SELECT load_id FROM `{database}`.published_loads)")


def announce_load(spark: SparkSession, target: str, load_id: str, as_of: dt.datetime) -> None:
    """List a load as published."""
    spark.createDataFrame([(load_id, as_of.isoformat())], "load_id string, as_of string").coalesce(1).write.insertInto(
        f"`{load_database(target)}`.published_loads")


def publish_load(spark: SparkSession, results: dict[str, LoadResult], target: str,
                 as_of: dt.datetime) -> str:
    """Write the five tables and the rejected lines, then publish them at once.

    A load that fails before its last step is never listed, so readers ignore
    its files.
    """
    load_id = f"{as_of:%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"
    for table in LOAD_ORDER:
        rows_of(results[table], as_of).write.mode("overwrite").parquet(
            os.path.join(target, f"{table}_loads", f"load_id={load_id}"))
        spark.sql(f"ALTER TABLE `{load_database(target)}`.`{table}_loads` ADD IF NOT EXISTS PARTITION (load_id='{load_id}')")
    rejected_lines(results).write.mode(
        "overwrite").parquet(os.path.join(target, "_rejects", f"load_id={load_id}"))
    _tagged(results, True).filter(F.size("warnings") > 0).select(
        "path", "line_no", "table_name", "warnings").write.mode("overwrite").parquet(
        os.path.join(target, "_warnings", f"load_id={load_id}"))
    announce_load(spark, target, load_id, as_of)
    return load_id


def published_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The tables of every published load under ``target`` (empty if none)."""
    listed = os.path.join(target, "published_loads")
    if not list_children(spark, listed):
        return {}
    ids = [r.load_id for r in spark.read.schema("load_id string").parquet(listed).collect()]
    return {table: spark.read.parquet(*[os.path.join(target, f"{table}_loads", f"load_id={i}") for i in ids])
            for table in LOAD_ORDER} if ids else {}


def load_reference_tables_into(spark: SparkSession, folder: str, target: str,
                               as_of: dt.datetime | None = None) -> DataFrame:
    """Load all landing files into ``target``; return the per-table counts.

    Keys already published under ``target`` count as stored, so a repeated
    load of the same files accepts nothing and publishes empty tables.
    """
    d = ShopData(spark, folder)
    as_of = load_time(as_of)
    ensure_checkpoint_dir(spark)
    create_load_tables(spark, target)
    results = load_all(d.landing, d.members, stored=published_tables(spark, target))
    # Each table's verdicts are checkpointed once: the table, reject,
    # warning and count outputs then read them instead of re-running the
    # load rules, and the lineage back to the landing files is cut.
    results = {name: LoadResult(r.table, r.lines.checkpoint(), r.columns)
               for name, r in results.items()}
    publish_load(spark, results, target, as_of)
    return summary(results)


def load_reference_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load all reference tables into a fresh folder of this run; per-table counts."""
    target = new_run_dir(spark, "reference-load")
    return load_reference_tables_into(spark, folder, target)


def _results(spark: SparkSession, folder: str) -> dict[str, LoadResult]:
    d = ShopData(spark, folder)
    return load_all(d.landing, d.members)


def load_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return rejected_lines(_results(spark, folder))


def load_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return (_tagged(_results(spark, folder), True).filter(F.size("warnings") > 0)
            .select("path", "line_no", "table_name", "warnings"))


def _table_load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load one reference table on its own: write the table, its rejected
    lines and its warnings under a fresh folder; return the table written.

    Products are checked against the categories accepted from the same
    landing files, customers against the stored customers.
    """
    results = _results(spark, folder)
    run = new_run_dir(spark, f"load-{table}")
    result = LoadResult(results[table].table, results[table].lines.checkpoint(),
                        results[table].columns)
    written = write_table(rows_of(result, load_time()), os.path.join(run, table))
    (result.rejected.select("path", "line_no", "reasons")
     .write.parquet(os.path.join(run, "_rejects")))
    (result.accepted.filter(F.size("warnings") > 0).select("path", "line_no", "warnings")
     .write.parquet(os.path.join(run, "_warnings")))
    return written


def load_stores(spark: SparkSession, folder: str) -> DataFrame:
    return _table_load(spark, folder, "store")


def load_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _table_load(spark, folder, "customers")


def load_products(spark: SparkSession, folder: str) -> DataFrame:
    return _table_load(spark, folder, "products")


def load_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    return _table_load(spark, folder, "payment_method")


def load_categories(spark: SparkSession, folder: str) -> DataFrame:
    return _table_load(spark, folder, "product_category")


def conform_to_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Store file lines conformed to the store schema, with errors and warnings."""
    lines = _lines(ShopData(spark, folder).landing, "store")
    return conform(lines, STORE, BINDINGS["store"]).select(
        "line_no", "id", "name", "address", "district", "city", "errors", "warnings")


def csv_scan_positional_query(spark: SparkSession, folder: str) -> DataFrame:
    return csv_scan_positional(ShopData(spark, folder).landing)


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    return infer_types(ShopData(spark, folder).landing, F.col("path").startswith(CUSTOMER_FILES))


def enforce_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Customer lines: which line of each key is kept, and which line won.

    The key is the first field as exact text; stored ids match the text of
    their decimal digits. Lines without a key are left out.
    """
    d = ShopData(spark, folder)
    lines = data_lines(d.landing, F.col("path").startswith(CUSTOMER_FILES)).select(
        "line_id", F.element_at("fields", 1).alias("key_text")).filter(F.col("key_text").isNotNull())
    firsts = lines.groupBy("key_text").agg(F.min("line_id").alias("_first"))
    stored = d.members.select(F.col("id").cast("string").alias("key_text")).distinct() \
        .withColumn("_stored", F.lit(True))
    joined = lines.join(firsts, "key_text").join(stored, "key_text", "left")
    is_stored = F.col("_stored").isNotNull()
    return joined.select(
        "line_id", "key_text",
        (~is_stored & (F.col("line_id") == F.col("_first"))).alias("kept"),
        F.when(~is_stored, F.col("_first")).alias("winner"))

"""Synthetic retail data of any size, reproducible from a seed.

Stores, customers and priced orders are generated as distributed Spark jobs
from ``spark.range``: every value is a hash draw of (seed, salt, row key), so
the same seed gives the same rows under any partitioning, and the volume is a
parameter, not a loop. The registered entry points size their output from
the stored tables (one store per stored store, one customer per member, one
order per stored order header) and draw over the stored catalogue.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.functions.draws import uniform, uniform_int, uuid4_text, weighted_pick
from brewline.functions.joins import bounded_broadcast
from brewline.operators import sampling as smp
from brewline.operators.constraints import append_by_name
from brewline.session import new_run_dir
from brewline.sources.export import write_csv_export
from brewline.sources.tables import write_table

SEED = 42
START = "2025-08-01 00:00:00"
END = "2026-06-01 00:00:00"
BRAND = "Ondrava Coffee"

# Region weights of the store generator.
REGION_WEIGHTS = {"Upland": 35, "Midcoast": 20, "Delta": 45}
# Given names for synthetic customers (invented).
GIVEN_NAMES = ["Anh", "Bao", "Chi", "Dung", "Giang", "Hai", "Hoa", "Khanh", "Lan", "Linh",
               "Minh", "Nam", "Ngoc", "Phuong", "Quan", "Thao", "Trang", "Tuan", "Vy", "Yen"]
TIERS = ["regular", "gold", "silver"]
# Lines per order and quantity per line: values 1-4 with these weights.
LINE_COUNT_WEIGHTS = [0.50, 0.25, 0.15, 0.10]
QUANTITY_WEIGHTS = [0.65, 0.20, 0.10, 0.05]
# Key ranges drawn uniformly, both bounds included.
STORE_IDS = (1, 1000)
CUSTOMER_IDS = (1, 1000200)
PAYMENT_METHOD_IDS = (1, 12)
HOUSE_NUMBERS = (1, 800)
CUSTOMER_ID_OFFSET = 1000000


def store_hierarchy(shops: DataFrame) -> DataFrame:
    """(region, city, street) triples of the stored shops: region is the
    column holding the region (city), city the district, and street the
    address after its house number."""
    return shops.select(F.col("city").alias("region"), F.col("district").alias("city"),
                        F.expr("substring(address, instr(address, ' ') + 1)").alias("street")
                        ).distinct()


def weighted_choice(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    members = ShopData(spark, folder).members.select("id")
    regions, weights = zip(*REGION_WEIGHTS.items())
    return smp.weighted_choice(members, "id", seed, list(regions), list(weights))


def sample_per_group(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    d = ShopData(spark, folder)
    groups = d.heads.groupBy(F.col("id").alias("order_id")).agg(F.max("num_product").alias("k"))
    return smp.sample_per_group(groups, "order_id", "k",
                                d.products.select(F.col("id").alias("product_id")),
                                "product_id", seed)


def hierarchical_choice(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    shops = ShopData(spark, folder).shops
    return smp.hierarchical_choice(shops.select("id"), "id", store_hierarchy(shops), seed,
                                   REGION_WEIGHTS).select("id", "region", "city", "street")


def draw_keys(rows: DataFrame, key: str, seed: int) -> DataFrame:
    return rows.select(
        key,
        uniform_int(seed, "store", *STORE_IDS, key).alias("store_id"),
        uniform_int(seed, "customer", *CUSTOMER_IDS, key).alias("customer_id"),
        uniform_int(seed, "payment", *PAYMENT_METHOD_IDS, key).alias("payment_method_id"),
        uniform_int(seed, "house", *HOUSE_NUMBERS, key).alias("house_no"))


def assign_uniform_keys(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    ids = ShopData(spark, folder).heads.select("id").distinct()
    return draw_keys(ids, "id", seed)


def surrogate_ids(spark: SparkSession, folder: str, seed: int = SEED,
                  offset: int = CUSTOMER_ID_OFFSET) -> DataFrame:
    members = ShopData(spark, folder).members.select("id")
    with_uuid = members.withColumn("uuid", uuid4_text(seed, "uuid", "id"))
    return smp.sequence_ids(with_uuid, "id", offset).select("id", "uuid", "seq_id")


def compose_strings(spark: SparkSession, folder: str, brand: str = BRAND) -> DataFrame:
    shops = ShopData(spark, folder).shops
    house = F.substring_index("address", " ", 1)
    street = F.expr("substring(address, instr(address, ' ') + 1)")
    return shops.select("id", F.concat(house, F.lit(" "), street).alias("address"),
                        F.concat(F.lit(brand), F.lit(" "), F.col("district")).alias("store_name"))


def contacts(rows: DataFrame, key: str, seed: int, names: list[str]) -> DataFrame:
    return rows.withColumn("name", smp.pick_from_list(seed, "name", key, names)) \
               .withColumn("phone_number", smp.digits(seed, "phone", key, 9))


def synthetic_contacts(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    members = ShopData(spark, folder).members.select("id")
    return contacts(members, "id", seed, GIVEN_NAMES).select("id", "name", "phone_number")


def timestamp_between(spark: SparkSession, folder: str, seed: int = SEED) -> DataFrame:
    members = ShopData(spark, folder).members.select("id")
    ts = smp.seconds_between(seed, "ts", "id", START, END, include_end=True)
    return members.select("id", ts.alias("ts")).withColumn(
        "ts_text", F.date_format("ts", "yyyy-MM-dd HH:mm:ss"))


# -- tables ---------------------------------------------------------------------
def make_stores(spark: SparkSession, hierarchy: DataFrame, n: int, seed: int,
                brand: str = BRAND) -> DataFrame:
    """A store export of n rows in export column order."""
    rows = spark.range(1, n + 1).select(F.col("id").cast("int").alias("shop_id"))
    picked = smp.hierarchical_choice(rows, "shop_id", hierarchy, seed, REGION_WEIGHTS)
    house = uniform_int(seed, "house", *HOUSE_NUMBERS, "shop_id")
    return picked.select(
        "shop_id", F.concat(F.lit(brand), F.lit(" "), F.col("city")).alias("shop_name"),
        F.concat(house.cast("string"), F.lit(" "), F.col("street")).alias("address"),
        "city", "region")


def make_customers(spark: SparkSession, n: int, seed: int, names: list[str] = GIVEN_NAMES,
                   offset: int = CUSTOMER_ID_OFFSET) -> DataFrame:
    rows = spark.range(offset + 1, offset + n + 1).select(F.col("id"))
    rows = contacts(rows, "id", seed, names)
    tier = weighted_pick(uniform(seed, "tier", "id"), TIERS, [1, 1, 1])
    ts = smp.seconds_between(seed, "updated", "id", START, END, include_end=True)
    return rows.select("id", "name", "phone_number", ts.alias("updated_at"), tier.alias("tier"))


def make_orders(spark: SparkSession, products: DataFrame, n: int, seed: int,
                start: str = START, end: str = END) -> tuple[DataFrame, DataFrame]:
    """n order headers and their priced lines."""
    rows = spark.range(n).select(F.col("id").alias("_n"))
    heads = rows.select(
        "_n", uuid4_text(seed, "order", "_n").alias("id"),
        smp.seconds_between(seed, "order_ts", "_n", start, end, include_end=False).alias("timestamp"),
        uniform_int(seed, "store", *STORE_IDS, "_n").alias("store_id"),
        uniform_int(seed, "customer", *CUSTOMER_IDS, "_n").alias("customer_id"),
        uniform_int(seed, "payment", *PAYMENT_METHOD_IDS, "_n").alias("payment_method_id"),
        weighted_pick(uniform(seed, "lines", "_n"), [1, 2, 3, 4], LINE_COUNT_WEIGHTS)
        .cast("int").alias("num_product"),
        F.lit(None).cast("string").alias("status"))
    catalogue = products.select(F.col("id").alias("product_id"), "unit_price")
    picks = smp.sample_per_group(heads.select("_n", "num_product"), "_n", "num_product",
                                 catalogue.select("product_id"), "product_id", seed)
    qty = weighted_pick(uniform(seed, "qty", "_n", "product_id"), [1, 2, 3, 4], QUANTITY_WEIGHTS)
    lines = (picks.join(bounded_broadcast(catalogue), "product_id")
             .join(heads.select("_n", F.col("id").alias("order_id")), "_n")
             .select("order_id", "product_id", qty.cast("int").alias("quantity"), "unit_price"))
    lines = lines.select("order_id", "product_id", "quantity",
                         (F.col("unit_price") * F.col("quantity")).cast("int").alias("subtotal"),
                         F.lit(0).alias("discount_percent"), F.lit(False).alias("is_suggestion"))
    return heads.drop("_n"), lines


def synthesize_stores(spark: SparkSession, folder: str, seed: int = SEED,
                      n: int = 1000) -> DataFrame:
    shops = ShopData(spark, folder).shops
    stores = make_stores(spark, store_hierarchy(shops), n, seed)
    write_csv_export(stores, os.path.join(new_run_dir(spark, "stores"), "store"))
    return stores


def synthesize_customers(spark: SparkSession, folder: str, seed: int = SEED,
                         n: int = 200) -> DataFrame:
    members = ShopData(spark, folder).members.select("id", "name", "phone_number", "updated_at")
    result = append_by_name(members, make_customers(spark, n, seed))
    write_csv_export(result, os.path.join(new_run_dir(spark, "customers"), "customers"))
    return result


def synthesize_orders(spark: SparkSession, folder: str, seed: int = SEED,
                      n: int | None = None) -> DataFrame:
    """Order headers of ``n`` synthetic orders (as many as the stored
    headers by default); their priced lines are written beside them."""
    d = ShopData(spark, folder)
    n = n or d.heads.count()
    heads, lines = make_orders(spark, d.products, n, seed)
    run = new_run_dir(spark, "orders")
    written = write_table(heads, os.path.join(run, "orders"))
    lines.write.parquet(os.path.join(run, "order_lines"))
    return written


def generate_retail_dataset(spark: SparkSession, folder: str, seed: int = SEED,
                            n_orders: int | None = None) -> DataFrame:
    """Stores, customers and priced orders; returns one row per order line."""
    d = ShopData(spark, folder)
    n_orders = n_orders or d.heads.count()
    target = new_run_dir(spark, "dataset")
    make_stores(spark, store_hierarchy(d.shops), d.shops.count(), seed).write.parquet(
        os.path.join(target, "stores"))
    make_customers(spark, d.members.count(), seed).write.parquet(os.path.join(target, "customers"))
    heads, lines = make_orders(spark, d.products, n_orders, seed)
    heads.write.parquet(os.path.join(target, "orders"))
    lines.write.parquet(os.path.join(target, "order_lines"))
    written_heads = spark.read.parquet(os.path.join(target, "orders"))
    written_lines = spark.read.parquet(os.path.join(target, "order_lines"))
    return written_lines.join(written_heads.withColumnRenamed("id", "order_id"), "order_id").select(
        "order_id", "product_id", "quantity", "subtotal", "num_product",
        F.col("timestamp").alias("order_ts"), "store_id", "customer_id", "payment_method_id")

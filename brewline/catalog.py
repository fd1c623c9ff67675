"""Table specs of the shop schema and readers for the stored tables.

A spec carries what Spark itself does not enforce on Parquet: column order,
maximum string lengths, required columns, defaults, the primary key and the
foreign keys. Operators take a spec instead of hard-coding the schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Column:
    name: str
    type: str                 # Spark SQL type name
    required: bool = True
    max_len: int | None = None
    default: object = None    # value for an omitted column; None means no default


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str = "id"
    cascade: bool = False     # ON DELETE CASCADE; otherwise the delete is refused


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    primary_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.type}" for c in self.columns)


# The seven tables of the shop database, parents first.
STORE = TableSpec("store", (
    Column("id", "INT"), Column("name", "STRING", max_len=20),
    Column("address", "STRING", max_len=50), Column("district", "STRING", max_len=50),
    Column("city", "STRING", max_len=50), Column("updated_at", "TIMESTAMP_NTZ", required=False),
), primary_key=("id",))

PAYMENT_METHOD = TableSpec("payment_method", (
    Column("id", "INT"), Column("method_name", "STRING", max_len=20),
    Column("bank", "STRING", max_len=20), Column("updated_at", "TIMESTAMP_NTZ", required=False),
), primary_key=("id",))

CUSTOMERS = TableSpec("customers", (
    Column("id", "INT"), Column("name", "STRING", max_len=20),
    Column("phone_number", "STRING", max_len=15),
    Column("updated_at", "TIMESTAMP_NTZ", required=False),
), primary_key=("id",))

PRODUCT_CATEGORY = TableSpec("product_category", (
    Column("id", "INT"), Column("name", "STRING", max_len=20),
    Column("updated_at", "TIMESTAMP_NTZ", required=False),
), primary_key=("id",))

PRODUCTS = TableSpec("products", (
    Column("id", "STRING", max_len=250), Column("name", "STRING", max_len=20),
    Column("category_id", "INT"), Column("unit_price", "INT"),
    Column("updated_at", "TIMESTAMP_NTZ", required=False),
), primary_key=("id",), foreign_keys=(ForeignKey("category_id", "product_category"),))

ORDERS = TableSpec("orders", (
    Column("id", "STRING", max_len=250), Column("timestamp", "TIMESTAMP_NTZ"),
    Column("store_id", "INT"), Column("customer_id", "INT"),
    Column("payment_method_id", "INT"), Column("num_product", "INT"),
    Column("status", "STRING", required=False, max_len=5),
), primary_key=("id",), foreign_keys=(
    ForeignKey("store_id", "store"), ForeignKey("customer_id", "customers"),
    ForeignKey("payment_method_id", "payment_method"),
))

ORDER_DETAILS = TableSpec("order_details", (
    Column("order_id", "STRING", max_len=250), Column("product_id", "STRING", max_len=250),
    Column("quantity", "INT"), Column("discount_percent", "INT", default=0),
    Column("subtotal", "INT"), Column("is_suggestion", "BOOLEAN", default=False),
), foreign_keys=(
    ForeignKey("order_id", "orders", cascade=True),
    ForeignKey("product_id", "products", cascade=True),
))

SHOP_TABLES: tuple[TableSpec, ...] = (
    STORE, PAYMENT_METHOD, CUSTOMERS, PRODUCT_CATEGORY, PRODUCTS, ORDERS, ORDER_DETAILS)
SPECS = {t.name: t for t in SHOP_TABLES}

def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class ShopData:
    """The stored shop tables of one folder, read lazily."""
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def heads(self) -> DataFrame:
        return self.table("order_heads")

    @property
    def lines(self) -> DataFrame:
        return self.table("order_lines")

    @property
    def shops(self) -> DataFrame:
        return self.table("shops")

    @property
    def members(self) -> DataFrame:
        return self.table("members")

    @property
    def pay_methods(self) -> DataFrame:
        return self.table("pay_methods")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @property
    def feed(self) -> DataFrame:
        return self.table("change_feed")

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_files")


def create_tables(spark: SparkSession, database: str, location: str,
                  specs: tuple[TableSpec, ...] = SHOP_TABLES,
                  partition_column: str | None = None) -> dict[str, bool]:
    """Create the tables of ``specs`` in ``database`` under ``location``,
    parents first, leaving existing tables alone. Returns, per table, whether
    it was created now.

    Tables are Parquet at ``<location>/<table>``; with ``partition_column``
    each load adds one partition. Lengths, keys and required columns stay in
    the spec, since Parquet tables do not enforce them.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location.rstrip('/')}'")
    created = {}
    for spec in specs:
        name = f"`{database}`.`{spec.name}`"
        exists = spark.catalog.tableExists(f"`{database}`.`{spec.name}`")
        columns = spec.ddl()
        partitioning = ""
        if partition_column:
            columns += f", `{partition_column}` STRING"
            partitioning = f" PARTITIONED BY (`{partition_column}`)"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{partitioning} "
                  f"LOCATION '{location.rstrip('/')}/{spec.name}'")
        created[spec.name] = not exists
    return created


def create_shop_tables(spark: SparkSession, database: str, location: str) -> DataFrame:
    """Create the shop's seven tables where missing, and describe each as it is now.

    One row per table: whether it was created or existed, its rows, columns,
    columns that may be null, primary key and the tables it refers to.
    """
    created = create_tables(spark, database, location)
    tables = []
    for spec in SHOP_TABLES:
        table = spark.table(f"`{database}`.`{spec.name}`")
        key = F.lit(",".join(spec.primary_key) or None).cast("string")
        tables.append(table.agg(F.count("*").alias("n_rows")).select(
            F.lit(spec.name).alias("table_name"), F.lit("created" if created[spec.name] else "exists").alias("status"), "n_rows",
            _names(table.columns).alias("column_names"),
            _names([c.name for c in spec.columns if not c.required]).alias("nullable"), key.alias("primary_key"),
            _names(sorted({k.parent for k in spec.foreign_keys})).alias("parents")))
    return reduce(DataFrame.unionByName, tables)


def _names(names: list[str]):
    return F.array(*map(F.lit, names)).cast("array<string>")

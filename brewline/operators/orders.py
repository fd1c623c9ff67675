"""Order operators: validate whole orders, price and count their lines.

An order is its header rows plus its line rows, joined by the order id as
exact bytes. Validation decides per order, never per row: one bad line rejects
the header and every line with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.functions.joins import bounded_broadcast, fits_broadcast

HEAD_COLUMNS = ["id", "timestamp", "store_id", "customer_id", "payment_method_id",
                "num_product", "status"]
HEAD_REQUIRED = ["timestamp", "store_id", "customer_id", "payment_method_id", "num_product"]
LINE_COLUMNS = ["order_id", "product_id", "quantity", "discount_percent", "subtotal",
                "is_suggestion"]
LINE_REQUIRED = ["quantity", "discount_percent", "subtotal", "is_suggestion"]

# Header foreign keys: (column, reason code); the parent table is passed in.
HEAD_FKS = [("store_id", "fk_store"), ("customer_id", "fk_customer"),
            ("payment_method_id", "fk_payment_method")]


@dataclass
class OrderVerdict:
    """Result of validating orders.

    verdicts: one row per order id seen in headers or lines: order_id,
      has_header, reasons (sorted distinct codes, empty when accepted), n_heads
      (distinct header rows) and n_lines (line rows, repeats counted), plus the
      order's header columns when it has exactly one distinct header row.
    """
    verdicts: DataFrame
    lines: DataFrame

    @property
    def rejected(self) -> DataFrame:
        return (self.verdicts.filter(F.size("reasons") > 0)
                .select("order_id", "reasons", "n_heads", "n_lines"))

    @property
    def accepted_heads(self) -> DataFrame:
        """One row per accepted order: its distinct header, n_lines, and the
        units and stored revenue of its lines (0 without lines)."""
        return (self.verdicts.filter(F.col("has_header") & (F.size("reasons") == 0))
                .select(*HEAD_COLUMNS, "n_lines", "units", "revenue"))

    @property
    def accepted_lines(self) -> DataFrame:
        """Line rows of accepted orders, identical repeats kept."""
        ids = self.accepted_heads.select(F.col("id").alias("order_id"))
        return self.lines.join(ids, "order_id", "left_semi")

    @property
    def rejected_heads(self) -> DataFrame:
        bad = self.verdicts.filter(F.size("reasons") > 0).select(
            F.col("order_id").alias("id"), "reasons")
        return self._heads.join(bad, "id", "inner")

    @property
    def rejected_lines(self) -> DataFrame:
        bad = self.verdicts.filter(F.size("reasons") > 0).select("order_id", "reasons")
        return self.lines.join(bad, "order_id", "inner")

    _heads: DataFrame = None


def _parent_keys(parent: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct parent keys with a true flag, for a duplicate-safe left join.

    A parent proven small is gathered into one partition before the
    duplicate removal, which then needs no shuffle, and is broadcast.
    """
    keys = parent.select(F.col("id").alias(column)).where(F.col(column).isNotNull())
    if fits_broadcast(keys):
        return F.broadcast(keys.coalesce(1).distinct().withColumn(flag, F.lit(True)))
    return keys.distinct().withColumn(flag, F.lit(True))


def validate_orders(heads: DataFrame, lines: DataFrame, shops: DataFrame,
                    members: DataFrame, pay_methods: DataFrame,
                    products: DataFrame) -> OrderVerdict:
    """Decide every order as a whole.

    Reason codes: 'no_header'; 'pk_conflict' (two different header rows);
    'null_<column>' for a required header column; 'fk_store', 'fk_customer',
    'fk_payment_method'; 'line_null_<column>' for a required line column;
    'fk_product'. Identical header rows count once.

    Plan: identical header rows are removed first with a map-side partial
    aggregation, so a header sent many times collapses before any shuffle;
    the distinct rows are then aggregated per order id. Parents join by
    broadcast when their size is proven small. Lines are pre-aggregated per
    order in the same way, so a hot order id never sends its raw rows to one
    task.
    """
    h = heads.select(*HEAD_COLUMNS).dropDuplicates()
    parents = {"store_id": shops, "customer_id": members, "payment_method_id": pay_methods}
    for column, code in HEAD_FKS:
        h = h.join(_parent_keys(parents[column], column, f"_ok_{code}"), column, "left")
    head_aggs = [F.count(F.lit(1)).alias("n_heads")]
    head_aggs += [F.max(F.col(c).isNull()).alias(f"_null_{c}") for c in HEAD_REQUIRED]
    head_aggs += [F.max(F.col(c).isNotNull() & F.col(f"_ok_{code}").isNull()).alias(f"_{code}")
                  for c, code in HEAD_FKS]
    head_aggs += [F.first(c).alias(c) for c in HEAD_COLUMNS if c != "id"]
    head_agg = h.groupBy("id").agg(*head_aggs)

    product_keys = _parent_keys(products, "product_id", "_ok_product")
    l = lines.select(*LINE_COLUMNS).join(product_keys, "product_id", "left")
    line_aggs = [F.count(F.lit(1)).alias("n_lines")]
    line_aggs += [F.max(F.col(c).isNull()).alias(f"_line_null_{c}") for c in LINE_REQUIRED]
    line_aggs += [F.max(F.col("_ok_product").isNull()).alias("_fk_product")]
    # An accepted order keeps all of its lines, so these per-order sums are
    # also the sums over its accepted lines; order-level reports need no
    # second pass over the lines.
    line_aggs += [F.sum(F.col("quantity").cast("bigint")).alias("_units"),
                  F.sum(F.col("subtotal").cast("bigint")).alias("_revenue")]
    line_agg = l.groupBy("order_id").agg(*line_aggs)

    joined = head_agg.join(line_agg, head_agg["id"] == line_agg["order_id"], "full_outer")
    has_header = F.col("n_heads").isNotNull()
    codes = [F.when(~has_header, F.lit("no_header")),
             F.when(F.col("n_heads") > 1, F.lit("pk_conflict"))]
    codes += [F.when(F.col(f"_null_{c}"), F.lit(f"null_{c}")) for c in HEAD_REQUIRED]
    codes += [F.when(F.col(f"_{code}"), F.lit(code)) for _, code in HEAD_FKS]
    codes += [F.when(F.col(f"_line_null_{c}"), F.lit(f"line_null_{c}")) for c in LINE_REQUIRED]
    codes += [F.when(F.col("_fk_product"), F.lit("fk_product"))]
    verdicts = joined.select(
        F.coalesce(head_agg["id"], line_agg["order_id"]).alias("order_id"),
        has_header.alias("has_header"),
        F.array_sort(F.array_compact(F.array(*codes))).alias("reasons"),
        F.coalesce(F.col("n_heads"), F.lit(0)).cast("bigint").alias("n_heads"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(head_agg["id"], line_agg["order_id"]).alias("id"),
        *[F.col(c) for c in HEAD_COLUMNS if c != "id"],
        F.coalesce(F.col("_units"), F.lit(0)).alias("units"),
        F.coalesce(F.col("_revenue"), F.lit(0)).alias("revenue"),
    )
    return OrderVerdict(verdicts=verdicts, lines=lines.select(*LINE_COLUMNS),
                        _heads=heads.select(*HEAD_COLUMNS))


def scan_products(products: DataFrame) -> DataFrame:
    """The catalogue columns the order writer needs, exactly as stored."""
    return products.select("id", "name", "unit_price")


def price_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Price each line at the catalogue price: subtotal = unit_price * quantity.

    Products match on exact bytes; lines with unknown products drop out. The
    multiply runs in bigint so large quantities cannot overflow int.
    """
    catalogue = bounded_broadcast(products.select(
        F.col("id").alias("product_id"), "unit_price"))
    return lines.join(catalogue, "product_id", "inner").select(
        "order_id", "product_id", "quantity", "unit_price",
        (F.col("unit_price").cast("bigint") * F.col("quantity").cast("bigint")).alias("subtotal"),
        F.col("subtotal").alias("stored_subtotal"),
    )


def count_order_lines(lines: DataFrame) -> DataFrame:
    """Per order id: line rows (repeats counted), units and distinct products."""
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("num_product"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        F.count_distinct("product_id").alias("distinct_products"),
    )


def order_value(accepted_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: its line rows and its value at catalogue prices."""
    priced = price_lines(accepted_lines, products)
    return priced.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("num_product"),
        F.sum("subtotal").cast("bigint").alias("order_total"),
    )


"""Daily revenue as it was known when the day closed, beside what later records made of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.functions.timefns import ltz_epoch_millis, ntz_from_epoch_millis
from brewline.operators import cdc
from brewline.session import ensure_checkpoint_dir

NEVER = (1 << 63) - 1  # the closing time of the final state, which uses every record


def _closing_time(day: str) -> Column:
    """Epoch milliseconds of the midnight (UTC) that ends a date."""
    return (F.unix_date(day) + 1).cast("bigint") * 86_400_000


def order_states(changes: DataFrame) -> DataFrame:
    """Orders as known when their day closed, and as known now (closed_at is ``NEVER``).

    An order whose time was corrected can belong to one day at that day's
    close and to another one now, so each of its dates is looked at by itself.
    """
    records = cdc.with_images(changes, "orders").select(
        F.col("_key").alias("order_id"), cdc.position().alias("position"), "op", "arrived", F.col("_after.store_id").alias("store_id"),
        F.to_date(ntz_from_epoch_millis("_after.timestamp")).alias("order_date"))
    closings = records.filter(F.col("order_date").isNotNull()).select("order_id", _closing_time("order_date").alias("closed_at")).distinct()
    seen = records.join(closings, "order_id").filter(F.col("arrived") < F.col("closed_at")).unionByName(
        records.withColumn("closed_at", F.lit(NEVER)))
    last = seen.groupBy("order_id", "closed_at").agg(F.max_by(F.struct("op", "store_id", "order_date"), "position").alias("last"))
    return last.select("order_id", "closed_at", "last.*").filter(
        (F.col("op") != "d") & F.col("order_date").isNotNull()
        & ((F.col("closed_at") == NEVER) | (F.col("closed_at") == _closing_time("order_date")))).drop("op")


def line_revenue(changes: DataFrame, states: DataFrame) -> DataFrame:
    """Revenue of each order state (order_id, closed_at) from the line records that had arrived by then.

    As in any rebuild of the lines, records before the latest snapshot known at
    that time don't count, and a record delivered again counts once, from its
    first arrival.
    """
    records = changes.filter(F.col("table_name") == "order_details")
    snapshots = F.broadcast(  # one row: a feed holds few snapshots, each at one log position
        records.filter(F.col("op") == "r").groupBy("table_name", F.struct("file_no", "pos").alias("place")).agg(
            F.min("arrived").alias("arrived")).groupBy("table_name").agg(F.collect_list(F.struct("arrived", "place")).alias("snapshots")))
    once = records.groupBy("table_name", "file_no", "pos", "row", "op", F.when(F.col("op") == "r", F.col("after")).alias("image")).agg(
        F.min("arrived").alias("arrived"), F.first("before").alias("before"), F.first("after").alias("after"))
    placed = once.join(snapshots, "table_name", "left").withColumn("place", F.struct("file_no", "pos"))
    rows = cdc.signed_rows(placed, "order_details", "arrived", "place", "snapshots")
    known = rows.join(states.select("order_id", "closed_at"), "order_id").filter(F.col("arrived") < F.col("closed_at"))
    replaced = F.exists("snapshots", lambda s: (s["arrived"] < F.col("closed_at")) & (s["place"] > F.col("place")))
    counted = known.filter(~F.coalesce(replaced, F.lit(False))).groupBy("closed_at", *cdc.image_columns("order_details")).agg(
        F.sum("_n").alias("n"))
    return counted.filter(F.col("n") > 0).groupBy("order_id", "closed_at").agg(F.sum(F.col("n") * F.col("subtotal")).alias("revenue"))


def restate_days(changes: DataFrame) -> DataFrame:
    """Per store and day, orders and revenue at the day's close and now.

    ``changes`` are decoded change records with ``arrived``, the epoch
    milliseconds at which the broker took each one.
    """
    states = order_states(changes).checkpoint()
    full = states.join(line_revenue(changes, states), ["order_id", "closed_at"], "left")
    final = F.col("closed_at") == NEVER

    def revenue(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("revenue"))), F.lit(0)).cast("bigint")

    return full.groupBy("store_id", "order_date").agg(
        F.count_if(~final).alias("orders_at_close"), revenue(~final).alias("revenue_at_close"),
        F.count_if(final).alias("orders_final"), revenue(final).alias("revenue_final"))


def restate_closed_days(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feed's daily revenue per store, at close and restated."""
    ensure_checkpoint_dir(spark)
    changes = cdc.shop_changes(ShopData(spark, folder).feed, ("orders", "order_details")).select(
        "table_name", "op", "file_no", "pos", "row", "before", "after", ltz_epoch_millis("timestamp").alias("arrived")).checkpoint()
    return restate_days(changes)

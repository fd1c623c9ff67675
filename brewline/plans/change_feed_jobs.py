"""Batch jobs over the shop database's change feed.

Each job reads the stored feed (Kafka layout) from a folder, decodes it once
and keeps the shop database's records, then rebuilds tables, histories or
checks from them. Streaming counterparts live in :mod:`brewline.streaming`.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import ShopData
from brewline.functions.joins import bounded_broadcast
from brewline.functions.parallel import in_bounded_tasks
from brewline.functions.timefns import ltz_epoch_millis, ntz_from_epoch_millis, ntz_from_seconds, ntz_micros
from brewline.operators import cdc
from brewline.operators.graph import connected_components
from brewline.operators.history import periods
from brewline.plans.order_reports import verdict_for
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.tables import write_table

FEED_START = "2026-02-01 00:00:00"
TRANSPORT = cdc.TRANSPORT


def _changes(spark: SparkSession, folder: str, *tables: str) -> DataFrame:
    return cdc.shop_changes(ShopData(spark, folder).feed, tables)


def _changes_for_folders(spark: SparkSession, folder: str) -> DataFrame:
    """All changes, in tasks small enough to be sorted into folders in memory."""
    return cdc.shop_changes(in_bounded_tasks(ShopData(spark, folder).feed, *TRANSPORT))


def cdc_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Every record classified, with its envelope fields and key value.

    The feed is decoded once into a table of this run; malformed records are
    copied from it, unchanged, to a reject table.
    """
    run = new_run_dir(spark, "decode")
    decoded = write_table(cdc.decode(ShopData(spark, folder).feed), os.path.join(run, "decoded"))
    cdc.rejects(decoded).write.parquet(os.path.join(run, "rejects"))
    return decoded.select(*TRANSPORT, "status", "op", "db", "table_name", "file_no", "pos",
                          "row", "snapshot", F.col("source_ts_ms").alias("ts_ms"), "key_value")


def cdc_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Shop-database changes and tombstones, with their table."""
    kept = cdc.keep_shop_records(cdc.decode(ShopData(spark, folder).feed))
    return kept.select(*TRANSPORT, "kind", "table_name")


def cdc_route(spark: SparkSession, folder: str) -> DataFrame:
    """Routed topic of every change; each topic's records go to their own folder."""
    routed = cdc.route(_changes_for_folders(spark, folder)).select(
        *TRANSPORT, "routed_topic", "key_text", "value_text")
    written = write_table(routed, os.path.join(new_run_dir(spark, "route"), "topics"),
                          partition_by=["routed_topic"])
    return written.select(*TRANSPORT, "routed_topic")


def cdc_rekey(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.rekey(_changes(spark, folder)).select(*TRANSPORT, "new_key", "new_partition")


def cdc_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Bare JSON envelopes of all changes, appended to one folder per topic."""
    published = cdc.publish(_changes_for_folders(spark, folder)).select(
        *TRANSPORT, F.col("key_json_out").alias("key_json"), "value_json")
    path = os.path.join(new_run_dir(spark, "publish"), "topics")
    written = write_table(published.withColumn("out_topic", F.col("topic")), path,
                          partition_by=["out_topic"], mode="append")
    return written.select(*TRANSPORT, "key_json", "value_json")


def cdc_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable records, unchanged, appended to their own table."""
    rejects = cdc.rejects(cdc.decode(ShopData(spark, folder).feed))
    return write_table(rejects, os.path.join(new_run_dir(spark, "rejects"), "rejects"),
                       mode="append")


def cdc_broker_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition: how long changes took from commit to broker."""
    changes = _changes(spark, folder).filter(F.col("op") != "r")
    lag = ltz_epoch_millis("timestamp") - F.col("source_ts_ms")
    return (changes.withColumn("lag_ms", lag)
            .groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.max("lag_ms").alias("max_lag_ms"),
                 F.avg("lag_ms").cast("double").alias("mean_lag_ms"),
                 F.count(F.when(F.col("lag_ms") > 60000, 1)).alias("late_records")))


def cdc_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table rebuilt from its change records."""
    return cdc.compact(_changes(spark, folder, "customers"), "customers")


def cdc_rebuild_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The current orders table rebuilt from the feed, written as a table."""
    orders = cdc.compact(_changes(spark, folder, "orders"), "orders")
    return write_table(orders, os.path.join(new_run_dir(spark, "orders"), "orders"))


def cdc_replay_keyless(spark: SparkSession, folder: str) -> DataFrame:
    return cdc.replay_keyless(_changes(spark, folder, "order_details"), "order_details")


def rebuild_order_details(changes: DataFrame) -> DataFrame:
    """Order lines from full images, minus lines of orders deleted in the feed.

    The log never shows cascaded deletes, so the cascade is applied here from
    the orders' own delete records. Lines whose order was never seen stay.
    """
    lines = cdc.replay_keyless(changes, "order_details")
    deleted = cdc.deleted_keys(changes, "orders").select(F.col("id").alias("order_id"))
    return lines.join(deleted, "order_id", "left_anti")


def cdc_rebuild_order_details(spark: SparkSession, folder: str) -> DataFrame:
    """Current order lines rebuilt from the feed, written as a table."""
    lines = rebuild_order_details(_changes(spark, folder, "orders", "order_details"))
    return write_table(lines, os.path.join(new_run_dir(spark, "order-lines"), "order_details"))


def dedupe_positions(changes: DataFrame) -> DataFrame:
    """One row per record: redeliveries share position and op; snapshot
    records, which share one position, differ by their image."""
    return (changes.withColumn("_snap", F.when(F.col("op") == "r", F.col("after")))
            .dropDuplicates(["table_name", "file_no", "pos", "row", "op", "_snap"])
            .drop("_snap"))


def price_periods(changes: DataFrame) -> DataFrame:
    """Unit price periods per product from its change records."""
    recs = dedupe_positions(changes.filter(F.col("table_name") == "products"))
    recs = recs.select("op", "file_no", "pos", "row", "source_ts_ms",
                       F.coalesce(cdc.image("products", "after")["id"],
                                  cdc.image("products", "before")["id"]).alias("id"),
                       cdc.image("products", "after")["unit_price"].alias("unit_price"))
    return periods(recs, "id", ["unit_price"], ntz_from_epoch_millis("source_ts_ms"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    return price_periods(_changes(spark, folder, "products"))


def customer_phone_history(spark: SparkSession, folder: str) -> DataFrame:
    changes = _changes(spark, folder, "customers")
    recs = dedupe_positions(changes.filter(F.col("table_name") == "customers"))
    after = cdc.image("customers", "after")
    recs = recs.select("op", "file_no", "pos", "row", "source_ts_ms",
                       F.coalesce(after["id"], cdc.image("customers", "before")["id"]).alias("id"),
                       after["name"].alias("name"), after["phone_number"].alias("phone_number"))
    hist = periods(recs, "id", ["name", "phone_number"], ntz_from_epoch_millis("source_ts_ms"))
    return hist.withColumn("is_current", F.col("valid_to").isNull())


def price_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines checked against the price valid when the order was placed."""
    d = ShopData(spark, folder)
    v = verdict_for(spark, folder)
    heads = v.accepted_heads.select(F.col("id").alias("order_id"), F.col("timestamp").alias("order_ts"))
    lines = v.lines.join(heads, "order_id")
    # Price periods are derived, so they are stored first and broadcast if small;
    # otherwise the join is by product_id with skew splitting for hot products.
    ensure_checkpoint_dir(spark)
    stored = price_periods(cdc.shop_changes(d.feed, ("products",))).select(
        F.col("id").alias("product_id"), F.col("unit_price").alias("_p"), "valid_from", "valid_to").checkpoint()
    hist = bounded_broadcast(stored)
    first = stored.groupBy("product_id").agg(F.min("valid_from").alias("_first"))
    catalogue = bounded_broadcast(d.products.select(F.col("id").alias("product_id"),
                                                    F.col("unit_price").alias("_cat")))
    in_period = ((lines["product_id"] == hist["product_id"])
                 & (hist["valid_from"] <= lines["order_ts"])
                 & (hist["valid_to"].isNull() | (lines["order_ts"] < hist["valid_to"])))
    priced = (lines.join(hist, in_period, "left").drop(hist["product_id"])
              .join(first, "product_id", "left").join(catalogue, "product_id", "left"))
    before_first = F.col("_first").isNull() | (F.col("order_ts") < F.col("_first"))
    price_then = F.coalesce(F.col("_p"), F.when(before_first, F.col("_cat")))
    expected = price_then.cast("bigint") * F.col("quantity").cast("bigint")
    return priced.select(
        "order_id", "product_id", "quantity", "order_ts", price_then.cast("int").alias("price_then"),
        expected.alias("expected"), F.col("subtotal").alias("stored_subtotal"),
        (F.col("subtotal").cast("bigint") == expected).alias("matches"))


def feed_order_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Orders in the feed against accepted till orders since the feed began."""
    # Three results come from these records, so they are decoded once.
    ensure_checkpoint_dir(spark)
    changes = _changes(spark, folder, "orders", "order_details").select(
        "table_name", "op", "file_no", "pos", "row", "before", "after").checkpoint()
    orders = changes.filter(F.col("table_name") == "orders")
    feed_ids = orders.select(F.coalesce(cdc.image("orders", "after")["id"],
                                        cdc.image("orders", "before")["id"]).alias("id")).distinct()
    deleted = cdc.deleted_keys(changes, "orders").withColumn("deleted", F.lit(True))
    feed_lines = (cdc.replay_keyless(changes, "order_details")
                  .groupBy(F.col("order_id").alias("id")).agg(F.count(F.lit(1)).alias("feed_lines")))
    v = verdict_for(spark, folder)
    tills = (v.accepted_heads
             .filter(F.col("timestamp") >= F.lit(FEED_START).cast("timestamp_ntz"))
             .select("id", F.col("n_lines").alias("till_lines")))
    both = (feed_ids.withColumn("in_feed", F.lit(True))
            .join(tills.withColumn("in_tills", F.lit(True)), "id", "full_outer"))
    return (both.join(deleted, "id", "left").join(feed_lines, "id", "left")
            .select("id", F.coalesce("in_feed", F.lit(False)).alias("in_feed"),
                    F.coalesce("in_tills", F.lit(False)).alias("in_tills"),
                    F.coalesce("deleted", F.lit(False)).alias("deleted"),
                    F.coalesce("feed_lines", F.lit(0)).cast("bigint").alias("feed_lines"),
                    F.coalesce("till_lines", F.lit(0)).cast("bigint").alias("till_lines")))


def cdc_snapshot_then_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot records of the products table, then the feed's later changes, each once."""
    d = ShopData(spark, folder)
    snapshot = d.products.select("id", F.lit("r").alias("op"), "unit_price",
                                 F.lit(0).cast("bigint").alias("file_no"),
                                 F.lit(0).cast("bigint").alias("pos"))
    changes = _changes(spark, folder, "products").filter(
        (F.col("table_name") == "products") & (F.col("op") != "r"))
    after, before = cdc.image("products", "after"), cdc.image("products", "before")
    later = changes.select(
        F.coalesce(after["id"], before["id"]).alias("id"), "op",
        F.when(F.col("op") == "d", before["unit_price"]).otherwise(after["unit_price"])
         .alias("unit_price"), "file_no", "pos").dropDuplicates(["id", "op", "file_no", "pos"])
    return snapshot.unionByName(later)


def duplicate_customer_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids linked by a phone number they held at any time."""
    d = ShopData(spark, folder)
    changes = _changes(spark, folder, "customers").filter(F.col("table_name") == "customers")
    held = d.members.select("id", "phone_number")
    for which in ("after", "before"):
        img = cdc.image("customers", which)
        held = held.unionByName(changes.select(img["id"].alias("id"),
                                               img["phone_number"].alias("phone_number")))
    comps = connected_components(held, "id", "phone_number")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comps.join(sizes, "component").filter(F.col("group_size") >= 2)
            .select("id", F.col("component").alias("group_id"), "group_size"))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose first line reached the broker before their header.

    Per order id: when its first line record and its create record reached
    the broker, and the delay between them in milliseconds. Lines and headers
    are each reduced to one row per order before they meet.
    """
    changes = _changes(spark, folder, "orders", "order_details")
    line_key = F.coalesce(cdc.image("order_details", "after")["order_id"],
                          cdc.image("order_details", "before")["order_id"])
    first_lines = (changes.filter(F.col("table_name") == "order_details")
                   .groupBy(line_key.alias("order_id"))
                   .agg(F.min("timestamp").alias("first_line_at")))
    headers = (changes.filter((F.col("table_name") == "orders") & (F.col("op") == "c"))
               .groupBy(cdc.image("orders", "after")["id"].alias("order_id"))
               .agg(F.min("timestamp").alias("header_at")))
    return (first_lines.join(headers, "order_id")
            .filter(F.col("first_line_at") < F.col("header_at"))
            .select("order_id", "first_line_at", "header_at",
                    (ltz_epoch_millis("header_at") - ltz_epoch_millis("first_line_at"))
                    .alias("delay_ms")))


def store_hourly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines and revenue per store and hour, from the tables that the feed rebuilds.

    Lines are summed per order before they meet the orders; lines without a
    current order are left out. Revenue adds subtotals as stored.
    """
    ensure_checkpoint_dir(spark)
    changes = _changes(spark, folder, "orders", "order_details").select(
        "table_name", "op", "file_no", "pos", "row", "before", "after").checkpoint()
    lines = cdc.replay_keyless(changes, "order_details").groupBy(F.col("order_id").alias("id")).agg(
        F.count("*").alias("lines"), F.sum("subtotal").alias("revenue"))
    hour = ntz_from_seconds(F.floor(ntz_micros("timestamp") / 3_600_000_000) * 3600)
    return cdc.compact(changes, "orders").join(lines, "id", "left").groupBy("store_id", hour.alias("hour_start")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def order_completion_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per store, how long orders take from being placed to their first later status DONE.

    An order is placed by its first create record. Orders without one, and
    those created as done, are left out; deleted orders count.
    """
    ensure_checkpoint_dir(spark)
    after = cdc.image("orders", "after")
    records = _changes(spark, folder, "orders").filter(F.col("table_name") == "orders").select(
        "op", cdc.position().alias("position"), "source_ts_ms", after.alias("order")).select(
        "op", "position", "source_ts_ms", "order.id", "order.store_id", "order.status").checkpoint()
    placed = records.filter(F.col("op") == "c").groupBy("id").agg(
        F.min_by(F.struct("position", "source_ts_ms", "store_id", "status"), "position").alias("placed")).filter(
        ~F.col("placed.status").eqNullSafe("DONE"))
    done = records.filter(F.col("status") == "DONE").join(placed, "id").filter(F.col("position") > F.col("placed.position")).groupBy(
        "id").agg(F.min_by("source_ts_ms", "position").alias("done_ms"))
    seconds = (F.col("done_ms") - F.col("placed.source_ts_ms")) / 1000
    return placed.join(done, "id", "left").groupBy(F.col("placed.store_id").alias("store_id")).agg(
        F.count("*").alias("orders"), F.count("done_ms").alias("done"), F.avg(seconds).alias("mean_seconds"), F.max(seconds).alias("max_seconds"))


def missed_changes(changes: DataFrame, table: str = "customers") -> DataFrame:
    """Rows that differ between a table's latest snapshot and what the records before it leave.

    Returns id, op ('c', 'u', 'd'), before and after. Applied to the old
    state, they give the snapshot; records after the snapshot do not matter.
    """
    changes = changes.filter(F.col("table_name") == table)
    taken = changes.filter(F.col("op") == "r").agg(F.max("source_ts_ms").alias("taken"))
    changes = changes.join(F.broadcast(taken), F.col("source_ts_ms") <= F.col("taken"))
    snapshot = changes.filter((F.col("op") == "r") & (F.col("source_ts_ms") == F.col("taken"))).select(
        cdc.image(table, "after").alias("_row")).select(*cdc.typed_image_columns(table, "_row")).dropDuplicates(["id"])
    before = cdc.compact(changes.filter(F.col("source_ts_ms") < F.col("taken")), table)
    return cdc.capture_changes(before, snapshot, "id")


def recover_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customer changes that the log never showed, found from the snapshot taken after capture lost its place.

    They are also written as change records at the snapshot's log position, so
    a reader of the feed applies them after older records and before newer ones.
    """
    ensure_checkpoint_dir(spark)
    d = ShopData(spark, folder)
    changes = cdc.shop_changes(d.feed.unionByName(d.table("customer_feed")), ("customers",)).checkpoint()
    missed = missed_changes(changes).checkpoint()
    source = changes.filter(F.col("op") == "r").agg(F.max_by("source_json", F.struct("source_ts_ms", "file_no", "pos"))).first()[0]
    if source is not None:
        place = {name: value for name, value in json.loads(source).items() if name in ("file", "pos", "row", "ts_ms")}
        records = cdc.change_records(missed, "id", cdc.SHOP_DB, "customers", datetime_columns=("updated_at",), place=place)
        cdc.write_topic_folders(cdc.with_tombstones(records), os.path.join(new_run_dir(spark, "missed-changes"), "topics"))
    return missed

"""Copies of both order tables from the change feed that stay right when a new snapshot replaces what was known.

If capture loses its place in the log, changes go missing and the connector
sends every current row again. That snapshot replaces all earlier records of
its table, so rows removed in between vanish without a delete record.

The stream only stores the records it is given. Once it has caught up, one
publication brings both tables and the records still needed up to date, so
readers find both tables as they were before a snapshot or after it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.operators import cdc
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.versions import VersionedTables
from brewline.streaming.feed_mirror import commit_batch, committed_batches, feed_stream

RECORD = ["table_name", "op", "file_no", "pos", "row", "snapshot", "source_ts_ms", "before", "after"]


def snapshot_is_whole(records: DataFrame) -> bool:
    """Whether the newest snapshot was sent to its end: its last record or a later change has arrived, or there is none."""
    is_row = F.col("op") == "r"
    newest, ended, changed = records.agg(*[F.max(F.when(which, F.col("source_ts_ms"))) for which in (
        is_row, is_row & (F.col("snapshot") == "last"), ~is_row)]).first()
    return newest is None or ended == newest or (changed is not None and changed > newest)


def needed_records(records: DataFrame) -> DataFrame:
    """The records that decide both tables: those since each table's newest snapshot, changes once, and of an order only the last.

    Snapshot records are never sent twice, so equal ones are equal rows. A
    deleted order keeps its delete record, which outlives older records that
    are delivered again.
    """
    taken = F.broadcast(records.filter(F.col("op") == "r").groupBy("table_name").agg(F.max("source_ts_ms").alias("taken")))
    since = records.join(taken, "table_name", "left").filter(
        F.col("taken").isNull() | (F.col("source_ts_ms") >= F.col("taken"))).select(*RECORD)
    orders = cdc.with_images(since, "orders").groupBy("_key").agg(F.max_by(F.struct(*RECORD), cdc.position()).alias("last")).select("last.*")
    lines = since.filter(F.col("table_name") == "order_details")
    return orders.unionByName(lines.filter(F.col("op") == "r")).unionByName(
        lines.filter(F.col("op") != "r").dropDuplicates(["file_no", "pos", "row", "op"]))


class OrderMirror:
    """The tables orders and order_details under ``root``, fed by a restartable stream."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.tables = VersionedTables(spark, os.path.join(root, "tables"))

    def _batch(self, number: int) -> str:
        return os.path.join(self.root, "batches", str(number))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Store a batch's order records; a batch that is retried replaces its own."""
        cdc.shop_changes(batch, ("orders", "order_details")).select(*RECORD).write.mode("overwrite").parquet(self._batch(batch_id))
        commit_batch(self.spark, self.root, batch_id)

    def publish(self) -> None:
        """Bring both tables up to date with all stored batches.

        While a snapshot is still being sent, readers keep the tables from before it.
        """
        known = self.tables.files()
        merged = self.tables.read("merged").first().batch if known else -1
        new = [n for n in committed_batches(self.spark, self.root) if n > merged]
        if not new:
            return
        records = self.spark.read.parquet(*known.get("records", []), *[self._batch(n) for n in new])
        if known and not snapshot_is_whole(records):
            return
        files = self.tables.write("records", needed_records(records))
        records = self.spark.read.parquet(*files)
        deleted = cdc.deleted_keys(records, "orders").select(F.col("id").alias("order_id"))
        lines = cdc.net_rows(records.filter(F.col("table_name") == "order_details"), "order_details").join(deleted, "order_id", "left_anti")
        self.tables.publish({
            "records": files, "merged": self.tables.write("merged", self.spark.createDataFrame([(new[-1],)], "batch long")),
            "orders": self.tables.write("orders", cdc.compact(records, "orders")),
            "order_details": self.tables.write("order_details", lines)})

    def run(self, *feeds: str, max_files_per_trigger: int | None = None) -> None:
        """Read what the feeds hold beyond the last run, then publish. A stopped run goes on where it was."""
        stream = feed_stream(self.spark, feeds[0], max_files_per_trigger)
        for feed in feeds[1:]:
            stream = stream.unionByName(feed_stream(self.spark, feed, max_files_per_trigger))
        stream.writeStream.foreachBatch(self.process).option("checkpointLocation", os.path.join(self.root, "checkpoint")).trigger(
            availableNow=True).start().awaitTermination()
        self.publish()

    def summary(self) -> DataFrame:
        """One row per current order with its number of lines and their stored subtotals."""
        version = self.tables.versions()[-1]  # both tables from one version, whatever is published meanwhile
        lines = self.tables.read("order_details", version).groupBy(F.col("order_id").alias("id")).agg(
            F.count("*").alias("lines"), F.sum("subtotal").alias("subtotal"))
        return self.tables.read("orders", version).join(lines, "id", "left").select(
            "id", "timestamp", "status", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce("subtotal", F.lit(0)).cast("bigint").alias("subtotal"))


def renew_order_mirror(spark: SparkSession, folder: str) -> DataFrame:
    """Both order tables from the stored feed and its continuation, which holds a second snapshot."""
    ensure_checkpoint_dir(spark)
    mirror = OrderMirror(spark, new_run_dir(spark, "order-mirror"))
    mirror.run(f"{folder}/change_feed.parquet", f"{folder}/order_feed.parquet")
    return mirror.summary()

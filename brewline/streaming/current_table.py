"""The current rows of a keyed table, kept by Spark's own state store.

The stream groups change records by key and keeps the record with the highest
log position, deletes included, so an old record that is delivered again changes
nothing. In update mode a batch hands over only the keys it touched, and only
these are written. The files a batch has read are groups of the same stream, so
that each batch can be compared with a rebuild from all records read so far.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.operators import cdc
from brewline.session import new_run_dir
from brewline.streaming.feed_mirror import commit_batch, committed_batches, parquet_stream


# Each audited batch reads all earlier files again, so their number must not grow with the files.
AUDITED_BATCHES = 4


class CurrentTable:
    """Current rows of ``table`` from the change feed under ``feed_path`` (a folder, a file or a pattern).

    With ``audit``, every batch is compared with a rebuild, and the stream stops
    at the first difference. The rebuild reads all files again, so leave it out
    of long runs.
    """

    def __init__(self, spark: SparkSession, table: str, feed_path: str, root: str, audit: bool = False):
        self.spark, self.table, self.feed_path, self.root, self.audit = spark, table, feed_path, root, audit

    def latest(self, feed: DataFrame) -> DataFrame:
        """Per key the record that counts, and one row per file read."""
        changes = cdc.with_images(cdc.shop_changes(feed, (self.table,)), self.table)
        records = changes.select(F.col("_key").cast("string").alias("key"), cdc.position().alias("at"), F.struct("op", "_after").alias("last"))
        files = feed.select(F.lit(None).cast("string").alias("key"), F.col("_metadata.file_path").alias("file")).withColumns(
            {"at": F.lit(None).cast(records.schema["at"].dataType), "last": F.lit(None).cast(records.schema["last"].dataType)})
        return records.withColumn("file", F.lit(None).cast("string")).unionByName(files).groupBy("file", "key").agg(
            F.max_by("last", "at").alias("last"))

    def _updates(self) -> DataFrame | None:
        done = committed_batches(self.spark, self.root)
        path = os.path.join(self.root, "updates")
        return self.spark.read.option("basePath", path).parquet(*[os.path.join(path, f"batch={n}") for n in done]) if done else None

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        updates.write.mode("overwrite").parquet(os.path.join(self.root, "updates", f"batch={batch_id}"))
        commit_batch(self.spark, self.root, batch_id)
        if self.audit:
            files = [r.file for r in self._updates().where("file is not null").select("file").distinct().collect()]
            rebuilt = cdc.compact(cdc.shop_changes(self.spark.read.parquet(*files), (self.table,)), self.table) if files else self.rows().limit(0)
            both = self.rows().withColumn("n", F.lit(1)).unionByName(rebuilt.withColumn("n", F.lit(-1)))
            if not both.groupBy(*rebuilt.columns).agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
                raise RuntimeError(f"after batch {batch_id}, {self.table} differs from a rebuild of {len(files)} files")

    def rows(self) -> DataFrame:
        """The table as of the last finished batch."""
        updates = self._updates()
        if updates is None:
            empty = self.spark.createDataFrame([], f"_after struct<{cdc.IMAGE_SCHEMAS[self.table].replace(' ', ': ').replace(',: ', ', ')}>")
            return empty.select(*cdc.typed_image_columns(self.table, "_after"))
        newest = updates.where("file is null").groupBy("key").agg(F.max_by("last", "batch").alias("last"))
        return newest.where("last.op <> 'd'").select("last._after").select(*cdc.typed_image_columns(self.table, "_after"))

    def run(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read what is available, from where the last run stopped, and return the rows."""
        query = (self.latest(parquet_stream(self.spark, self.feed_path, max_files_per_trigger)).writeStream.outputMode("update")
                 .foreachBatch(self._store).option("checkpointLocation", os.path.join(self.root, "_checkpoint"))
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.rows()


def stream_cdc_compact(spark: SparkSession, folder: str) -> DataFrame:
    """The customer table from both stored feeds in up to AUDITED_BATCHES batches, compared with a rebuild after each."""
    feeds = f"{folder.rstrip('/')}/{{change_feed,customer_feed}}.parquet"
    files = len(spark.read.parquet(feeds).inputFiles())
    return CurrentTable(spark, "customers", feeds, new_run_dir(spark, "customer-stream"), audit=True).run(
        max_files_per_trigger=max(1, math.ceil(files / AUDITED_BATCHES)))

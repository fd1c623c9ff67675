"""Relay changes of chosen databases to one topic per table, keyed by configuration.

Source and target are each a folder of files or a message broker, chosen by
their settings. Every change is published with its bare JSON envelope; a delete
is followed by a record without a value under the same key, so that compacted
topics forget the row. Equal keys of a topic share a partition, in the order of
the database's log within each batch.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.operators import cdc
from brewline.session import new_run_dir
from brewline.streaming.feed_mirror import commit_batch, committed_batches, parquet_stream

DEFAULT_KEY = ("id",)


@dataclass(frozen=True)
class Endpoint:
    """Where records are read or written: ``parquet`` with a path, or ``kafka`` with its options."""

    format: str = "parquet"
    path: str = ""
    options: dict[str, str] = field(default_factory=dict)


def key_columns(rules: str) -> dict[str, tuple[str, ...]]:
    """Key columns by table from text like ``orders:store_id,id;order_details:order_id``.

    Raises an error for a table or column that the shop schema lacks.
    """
    found = {}
    for rule in filter(None, (r.strip() for r in rules.split(";"))):
        table, _, names = rule.partition(":")
        columns = tuple(name.strip() for name in names.split(",") if name.strip())
        known = [c.split(" ")[0] for c in cdc.IMAGE_SCHEMAS.get(table.strip(), "").split(", ")]
        missing = [name for name in columns if name not in known]
        if missing or not columns:
            raise ValueError(f"no key for table {table.strip()!r}: it has {known}, not {missing or 'any column given'}")
        found[table.strip()] = columns
    return found


def record_key(keys: dict[str, tuple[str, ...]]) -> Column:
    """Compact JSON of a change's key columns, with values as they stand in its row image."""
    row = F.parse_json(F.coalesce("after", "before"))

    def text(columns: tuple[str, ...]) -> Column:
        pairs = [part for c in columns for part in (F.lit(c), F.variant_get(row, f"$.{c}", "variant"))]
        return F.to_json(F.named_struct(*pairs), {"ignoreNullFields": "false"})

    found = F.when(F.lit(False), F.lit(""))
    for table, columns in keys.items():
        found = found.when(F.col("table_name") == table, text(columns))
    return found.otherwise(text(DEFAULT_KEY))


def relayed(feed: DataFrame, databases: list[str], keys: dict[str, tuple[str, ...]], partitions: int = 6) -> DataFrame:
    """Records to publish for the changes in ``feed``, each delivery for itself; seq 1 follows a delete."""
    changes = cdc.decode(feed).where((F.col("status") == "change") & F.col("db").isin(databases))
    records = cdc.publish(changes).select(
        F.col("topic").alias("source_topic"), "partition", "offset", F.concat_ws(".", F.lit("relay"), "db", "table_name").alias("topic"),
        record_key(keys).alias("key"), "op", "value_json", cdc.position().alias("at"),
        F.explode(F.when(F.col("op") == "d", F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("seq"))
    return records.withColumn("value", F.when(F.col("seq") == 0, F.col("value_json"))).withColumn(
        "target_partition", F.pmod(F.xxhash64("topic", "key"), F.lit(partitions)).cast("int")).drop("value_json")


class Relay:
    """A resumable relay; its checkpoint and markers lie under ``root``."""

    def __init__(self, spark: SparkSession, source: Endpoint, target: Endpoint, root: str, databases: list[str], key_rules: str,
                 partitions: int = 6):
        self.spark, self.source, self.target, self.root = spark, source, target, root
        self.databases, self.partitions = databases, partitions
        self.keys = key_columns(key_rules)  # stops here, before anything is published, if a column is unknown

    def _publish(self, feed: DataFrame, batch_id: int) -> None:
        records = relayed(feed, self.databases, self.keys, self.partitions).repartition("topic", "target_partition").sortWithinPartitions(
            "topic", "target_partition", "at", "offset", "seq")
        if self.target.format == "kafka":
            records.select("topic", "key", "value", F.col("target_partition").alias("partition")).write.format("kafka").options(
                **self.target.options).save()
        else:
            records.drop("at").write.mode("overwrite").parquet(os.path.join(self.target.path, f"batch={batch_id}"))
        commit_batch(self.spark, self.root, batch_id)

    def run(self, max_files_per_trigger: int | None = None) -> None:
        """Relay what is available, from where the last run stopped."""
        if self.source.format == "kafka":
            feed = self.spark.readStream.format("kafka").options(**self.source.options).load()
        else:
            feed = parquet_stream(self.spark, self.source.path, max_files_per_trigger)
        feed.writeStream.foreachBatch(self._publish).option("checkpointLocation", os.path.join(self.root, "_checkpoint")).trigger(
            availableNow=True).start().awaitTermination()

    def published(self) -> DataFrame:
        """All records of finished batches in a file target, with those that follow deletes."""
        done = committed_batches(self.spark, self.root)
        return self.spark.read.parquet(*[os.path.join(self.target.path, f"batch={n}") for n in done])


def relay_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The stored feed's changes of both databases, relayed with orders keyed by store; one row per change."""
    root = new_run_dir(spark, "relay")
    relay = Relay(spark, Endpoint(path=f"{folder.rstrip('/')}/change_feed.parquet"), Endpoint(path=os.path.join(root, "topics")), root,
                  ["shopdb", "shopdb_staging"], "orders:store_id,id;order_details:order_id")
    relay.run()
    return relay.published().where("seq = 0").select("source_topic", "partition", "offset", "topic", "key", "op")

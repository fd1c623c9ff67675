"""Start a copy of the customer table while the shop goes on changing it.

The table is read range by range, without a lock, while the log of changes runs
on. A row read holds every change up to the time its range was begun, and
perhaps later ones; so a logged change counts only if it is newer than that.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.catalog import read_table
from brewline.operators import cdc
from brewline.session import new_run_dir
from brewline.sources.tables import write_table

TABLE = "customers"
ROW = ["id", "name", "phone_number", "updated_at"]


def last_states(reads: DataFrame, changes: DataFrame) -> DataFrame:
    """Per customer id the row last read (``row``) and the last logged change (``change``), null where it doesn't count.

    Both sides are reduced to one row per id before they meet. Changes up to the
    first range's start are in every row read and are left out, and so are rows
    and changes without an id. Without any row read there is no copy to start:
    the result is empty.
    """
    first = reads.agg(F.min("range_start").alias("first_start"))
    rows = reads.where("id IS NOT NULL").groupBy("id").agg(
        F.max_by(F.struct("range_start", *ROW), F.struct("range_start", "read_id")).alias("row"))
    recent = changes.join(F.broadcast(first), F.col("source_ts_ms") > F.col("first_start"))
    records = cdc.with_images(recent, TABLE).where("_key IS NOT NULL").select(
        F.col("_key").alias("id"), cdc.position().alias("at"), F.struct(
            "op", "source_ts_ms", *[F.when(F.col(image).isNotNull(), F.struct(*cdc.typed_image_columns(TABLE, image))).alias(name)
                                    for image, name in (("_before", "before"), ("_after", "after"))]).alias("change"))
    last = records.groupBy("id").agg(F.max_by("change", "at").alias("change"))
    newer = F.col("row").isNull() | (F.col("change.source_ts_ms") > F.col("row.range_start"))
    return rows.join(last, "id", "full_outer").select("id", "row", F.when(newer, F.col("change")).alias("change"))


def current_copy(states: DataFrame) -> DataFrame:
    """The customers as they are now, each with where its values come from: 'read' or 'change'."""
    changed = F.col("change").isNotNull()
    alive = states.where(~changed | (F.col("change.op") != "d"))
    return alive.select("id", *[F.when(changed, F.col(f"change.after.{c}")).otherwise(F.col(f"row.{c}")).alias(c) for c in ROW[1:]],
                        F.when(changed, "change").otherwise("read").alias("origin"))


def publish_copy(states: DataFrame, path: str) -> None:
    """Write snapshot records of the rows read, each followed by its newer change: the last record per id is the copy."""
    no_row = F.lit(None).cast(states.schema["change"].dataType["after"].dataType)
    snapshot = states.where("row IS NOT NULL").select("id", F.lit("r").alias("op"), no_row.alias("before"), F.struct(
        *[F.col(f"row.{c}").alias(c) for c in ROW]).alias("after"))
    changes = states.where("change IS NOT NULL").select("id", "change.op", "change.before", "change.after")
    records = [cdc.change_records(part, "id", cdc.SHOP_DB, TABLE, datetime_columns=("updated_at",)).withColumn("seq", F.lit(seq))
               for seq, part in enumerate((snapshot, changes))]
    cdc.write_topic_folders(records[0].unionByName(records[1]), path)


def copy_while_changing(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the customers from the stored range reads and the feed, and publish the copy's records."""
    target = new_run_dir(spark, "live-copy")
    states = write_table(last_states(read_table(spark, folder, "customer_reads"), cdc.shop_changes(
        read_table(spark, folder, "customer_feed"), (TABLE,))), os.path.join(target, "states"))
    publish_copy(states, os.path.join(target, "topics"))
    return current_copy(states)

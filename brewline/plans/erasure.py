"""Remove the names and phone numbers of customers who asked for it.

Four tables hold them: the customer table, the landing lines of customer
exports, and both change feeds, where every change carries full row images. A
customer row keeps its id, so that orders still refer to one, and a change
record keeps its place in the log, so that replays still work.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.operators import cdc
from brewline.session import ensure_checkpoint_dir
from brewline.sources.landing import data_lines
from brewline.sources.tables import write_table
from brewline.sources.versions import VersionedTables

PERSONAL = ("name", "phone_number")
CUSTOMER_FILES = "export/customers_"
CUSTOMER_TOPICS = ".customers"
RECORD = ["topic", "partition", "offset"]
FEEDS = ("change_feed", "customer_feed")
_FIELDS = "map<string,variant>"


def _with_fields(value: Column, names: tuple[str, ...], change) -> Column:
    """A JSON object with ``change`` applied to its fields of these names; any other value as it is."""
    fields = F.transform_values(F.try_variant_get(value, "$", _FIELDS), lambda k, v: F.when(k.isin(*names), change(v)).otherwise(v))
    return F.coalesce(F.to_variant_object(fields), value)


def blank_envelope(text: Column) -> Column:
    """A change record's JSON, wrapped or bare, with '' for the personal fields of both row images.

    Fields an image lacks are not added. Null if the text is not valid JSON.
    """
    def images(envelope: Column) -> Column:
        return _with_fields(envelope, ("before", "after"), lambda row: _with_fields(row, PERSONAL, lambda _: F.parse_json(F.lit('""'))))

    message = F.try_parse_json(text)
    names = F.json_object_keys(text)
    wrapped = F.array_contains(names, "schema") & F.array_contains(names, "payload")
    return F.to_json(F.when(wrapped, _with_fields(message, ("payload",), images)).otherwise(images(message)))


def member_hits(members: DataFrame, requests: DataFrame) -> DataFrame:
    """Customers to blank: asked for, and not blank yet."""
    filled = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.lit("")) for c in PERSONAL])
    return members.where(filled).join(requests, "id", "left_semi").select(
        "id", F.col("id").cast("string").alias("row_id"), F.col("id").alias("customer_id"), F.lit("blanked").alias("action")).distinct()


def landing_hits(landing: DataFrame, requests: DataFrame) -> DataFrame:
    """Data lines of customer exports whose first field is exactly a requested id."""
    lines = data_lines(landing, F.col("path").startswith(CUSTOMER_FILES)).select("line_id", F.get("fields", F.lit(0)).alias("id_text"))
    return lines.join(_as_text(requests), "id_text").select(
        "line_id", F.col("line_id").cast("string").alias("row_id"), "customer_id", F.lit("removed").alias("action")).distinct()


def feed_hits(feed: DataFrame, requests: DataFrame) -> DataFrame:
    """Customer records, of any database, whose key holds a requested id.

    Changes are blanked, unless they are blank already. Tombstones hold nothing
    and stay. Whatever else has a value, such as a record cut short, can't be
    blanked safely and is removed.
    """
    records = cdc.decode(feed.where(F.col("topic").endswith(CUSTOMER_TOPICS))).where(F.col("status") != "tombstone")
    asked = records.withColumnRenamed("key_value", "id_text").join(_as_text(requests), "id_text")
    blank = asked.withColumn("_blank", F.when(F.col("status") == "change", blank_envelope(F.col("value_text"))))
    return blank.where(F.col("_blank").isNull() | (F.col("_blank") != F.to_json(F.try_parse_json("value_text")))).select(
        *RECORD, F.concat_ws(":", *RECORD).alias("row_id"), "customer_id",
        F.when(F.col("_blank").isNull(), "removed").otherwise("blanked").alias("action")).distinct()


def _as_text(requests: DataFrame) -> DataFrame:
    return requests.select(F.col("id").cast("string").alias("id_text"), F.col("id").alias("customer_id"))


def erase_customers(tables: VersionedTables, requests: DataFrame, log_path: str) -> DataFrame:
    """Erase the customers in ``requests`` (column id) from all four tables, and log every row blanked or removed.

    The new versions are published together, after all are written. The log
    (table_name, row_id, customer_id, action) holds no erased value; it is
    written under ``log_path`` before any table changes. Running the job again
    finds nothing. The values are gone for good once the files that
    ``tables.replaced()`` names are deleted.
    """
    ensure_checkpoint_dir(tables.spark)
    requests = requests.select(F.col("id").cast("bigint").alias("id")).where("id IS NOT NULL").distinct()
    blank_row = {c: F.lit("") for c in PERSONAL}
    blank_value = {"value": blank_envelope(F.col("value").cast("string")).cast("binary")}
    plans = [("members", ["id"], member_hits, blank_row), ("landing_files", ["line_id"], landing_hits, {}),
             *[(feed, RECORD, feed_hits, blank_value) for feed in FEEDS]]
    files, log = {}, []
    for name, keys, find, change in plans:
        hits = write_table(find(tables.read(name), requests), os.path.join(log_path, name))
        files[name] = tables.rewrite(name, keys, hits, change)
        log.append(hits.select(F.lit(name).alias("table_name"), "row_id", "customer_id", "action"))
    if files != {name: tables.files()[name] for name in files}:
        tables.publish(files)
    return reduce(DataFrame.unionByName, log)

"""Streaming jobs over the change feed, till orders and landing files.

Every job reads its sources with Structured Streaming, keeps its offsets in
a checkpoint under its own folder and processes what is available with an
``availableNow`` trigger, so the same call resumes where the last one
stopped. Results are written per batch id (a retried batch replaces its own
files) and read back as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from brewline.catalog import CUSTOMERS, ShopData
from brewline.functions.timefns import ntz_from_epoch_millis, ntz_literal
from brewline.operators import cdc
from brewline.operators.conform import apply_load_rules, conform
from brewline.operators.orders import HEAD_COLUMNS, LINE_COLUMNS, validate_orders
from brewline.plans.order_jobs import accepted_for_append, ingest_orders
from brewline.plans.reference_loads import BINDINGS, load_time
from brewline.session import new_run_dir
from brewline.sources.landing import split_fields
from brewline.sources.tables import list_children
from brewline.streaming.feed_mirror import (FeedMirror, commit_batch, committed_batches, feed_stream,
                                            parquet_stream, run_mirror)

HOUR_MS = 3_600_000
READY_TOPIC = "order_ready_for_checking"


def _feed_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/change_feed.parquet"


# -- raw records --------------------------------------------------------------
def read_feed_records(spark: SparkSession, feed_path: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Copy the feed's records, key and value as text, exactly once each.

    The file sink commits each batch's files in its metadata log together
    with the checkpoint, so a restart neither loses nor repeats a record.
    """
    out = os.path.join(root, "records")
    stream = feed_stream(spark, feed_path, max_files_per_trigger).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"), "timestamp")
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start(out))
    query.awaitTermination()
    return spark.read.parquet(out)


def cdc_read_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_records(spark, _feed_path(folder), new_run_dir(spark, "feed-read"))


# -- mirror -------------------------------------------------------------------
def cdc_mirror_database(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror every shop table from the feed; rows per rebuilt table."""
    mirror = run_mirror(spark, _feed_path(folder), new_run_dir(spark, "mirror"))
    return mirror.row_counts()


def order_status_counts(mirror: FeedMirror) -> DataFrame:
    orders = mirror.current("orders")
    return orders.groupBy(F.coalesce("status", F.lit("open")).alias("status")).agg(
        F.count(F.lit(1)).alias("orders"))


def stream_order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Live count of current orders by status (null shown as 'open')."""
    mirror = run_mirror(spark, _feed_path(folder), new_run_dir(spark, "status"), tables=["orders"])
    return order_status_counts(mirror)


# -- hourly created orders ----------------------------------------------------
class HourlyOrders:
    """foreachBatch handler: created orders per store and hour, with deletes.

    State is the set of order create and delete records, one per position;
    each batch merges its records, then emits the windows it touched.
    """

    EVENTS = ("id STRING, op STRING, file_no BIGINT, pos BIGINT, row INT, "
              "store_id BIGINT, window_start TIMESTAMP_NTZ")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _path(self, version: int) -> str:
        return os.path.join(self.root, "state", f"v={version}")

    def _state(self, version: int | None) -> DataFrame:
        if version is not None and list_children(self.spark, self._path(version)):
            return self.spark.read.schema(self.EVENTS).parquet(self._path(version))
        return self.spark.createDataFrame([], self.EVENTS)

    @staticmethod
    def windows(events: DataFrame) -> DataFrame:
        creates = events.filter(F.col("op") == "c")
        deletes = events.filter(F.col("op") == "d").select(
            F.col("id"), F.struct("file_no", "pos", "row").alias("_dpos"))
        later = (creates.join(deletes, "id")
                 .filter(F.col("_dpos") > F.struct("file_no", "pos", "row"))
                 .select("id", "file_no", "pos", "row").distinct()
                 .withColumn("_deleted", F.lit(1)))
        return (creates.join(later, ["id", "file_no", "pos", "row"], "left")
                .groupBy("store_id", "window_start")
                .agg(F.count(F.lit(1)).alias("orders"),
                     F.count("_deleted").alias("deleted")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        changes = cdc.shop_changes(batch, ("orders",)).filter(
            (F.col("table_name") == "orders") & F.col("op").isin("c", "d"))
        img = F.when(F.col("op") == "c", cdc.image("orders", "after")).otherwise(
            cdc.image("orders", "before"))
        recs = changes.select(
            img["id"].alias("id"), "op", "file_no", "pos", "row",
            img["store_id"].alias("store_id"),
            ntz_from_epoch_millis(F.floor(img["timestamp"] / HOUR_MS) * HOUR_MS).alias("window_start"))
        done = [b for b in committed_batches(self.spark, self.root) if b < batch_id]
        state = (self._state(done[-1] if done else None).unionByName(recs)
                 .dropDuplicates(["file_no", "pos", "row", "op"]))
        state.write.mode("overwrite").parquet(self._path(batch_id))
        merged = self.spark.read.schema(self.EVENTS).parquet(self._path(batch_id))
        touched_ids = recs.select("id").distinct()
        touched = (merged.join(touched_ids, "id").filter(F.col("op") == "c")
                   .select("store_id", "window_start").distinct())
        updates = self.windows(merged).join(touched, ["store_id", "window_start"])
        updates.write.mode("overwrite").parquet(os.path.join(self.root, "updates", f"batch={batch_id}"))
        commit_batch(self.spark, self.root, batch_id)

    def result(self) -> DataFrame:
        done = committed_batches(self.spark, self.root)
        return self.windows(self._state(done[-1] if done else None))


def run_hourly_orders(spark: SparkSession, feed_path: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Created orders per store and hour from the feed under ``feed_path``."""
    job = HourlyOrders(spark, root)
    query = (feed_stream(spark, feed_path, max_files_per_trigger).writeStream
             .foreachBatch(job.process)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job.result()


def stream_store_hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return run_hourly_orders(spark, _feed_path(folder), new_run_dir(spark, "hourly"))


# -- orders ready for checking ------------------------------------------------
class ReadyOrders(FeedMirror):
    """Mirror orders and lines; after each batch publish orders whose lines
    in the feed now number num_product, each order once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, tables=["orders", "order_details"])

    def _published(self, below: int) -> DataFrame:
        path = os.path.join(self.root, "topics", READY_TOPIC)
        names = [n for n in list_children(self.spark, path) if n.startswith("batch=")]
        keep = [os.path.join(path, n) for n in names if int(n.split("=")[1]) < below]
        if not keep:
            return self.spark.createDataFrame([], "key STRING")
        return self.spark.read.parquet(*keep).select("key")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        orders = self.current("orders")
        lines = self.current("order_details").groupBy("order_id").agg(
            F.count(F.lit(1)).alias("n_lines"))
        ready = (orders.join(lines, orders["id"] == lines["order_id"])
                 .filter(F.col("n_lines") == F.col("num_product"))
                 .select(F.to_json(F.struct(F.col("id").alias("order_id"))).alias("key"),
                         F.to_json(F.struct("id", "store_id", "customer_id", "num_product",
                                            "n_lines", "timestamp")).alias("value")))
        new = ready.join(self._published(batch_id), "key", "left_anti").withColumn(
            "topic", F.lit(READY_TOPIC))
        new.write.mode("overwrite").parquet(
            os.path.join(self.root, "topics", READY_TOPIC, f"batch={batch_id}"))

    def published(self) -> DataFrame:
        path = os.path.join(self.root, "topics", READY_TOPIC)
        if not list_children(self.spark, path):
            return self.spark.createDataFrame([], "key STRING, value STRING, topic STRING")
        return self.spark.read.parquet(path).drop("batch")


def order_check_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that became complete in the feed, published once each."""
    root = new_run_dir(spark, "ready")
    job = ReadyOrders(spark, root)
    query = (feed_stream(spark, _feed_path(folder)).writeStream.foreachBatch(job.process)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job.published()


# -- landing customer files ---------------------------------------------------
class CustomerFileLoader:
    """foreachBatch handler loading whole customer CSV files once each.

    Ids already stored (the customer table) or accepted in an earlier batch
    win over later lines; within a batch, files and lines load in name and
    line order.
    """

    def __init__(self, spark: SparkSession, root: str, stored: DataFrame):
        self.spark, self.root, self.stored = spark, root, stored

    def _accepted_before(self, below: int) -> list[str]:
        return [os.path.join(self.root, "customers", f"batch={b}")
                for b in committed_batches(self.spark, self.root) if b < below]

    def process(self, files: DataFrame, batch_id: int) -> None:
        as_of = load_time()
        parts = F.split(F.col("value"), "\n", -1)
        lines = (files.select(F.col("path"), F.posexplode(parts).alias("i", "line"),
                              F.size(parts).alias("_n"))
                 .filter(~((F.col("i") == F.col("_n") - 1) & (F.col("line") == "")))
                 .withColumn("line_no", (F.col("i") + 1).cast("int"))
                 .filter(F.col("line_no") > 1))
        lines = lines.select(
            F.concat(F.col("path"), F.lit("|"), F.lpad(F.col("line_no").cast("string"), 12, "0"))
            .alias("line_id"), "path", "line_no", split_fields(F.col("line")).alias("fields"))
        lines = lines.withColumn("n_fields", F.size("fields"))
        stored = self.stored.select("id")
        earlier = self._accepted_before(batch_id)
        if earlier:
            stored = stored.unionByName(self.spark.read.parquet(*earlier).select("id"))
        result = apply_load_rules(conform(lines, CUSTOMERS, BINDINGS["customers"]), "customers",
                                  "id", "line_id", stored_keys=stored,
                                  columns=["id", "name", "phone_number"])
        result.lines.persist()
        try:
            (result.accepted.select("id", "name", "phone_number",
                                    ntz_literal(as_of).alias("updated_at"))
             .write.mode("overwrite").parquet(os.path.join(self.root, "customers", f"batch={batch_id}")))
            (result.lines.filter(~F.col("accepted") | (F.size("warnings") > 0))
             .select("path", "line_no", "reasons", "warnings")
             .write.mode("overwrite").parquet(os.path.join(self.root, "reports", f"batch={batch_id}")))
        finally:
            result.lines.unpersist()
        commit_batch(self.spark, self.root, batch_id)

    def result(self) -> DataFrame:
        paths = self._accepted_before(1 << 62)
        if not paths:
            return self.spark.createDataFrame(
                [], "id INT, name STRING, phone_number STRING, updated_at TIMESTAMP_NTZ")
        return self.spark.read.parquet(*paths)


def load_customer_files(spark: SparkSession, files_folder: str, stored: DataFrame, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load customer CSV files landing in ``files_folder`` as a stream."""
    loader = CustomerFileLoader(spark, root, stored)
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.load(files_folder).select(
        F.col("_metadata.file_path").alias("path"), "value")
    query = (files.writeStream.foreachBatch(loader.process)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return loader.result()


# -- till orders --------------------------------------------------------------
class TillOrderStream:
    """foreachBatch handler validating till orders whole as rows arrive.

    Header and line rows land in a raw store partitioned by a hash bucket of
    the order id, so each batch re-reads only the buckets of the orders it
    touched. Those orders are validated again over all their rows. Each batch
    writes their verdicts, accepted lines, accepted headers and rejected rows
    under its own id; an order's rows of its latest batch count (``table``), so
    it is decided on all the rows it has, whatever the arrival order.
    """

    BUCKETS = 64
    VERDICT = ("order_id STRING, has_header BOOLEAN, reasons ARRAY<STRING>, n_heads BIGINT, "
               "n_lines BIGINT, id STRING, timestamp TIMESTAMP_NTZ, store_id BIGINT, "
               "customer_id BIGINT, payment_method_id BIGINT, num_product INT, status STRING, "
               "units BIGINT, revenue BIGINT")

    def __init__(self, spark: SparkSession, root: str, shops: DataFrame, members: DataFrame,
                 pay_methods: DataFrame, products: DataFrame, head_schema, line_schema):
        self.spark, self.root = spark, root
        self.dims = (shops, members, pay_methods, products)
        self.head_schema, self.line_schema = head_schema, line_schema

    def _bucket(self, col: str):
        return F.pmod(F.xxhash64(col), F.lit(self.BUCKETS)).cast("int")

    def _raw(self, kind: str, buckets: list[int], upto: int, schema) -> DataFrame:
        """Raw rows of the given buckets from batches up to ``upto``; only
        those bucket folders are read (partition pruning)."""
        path = os.path.join(self.root, "raw", kind)
        if not list_children(self.spark, path):
            return self.spark.createDataFrame([], schema)
        # The schema is given, since so far no row of this kind may have arrived.
        return (self.spark.read.schema(StructType([*schema.fields, StructField("bucket", IntegerType()),
                                                   StructField("batch", LongType())])).parquet(path)
                .filter(F.col("bucket").isin(buckets) & (F.col("batch") <= upto))
                .drop("bucket", "batch"))

    def _verdicts(self) -> DataFrame:
        """The latest committed verdict of every order, with the batch that gave it."""
        done = committed_batches(self.spark, self.root)
        if not done:
            return self.spark.createDataFrame([], self.VERDICT + ", batch_id BIGINT")
        rows = self.spark.read.schema(self.VERDICT + ", batch_id BIGINT").parquet(
            os.path.join(self.root, "verdicts")).filter(F.col("batch_id").isin(done))
        last = rows.groupBy("order_id").agg(F.max_by(F.struct(*[c for c in rows.columns if c != "order_id"]),
                                                     "batch_id").alias("_last"))
        return last.select("order_id", "_last.*")

    def table(self, name: str) -> DataFrame:
        """Current rows of ``orders``, ``order_lines`` or ``rejected_orders`` as written by the batches."""
        key = "order_id" if name == "order_lines" else "id"
        latest = self._verdicts().select(F.col("order_id").alias(key), "batch_id")
        return self.spark.read.parquet(os.path.join(self.root, name)).join(
            latest, [key, "batch_id"], "left_semi").drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            heads = batch.filter(F.col("_kind") == "head").select(*HEAD_COLUMNS)
            lines = batch.filter(F.col("_kind") == "line").select(*LINE_COLUMNS)
            for kind, df, key in (("heads", heads, "id"), ("lines", lines, "order_id")):
                (df.withColumn("bucket", self._bucket(key))
                 .write.mode("overwrite").partitionBy("bucket")
                 .parquet(os.path.join(self.root, "raw", kind, f"batch={batch_id}")))
            touched = (heads.select(F.col("id").alias("order_id"))
                       .unionByName(lines.select("order_id")).distinct())
            buckets = sorted(r.b for r in touched.select(self._bucket("order_id").alias("b"))
                             .distinct().collect())
            all_heads = self._raw("heads", buckets, batch_id, self.head_schema).join(
                touched.select(F.col("order_id").alias("id")), "id", "left_semi")
            all_lines = self._raw("lines", buckets, batch_id, self.line_schema).join(
                touched, "order_id", "left_semi")
            verdict = validate_orders(all_heads.select(*HEAD_COLUMNS), all_lines.select(*LINE_COLUMNS),
                                      *self.dims)
            path = os.path.join(self.root, "verdicts", f"batch_id={batch_id}")
            (verdict.verdicts.select(*[c.split(" ")[0] for c in self.VERDICT.split(", ")])
             .write.mode("overwrite").parquet(path))
            verdict.verdicts = self.spark.read.schema(self.VERDICT).parquet(path)
            ingest_orders(verdict, self.root, batch_id)
            commit_batch(self.spark, self.root, batch_id)
        finally:
            batch.unpersist()

    def accepted(self) -> DataFrame:
        heads = self._verdicts().filter(F.col("has_header") & (F.size("reasons") == 0))
        return accepted_for_append(heads)


def run_till_order_stream(spark: SparkSession, folder: str, heads_path: str, lines_path: str,
                          root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest header and line files arriving under two folders, as one stream."""
    d = ShopData(spark, folder)
    head_schema = spark.read.parquet(heads_path).schema
    line_schema = spark.read.parquet(lines_path).schema

    def source(path, schema):
        return parquet_stream(spark, path, max_files_per_trigger)

    wide = [*HEAD_COLUMNS, *[c for c in LINE_COLUMNS]]
    heads = source(heads_path, head_schema).select(
        F.lit("head").alias("_kind"), *HEAD_COLUMNS,
        *[F.lit(None).cast(line_schema[c].dataType).alias(c) for c in LINE_COLUMNS])
    lines = source(lines_path, line_schema).select(
        F.lit("line").alias("_kind"),
        *[F.lit(None).cast(head_schema[c].dataType).alias(c) for c in HEAD_COLUMNS],
        *LINE_COLUMNS)
    job = TillOrderStream(spark, root, d.shops, d.members, d.pay_methods, d.products,
                          head_schema, line_schema)
    query = (heads.unionByName(lines).select("_kind", *wide).writeStream
             .foreachBatch(job.process)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job.accepted()


def stream_ingest_till_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the stored header and line tables through whole-order ingestion."""
    base = folder.rstrip("/")
    return run_till_order_stream(spark, folder, f"{base}/order_heads.parquet",
                                 f"{base}/order_lines.parquet",
                                 new_run_dir(spark, "till-stream"))


# -- catalogue snapshot, then its changes ---------------------------------------
def catalogue_snapshot_then_changes(spark: SparkSession, products: DataFrame, feed_path: str,
                                    out: str, checkpoint: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit the catalogue as snapshot records, then stream its later changes.

    When ``checkpoint`` holds no stored position (first start, or the
    position was lost), the current products are written first as op 'r'
    records at position (0, 0), so a reader can start from nothing; then the
    feed's product changes (op other than 'r') follow at their own positions.
    A restart with its checkpoint resumes the changes without a new snapshot.
    A new snapshot starts a new numbered folder under ``out``, which replaces
    the earlier ones for readers. Returns everything emitted since the latest
    snapshot, redelivered changes once: id, op, unit_price, file_no, pos.
    """
    runs = [int(n.split("=")[1]) for n in list_children(spark, out) if n.startswith("snapshot=")]
    number = max(runs, default=0)
    if not number or not list_children(spark, os.path.join(checkpoint, "offsets")):
        number += 1
        (products.select("id", F.lit("r").alias("op"), "unit_price",
                         F.lit(0).cast("bigint").alias("file_no"),
                         F.lit(0).cast("bigint").alias("pos"))
         .write.mode("overwrite").parquet(os.path.join(out, f"snapshot={number}", "part=snapshot")))

    def emit(batch: DataFrame, batch_id: int) -> None:
        changes = cdc.shop_changes(batch, ("products",)).filter(
            (F.col("table_name") == "products") & (F.col("op") != "r"))
        after, before = cdc.image("products", "after"), cdc.image("products", "before")
        (changes.select(F.coalesce(after["id"], before["id"]).alias("id"), "op",
                        F.when(F.col("op") == "d", before["unit_price"])
                        .otherwise(after["unit_price"]).alias("unit_price"), "file_no", "pos")
         .write.mode("overwrite").parquet(os.path.join(out, f"snapshot={number}", f"part=batch-{batch_id:012d}")))

    query = (feed_stream(spark, feed_path, max_files_per_trigger).writeStream
             .foreachBatch(emit).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    emitted = spark.read.parquet(os.path.join(out, f"snapshot={number}")).drop("part")
    return emitted.dropDuplicates(["id", "op", "file_no", "pos"])

"""Change-feed operators: decode, filter, route, key, publish and replay.

Records follow Spark's Kafka source layout (key and value as bytes, topic,
partition, offset, broker timestamp). Values are JSON change envelopes with
``before``, ``after``, ``source``, ``op`` and ``ts_ms``, either bare or wrapped
as ``{"schema": ..., "payload": ...}``. Every operator works on a batch
DataFrame and on a streaming one, except where a function says otherwise.

Change order is the record's position in the database log: the number of the
log file, the byte position in it and the row within the event. Snapshot
records (op 'r') sort before a change at the same position. Broker offsets
only order records within one partition and change on redelivery, so they
never decide which record is newer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brewline.functions.parallel import spread
from brewline.functions.rows import repeat_rows
from brewline.functions.timefns import ntz_from_epoch_millis

SHOP_DB = "shopdb"
TOPIC_PREFIX = "cdc"
# What tells one delivered record from another.
TRANSPORT = ["topic", "partition", "offset"]

# Row images as they appear in change events: DATETIME columns are epoch
# milliseconds; BOOLEAN may arrive as 0/1 or false/true, so it is read as text.
IMAGE_SCHEMAS = {
    "orders": "id STRING, timestamp BIGINT, store_id BIGINT, customer_id BIGINT, "
              "payment_method_id BIGINT, num_product INT, status STRING",
    "order_details": "order_id STRING, product_id STRING, quantity INT, discount_percent INT, "
                     "subtotal INT, is_suggestion STRING",
    "customers": "id BIGINT, name STRING, phone_number STRING, updated_at BIGINT",
    "products": "id STRING, name STRING, category_id BIGINT, unit_price INT, updated_at BIGINT",
    "store": "id BIGINT, name STRING, address STRING, district STRING, city STRING, "
             "updated_at BIGINT",
    "payment_method": "id BIGINT, method_name STRING, bank STRING, updated_at BIGINT",
    "product_category": "id BIGINT, name STRING, updated_at BIGINT",
}
# Key columns per table; order lines have no primary key and are keyed by
# their order so that one order's lines stay together.
KEY_COLUMNS = {
    "orders": ["id"], "customers": ["id"], "products": ["id"], "store": ["id"],
    "payment_method": ["id"], "product_category": ["id"], "order_details": ["order_id"],
}
DATETIME_COLUMNS = {"orders": ["timestamp"], "customers": ["updated_at"],
                    "products": ["updated_at"], "store": ["updated_at"],
                    "payment_method": ["updated_at"], "product_category": ["updated_at"]}
BOOLEAN_COLUMNS = {"order_details": ["is_suggestion"]}

# Top-level fields of a message: a wrapper's schema and payload, or a bare
# envelope's fields. Nested objects are kept as their JSON text.
_MESSAGE = ("schema STRING, payload STRING, before STRING, after STRING, source STRING, "
            "op STRING, ts_ms BIGINT, _corrupt STRING")
_ENVELOPE = "before STRING, after STRING, source STRING, op STRING, ts_ms BIGINT, _corrupt STRING"
_SOURCE = ("db STRING, table STRING, file STRING, pos BIGINT, row INT, snapshot STRING, "
           "ts_ms BIGINT")
_KEY_WRAPPER = "schema STRING, payload STRING"
_CORRUPT = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def decode(feed: DataFrame) -> DataFrame:
    """Decode keys and envelopes and classify every record.

    status is 'tombstone' (null value), 'malformed' (not one complete JSON
    object), 'change' (op r, c, u or d) or 'other' (e.g. schema changes).
    Output keeps the transport columns plus: key_text, value_text, status,
    op, db, table_name, file_no, pos, row, snapshot, source_ts_ms, ts_ms,
    before and after (raw JSON of the row images), source_json, key_json and
    key_value.

    Each text is parsed once per row: the message, then a wrapped message's
    payload (only for wrapped records), then the small source block; later
    columns refer to the parsed structs.
    """
    df = spread(feed).select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"),
        F.col("value").cast("string").alias("value_text"))
    df = df.select("*", F.from_json("value_text", _MESSAGE, _CORRUPT).alias("_m"),
                   F.from_json("key_text", _KEY_WRAPPER).alias("_kw"))
    wrapped = F.col("_m.payload").isNotNull() & (
        F.col("_m.schema").isNotNull() | F.array_contains(F.json_object_keys("value_text"), "schema"))
    bare = F.struct(*[F.col(f"_m.{c}").alias(c)
                      for c in ("before", "after", "source", "op", "ts_ms", "_corrupt")])
    key_wrapped = F.col("_kw.payload").isNotNull() & (
        F.col("_kw.schema").isNotNull() | F.array_contains(F.json_object_keys("key_text"), "schema"))
    trimmed = F.trim("value_text")
    df = df.select(
        "topic", "partition", "offset", "timestamp", "key_text", "value_text",
        F.when(wrapped, F.from_json("_m.payload", _ENVELOPE, _CORRUPT)).otherwise(bare).alias("_e"),
        (F.col("_m").isNull() | F.col("_m._corrupt").isNotNull()
         | ~trimmed.startswith("{") | ~trimmed.endswith("}")
         # As a list's only entry, a text with more than one object is invalid or counts as two.
         | (F.coalesce(F.json_array_length(F.concat(F.lit("["), "value_text", F.lit("]"))), F.lit(0)) != 1)).alias("_bad_message"),
        F.when(key_wrapped, F.col("_kw.payload")).otherwise(F.col("key_text")).alias("key_json"))
    bad = F.col("_bad_message") | F.col("_e").isNull() | F.col("_e._corrupt").isNotNull()
    status = (F.when(F.col("value_text").isNull(), F.lit("tombstone"))
              .when(bad, F.lit("malformed"))
              .when(F.col("_e.op").isin("r", "c", "u", "d"), F.lit("change"))
              .otherwise(F.lit("other")))
    df = df.select("*", status.alias("status"),
                   F.from_json("_e.source", _SOURCE).alias("_s"),
                   F.from_json("key_json", "MAP<STRING, STRING>").alias("_km"))
    is_change = F.col("status") == "change"
    decoded = [
        "topic", "partition", "offset", "timestamp", "key_text", "value_text", "status",
        F.when(is_change, F.col("_e.op")).alias("op"),
        F.when(is_change, F.col("_s.db")).alias("db"),
        F.when(is_change, F.col("_s.table")).alias("table_name"),
        F.when(is_change, F.substring_index("_s.file", ".", -1).try_cast("bigint")).alias("file_no"),
        F.when(is_change, F.col("_s.pos")).alias("pos"),
        F.when(is_change, F.col("_s.row")).alias("row"),
        F.when(is_change, F.col("_s.snapshot")).alias("snapshot"),
        F.when(is_change, F.col("_s.ts_ms")).alias("source_ts_ms"),
        F.when(is_change, F.col("_e.ts_ms")).alias("ts_ms"),
        F.when(is_change, F.col("_e.before")).alias("before"),
        F.when(is_change, F.col("_e.after")).alias("after"),
        F.when(is_change, F.col("_e.source")).alias("source_json"),
        "key_json",
        F.when(F.size("_km") == 1, F.map_values("_km")[0]).alias("key_value"),
    ]
    # The decoded record leaves through a generator: filters and projections
    # written against its columns then stay above it, instead of being
    # rewritten into copies of the JSON parse below it.
    named = [c if isinstance(c, Column) else F.col(c) for c in decoded]
    return df.select(F.inline(F.array(F.struct(*named))))


def keep_shop_records(decoded: DataFrame, db: str = SHOP_DB,
                      prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Changes of one database and that database's tombstones.

    Other databases, schema changes ('other') and malformed records drop out.
    kind is 'change' or 'tombstone'; a tombstone's table_name is the last part
    of its topic.
    """
    topic_prefix = f"{prefix}.{db}."
    keep = (((F.col("status") == "change") & (F.col("db") == db))
            | ((F.col("status") == "tombstone") & F.col("topic").startswith(topic_prefix)))
    return (decoded.filter(keep)
            .withColumn("kind", F.col("status"))
            .withColumn("table_name", F.when(F.col("status") == "tombstone",
                                             F.substring_index("topic", ".", -1))
                        .otherwise(F.col("table_name"))))


def shop_changes(feed: DataFrame, tables: tuple[str, ...] = (), db: str = SHOP_DB,
                 prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Decoded change records (no tombstones) of the shop database.

    With ``tables``, only their topics are read from the feed, so the scan
    skips other records before any JSON is parsed.
    """
    if tables:
        feed = feed.filter(F.col("topic").isin([f"{prefix}.{db}.{table}" for table in tables]))
    return keep_shop_records(decode(feed), db, prefix).filter(F.col("kind") == "change")


def rejects(decoded: DataFrame) -> DataFrame:
    """Records that could not be decoded, unchanged, with their origin."""
    return (decoded.filter(F.col("status") == "malformed")
            .select("topic", "partition", "offset", "timestamp",
                    F.col("key_text").alias("key"), F.col("value_text").alias("value"),
                    F.lit("malformed").alias("reason")))


def route(changes: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Topic name for each change: prefix.db.table."""
    return changes.withColumn("routed_topic", F.concat_ws(".", F.lit(prefix), "db", "table_name"))


def position() -> Column:
    """Sortable change position: (file_no, pos, row, snapshot-before-change)."""
    return F.struct(F.col("file_no"), F.col("pos"), F.col("row"),
                    (F.col("op") != "r").cast("int").alias("after_snapshot"))


def image(table: str, which: str) -> Column:
    """Typed row image ('before' or 'after') of one table."""
    return F.from_json(F.col(which), IMAGE_SCHEMAS[table])


def image_columns(table: str) -> list[str]:
    """Column names of a table's row images."""
    return [f.split(" ")[0] for f in IMAGE_SCHEMAS[table].split(", ")]


def typed_image_columns(table: str, struct_col: str) -> list[Column]:
    """Columns of a parsed image with shop types: epoch ms to zone-free times,
    0/1/false/true to boolean."""
    out = []
    for name in image_columns(table):
        c = F.col(f"{struct_col}.{name}")
        if name in DATETIME_COLUMNS.get(table, []):
            c = ntz_from_epoch_millis(c)
        elif name in BOOLEAN_COLUMNS.get(table, []):
            c = decode_bool(c)
        out.append(c.alias(name))
    return out


def decode_bool(text: Column) -> Column:
    lowered = F.lower(F.trim(text))
    return (F.when(lowered.isin("1", "true"), F.lit(True))
            .when(lowered.isin("0", "false"), F.lit(False)))


def rekey(changes: DataFrame, partitions: int = 6) -> DataFrame:
    """New record key (compact JSON of the key columns) and target partition.

    The key comes from the after image, or the before image for deletes;
    numeric keys stay JSON numbers and text keys JSON strings. Equal keys map
    to one partition, where records are sorted by log position.
    Which partition a key gets is a hash, not a promise.
    """
    keys = changes.select(
        "*", F.from_json(F.coalesce("after", "before"), "id STRING, order_id STRING").alias("_k"))
    key_json = None
    for table, cols in KEY_COLUMNS.items():
        types = dict(f.split(" ", 1) for f in IMAGE_SCHEMAS[table].split(", "))
        parts = [F.col(f"_k.{c}").cast(types[c].lower()).alias(c) for c in cols]
        expr = F.to_json(F.struct(*parts))
        cond = F.col("table_name") == table
        key_json = F.when(cond, expr) if key_json is None else key_json.when(cond, expr)
    return (keys.withColumn("new_key", key_json).drop("_k")
            .withColumn("new_partition",
                        F.pmod(F.xxhash64("new_key"), F.lit(partitions)).cast("int"))
            .repartition("new_partition")
            .sortWithinPartitions("new_partition", position()))


def publish(changes: DataFrame) -> DataFrame:
    """Serialise changes as bare JSON envelopes, null fields written as null.

    Row images and the source block are carried as parsed JSON values, so the
    published text parses back to the same objects whatever their fields.
    """
    env = F.struct(
        F.parse_json(F.col("before")).alias("before"),
        F.parse_json(F.col("after")).alias("after"),
        F.parse_json(F.col("source_json")).alias("source"),
        F.col("op").alias("op"),
        F.col("ts_ms").alias("ts_ms"))
    return changes.select(
        "*",
        F.to_json(F.parse_json(F.col("key_json"))).alias("key_json_out"),
        F.to_json(env, {"ignoreNullFields": "false"}).alias("value_json"))


def snapshot_positions(changes: DataFrame) -> DataFrame:
    """Latest snapshot position per table: (table_name, _snap).

    One row per table, so the result is bounded by the number of tables and
    is broadcast. Every job over the same changes builds the same plan here,
    so Spark reuses its shuffle when one query needs it twice.
    """
    return (changes.filter(F.col("op") == "r").groupBy("table_name")
            .agg(F.max(F.struct("file_no", "pos")).alias("_snap")))


def since_latest_snapshot(changes: DataFrame, table: str) -> DataFrame:
    """Records of a table without a key from its latest snapshot on.

    A new snapshot restates every row the table holds. Without a key its rows
    cannot be matched with earlier ones, so records before it no longer count. Snapshot records of one snapshot share one log
    position; without any snapshot every record counts.
    """
    recs = changes.filter(F.col("table_name") == table)
    snaps = F.broadcast(snapshot_positions(changes))
    return (recs.join(snaps, "table_name", "left")
            .filter(F.col("_snap").isNull() | (F.struct("file_no", "pos") >= F.col("_snap")))
            .drop("_snap"))


def with_images(changes: DataFrame, table: str) -> DataFrame:
    """Records of one keyed table, with both row images parsed once (_after, _before) and the record's key (_key) taken from the
    after image, or the before image for deletes."""
    key_col = KEY_COLUMNS[table][0]
    recs = changes.filter(F.col("table_name") == table).select(
        "*", image(table, "after").alias("_after"), image(table, "before").alias("_before"))
    return recs.withColumn("_key", F.coalesce(F.col(f"_after.{key_col}"),
                                              F.col(f"_before.{key_col}")))


def compact(changes: DataFrame, table: str) -> DataFrame:
    """Current rows of a keyed table: the last record per key wins and a
    delete removes the key. Returns the table's typed columns.

    The per-key maximum is a partially aggregated group-by, so a key with a
    very long change history never gathers its records in one task.
    """
    recs = with_images(changes, table)
    last = (recs.select("_key", position().alias("_pos"), "op", "_after")
            .groupBy("_key")
            .agg(F.max_by(F.struct("op", "_after"), "_pos").alias("_last")))
    alive = last.filter(F.col("_last.op") != "d").select(F.col("_last._after").alias("_after"))
    return alive.select(*typed_image_columns(table, "_after"))


def replay_keyless(changes: DataFrame, table: str = "order_details") -> DataFrame:
    """Rebuild a table without a key from full row images.

    Redeliveries (same position and op) count once; snapshot records, which
    share one position, are told apart by their row image. A later snapshot
    replaces everything rebuilt before it. Each after image
    adds one to its exact row and each before image removes one; rows are
    repeated by their positive net count.
    """
    recs = (since_latest_snapshot(changes, table)
            .withColumn("_snap_image", F.when(F.col("op") == "r", F.col("after")))
            .dropDuplicates(["file_no", "pos", "row", "op", "_snap_image"]))
    return net_rows(recs, table)


def net_rows(recs: DataFrame, table: str) -> DataFrame:
    """The rows that remain of a table after records without repeats: each exact row as often as it was added and not taken away."""
    counts = signed_rows(recs, table).groupBy(*image_columns(table)).agg(F.sum("_n").alias("_count"))
    return repeat_rows(counts, "_count")


def signed_rows(recs: DataFrame, table: str, *also: str) -> DataFrame:
    """The full rows that records of a table add (_n = 1) or take away (_n = -1), in its typed columns, with the columns ``also``."""
    signed = recs.select(*also, F.explode(F.array(
        F.struct(F.col("after").alias("_text"), F.lit(1).alias("_n")),
        F.struct(F.col("before").alias("_text"), F.lit(-1).alias("_n")))).alias("_i"))
    signed = signed.filter(F.col("_i._text").isNotNull()).select(
        *also, F.from_json("_i._text", IMAGE_SCHEMAS[table]).alias("_img"), F.col("_i._n").alias("_n"))
    return signed.select(*also, *typed_image_columns(table, "_img"), "_n")


def deleted_keys(changes: DataFrame, table: str) -> DataFrame:
    """Keys whose last record (by position) is a delete."""
    key_col = KEY_COLUMNS[table][0]
    recs = with_images(changes, table)
    last = recs.groupBy("_key").agg(F.max_by("op", position()).alias("_op"))
    return last.filter(F.col("_op") == "d").select(F.col("_key").alias(key_col))


def capture_changes(version_a: DataFrame, version_b: DataFrame, key: str) -> DataFrame:
    """Create, update and delete records that turn version A into version B.

    Rows match on ``key``; a row is unchanged when every column is equal,
    nulls equal to nulls. Returns key, op ('c', 'u', 'd'), before (A's row,
    null for creates) and after (B's row, null for deletes). Both versions
    are shuffled once on the key; nothing is collected.
    """
    cols = version_a.columns
    a = version_a.select(F.col(key).alias("_k"), F.struct(*cols).alias("before"))
    b = version_b.select(*cols).select(F.col(key).alias("_k"), F.struct(*cols).alias("after"))
    same = F.col("before").eqNullSafe(F.col("after"))
    op = (F.when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .when(~same, F.lit("u")))
    return (a.join(b, "_k", "full_outer")
            .select(F.col("_k").alias(key), op.alias("op"), "before", "after")
            .filter(F.col("op").isNotNull()))


CHECKSUM_BUCKETS = 1 << 16


def bucket_checksums(version: DataFrame, columns: list[str], bucket: Column) -> DataFrame:
    """Per bucket of rows, how many there are and sums over two hashes of each row, which don't depend on their order.

    Hashes pass over nulls, so the places of a row's nulls are hashed too. Each
    hash is summed in halves, which can't overflow.
    """
    row = [*columns, *[F.col(c).isNull() for c in columns]]
    hashes = [F.xxhash64(*row), F.xxhash64(F.lit("second"), *row)]
    halves = [half for h in hashes for half in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    return version.groupBy(bucket.alias("bucket")).agg(F.struct(F.count("*"), *map(F.sum, halves)).alias("checksum"))


def capture_few_changes(version_a: DataFrame, version_b: DataFrame, key: str, buckets: int = CHECKSUM_BUCKETS) -> DataFrame:
    """The same records as ``capture_changes``, for large stored versions that differ in few rows.

    Both versions are first reduced to one checksum per bucket of keys. Only
    rows of buckets that differ are shuffled and compared. Each version is read
    twice, so use ``capture_changes`` where most rows have changed or a version
    is costly to compute.
    """
    columns, bucket = version_a.columns, F.pmod(F.xxhash64(key), F.lit(buckets))
    a, b = (bucket_checksums(v.select(*columns), columns, bucket).withColumnRenamed("checksum", name)
            for v, name in ((version_a, "a"), (version_b, "b")))
    differing = F.broadcast(a.join(b, "bucket", "full_outer").filter(~F.col("a").eqNullSafe(F.col("b"))).select("bucket"))  # at most ``buckets`` rows

    def suspects(version: DataFrame) -> DataFrame:
        return version.select(*columns).withColumn("bucket", bucket).join(differing, "bucket", "left_semi").select(*columns)

    return capture_changes(suspects(version_a), suspects(version_b), key)


def change_records(captured: DataFrame, key: str, db: str, table: str,
                   prefix: str = TOPIC_PREFIX, datetime_columns: tuple[str, ...] = (),
                   place: dict[str, str | int] | None = None) -> DataFrame:
    """Keyed JSON change records for captured changes, ready to publish.

    The value is a bare envelope with before, after, op and a source block
    naming the database and table; null fields are written out and DATETIME
    columns become epoch milliseconds. ``place`` adds a log position (file,
    pos, row, ts_ms) to the source block.
    """
    def as_event_image(col: str) -> Column:
        struct_col = F.col(col)
        fields = [f.name for f in captured.schema[col].dataType.fields]
        parts = []
        for name in fields:
            c = struct_col[name]
            if name in datetime_columns:
                c = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast(
                    "timestamp_ntz"), c.cast("timestamp_ntz"))
            parts.append(c.alias(name))
        return F.when(struct_col.isNotNull(), F.struct(*parts))

    envelope = F.struct(
        as_event_image("before").alias("before"), as_event_image("after").alias("after"),
        F.col("op"), F.struct(F.lit(db).alias("db"), F.lit(table).alias("table"),
                              *[F.lit(value).alias(name) for name, value in (place or {}).items()]).alias("source"))
    return captured.select(
        F.col(key), F.col("op"),
        F.lit(f"{prefix}.{db}.{table}").alias("topic"),
        F.to_json(F.struct(F.col(key).alias(key))).alias("key"),
        F.to_json(envelope, {"ignoreNullFields": "false"}).alias("value"))


def with_tombstones(records: DataFrame) -> DataFrame:
    """Follow every delete record with a null-valued tombstone of its key.

    seq orders records of one key: the delete is 0 and its tombstone 1.
    """
    base = records.withColumn("seq", F.lit(0))
    stones = (records.filter(F.col("op") == "d")
              .withColumn("value", F.lit(None).cast("string"))
              .withColumn("op", F.lit(None).cast("string"))
              .withColumn("seq", F.lit(1)))
    return base.unionByName(stones)


def write_topic_folders(records: DataFrame, path: str, partitions: int = 6) -> None:
    """Append records to one folder per topic and partition (key hashed to a
    fixed number of partitions). Tasks are split by key, not by topic
    partition, so the write runs wide; every key's records land in one file,
    in order."""
    (records.withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
     .repartition("key")
     .sortWithinPartitions("topic", "partition", "key", "seq")
     .write.mode("append").partitionBy("topic", "partition").parquet(path))

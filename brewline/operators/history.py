"""Validity periods (slowly changing history) from change records.

A tracked value is set by every snapshot, create or update record and ended
by a delete. A record that leaves the value as it was extends the current
period instead of opening a new one. Records are ordered by change position.

The per-key window holds one key's change records; keys here are catalogue
items and customers, whose change counts stay small however large the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.operators.cdc import position


def _distinct_by(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def periods(records: DataFrame, key: str, values: list[str], since: Column) -> DataFrame:
    """Turn ordered change records into periods of ``values`` per ``key``.

    ``records`` holds one row per change record (redeliveries already
    removed) with columns op, file_no, pos, row, the key, the tracked values
    (from the after image; ignored for deletes) and ``since`` as the time the
    record took effect. Returns key, values, valid_from, valid_to (null while
    open).
    """
    w = Window.partitionBy(key).orderBy(position())
    value = F.struct(*[F.col(v) for v in values])
    r = records.select(key, "op", "file_no", "pos", "row", *values, since.alias("_t"))
    r = (r.withColumn("_value", F.when(F.col("op") != "d", value))
         .withColumn("_prev_value", F.lag("_value").over(w))
         .withColumn("_prev_op", F.lag("op").over(w)))
    opens = (F.col("op") != "d") & (
        F.col("_prev_op").isNull() | (F.col("_prev_op") == "d")
        | _distinct_by(F.col("_value"), F.col("_prev_value")))
    closes = (F.col("op") == "d") & F.col("_prev_op").isNotNull() & (F.col("_prev_op") != "d")
    events = r.filter(opens | closes).withColumn("_opens", opens)
    w2 = Window.partitionBy(key).orderBy(position())
    events = events.withColumn("valid_to", F.lead("_t").over(w2))
    return (events.filter(F.col("_opens"))
            .select(key, *values, F.col("_t").alias("valid_from"), "valid_to"))

"""Spread rows over tasks: small inputs over all cores, large ones over tasks of bounded size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

# Rows of a task whose memory or cached data grows with its rows.
ROWS_PER_TASK = 50_000


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan yields
    fewer partitions than that (e.g. one Parquet row group).

    Large inputs already arrive in many splits and are returned unchanged, so
    no extra shuffle is added where the data is big, and so are streams.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if not df.isStreaming and df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def in_bounded_tasks(df: DataFrame, *key: str) -> DataFrame:
    """Deal ``df`` by ``key`` over tasks of about ROWS_PER_TASK rows, and over all cores if it has fewer.

    Scan splits are cut by compressed size, so well-compressed files make tasks
    of many rows. Use this before rows are cached or sorted into folders; the key
    should have many values. ``df`` is read once more to count it.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
    return df.repartition(tasks, *key)

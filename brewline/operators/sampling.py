"""Seeded samplers that give the same draws under any partitioning.

Every draw is a hash of (seed, salt, row key), see
:mod:`brewline.functions.draws`, so a row's draws never depend on which task
or batch processes it. Lookups into small dimension lists (catalogue,
region hierarchy) are dense 0-based indexes joined by broadcast after a size
check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brewline.functions.draws import hash_hex, uniform, uniform_int, weighted_pick
from brewline.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from brewline.session import ensure_checkpoint_dir


def weighted_choice(df: DataFrame, key: str, seed: int, values: Sequence,
                    weights: Sequence[float], out: str = "choice", salt: str = "choice") -> DataFrame:
    """Give each row one of ``values`` drawn by relative ``weights``."""
    return df.withColumn(out, weighted_pick(uniform(seed, salt, key), values, weights))


def dense_index(df: DataFrame, order_by: str, out: str = "idx",
                partition_by: str | None = None) -> DataFrame:
    """0-based position of each row by ``order_by`` (within ``partition_by``).

    Meant for small lists such as a catalogue or a region hierarchy; each
    window holds one list.
    """
    w = Window.orderBy(order_by) if partition_by is None else \
        Window.partitionBy(partition_by).orderBy(order_by)
    return df.withColumn(out, (F.row_number().over(w) - 1).cast("int"))


def sequence_ids(df: DataFrame, order_by: str, offset: int = 0, out: str = "seq_id") -> DataFrame:
    """``offset`` + the 1-based rank of each row by ``order_by``, computed
    without gathering the table in one task: rows are range-partitioned and
    sorted, each partition counts its rows, and a running sum over the (few)
    partition counts gives each partition its starting number. The sorted rows
    are checkpointed with their partition numbers, because range bounds are
    sampled and a second computation could split the rows elsewhere."""
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(order_by).sortWithinPartitions(order_by)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()).checkpoint())
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.withColumn(
        "_start", F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    starts = F.broadcast(starts.select("_pid", F.coalesce("_start", F.lit(0)).alias("_start")))
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (ranged.join(starts, "_pid")
            .withColumn(out, F.lit(offset) + F.col("_start") + local + 1)
            .drop("_pid", "_mono", "_start"))


def _pick_expr(seed: int, salt: str, key: str, k: Column, n: int) -> Column:
    """Sorted array of k distinct indexes in [0, n), uniformly drawn.

    Step j draws r uniformly from the n - j free slots, then steps r past
    every earlier pick at or below it (earlier picks kept ascending), which
    lands on the r-th free index. Cost per row is O(k^2) with k <= n.
    """
    def step(acc, j):
        u = (F.conv(F.substring(F.md5(F.concat_ws("|", F.lit(str(seed)), F.lit(salt),
                                                   F.col(key).cast("string"), j.cast("string"))),
                                1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0))
        r = F.floor(u * (F.lit(n) - j)).cast("int")
        idx = F.aggregate(acc, r, lambda x, p: F.when(p <= x, x + 1).otherwise(x))
        return F.array_sort(F.concat(acc, F.array(idx)))

    return F.when(k <= 0, F.array().cast("array<int>")).otherwise(
        F.aggregate(F.sequence(F.lit(0), k - 1), F.array().cast("array<int>"), step))


def sample_per_group(groups: DataFrame, key: str, k_col: str, candidates: DataFrame,
                     candidate_key: str, seed: int, salt: str = "pick") -> DataFrame:
    """Pick ``k`` distinct candidates uniformly per group row (``k`` per row).

    ``k`` is bounded to the number of candidates. Returns (key, candidate).
    A short list of candidates is numbered in one window and broadcast; a long
    one is numbered in parallel, with the same numbers.
    """
    names = candidates.select(candidate_key).distinct()
    n = names.count()
    if n <= BROADCAST_MAX_ROWS:
        index = F.broadcast(dense_index(names, candidate_key, "_idx"))
    else:
        index = sequence_ids(names, candidate_key, -1, "_idx")
    k = F.least(F.greatest(F.col(k_col).cast("int"), F.lit(0)), F.lit(n))
    picks = groups.select(key, F.explode(_pick_expr(seed, salt, key, k, n)).alias("_idx"))
    return picks.join(index, "_idx").select(key, candidate_key)


def hierarchical_choice(rows: DataFrame, key: str, hierarchy: DataFrame, seed: int,
                        region_weights: dict[str, float]) -> DataFrame:
    """Pick a region by weight, a city uniformly within it, then a street
    uniformly within that city. ``hierarchy`` holds (region, city, street).

    Adds columns region, city, street.
    """
    h = hierarchy.select("region", "city", "street").distinct()
    cities = dense_index(h.select("region", "city").distinct(), "city", "_ci", "region")
    city_counts = cities.groupBy("region").agg(F.count(F.lit(1)).alias("_nc"))
    # Cities of different regions may share a name, so a city is (region, city).
    streets = h.withColumn("_si", (F.row_number().over(
        Window.partitionBy("region", "city").orderBy("street")) - 1).cast("int"))
    street_counts = streets.groupBy("region", "city").agg(F.count(F.lit(1)).alias("_ns"))
    regions, weights = zip(*sorted(region_weights.items()))
    out = weighted_choice(rows, key, seed, list(regions), list(weights), "region", "region")
    out = out.join(bounded_broadcast(city_counts), "region")
    out = out.withColumn("_ci", F.floor(uniform(seed, "city", key) * F.col("_nc")).cast("int"))
    out = out.join(bounded_broadcast(cities), ["region", "_ci"])
    out = out.join(bounded_broadcast(street_counts), ["region", "city"])
    out = out.withColumn("_si", F.floor(uniform(seed, "street", key) * F.col("_ns")).cast("int"))
    out = out.join(bounded_broadcast(streets), ["region", "city", "_si"])
    return out.drop("_nc", "_ci", "_ns", "_si")


def digits(seed: int, salt: str, key: str, width: int) -> Column:
    """A string of ``width`` uniform decimal digits (leading zeros kept).

    Drawn from 60 hash bits, so the modulo bias is below 1e-9.
    """
    big = F.conv(F.substring(hash_hex(seed, salt, key), 1, 15), 16, 10).cast("bigint")
    return F.lpad(F.pmod(big, F.lit(10 ** width)).cast("string"), width, "0")


def pick_from_list(seed: int, salt: str, key: str, values: Sequence[str]) -> Column:
    """One value of ``values`` uniformly."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, uniform_int(seed, salt, 1, len(values), key))


def seconds_between(seed: int, salt: str, key: str, start: str, end: str,
                    include_end: bool = True) -> Column:
    """A whole-second zone-free time from start to end (end included unless
    ``include_end`` is false)."""
    start_ts = F.lit(start).cast("timestamp_ntz")
    end_ts = F.lit(end).cast("timestamp_ntz")
    span = F.timestamp_diff("SECOND", start_ts, end_ts) + (1 if include_end else 0)
    offset = F.floor(uniform(seed, salt, key) * span).cast("bigint")
    return F.timestamp_add("SECOND", offset, start_ts)

"""Near-duplicate embeddings by random-hyperplane hashing and exact cosines.

Every vector gets one sign code in each of several tables. Vectors of one
label with equal codes meet in a bucket, where all cosines are computed in
double precision. A pair counts in the first table that brings it together,
so sums over buckets are exact counts of found pairs. Buckets beyond a fixed
size are dealt out in slices, and every pair of slices meets in one group of
its own, so no task ever holds a whole hot bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from brewline.functions.joins import bounded_broadcast
from brewline.llm.groups import whole_groups
from brewline.operators.graph import components_of_links
from brewline.session import ensure_checkpoint_dir

SLICE_ROWS = 1_000


def table_plan(rows: int, min_cosine: float, recall: float) -> tuple[int, int]:
    """Bits per code and number of tables that find a pair at ``min_cosine`` with probability ``recall``.

    Codes grow with the logarithm of the table so that buckets keep their size.
    """
    bits = min(30, max(6, math.ceil(math.log2(max(rows, 2))) - 5))
    same = (1 - math.acos(min_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - same))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index linked with each of ``n`` indices, directly or through others."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _codes(vectors: np.ndarray, bits: int, tables: int) -> np.ndarray:
    planes = np.random.default_rng(20_240_117).standard_normal((vectors.shape[1], bits * tables))
    signs = (vectors @ planes > 0).reshape(len(vectors), tables, bits)
    return (signs * (1 << np.arange(bits, dtype=np.int64))).sum(axis=2)


def _unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors of length one in double precision; None for those that can't be compared."""
    out = []
    for value in column:
        vector = np.array([np.nan if x is None else x for x in value.as_py() or ()], np.float64)
        top = np.abs(vector).max() if len(vector) else 0.0
        usable = np.isfinite(vector).all() and top > 0
        out.append(vector / top / np.linalg.norm(vector / top) if usable else None)
    return out


def hashed_vectors(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Row id, label, length, unit vector and sign codes of the comparable vectors."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = _unit_vectors(batch.column(2))
            for size in sorted({len(v) for v in unit if v is not None}):
                rows = [k for k, v in enumerate(unit) if v is not None and len(v) == size]
                block = np.stack([unit[k] for k in rows])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array([size] * len(rows), pa.int32()),
                     pa.array([v.tobytes() for v in block], pa.binary()),
                     pa.array(list(_codes(block, bits, tables)), pa.list_(pa.int64()))],
                    names=["vec_id", "label", "size", "unit", "codes"])

    return vectors.where("label is not null and vec_id is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(
        hashed, "vec_id long, label string, size int, unit binary, codes array<long>")


def _linked(min_cosine: float):
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            ids = table.column("vec_id").to_numpy()
            low, high = table.column("low").to_numpy(), table.column("high").to_numpy()
            side, number = table.column("slice").to_numpy(), table.column("table_no").to_numpy()
            units, codes = table.column("unit").to_pylist(), None
            ends = np.append(starts, len(ids)) if starts[-1] < len(ids) else starts
            found_ids, found_links, found_roots = [], [], []
            for first, last in zip(ends[:-1], ends[1:]):
                if last - first < 2:
                    continue
                block = np.frombuffer(b"".join(units[first:last]), np.float64).reshape(last - first, -1)
                a, b = np.nonzero(np.triu(block @ block.T >= min_cosine, 1))
                if not len(a):
                    continue
                mine = side[first:last]
                if low[first] != high[first]:  # two slices meet; each compares its own rows elsewhere
                    across = mine[a] != mine[b]
                    a, b = a[across], b[across]
                if number[first] and len(a):  # an earlier table has compared pairs with equal codes
                    codes = np.array(table.column("codes").slice(first, last - first).to_pylist())[:, :number[first]]
                    fresh = np.concatenate([~(codes[a[k:k + 50_000]] == codes[b[k:k + 50_000]]).any(axis=1)
                                            for k in range(0, len(a), 50_000)])
                    a, b = a[fresh], b[fresh]
                if not len(a):
                    continue
                links = np.bincount(a, minlength=last - first) + np.bincount(b, minlength=last - first)
                touched = np.flatnonzero(links)
                found_ids.append(ids[first:last][touched])
                found_links.append(links[touched])
                found_roots.append(ids[first:last][_roots(last - first, a, b)[touched]])
            if found_ids:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (found_ids, found_links, found_roots)],
                                                 names=["vec_id", "links", "near"])
    return linked


def near_duplicates(vectors: DataFrame, min_cosine: float = 0.93, recall: float = 0.999) -> DataFrame:
    """One row per input row (vec_id, embedding, label): n_links, component_id and kept.

    ``n_links`` counts other rows of the same label with a cosine of at least
    ``min_cosine``, each found with probability ``recall`` or more;
    ``component_id`` is the smallest vec_id reachable through such links, and
    the rows with that id are kept. Vectors that are null, zero, or hold null
    or non-finite components, and rows without a label, link with nothing, nor
    do vectors of different lengths. Rows that repeat a vec_id share one result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    bits, tables = table_plan(vectors.count(), min_cosine, recall)
    hashed = hashed_vectors(vectors, bits, tables).checkpoint()
    placed = hashed.select("*", F.posexplode("codes").alias("table_no", "code")).withColumn(
        "bucket", F.xxhash64("label", "size", "table_no", "code"))
    hot = placed.groupBy("bucket").count().where(F.col("count") > SLICE_ROWS).select(
        "bucket", F.ceil(F.col("count") / SLICE_ROWS).cast("int").alias("slices")).checkpoint()
    sliced = placed.join(bounded_broadcast(hot), "bucket", "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "slice", F.pmod(F.xxhash64("vec_id", "unit"), "slices").cast("int"))
    dealt = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "bucket", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"),
        "slice", "table_no", "vec_id", "unit", "codes")
    found = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(
        _linked(min_cosine), "vec_id long, links long, near long").checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    parts = components_of_links(found, "vec_id", "near").withColumnRenamed("node", "vec_id")
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id")).join(links, "vec_id", "left").join(
        parts, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component", "vec_id") == F.col("vec_id"), F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label of the stored vectors."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))

"""Hard negatives of anchor vectors by pruned search for large inner products.

The vectors of a task are cut into buckets of one label and similar length. A
bucket keeps its vectors, scaled to length one, in a sorted list per coordinate.
An inner product above a threshold bounds the angle between two vectors, and so
the range of every coordinate. For an anchor's largest coordinates (its focus)
these ranges are cut out of the lists, and only vectors in all of them are
compared exactly. The worst result that still counts is the next threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from brewline.llm.groups import whole_groups
from brewline.session import ensure_checkpoint_dir

BUCKET_ROWS = 1_024
FOCUS = 3
# Anchors are sent to all tasks in blocks of about this number.
BLOCK_ANCHORS = 20_000
TASK_ROWS = 20_000
# Up to here, sums of products are exact in double precision.
EXACT = float(1 << 53)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label, size, length and vector of the usable rows, each component x as floor(scale * x)."""
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, vectors = [], []
            for k, value in enumerate(batch.column(2)):
                vector = np.array([np.nan if x is None else x for x in value.as_py()], np.float64)
                if np.isfinite(vector).all():
                    kept.append(k)
                    vectors.append(np.floor(vector * scale))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), batch.column(1).take(pa.array(kept, pa.int64())),
                 pa.array([len(v) for v in vectors], pa.int32()), pa.array([float(np.linalg.norm(v)) for v in vectors], pa.float64()),
                 pa.array([v.tobytes() for v in vectors], pa.binary())], names=["vec_id", "label", "size", "length", "vector"])

    return rows.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding").mapInArrow(
        scaled, "vec_id long, label string, size int, length double, vector binary")


@dataclass
class Bucket:
    """Vectors of one label, with a sorted list of every coordinate."""

    ids: np.ndarray
    vectors: np.ndarray
    longest: float
    order: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> Bucket:
        unit = vectors / np.maximum(lengths, 1)[:, None]
        order = np.argsort(unit, axis=0)
        return cls(ids, vectors, float(lengths.max()), order.T.copy(), np.take_along_axis(unit, order, 0).T.copy())

    def candidates(self, anchor: np.ndarray, length: float, least: float) -> np.ndarray | slice:
        """Positions of all vectors whose inner product with the anchor may reach ``least``."""
        reach = length * self.longest
        if least <= 0:
            return slice(None)
        cosine = least / reach - 1e-9 if reach else 2.0
        if cosine > 1:
            return slice(0, 0)
        if cosine <= 0:
            return slice(None)
        inside = np.zeros(len(self.ids), np.int8)
        for f in np.argsort(-np.abs(anchor))[:FOCUS]:
            middle = anchor[f] / length
            spread = math.sqrt((1 - cosine * cosine) * max(0.0, 1 - middle * middle)) + 1e-9
            # The range ends at 1 where the vector of that coordinate alone is near enough.
            low = -1.0 if -middle >= cosine else middle * cosine - spread
            high = 1.0 if middle >= cosine else middle * cosine + spread
            first, last = np.searchsorted(self.values[f], (low - 1e-9, high + 1e-9))
            inside[self.order[f, first:last]] += 1
        return np.flatnonzero(inside == min(FOCUS, len(anchor)))

    def scores(self, at: np.ndarray | slice, anchor: np.ndarray, length: float) -> np.ndarray:
        """Exact inner products as integers."""
        rows = self.vectors[at]
        if length * self.longest < EXACT:
            return (rows @ anchor).astype(np.int64)
        return np.array([sum(int(x) * int(y) for x, y in zip(row, anchor)) for row in rows], np.int64)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Bucket]]:
    """Buckets from rows sorted by size, label and falling length."""
    for table, starts in whole_groups((b.select(["size", "label", "vec_id", "length", "vector"]) for b in batches), 2):
        ends = np.append(starts, table.num_rows) if starts[-1] < table.num_rows else starts
        for first, last in zip(ends[:-1], ends[1:]):
            for at in range(first, last, BUCKET_ROWS):
                part = table.slice(at, min(BUCKET_ROWS, last - at))
                vectors = np.frombuffer(b"".join(part["vector"].to_pylist()), np.float64).reshape(part.num_rows, part["size"][0].as_py())
                yield part["label"][0].as_py(), Bucket.build(part["vec_id"].to_numpy(), vectors, part["length"].to_numpy())


@dataclass
class Search:
    """An anchor and the score ranges from which its best rows are wanted.

    Each range has a key, which comes back with its rows.
    """

    vec_id: int
    label: str
    vector: np.ndarray
    length: float
    keys: list[int]
    ranges: list[tuple[float, float]]


def _best(shared, same_label: bool, wanted: int):
    """A task's ``wanted`` best rows of every search and range, of the anchor's label or of all others."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: list[Search] = shared.value
        top = [[(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(s.ranges) for s in searches]
        least = [min((low for low, _ in s.ranges), default=math.inf) for s in searches]
        for label, bucket in _buckets(batches):
            for k, s in enumerate(searches):
                if (s.label == label) != same_label or len(s.vector) != bucket.vectors.shape[1] or not s.ranges:
                    continue
                at = bucket.candidates(s.vector, s.length, least[k])
                scores, ids = bucket.scores(at, s.vector, s.length), bucket.ids[at]
                good = (scores >= least[k]) & (ids != s.vec_id)
                if not good.any():
                    continue
                scores, ids, bounds = scores[good], ids[good], []
                for r, (low, high) in enumerate(s.ranges):
                    fits = (scores >= low) & (scores <= high)
                    all_scores, all_ids = np.append(top[k][r][0], scores[fits]), np.append(top[k][r][1], ids[fits])
                    order = np.lexsort((all_ids, -all_scores))[:wanted]
                    top[k][r] = all_scores[order], all_ids[order]
                    bounds.append(top[k][r][0][-1] if len(order) == wanted else low)
                least[k] = min(bounds)
        for s, found in zip(searches, top):
            for key, (scores, ids) in zip(s.keys, found):
                if len(ids):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), s.vec_id)), pa.array(np.full(len(ids), key)),
                                                      pa.array(ids), pa.array(scores)], names=["anchor_id", "key", "vec_id", "score"])
    return best


def _top_rows(vectors: DataFrame, searches: list[Search], same_label: bool, wanted: int) -> DataFrame:
    """The best rows of all tasks, with their rank from 1."""
    found = vectors.mapInArrow(_best(vectors.sparkSession.sparkContext.broadcast(searches), same_label, wanted),
                               "anchor_id long, key long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= wanted)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50,
                        most_percent: int = 95, scale: int = 256) -> DataFrame:
    """The best rows of other labels for every anchor and positive: anchor_id, positive_id, rank, negative_id and both scores.

    ``rows`` has vec_id, label and embedding. Scores are inner products of the
    vectors' components as floor(``scale`` * x), and must fit 64 bits. An
    anchor's positives are its ``positives`` best other rows of the same label;
    a negative's score lies between ``least_percent`` and ``most_percent`` of the
    positive's. Equal scores are ordered by vec_id. Rows without id, label or
    vector, or with a null or non-finite component, take no part; vectors of
    different sizes don't meet; of rows that share an id the one with the
    smallest label and vector counts. ``is_anchor`` is a condition on vec_id.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = max(2 * spark.sparkContext.defaultParallelism, rows.count() // TASK_ROWS)
    vectors = whole_vectors(rows, scale).repartition(tasks, "vec_id").groupBy("vec_id").agg(
        F.min(F.struct("label", "size", "length", "vector")).alias("row")).select("vec_id", "row.*").sortWithinPartitions(
        "size", "label", F.desc("length"), "vec_id").checkpoint()
    anchors = vectors.where(is_anchor)
    blocks = math.ceil(anchors.count() / BLOCK_ANCHORS)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    mined: DataFrame = spark.createDataFrame([], schema)
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().to_pylist()
        searches = {a["vec_id"]: Search(a["vec_id"], a["label"], np.frombuffer(a["vector"], np.float64), a["length"], [0], [(-math.inf, math.inf)])
                    for a in own}
        near = _top_rows(vectors, list(searches.values()), True, positives).select("anchor_id", F.col("vec_id").alias("positive_id"),
                                                                                  F.col("score").alias("positive_score")).checkpoint()
        for s in searches.values():
            s.keys, s.ranges = [], []
        for p in near.toArrow().to_pylist():
            low, high = -(-least_percent * p["positive_score"] // 100), most_percent * p["positive_score"] // 100
            if low <= high:
                searches[p["anchor_id"]].keys.append(p["positive_id"])
                searches[p["anchor_id"]].ranges.append((low, high))
        far = _top_rows(vectors, list(searches.values()), False, negatives).withColumnsRenamed({"key": "positive_id", "vec_id": "negative_id"})
        mined = mined.union(far.join(near, ["anchor_id", "positive_id"]).select(
            "anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", F.col("score").alias("negative_score")).checkpoint())
    return mined

"""Documents that share most of their five-word shingles, by a MinHash forest.

Every distinct text gets a signature of TREES paths with DEPTH labels each.
Texts whose paths in some tree start with the same labels meet there. How many
labels must agree follows from the similarity and the recall asked for. The
texts of one such prefix are sorted by path, which makes them a trie: small
branches compare all their texts, large ones first only representatives of
longer prefixes. Signatures discard hopeless pairs; the others are verified on
their shingles. That joins most texts of a large prefix at little cost. Those
that are still apart from its largest class are then compared with all its
texts, in blocks of bounded size that return one link per text.

All these links settle the classes. As every link lies inside one class, links
are then counted there between all its different texts, in blocks that return
one count per text and never a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from brewline.functions.joins import bounded_broadcast
from brewline.llm.blocks import mix, shingle_hashes, text_blocks, word_hashes
from brewline.llm.groups import whole_groups
from brewline.llm.vector_duplicates import _roots
from brewline.operators.graph import components_of_links
from brewline.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
TREES = 16
DEPTH = 8
BRANCH_ROWS = 32
BUCKET_ROWS = 20_000
SLICE_ROWS = 1_000
SLICE_BYTES = 32 << 20
DENSE_CELLS = 4_000_000

_random = np.random.default_rng(5)
_FLIPS = _random.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64)
_FACTORS = _random.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float, recall: float) -> int:
    """The longest prefix on which a pair of this similarity agrees in some tree with this probability."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity ** length) ** TREES >= recall:
            return length
    return 1


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, two hashes of the word sequence, and the labels of all trees; texts without words are left out."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            words, ends = word_hashes(data, offsets)
            kept = np.flatnonzero(np.diff(ends))
            if not len(kept):
                continue
            place = np.arange(len(words)) - np.repeat(ends[:-1], np.diff(ends))
            starts = ends[:-1][kept]
            digests = [np.add.reduceat(mix(words + (place.astype(np.uint64) + np.uint64(1)) * step), starts).view(np.int64)
                       for step in (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))]
            shingles, ends = shingle_hashes(words, ends, SHINGLE_WORDS)
            starts = ends[:-1][kept]
            labels = np.empty((len(kept), TREES * DEPTH), "<u2")
            for k, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
                labels[:, k] = mix(np.minimum.reduceat((shingles ^ flip) * factor, starts)) >> np.uint64(48)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept + row)), *map(pa.array, digests), pa.array([x.tobytes() for x in labels], pa.binary())],
                names=["doc_id", "digest", "digest2", "labels"])


def trie_pairs(paths: np.ndarray, first: int, depth: int) -> list[np.ndarray]:
    """Index pairs to compare first among texts sorted by path, whose first ``depth`` labels agree.

    Up to BRANCH_ROWS texts these are all pairs.
    """
    n = len(paths)
    if n <= BRANCH_ROWS:
        return [np.stack(np.triu_indices(n, 1)) + first]
    if depth == paths.shape[1]:
        return [np.stack([np.zeros(n - 1, np.int64), np.arange(1, n)]) + first]
    starts = np.concatenate([[0], np.flatnonzero(paths[1:, depth] != paths[:-1, depth]) + 1, [n]])
    found = [pair for a, b in zip(starts[:-1], starts[1:]) if b - a > 1 for pair in trie_pairs(paths[a:b], first + a, depth + 1)]
    heads = starts[:-1] + first
    if len(heads) <= BRANCH_ROWS:
        a, b = np.triu_indices(len(heads), 1)
        found.append(np.stack([heads[a], heads[b]]))
    else:
        found.append(np.stack([np.full(len(heads) - 1, heads[0]), heads[1:]]))
        found.append(np.stack([heads[:-1], heads[1:]]))
    return found


def _candidates(prefix: int, similarity: float):
    """Pairs of one prefix whose signatures agree nearly as much as a pair of this similarity does."""
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / (TREES * DEPTH))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 1):
            ids, trees = table.column("doc_id").to_numpy(), table.column("tree").to_numpy()
            ends = np.append(starts, len(ids)) if starts[-1] < len(ids) else starts
            several = np.flatnonzero(np.diff(ends) > 1)
            labels = table.column("labels").to_pylist()
            left, right = [], []
            for first, last in zip(ends[several], ends[several + 1]):
                own = np.frombuffer(b"".join(labels[first:last]), "<u2").reshape(-1, TREES, DEPTH)
                for a, b in trie_pairs(own[:, trees[first]], 0, prefix):
                    for k in range(0, len(a), 10_000):
                        x, y = a[k:k + 10_000], b[k:k + 10_000]
                        good = (own[x] == own[y]).mean(axis=(1, 2)) >= least
                        left.append(ids[first + x[good]])
                        right.append(ids[first + y[good]])
            if left:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], names=["a", "b"])
    return candidates


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            shingles, ends = shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS)
            sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])


def _verified(similarity: float):
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                shared = int((both[1:] == both[:-1]).sum())
                good.append(shared >= similarity * (len(both) - shared))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(good, pa.bool_()))
    return verified


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set of ``left`` has in common with each set of ``right``."""
    sets = left + right
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    row, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[order], values[order]
    first = np.append(True, values[1:] != values[:-1])
    common = ~(first & np.append(first[1:], True))  # values of a single set add nothing
    row, column = row[common], np.cumsum(first[common]) - 1
    shared = np.zeros((len(left), len(right)))
    width = max(1, DENSE_CELLS // len(sets))
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [begin, begin + width]))
        dense = np.zeros((len(sets), min(width, int(column[-1]) + 1 - begin)), np.float32)
        dense[row[part], column[part] - begin] = 1
        shared += dense[:len(left)] @ dense[len(left):].T
    return shared


def _neighbours(similarity: float):
    """For each text of a block, the documents whose texts are similar to it."""
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            low, high, side, ids, copies = (table.column(k).to_numpy() for k in range(1, 6))
            sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("shingles")]
            sizes = np.array([len(s) for s in sets])
            ends = np.append(starts, len(ids)) if starts[-1] < len(ids) else starts
            near = np.zeros(len(ids), np.int64)
            for first, last in zip(ends[:-1], ends[1:]):
                one_slice = low[first] == high[first]
                a = first + np.flatnonzero(side[first:last] == low[first])
                b = a if one_slice else first + np.flatnonzero(side[first:last] == high[first])
                if not len(a) or not len(b):
                    continue
                shared = shared_counts([sets[k] for k in a], [sets[k] for k in b])
                similar = shared >= similarity * (sizes[a][:, None] + sizes[b] - shared)
                if one_slice:
                    np.fill_diagonal(similar, False)
                else:
                    near[b] = copies[a] @ similar
                near[a] = similar @ copies[b]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near)], names=["doc_id", "near"])
    return neighbours


def _block_links(similarity: float):
    """For each text of a block that is similar to another, the smallest id it is linked with there."""
    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 3):
            low, high, side, ids = (table.column(k).to_numpy() for k in range(1, 5))
            sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("shingles")]
            sizes = np.array([len(s) for s in sets])
            ends = np.append(starts, len(ids)) if starts[-1] < len(ids) else starts
            for first, last in zip(ends[:-1], ends[1:]):
                order = first + np.argsort(ids[first:last])
                a = np.flatnonzero(side[order] == low[first])
                b = np.flatnonzero(side[order] == high[first])
                if not len(a) or not len(b):
                    continue
                shared = shared_counts([sets[k] for k in order[a]], [sets[k] for k in order[b]])
                x, y = np.nonzero(shared >= similarity * (sizes[order[a]][:, None] + sizes[order[b]] - shared))
                root = _roots(len(order), a[x], b[y])
                moved = np.flatnonzero(root != np.arange(len(order)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[order[root[moved]]]), pa.array(ids[order[moved]])], names=["a", "b"])
    return linked


def missing_links(buckets: DataFrame, classes: DataFrame, sets: DataFrame, similarity: float, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(a, b): links that join all similar texts of a bucket which ``classes`` still keeps apart.

    ``buckets`` has bucket and doc_id. The texts outside the largest class of a
    bucket are compared with each other and with that class. Both sides are
    dealt out in slices, and every two slices meet in a group of their own.
    """
    placed = buckets.join(classes, buckets["doc_id"] == classes["node"], "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("class_id"))
    largest = placed.groupBy("bucket", "class_id").agg(F.count("*").alias("rows")).groupBy("bucket").agg(
        F.max(F.struct("rows", "class_id")).alias("top"), F.sum("rows").alias("rows")).where("rows > top.rows").select(
        "bucket", F.col("top.class_id").alias("largest")).checkpoint()
    apart = placed.join(bounded_broadcast(largest), "bucket").select(
        "bucket", "doc_id", (F.col("class_id") == F.col("largest")).alias("settled")).join(sets, "doc_id")

    def slices(settled: bool):
        mine = F.col("settled") == settled
        return F.greatest(F.ceil(F.count_if(mine) / slice_rows),
                          F.ceil(F.sum(F.when(mine, F.octet_length("shingles")).otherwise(0)) / SLICE_BYTES)).cast("int")

    plan = apart.groupBy("bucket").agg(slices(False).alias("open"), slices(True).alias("closed")).checkpoint()
    # Slices of settled texts are numbered after the others and meet only those.
    own = F.xxhash64("doc_id")
    dealt = apart.join(bounded_broadcast(plan), "bucket").withColumn(
        "slice", F.when(F.col("settled"), F.col("open") + F.pmod(own, "closed")).otherwise(F.pmod(own, "open")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("open") + F.when(F.col("settled"), 0).otherwise(F.col("closed")) - 1))).select(
        "bucket", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice", "doc_id", "shingles")
    return dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high").mapInArrow(
        _block_links(similarity), "a long, b long").distinct()


def count_neighbours(members: DataFrame, similarity: float, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """(doc_id, near): the documents of its class that each text is similar to, copies counted one by one.

    ``members`` has class_id, doc_id, copies and shingles, one row per
    different text. Classes of more than ``slice_rows`` texts or SLICE_BYTES
    are dealt out in slices, and every two slices meet in a group of their own.
    """
    slices = F.greatest(F.ceil(F.count("*") / slice_rows), F.ceil(F.sum(F.octet_length("shingles")) / SLICE_BYTES)).cast("int")
    large = members.groupBy("class_id").agg(slices.alias("slices")).where("slices > 1").checkpoint()
    sliced = members.join(bounded_broadcast(large), "class_id", "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    dealt = sliced.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).select(
        "class_id", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice", "doc_id", "copies", "shingles")
    return dealt.repartition("class_id", "low", "high").sortWithinPartitions("class_id", "low", "high").mapInArrow(
        _neighbours(similarity), "doc_id long, near long").groupBy("doc_id").agg(F.sum("near").alias("near"))


def join_near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9995,
                         bucket_rows: int = BUCKET_ROWS, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """One row per input row (doc_id, text): copy_of, class_id, n_links and kept.

    Words are runs without ASCII white space, in any case. Two documents are
    linked if their sets of five-word shingles have a Jaccard similarity of at
    least ``similarity``; a text of fewer words is one shingle. ``copy_of`` is
    the smallest id with the same words, ``class_id`` the smallest id reachable
    through links, and the documents with that id are kept. ``n_links`` counts
    all other documents of the class that are linked with this one. Null, empty
    and blank texts link with nothing. Rows that repeat an id share one result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text")).where(
        "doc_id is not null and text is not null")
    sketches = texts.mapInArrow(_sketches, "doc_id long, digest long, digest2 long, labels binary").checkpoint()
    copies = sketches.groupBy("digest", "digest2").agg(
        F.min("doc_id").alias("copy_of"), F.count_distinct("doc_id").alias("copies"), F.min("labels").alias("labels")).checkpoint()

    prefix = prefix_length(similarity, recall)
    planted = copies.select(F.col("copy_of").alias("doc_id"), "labels", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")).select(
        "*", F.expr(f"substring(labels, tree * {2 * DEPTH} + 1, {2 * DEPTH})").alias("path")).withColumn(
        "bucket", F.xxhash64("tree", F.expr(f"substring(path, 1, {2 * prefix})")))
    large = planted.groupBy("bucket").agg(F.count("*").alias("rows"), F.min("doc_id").alias("head")).where(
        F.col("rows") > min(BRANCH_ROWS, bucket_rows)).checkpoint()
    hot = large.where(F.col("rows") > bucket_rows)
    hot_buckets = bounded_broadcast(hot)
    # At first, a bucket too large for a task is dealt out by whole paths, and each text also meets the bucket's head.
    split = F.xxhash64("bucket", "path", F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("rows") / bucket_rows)))
    dealt = planted.join(hot_buckets, "bucket", "left").select(
        F.when(F.col("rows").isNull(), F.col("bucket")).otherwise(split).alias("bucket"), "path", "doc_id", "tree", "labels")
    pairs = dealt.repartition("bucket").sortWithinPartitions("bucket", "path", "doc_id").mapInArrow(
        _candidates(prefix, similarity), "a long, b long")
    if not hot.isEmpty():
        pairs = pairs.union(planted.join(hot_buckets, "bucket").where("doc_id <> head").select("head", "doc_id"))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()

    crowded = planted.select("bucket", "doc_id").join(bounded_broadcast(large.select("bucket")), "bucket").checkpoint()
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(crowded.select("doc_id")).distinct().checkpoint()
    sets = texts.join(bounded_broadcast(ids), "doc_id", "left_semi").mapInArrow(
        _shingle_sets, "doc_id long, shingles binary").dropDuplicates(["doc_id"]).checkpoint()
    links = pairs.join(sets.withColumnsRenamed({"doc_id": "a", "shingles": "a_set"}), "a").join(
        sets.withColumnsRenamed({"doc_id": "b", "shingles": "b_set"}), "b").select("a", "b", "a_set", "b_set").mapInArrow(
        _verified(similarity), "a long, b long").checkpoint()

    classes = components_of_links(links, "a", "b").checkpoint()
    missing = missing_links(crowded, classes, sets, similarity, slice_rows).checkpoint()
    if not missing.isEmpty():
        classes = components_of_links(classes.select(F.col("component").alias("a"), F.col("node").alias("b")).union(missing), "a", "b")
    sizes = copies.groupBy("copy_of").agg(F.max("copies").alias("copies"))
    members = classes.select(F.col("component").alias("class_id"), F.col("node").alias("doc_id")).join(
        sizes.withColumnRenamed("copy_of", "doc_id"), "doc_id").join(sets, "doc_id")
    near = count_neighbours(members, similarity, slice_rows).withColumnRenamed("doc_id", "a")
    groups = copies.join(near, F.col("copy_of") == F.col("a"), "left").join(classes, F.col("copy_of") == F.col("node"), "left").select(
        "digest", "digest2", "copy_of", F.coalesce("component", "copy_of").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("n_links"))
    found = sketches.select("doc_id", "digest", "digest2").join(groups, ["digest", "digest2"]).groupBy("doc_id").agg(
        F.min(F.struct("class_id", "copy_of", "n_links")).alias("found"))
    own = F.col("doc_id")
    return docs.select(own.cast("long").alias("doc_id")).join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("found.copy_of", own).alias("copy_of"), F.coalesce("found.class_id", own).alias("class_id"),
        F.coalesce("found.n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.coalesce("found.class_id", own) == own, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicate texts of every stored document."""
    return join_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))

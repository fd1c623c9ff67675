"""Training documents that contain benchmark text, found with spaced seeds.

A seed mask looks at some positions of a window of words and ignores the
others, so a window still matches where ignored words were replaced. Hashes of
all masked windows of the benchmark are shipped to the tasks and looked up for
every window of every document. Each hit is verified word by word along the
alignment of document and benchmark item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from brewline.llm.blocks import PLAIN_WORDS, mix, text_blocks, word_hashes

# Positions that count (1) and positions that may differ (0).
MASKS = ("1111011", "110100111", "1100101011")
# For items with fewer words than MIN_WORDS, which must occur in full.
SHORT_MASK = "11111"
MIN_WORDS = 10
BENCHMARK_BYTES = 16 << 20
FILTER_BITS = 22


def seeds(words: np.ndarray, mask: str) -> np.ndarray:
    """A hash for each window of ``words``, over the positions that ``mask`` marks."""
    n = len(words) - len(mask) + 1
    total = np.full(max(n, 0), len(mask), np.uint64)
    for k, kept in enumerate(mask if n > 0 else ""):
        if kept == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:k + n]
    return mix(total)


def best_overlap(same: np.ndarray) -> tuple[int, int, int]:
    """Start, end and matches of the run that scores best: 1 for a match, -2 for a difference."""
    total = np.concatenate([[0], np.cumsum(np.where(same, 1, -2))])
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    start = int(np.argmin(total[:end + 1]))
    return start, end, int(same[start:end].sum())


@dataclass
class SeedIndex:
    """Words of benchmark items and, for each mask, sorted seeds with their positions."""

    items: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    seeds: list[np.ndarray]
    positions: list[np.ndarray]
    filters: list[np.ndarray]
    masks: list[str]

    @classmethod
    def build(cls, item_ids: np.ndarray, texts: pa.Array) -> SeedIndex:
        blocks = [word_hashes(data, offsets, PLAIN_WORDS) for _, data, offsets in text_blocks(texts)]
        words = np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in blocks)])
        counts = np.concatenate([np.zeros(0, np.int64), *(np.diff(o) for _, o in blocks)]).astype(np.int64)
        offsets = np.concatenate([[0], np.cumsum(counts)])
        left, size = offsets[:-1].repeat(counts), counts.repeat(counts)
        index = cls(item_ids, words, offsets, [], [], [], [])
        for mask in (*MASKS, SHORT_MASK):
            found = seeds(words, mask)
            at = np.arange(len(found))
            inside = at + len(mask) <= left[:len(found)] + size[:len(found)]
            wanted = inside & ((size[:len(found)] < MIN_WORDS) == (mask == SHORT_MASK))
            if wanted.any():
                order = np.argsort(found[wanted], kind="stable")
                index.masks.append(mask)
                index.seeds.append(found[wanted][order])
                index.positions.append(at[wanted][order])
                index.filters.append(np.zeros(1 << FILTER_BITS, bool))
                index.filters[-1][index.seeds[-1] >> np.uint64(64 - FILTER_BITS)] = True
        return index

    def overlaps(self, words: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
        """(row, item, first word, first word in the item, words, matches) of verified overlaps."""
        hits = [np.zeros((0, 3), np.int64)]
        for mask, known, positions, near in zip(self.masks, self.seeds, self.positions, self.filters):
            found = seeds(words, mask)
            at = np.flatnonzero(near[found >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(known, found[at], side) for side in ("left", "right"))
            times = last - first
            place = positions[np.repeat(first - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())] \
                if times.sum() else np.zeros(0, np.int64)
            at = np.repeat(at, times)
            row = np.searchsorted(offsets, at, "right") - 1
            whole = at + len(mask) <= offsets[np.minimum(row + 1, len(offsets) - 1)]
            item = np.searchsorted(self.offsets, place, "right") - 1
            hits.append(np.stack([row, item, at - place], axis=1)[whole])
        out = []
        for row, item, shift in np.unique(np.concatenate(hits), axis=0).tolist():
            first, last = self.offsets[item], self.offsets[item + 1]
            begin, end = max(first, offsets[row] - shift), min(last, offsets[row + 1] - shift)
            start, stop, matches = best_overlap(self.words[begin:end] == words[begin + shift:end + shift])
            if matches >= min(MIN_WORDS, last - first):
                out.append((row, item, int(begin + start + shift - offsets[row]), int(begin + start - first), stop - start, matches))
        return out


OVERLAPS = "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_matches long"


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per overlap of a document with a benchmark item (item_id, text).

    Words are runs of letters and digits in any case. An overlap is the part
    of the two texts, word by word, that scores best with 1 for a match and -2
    for a difference, and it has at least MIN_WORDS matches; only replaced words
    are tolerated. Items of 5 to 9 words must occur in
    full, shorter ones and null texts match nothing. Clean documents have no
    row. A benchmark of more than BENCHMARK_BYTES is taken in parts, each with
    its own pass over the documents.
    """
    usable = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where("text is not null")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BENCHMARK_BYTES + 1
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.lower(F.col(text_col)), F.lit("")).alias("text"))
    found = None
    for part in range(parts):
        items = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        index = SeedIndex.build(items["item_id"].to_numpy(), items["text"])
        one = texts.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(index)), OVERLAPS)
        found = found.unionByName(one) if found is not None else one
    return found


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            ids = batch.column(0)
            for row, data, offsets in text_blocks(batch.column(1)):
                found = index.overlaps(*word_hashes(data, offsets, PLAIN_WORDS))
                if found:
                    rows, items, *numbers = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array([row + r for r in rows])), pa.array(index.items[list(items)]), *map(pa.array, numbers)],
                        names=[c.split()[0] for c in OVERLAPS.split(", ")])
    return search


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of the benchmark that occurs in a stored document, to keep test items out of training data."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

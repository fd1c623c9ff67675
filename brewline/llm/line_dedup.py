"""Removal of lines that many documents share, with levelled sorted runs of line hashes.

A run is a stored table of lines sorted by hash: in how many documents each was
found, and the largest id among them. Documents come in batches, largest ids
first. The lines of a batch are merged against the runs: lines that a run
already knows as frequent are left out, as their keeper is settled, and all
others become a run of their own. As soon as a level holds FAN_IN runs, they are
compacted into one run of the next level, where the counts of equal lines add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from brewline.functions.joins import bounded_broadcast, fits_broadcast
from brewline.llm.blocks import range_hashes, text_blocks
from brewline.session import ensure_checkpoint_dir, new_run_dir

BATCHES = 8
FAN_IN = 4
# Lines to drop are broadcast with their documents up to this number.
BROADCAST_LINES = 1_000_000
# Stands for a missing id; smaller than any other.
NO_ID = -(1 << 63)

_SOLID = np.ones(256, dtype=bool)
_SOLID[[0x20, *range(0x09, 0x0E)]] = False


def split_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the lines of a block start and end, and the line offsets of its rows."""
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    ends = np.sort(np.concatenate([breaks, offsets[1:]]))
    return starts, ends, np.searchsorted(breaks, offsets) + np.arange(len(offsets))


def long_lines(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and hashes of the lines that have ``min_chars`` code points between their outer white space."""
    solid, heads = np.flatnonzero(_SOLID[data]), np.flatnonzero((data & 0xC0) != 0x80)
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    lines = np.flatnonzero(last > first)
    low, high = solid[first[lines]], solid[last[lines] - 1] + 1
    enough = np.searchsorted(heads, high) - np.searchsorted(heads, low) >= min_chars
    return lines[enough], range_hashes(data, low[enough], high[enough])


def _found_lines(min_chars: int):
    """Each long line of a document once."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                starts, ends, of_row = split_lines(data, offsets)
                lines, hashes = long_lines(data, starts, ends, min_chars)
                rows = np.searchsorted(of_row, lines, side="right") - 1
                order = np.lexsort((hashes, rows))
                rows, hashes = rows[order], hashes[order]
                new = np.ones(len(rows), bool)
                new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(docs[row + rows[new]]), pa.array(hashes[new].view(np.int64))],
                                                 names=["doc", "line"])
    return found


class LineRuns:
    """Stored runs of line hashes by level, in a folder of their own."""

    def __init__(self, spark: SparkSession, folder: str, min_docs: int):
        self.spark, self.folder, self.min_docs = spark, folder, min_docs
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, lines: DataFrame, level: int) -> None:
        path = f"{self.folder}/run-{self.written}"
        lines.sortWithinPartitions("line").write.parquet(path)
        self.written += 1
        self.levels += [[] for _ in range(level + 1 - len(self.levels))]
        self.levels[level].append(path)
        if len(self.levels[level]) == FAN_IN:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return self.spark.read.parquet(*paths).groupBy("line").agg(F.sum("docs").alias("docs"), F.max("keeper").alias("keeper"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc, line) as a run, without lines that a run knows as frequent."""
        stored = [path for level in self.levels for path in level]
        if stored:
            known = self.spark.read.parquet(*stored).where(F.col("docs") >= self.min_docs).select("line").distinct()
            lines = lines.join(bounded_broadcast(known), "line", "left_anti")
        self._write(lines.groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("keeper")), 0)

    def frequent(self) -> DataFrame:
        """The lines found in ``min_docs`` documents or more, with the largest id of all."""
        return self._merged([path for level in self.levels for path in level]).where(F.col("docs") >= self.min_docs).select("line", "keeper")


def _without_dropped(min_chars: int):
    """Texts without the lines whose hashes are listed beside them."""
    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            n_lines, n_dropped = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for row, data, offsets in text_blocks(batch.column(1)):
                n_lines[row:row + len(offsets) - 1] = np.diff(np.searchsorted(np.flatnonzero(data == 0x0A), offsets)) + 1
                for k in range(len(offsets) - 1):
                    if dropped[row + k]:
                        own = data[offsets[k]:offsets[k + 1]]
                        starts, ends, _ = split_lines(own, np.array([0, len(own)]))
                        lines, hashes = long_lines(own, starts, ends, min_chars)
                        stays = np.ones(len(starts), bool)
                        stays[lines[np.isin(hashes.view(np.int64), dropped[row + k])]] = False
                        texts[row + k] = b"\n".join(own[a:b].tobytes() for a, b in zip(starts[stays], ends[stays])).decode()
                        n_dropped[row + k] = len(starts) - stays.sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(n_lines), pa.array(n_dropped)],
                                             names=["doc_id", "text", "n_lines", "n_dropped"])
    return cleaned


def drop_shared_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, the text that stays, n_lines before and n_dropped.

    Lines are equal if they differ only in outer ASCII white space and in the
    case of A-Z. A line of at least ``min_chars`` code points that occurs in
    ``min_docs`` documents or more stays only where doc_id is largest; there
    all its repeats stay. Null and empty texts are one empty line. Every row
    counts as a document, also if it repeats an id; rows that share the largest
    id all keep the line, and a null id is smaller than any other. Other
    columns are ignored. Lines are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    lines = texts.mapInArrow(_found_lines(min_chars), "doc long, line long").checkpoint()
    cuts = lines.agg(F.percentile_approx("doc", [k / BATCHES for k in range(1, BATCHES)])).first()[0] or []
    runs = LineRuns(spark, new_run_dir(spark, "lines"), min_docs)
    for low, high in zip([*sorted(set(cuts), reverse=True), None], [None, *sorted(set(cuts), reverse=True)]):
        runs.add(lines.where((F.lit(True) if low is None else F.col("doc") > low) & (F.lit(True) if high is None else F.col("doc") <= high)))
    doomed = lines.join(bounded_broadcast(runs.frequent()), "line").where(F.col("doc") < F.col("keeper")).select("doc", "line").checkpoint()
    dropped = doomed.groupBy("doc").agg(F.collect_set("line").alias("dropped"))
    dropped = F.broadcast(dropped) if fits_broadcast(doomed, BROADCAST_LINES) else dropped
    return texts.join(dropped, "doc", "left").select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "text", "dropped").mapInArrow(
        _without_dropped(min_chars), "doc_id long, text string, n_lines long, n_dropped long")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each stored document loses because many others hold them, with a digest of the rest."""
    kept = drop_shared_lines(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

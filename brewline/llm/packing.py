"""Documents packed into training sequences by best-fit decreasing.

Every task packs the documents it reads, so nothing is shuffled and a lost
task packs the same rows again. It keeps only the lengths and checksums of
the pieces, never their texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from brewline.llm.tokenizer import default_tokenizer_path, load_tokenizer

END_ID = 0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class OpenWindows:
    """Open windows by remaining capacity, under a segment tree of their numbers."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, capacity: int, window: int) -> None:
        self.windows[capacity].append(window)
        self._count(capacity, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the smallest capacity that holds ``length``."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.tree[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.windows[capacity].pop()

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The window and the offset in it of each piece; pieces are placed from the longest down."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, opened = OpenWindows(size), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        found = open_windows.take_tightest(length) if length < size else None
        if found is None:
            found, opened = (size, opened), opened + 1
        capacity, window[k] = found
        offset[k] = size - capacity
        if capacity > length:
            open_windows.add(capacity - length, int(window[k]))
    return window, offset


def pack(docs: DataFrame, tokenizer_path: str, size: int = 1024, id_col: str = "doc_id",
         text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its sequence and its place there.

    A document is its token ids and then the end id 0. Documents over ``size``
    ids are first cut into full windows; their rest and all other documents go
    to the tightest open window that holds them. Null and empty texts are one
    end id. Repeated rows are packed once each; other columns are ignored.
    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian 32-bit numbers.
    """
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        doc_ids, counts, starts, sums = [], [], [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc, rest, at = doc_id.as_py(), np.zeros(0, "<u4"), 0
                first = len(starts)
                for ids in tokenizer.pieces(text.as_py()):
                    rest = np.concatenate([rest, ids]) if len(rest) else ids.astype("<u4", copy=False)
                    full = len(rest) // size * size
                    for k in range(0, full, size):
                        starts.append(at)
                        sums.append(zlib.crc32(rest[k:k + size]))
                        at += size
                    rest = rest[full:]
                starts.append(at)
                sums.append(zlib.crc32(np.append(rest, np.array([END_ID], "<u4"))))
                doc_ids += [doc] * (len(starts) - first)
                counts += [at + len(rest) + 1] * (len(starts) - first)
        start, count = np.array(starts, np.int64), np.array(counts, np.int64)
        length = np.minimum(count - start, size)
        window, offset = best_fit(length, size)
        sequence = window + (TaskContext.get().partitionId() << 33)
        table = pa.table([pa.array(doc_ids, pa.int64()), start, length, pa.array(sums, pa.int64()), count, sequence, offset],
                         names=[c.split()[0] for c in PIECES.split(", ")])
        yield from table.to_batches(max_chunksize=50_000)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(packed, PIECES)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents packed into training sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer_path())

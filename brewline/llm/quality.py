"""Document quality by a vote of the most similar labelled documents.

A text's terms are its hashed words and the pairs of character kinds in it
(letters, capitals, digits, each punctuation mark), and how often a word
repeats the one before. A singular value
decomposition of a labelled sample turns term weights into latent-semantic
vectors. The sample's vectors are broadcast, every document is compared with
all of them by exact cosine in blocks, and the nearest ones vote with their
label, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from brewline.functions.joins import bounded_broadcast
from brewline.llm.blocks import text_blocks, word_hashes
from brewline.llm.folds import fold, sample_per_class

WORD_TERMS = 512
WORD_WEIGHT = 0.25
NEIGHBOURS = 25
THRESHOLD = 0.3

# Kinds of bytes: 0 letters and non-ASCII text, 1 capitals, 2 digits; each other ASCII byte is its own.
_KIND = np.zeros(256, np.int64)
_KIND[0x41:0x5B], _KIND[0x30:0x3A] = 1, 2
_OTHER = [c for c in range(128) if not chr(c).isalnum()]
_KIND[_OTHER] = np.arange(3, 3 + len(_OTHER))
KINDS = 3 + len(_OTHER)
TERMS = KINDS * KINDS + WORD_TERMS + 1


def term_weights(column: pa.Array) -> Iterator[np.ndarray]:
    """Unit-length term vectors of consecutive rows, in blocks; texts without terms are zero."""
    for _, data, offsets in text_blocks(column):
        rows = len(offsets) - 1
        out = np.zeros((rows, TERMS), np.float32)
        pairs = KINDS * KINDS
        for first in range(0, rows, 256):
            part = offsets[first:first + 257]
            n = len(part) - 1
            kinds = _KIND[data[part[0]:part[-1]]]
            row = np.repeat(np.arange(n), np.diff(part))
            same = row[1:] == row[:-1]
            code = (row[1:] * pairs + kinds[:-1] * KINDS + kinds[1:])[same]
            out[first:first + n, :pairs] = np.bincount(code, minlength=n * pairs).reshape(n, pairs)
        words, ends = word_hashes(data, offsets)
        row = np.repeat(np.arange(rows), np.diff(ends))
        code = row * WORD_TERMS + (words % np.uint64(WORD_TERMS)).astype(np.int64)
        out[:, pairs:-1] = np.bincount(code, minlength=rows * WORD_TERMS).reshape(rows, WORD_TERMS)
        repeats = row[1:][(words[1:] == words[:-1]) & (row[1:] == row[:-1])]
        out[:, -1] = np.bincount(repeats, minlength=rows) / np.maximum(np.diff(ends), 1)
        np.sqrt(out, out=out)
        for part, weight in ((out[:, :pairs], 1.0), (out[:, pairs:-1], WORD_WEIGHT)):
            part *= weight / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
        yield out


@dataclass
class LabelledVectors:
    """A projection to latent dimensions and the unit vectors and labels of the sample."""

    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, terms: np.ndarray) -> np.ndarray:
        out = (terms - self.centre) @ self.projection
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        return np.concatenate([np.zeros(0), *(self.vote(terms, neighbours) for terms in term_weights(texts))])

    def vote(self, terms: np.ndarray, neighbours: int) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine."""
        empty = ~terms.any(axis=1)
        if not len(self.labels):
            return np.where(empty, 0.0, 0.5)
        cosine = self.latent(terms) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6).astype(np.float64) ** 4
        share = (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)
        return np.where(empty, 0.0, np.clip(share, 0.0, 1.0))


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = 2_000, dimensions: int = 48) -> LabelledVectors:
    """Latent vectors of about ``docs_per_label`` whole texts of each label (doc_id, quality).

    Null labels and labels without a document or text are left out.
    """
    chosen = sample_per_class(labels.where("quality in (0, 1)").select("doc_id", "quality"), "quality", "doc_id", docs_per_label).checkpoint()
    texts = docs.where("text is not null").select("doc_id", "text").join(bounded_broadcast(chosen), "doc_id")

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for block in term_weights(batch.column(2)) for row in block]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(rows, pa.binary())],
                                             names=["doc_id", "quality", "terms"])

    found = texts.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        weighed, "doc_id long, quality int, terms binary").toPandas().sort_values(["doc_id", "quality"], ignore_index=True)
    labels = found["quality"].to_numpy(np.float64)
    terms = np.frombuffer(b"".join(found.pop("terms")), np.float32).reshape(-1, TERMS)
    centre = terms.mean(axis=0) if len(terms) else np.zeros(TERMS, np.float32)
    model = LabelledVectors(centre, main_axes(terms, centre, dimensions), np.zeros((0, dimensions), np.float32), labels)
    model.vectors = np.concatenate([model.vectors, *(model.latent(terms[k:k + 500]) for k in range(0, len(terms), 500))])
    return model


def main_axes(terms: np.ndarray, centre: np.ndarray, dimensions: int, rounds: int = 12) -> np.ndarray:
    """The leading right singular vectors of the centred rows, by subspace iteration."""
    def project(basis: np.ndarray) -> np.ndarray:
        return terms @ basis - centre @ basis

    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((TERMS, dimensions + 16)).astype(np.float32))[0]
    for _ in range(rounds):
        seen = project(basis)
        basis = np.linalg.qr(terms.T @ seen - np.outer(centre, seen.sum(axis=0)))[0]
    seen = project(basis)
    return basis @ np.linalg.eigh(seen.T @ seen)[1][:, ::-1][:, :dimensions]


def accepts(spark: SparkSession, model: LabelledVectors) -> Callable[[Column], Column]:
    """A filter on texts that are predicted to have label 1."""
    shared = spark.sparkContext.broadcast(model)

    def accepted(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts, NEIGHBOURS) >= THRESHOLD)

    return F.arrow_udf(accepted, "boolean")


def score_quality(docs: DataFrame, model: LabelledVectors, neighbours: int = NEIGHBOURS, threshold: float = THRESHOLD) -> DataFrame:
    """One row per input row: doc_id, score (0 to 1, higher is better) and predicted label.

    Null and empty texts score 0. Without any labelled document every other
    text scores 0.5. Repeated rows stay; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.scores(batch.column(1), neighbours)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                                             names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scored, "doc_id long, score double, predicted int")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every stored document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    return score_quality(docs, train(docs, labels)).withColumn("held_out", fold(F.col("doc_id"), 5) == 0).select(
        "doc_id", "held_out", "score", "predicted")

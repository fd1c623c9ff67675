"""Language identification with one Kneser-Ney character model per language.

Models are interpolated over orders 1 to 5. The grams of all languages share
one sorted array of hashes per order, with a row of log-probabilities beside
each hash, so one search serves every language. The language with the lowest
cross-entropy per character wins. A text whose entropy lies far above what
held-back texts of that language had is rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from brewline.llm.folds import fold, sample_per_class
from brewline.session import ensure_checkpoint_dir

ORDER = 5
DISCOUNT = 0.75
SPACE = 32
PIECE_CHARS = 100_000
UNKNOWN = "und"
SLACK = 0.7  # nats per character above the usual entropy that are always accepted
_STEP = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _codes(text: str) -> np.ndarray:
    """Code points of letters, with one space for any run of other characters."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    letter = _letters()[codes]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    return np.where(letter, codes, SPACE)[kept].astype(np.uint64)


def text_pieces(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(codes, owners) of bounded runs of texts; owner -1 marks characters that are context only.

    Each text starts after spaces. Long texts go on in the next run with their
    last characters repeated as context.
    """
    parts, owners, size = [], [], 0
    lead = np.full(ORDER - 1, SPACE, np.uint64)
    for row, text in enumerate(texts):
        codes = np.concatenate([lead, _codes(text.lower())])
        for at in range(ORDER - 1, len(codes), PIECE_CHARS):
            piece = slice(at - ORDER + 1, at + PIECE_CHARS)
            parts.append(codes[piece])
            owner = np.full(len(parts[-1]), row)
            owner[:ORDER - 1] = -1
            owners.append(owner)
            size += len(owner)
            if size >= PIECE_CHARS:
                yield np.concatenate(parts), np.concatenate(owners)
                parts, owners, size = [], [], 0
    if parts:
        yield np.concatenate(parts), np.concatenate(owners)


def gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For k = 0 to ORDER, the hash of the last k codes at every position."""
    out = [np.zeros(len(codes), np.uint64)]
    for k in range(ORDER):
        older = np.zeros(len(codes), np.uint64)
        older[k:] = codes[:len(codes) - k]
        out.append(out[-1] * _STEP + (older + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15 + 2 * k))
    return out


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class LanguageModels:
    """Sorted gram hashes by order, with log-probabilities and back-off weights for every language."""

    languages: list[str]
    grams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    backoffs: list[np.ndarray]
    unseen: float
    # Highest accepted entropy: usual + SLACK + spread / sqrt(characters, at most 400).
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the characters counted."""
        total, chars = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for codes, owners in text_pieces(texts):
            hashes, left = gram_hashes(codes), np.flatnonzero(owners >= 0)
            value = np.zeros((len(codes), len(self.languages)), np.float32)
            for k in range(ORDER, 0, -1):
                at, found = _find(self.grams[k], hashes[k][left])
                value[left[found]] += self.logs[k][at[found]]
                left = left[~found]
                if k > 1 and len(left):
                    at, known = _find(self.contexts[k], hashes[k - 1][left - 1])
                    value[left[known]] += self.backoffs[k][at[known]]
            value[left] += self.unseen
            mine = np.flatnonzero(owners >= 0)
            rows = owners[mine]
            chars += np.bincount(rows, minlength=len(texts))
            for n in range(len(self.languages)):
                total[:, n] -= np.bincount(rows, weights=value[mine, n], minlength=len(texts))
        return total / np.maximum(chars, 1)[:, None], chars

    def accepts(self, best: np.ndarray, entropy: np.ndarray, chars: np.ndarray) -> np.ndarray:
        return entropy <= self.usual[best] + SLACK + self.spread[best] / np.sqrt(np.clip(chars, 1, 400))

    def calibrate(self, language: np.ndarray, entropy: np.ndarray, chars: np.ndarray) -> None:
        """Set the accepted entropies to twice the largest excess among held-back texts."""
        self.usual = np.full(len(self.languages), np.inf)
        self.spread = np.zeros(len(self.languages))
        for n in range(len(self.languages)):
            mine = (language == n) & (chars > 0)
            if mine.any():
                self.usual[n] = np.median(entropy[mine])
                excess = (entropy[mine] - self.usual[n]) * np.sqrt(np.clip(chars[mine], 1, 400))
                self.spread[n] = 2 * max(excess.max(), 1.0)


def fit(counts: pd.DataFrame) -> LanguageModels:
    """Models from the counts of full-order grams: columns lang, gram (code points as text), n."""
    languages = sorted(counts["lang"].unique())
    lang = np.searchsorted(languages, counts["lang"]) if len(counts) else np.zeros(0, int)
    codes = np.frombuffer("".join(counts["gram"]).encode("utf-32-le"), np.uint32).reshape(-1, ORDER).astype(np.uint64)
    padded = np.concatenate([codes, codes[:, :1]], axis=1)[:, :ORDER].ravel()
    hashes = [h.reshape(-1, ORDER)[:, -1] for h in gram_hashes(padded)] if len(codes) else [np.zeros(0, np.uint64)] * (ORDER + 1)
    before = [h.reshape(-1, ORDER)[:, -2] for h in gram_hashes(padded)] if len(codes) else hashes
    size, width = len(np.unique(codes)) + 1, len(languages)
    uniform = 1.0 / size
    grams, logs, contexts, backoffs = ([np.zeros(0, np.uint64)] for _ in range(4))
    lower_keys, lower = np.zeros(1, np.uint64), np.full((1, width), uniform)
    for k in range(1, ORDER + 1):
        keys, first, row = np.unique(hashes[k], return_index=True, return_inverse=True)
        count = np.zeros((len(keys), width))
        if k == ORDER:
            np.add.at(count, (row, lang), counts["n"].to_numpy(float))
        else:  # in how many different contexts a gram occurs
            longer = np.unique(np.stack([hashes[k + 1], lang.astype(np.uint64)]), axis=1, return_index=True)[1]
            np.add.at(count, (row[longer], lang[longer]), 1.0)
        context_keys, context = np.unique(before[k - 1][first], return_inverse=True)
        total, kinds = np.zeros((len(context_keys), width)), np.zeros((len(context_keys), width))
        np.add.at(total, context, count)
        np.add.at(kinds, context, count > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        below = lower[np.searchsorted(lower_keys, hashes[k - 1][first])]
        chance = np.maximum(count - DISCOUNT, 0) / np.maximum(total, 1)[context] + weight[context] * below
        grams.append(keys)
        logs.append(np.log(chance).astype(np.float32))
        contexts.append(context_keys)
        backoffs.append(np.log(weight).astype(np.float32))
        lower_keys, lower = keys, chance
    return LanguageModels(languages, grams, logs, contexts, backoffs, float(np.log(uniform)))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), dtype=object)
        texts = batch.column(1).to_pylist()
        for lang in sorted(set(langs)):
            for codes, owners in text_pieces([t for t, known in zip(texts, langs) if known == lang]):
                ends = np.flatnonzero(owners >= 0)
                _, first, n = np.unique(gram_hashes(codes)[ORDER][ends], return_index=True, return_counts=True)
                runs = codes[ends[first][:, None] + np.arange(1 - ORDER, 1)].astype("<u4")
                text = runs.tobytes().decode("utf-32-le")
                grams = [text[k:k + ORDER] for k in range(0, len(text), ORDER)]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams, pa.string()),
                                                  pa.array(n, pa.int64())], names=["lang", "gram", "n"])


def train(docs: DataFrame, docs_per_language: int = 500) -> LanguageModels:
    """Models of every non-null ``lang`` in ``docs`` (doc_id, text, lang).

    They are fitted on about ``docs_per_language`` whole texts of each
    language; a fifth of these is held back to calibrate rejection. Every gram of
    the others counts, so a language's model does not depend on the size of others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sample = sample_per_class(known, "lang", "doc_id", docs_per_language).checkpoint()
    held = fold(F.col("doc_id"), 5) == 0
    counted = sample.where(~held).select("lang", "text").mapInArrow(_count_grams, "lang string, gram string, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    models = fit(counted.orderBy("lang", "gram").toPandas())
    if models.languages:
        found = _entropy_rows(sample.where(held), models).toPandas()
        models.calibrate(found["best"].to_numpy(), found["entropy"].to_numpy(), found["chars"].to_numpy())
    return models


def _entropy_rows(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, index of the best language, its entropy, characters, confidence and acceptance."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            entropy, chars = models.entropies(batch.column(1).to_pylist())
            best = entropy.argmin(axis=1)
            lowest = entropy.min(axis=1)
            # The chance of the best language on the evidence of at most 20 characters.
            rival = np.exp((lowest[:, None] - entropy) * np.minimum(chars, 20)[:, None])
            accepted = (chars > 0) & (models.accepts(best, lowest, chars) if models.usual is not None else True)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(best), pa.array(lowest), pa.array(chars), pa.array(1 / rival.sum(axis=1)),
                 pa.array(accepted)], names=["doc_id", "best", "entropy", "chars", "score", "accepted"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        scored, "doc_id long, best long, entropy double, chars double, score double, accepted boolean")


def accepts(spark: SparkSession, models: LanguageModels) -> Callable[[Column], Column]:
    """A filter on texts that have letters and are in a learned language, or in any if none was learned."""
    if not models.languages:
        return lambda text: text.rlike(r"\p{L}")
    shared = spark.sparkContext.broadcast(models)

    def accepted(texts: pa.Array) -> pa.Array:
        entropy, chars = shared.value.entropies(texts.to_pylist())
        return pa.array((chars > 0) & shared.value.accepts(entropy.argmin(axis=1), entropy.min(axis=1), chars))

    return F.arrow_udf(accepted, "boolean")


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """One row per input row: doc_id, lang_pred, score, accepted, and nats per character.

    Texts that are null or have no letter are ``und`` with score 0 and are not
    accepted. If no language was learned, every text is ``und`` and those with
    letters are accepted. ``accepted`` is false too where the best language
    explains the text far worse than its own texts. Ties go to the first language by name. Repeated rows stay.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not models.languages:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("accepted"), F.lit(None).cast("double").alias("entropy"))
    known = F.col("chars") > 0
    names = F.array(*map(F.lit, models.languages))
    return _entropy_rows(rows, models).select(
        "doc_id", F.when(known, names[F.col("best").cast("int")]).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"), "accepted", "entropy")


def identified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every stored document, learned from two thirds of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    models = train(docs.where(fold(F.col("doc_id"), 3) != 1))
    return identify(docs, models).withColumn("held_out", fold(F.col("doc_id"), 3) == 1).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted", "entropy")

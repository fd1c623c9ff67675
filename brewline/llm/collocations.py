"""Phrases whose words occur together more often than their parts do apart.

Words and phrases are known by 64-bit hashes. Phrases of k words are counted
as pairs of a phrase of k - 1 words and a word. The most frequent ones of both
sides have ranks, which address the cells of square tiles: a tile with many
pairs is counted in one dense array, all other pairs are sorted as coordinates.
The frequent pairs of one level are ranked anew and are the left sides of the
next. Pairs with a part that is too rare are left out early, by a bit table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from brewline.functions.joins import bounded_broadcast
from brewline.llm.blocks import mix, range_hashes, text_blocks
from brewline.session import ensure_checkpoint_dir

# Units with at least this share of all occurrences have ranks, so at most 65,536 of them.
RANKED_SHARE = 1 / 65_536
TILE = 1_024
DENSE_PAIRS = TILE * TILE // 16
BUFFER_WORDS = 1_000_000
BITS = 27

_BREAK = np.zeros(256, dtype=bool)
_BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_WORD = ~_BREAK
_WORD[[0x20, 0x09]] = False


@dataclass
class Level:
    """What tasks know about the frequent phrases of one length."""

    bits: np.ndarray    # a bit for each hash that may be frequent
    ranked: np.ndarray  # sorted hashes of the most frequent
    ranks: np.ndarray   # their ranks by frequency
    hashes: np.ndarray  # hashes by rank

    def may_hold(self, units: np.ndarray) -> np.ndarray:
        return _may_hold(self.bits, units)

    def rank(self, units: np.ndarray) -> np.ndarray:
        """Ranks of units, or -1."""
        if not len(self.ranked):
            return np.full(len(units), -1)
        at = np.minimum(np.searchsorted(self.ranked, units), len(self.ranked) - 1)
        return np.where(self.ranked[at] == units, self.ranks[at], -1)


def joined_hash(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase that goes on with a word."""
    return mix(phrase * np.uint64(0x9E3779B97F4A7C15) + word + np.uint64(1))


@dataclass
class Words:
    """Words of some texts in order: their hashes, bytes, texts and whether the next word continues the piece."""

    hashes: np.ndarray
    goes_on: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def phrases(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the phrases that start at each word, and whether there is such a phrase."""
        n = len(self.hashes)
        units, whole = self.hashes, np.ones(n, bool)
        for k in range(1, words):
            units = joined_hash(units, np.append(self.hashes[k:], np.zeros(min(k, n), np.uint64)))
            whole = whole & np.append(self.goes_on[k - 1:], np.zeros(min(k - 1, n), bool))
        return units, whole


def _found_words(texts: pa.Array, langs: pa.Array) -> Iterator[Words]:
    """Words of a batch, block by block, with the language in every hash."""
    coded = langs.dictionary_encode()
    seeds = np.array([int.from_bytes(blake2b(lang.encode(), digest_size=8).digest(), "little")
                      for lang in coded.dictionary.to_pylist()], np.uint64)[coded.indices.to_numpy()]
    for row, data, offsets in text_blocks(texts):
        inside, before, edge = np.zeros((3, len(data) + 1), bool)
        inside[:-1] = _WORD[data]
        before[1:] = inside[:-1]
        edge[offsets] = True
        starts, ends = np.flatnonzero(inside & (~before | edge)), np.flatnonzero(before & (~inside | edge))
        rows = np.searchsorted(offsets, starts, side="right") - 1
        piece = np.searchsorted(np.flatnonzero(_BREAK[data]), starts)
        goes_on = np.zeros(len(starts), bool)
        goes_on[:-1] = (rows[1:] == rows[:-1]) & (piece[1:] == piece[:-1])
        yield Words(mix(range_hashes(data, starts, ends) ^ seeds[row + rows]), goes_on, row + rows, starts, ends, data)


def _cells(left: np.ndarray, right: np.ndarray, left_level: Level, words: Level) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and their counts."""
    a, b = left_level.rank(left), words.rank(right)
    rest = np.ones(len(a), bool)
    ranked = np.flatnonzero((a >= 0) & (b >= 0))
    width = len(words.hashes) // TILE + 1
    tile = a[ranked] // TILE * width + b[ranked] // TILE
    lefts, rights, counts = [], [], []
    for t in np.flatnonzero(np.bincount(tile) >= DENSE_PAIRS):
        here = ranked[tile == t]
        rest[here] = False
        n = np.bincount(a[here] % TILE * TILE + b[here] % TILE, minlength=TILE * TILE)
        cell = np.flatnonzero(n)
        lefts.append(left_level.hashes[t // width * TILE + cell // TILE])
        rights.append(words.hashes[t % width * TILE + cell % TILE])
        counts.append(n[cell])
    _, first, n = np.unique(joined_hash(left[rest], right[rest]), return_index=True, return_counts=True)
    return np.concatenate([left[rest][first], *lefts]), np.concatenate([right[rest][first], *rights]), np.concatenate([n, *counts])


def _pair_counts(shared):
    """Partial counts of phrases one word longer than the last known level."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels, left, right, size = shared.value, [], [], 0

        def flush() -> pa.RecordBatch:
            a, b, n = _cells(np.concatenate(left), np.concatenate(right), levels[-1], levels[0])
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(n)], names=["left", "right", "n"])

        for batch in batches:
            for words in _found_words(batch.column(1), batch.column(0)):
                units, whole = words.phrases(len(levels))
                may = levels[-1].may_hold(units) & whole
                at = np.flatnonzero(may[:-1] & may[1:] & words.goes_on[:-1])
                left.append(units[at])
                right.append(words.hashes[at + len(levels)])
                size += len(at)
                if size >= BUFFER_WORDS:
                    yield flush()
                    left, right, size = [], [], 0
        if size:
            yield flush()
    return counted


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of words with their language; rows without a word count all words of a language."""
    names: dict[str, int] = {}
    parts, codes, size = [], [], 0

    def flush() -> pa.RecordBatch:
        units, first, n = np.unique(np.concatenate(parts), return_index=True, return_counts=True)
        lang = pa.array(list(names), pa.string()).take(pa.array(np.concatenate(codes)[first]))
        return pa.RecordBatch.from_arrays([lang, pa.array(units.view(np.int64)), pa.array(n)], names=["lang", "unit", "n"])

    for batch in batches:
        coded = batch.column(0).dictionary_encode()
        code = np.array([names.setdefault(lang, len(names)) for lang in coded.dictionary.to_pylist()], np.int32)[coded.indices.to_numpy()]
        totals = np.zeros(len(names), np.int64)
        for words in _found_words(batch.column(1), batch.column(0)):
            codes.append(code[words.rows])
            parts.append(words.hashes)
            totals += np.bincount(codes[-1], minlength=len(names))
            size += len(words.hashes)
            if size >= BUFFER_WORDS:
                yield flush()
                parts, codes, size = [], [], 0
        yield pa.RecordBatch.from_arrays([pa.array(list(names), pa.string()), pa.nulls(len(names), pa.int64()), pa.array(totals)],
                                         names=["lang", "unit", "n"])
    if size:
        yield flush()


def _word_texts(shared):
    """The texts of the wanted words, each once a task; few others may be among them."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = shared.value, np.zeros(0, np.uint64)
        for batch in batches:
            for words in _found_words(batch.column(1), batch.column(0)):
                units, first = np.unique(words.hashes, return_index=True)
                new = _may_hold(wanted, units) & ~np.isin(units, seen, assume_unique=True)
                seen = np.union1d(seen, units[new])
                text = [words.data[words.starts[i]:words.ends[i]].tobytes().lower().decode() for i in first[new]]
                yield pa.RecordBatch.from_arrays([pa.array(units[new].view(np.int64)), pa.array(text, pa.string())], names=["word", "text"])
    return found


def _with_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases with their hash, the two parts at every cut, and the shorter phrases inside."""
    cut = pa.struct([("words", pa.int32()), ("left", pa.int64()), ("right", pa.int64())])
    for batch in batches:
        if not batch.num_rows:
            continue
        n = batch.num_rows
        words = batch.column(2).flatten().to_numpy().view(np.uint64).reshape(n, -1)
        k = words.shape[1]

        def part(first: int, last: int) -> np.ndarray:
            unit = words[:, first]
            for i in range(first + 1, last):
                unit = joined_hash(unit, words[:, i])
            return unit.view(np.int64)

        def rows(columns: list[np.ndarray]) -> np.ndarray:
            return np.stack(columns, axis=1).ravel() if columns else np.zeros(0, np.int64)

        cuts = pa.StructArray.from_arrays([pa.array(np.tile(np.arange(1, k, dtype=np.int32), n)), pa.array(rows([part(0, c) for c in range(1, k)])),
                                           pa.array(rows([part(c, k) for c in range(1, k)]))], fields=list(cut))
        inner = [part(i, i + m) for m in range(2, k) for i in range(k - m + 1)]
        ends = np.arange(n + 1, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part(0, k)), *batch.columns, pa.ListArray.from_arrays(pa.array(ends * (k - 1)), cuts),
             pa.ListArray.from_arrays(pa.array(ends * len(inner)), pa.array(rows(inner)))],
            names=["unit", "lang", "n", "words", "cuts", "inner"])


def _bit_table(units: DataFrame) -> np.ndarray:
    """A bit for each value of the low BITS bits of the units."""
    place = F.col("unit").bitwiseAND((1 << BITS) - 1)
    found = units.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int((unit & {(1 << BITS) - 1}) & 63))")).alias("bits")).toArrow()
    bits = np.zeros(1 << BITS - 6, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def _may_hold(bits: np.ndarray, units: np.ndarray) -> np.ndarray:
    at = units & np.uint64((1 << BITS) - 1)
    return (bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) > 0


def _level(counts: DataFrame) -> Level:
    """The bit table and ranks of counted units; both have a fixed largest size."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.where(F.col("n") >= total * RANKED_SHARE).orderBy(F.desc("n"), "unit").toArrow()
    hashes = top["unit"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return Level(_bit_table(counts), hashes[order], order, hashes)


def find_collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2_000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language, by score.

    ``docs`` has lang and text; a null language is ``und``, a null text is empty,
    and repeated rows count each time. ``.,;:!?`` and line breaks end a piece,
    spaces and tabs end a word, and A-Z count as a-z. ``a`` is how often the
    phrase occurs within pieces, ``l`` and ``r`` how often its two parts do
    where ``1000000 * a * a / (l * r)`` is lowest, rounded down to ``score``;
    ``n`` is the number of words of the language. Phrases with fewer than
    ``min_count`` occurrences are left out, and so are those inside a longer one
    that has ``covered`` percent of their occurrences. Equal scores are ordered
    by ``a``, then by the phrase's bytes. Counts may reach 10**13; phrases are
    told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_word_counts, "lang string, unit long, n long").groupBy("lang", "unit").agg(F.sum("n").alias("n")).where(
        (F.col("n") >= min_count) | F.col("unit").isNull()).checkpoint()
    totals = counted.where("unit is null").select("lang", F.col("n").alias("all"))
    shorter = counted.where("unit is not null").withColumn("words", F.array("unit"))
    levels, known, phrases = [_level(shorter)], shorter.select("unit", "n"), None
    for _ in range(1, max_words):
        pairs = texts.mapInArrow(_pair_counts(spark.sparkContext.broadcast(levels)), "left long, right long, n long").groupBy(
            "left", "right").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
        before = bounded_broadcast(shorter.select(F.col("unit").alias("left"), "lang", "words"))
        shorter = pairs.join(before, "left").select("lang", "n", F.array_append("words", F.col("right")).alias("words")).mapInArrow(
            _with_parts, "unit long, lang string, n long, words array<long>, cuts array<struct<words: int, left: long, right: long>>, "
                         "inner array<long>").checkpoint()
        levels.append(_level(shorter))
        known = known.union(shorter.select("unit", "n"))
        phrases = shorter if phrases is None else phrases.union(shorter)
    phrases = phrases.withColumnRenamed("n", "a")

    def count_of(part: str) -> DataFrame:
        return bounded_broadcast(known.select(F.col("unit").alias(part), F.col("n").alias(part[0])))

    def exact(column: str):
        return F.col(column).cast("decimal(13,0)")

    cuts = phrases.select("unit", "a", F.inline("cuts")).join(count_of("left"), "left").join(count_of("right"), "right").withColumn(
        "top", exact("a") * exact("a") * F.lit(1_000_000).cast("decimal(7,0)")).withColumn("below", exact("l") * exact("r")).withColumn(
        "score", F.expr("top div below"))
    scored = cuts.groupBy("unit").agg(F.min(F.struct("score", "words", "l", "r")).alias("cut"))
    longer = phrases.select(F.explode("inner").alias("unit"), "a").groupBy("unit").agg(F.max("a").alias("longest"))
    best = phrases.drop("cuts", "inner").join(longer, "unit", "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < covered * F.col("a"))).join(scored, "unit")
    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    # Only phrases that can be among the first need their texts, which order equal ones.
    first = best.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= top).drop("place", "longest").checkpoint()
    spelled = first.select("unit", F.posexplode("words").alias("at", "word"))
    wanted = spark.sparkContext.broadcast(_bit_table(spelled.select(F.col("word").alias("unit"))))
    names = texts.mapInArrow(_word_texts(wanted), "word long, text string").distinct()
    phrase = spelled.join(names, "word").groupBy("unit").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("texts")).select(
        "unit", F.array_join("texts.text", " ").alias("phrase"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return first.join(phrase, "unit").withColumn("rank", rank).where(F.col("rank") <= top).join(bounded_broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("all").alias("n"), "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language of the stored documents, for vocabulary lists and phrase tokens."""
    return find_collocations(spark.read.parquet(f"{folder}/documents.parquet"))

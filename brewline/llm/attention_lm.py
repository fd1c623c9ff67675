"""Language-model scores of documents from a small causal self-attention network.

The network is trained in numpy on subword ids. It starts from a fit on a sample
of documents; then every task goes on through all training documents it holds,
and the network is the mean of what they have learned, by their text. It
predicts the class of the next id: frequent ids are classes of their own, the
others share a class for word starts and one for the rest. A class is predicted
in two steps, its group and its place in the group. Half of the groups start a
word or end the text, so the chance that a word ends is known by itself. All
training documents teach how often each class follows each other one, and the
share of every id in its class; the network's chances are mixed with the former
and multiplied by the latter. Texts are scored in overlapping windows: every id
is scored once, after at least CONTEXT earlier ids or all there are.

A word's final chance is the mean of two: the one above, over the word's
subwords and its end, and the word's share of all training documents. A word
without a share gets what is reserved for new words, times the chance above.
Both sum to at most one over all words. Frequent words, of which there can only
be so many, find their counts in a broadcast table; all others meet them in a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from brewline.llm.blocks import mix, text_blocks, word_hashes
from brewline.llm.folds import fold, sample_per_class
from brewline.llm.tokenizer import default_tokenizer_path, load_tokenizer
from brewline.session import ensure_checkpoint_dir, new_run_dir

CONTEXT = 16
SCORED = 32
WINDOW = CONTEXT + SCORED
WIDTH = 24
GROUPS = 32
MEMBERS = 32
CLASSES = GROUPS * MEMBERS
# The part of the chances that comes from the counts of classes that follow each other.
FOLLOWING_PART = 0.2
BATCH_WINDOWS = 128
CACHED_WINDOWS = 16
# The learning rate of the pass over all texts.
LATER_RATE = 1e-3
# Words with at least this share of all tokens are broadcast, so at most 400,000 of them.
FREQUENT_SHARE = 1 / 400_000
COUNT_WORDS = 2_000_000
END_WORD = np.uint64(1)


def plain_ids(tokenizer, text: str) -> np.ndarray:
    """Ids of a text with A-Z in lower case and one space before every word."""
    words = text.encode("utf-8", "replace").lower().split()
    return tokenizer.ids(" " + b" ".join(words).decode("utf-8", "replace")) if words else np.zeros(0, np.uint32)


@dataclass
class Classes:
    """The class of every id and its log-probability within the class.

    The id after the last one stands for the end of a text. Classes in the first
    half start a word or end the text. ``following`` holds the chance of every
    class (column) after every other (row).
    """

    of_id: np.ndarray
    log_share: np.ndarray
    following: np.ndarray | None = None

    @classmethod
    def build(cls, counts: np.ndarray, starts_word: np.ndarray) -> Classes:
        half = CLASSES // 2
        of_id = np.where(starts_word, half - 2, CLASSES - 1)
        by_count = np.argsort(-counts[:-1], kind="stable")
        for first, size, mine in ((0, half - 2, starts_word), (half, half - 1, ~starts_word)):
            frequent = by_count[mine[by_count]][:size]
            of_id[frequent] = first + np.arange(len(frequent))
        of_id[-1] = half - 1
        weight = counts + 0.5
        total = np.bincount(of_id, weights=weight, minlength=CLASSES)
        return cls(of_id.astype(np.int32), np.log(weight / total[of_id]).astype(np.float32))

    def count_following(self, cells: np.ndarray, counts: np.ndarray) -> None:
        """Set ``following`` from counts of (class, next class), smoothed by how frequent the next class is."""
        seen = np.full(CLASSES * CLASSES, 0.0)
        seen[cells] = counts
        seen = seen.reshape(CLASSES, CLASSES)
        share = (seen.sum(axis=0) + 0.5) / (seen.sum() + 0.5 * CLASSES)
        self.following = ((seen + 20 * share) / (seen.sum(axis=1, keepdims=True) + 20)).astype(np.float32)


class AttentionModel:
    """One layer of causal self-attention and one hidden layer over class embeddings.

    The output layers' last column is their bias.
    """

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed).standard_normal
        shapes = {"now": (CLASSES, WIDTH), "before": (CLASSES, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
                  "value": (WIDTH, WIDTH), "join": (WIDTH, WIDTH), "wide": (WIDTH, WIDTH), "narrow": (WIDTH, WIDTH),
                  "group": (GROUPS, WIDTH), "member": (GROUPS, MEMBERS, WIDTH)}
        self.weights = {name: (draw(shape) * (0.3 if name in ("now", "before") else WIDTH ** -0.5)).astype(np.float32)
                        for name, shape in shapes.items()}
        for name in ("group", "member"):
            self.weights[name] = np.insert(self.weights[name], WIDTH, 0, axis=-1)
        self.weights["distance"] = np.zeros((SCORED, WINDOW), np.float32)
        late = np.arange(WINDOW)[None, :] > np.arange(SCORED)[:, None] + CONTEXT
        self.mask = np.where(late, np.float32(-1e9), np.float32(0))

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, values: np.ndarray) -> None:
        """Let the weights be views of one row of values."""
        parts = np.split(values, np.cumsum([w.size for w in self.weights.values()])[:-1])
        self.weights = {name: part.reshape(w.shape) for part, (name, w) in zip(parts, self.weights.items())}

    def products(self) -> tuple[np.ndarray, np.ndarray]:
        """What all windows share: products of weights that follow each other, and what places add to their meeting.

        A query meets a key as ``last @ (query @ key.T) @ x.T``, and a value is joined as ``x @ (value @ join)``.
        """
        w = self.weights
        return (np.hstack([w["key"] @ w["query"].T * np.float32(WIDTH ** -0.5), w["value"] @ w["join"]]), w["distance"] + self.mask)

    def forward(self, inputs: np.ndarray, products: tuple[np.ndarray, np.ndarray] | None = None) -> dict[str, np.ndarray]:
        """All layers up to ``z``, what is known after each of the last SCORED inputs; inputs are [windows, WINDOW + 1]."""
        w, s = self.weights, {}
        n = len(inputs)
        s["x"] = w["now"].take(inputs[:, 1:], axis=0)
        s["x"] += w["before"].take(inputs[:, :-1], axis=0)
        s["last"] = np.ascontiguousarray(s["x"][:, CONTEXT:])
        s["both"], places = products or self.products()
        met = (s["x"].reshape(-1, WIDTH) @ s["both"]).reshape(n, WINDOW, 2 * WIDTH)
        s["k"], s["v"] = met[:, :, :WIDTH], met[:, :, WIDTH:]
        s["a"] = np.matmul(s["last"], s["k"].transpose(0, 2, 1))
        s["a"] += places
        np.exp(s["a"], out=s["a"])
        s["part"] = 1 / (s["a"].reshape(-1, WINDOW) @ np.ones((WINDOW, 1), np.float32))
        s["seen"] = np.matmul(s["a"], s["v"]).reshape(-1, WIDTH)
        s["seen"] *= s["part"]
        s["y"] = s["last"].reshape(-1, WIDTH) + s["seen"]
        s["h"] = s["y"] @ w["wide"]
        np.maximum(s["h"], 0, out=s["h"])
        s["z"] = np.ones((n * SCORED, WIDTH + 1), s["y"].dtype)
        np.add(s["y"], s["h"] @ w["narrow"], out=s["z"][:, :WIDTH])
        return s

    def features(self, inputs: np.ndarray) -> np.ndarray:
        """``z`` of many windows, in batches that stay in the processor's cache."""
        out, products = np.empty((len(inputs) * SCORED, WIDTH + 1), np.float32), self.products()
        for k in range(0, len(inputs), CACHED_WINDOWS):
            out[k * SCORED:(k + CACHED_WINDOWS) * SCORED] = self.forward(inputs[k:k + CACHED_WINDOWS], products)["z"]
        return out

    def predict(self, z: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of all groups, and of all places in each target's group, a column per target; chances are their shares.

        Targets are sorted by group, so that a group's are computed at once; returned with them are the group's bounds.
        """
        w = self.weights
        groups = w["group"] @ z.T
        np.exp(groups, out=groups)
        bounds = np.searchsorted(targets, np.arange(GROUPS + 1) * MEMBERS).tolist()
        members = np.empty((MEMBERS, len(z)), z.dtype)
        for member, start, end in zip(w["member"], bounds, bounds[1:]):
            if start < end:
                np.matmul(member, z[start:end].T, out=members[:, start:end])
        np.exp(members, out=members)
        return groups, members, bounds

    def chances(self, inputs: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of every target: that a word starts (or ends) there or goes on, and of the class given that."""
        sides, classes = np.empty(targets.size, np.float32), np.empty(targets.size, np.float32)
        for k in range(0, len(inputs), BATCH_WINDOWS):
            wanted = targets[k:k + BATCH_WINDOWS].ravel().astype(np.uint16)  # small numbers are sorted by digits
            order = np.argsort(wanted, kind="stable")
            wanted, at = wanted[order], np.arange(len(order))
            groups, members, _ = self.predict(self.features(inputs[k:k + BATCH_WINDOWS]).take(order, axis=0), wanted)
            starts, goes_on = groups[:GROUPS // 2].sum(axis=0), groups[GROUPS // 2:].sum(axis=0)
            side = np.where(wanted < CLASSES // 2, starts, goes_on)
            order += k * SCORED
            sides[order] = side / (starts + goes_on)
            classes[order] = groups[wanted // MEMBERS, at] / side * (members[wanted % MEMBERS, at] / members.sum(axis=0))
        return sides.reshape(targets.shape), classes.reshape(targets.shape)

    def output_gradients(self, z: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the output layer for the mean negative log-probability of the counted targets, and of ``z``."""
        w, targets = self.weights, targets.ravel().astype(np.uint16)
        order = np.argsort(targets, kind="stable")
        targets, z, at = targets[order], z.take(order, axis=0), np.arange(len(order))
        groups, members, bounds = self.predict(z, targets)
        share = (counted.ravel()[order] / max(counted.sum(), 1)).astype(z.dtype)
        for weights, place in ((groups, targets // MEMBERS), (members, targets % MEMBERS)):
            weights *= share / weights.sum(axis=0)
            weights[place, at] -= share
        g = {"group": groups @ z, "member": np.zeros_like(w["member"])}
        back = np.zeros((len(z), WIDTH), z.dtype)
        for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
            if start < end:
                np.matmul(members[:, start:end], z[start:end], out=g["member"][k])
                np.matmul(members[:, start:end].T, w["member"][k, :, :WIDTH], out=back[start:end])
        back += groups.T @ w["group"][:, :WIDTH]
        dz = np.empty_like(back)
        dz[order] = back
        return g, dz

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all layers for the mean negative log-probability of the counted targets."""
        w, s = self.weights, self.forward(inputs)
        n = len(inputs)
        g, dz = self.output_gradients(s["z"], targets, counted)
        g["narrow"] = s["h"].T @ dz
        dh = dz @ w["narrow"].T
        dh *= s["h"] > 0
        g["wide"] = s["y"].T @ dh
        dy = dh @ w["wide"].T
        dy += dz
        # The weights in ``a`` are not yet divided by their sum, so what flows back through them is.
        dseen = dy * s["part"]
        even = np.einsum("ij,ij->i", dseen, s["seen"]).reshape(n, SCORED, 1)
        dseen = dseen.reshape(n, SCORED, WIDTH)
        dscore = np.matmul(dseen, s["v"].transpose(0, 2, 1))
        dscore -= even
        dscore *= s["a"]
        g["distance"] = dscore.sum(axis=0)
        dmet = np.empty((n, WINDOW, 2 * WIDTH), dy.dtype)
        np.matmul(dscore.transpose(0, 2, 1), s["last"], out=dmet[:, :, :WIDTH])
        np.matmul(s["a"].transpose(0, 2, 1), dseen, out=dmet[:, :, WIDTH:])
        dy = dy.reshape(n, SCORED, WIDTH)
        dy += np.matmul(dscore, s["k"])
        dmet = dmet.reshape(-1, 2 * WIDTH)
        dboth = s["x"].reshape(-1, WIDTH).T @ dmet
        dmeet, dcarry = dboth[:, :WIDTH] * np.float32(WIDTH ** -0.5), dboth[:, WIDTH:]
        g |= {"key": dmeet @ w["query"], "query": dmeet.T @ w["key"], "value": dcarry @ w["join"].T, "join": w["value"].T @ dcarry}
        dx = (dmet @ s["both"].T).reshape(n, WINDOW, WIDTH)
        dx[:, CONTEXT:] += dy
        for name, ids in (("now", inputs[:, 1:]), ("before", inputs[:, :-1])):
            ids = ids.ravel().astype(np.uint16)
            order = np.argsort(ids, kind="stable")
            known = np.flatnonzero(np.bincount(ids))
            first = np.searchsorted(ids[order], known.astype(np.uint16))
            g[name] = np.zeros_like(w[name])
            g[name][known] = np.add.reduceat(dx.reshape(-1, WIDTH).take(order, axis=0), first, axis=0)
        return g

    def fit(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray, steps: int, rate: float = 6e-3) -> None:
        """Adam over random batches of windows, with a falling learning rate."""
        draw = np.random.default_rng(11)

        def drawn() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
            for step in range(1, steps + 1 if len(inputs) else 1):
                rows = draw.integers(0, len(inputs), BATCH_WINDOWS)
                yield inputs[rows], targets[rows], counted[rows], rate * min(1.0, step / 50) * (1.02 - step / steps)

        self.learn(drawn())

    def learn(self, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]) -> None:
        """One step of Adam for each (inputs, targets, counted, learning rate)."""
        values = self.flat()
        self.set_flat(values)
        mean, square, change = (np.zeros_like(values) for _ in range(3))
        for step, (inputs, targets, counted, rate) in enumerate(batches, 1):
            found = self.gradients(inputs, targets, counted)
            np.concatenate([found[name].ravel() for name in self.weights], out=change)
            mean *= 0.9
            square *= 0.99
            # In place, as new arrays of this size cost more than the sums.
            change *= 0.1
            mean += change
            change *= change
            square += change  # 0.1 ** 2 is the new gradient's part
            np.sqrt(square, out=change)
            change *= (1 - 0.99 ** step) ** -0.5
            change += 1e-8
            np.divide(mean, change, out=change)
            change *= rate / (1 - 0.9 ** step)
            values -= change


def windows(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(inputs, targets, counted) of one text: its ids and the end id, each counted once as a target."""
    n = len(ids) + 1
    rows = -(-n // SCORED)
    padded = np.full(CONTEXT + rows * SCORED + 2, end, np.int32)
    padded[CONTEXT + 2:CONTEXT + 1 + n] = ids
    at = np.arange(rows)[:, None] * SCORED
    return (padded[at + np.arange(WINDOW + 1)], padded[at + np.arange(SCORED) + CONTEXT + 2],
            at + np.arange(SCORED) < n)


@dataclass
class LanguageModel:
    """The network with its classes, and the counts of frequent words in sorted arrays."""

    starts_word: np.ndarray
    classes: Classes
    network: AttentionModel
    tokens: int
    kinds: int
    words: np.ndarray
    counts: np.ndarray

    @property
    def total(self) -> float:
        """What smoothed counts are divided by."""
        return self.tokens + 0.5 * (self.kinds + 1)

    def word_logs(self, texts: list[np.ndarray]) -> np.ndarray:
        """The network's log-probability of each word, its end included, and of the end of every text, from their ids."""
        of_id, end = self.classes.of_id, len(self.classes.of_id) - 1
        inputs, wanted, counted = map(np.concatenate, zip(*(windows(of_id[ids], of_id[end]) for ids in texts)))
        sides, chances = self.network.chances(inputs, wanted)
        sides, chances = sides[counted].astype(np.float64), chances[counted].astype(np.float64)
        # Every text ends with the end id, which also stands before the first one.
        targets = np.concatenate([part for ids in texts for part in (ids, np.array([end], np.uint32))])
        wanted = of_id[targets]
        last = np.append(of_id[end], wanted[:-1])
        starting = self.classes.following[:, :CLASSES // 2].sum(axis=1)[last]
        chances = (1 - FOLLOWING_PART) * sides * chances + FOLLOWING_PART * self.classes.following[last, wanted]
        sides = (1 - FOLLOWING_PART) * sides + FOLLOWING_PART * np.where(wanted < CLASSES // 2, starting, 1 - starting)
        logs, sides = np.log(chances / sides) + self.classes.log_share[targets], np.log(sides)
        # Whether a word goes on is known with its id; that it ends, with the start of what follows.
        starts = self.starts_word[targets]
        logs[~starts] += sides[~starts]
        ends = np.flatnonzero(starts[1:] & (targets[:-1] != end))
        logs[ends] += sides[ends + 1]
        return np.add.reduceat(logs, np.flatnonzero(starts))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of word hashes and text ends."""
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        words, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    parts, size = [], 0
    for batch in batches:
        for _, data, offsets in text_blocks(batch.column(0)):
            parts += [word_hashes(data, offsets)[0], np.full(len(offsets) - 1, END_WORD)]
            size += len(parts[-2])
            if size > COUNT_WORDS:
                yield counted(parts)
                parts, size = [], 0
    if parts:
        yield counted(parts)


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(value.as_buffer(), np.uint32) for value in column]


def encode_texts(docs: DataFrame, teaches: Column, tokenizer_path: str) -> DataFrame:
    """doc_id, text, whether the text teaches, and its ids as 32-bit numbers; stored, so that each text is encoded once."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            ids = [np.asarray(plain_ids(tokenizer, text.as_py()), np.uint32).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary())], names=["doc_id", "text", "teaches", "ids"])

    path = new_run_dir(docs.sparkSession, "encoded")
    docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"),
                F.coalesce(teaches, F.lit(False)).alias("teaches")).mapInArrow(
        encoded, "doc_id long, text string, teaches boolean, ids binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _count_ids(size: int):
    """Counts of subword ids and text ends in a partition."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 1, np.int64)
        for batch in batches:
            for ids in _ids(batch.column(0)):
                np.add.at(counts, ids, 1)
            counts[-1] += batch.num_rows
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])
    return counted


def _count_following(shared):
    """Counts of classes that follow each other in a partition, with the end of a text before its first id."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_id, counts = shared.value, np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for ids in _ids(batch.column(0)):
                classes = of_id[np.concatenate([[len(of_id) - 1], ids, [len(of_id) - 1]])]
                np.add.at(counts, classes[:-1] * CLASSES + classes[1:], 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["id", "n"])
    return counted


def _counted(encoded: DataFrame, count) -> pa.Table:
    """Sums of counts that ``count`` takes of the ids of each partition; there are at most CLASSES ** 2 or all ids."""
    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()


def _learn_on(shared):
    """The network's weights after all texts of a partition, times the number of their windows, which comes last."""
    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_id, start = shared.value
        network, seen = AttentionModel(), 0
        network.weights = dict(start)

        def in_order() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
            texts, size = [], 0
            for ids in (ids for batch in batches for ids in _ids(batch.column(0))):
                texts.append(windows(ids, len(of_id) - 1))
                size += len(texts[-1][0])
                if size >= BATCH_WINDOWS:
                    yield from steps(texts)
                    texts, size = [], 0
            if texts:
                yield from steps(texts)

        def steps(texts: list) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, float]]:
            nonlocal seen
            inputs, targets, counted = map(np.concatenate, zip(*texts))
            for k in range(0, len(inputs), BATCH_WINDOWS):
                own = slice(k, k + BATCH_WINDOWS)
                seen += len(inputs[own])
                # Adam's first steps rest on few gradients, so they are short.
                yield of_id[inputs[own]], of_id[targets[own]], counted[own], LATER_RATE * min(1.0, seen / (50 * BATCH_WINDOWS))

        network.learn(in_order())
        if seen:
            sums = np.append(network.flat().astype(np.float64), 1) * seen
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "value"])
    return learned


def learn_from_all(encoded: DataFrame, classes: Classes, network: AttentionModel) -> None:
    """Let every task train the network on all of its texts, and set its weights to their mean by windows."""
    shared = encoded.sparkSession.sparkContext.broadcast((classes.of_id, network.weights))
    sums = encoded.select("ids").mapInArrow(_learn_on(shared), "place long, value double").groupBy("place").agg(
        F.sum("value").alias("value")).orderBy("place").toArrow()["value"].to_numpy()
    if len(sums):
        network.set_flat((sums[:-1] / sums[-1]).astype(np.float32))


def train_network(encoded: DataFrame, starts: np.ndarray, sample_docs: int, steps: int, most_windows: int = 200
                  ) -> tuple[Classes, AttentionModel]:
    """Train the network on all texts, and count their ids and classes; ``starts`` tells which ids start a word.

    The network starts from a fit on a sample, so that tasks learn from a common
    ground and their mean is of use. The sample has about ``sample_docs`` texts, with up to ``most_windows``
    windows spread over each.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in _ids(batch.column(0)):
                found = windows(ids, len(starts))
                rows = np.unique(np.linspace(0, len(found[0]) - 1, most_windows).astype(int))
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(part[rows], np.int32).tobytes()], pa.binary())
                                                  for part in found], names=["inputs", "targets", "counted"])

    sample = sample_per_class(encoded.select("doc_id", "ids", F.lit(1).alias("all")), "all", "doc_id", sample_docs)
    parts = sample.orderBy("doc_id").select("ids").mapInArrow(cut, "inputs binary, targets binary, counted binary").toArrow()
    inputs, targets, counted = (np.frombuffer(b"".join(parts.column(k).to_pylist()), np.int32).reshape(-1, width)
                                for k, width in enumerate((WINDOW + 1, SCORED, SCORED)))
    counts = np.zeros(len(starts) + 1, np.int64)
    found = _counted(encoded, _count_ids(len(starts)))
    counts[found["id"].to_numpy()] = found["n"].to_numpy()
    classes, network = Classes.build(counts, np.append(starts, False)), AttentionModel()
    found = _counted(encoded, _count_following(encoded.sparkSession.sparkContext.broadcast(classes.of_id)))
    classes.count_following(found["id"].to_numpy(), found["n"].to_numpy())
    network.fit(classes.of_id[inputs], classes.of_id[targets], counted > 0, steps)
    learn_from_all(encoded, classes, network)
    return classes, network


def score_texts(docs: DataFrame, teaches: Column, tokenizer_path: str, sample_docs: int = 2_500, steps: int = 1_000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), scored by what the rows with ``teaches`` teach.

    Tokens are the words between ASCII white space, with A-Z in lower case, and
    one end. ``base_score`` is the log10 probability under smoothed word counts,
    ``score`` the model's; ``n_known`` counts tokens seen in training and
    ``train_tokens`` all tokens there. Null texts are empty and have the end
    alone. Repeated rows and null ids are scored one by one, and without any
    teaching text every token is unknown.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    encoded = encode_texts(docs, teaches, tokenizer_path)
    training = encoded.where("teaches")
    counts = training.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(1, math.ceil(tokens * FREQUENT_SHARE))
    frequent = counts.where(F.col("n") >= least).toArrow()
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    starts = load_tokenizer(tokenizer_path).starting_with(b" ")
    classes, network = train_network(training, starts, sample_docs, steps)
    model = LanguageModel(np.append(starts, True), classes, network, tokens, kinds, words[order], frequent["n"].to_numpy()[order])

    # Summaries of documents and their rare words, each with what its count will add.
    parts = encoded.select("doc_id", "text", "ids").mapInArrow(
        _score_parts(spark.sparkContext.broadcast(model)),
        "row long, word long, chance double, doc struct<id: long, tokens: long, known: long, base: double, score: double>")
    rare = counts.where(F.col("n") < least)
    share = (F.coalesce("n", F.lit(0)) + 0.5) / model.total
    spelled = F.when(F.col("n").isNull(), share * F.col("chance")).otherwise(share)
    is_word = F.col("doc").isNull()
    return parts.join(rare, "word", "left").select(
        "row", "doc.id", "doc.tokens",
        F.when(is_word, F.col("n").isNotNull().cast("long")).otherwise(F.col("doc.known")).alias("known"),
        F.when(is_word, F.log10(share)).otherwise(F.col("doc.base")).alias("base"),
        F.when(is_word, F.log10((F.col("chance") + spelled) / 2)).otherwise(F.col("doc.score")).alias("score")).groupBy("row").agg(
        F.max("id").alias("doc_id"), F.max("tokens").alias("n_tokens"), F.sum("known").alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"), F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row")


def _score_parts(shared):
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, number = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for row, data, offsets in text_blocks(texts):
                words, ends = word_hashes(data, offsets)
                n = len(offsets) - 1
                words = np.insert(words, ends[1:], END_WORD)
                ends = ends + np.arange(n + 1)
                chance = np.exp(np.maximum(model.word_logs(_ids(batch.column(2).slice(row, n))), -700))
                at = np.minimum(np.searchsorted(model.words, words), max(len(model.words) - 1, 0))
                known = model.words[at] == words if len(model.words) else np.zeros(len(words), bool)
                share = (np.where(known, model.counts[at] if len(model.counts) else 0, 0) + 0.5) / model.total
                base, score = (np.add.reduceat(np.where(known, np.log10(x), 0.0), ends[:-1]) for x in (share, (chance + share) / 2))
                keys = number + np.arange(n)
                number += n
                doc = pa.StructArray.from_arrays(
                    [ids.slice(row, n), pa.array(np.diff(ends)), pa.array(np.add.reduceat(known.astype(np.int64), ends[:-1])),
                     pa.array(base), pa.array(score)], names=["id", "tokens", "known", "base", "score"])
                # The key of a summary is no word's hash, but spreads like one.
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(mix(keys.astype(np.uint64)).view(np.int64)),
                                                  pa.array(np.zeros(n)), doc], names=["row", "word", "chance", "doc"])
                rare = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys, np.diff(ends))[rare]), pa.array(words[rare].view(np.int64)), pa.array(chance[rare]),
                     pa.nulls(len(rare), doc.type)], names=["row", "word", "chance", "doc"])
    return parts


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all stored documents, learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scores = score_texts(docs, fold(F.col("doc_id"), 5) != 1, default_tokenizer_path())
    return scores.select("doc_id", (fold(F.col("doc_id"), 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")

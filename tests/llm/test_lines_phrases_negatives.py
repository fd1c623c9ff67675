"""Shared lines, collocations and hard negatives against brute force. All texts and vectors are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from brewline.llm import collocations, hard_negatives, line_dedup

WHITE = " \t\n\r\x0b\x0c"


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_shared_lines_stay_in_the_largest_document_only(spark):
    draw = random.Random(5)
    lines = ["x" * 39, "É" * 40, "Shared line of more than forty characters, No 1", "shared line of more than forty characters, no 1 \t",
             "\r another shared line that has more than forty characters", "", "  ", "short", "Wörter " * 4_000]
    rows = [(k, "\n".join(draw.choices(lines, k=draw.randint(1, 6)))) for k in range(40)]
    rows += [(50, None), (51, ""), (None, lines[2]), (39, lines[2]), (39, lines[2]), (7, rows[7][1])]
    docs, keeper = Counter(), {}
    for doc, text in rows:
        for key in {folded(line.strip(WHITE)) for line in (text or "").split("\n")}:
            if len(key) >= 40:
                docs[key] += 1
                keeper[key] = max(keeper.get(key, -1), -1 if doc is None else doc)
    want = []
    for doc, text in rows:
        before = (text or "").split("\n")
        after = [line for line in before if docs[key := folded(line.strip(WHITE))] < 5 or keeper[key] == doc]
        want.append((doc, "\n".join(after), len(before), len(before) - len(after)))
    df = spark.createDataFrame([(*row, 1, 2) for row in rows], "doc_id long, text string, line int, dropped int")
    got = line_dedup.drop_shared_lines(df)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert line_dedup.drop_shared_lines(df.limit(0)).count() == 0


def brute_phrases(rows, top):
    found, total, out = Counter(), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", folded(text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", *words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    phrases = {p: a for p, a in found.items() if len(p) > 2 and a >= 10}
    for lang in total:
        scored = []
        for (own, *words), a in phrases.items():
            around = [b for (other, *longer), b in phrases.items() if other == own and len(longer) > len(words)
                      and words in (longer[:len(words)], longer[1:])]
            if own == lang and all(100 * b < 50 * a for b in around):
                score, k = min((1_000_000 * a * a // (found[lang, *words[:k]] * found[lang, *words[k:]]), k) for k in range(1, len(words)))
                scored.append((-score, -a, " ".join(words).encode(), found[lang, *words[:k]], found[lang, *words[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, total[lang], -score)
                for n, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_collocations_equal_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    words = ["Red", "red", "wine", "new", "york", "City", "é", "日本", "a", "the", "the"]
    rows = [(draw.choice(["en", "de", None]), "".join(w + draw.choice([" ", " ", "  ", "\t", ", ", "\n"]) for w in draw.choices(words, k=60)))
            for _ in range(80)]
    rows += [("en", None), ("en", ""), (None, "..."), ("xx", "new york " * 30_000), *[("en", "san  marino. ")] * 10]
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, unit int, n int")
    want = brute_phrases(rows, 20)
    for dense in (collocations.DENSE_PAIRS, 1):  # all pairs sorted, and all in dense tiles
        monkeypatch.setattr(collocations, "DENSE_PAIRS", dense)
        assert sorted(map(tuple, collocations.find_collocations(df, top=20).collect())) == want
    assert collocations.find_collocations(df.limit(0)).count() == 0


def test_dense_tiles_and_sorted_pairs_count_alike(monkeypatch):
    draw = np.random.default_rng(2)
    hashes = draw.integers(1, 1 << 63, 3_000).astype(np.uint64)
    order = np.argsort(hashes[:2_500])
    level = collocations.Level(np.zeros(0, np.uint64), hashes[:2_500][order], order, hashes[:2_500])
    left, right = (hashes[np.minimum(draw.geometric(0.002, 50_000), 2_999)] for _ in range(2))
    want = Counter(zip(left.tolist(), right.tolist()))
    for dense in (10_000, 1):
        monkeypatch.setattr(collocations, "DENSE_PAIRS", dense)
        a, b, n = collocations._cells(left, right, level, level)
        assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == want and len(a) == len(want)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    draw = np.random.default_rng(8)
    centres = draw.standard_normal((12, 8))
    rows = [(k, k % 3, (centres[k % 12] * draw.choice([0.5, 1, 4]) + 0.4 * draw.standard_normal(8)).tolist()) for k in range(400)]
    rows += [(500 + k, k % 3, rows[k][2]) for k in range(30)]  # equal vectors tie
    rows += [(600, 0, [0.0] * 8), (610, 1, [-5.0] * 8)]
    odd = [(700, None, rows[0][2]), (710, 0, None), (720, 0, [None] * 8), (730, 0, [float("inf")] * 8), (740, 1, [1.0]), (750, 1, []), (None, 1, rows[0][2]), rows[3]]
    whole = {k: np.floor(256 * np.array(v)).astype(int) for k, _, v in rows}
    label, want = {k: own for k, own, _ in rows}, []
    for a in (k for k in whole if k % 10 == 0):
        near = sorted((-int(whole[a] @ whole[k]), k) for k in whole if k != a)
        for p, positive in [(-s, k) for s, k in near if label[k] == label[a]][:5]:
            fits = [(k, -s) for s, k in near if label[k] != label[a] and 50 * p <= -100 * s <= 95 * p][:3]
            want += [(a, positive, n, k, p, s) for n, (k, s) in enumerate(fits, 1)]
    df = spark.createDataFrame([(*r, 1.0) for r in rows + odd], "vec_id long, label int, embedding array<double>, score double")
    is_anchor = F.col("vec_id") % 10 == 0
    for bucket, block in ((1_024, 20_000), (7, 20)):
        monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", bucket)
        monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
        assert sorted(map(tuple, hard_negatives.mine_hard_negatives(df, is_anchor).collect())) == sorted(want)
    assert hard_negatives.mine_hard_negatives(df.limit(0), is_anchor).count() == 0


def test_coordinate_ranges_lose_no_vector():
    draw = np.random.default_rng(9)
    vectors = np.floor(draw.standard_normal((500, 4)) * 50)
    lengths = np.linalg.norm(vectors, axis=1)
    bucket = hard_negatives.Bucket.build(np.arange(500), vectors, lengths)
    pruned = 0
    for anchor, length in zip(vectors, lengths):
        scores = vectors @ anchor
        for least in np.quantile(scores, (0.5, 0.9, 0.99)):
            found = np.arange(500)[bucket.candidates(anchor, length, least)]
            assert set(np.flatnonzero(scores >= least)) <= set(found)
            pruned += 500 - len(found)
    assert pruned > 100_000

"""Text operators against plain versions of the same rules, on made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brewline.llm import decontamination, packing, url_filter


def test_url_rules_match_like_regular_expressions(spark):
    draw = random.Random(5)

    def text(letters, low, high):
        return "".join(draw.choices(letters, k=draw.randint(low, high)))

    rules = list({str(r): r for r in (url_filter.UrlRule(draw.choice(["allow", "block"]), text("aabbc.*?", 2, 5), "/" + text("ab/*?", 1, 5))
                                      for _ in range(60))}.values())
    urls = [f"http://{text("abc.", 1, 9)}/{text('ab/', 0, 8)}{draw.choice(['', '?a', '#b'])}" for _ in range(2000)]

    def pattern(glob):
        return "".join({"*": ".*", "?": "."}.get(c, re.escape(c)) for c in glob)

    ranked = [(r, re.compile(r".*\." + pattern(r.host)), re.compile(pattern(r.path))) for r in sorted(rules, key=lambda r: -len(str(r)))]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    decided = 0
    for row in url_filter.filter_urls(df, rules, "none").collect():
        host, path = re.match(r"http://([^/]*)([^?#]*)", urls[row.page_id]).groups()
        want = next(((str(r), r.verdict) for r, on_host, on_path in ranked if on_host.fullmatch("." + host) and on_path.match(path)), (None, "none"))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *want)
        decided += row.rule is not None
    assert 200 < decided < 2000


@pytest.mark.parametrize("size, longest", [(64, 64), (1024, 300)])
def test_pieces_go_to_the_tightest_window(size, longest):
    lengths = np.random.default_rng(size).integers(1, longest + 1, 3000)
    free = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [c for c in free if c >= length]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else size) - length)
    window, offset = packing.best_fit(lengths, size)
    assert sorted((size - np.bincount(window, lengths)).astype(int).tolist()) == sorted(free)
    order = np.lexsort((offset, window))
    follows = np.diff(window[order]) == 0
    assert ((offset[order][:-1] + lengths[order][:-1])[follows] == offset[order][1:][follows]).all()


def test_spaced_seeds_find_nearly_all_overlaps(spark):
    """A fifth of each passage's words is replaced; every shift of every item is tried for comparison."""
    draw = random.Random(12)
    items = [[f"i{k}w{draw.randrange(1000)}" for _ in range(n)] for k, n in enumerate([13, 20, 40, 80])]
    texts = []
    for _ in range(300):
        passage = [w if draw.random() > 0.2 else "changed" for w in draw.choice(items)]
        noise = [f"n{draw.randrange(10**6)}" for _ in range(60)]
        texts.append(noise[:30] + passage[draw.randrange(4):] + noise[30:])
    want = set()
    for doc, words in enumerate(texts):
        for item, other in enumerate(items):
            for shift in range(-len(other) + 1, len(words)):
                first, last = max(0, shift), min(len(words), shift + len(other))
                same = np.array([words[k] == other[k - shift] for k in range(first, last)])
                if decontamination.best_overlap(same)[2] >= decontamination.MIN_WORDS:
                    want.add((doc, item))
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontamination.find_contamination(docs, bench).collect()}
    assert got <= want and len(want) > 150 and len(got) >= 0.95 * len(want)


def test_every_pipeline_stage_passes_on_whole_documents(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(number)))
        kept = spark.read.parquet(str(tmp_path / str(number)))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert kept.columns == docs.columns and kept.exceptAll(docs).isEmpty() and 0.5 * docs.count() < kept.count() <= docs.count()
            docs = kept
    packed = kept.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("want"))
    assert packed.filter("n <> want").isEmpty() and packed.select("doc_id").exceptAll(docs.select("doc_id")).isEmpty()
    assert packed.count() == docs.count()

"""Operators on texts against the tokenizer library, brute force and held-out labels. All texts are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from brewline.llm import attention_lm, chat_format, decontamination, language_id, packing, quality, shingle_join, token_counts, url_filter
from brewline.llm.tokenizer import default_tokenizer_path, load_tokenizer

DOC = "doc_id long, text string, lang string, n_links int"
ODD = [None, "", "   ", "one", "one", "Ünï <|endoftext|> 日本語 '\t\n!!", "word " * 5000, "x" * 70_000]


def docs(spark, texts):
    """Documents with ids from 0; the extra columns clash with names of results."""
    return spark.createDataFrame([(k, t, None, 7) for k, t in enumerate(texts)], DOC)


def library_ids(text):
    return Tokenizer.from_file(default_tokenizer_path()).encode(text or "", add_special_tokens=False).ids


def test_chunks_are_spliced_to_the_ids_of_the_whole_text():
    tokenizer, draw = load_tokenizer(default_tokenizer_path()), random.Random(4)
    parts = ["the ", "a", " ", "  ", "\n", "1", "23", ".", "'s", "é", "日本", "<|endoftext|>", "<|end", "Ing", "xxxxx"]
    for _ in range(300):
        text = "".join(draw.choices(parts, k=draw.randint(1, 100)))
        for chunk, overlap in ((16, 4), (7, 1)):
            assert np.concatenate([*tokenizer.pieces(text, chunk, overlap), []]).tolist() == library_ids(text)


def test_token_counts_and_packing_of_odd_texts(spark):
    df, path = docs(spark, ODD), default_tokenizer_path()
    want = [library_ids(t) for t in ODD]
    counts = {r.doc_id: r for r in token_counts.token_counts(df, path).collect()}
    assert [(counts[k].n_tokens, counts[k].n_bytes, counts[k].over_limit) for k in range(len(ODD))] == [
        (len(ids), len((t or "").encode()), len(ids) > 512) for ids, t in zip(want, ODD)]
    pieces = packing.pack(df, path, 64).collect()
    for k, ids in enumerate(want):
        mine, ids = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start), np.array([*ids, 0], "<u4")
        assert [p.start for p in mine] == list(itertools.accumulate([0, *(p.length for p in mine)]))[:-1]
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids) for p in mine)
    for _, own in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), lambda p: p.sequence_id):
        own = list(own)
        assert [p.offset for p in own] == list(itertools.accumulate([0, *(p.length for p in own)]))[:-1]
        assert sum(p.length for p in own) <= 64
    assert packing.pack(df.limit(0), path).count() == token_counts.token_counts(df.limit(0), path).count() == 0


def test_best_fit_takes_the_tightest_window():
    window, offset = packing.best_fit(np.array([60, 50, 40, 10, 5]), 100)
    assert window.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 60, 50, 60]


def test_url_rules(spark):
    urls = ["http://A.Example.ORG/es/x?y", "http://example.org/en/12", "http://org/", "http://org", "x.org/es/", None,
            "https://foo.net/a.example.org/es/", "http://b.com/de/#f", "http://b.com/de/#f", "http://notexample.org/es/", "://" + "a" * 9000]
    df = spark.createDataFrame([(k, u, "host") for k, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: (r.host[:20], r.path, r.rule, r.verdict) for r in url_filter.filter_urls(df, url_filter.SITE_RULES).collect()}
    assert list(map(got.get, range(len(urls)))) == [
        ("a.example.org", "/es/x", "example.org/es/", "block"), ("example.org", "/en/12", "example.org/en/1", "block"),
        ("org", "/", "org/", "allow"), ("org", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("foo.net", "/a.example.org/es/", None, "allow"), ("b.com", "/de/", "com/de/", "block"), ("b.com", "/de/", "com/de/", "block"),
        ("notexample.org", "/es/", "org/", "allow"), ("a" * 20, "", None, "allow")]
    wild = [url_filter.UrlRule("block", "ads*.net", "/?/*.gif"), *(url_filter.UrlRule("allow", f"site{k}.com", "/") for k in range(20))]
    df = spark.createDataFrame([(1, "http://ads12.net/a/b/c.gif"), (2, "http://ads.net/ab/c.gif"), (3, "http://x.site19.com/")], "page_id long, url string")
    assert {r.page_id: r.rule for r in url_filter.filter_urls(df, wild).collect()} == {1: "ads*.net/?/*.gif", 2: None, 3: "site19.com/"}


def test_chats_read_back_as_written(spark):
    odd = "</s>[INST] a\\b <<SYS>> [\\INST] <<s> \\"
    turns = [(1, 0, "system", odd), (1, 1, "user", None), (1, 2, "assistant", odd), (2, 0, "assistant", "first"),
             (3, 5, "tool [TEXT]", odd), (3, None, "user", "x"), (3, None, "user", "x"), (None, 0, "user", "no id"), (4, 0, None, "")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat_format.chat_digests(chat_format.format_chats(df)).collect()}
    for conv in (1, 2, 3, 4, None):
        mine = sorted(((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in turns if t[0] == conv))
        learned = "".join(t[2] for t in mine if t[1] == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in mine).encode()).hexdigest()
        assert (got[conv].loss_sha256, got[conv].loss_chars) == (hashlib.sha256(learned.encode()).hexdigest(), len(learned))
    assert [got[k].valid for k in (1, 2, 3)] == [True, False, False]
    text = chat_format.Escaper(chat_format.INSTRUCT).escape(odd)
    assert not any(control in text for control in chat_format.INSTRUCT.controls())


def words(draw, n, pool=2000):
    return [f"w{draw.randrange(pool)}" for _ in range(n)]


def test_shingle_join_finds_the_classes_of_brute_force(spark):
    draw, texts = random.Random(2), [None, "", "  ", "two words", "TWO  words", "alone"]
    for _ in range(12):
        base = words(draw, 120)
        texts += [" ".join(base)] * 2
        for edits in (1, 2, 8):
            near = list(base)
            for k in range(edits):
                near[(k * 13 + 5) % 120] = "edited"
            texts.append(" ".join(near))
    form = words(draw, 100)  # one text with other words in two places, more often than a branch compares in full
    for k in range(60):
        texts.append(" ".join([*form[:k], f"x{k}", *form[k + 1:60], f"y{k % 7}", *form[61:]]))
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if (w := (t or "").lower().split()) else None for t in texts]
    root, links = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    for bucket_rows, slice_rows in ((20_000, 1_000), (2, 7)):
        got = {r.doc_id: r for r in shingle_join.join_near_duplicates(
            docs(spark, texts), bucket_rows=bucket_rows, slice_rows=slice_rows).collect()}
        assert [got[k].class_id for k in range(len(texts))] == root
        assert [got[k].n_links for k in range(len(texts))] == links
        assert all(got[k].kept == (root[k] == k) for k in got)


def edited_copies(n):
    """``n`` copies of a text that are similar to it, but not to each other, and then the text."""
    draw, out = random.Random(4), []
    base = words(draw, 400)
    for copy in range(n):
        near = list(base)
        for part in range(8):
            near[part * 50 + draw.randrange(5, 45)] = f"edit{copy}"
        out.append(" ".join(near))
    return [*out, " ".join(base)]


def test_many_edited_copies_of_one_text_are_one_class(spark):
    found = shingle_join.join_near_duplicates(docs(spark, edited_copies(300)))
    assert {r.class_id for r in found.collect()} == {0}


def test_copies_in_a_bucket_too_large_for_a_task_are_one_class(spark):
    found = shingle_join.join_near_duplicates(docs(spark, edited_copies(300)), bucket_rows=40, slice_rows=50)
    assert {r.class_id for r in found.collect()} == {0}


def test_benchmark_text_is_found_through_replaced_words(spark):
    draw = random.Random(8)
    item, noise = words(draw, 30), words(draw, 400, 10**9)
    changed = [("other" if k in (9, 19) else w) for k, w in enumerate(item)]
    texts = [" ".join(noise), " ".join(noise[:50] + item + noise[50:]), " ".join(changed).upper(), None, "", "say: Five little words here today!", "five little words here"]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "five little words here today"), (3, None), (4, "hi")], "item_id long, text string")
    got = decontamination.find_contamination(docs(spark, texts), bench).collect()
    assert sorted((r.doc_id, r.item_id, r.doc_word, r.n_words, r.n_matches) for r in got) == [(1, 1, 50, 30, 30), (2, 1, 0, 30, 28), (5, 2, 1, 5, 5)]
    assert decontamination.find_contamination(docs(spark, texts), bench.limit(0)).count() == 0


@pytest.fixture(scope="module")
def labelled(spark):
    """Two made-up languages, and junk with marks after every word."""
    draw, rows = random.Random(3), []
    for k in range(240):
        syllables = ("ka", "to", "mi", "ru") if k % 2 else ("schl", "ung", "eit", "ver")
        junk = k % 6 == 0
        text = " ".join("".join(draw.choices(syllables, k=3)) + ("!!" if junk else "") for _ in range(60))
        rows.append((k, text, "xx" if k % 2 else "yy", int(not junk)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_languages_of_held_out_texts(spark, labelled):
    models = language_id.train(labelled.where("doc_id < 160"))
    got = language_id.identify(labelled.where("doc_id >= 160"), models).join(labelled, "doc_id").collect()
    assert len(got) == 80 and all(r.lang_pred == r.lang and r.accepted and 0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: (r.lang_pred, r.accepted) for r in language_id.identify(docs(spark, [*ODD, "12 !?", "zzqx wpfj " * 40]), models).collect()}
    assert [odd[k][0] for k in (0, 1, 2, 8)] == ["und"] * 4 and odd[3][0] != "und" and not odd[9][1]
    none = language_id.identify(docs(spark, ODD), language_id.train(docs(spark, ODD)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_a_large_language_takes_no_grams_from_a_small_one(spark):
    draw = random.Random(6)
    pool = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = [(k, " ".join(draw.choices(pool, k=6_000)), "large") for k in range(100)]
    rows += [(k, "".join(draw.choices("rstuvwxyz", k=60)), "small") for k in range(100, 120)]
    models = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    taught = [text for k, text, lang in rows if lang == "small" and zlib.crc32(str(k).encode()) % 5]
    for codes, owners in language_id.text_pieces(taught):
        assert np.isin(language_id.gram_hashes(codes)[language_id.ORDER][owners >= 0], models.grams[language_id.ORDER]).all()


def test_quality_of_held_out_texts(spark, labelled):
    model = quality.train(labelled.where("doc_id < 160").drop("quality"), labelled.select("doc_id", "quality"))
    got = quality.score_quality(labelled.where("doc_id >= 160"), model).join(labelled, "doc_id").collect()
    assert len(got) == 80 and all(r.predicted == r.quality for r in got)
    odd = {r.doc_id: r.score for r in quality.score_quality(docs(spark, ODD), model).collect()}
    assert odd[0] == odd[1] == 0 and all(0 <= s <= 1 for s in odd.values())
    empty = quality.train(labelled.limit(0).drop("quality"), labelled.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score_quality(docs(spark, ODD), empty).collect()} == {0.0, 0.5}


def test_network_gradients_agree_with_differences():
    draw = np.random.default_rng(1)
    model = attention_lm.AttentionModel()
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    n = attention_lm.CLASSES
    inputs, targets = draw.integers(0, n, (3, attention_lm.WINDOW + 1)), draw.integers(0, n, (3, attention_lm.SCORED))
    counted = draw.random(targets.shape) < 0.8
    found = model.gradients(inputs, targets, counted)

    def loss():
        model.features = lambda inputs: model.forward(inputs)["z"]  # in double precision
        sides, classes = model.chances(inputs, targets)
        return -np.log(sides.astype(np.float64) * classes)[counted].mean()

    for name, weight in model.weights.items():
        at = np.unravel_index(np.abs(found[name]).argmax(), weight.shape)
        weight[at] += 1e-2
        high = loss()
        weight[at] -= 2e-2
        assert (high - loss()) / 2e-2 == pytest.approx(found[name][at], rel=0.03, abs=1e-4), name
        weight[at] += 1e-2


def test_learning_follows_the_formula_of_adam():
    draw = np.random.default_rng(4)
    model, plain = attention_lm.AttentionModel(), attention_lm.AttentionModel()
    n = attention_lm.CLASSES
    batches = [(draw.integers(0, n, (5, attention_lm.WINDOW + 1)), draw.integers(0, n, (5, attention_lm.SCORED)),
                np.ones((5, attention_lm.SCORED), bool), rate) for rate in (1e-3, 5e-3, 2e-3)]
    for one in (model, plain):
        one.weights = {k: v.astype(np.float64) for k, v in one.weights.items()}
    model.learn(iter(batches))
    mean, square = dict.fromkeys(plain.weights, 0.0), dict.fromkeys(plain.weights, 0.0)
    for step, (*batch, rate) in enumerate(batches, 1):
        for name, g in plain.gradients(*batch).items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g * g
            plain.weights[name] = plain.weights[name] - rate * (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
    for name, weight in plain.weights.items():
        assert np.allclose(model.weights[name], weight, rtol=0, atol=1e-6), name


def test_all_training_texts_are_counted(spark, labelled):
    path = default_tokenizer_path()
    tokenizer = load_tokenizer(path)
    starts = tokenizer.starting_with(b" ")
    encoded = attention_lm.encode_texts(labelled, F.lit(True), path)
    classes, network = attention_lm.train_network(encoded, starts, sample_docs=0, steps=1)
    # Texts outside the sample teach the network too.
    assert np.abs(network.weights["group"] - attention_lm.AttentionModel().weights["group"]).max() > 1e-5
    ids = [attention_lm.plain_ids(tokenizer, r.text) for r in labelled.collect()]
    counts = np.bincount(np.concatenate(ids), minlength=tokenizer.size + 1)
    counts[-1] = len(ids)
    expected = attention_lm.Classes.build(counts, np.append(starts, False))
    assert np.array_equal(classes.log_share, expected.log_share)
    pairs = np.zeros((attention_lm.CLASSES,) * 2)
    for own in ids:
        for a, b in itertools.pairwise([tokenizer.size, *own, tokenizer.size]):
            pairs[classes.of_id[a], classes.of_id[b]] += 1
    expected.count_following(np.arange(pairs.size), pairs.ravel())
    assert np.array_equal(classes.following, expected.following)
    assert classes.following.sum(axis=1) == pytest.approx(np.ones(attention_lm.CLASSES), abs=1e-4)


def test_chances_of_all_texts_sum_to_one_at_most(spark):
    known = ["a", "be", "cat", "katomi", "itontion", "été"]
    new = ["".join(letters) for n in (1, 2) for letters in itertools.product("abcdefghijklmnopqrstuvwxyz'1", repeat=n)]
    texts = ["", *known, *sorted(set(new) - set(known))]
    repeated = spark.createDataFrame([(k, texts[k % (len(known) + 1)]) for k in range(400)], "doc_id long, text string")
    rows = repeated.union(spark.createDataFrame([(k + 1_000, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    for taught, least in ((F.col("doc_id") < 1_000, 0.2), (F.lit(False), 0)):
        scores = attention_lm.score_texts(rows, taught, default_tokenizer_path(), steps=300).where("doc_id >= 1000").collect()
        assert least < sum(10 ** r.score for r in scores) <= 1


def test_scores_match_word_counts_and_beat_them(spark, labelled):
    rows = labelled.select("doc_id", "text").union(docs(spark, [None, "", "KATOMI  neverseen word", "x" * 70_000]).select(-F.col("doc_id") - 1, "text"))
    rows = rows.withColumn("sample_share", F.lit(1))  # a name that is also used inside
    got = {r.doc_id: r for r in attention_lm.score_texts(rows, F.col("doc_id").between(0, 199), default_tokenizer_path(), steps=500).collect()}
    tokens = [w for r in rows.where("doc_id between 0 and 199").collect() for w in [*r.text.lower().split(), None]]
    counts = {w: tokens.count(w) for w in set(tokens)}
    for r in rows.collect():
        mine = [*re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()), None]
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (len(tokens) + 0.5 * (len(counts) + 1))) for w in mine)
        assert got[r.doc_id].base_score == pytest.approx(base) and got[r.doc_id].n_tokens == len(mine)
        assert got[r.doc_id].n_known == sum(w in counts for w in mine)
    assert sum(got[k].score - got[k].base_score for k in range(200, 240)) > 0
    assert attention_lm.score_texts(rows.limit(0), F.lit(True), default_tokenizer_path(), steps=1).count() == 0


def test_near_duplicate_stage_keeps_texts_without_an_id_of_their_own(spark):
    rows = [(None, "no id"), (1, "first text"), (1, "second text"), (1, "second text"), (2, "third text"), (3, "third text")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[2], rows[4]], key=str)

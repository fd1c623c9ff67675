"""Seeded samplers: repeatable under any partitioning, right distributions."""

from __future__ import annotations

import collections
import math
import re

from pyspark.sql import functions as F

from brewline.functions.draws import uuid4_text
from brewline.operators import sampling as smp
from brewline.operators.graph import connected_components


def within(share, p, n):
    return abs(share - p) <= 4 * math.sqrt(p * (1 - p) / n)


def test_weighted_choice_is_repeatable_and_weighted(spark):
    rows = spark.range(20000).withColumnRenamed("id", "k")
    a = smp.weighted_choice(rows, "k", 7, ["x", "y", "z"], [35, 20, 45])
    b = smp.weighted_choice(rows.repartition(13), "k", 7, ["x", "y", "z"], [35, 20, 45])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = collections.Counter(r.choice for r in a.collect())
    for v, w in zip("xyz", [35, 20, 45]):
        assert within(counts[v] / 20000, w / 100, 20000)
    zero = smp.weighted_choice(rows, "k", 7, ["x", "y"], [0, 1])
    assert zero.filter(F.col("choice") == "x").count() == 0


def test_sample_per_group_distinct_and_uniform(spark):
    groups = spark.range(6000).select(F.col("id").alias("g"), (F.col("id") % 5).alias("k"))
    cands = spark.createDataFrame([(f"P{i:02d}",) for i in range(12)], "p string")
    picks = smp.sample_per_group(groups, "g", "k", cands, "p", seed=3).collect()
    per = collections.defaultdict(list)
    for r in picks:
        per[r.g].append(r.p)
    assert all(len(v) == len(set(v)) == g % 5 for g, v in per.items())
    assert sum(1 for g in range(6000) if g % 5 == 0 and g in per) == 0
    counts = collections.Counter(r.p for r in picks)
    n = len(picks)
    assert all(within(c / n, 1 / 12, n) for c in counts.values())
    again = smp.sample_per_group(groups.repartition(7), "g", "k", cands, "p", seed=3).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, picks))


def test_long_candidate_lists_give_the_same_picks(spark, monkeypatch):
    groups = spark.range(3000).select(F.col("id").alias("g"), F.lit(3).alias("k"))
    candidates = spark.range(1000).select(F.concat(F.lit("P"), "id").alias("p")).repartition(7)
    short = smp.sample_per_group(groups, "g", "k", candidates, "p", seed=3).collect()
    monkeypatch.setattr(smp, "BROADCAST_MAX_ROWS", 999)
    assert sorted(smp.sample_per_group(groups, "g", "k", candidates, "p", seed=3).collect()) == sorted(short)
    assert len(set(short)) == 9000


def test_a_million_candidates_are_picked_evenly(spark):
    groups = spark.range(20000).select(F.col("id").alias("g"), F.lit(5).alias("k"))
    picks = smp.sample_per_group(groups, "g", "k", spark.range(1_000_000).withColumnRenamed("id", "p"), "p", seed=8)
    tenths = collections.Counter(r.t for r in picks.distinct().select(F.floor(F.col("p") / 100_000).alias("t")).collect())
    assert sum(tenths.values()) == 100_000 and all(within(tenths[t] / 100_000, 0.1, 100_000) for t in range(10))


def test_sequence_ids_match_a_plain_rank(spark):
    df = spark.range(0, 5000, 3).repartition(9).withColumnRenamed("id", "k")
    got = {r.k: r.seq_id for r in smp.sequence_ids(df, "k", 1000).collect()}
    assert got == {k: 1000 + i + 1 for i, k in enumerate(range(0, 5000, 3))}


def test_uuid_layout(spark):
    rows = spark.range(500).select(uuid4_text(1, "u", "id").alias("u")).collect()
    pattern = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pattern.match(r.u) for r in rows)
    assert len({r.u for r in rows}) == 500


def test_digits_and_times(spark):
    rows = spark.range(4000).select(smp.digits(5, "ph", "id", 9).alias("d")).collect()
    assert all(len(r.d) == 9 and r.d.isdigit() for r in rows)
    first = collections.Counter(r.d[0] for r in rows)
    assert all(within(first[str(i)] / 4000, 0.1, 4000) for i in range(10))
    ts = spark.range(2000).select(smp.seconds_between(
        5, "t", "id", "2025-08-01 00:00:00", "2026-06-01 00:00:00").alias("t")).collect()
    assert all(r.t.microsecond == 0 for r in ts)


def test_components_match_union_find(spark):
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (4, "c"), (5, "d"), (5, "c"), (6, "e"),
             (7, "f"), (8, "f"), (9, "g"), (8, "g"), (10, "h")]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_attr = collections.defaultdict(list)
    for i, a in links:
        by_attr[a].append(i)
        find(i)
    for items in by_attr.values():
        for i in items[1:]:
            ra, rb = find(items[0]), find(i)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = collections.defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    want = {i: min(g) for g in groups.values() for i in g}
    df = spark.createDataFrame(links, "item bigint, attr string")
    got = {r.item: r.component for r in connected_components(df, "item", "attr").collect()}
    assert got == want


def test_sequence_ids_number_every_row_once_when_written(spark, tmp_path):
    df = spark.range(100_000).select(((F.col("id") * 7919) % 100_003).alias("id")).withColumn("note", F.md5(F.col("id").cast("string")))
    smp.sequence_ids(df.repartition(13), "id", 50).write.parquet(str(tmp_path / "ids"))
    got = spark.read.parquet(str(tmp_path / "ids"))
    row = got.agg(F.count("*"), F.count_distinct("seq_id"), F.min("seq_id"), F.max("seq_id"), F.count_distinct("id")).first()
    assert tuple(row) == (100_000, 100_000, 51, 100_050, 100_000)


def test_cities_of_one_name_keep_their_own_streets(spark):
    hierarchy = spark.createDataFrame([("N", "Same", "n1"), ("N", "Same", "n2"), ("S", "Same", "s1")],
                                      "region string, city string, street string")
    got = smp.hierarchical_choice(spark.range(300), "id", hierarchy, 1, {"N": 1.0, "S": 1.0})
    assert got.count() == 300
    assert {tuple(r) for r in got.select("region", "city", "street").distinct().collect()} == {tuple(r) for r in hierarchy.collect()}


def test_a_long_chain_of_links_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("item"), F.explode(F.array(F.col("id"), F.col("id") + 1)).alias("attribute"))
    got = connected_components(chain, "item", "attribute")
    assert got.count() == 1000 and got.select("component").distinct().count() == 1

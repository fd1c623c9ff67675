"""Records that span lines, and changes between office lists. All customers are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from brewline.plans.office_lists import OfficeLists, compare_office_lists
from brewline.plans.office_lists_sql import OFFICE_LIST_CHANGES
from brewline.sources.landing import join_records, split_record
from oracle import assert_same

LINES = "line_id long, path string, arrived_at timestamp_ntz, line_no int, line string"


def as_lines(path: str, text: str, day: int = 1, end: str = ""):
    return [(1000 * day + n, path, dt.datetime(2026, 1, day), n, line + end) for n, line in enumerate(text.removesuffix("\n").split("\n"), 1)]


def test_records_equal_the_csv_module_however_chunks_fall(spark):
    draw, rows, want = random.Random(5), [], {}
    for k in range(12):
        records = [["".join(draw.choice('ab,"\n%0A é') for _ in range(draw.randint(0, 9))) or "x" for _ in range(3)] for _ in range(25)]
        text = io.StringIO()
        csv.writer(text, lineterminator="\n").writerows(records)
        want[f"f{k}"] = list(csv.reader(io.StringIO(text.getvalue(), newline="")))
        rows += as_lines(f"f{k}", text.getvalue(), end="\r" if k % 2 else "")
    draw.shuffle(rows)
    lines = spark.createDataFrame(rows, LINES).repartition(5)
    for chunk_lines in (1, 4, 1000):
        got = {}
        for r in join_records(lines, chunk_lines).select("path", "start", split_record(F.col("record")).alias("f")).orderBy("path", "start").collect():
            got.setdefault(r.path, []).append(r.f)
        assert got == want


def test_lists_are_compared_once_each_also_after_a_restart(spark, tmp_path):
    def take_in(*files):
        rows = [row for file in files for row in file]
        return OfficeLists(spark, str(tmp_path / "lists")).take_in(spark.createDataFrame(rows, LINES))

    def changes(path):
        return {(r.id, r.op, r.name, r.tier) for r in OfficeLists(spark, str(tmp_path / "lists")).changes.collect() if r.path == path}

    first = as_lines("a/z.csv", 'id,name,phone,tier\n1,"An\n2,B",11,gold\n1,later,11,gold\n2,Bo,22,NULL\n,nobody,0,gold\n3,Cy', day=1)
    second = as_lines("a/y.csv", "id,name,phone,tier\n2,Bo,22,\n3,Cy,33,gold,more\n4,Di,44,gold", day=2)
    other = as_lines("b/x.csv", "id,name,phone,tier\n2,Bo,22,gold", day=3)
    assert take_in(first, second) == 2
    assert changes("a/z.csv") == {("1", "c", "An\n2,B", "gold"), ("2", "c", "Bo", None), ("3", "c", "Cy", None)}
    assert changes("a/y.csv") == {("1", "d", None, None), ("3", "u", "Cy", "gold"), ("4", "c", "Di", "gold")}
    assert take_in(first, second) == 0
    gone = as_lines("a/a.csv", "id,name,phone,tier", day=4)
    assert take_in(first, second, other, gone) == 2
    assert changes("a/a.csv") == {(i, "d", None, None) for i in "234"} and changes("b/x.csv") == {("2", "c", "Bo", "gold")}
    back = as_lines("a/b.csv", "id,name,phone,tier\n2,Bo,22,", day=5)
    assert take_in(back) == 1 and changes("a/b.csv") == {("2", "c", "Bo", None)}
    assert [r.name for r in OfficeLists(spark, str(tmp_path / "lists")).without_id.collect()] == ["nobody"]
    with pytest.raises(ValueError, match="a/late.csv arrived before"):
        take_in(as_lines("a/late.csv", "id\n1", day=3))


def test_stored_lists(spark, sf0001):
    assert_same(compare_office_lists(spark, sf0001), OFFICE_LIST_CHANGES, sf0001)

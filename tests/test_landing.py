"""Landing CSV splitting, conforming and load rules on hand-made lines."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brewline.plans import reference_loads as loads
from brewline.sources.landing import csv_scan_positional, infer_types

BOM = "\ufeff"


# Every file line below is made up for the tests: names and phone numbers
# are invented, and malformed lines are malformed on purpose.
def landing(spark, files: dict[str, list[str]]):
    rows, line_id = [], 0
    for path, lines in files.items():
        for i, line in enumerate(lines, start=1):
            line_id += 1
            rows.append((line_id, path, i, line))
    return spark.createDataFrame(rows, "line_id bigint, path string, line_no int, line string")


def test_split_honours_quotes_nulls_and_carriage_returns(spark):
    df = landing(spark, {"seed/payment_method.csv": [
        BOM + "wrong,names,here\r",
        '1,Huế,null\r',
        '2,"a,b",x',
        '3,"q""q",x',
        '4,short',
        '5,a,b,extra',
        '9,a,NULL',
        '10,a,\\N',
        '11,"",x',
        '12,"NULL",x',
    ]})
    got = {r.line_no: (r.n_fields, list(r.fields)) for r in csv_scan_positional(df).collect()}
    assert 1 not in got
    assert got[2] == (3, ["1", "Huế", "null"])
    assert got[3] == (3, ["2", "a,b", "x"])
    assert got[4] == (3, ["3", 'q"q', "x"])
    assert got[5] == (2, ["4", "short"])
    assert got[6] == (4, ["5", "a", "b", "extra"])
    assert got[7] == (3, ["9", "a", None])
    assert got[8] == (3, ["10", "a", None])
    assert got[9] == (3, ["11", None, "x"])
    assert got[10] == (3, ["12", None, "x"])


def test_very_long_lines_are_split(spark):
    quoted = [f'"a,{k}"' for k in range(100_000)]
    df = landing(spark, {"f.csv": ["h", ",".join(quoted), '"' + '""' * 1_000_000 + '",b', 'a"b,c"d,e']})
    got = {r.line_no: r.fields for r in csv_scan_positional(df).collect()}
    assert got[2] == [f"a,{k}" for k in range(100_000)]
    assert got[3] == ['"' * 1_000_000, "b"]
    assert got[4] == ['a"b,c"d', "e"]


def test_payment_method_load_rules(spark):
    df = landing(spark, {"seed/payment_method.csv": [
        BOM + "id,method_name,bank\r",
        "1,Huế,null",
        '2,"a,b",x',
        '3,"q""q",x',
        "4,short",
        "5,a,b,extra",
        "6,abcdefghijklmnopqrstuv,x",
        "7x,a,b",
        "8,,x",
        "9,a,NULL",
        "1,again,x",
    ]})
    members = spark.createDataFrame([(1,)], "id bigint")
    results = loads.load_all(df, members)
    pm = {r.line_no: r for r in results["payment_method"].lines.collect()}
    assert pm[2].accepted and pm[2].bank == "null"
    assert pm[3].method_name == "a,b" and pm[4].method_name == 'q"q'
    assert pm[5].reasons == ["null:bank"]
    assert pm[6].accepted and pm[6].warnings == ["extra_fields"]
    assert pm[7].accepted and pm[7].method_name == "abcdefghijklmnopqrst"
    assert pm[7].warnings == ["truncated:method_name"]
    assert pm[8].reasons == ["bad_int:id"]
    assert pm[9].reasons == ["null:method_name"]
    assert pm[10].reasons == ["null:bank"]
    assert pm[11].reasons == ["duplicate_key"]
    summary = {r.table_name: r for r in loads.summary(results).collect()}
    assert summary["payment_method"].data_lines == 10
    assert summary["payment_method"].accepted + summary["payment_method"].rejected == 10


def test_products_checked_against_categories_loaded_together(spark):
    df = landing(spark, {
        "seed/product_category.csv": ["id,name", "1,Brewed", "2,Tea"],
        "seed/products.csv": ["id,name,category,unit_price", "BR01,Drip,1,30000",
                              "TE01,Oolong,3,31000", "BR01,Again,1,1", "XX,NoPrice,1,"],
    })
    members = spark.createDataFrame([], "id bigint")
    results = loads.load_all(df, members)
    got = {r.line_no: r.reasons for r in results["products"].lines.collect()}
    assert got == {2: [], 3: ["fk:category_id"], 4: ["duplicate_key"], 5: ["null:unit_price"]}


def test_customers_skip_stored_and_earlier_ids(spark):
    df = landing(spark, {
        "export/customers_000_00.csv": ["id,name,phone_number,tier,updated_at",
                                        "100,Ann,123456789,Gold ,x", "1,Walk,000000000,a,x"],
        "export/customers_000_01.csv": ["id,name,phone_number,tier,updated_at\r",
                                        "100,Ann,987654321,gold,x\r", "5000123x,B,1,a,x\r"],
    })
    members = spark.createDataFrame([(1,)], "id bigint")
    results = loads.load_all(df, members)
    got = {(r.path, r.line_no): (r.accepted, r.reasons)
           for r in results["customers"].lines.collect()}
    assert got[("export/customers_000_00.csv", 2)] == (True, [])
    assert got[("export/customers_000_00.csv", 3)] == (False, ["duplicate_key"])
    assert got[("export/customers_000_01.csv", 2)] == (False, ["duplicate_key"])
    assert got[("export/customers_000_01.csv", 3)] == (False, ["bad_int:id"])
    rows = loads.rows_of(results["customers"], dt.datetime(2026, 1, 1, 0, 0, 0, 700))
    assert rows.collect()[0].updated_at == dt.datetime(2026, 1, 1)


def test_loading_twice_adds_nothing(spark, sf0001, tmp_path):
    target = str(tmp_path / "tables")
    first = {r.table_name: r for r in loads.load_reference_tables_into(
        spark, sf0001, target).collect()}
    assert all(r.accepted + r.rejected == r.data_lines for r in first.values())
    again = {r.table_name: r for r in loads.load_reference_tables_into(
        spark, sf0001, target).collect()}
    assert all(r.accepted == 0 for r in again.values())


def test_inferred_types(spark):
    df = landing(spark, {
        "export/customers_a.csv": [BOM + "id,name,phone_number,updated_at\r", "1,Ann,012,2026-01-01 10:00:00\r"],
        "export/customers_b.csv": ["id,name,phone_number,updated_at", "2,Bo,,", "3,Cy,1.5e3,x"],
    })
    got = {r.column_name: (r.inferred_type, r.non_null, r.null_count)
           for r in infer_types(df, F.col("path").startswith("export/customers_")).collect()}
    assert got["id"] == ("bigint", 3, 0)
    assert got["name"] == ("string", 3, 0)
    assert got["phone_number"] == ("double", 2, 1)
    assert got["updated_at"] == ("string", 2, 1)


def test_loaded_tables_are_in_the_catalog(spark, sf0001, tmp_path):
    target = str(tmp_path / "catalogued")
    counts = {r.table_name: r.accepted for r in loads.load_reference_tables_into(
        spark, sf0001, target).collect()}
    database = loads.load_database(target)
    for table, accepted in counts.items():
        assert spark.table(f"`{database}`.`{table}`").count() == accepted


def test_readers_see_all_tables_of_a_load_or_none(spark, sf0001, tmp_path, monkeypatch):
    target = str(tmp_path / "together")
    database = loads.load_database(target)

    def rows():
        return {table: spark.table(f"`{database}`.`{table}`").count() for table in loads.LOAD_ORDER}

    def fail(*_):
        raise RuntimeError("stopped before the last step")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(loads, "announce_load", fail)
        loads.load_reference_tables_into(spark, sf0001, target)
    assert set(rows().values()) == {0} and loads.published_tables(spark, target) == {}
    counts = {r.table_name: r.accepted for r in loads.load_reference_tables_into(spark, sf0001, target).collect()}
    assert rows() == counts and min(counts.values()) > 0

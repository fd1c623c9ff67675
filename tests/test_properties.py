"""Property tests: exported CSV text splits back to the same fields, and
published change records decode back to the same objects."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brewline.operators import cdc
from brewline.sources.export import csv_field
from brewline.sources.landing import split_fields

# Field text without line breaks (one physical line per row), including
# commas, quotes and padding; the null markers are excluded because they
# read back as null by design.
TEXT = st.text(alphabet=st.characters(blacklist_characters="\r\n", blacklist_categories=("Cs",)),
               min_size=1, max_size=12).filter(lambda t: t not in ("NULL", "\\N"))
ROWS = st.lists(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=5), min_size=1,
                max_size=40)


@settings(max_examples=8, deadline=None)
@given(ROWS)
def test_csv_fields_round_trip(spark, rows):
    width = max(len(r) for r in rows)
    padded = [r + [None] * (width - len(r)) for r in rows]
    df = spark.createDataFrame(padded, ", ".join(f"c{i} string" for i in range(width)))
    line = F.concat_ws(",", *[csv_field(F.col(f"c{i}")) for i in range(width)])
    back = df.select(split_fields(line).alias("f")).collect()
    got = sorted((tuple(r.f) for r in back), key=repr)
    assert got == sorted((tuple(r) for r in padded), key=repr)


VALUES = st.dictionaries(st.sampled_from(["id", "name", "phone_number", "updated_at"]),
                         st.one_of(st.none(), st.integers(-10**12, 10**12), st.text(max_size=8)),
                         min_size=1)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(VALUES, VALUES, st.booleans()), min_size=1, max_size=20))
def test_publish_then_decode_round_trip(spark, records):
    rows = []
    for i, (before, after, wrapped) in enumerate(records):
        env = {"before": before, "after": after,
               "source": {"db": "shopdb", "table": "customers", "file": "binlog.000001",
                          "pos": i, "row": 0},
               "op": "u", "ts_ms": i}
        value = json.dumps({"schema": {}, "payload": env} if wrapped else env)
        rows.append((json.dumps({"id": i}).encode(), value.encode(), "cdc.shopdb.customers", 0, i))
    feed = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, "
                                       "offset bigint").withColumn(
        "timestamp", F.current_timestamp())
    published = cdc.publish(cdc.shop_changes(feed)).select("offset", "value_json").collect()
    by_offset = {r.offset: json.loads(r.value_json) for r in published}
    for i, (before, after, _) in enumerate(records):
        assert by_offset[i]["before"] == before and by_offset[i]["after"] == after

"""Constraints the shop database declares, carried out as set operations.

Parquet tables accept NOT NULL, keys and cascades in their DDL but enforce
none of them, so each rule is a DataFrame operator driven by a table spec:
required columns, defaults for omitted columns, foreign keys as semi/anti
joins, and deletes that cascade or are refused.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brewline.catalog import TableSpec
from brewline.functions.timefns import ntz_literal


def missing_required(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with a null in a required column, with ``missing`` naming them
    in table order. Identical rows stay separate rows."""
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.withColumn("missing", missing).filter(F.size("missing") > 0)


def apply_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add columns the writer omitted, filled with their declared default
    (or null for nullable columns). Columns that are present are left as they
    are, nulls included; the not-null check deals with those."""
    out = []
    for col in spec.columns:
        if col.name in df.columns:
            out.append(F.col(col.name))
        elif col.default is not None:
            out.append(F.lit(col.default).cast(col.type.lower()).alias(col.name))
        elif not col.required:
            out.append(F.lit(None).cast(col.type.lower()).alias(col.name))
        else:
            raise ValueError(f"required column {col.name} of {spec.name} is missing")
    return df.select(*out)


def stamp_load_time(df: DataFrame, as_of: dt.datetime, column: str = "updated_at") -> DataFrame:
    """Set the load-time column of every row to ``as_of`` cut to whole seconds."""
    stamp = ntz_literal(as_of)
    return df.withColumn(column, stamp)


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
            name: str) -> DataFrame:
    """Child values missing from the parent, with the child rows holding them.

    The child side is reduced to distinct values with counts (map-side
    partial aggregation) before the anti join, so the join moves one row per
    value instead of one per child row. Null values are not orphans.
    """
    values = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("n_rows")))
    keys = parent.select(F.col(parent_column).alias("_v"))
    return (values.join(keys, "_v", "left_anti")
            .select(F.lit(name).alias("fk"), F.col("_v").cast("string").alias("value"), "n_rows"))


def delete_cascade(children: DataFrame, deleted_keys: DataFrame, column: str) -> DataFrame:
    """Rows of a cascading child left after its parents in ``deleted_keys``
    (one column, the parent key) are deleted."""
    keys = deleted_keys.select(F.col(deleted_keys.columns[0]).alias(column)).distinct()
    return children.join(keys, column, "left_anti")


def delete_restrict(requests: DataFrame, children: DataFrame, column: str,
                    parent: str) -> DataFrame:
    """Report each delete request as blocked (rows still reference it) or
    allowed. ``requests`` has one column ``id``; children are counted per
    referenced value after a partial aggregation."""
    refs = (children.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n_children")))
    return (requests.select("id").distinct().join(refs, "id", "left")
            .select(F.lit(parent).alias("parent"), F.col("id").cast("bigint").alias("id"),
                    F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"))
            .withColumn("blocked", F.col("n_children") > 0))


def append_by_name(old: DataFrame, new: DataFrame) -> DataFrame:
    """Append rows by column name, filling columns one side lacks with null.
    Duplicates are kept."""
    return old.unionByName(new, allowMissingColumns=True)

"""Parquet tables as published lists of files, so that a change rewrites only the files it touches.

Each version under ``root`` is a small table of (table_name, path), one row per
file. It counts once Spark has marked it as fully written, so readers see all
tables as they were before a change or after it. Files are never changed or
removed here: a reader of an older version can finish, and ``replaced`` names
what may be deleted once none is left.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brewline.sources.tables import list_children, write_table


def scanned_files(df: DataFrame) -> list[str]:
    """The files that a plain Parquet scan reads, as paths that can be read again."""
    return sorted(map(unquote, df.inputFiles()))


class VersionedTables:
    """Tables under ``root``; ``register`` takes in existing Parquet files where they are."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _folder(self, version: int) -> str:
        return os.path.join(self.root, "versions", str(version))

    def versions(self) -> list[int]:
        found = [int(n) for n in list_children(self.spark, os.path.join(self.root, "versions")) if n.isdigit()]
        return sorted(v for v in found if "_SUCCESS" in list_children(self.spark, self._folder(v)))

    def files(self, version: int | None = None) -> dict[str, list[str]]:
        """The files of every table, in the latest version unless one is named."""
        done = self.versions()
        if not done:
            return {}
        listed: dict[str, list[str]] = {}
        for row in self.spark.read.parquet(self._folder(done[-1] if version is None else version)).collect():
            listed.setdefault(row.table_name, []).append(row.path)
        return listed

    def read(self, name: str, version: int | None = None) -> DataFrame:
        return self.spark.read.parquet(*self.files(version)[name])

    def publish(self, tables: dict[str, list[str]]) -> int:
        """Make new file lists current for the tables named; the others keep theirs.

        A number that a stopped attempt has used is left alone. Two jobs that
        publish at once can't both take one number: the second one fails.
        """
        rows = [(name, path) for name, paths in {**self.files(), **tables}.items() for path in paths]
        used = [int(n) for n in list_children(self.spark, os.path.join(self.root, "versions")) if n.isdigit()]
        version = max(used, default=-1) + 1
        self.spark.createDataFrame(rows, "table_name string, path string").coalesce(1).write.parquet(self._folder(version))
        return version

    def write(self, name: str, rows: DataFrame) -> list[str]:
        """Write rows of a table to new files, which count once a published list names them."""
        target = os.path.join(self.root, "data", f"{name}-{uuid.uuid4().hex}")
        return scanned_files(write_table(rows, target))

    def register(self, tables: dict[str, DataFrame]) -> int:
        """Publish the files that the DataFrames (plain Parquet scans) read."""
        return self.publish({name: scanned_files(df) for name, df in tables.items()})

    def rewrite(self, name: str, keys: list[str], hits: DataFrame, change: dict[str, Column]) -> list[str]:
        """The table's file list after a change of the rows that ``hits`` names by ``keys``.

        ``hits`` holds each key once, with a column ``action``. Rows of action
        'removed' go; others get the columns in ``change``. Only files with such
        a row are read whole and written anew.
        """
        old = self.files()[name]
        rows = self.spark.read.parquet(*old)
        touched = {unquote(r.file) for r in rows.select(*keys, F.input_file_name().alias("file")).join(
            hits, keys, "left_semi").select("file").distinct().collect()}
        if not touched:
            return old
        if not touched <= set(old):
            raise RuntimeError(f"{name}: files are listed under other names than they are read by: {sorted(touched - set(old))[:3]}")
        target = os.path.join(self.root, "data", f"{name}-{uuid.uuid4().hex}")
        marked = self.spark.read.schema(rows.schema).parquet(*sorted(touched)).join(hits.select(*keys, F.col("action").alias("_action")), keys, "left")
        kept = marked.where(F.col("_action").isNull() | (F.col("_action") != "removed"))
        kept.select(*[F.when(F.col("_action").isNotNull(), change[c]).otherwise(F.col(c)).alias(c) if c in change else F.col(c)
                      for c in rows.columns]).write.parquet(target)
        return sorted(set(old) - touched) + scanned_files(self.spark.read.parquet(target))

    def replaced(self) -> list[str]:
        """Files of earlier versions that the latest one no longer uses."""
        done = self.versions()
        current = {path for paths in self.files().values() for path in paths}
        return sorted({path for v in done[:-1] for paths in self.files(v).values() for path in paths} - current)

"""Follow the full customer lists that offices send, and tell what each list changed.

A file is a full list, so a customer who is missing from it is gone. Each run
takes in the files that have arrived since the last one and compares every list
with the one before it from the same office. Only the latest list of an office
is kept for the next run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewline.catalog import read_table
from brewline.session import ensure_checkpoint_dir, new_run_dir
from brewline.sources.landing import join_records, split_record
from brewline.streaming.feed_mirror import commit_batch, committed_batches

FIELDS = ["id", "name", "phone_number", "tier"]
FILES = "path STRING, office STRING, arrived_at TIMESTAMP_NTZ"
RECORDS = "path STRING, id STRING, name STRING, phone_number STRING, tier STRING"
CHANGES = "path STRING, id STRING, op STRING, name STRING, phone_number STRING, tier STRING"


def read_lists(lines: DataFrame) -> DataFrame:
    """The data records of customer lists: path, start (their order in the file) and the first four fields."""
    records = join_records(lines)
    header = records.groupBy("path").agg(F.min("start").alias("header"))
    fields = records.join(header, "path").where(F.col("start") > F.col("header")).select("path", "start", split_record(F.col("record")).alias("f"))
    return fields.select("path", "start", *[F.get("f", F.lit(i)).alias(name) for i, name in enumerate(FIELDS)])


class OfficeLists:
    """Lists taken in so far under ``root``, batch by batch. A batch counts once its marker is written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _read(self, name: str, schema: str) -> DataFrame:
        done = committed_batches(self.spark, self.root)
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._path(name, n) for n in done])

    def _path(self, name: str, batch: int) -> str:
        return os.path.join(self.root, name, f"batch={batch}")

    @property
    def files(self) -> DataFrame:
        return self._read("files", FILES)

    @property
    def changes(self) -> DataFrame:
        """Per file and customer id: 'c' (new), 'u' (changed) or 'd' (gone, without values)."""
        return self._read("changes", CHANGES)

    @property
    def without_id(self) -> DataFrame:
        """Records that no list can count, as they name no customer."""
        return self._read("without_id", RECORDS)

    def latest_files(self) -> DataFrame:
        return self.files.groupBy("office").agg(F.max(F.struct("arrived_at", "path")).alias("last")).select("office", "last.*")

    def take_in(self, lines: DataFrame) -> int:
        """Compare the files in ``lines`` that are new, and return their number.

        ``lines`` holds whole files (path, arrived_at, line_no, line_id, line),
        earlier ones included or not. A new file that arrived before the
        office's latest list can't be compared any more and stops the run.
        """
        office = F.regexp_replace("path", "/[^/]*$", "")
        batch = max(committed_batches(self.spark, self.root), default=-1) + 1
        new = lines.groupBy("path").agg(F.min("arrived_at").alias("arrived_at")).join(self.files, "path", "left_anti")
        new.select("path", office.alias("office"), "arrived_at").write.mode("overwrite").parquet(self._path("files", batch))
        new = self.spark.read.schema(FILES).parquet(self._path("files", batch))
        count = new.count()
        if not count:
            return 0
        late = new.join(self.latest_files().select("office", F.struct("arrived_at", "path").alias("last")), "office").where(
            F.struct("arrived_at", "path") < F.col("last")).first()
        if late:
            raise ValueError(f"{late.path} arrived before the latest list of {late.office}")

        records = read_lists(lines.join(new.select("path"), "path", "left_semi")).checkpoint()
        records.where("id IS NULL").select("path", *FIELDS).write.mode("overwrite").parquet(self._path("without_id", batch))
        values = F.struct(*FIELDS[1:])
        lists = records.where("id IS NOT NULL").groupBy("path", "id").agg(F.min_by(values, "start").alias("now"))
        stored = self._read("latest", RECORDS).join(self.latest_files().select("path"), "path", "left_semi")

        # Every list stands for itself and, under the next file's path, for the state before that file.
        arrival = Window.partitionBy("office").orderBy("arrived_at", "path")
        chain = new.unionByName(self.latest_files().join(new.select("office").distinct(), "office", "left_semi")).select(
            "path", F.lead("path").over(arrival).alias("next"))
        known = lists.unionByName(stored.select("path", "id", values.alias("now")))
        before = known.join(chain.where("next IS NOT NULL"), "path").select(F.col("next").alias("path"), "id", F.col("now").alias("was"))
        op = F.when(F.col("was").isNull(), "c").when(F.col("now").isNull(), "d").when(~F.col("now").eqNullSafe(F.col("was")), "u")
        changes = lists.join(before, ["path", "id"], "full_outer").select("path", "id", op.alias("op"), "now.*").where("op IS NOT NULL")
        changes.write.mode("overwrite").parquet(self._path("changes", batch))
        lists.join(chain.where("next IS NULL").select("path"), "path", "left_semi").select("path", "id", "now.*").write.mode(
            "overwrite").parquet(self._path("latest", batch))
        commit_batch(self.spark, self.root, batch)
        return count


def compare_office_lists(spark: SparkSession, folder: str) -> DataFrame:
    """What every stored office list changed against the office's list before it."""
    ensure_checkpoint_dir(spark)
    lists = OfficeLists(spark, new_run_dir(spark, "office-lists"))
    lists.take_in(read_table(spark, folder, "office_files"))
    return lists.changes

"""Repeatable folds and bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from brewline.functions.joins import bounded_broadcast
from brewline.session import ensure_checkpoint_dir


def fold(id_col: Column, folds: int) -> Column:
    """CRC-32 of the id's text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds


def sample_per_class(rows: DataFrame, class_col: str, id_col: str, size: int) -> DataFrame:
    """About ``size`` rows of each class, or all rows of smaller classes.

    A row is in the sample if the hash of its id is below its class's share,
    so no task sorts or holds a class and every run takes the same rows. The
    rows themselves are not shuffled as long as the classes are few.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    shares = rows.groupBy(class_col).agg((F.lit(float(size)) / F.count("*")).alias("sample_share")).checkpoint()
    place = (F.xxhash64(F.lit("sample"), F.col(id_col)) % 1_000_003 + 1_000_003) % 1_000_003 / 1_000_003
    return rows.join(bounded_broadcast(shares), class_col).where(place < F.col("sample_share")).drop("sample_share")

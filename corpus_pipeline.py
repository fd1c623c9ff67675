"""From raw documents to packed training sequences, in five written stages.

Each stage is a function of (spark, docs, folder) that returns a DataFrame. Its
result is written as Parquet and read again as the next stage's documents, so a
lost executor repeats work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from brewline.functions.joins import bounded_broadcast
from brewline.llm import decontamination, language_id, packing, quality, shingle_join
from brewline.llm.tokenizer import default_tokenizer_path
from brewline.session import ensure_checkpoint_dir, new_run_dir


def with_text_key(docs: DataFrame) -> DataFrame:
    """``docs`` with text_key: the id, or a hash above usual ids for texts without an id or with one that other texts share."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where(
        "low <> high").select("doc_id", F.lit(True).alias("id_is_shared")).checkpoint()
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    return docs.join(bounded_broadcast(shared), "doc_id", "left").withColumn(
        "text_key", F.when(F.col("doc_id").isNull() | F.col("id_is_shared").isNotNull(), own).otherwise(F.col("doc_id").cast("long")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and foreign texts go."""
    accepted = language_id.accepts(spark, language_id.train(docs))
    return docs.where(accepted(F.coalesce("text", F.lit(""))))


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality vote does not take for junk."""
    good = quality.accepts(spark, quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return docs.where(good(F.coalesce("text", F.lit(""))))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates, the one with the smallest id, and all documents without an id.

    Different texts that share an id are judged one by one, after all others.
    """
    named = with_text_key(docs.where("doc_id is not null"))
    kept = shingle_join.join_near_duplicates(named.select(F.col("text_key").alias("doc_id"), "text")).where("kept").select(
        F.col("doc_id").alias("text_key")).distinct()
    return named.join(kept, "text_key", "left_semi").dropDuplicates(["text_key"]).select(docs.columns).union(
        docs.where("doc_id is null"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    keyed = with_text_key(docs)
    found = decontamination.find_contamination(keyed, spark.read.parquet(f"{folder}/benchmark.parquet"), "text_key")
    return keyed.join(found.select(F.col("doc_id").alias("text_key")).distinct(), "text_key", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents as pieces of training sequences."""
    return packing.pack(docs, default_tokenizer_path())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents; the stages' tables stay in the run's own folder."""
    target = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

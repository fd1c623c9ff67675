"""Token counts of whole texts, exact for documents of any length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from brewline.llm.tokenizer import CHUNK_CHARS, OVERLAP_CHARS, default_tokenizer_path, load_tokenizer


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """One row per input row: ``doc_id``, UTF-8 bytes, tokens, and whether they exceed ``limit``.

    Texts longer than ``chunk_chars`` are encoded in overlapping chunks that
    are spliced where both encodings provably agree. Null and empty texts have
    0 bytes and 0 tokens; repeated rows and null ids stay as they are; other
    columns are ignored.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            n = [tokenizer.count(text.as_py(), chunk_chars, overlap_chars) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array([k > limit for k in n], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                       text.alias("text")).mapInArrow(
        counted, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every stored document, to plan training budgets and find texts over 512 tokens."""
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), default_tokenizer_path())

"""Shared helpers for operators on the documents table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, crc32, isnull, lit, xxhash64

from tallymill.execution import estimate_size_bytes, repartition_if_small

KEY = ["id_key", "text_key"]
KEY_SCHEMA = "id_key bigint, text_key bigint"

TASK_BYTES = 1 << 20


def doc_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce("text", lit("")).alias("text")


def key() -> list[Column]:
    """Return the ``KEY`` columns used to join results back to documents, even with null or duplicate IDs.

    The keys are never null and sort documents by ID, with null IDs last.
    """
    id_key = coalesce(doc_id(), lit(2**63 - 1))
    return [
        id_key.alias("id_key"),
        xxhash64(isnull("doc_id"), "text").alias("text_key"),
    ]


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the ID string, modulo ``n_folds``, equals ``fold``. Null IDs match no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def repartition_small_corpus(df: DataFrame) -> DataFrame:
    """Repartition an input that would benefit from several tasks but is too small to have one split per task."""
    return (
        df
        if estimate_size_bytes(df) < TASK_BYTES
        else repartition_if_small(df, enough_bytes=TASK_BYTES)
    )

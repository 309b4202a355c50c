"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory. Its output is checkpointed
as Parquet on shared storage, so losing an executor never requires recomputing more than one stage.
Every stage handles null ids, texts and languages, duplicate rows, extra columns and empty input as documented by
its operator. All stages except the last preserve the input columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from tallymill.execution import ScratchTable
from tallymill.llm import language, line_dedup, packing, quality, simhash, tokens
from tallymill.llm.documents import repartition_small_corpus
from tallymill.llm.jobs import END_ID, PIECE_MODEL, WORD_TOKENIZER
from tallymill.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    return quality.filter_by_quality(docs)


def filter_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents confidently classified as one of ``languages`` (default: any language in the training labels)."""
    return language.filter_by_language(
        repartition_small_corpus(docs),
        language.train(docs, tokens.resolve_tokenizer_path(PIECE_MODEL)),
        languages,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linking 3-word-shingle SimHashes within Hamming distance 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each line and sentence, update ``n_chars``, and drop documents left blank."""
    deduped_df = line_dedup.drop_duplicate_units(docs).filter(col("text").rlike(r"\S"))
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position, for ``packing.assemble_sequences``."""
    chunks_df = packing.cut(
        tokens.tokenize(
            docs, tokens.resolve_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
        )
    )
    return packing.assign_to_sequences(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_lines),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, languages: Sequence[str] | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, optionally keeping only the given ``languages``.

    Each stage's checkpoint is deleted once the next stage has written its output.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        options = {"languages": languages} if stage is filter_language else {}
        checkpoint = ScratchTable(stage(spark, docs, sf_dir, **options))
        if previous_checkpoint:
            previous_checkpoint.release()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs

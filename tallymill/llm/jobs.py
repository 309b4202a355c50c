"""Built-in corpus processing jobs. Most read ``documents.parquet`` from a data directory.

Relative tokenizer paths are resolved against the ``TOKENIZER_DIR`` environment variable. Tokenizer files are only
required on the machine that submits the job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    col,
    crc32,
    expr,
    format_string,
    lit,
    sha2,
    size,
)

from tallymill.execution import materialize
from tallymill.llm import (
    byte_pairs,
    centroids,
    class_model,
    derivatives,
    language,
    line_dedup,
    neighbours,
    packing,
    prefix_trie,
    quality,
    sentence_pieces,
    simhash,
    spans,
    suffix_dedup,
    tokens,
    warc,
)
from tallymill.llm.documents import in_fold
from tallymill.sources.tables import read_table, table_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 2


def repeated_bytes_report(
    spark: SparkSession, data_dir: str, min_bytes: int = suffix_dedup.MIN_BYTES
) -> DataFrame:
    """Remove long duplicate substrings from each document and report the removed byte count and spans."""
    cleaned = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        spans.total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "text",
        "removed",
    )


def class_model_scores(
    spark: SparkSession, data_dir: str, n_folds: int = 7, held_out_fold: int = 2
) -> DataFrame:
    """Score each document with a class-based bigram model, trained with one fold held out, and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(n_folds, held_out_fold)
    model = class_model.train(docs.filter(~is_held_out))
    return class_model.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def sentence_piece_ids(
    spark: SparkSession, data_dir: str, model: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode back to the original text."""
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"),
        tokens.resolve_tokenizer_path(model),
        verify=True,
    )
    return encoded.select(
        "doc_id", array_size("ids").cast("bigint").alias("n_ids"), "ids", "round_trips"
    )


def language_predictions(
    spark: SparkSession,
    data_dir: str,
    n_folds: int = 4,
    held_out_fold: int = 2,
    model: str = PIECE_MODEL,
) -> DataFrame:
    """Predict each document's language using models trained on the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(n_folds, held_out_fold)
    models = language.train(
        docs.filter(~is_held_out), tokens.resolve_tokenizer_path(model)
    )
    return language.identify_languages(docs, models).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words, max_distance
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def packed_pieces(
    spark: SparkSession, data_dir: str, sequence_length: int = packing.SEQUENCE_LENGTH
) -> DataFrame:
    """Pack documents into training sequences, returning each chunk's position and the CRC-32 of its token IDs."""
    docs = read_table(spark, data_dir, "documents")
    chunks = packing.cut(
        tokens.tokenize(
            docs, tokens.resolve_tokenizer_path(WORD_TOKENIZER), END_ID, by_word=True
        ),
        sequence_length,
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_to_sequences(chunk_metadata, sequence_length)


def archive_derivatives(
    spark: SparkSession,
    archives: str,
    output: str | None = None,
    max_inflated_bytes: int | None = None,
) -> DataFrame:
    """Derive metadata and plain-text records from the responses in a directory of WARC files.

    Corrupt or truncated input produces a record with ``problem`` set. If ``output`` is given, the records are also
    written there as WAT and WET files.
    """
    records = derivatives.build_derived_records(
        warc.read_warc(spark, archives), max_inflated_bytes
    )
    if output:
        records = materialize(records)
        for extension, warc_type in (("wat", "metadata"), ("wet", "conversion")):
            warc.write_warc(
                records.filter(col("warc_type") == warc_type),
                f"{output}/{extension}",
                extension,
            )
    return records.withColumn("content", col("block").cast("string")).drop("block")


def _integer_embeddings(spark: SparkSession, data_dir: str, scale: int) -> DataFrame:
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return embeddings.select(
        "vec_id", neighbours.quantize("embedding", scale).alias("vector")
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, every: int = 50, scale: int = 256
) -> DataFrame:
    """Find the top k other embeddings by quantized inner product for each ID that is a multiple of ``every``."""
    vectors = _integer_embeddings(spark, data_dir, scale)
    return neighbours.top_k_join(
        vectors.filter(col("vec_id") % every == 0), vectors, k, skip_own=True
    )


def deduplicated_lines(
    spark: SparkSession,
    data_dir: str,
    units: Sequence[str] = line_dedup.UNITS,
    min_chars: int = line_dedup.MIN_CHARS,
) -> DataFrame:
    """Deduplicate lines and sentences across the corpus, keeping first occurrences and reporting removed spans."""
    return line_dedup.find_duplicate_units(
        read_table(spark, data_dir, "documents"), units, min_chars
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    base_failed = expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return assessed.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        "failed_rules",
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, ranks: str = BYTE_RANKS
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token IDs and decoded bytes."""
    encoded = byte_pairs.encode(
        read_table(spark, data_dir, "documents"),
        tokens.resolve_tokenizer_path(ranks),
        decode_again=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join("ids", " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    n_clusters: int = 40,
    n_rounds: int = 5,
    dimension: int = 64,
    scale: int = 256,
    seed: int = 2,
) -> DataFrame:
    """Return each embedding's k-means cluster and squared distance, with inertia metrics and the centroid's SHA-256."""
    clustering = centroids.fit(
        _integer_embeddings(spark, data_dir, scale),
        dimension,
        n_clusters,
        n_rounds,
        seed,
    )
    digest = sha2(array_join("centroid", ","), 256).alias("centroid_sha256")
    clusters = clustering.clusters().select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    joined = clustering.members.join(broadcast(clusters), "cluster")
    return joined.select(*clustering.members.columns, *clusters.columns[1:])


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct prefix with its conversation count and the words saved by prefix sharing in its subtree."""
    return prefix_trie.build(
        spark.read.parquet(table_path(data_dir, "conversations"))
    ).with_ends_digest()

"""Word count jobs for the ``documents`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.execution import repartition_if_small
from tallymill.functions.text import split_words
from tallymill.operators.sketches.heavy_hitters import heavy_hitters
from tallymill.operators.words import count_words
from tallymill.sources.tables import read_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case-insensitive word counts, most frequent first."""
    return count_words(read_table(spark, data_dir, "documents"))


def word_count_single_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of lowercased tokens split on single spaces, including empty tokens, most frequent first."""
    return count_words(read_table(spark, data_dir, "documents"), single_space=True)


def word_heavy_hitters(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """Find frequent words using ``k`` counters per task instead of one per distinct word."""
    texts = repartition_if_small(
        read_table(spark, data_dir, "documents").select("text")
    )
    return heavy_hitters(texts.select(split_words("text").alias("word")), "word", k)

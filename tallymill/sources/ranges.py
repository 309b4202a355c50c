"""Split files of any size into byte ranges and distribute them across tasks."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from tallymill.execution import SPLIT_BYTES, get_parallelism
from tallymill.sources.files import list_files

# Extensions of compressed files, which must be read from the beginning and are never split.
COMPRESSED_SUFFIX_PATTERN = r"\.(gz|bz2|zst|lz4)\z"


class ByteRanges(NamedTuple):
    """Input splits: ``rows`` of ``file``, ``start`` and ``stop`` (null for end of file) in ``n_tasks`` partitions."""

    rows: DataFrame
    n_tasks: int
    cuts_a_file: bool


def plan_byte_ranges(
    spark: SparkSession, path: str, min_bytes: int, max_bytes: int = SPLIT_BYTES
) -> ByteRanges:
    """Split the non-empty files under ``path`` into fixed-size byte ranges, small enough to use all cores."""
    listing = list_files(spark, path)
    n_files, total_bytes, max_file_bytes = (
        listing.agg(count("*"), F.sum("length"), F.max("length")).fillna(0).first()
    )
    split_size = min(
        max(total_bytes // get_parallelism(spark) + 1, min_bytes), max_bytes
    )
    last_index = when(col("path").rlike(COMPRESSED_SUFFIX_PATTERN), 0).otherwise(
        expr(f"(length - 1) div {split_size}")
    )
    ranges = (
        listing.withColumn("last", last_index)
        .selectExpr("*", "explode(sequence(0, last)) AS number")
        .selectExpr(
            "path AS file",
            f"number * {split_size} AS start",
            f"if(number < last, (number + 1) * {split_size}, NULL) AS stop",
        )
    )
    n_tasks = max(
        min(n_files + total_bytes // split_size, get_parallelism(spark)),
        total_bytes // SPLIT_BYTES,
        1,
    )
    return ByteRanges(ranges.repartition(n_tasks), n_tasks, max_file_bytes > split_size)

"""Repartitioning, key salting and partition skew metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
    xxhash64,
)

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.numeric import sum_or_zero
from tallymill.operators.joins import union_all, add_placeholder_rows


def _salted_key(df: DataFrame, by: Sequence[str], n_salts: int) -> list[ColumnOrName]:
    return (
        [*by, pmod(xxhash64(*df.columns), n_salts)] if by and n_salts > 1 else list(by)
    )


def lay_out(
    df: DataFrame, n_partitions: int, by: Sequence[str] = (), n_salts: int = 1
) -> DataFrame:
    """Repartition into exactly ``n_partitions``, hashing on ``by`` if given and using round-robin otherwise.

    Hash partitioning on a hot key causes skew. Set ``n_salts`` above 1 to split each key into that many
    salted keys.
    """
    return df.repartition(n_partitions, *_salted_key(df, by, n_salts))


def measure_salted_skew(
    df: DataFrame, n_partitions: int, by: Sequence[str], salt_counts: Sequence[int]
) -> DataFrame:
    """Measure skew for each salt count by running :func:`lay_out` and counting the rows per partition.

    ``imbalance`` is the ratio of the largest partition size to the mean.
    """

    def compute_partition_sizes(n_salts: int) -> DataFrame:
        partitioned_df = with_partition_no(lay_out(df, n_partitions, by, n_salts))
        return count_rows_per_partition(partitioned_df, n_partitions).withColumn(
            "salts", lit(n_salts)
        )

    sizes_df = union_all(
        map(compute_partition_sizes, dict.fromkeys(salt_counts))
    ).filter("n_rows > 0")
    return sizes_df.groupBy("salts").agg(
        expr(f"int({n_partitions} - count(*)) AS n_empty"),
        F.max("n_rows").alias("largest_rows"),
        expr(f"max(n_rows) / sum(n_rows) * {n_partitions} AS imbalance"),
    )


def with_partition_no(df: DataFrame) -> DataFrame:
    """Add each row's current Spark partition ID as ``partition_no``."""
    return df.withColumn("partition_no", spark_partition_id())


def with_file_no(stored_df: DataFrame) -> DataFrame:
    """Add ``partition_no``, the ID of the partition that wrote each row, parsed from the source file name."""
    return stored_df.withColumn(
        "partition_no",
        regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int"),
    )


def count_rows_per_partition(
    df: DataFrame, n_partitions: int, key: str | None = None
) -> DataFrame:
    """Return ``n_rows`` per ``partition_no``, including empty partitions.

    ``key`` optionally names a low-cardinality column, such as country. The ``keys`` output column then lists its
    distinct values in each partition, including null if present.
    """
    keys = [key] if key else []
    counts_df = df.groupBy("partition_no", *keys).agg(count("*").alias("n_rows"))
    key_aggs = [
        expr(
            f"sort_array(collect_list(struct(`{k}`)) FILTER (WHERE n_rows > 0)).`{k}` AS keys"
        )
        for k in keys
    ]
    by_partition = add_placeholder_rows(
        counts_df, "partition_no", n_partitions
    ).groupBy("partition_no")
    return by_partition.agg(sum_or_zero("n_rows").alias("n_rows"), *key_aggs)

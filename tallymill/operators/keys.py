"""Exact key analysis: distinct values, membership, duplicates and hash distribution."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    expr,
    grouping,
    isnotnull,
    lit,
    when,
)

from tallymill.functions.columns import literal_at
from tallymill.functions.hashing import length_bucket, sha256_bucket
from tallymill.functions.numeric import sum_or_zero
from tallymill.operators.joins import add_placeholder_rows

HASH_SCHEMES = {"sha256": sha256_bucket, "length": length_bucket}


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(key).filter(isnotnull(key)).distinct()


def flag_membership(
    probes_df: DataFrame,
    key: str,
    members_df: DataFrame,
    member_key: str,
    flag_col: str,
) -> DataFrame:
    """Return each distinct non-null probe key, with ``flag_col`` indicating whether it exists in ``members_df``.

    Both inputs share one aggregation, so keys are deduplicated map-side before a single shuffle.
    """
    combined_df = probes_df.select(key, lit(True).alias("_is_probe")).union(
        members_df.select(member_key, lit(False))
    )
    flagged_df = (
        combined_df.filter(isnotnull(key))
        .groupBy(key)
        .agg(
            bool_or("_is_probe").alias("_probed"),
            expr("bool_or(NOT _is_probe)").alias(flag_col),
        )
    )
    return flagged_df.filter("_probed").drop("_probed")


def find_duplicate_keys(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return the non-null keys that occur more than once, with ``n_rows`` and any extra aggregates."""
    counts_df = (
        df.filter(isnotnull(key))
        .groupBy(key)
        .agg(count("*").alias("n_rows"), *extra_aggs)
    )
    return counts_df.filter("n_rows > 1")


def distinct_counts(
    df: DataFrame, by: Sequence[str], columns_by_alias: Mapping[str, str]
) -> DataFrame:
    """Return ``n_rows`` and the exact distinct count of each column in ``columns_by_alias``, per group."""
    columns = list(columns_by_alias.values())
    # Use one grouping set per column. Counting rows in the first set avoids expanding each row an extra time.
    grouped_df = df.groupingSets(
        [[*by, column] for column in columns], *by, *columns
    ).agg(when(grouping(columns[0]) == 0, count("*")).alias("n_rows"))
    count_exprs = [
        count(column).alias(name) for name, column in columns_by_alias.items()
    ]
    return grouped_df.groupBy(*by).agg(
        sum_or_zero("n_rows").alias("n_rows"), *count_exprs
    )


def compute_bucket_sizes(
    df: DataFrame,
    key: str,
    n_buckets: int,
    schemes: Mapping[str, Callable[[str, int], Column]] = HASH_SCHEMES,
) -> DataFrame:
    """Count keys and rows per hash scheme and bucket, including empty buckets. Each distinct key is hashed once."""
    key_counts_df = (
        df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("n_rows"))
    )
    # Encode each (scheme, bucket) pair as a single slot index.
    slots = array(
        *[
            bucket_fn(key, n_buckets) + i * n_buckets
            for i, bucket_fn in enumerate(schemes.values())
        ]
    )
    slots_df = key_counts_df.select(slots.alias("slots"), "n_rows").selectExpr(
        "explode_outer(slots) AS slot", "n_rows"
    )
    by_bucket = add_placeholder_rows(
        slots_df, "slot", len(schemes) * n_buckets
    ).groupBy(
        literal_at(schemes, expr(f"int(slot div {n_buckets})")).alias("scheme"),
        expr(f"slot % {n_buckets} AS bucket_no"),
    )
    return by_bucket.agg(
        count("n_rows").alias("n_keys"), sum_or_zero("n_rows").alias("n_rows")
    )

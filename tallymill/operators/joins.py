"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from tallymill.execution import (
    estimate_size_bytes,
    coalesce_for_summary,
    get_parallelism,
)

BROADCAST_BYTES = 10 << 20
BROADCAST_ROWS = 200_000
MAX_SALTS = 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def add_placeholder_rows(df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Add a row of nulls for each ``key`` in ``range(n_keys)``, so that aggregations include empty groups."""
    all_keys = df.sparkSession.range(0, n_keys, numPartitions=1).selectExpr(
        f"int(id) AS {key}"
    )
    return df.unionByName(all_keys, allowMissingColumns=True)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping keys using null-safe equality, so null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        expr(f"`{key}` {'<=>' if left.schema[key].nullable else '='} `{alias}`")
        for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting hot keys to distribute their rows across tasks.

    One pass over the key column finds the keys with more than half of an average task's rows. Only their dimension
    rows are replicated, once per salt. The salt is a hash of the fact row, so partitioning is deterministic across
    task retries.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join is either inner or left")
    n_salts = min(get_parallelism(facts.sparkSession), MAX_SALTS)
    hot_keys = (
        coalesce_for_summary(facts.select(key).dropna())
        .freqItems([key], support=0.5 / n_salts)
        .first()[0]
    )
    needs_salt = col(key).isin(hot_keys) | isnull(key)
    salted_facts = facts.withColumn(
        "_salt", when(needs_salt, pmod(F.hash(*facts.columns), n_salts)).otherwise(0)
    )
    dimension_salts = explode(
        sequence(lit(0), when(needs_salt, n_salts - 1).otherwise(0))
    )
    return salted_facts.join(
        dimension.withColumn("_salt", dimension_salts), [key, "_salt"], how
    ).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Eagerly evaluate an aggregate with few columns and broadcast it if it has at most ``BROADCAST_ROWS`` rows.

    Spark cannot know the size in advance, and would first shuffle the other side of the join on low-cardinality keys.
    A larger aggregate has enough distinct keys for that shuffle and is returned unchanged.
    """
    collected = df.limit(BROADCAST_ROWS + 1).toArrow()
    return (
        df
        if len(collected) > BROADCAST_ROWS
        else broadcast(df.sparkSession.createDataFrame(collected, df.schema))
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join facts to a dimension, using a broadcast join if it is small enough and :func:`salted_join` otherwise."""
    if estimate_size_bytes(dimension) <= BROADCAST_BYTES:
        return facts.join(broadcast(dimension), key, how)
    return salted_join(facts, dimension, key, how)

"""Summary statistics (count, mean, variance, min and max) that can be stored and merged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tallymill.functions.numeric import finite_or_null
from tallymill.operators.joins import null_safe_join


def summarize(df: DataFrame, value_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n``, ``mean``, ``m2`` (sum of squared deviations), ``low`` and ``high`` of each group's finite values.

    Spark accumulates deviations rather than raw squares, so the result is numerically stable for values with a
    large offset. Supports streaming DataFrames.
    """
    values_df = df.select(
        *by, finite_or_null(col(value_col).cast("double")).alias("_x")
    )
    return values_df.groupBy(*by).agg(
        count("_x").alias("n"),
        avg("_x").alias("mean"),
        expr("var_pop(_x) * count(_x) AS m2"),
        F.min("_x").alias("low"),
        F.max("_x").alias("high"),
    )


def merge(summaries_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial summaries into a summary of their combined inputs (Chan, Golub and LeVeque, 1979)."""
    means_df = summaries_df.groupBy(*by).agg(
        expr("try_divide(sum(n * mean), sum(n)) AS _pooled")
    )
    joined_df = (
        null_safe_join(summaries_df, means_df, by)
        if by
        else summaries_df.withColumn("_pooled", means_df.scalar())
    )
    return joined_df.groupBy(*by).agg(
        expr("coalesce(sum(n), 0) AS n"),
        F.max("_pooled").alias("mean"),
        expr("sum(m2 + n * pow(mean - _pooled, 2)) AS m2"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )


def describe(summaries_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute final statistics from summaries. Empty groups get zeros, with min +Infinity and max -Infinity."""
    stat_exprs = [
        "n AS n_values",
        "coalesce(mean, 0) AS mean",
        "if(n > 1, m2 / (n - 1), 0) AS var_sample",
        "if(n > 1, m2 / n, 0) AS var_population",
        "if(n > 1, sqrt(m2 / (n - 1)), 0) AS std_sample",
        "coalesce(low, double('inf')) AS min_value",
        "coalesce(high, double('-inf')) AS max_value",
    ]
    return summaries_df.select(*by, *map(expr, stat_exprs))


def standardize(
    df: DataFrame, columns: Mapping[str, str], sample: bool = False
) -> DataFrame:
    """Add z-score columns. ``columns`` maps each output name to its source column.

    Each column's mean and population (or sample) standard deviation are computed in one pass and embedded in the
    plan as literals. The z-score is null for non-finite values and for constant columns.
    """
    stddev_fn = stddev_samp if sample else stddev_pop
    values = {
        name: finite_or_null(col(source).cast("double"))
        for name, source in columns.items()
    }
    stat_exprs = [
        struct(avg(x), when(F.min(x) < F.max(x), stddev_fn(x))).alias(name)
        for name, x in values.items()
    ]
    stats = df.agg(*stat_exprs).first().asDict()
    return df.withColumns(
        {
            name: try_divide(values[name] - mean, lit(stddev))
            for name, (mean, stddev) in stats.items()
        }
    )

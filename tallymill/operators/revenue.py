"""Revenue reports over order lines with ``price`` and ``quantity`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from tallymill.functions.columns import ColumnOrName
from tallymill.functions.numeric import bin_label, finite_or_null, sum_or_zero

# Price bands are right-inclusive: (lower, upper].
PRICE_EDGES = (0, 50, 200, 500, 1000)
PRICE_LABELS = ("low", "mid", "high", "premium")

BAND_KEYS = ("category", "price_bin")
_ADDITIVE_COLUMNS = ("n_rows", "revenue_sum", "revenue_count", "quantity_sum")


def revenue() -> Column:
    """Return price times quantity, or null if either is null or the price is not finite."""
    return finite_or_null("price") * col("quantity")


def partial_revenue(lines: DataFrame, by: Sequence[ColumnOrName] = ()) -> DataFrame:
    """Compute additive metrics per group: row count, revenue, and the count and quantity of lines with revenue."""
    line_revenue = revenue()
    return lines.groupBy(*by).agg(
        count("*").alias("n_rows"),
        sum_or_zero(line_revenue).alias("revenue_sum"),
        count(line_revenue).alias("revenue_count"),
        sum_or_zero(when(isnotnull(line_revenue), col("quantity"))).alias(
            "quantity_sum"
        ),
    )


def merge_revenue(partials_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge partial aggregates and recompute the mean, which is not additive."""
    return with_revenue_mean(
        partials_df.groupBy(*by).agg(
            *[sum_or_zero(name).alias(name) for name in _ADDITIVE_COLUMNS]
        )
    )


def with_revenue_mean(totals_df: DataFrame) -> DataFrame:
    """Add ``revenue_mean``, which is null for groups with no revenue values."""
    return totals_df.withColumn(
        "revenue_mean", try_divide("revenue_sum", "revenue_count")
    )


def partial_band_revenue(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`partial_revenue` per category and price band, excluding lines that lack either."""
    valid_df = lines.filter(
        f"category IS NOT NULL AND price > {PRICE_EDGES[0]} AND price <= {PRICE_EDGES[-1]}"
    )
    binned_df = valid_df.withColumn(
        "price_bin", bin_label("price", PRICE_EDGES, PRICE_LABELS)
    )
    return partial_revenue(binned_df, [*by, *BAND_KEYS])


def band_report(totals_df: DataFrame) -> DataFrame:
    """Build the price band report from partial or merged revenue aggregates."""
    return with_revenue_mean(totals_df).select(
        *BAND_KEYS, "revenue_sum", "revenue_mean", "revenue_count", "quantity_sum"
    )

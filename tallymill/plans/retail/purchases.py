"""Revenue reports over the order lines in ``purchases``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, expr, log1p, sqrt, when

from tallymill.functions.numeric import finite_or_null, sum_or_zero
from tallymill.operators.custom import aggregate_batches
from tallymill.operators.ranking import top_k
from tallymill.operators.revenue import band_report, partial_band_revenue, revenue
from tallymill.sources.parquet import Condition, filter_by_conditions
from tallymill.sources.tables import read_table

HIGH_PRICE_DOMESTIC_FILTERS = (
    ("country", "==", "Spain"),
    ("price", ">", 100),
    ("quantity", "<=", 50),
    ("category", "in", ("Electronics", "Clothing", "Home")),
)


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue and row count."""
    purchases = read_table(spark, data_dir, "purchases")
    return purchases.agg(
        sum_or_zero(revenue()).alias("total_revenue"), count("*").alias("total_rows")
    )


def category_revenue(
    spark: SparkSession, data_dir: str, category: str = "Electronics"
) -> DataFrame:
    """Return the revenue and order line count for one category."""
    purchases = read_table(spark, data_dir, "purchases").where(
        col("category") == category
    )
    return purchases.agg(
        sum_or_zero(revenue()).alias("total"), count("*").alias("n_rows")
    )


def price_bin_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and units per category and price band."""
    return band_report(partial_band_revenue(read_table(spark, data_dir, "purchases")))


def category_score(
    spark: SparkSession, data_dir: str, per_batch: Callable | None = None
) -> DataFrame:
    """Return the mean, sum and count of the score ``sqrt(price) * ln(1 + quantity)`` per category.

    ``per_batch`` overrides the default score. It aggregates a pandas batch of ``category``, ``price`` and ``quantity``
    into ``score_sum`` and ``score_count`` per ``category``, and the partial aggregates are then merged.
    """
    purchases = (
        read_table(spark, data_dir, "purchases")
        .select("category", "price", "quantity")
        .dropna(subset="category")
    )
    if per_batch is None:
        score = when(
            expr("price >= 0 AND quantity >= 0"),
            sqrt(finite_or_null("price")) * log1p("quantity"),
        )
        grouped_scores = purchases.select("category", score.alias("score")).groupBy(
            "category"
        )
        totals = grouped_scores.agg(
            sum_or_zero("score").alias("score_sum"), count("score").alias("score_count")
        )
    else:
        totals = aggregate_batches(
            purchases,
            per_batch,
            "category string, score_sum double, score_count bigint",
            ["category"],
        )
    return totals.selectExpr(
        "category",
        "try_divide(score_sum, score_count) AS score_mean",
        "score_sum",
        "score_count",
    )


def purchases_filtered_read(
    spark: SparkSession,
    data_dir: str,
    conditions: Sequence[Condition] = HIGH_PRICE_DOMESTIC_FILTERS,
) -> DataFrame:
    """Return the order lines matching every ``(column, operator, value)`` condition, with their revenue."""
    filtered_df = filter_by_conditions(
        read_table(spark, data_dir, "purchases"), conditions
    )
    return filtered_df.select(
        "purchase_id", "category", "price", "quantity", revenue().alias("revenue")
    )


def purchases_top_revenue(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` order lines by revenue, breaking ties by lowest ``purchase_id``."""
    revenue_df = read_table(spark, data_dir, "purchases").select(
        "purchase_id", "category", revenue().alias("revenue")
    )
    top_purchases = top_k(
        revenue_df.where("revenue IS NOT NULL"), [desc("revenue"), "purchase_id"], k
    )
    return top_purchases.select("place", *revenue_df.columns)

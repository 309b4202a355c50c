"""Sketch-based approximate statistics for ``user_log``. Saved sketches are read back before being queried."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallymill.operators.keys import distinct_keys
from tallymill.operators.sketches.bloom import BloomFilter, required_bits, size_report
from tallymill.operators.sketches.count_min import CountMinSketch, width_report
from tallymill.operators.sketches.hyperloglog import HyperLogLog, precision_report
from tallymill.operators.sketches.kmv import KMinimumValues
from tallymill.operators.sketches.reservoir import Reservoir
from tallymill.operators.sketches.tdigest import TDigest
from tallymill.sources.stored_table import resolve_output_table
from tallymill.sources.tables import read_table

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.95, 0.99)
SAMPLED_COLUMNS = ("seq", "user_id", "value")


def log_reservoir_sample(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if the log is smaller."""
    log = read_table(spark, data_dir, "user_log").select(*SAMPLED_COLUMNS)
    return (
        Reservoir.build(log, "seq", size, seed)
        .rows()
        .select("sample_no", "n_total", *SAMPLED_COLUMNS)
    )


def bloom_buyer_probe(
    spark: SparkSession,
    data_dir: str,
    bits_per_customer: int = 20,
    output: str | None = None,
) -> DataFrame:
    """Save a Bloom filter of all customers and test each user in the log for membership."""
    purchases = read_table(spark, data_dir, "purchases")
    n_bits = required_bits(
        distinct_keys(purchases, "customer_id").count(), bits_per_customer
    )
    bloom = BloomFilter.build(purchases, "customer_id", n_bits).save(
        resolve_output_table(spark, output, "customer-filter")
    )
    return bloom.probe(
        read_table(spark, data_dir, "user_log"), "user_id", "maybe_buyer"
    )


def cms_item_frequencies(
    spark: SparkSession,
    data_dir: str,
    width: int = 2000,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Save a Count-Min sketch of the items and use it to estimate each item's frequency."""
    log = read_table(spark, data_dir, "user_log")
    sketch = CountMinSketch.build(log, "item_id", width, depth).save(
        resolve_output_table(spark, output, "item-frequencies")
    )
    return sketch.estimate(log, "item_id")


def cms_join_size(
    spark: SparkSession, data_dir: str, width: int = 2000, depth: int = 7
) -> DataFrame:
    """Estimate the join cardinality between log items and purchased products without running the join."""
    item_sketch = CountMinSketch.build(
        read_table(spark, data_dir, "user_log"), "item_id", width, depth
    )
    product_sketch = CountMinSketch.build(
        read_table(spark, data_dir, "purchases"), "product_id", width, depth
    )
    return item_sketch.join_size(product_sketch).withColumn(
        "estimate", col("estimate").cast("decimal(38, 0)")
    )


def hll_daily_users(
    spark: SparkSession, data_dir: str, precision: int = 8, output: str | None = None
) -> DataFrame:
    """Save daily HyperLogLog sketches and estimate distinct users per day and overall (period 'all')."""
    events = read_table(spark, data_dir, "user_log").filter(
        "ts IS NOT NULL AND user_id IS NOT NULL"
    )
    daily_hll = HyperLogLog.build(
        events.withColumn("day", expr("date(ts)")), "user_id", precision, by=["day"]
    )
    daily_hll = daily_hll.save(resolve_output_table(spark, output, "daily-users"))
    daily_estimates = daily_hll.estimate().selectExpr(
        "string(day) AS period", "registers", "estimate"
    )
    return daily_estimates.union(
        daily_hll.rolled_up().estimate().selectExpr("'all'", "registers", "estimate")
    )


def kmv_distinct_users(spark: SparkSession, data_dir: str, k: int = 512) -> DataFrame:
    """Count distinct users per item: exact below ``k``, otherwise estimated from the ``k`` smallest hashes."""
    events = read_table(spark, data_dir, "user_log").filter("item_id IS NOT NULL")
    return KMinimumValues.build(events, "user_id", k, by=["item_id"]).estimate()


def tdigest_merged_quantiles(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = QUANTILES,
    output: str | None = None,
) -> DataFrame:
    """Save a t-digest per action and day, then merge the saved digests to estimate quantiles per action."""
    events = read_table(spark, data_dir, "user_log").withColumn("day", expr("date(ts)"))
    digests = TDigest.build(events, "value", by=["action", "day"]).save(
        resolve_output_table(spark, output, "daily-digests")
    )
    return digests.rolled_up(["action"]).quantiles(quantiles)


def sketch_error_report(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("user_id", "item_id", "session_id"),
    precisions: Sequence[int] = (4, 8, 12, 16),
) -> DataFrame:
    """Compare HyperLogLog estimates with exact distinct counts at several precisions, to help size the sketch."""
    return precision_report(
        read_table(spark, data_dir, "user_log"), columns, precisions
    )


def cms_error_report(
    spark: SparkSession,
    data_dir: str,
    widths: Sequence[int] = (200, 2000, 20_000),
    depth: int = 5,
) -> DataFrame:
    """Report Count-Min overestimation of item frequencies at several widths, to help size the sketch."""
    return width_report(
        read_table(spark, data_dir, "user_log"), "item_id", widths, depth
    )


def bloom_error_report(
    spark: SparkSession, data_dir: str, bits_per_customer: Sequence[int] = (5, 10, 20)
) -> DataFrame:
    """Report the customer Bloom filter's false positive rate at several sizes, to help size the filter."""
    customers = read_table(spark, data_dir, "purchases").selectExpr(
        "customer_id AS user_id"
    )
    return size_report(
        customers, read_table(spark, data_dir, "user_log"), "user_id", bits_per_customer
    )

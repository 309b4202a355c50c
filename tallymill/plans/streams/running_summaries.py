"""Streaming jobs that incrementally update sketches and statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import moments
from tallymill.operators.sketches.bloom import BloomFilter, required_bits
from tallymill.operators.sketches.count_min import CountMinSketch
from tallymill.operators.sketches.hyperloglog import HyperLogLog
from tallymill.operators.sketches.reservoir import Reservoir
from tallymill.operators.sketches.tdigest import TDigest
from tallymill.plans.activity.estimates import QUANTILES, SAMPLED_COLUMNS
from tallymill.plans.storage.shop_orders import ORDER_SCHEMA
from tallymill.sources import raw_csv
from tallymill.sources.tables import read_table
from tallymill.sources.text_lines import drop_header_lines, stream_text
from tallymill.streaming import summaries
from tallymill.streaming.replay import replay_table
from tallymill.streaming.summaries import ANSWERS_TABLE, SKETCH_TABLE
from tallymill.streaming.target import resolve_output_target


def watch_order_prices(
    spark: SparkSession,
    csv_dir: str,
    files_per_batch: int = 1000,
    output: str | None = None,
) -> DataFrame:
    """Track price count, mean, population standard deviation, min and max as raw order files arrive in a folder."""
    target = resolve_output_target(spark, output, "price-stats")

    def parse_orders(text_df: DataFrame) -> DataFrame:
        return raw_csv.parse_valid_records(drop_header_lines(text_df), ORDER_SCHEMA)

    text_stream = stream_text(spark, csv_dir, files_per_batch)
    summaries.start_moments_query(
        text_stream, target, "price", parse=parse_orders
    ).awaitTermination()
    empty_stats = moments.describe(moments.summarize(spark.range(0), "id"))
    latest_stats = (
        summaries.read_latest_moments(target)
        if target.has_batches(summaries.MOMENTS_TABLE)
        else empty_stats
    )
    return latest_stats.selectExpr(
        "n_values AS n_prices",
        "mean AS mean_price",
        "sqrt(var_population) AS std_price",
        "min_value AS min_price",
        "max_value AS max_price",
    )


def stream_reservoir_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = 1000,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Maintain a uniform reservoir sample of ``size`` rows over all log events processed so far."""
    target = resolve_output_target(spark, output, "log-sample")
    events = replay_table(data_dir, "user_log", SAMPLED_COLUMNS, target)
    summaries.start_sketch_merge_query(
        events, target, lambda batch_df: Reservoir.build(batch_df, "seq", size, seed)
    ).awaitTermination()
    return (
        Reservoir.load(target.table(SKETCH_TABLE))
        .rows()
        .select("sample_no", "n_total", *SAMPLED_COLUMNS)
    )


def stream_bloom_filter(
    spark: SparkSession,
    data_dir: str,
    n_bits: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Build a Bloom filter of customers as purchases arrive, then probe it with the log's user IDs.

    The filter size is fixed at creation and defaults to ten bits per purchase.
    """
    target = resolve_output_target(spark, output, "customer-filter")
    if (sketch_table := target.table(SKETCH_TABLE)).exists:
        n_bits = BloomFilter.load(sketch_table).n_bits
    n_bits = n_bits or required_bits(
        read_table(spark, data_dir, "purchases").count(), 10
    )
    purchases = replay_table(data_dir, "purchases", ["customer_id"], target)
    query = summaries.start_sketch_merge_query(
        purchases,
        target,
        lambda batch_df: BloomFilter.build(batch_df, "customer_id", n_bits),
    )
    query.awaitTermination()
    customer_filter = BloomFilter.load(target.table(SKETCH_TABLE))
    return customer_filter.probe(
        read_table(spark, data_dir, "user_log"), "user_id", "maybe_buyer"
    )


def stream_cms_frequencies(
    spark: SparkSession,
    data_dir: str,
    width: int = 2000,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Maintain a fixed-size Count-Min sketch, then estimate the frequency of every item in the log."""
    target = resolve_output_target(spark, output, "item-frequencies")
    sketch = CountMinSketch.build(
        replay_table(data_dir, "user_log", ["item_id"], target), "item_id", width, depth
    )
    summaries.start_stateful_sketch_query(
        sketch, target, small_state=True
    ).awaitTermination()
    return CountMinSketch.load(target.table(SKETCH_TABLE)).estimate(
        read_table(spark, data_dir, "user_log"), "item_id"
    )


def stream_hll_users(
    spark: SparkSession, data_dir: str, precision: int = 8, output: str | None = None
) -> DataFrame:
    """Maintain a HyperLogLog estimate of each region's distinct users, in constant memory per region."""
    target = resolve_output_target(spark, output, "region-users")
    events = replay_table(data_dir, "user_log", ["region", "user_id"], target).filter(
        "user_id IS NOT NULL"
    )
    sketch = HyperLogLog.build(events, "user_id", precision, by=["region"])

    def estimate_distinct_users(hll: HyperLogLog) -> DataFrame:
        return hll.estimate().selectExpr("region", "n_added AS n_events", "estimate")

    summaries.start_stateful_sketch_query(
        sketch, target, estimate_distinct_users, small_state=True
    ).awaitTermination()
    return target.table(ANSWERS_TABLE).read()


def stream_tdigest_quantiles(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = QUANTILES,
    output: str | None = None,
) -> DataFrame:
    """Maintain t-digest estimates of the median and tail quantiles of ``value`` per region, in bounded memory."""
    target = resolve_output_target(spark, output, "region-quantiles")
    summaries.start_sketch_merge_query(
        replay_table(data_dir, "user_log", ["region", "value"], target),
        target,
        build=lambda batch_df: TDigest.of_values(batch_df, "value", by=["region"]),
        answer=lambda digests: digests.quantiles(quantiles),
    ).awaitTermination()
    return target.table(ANSWERS_TABLE).read()

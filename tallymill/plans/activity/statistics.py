"""Exact statistics for ``user_log``."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import keys, moments, windows
from tallymill.sources.parquet import write_and_read_back
from tallymill.sources.tables import read_table
from tallymill.sources.versions import job_folder


def user_buyer_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each user in the log has ever made a purchase."""
    log = read_table(spark, data_dir, "user_log")
    purchases = read_table(spark, data_dir, "purchases")
    return keys.flag_membership(log, "user_id", purchases, "customer_id", "is_buyer")


def log_duplicate_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate session IDs and the first ``seq`` of each. Session IDs are expected to be unique."""
    return keys.find_duplicate_keys(
        read_table(spark, data_dir, "user_log"),
        "session_id",
        F.min("seq").alias("first_seq"),
    )


def log_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct users and distinct items per region and action."""
    log = read_table(spark, data_dir, "user_log")
    return keys.distinct_counts(
        log, ["region", "action"], {"n_users": "user_id", "n_items": "item_id"}
    )


def hash_bucket_loads(
    spark: SparkSession, data_dir: str, n_buckets: int = 100
) -> DataFrame:
    """Compare the distribution of users and rows across buckets for a strong and a weak hash function."""
    return keys.compute_bucket_sizes(
        read_table(spark, data_dir, "user_log"), "user_id", n_buckets
    )


def log_value_moments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the count, mean, variances, min and max of ``value`` per action.

    If ``output`` is set, the intermediate ``summaries`` are saved so they can be merged with those of other inputs.
    """
    summaries = moments.summarize(
        read_table(spark, data_dir, "user_log"), "value", ["action"]
    )
    if output:
        with job_folder(spark, output, "value-moments") as folder:
            summaries = write_and_read_back(summaries, f"{folder}/summaries")
    return moments.describe(summaries, ["action"])


def log_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running mean, variance, min and max over the whole log, ordered by ``seq``."""
    values = read_table(spark, data_dir, "user_log").select("seq", "value")
    return windows.running_stats(values, "value", ["seq"]).drop("value")


def log_sliding_mean(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Compute the mean over a sliding window of the last ``size`` values across the whole log."""
    values = read_table(spark, data_dir, "user_log").select("seq", "value")
    return windows.sliding_stats(values, "value", size, ["seq"]).select(
        "seq", "window_fill", "window_mean"
    )


def log_sliding_min_max(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """Compute the min and max over a sliding window of the last ``size`` values per item."""
    values = (
        read_table(spark, data_dir, "user_log")
        .select("seq", "item_id", "value")
        .filter("item_id IS NOT NULL")
    )
    window_stats = windows.sliding_stats(values, "value", size, ["seq"], by=["item_id"])
    return window_stats.select("seq", "item_id", "window_min", "window_max")


def log_last_hour_mean(
    spark: SparkSession, data_dir: str, seconds: float = 3600
) -> DataFrame:
    """For each event, compute the user's mean value over a trailing time window of length ``seconds``."""
    events = (
        read_table(spark, data_dir, "user_log")
        .select("seq", "user_id", "ts", "value")
        .dropna()
    )
    means = windows.sliding_time_mean(
        events, "value", "ts", timedelta(seconds=seconds), by=["user_id"]
    )
    return means.select("seq", "user_id", "n_values", "window_mean")

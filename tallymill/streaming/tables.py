"""Tables maintained incrementally by streaming queries, with support for arbitrarily late data.

Running totals are held in Spark's state store. Each micro-batch appends one plain Parquet partition of changed rows
and reads no earlier output, so its cost does not grow with the number of batches. The ``start_`` and ``keep_``
functions start the queries, and the ``read_`` functions merge the partitions with a ``groupBy``.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    max_by,
    raise_error,
    try_divide,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tallymill.execution import run_concurrently
from tallymill.functions.numeric import finite_or_null
from tallymill.functions.temporal import (
    to_instant,
    duration_micros,
    from_instant,
    truncate_to_hour,
)
from tallymill.operators.forecast.archive import ForecastArchive
from tallymill.operators.forecast.fields import STEP_KEY
from tallymill.operators.forecast.messages import is_complete, get_rejected_messages
from tallymill.operators.ranking import top_k_per_group
from tallymill.operators.revenue import partial_revenue, with_revenue_mean
from tallymill.streaming.target import StreamTarget, drain_batch

DAILY_REVENUE_TABLE = "daily_revenue"
PANES_TABLE = "panes"
LEADERS_TABLE = "leaders"
ARCHIVE = "archive"
STEP_COUNTS = "step_counts"
QUARANTINE = "quarantine"

_DAILY_REVENUE_KEYS = ["sale_day", "category"]
_PANE_KEYS = ["pane_start", "pane_end"]
_PANE_AGGREGATES = {
    "n_events": "count(*)",
    "n_values": "count(_value)",
    "total": "sum(_value)",
    "min_value": "min(_value)",
    "max_value": "max(_value)",
}


def start_totals_query(
    totals_df: DataFrame,
    target: StreamTarget,
    table_name: str,
    filter_changes: Callable[[DataFrame], DataFrame] | None = None,
    small_state: bool = False,
) -> StreamingQuery:
    """Upsert a streaming aggregate's changed groups into a table, optionally filtered by ``filter_changes``."""

    def write_batch(changes_df: DataFrame, batch_id: int) -> None:
        if not target.add_batch(
            table_name,
            filter_changes(changes_df) if filter_changes else changes_df,
            batch_id,
        ):
            drain_batch(changes_df)

    return target.start(
        totals_df, write_batch, "update", small_state, growing_state=True
    )


def get_latest_totals(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row for each group across the batches written by :func:`start_totals_query`."""
    value_cols = [
        name for name in changes_df.columns if name not in (*keys, "batch_id")
    ]
    return changes_df.groupBy(*keys).agg(
        *(max_by(name, "batch_id").alias(name) for name in value_cols)
    )


def start_daily_revenue_query(
    purchases_df: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Start a query that maintains revenue per ``sale_day`` and ``category`` in ``DAILY_REVENUE_TABLE``."""
    totals_df = partial_revenue(
        purchases_df.withColumn("sale_day", col("sold_at").cast("date")),
        _DAILY_REVENUE_KEYS,
    )
    return start_totals_query(totals_df, target, DAILY_REVENUE_TABLE, small_state=True)


def read_daily_revenue(target: StreamTarget) -> DataFrame:
    """Read the current daily revenue totals written by :func:`start_daily_revenue_query`."""
    return with_revenue_mean(
        get_latest_totals(target.batches(DAILY_REVENUE_TABLE), _DAILY_REVENUE_KEYS)
    )


def keep_time_windows(
    stream: DataFrame,
    target: StreamTarget,
    time: str,
    value: str,
    length: str,
    slide: str | None = None,
    by: Sequence[str] = (),
    lateness: str | None = None,
    few_groups: bool = False,
) -> StreamingQuery:
    """Start a query that maintains pane aggregates in ``PANES_TABLE`` for :func:`read_window_aggregates`.

    ``length`` and ``slide`` define event-time windows, such as "1 hour" every "15 minutes". A pane is the longest
    interval that no window boundary splits (Li et al., 2005). Each event is aggregated once, into its pane, regardless
    of how many windows contain it. By default, any late event updates its pane. ``lateness``, such as "2 days", sets a
    watermark: a pane is finalized and evicted from state once event time is that far past its end. ``few_groups``
    reduces the number of state partitions.
    """
    durations_df = target.spark.range(1, numPartitions=1).select(
        *map(duration_micros, (length, slide or length))
    )
    pane_duration = f"{math.gcd(*durations_df.first())} microseconds"
    target.pin(time=time, value=value, pane=pane_duration)
    events_df = stream.select(
        to_instant(time).alias("_instant"), *by, finite_or_null(value).alias("_value")
    )
    if lateness:
        events_df = events_df.withWatermark("_instant", lateness)
    grouped = events_df.groupBy(F.window("_instant", pane_duration).alias("_pane"), *by)
    totals_df = grouped.agg(
        *(expr(agg_expr).alias(name) for name, agg_expr in _PANE_AGGREGATES.items())
    )
    bounds = from_instant("_pane.start").alias("pane_start"), from_instant(
        "_pane.end"
    ).alias("pane_end")
    return start_totals_query(
        totals_df.select(*bounds, *by, *_PANE_AGGREGATES),
        target,
        PANES_TABLE,
        small_state=few_groups,
    )


def read_window_aggregates(
    target: StreamTarget, length: str, slide: str | None = None
) -> DataFrame:
    """Return ``n_events`` and the mean, min and max of the finite values per ``window_start`` and group.

    Any window aligned with the stored pane boundaries is supported. A window that would split a pane raises an error.
    """
    changes_df = target.batches(PANES_TABLE)
    group_cols = [
        name
        for name in changes_df.columns
        if name not in (*_PANE_KEYS, *_PANE_AGGREGATES, "batch_id")
    ]
    window = F.window(to_instant("pane_start"), length, slide)
    panes_df = get_latest_totals(changes_df, [*_PANE_KEYS, *group_cols]).withColumn(
        "_window", window
    )
    pane_micros = unix_micros(to_instant("pane_end")) - unix_micros(
        to_instant("pane_start")
    )
    is_aligned = (unix_micros("_window.start") % pane_micros == 0) & (
        duration_micros(length) % pane_micros == 0
    )
    start = when(is_aligned, from_instant("_window.start")).otherwise(
        raise_error("these windows cut the stored panes")
    )
    return panes_df.groupBy(start.alias("window_start"), *group_cols).agg(
        F.sum("n_events").alias("n_events"),
        try_divide(F.sum("total"), F.sum("n_values")).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )


def _top_k_per_hour(counts_df: DataFrame, item: str, k: int) -> DataFrame:
    return top_k_per_group(counts_df, ["hour_start"], [desc("n_events"), item], k)


def keep_trending(
    stream: DataFrame, target: StreamTarget, time: str, item: str, k: int = 10
) -> StreamingQuery:
    """Start a query that maintains hourly top-``k`` candidates in ``LEADERS_TABLE`` for :func:`read_trending_items`.

    A late event can promote any item, so all counts are kept in state. Each micro-batch writes the top ``k`` changed
    items for each affected hour. Counts only increase, so no other item can have entered the ranking.
    """
    target.pin(time=time, item=item, k=k)
    events_df = stream.filter(isnotnull(time) & isnotnull(item))
    counts_df = events_df.groupBy(truncate_to_hour(time).alias("hour_start"), item).agg(
        count("*").alias("n_events")
    )
    return start_totals_query(
        counts_df,
        target,
        LEADERS_TABLE,
        lambda df: _top_k_per_hour(df, item, k).drop("place"),
    )


def read_trending_items(target: StreamTarget, item: str, k: int = 10) -> DataFrame:
    """Return ``hour_start``, ``place``, the item and ``n_events`` for each hour's top ``k`` items.

    ``k`` must not exceed the value passed to :func:`keep_trending`.
    """
    counts_df = get_latest_totals(target.batches(LEADERS_TABLE), ["hour_start", item])
    return _top_k_per_hour(counts_df, item, k).select(
        "hour_start", "place", item, "n_events"
    )


def open_forecast_archive(target: StreamTarget) -> ForecastArchive:
    """Open the archive written by :func:`start_forecast_query`."""
    return ForecastArchive(target.spark, f"{target.path}/{ARCHIVE}")


def start_forecast_query(
    messages_df: DataFrame, target: StreamTarget
) -> StreamingQuery:
    """Merge forecast messages into ``ARCHIVE``, count them in ``STEP_COUNTS`` and write rejects to ``QUARANTINE``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy(*STEP_KEY).agg(
            count("*").alias("n_messages"), count_if(~is_complete()).alias("n_rejected")
        )
        run_concurrently(
            target.spark,
            lambda: open_forecast_archive(target).merge(batch_df),
            lambda: target.add_batch(STEP_COUNTS, counts_df, batch_id),
            lambda: target.add_batch(
                QUARANTINE, get_rejected_messages(batch_df), batch_id
            ),
        )

    return target.start(messages_df, write_batch)


def read_step_counts(target: StreamTarget) -> DataFrame:
    """Return cumulative ``n_messages`` and ``n_rejected`` per run and step from :func:`start_forecast_query`."""
    sums = (F.sum(name).alias(name) for name in ("n_messages", "n_rejected"))
    return target.batches(STEP_COUNTS).groupBy(*STEP_KEY).agg(*sums)

"""Ensemble forecast statistics and verification metrics.

A case is one combination of step, field and node. Its ``members`` are collected into a sorted array, bounded by
the ensemble size, and every statistic is computed as an expression over that array.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    size,
    sqrt,
    when,
)

from tallymill.functions.numeric import is_finite
from tallymill.functions.text import look_up
from tallymill.operators.forecast.fields import FIELD_KEY, Field, select_field_values
from tallymill.operators.forecast.verification import with_truth

MEMBER_SLOTS = 16


def _sum_members_sql(term: str) -> str:
    """Build a SQL expression that sums ``term`` over the members, with each member bound to ``x``."""
    return f"aggregate(members, 0D, (total, x) -> total + ({term}))"


def _percentile(quantile: float) -> Column:
    position = f"({float(quantile)}D * (n_members - 1))"
    lower = f"members[int(floor({position}))]"
    upper = f"members[int(ceil({position}))]"
    return expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")


def _count_members_above(threshold: Column) -> Column:
    return size(F.filter("members", lambda x: x > threshold))


def aggregate_cases(ensemble: DataFrame) -> DataFrame:
    """Aggregate each case's finite values into ``members``, ``n_members``, ``mean_value`` and sample ``variance``.

    Members are first pivoted into a fixed number of slots. This deduplicates rows and reduces each case to one or two
    rows before the shuffle, using a plain hash aggregation.
    """
    keys = [name for name in ensemble.columns if name not in ("member_no", "value")]
    slots_sql = ", ".join(
        f"max(value) FILTER (WHERE slot = {slot})" for slot in range(MEMBER_SLOTS)
    )
    return (
        ensemble.filter(is_finite("value"))
        .withColumn("slot", pmod("member_no", lit(MEMBER_SLOTS)))
        .groupBy(*keys, expr("member_no - slot"))
        .agg(expr(f"array({slots_sql}) AS members"))
        .groupBy(*keys)
        .agg(
            expr("sort_array(array_compact(flatten(collect_list(members)))) AS members")
        )
        .withColumn("n_members", size("members"))
        .withColumn(
            "mean_value",
            expr(f"members[0] + {_sum_members_sql('x - members[0]')} / n_members"),
        )
        .withColumn(
            "variance",
            expr(
                f"try_divide({_sum_members_sql('(x - mean_value) * (x - mean_value)')}, n_members - 1)"
            ),
        )
    )


def summarize(
    ensemble: DataFrame,
    percentiles: Mapping[str, float],
    thresholds: Mapping[str, float],
) -> DataFrame:
    """Compute each case's mean, ``spread``, named percentiles and, for variables with a threshold, ``p_exceed``."""
    threshold = look_up("short_name", thresholds)
    stat_cols = {
        "spread": sqrt("variance"),
        **{name: _percentile(quantile) for name, quantile in percentiles.items()},
        "p_exceed": when(
            isnotnull("_threshold"),
            _count_members_above(col("_threshold")) / col("n_members"),
        ),
    }
    summary = (
        aggregate_cases(ensemble)
        .withColumn("_threshold", threshold)
        .withColumns(stat_cols)
    )
    return summary.drop("members", "variance", "_threshold")


def join_cases_with_truth(
    ensemble: DataFrame, grid: DataFrame, field: Field
) -> DataFrame:
    """Run :func:`aggregate_cases` for one field and inner join the result to its ``truth`` from ``grid``."""
    return with_truth(
        aggregate_cases(ensemble.filter(field.matches()).drop(*FIELD_KEY)),
        select_field_values(grid, field),
    )


def scores(cases: DataFrame) -> DataFrame:
    """Compute the continuous ranked probability score (CRPS), ensemble mean RMSE and spread per ``step_h``.

    Members are sorted, so their mean pairwise distance is a rank-weighted sum, which avoids generating pairs.
    """
    members = cases.filter("n_members >= 2").select(
        "*", posexplode("members").alias("rank", "x")
    )
    n_cases = "count_if(rank = 0)"
    crps = "(abs(x - truth) - (x - truth) * (2 * rank + 1 - n_members) / n_members) / n_members"
    return members.groupBy("step_h").agg(
        expr(f"{n_cases} AS n_cases"),
        expr(f"sum({crps}) / {n_cases} AS crps"),
        expr("sqrt(avg(pow(mean_value - truth, 2)) FILTER (WHERE rank = 0)) AS rmse"),
        expr(
            f"sqrt(sum((x - mean_value) * (x - mean_value) / (n_members - 1)) / {n_cases}) AS spread"
        ),
    )


def rank_histogram(cases: DataFrame, n_members: int) -> DataFrame:
    """Count cases by ``step_h`` and number of members below the truth, excluding cases with missing members."""
    complete_cases = cases.filter(col("n_members") == n_members)
    rank_counts = complete_cases.groupBy(
        "step_h", expr("size(filter(members, x -> x < truth)) AS truth_rank")
    ).count()
    counts_by_lead = rank_counts.groupBy("step_h").agg(
        expr("map_from_entries(collect_list(struct(truth_rank, count))) AS counts"),
        F.sum("count").alias("total"),
    )
    all_ranks = counts_by_lead.withColumn(
        "truth_rank", expr(f"explode(sequence(0, {n_members}))")
    )
    histogram = all_ranks.withColumn(
        "n_cases", expr("coalesce(try_element_at(counts, truth_rank), 0)")
    )
    return histogram.selectExpr(
        "step_h", "truth_rank", "n_cases", "n_cases / total AS share"
    )


def reliability(cases: DataFrame, threshold: float, n_bins: int = 10) -> DataFrame:
    """Compute the mean probability and observed frequency of exceeding ``threshold`` per ``step_h`` and probability bin."""
    exceedances = cases.withColumn("n_above", _count_members_above(lit(threshold)))
    probability_bin = expr(
        f"int(least({n_bins} * n_above div n_members, {n_bins - 1})) AS chance_bin"
    )
    return exceedances.groupBy("step_h", probability_bin).agg(
        count("*").alias("n_cases"),
        expr("avg(n_above / n_members) AS mean_chance"),
        avg((col("truth") > threshold).cast("int")).alias("observed_share"),
    )

"""Verify forecasts against later analyses for the same valid time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import count, expr, month

from tallymill.functions.numeric import is_finite
from tallymill.functions.weather import valid_time
from tallymill.operators.forecast.fields import (
    FIELD_KEY,
    NODE_KEY,
    STEP_KEY,
    Field,
    select_field_values,
    filter_finite_values,
)

# Conventional anomaly correlation cutoff below which a forecast has no useful skill.
ACC_SKILL_THRESHOLD = 0.6


def with_truth(
    forecasts: DataFrame, values: DataFrame, keys: Sequence[str] = NODE_KEY
) -> DataFrame:
    """Add ``valid_time`` and ``truth``, the analysis (step 0) value at that time. Unmatched forecasts are dropped."""
    analyses = values.filter("step_h = 0").selectExpr(
        *keys, "run_time AS valid_time", "value AS truth"
    )
    return forecasts.withColumn("valid_time", valid_time()).join(
        analyses, [*keys, "valid_time"]
    )


def rmse_by_lead(grid: DataFrame) -> DataFrame:
    """Compute ``n_pairs`` and the root mean squared error per field and ``step_h``, pooled over runs and nodes."""
    values = filter_finite_values(grid)
    pairs = with_truth(values.filter("step_h > 0"), values, [*FIELD_KEY, *NODE_KEY])
    return pairs.groupBy(*FIELD_KEY, "step_h").agg(
        count("*").alias("n_pairs"),
        expr("sqrt(avg((value - truth) * (value - truth))) AS rmse"),
    )


def anomaly_correlation(
    grid: DataFrame, climatology: DataFrame, field: Field
) -> DataFrame:
    """Compute ``n_nodes`` and ``acc`` per run and step, plus ``first_poor_step``, the run's first step without useful skill.

    Anomalies are relative to the monthly climatology. The correlation is uncentred: no further mean is subtracted.
    """
    values = select_field_values(grid, field)
    normals = climatology.filter(field.matches() & is_finite("value")).selectExpr(
        *NODE_KEY, "month_no", "value AS normal"
    )
    pairs = with_truth(values.filter("step_h > 0"), values).withColumn(
        "month_no", month("valid_time")
    )
    anomalies = pairs.join(normals, [*NODE_KEY, "month_no"]).selectExpr(
        *STEP_KEY, "value - normal AS f", "truth - normal AS a"
    )
    scores = anomalies.groupBy(*STEP_KEY).agg(
        count("*").alias("n_nodes"),
        expr("try_divide(sum(f * a), sqrt(sum(f * f) * sum(a * a))) AS acc"),
    )
    first_poor_step = expr(f"min(if(acc < {ACC_SKILL_THRESHOLD}D, step_h, NULL))").over(
        Window.partitionBy("run_time")
    )
    return scores.withColumn("first_poor_step", first_poor_step)

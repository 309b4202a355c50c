"""Derived fields computed from the ``forecast_grid`` archive."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag

from tallymill.functions.weather import FREEZING_POINT_K, valid_time
from tallymill.operators.custom import apply_vectorized_udf
from tallymill.operators.forecast import fields
from tallymill.operators.forecast.cells import regrid
from tallymill.operators.forecast.fields import (
    FIELD_KEY,
    NODE_KEY,
    STEP_KEY,
    select_field_values,
    pivot_fields,
)
from tallymill.sources.tables import read_table

# The gas constant and heat capacity of dry air in J/(kg K), the latent heat of condensation in J/kg, and the ratio
# of the molar masses of water and air.
GAS_CONSTANT = 287
SPECIFIC_HEAT_CAPACITY = 1004
LATENT_HEAT = 2_500_000
MASS_RATIO = 0.622

# Valid range of the initial parcel temperature and search interval for the lifted temperature, in K.
START_RANGE_K = (150, 330)
LIFTED_RANGE_K = (100, 330)
BISECTION_ITERATIONS = 40


def _saturated_theta_e(kelvin: np.ndarray, pressure_hpa: float) -> np.ndarray:
    """Compute the equivalent potential temperature of saturated air, using the vapour pressure of Bolton (1980)."""
    vapour_pressure = 6.112 * np.exp(
        17.67 * (kelvin - FREEZING_POINT_K) / (kelvin - 29.65)
    )
    mixing_ratio = MASS_RATIO * vapour_pressure / (pressure_hpa - vapour_pressure)
    dry_theta = kelvin * (1000 / pressure_hpa) ** (
        GAS_CONSTANT / SPECIFIC_HEAT_CAPACITY
    )
    return dry_theta * np.exp(
        LATENT_HEAT * mixing_ratio / (SPECIFIC_HEAT_CAPACITY * kelvin)
    )


def _lift_parcel_to_500(rows: pd.DataFrame) -> pd.Series:
    """Find the 500 hPa temperature that conserves the theta-e of ``t850``, by bisection as theta-e is monotonic."""
    theta_e = _saturated_theta_e(rows["t850"].clip(*START_RANGE_K).to_numpy(), 850)
    low, high = (np.full(len(rows), float(bound)) for bound in LIFTED_RANGE_K)
    for _ in range(BISECTION_ITERATIONS):
        too_warm = _saturated_theta_e(mid := (low + high) / 2, 500) > theta_e
        low = np.where(too_warm, low, mid)
        high = np.where(too_warm, mid, high)
    return pd.Series((low + high) / 2, rows.index).where(
        rows["t850"].between(*START_RANGE_K)
    )


def forecast_parcel_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 850 to 500 hPa lifted index of a saturated parcel, negative if it is warmer than its environment."""
    grid = read_table(spark, data_dir, "forecast_grid")
    temperatures = pivot_fields(
        grid, t850=fields.TEMPERATURE_850, t500=fields.TEMPERATURE_500
    ).dropna()
    parcels = temperatures.withColumn(
        "parcel_k",
        apply_vectorized_udf(_lift_parcel_to_500, ["t850"], returns="double"),
    )
    return parcels.selectExpr(
        *STEP_KEY, *NODE_KEY, "parcel_k", "t500 - parcel_k AS lifted_index"
    )


def forecast_rain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rain amount and rate between consecutive steps at each node from the run's cumulative totals."""
    series_key = ["run_time", *NODE_KEY]
    totals = select_field_values(
        read_table(spark, data_dir, "forecast_grid").where("step_h > 0"),
        fields.TOTAL_PRECIPITATION,
        series_key,
    )
    step_window = Window.partitionBy(*series_key).orderBy("step_h")
    lag_columns = {
        "from_step_h": lag("step_h", 1, 0).over(step_window),
        "before": lag("value", 1, 0.0).over(step_window),
    }
    rain_exprs = expr("value - before AS rain_mm"), expr(
        "(value - before) / (step_h - from_step_h) AS rate_mm_h"
    )
    return totals.withColumns(lag_columns).select(
        *STEP_KEY, *NODE_KEY, "from_step_h", valid_time(), *rain_exprs
    )


def forecast_regrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrid all fields to 0.1 degrees by bilinear interpolation, for comparison with a model on that grid."""
    nodes = regrid(
        read_table(spark, data_dir, "forecast_grid"),
        [*STEP_KEY, *FIELD_KEY],
        per_degree=10,
    )
    return nodes.withColumnsRenamed(
        {"lat_index": "lat_tenths", "lon_index": "lon_tenths"}
    )

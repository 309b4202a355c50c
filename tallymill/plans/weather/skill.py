"""Skill scores for deterministic and ensemble forecasts, verified against later analyses."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.forecast import ensemble, verification
from tallymill.operators.forecast.fields import HEIGHT_500, TEMPERATURE_2M
from tallymill.sources.tables import read_table

# Thresholds for ensemble exceedance probabilities: 25 degrees Celsius and 50 mm of rain.
THRESHOLDS = {"2t": 298.15, "tp": 50.0}
FAN_PERCENTILES = {"p05": 0.05, "p25": 0.25, "p75": 0.75, "p95": 0.95}
NORTHERN_EXTRATROPICS = "lat BETWEEN 20 AND 80"


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forecast RMSE per field and lead time."""
    return verification.rmse_by_lead(read_table(spark, data_dir, "forecast_grid"))


def forecast_anomaly_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 500 hPa height anomaly correlation over 20-80°N, and each run's first step without skill."""
    grid, climatology = (
        read_table(spark, data_dir, name) for name in ("forecast_grid", "climatology")
    )
    return verification.anomaly_correlation(
        grid.filter(NORTHERN_EXTRATROPICS), climatology, HEIGHT_500
    )


def ensemble_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ensemble mean, spread, fan-chart percentiles and exceedance probability."""
    return ensemble.summarize(
        read_table(spark, data_dir, "ensemble_grid"), FAN_PERCENTILES, THRESHOLDS
    )


def _load_temperature_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    members, grid = (
        read_table(spark, data_dir, name) for name in ("ensemble_grid", "forecast_grid")
    )
    return ensemble.join_cases_with_truth(members, grid, TEMPERATURE_2M)


def ensemble_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ranked probability score, ensemble mean error and spread of 2 m temperature per lead time."""
    return ensemble.scores(_load_temperature_cases(spark, data_dir))


def ensemble_rank_histogram(
    spark: SparkSession, data_dir: str, n_members: int = 31
) -> DataFrame:
    """Compute the rank histogram of 2 m temperature. A calibrated ensemble gives a flat histogram."""
    return ensemble.rank_histogram(_load_temperature_cases(spark, data_dir), n_members)


def ensemble_reliability(
    spark: SparkSession, data_dir: str, threshold_k: float = THRESHOLDS["2t"]
) -> DataFrame:
    """Compare the forecast probability of 2 m temperature exceeding a threshold with the observed frequency."""
    return ensemble.reliability(_load_temperature_cases(spark, data_dir), threshold_k)

"""Jobs over ``taxi_trips``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, count, desc, expr, try_divide

from tallymill.execution import run_concurrently
from tallymill.functions.numeric import clip, finite_or_null, safe_percentage
from tallymill.operators.custom import apply_vectorized_udf
from tallymill.operators.moments import standardize
from tallymill.operators.profiling import frequent_values, numeric_profile
from tallymill.operators.ranking import top_k
from tallymill.operators.sketches.reservoir import sample_rows
from tallymill.operators.sketches.tdigest import TDigest
from tallymill.sources import files
from tallymill.sources.parquet import filter_by_conditions, write_parquet
from tallymill.sources.reports import write_markdown
from tallymill.sources.stored_table import resolve_output_table
from tallymill.sources.tables import read_table
from tallymill.sources.versions import job_folder

MEASURED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
CODED_COLUMNS = (
    "vendor_code",
    "rate_code",
    "store_and_fwd_flag",
    "pickup_zone",
    "dropoff_zone",
    "payment_type",
)
Z_SCORE_NAMES = {
    "trip_distance": "distance_z",
    "fare_amount": "fare_z",
    "total_amount": "total_z",
}
PREVIEW_ROWS = 5


def taxi_zone_mean_fare(
    spark: SparkSession,
    data_dir: str,
    min_miles: float = 2.0,
    output: str | None = None,
) -> DataFrame:
    """Return the mean fare per pickup zone for trips longer than ``min_miles``.

    Writes the top five zones by mean fare to ``dearest_zones`` and the input row and column counts to ``metrics.json``.
    """
    trips = read_table(spark, data_dir, "taxi_trips")
    long_trips = filter_by_conditions(
        trips, [("trip_distance", ">", min_miles)]
    ).groupBy("pickup_zone")
    zone_fares = long_trips.agg(
        count("*").alias("n_trips"),
        avg(finite_or_null("fare_amount")).alias("mean_fare"),
    )
    top_zones = top_k(
        zone_fares.where("mean_fare IS NOT NULL"),
        [desc("mean_fare"), "pickup_zone"],
        PREVIEW_ROWS,
    )
    with job_folder(spark, output, "zone-fares") as folder:
        n_rows, _ = run_concurrently(
            spark,
            trips.count,
            lambda: write_parquet(top_zones, f"{folder}/dearest_zones"),
        )
        files.write_json(
            spark,
            f"{folder}/metrics.json",
            {"rows": n_rows, "columns": len(trips.columns)},
        )
    return zone_fares


def taxi_tip_percentage(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each tip as a percentage of the trip total (0 if undefined). Write the first five trips to ``preview``."""
    amounts = read_table(spark, data_dir, "taxi_trips").select(
        "trip_id", "fare_amount", "tip_amount", "total_amount"
    )
    tips = amounts.withColumn(
        "tip_percentage", safe_percentage("tip_amount", "total_amount")
    )
    with job_folder(spark, output, "tip-percentages") as folder:
        write_parquet(tips.orderBy("trip_id").limit(PREVIEW_ROWS), f"{folder}/preview")
    return tips


def taxi_profile(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MEASURED_COLUMNS,
    sample_size: int = 100,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Profile the numeric columns: missing values, distinct count, range and moments.

    The output contains the profile as ``profile.md`` and a uniform ``sample`` of trips.
    """
    trips = read_table(spark, data_dir, "taxi_trips")
    sample = sample_rows(trips, "trip_id", sample_size, seed)
    with job_folder(spark, output, "trip-profile") as folder:
        profile, _ = run_concurrently(
            spark,
            numeric_profile(trips, columns).toArrow,
            lambda: write_parquet(sample, f"{folder}/sample"),
        )
        profile = profile.take(
            [profile["column_name"].to_pylist().index(name) for name in columns]
        )
        write_markdown(
            spark, f"{folder}/profile.md", {"Numeric columns": profile.to_pylist()}
        )
    return spark.createDataFrame(profile)


def taxi_frequent_values(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = CODED_COLUMNS,
    k: int = 10,
) -> DataFrame:
    """Return the most frequent values and the missing value count of each categorical column."""
    return frequent_values(read_table(spark, data_dir, "taxi_trips"), columns, k)


def taxi_zscores(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = tuple(Z_SCORE_NAMES)
) -> DataFrame:
    """Compute z-scores of numeric columns using their table-wide mean and population standard deviation."""
    z_score_columns = {
        Z_SCORE_NAMES.get(column, f"{column}_z"): column for column in columns
    }
    return standardize(
        read_table(spark, data_dir, "taxi_trips"), z_score_columns
    ).select("trip_id", *z_score_columns)


def taxi_clipped_score(
    spark: SparkSession,
    data_dir: str,
    lower: float | None = None,
    upper: float | None = 10.0,
    formula: Column | Callable | None = None,
) -> DataFrame:
    """Score each trip as ``(2 * distance + tip) / (passengers + 1)``, clipped to optional bounds.

    ``formula`` overrides the score with a column expression or a function over a pandas batch of those three columns.
    """
    if formula is None:
        weighted_sum = finite_or_null("trip_distance") * 2 + finite_or_null(
            "tip_amount"
        )
        formula = try_divide(weighted_sum, expr("passenger_count + 1D"))
    elif not isinstance(formula, Column):
        formula = apply_vectorized_udf(
            formula, ["trip_distance", "tip_amount", "passenger_count"]
        )
    scores = read_table(spark, data_dir, "taxi_trips").select(
        "trip_id", formula.alias("score")
    )
    return scores.withColumn("score", clip("score", lower, upper))


def tdigest_trip_totals(
    spark: SparkSession,
    data_dir: str,
    compression: float = 100.0,
    output: str | None = None,
) -> DataFrame:
    """Build and save a t-digest of trip totals per payment type, and return the centroids."""
    digests = TDigest.build(
        read_table(spark, data_dir, "taxi_trips"),
        "total_amount",
        compression,
        by=["payment_type"],
    )
    return digests.save(resolve_output_table(spark, output, "trip-digests")).centroids()

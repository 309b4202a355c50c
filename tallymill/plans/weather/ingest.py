"""Jobs that ingest the forecast feed into grid tables and catalog their contents."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallymill.execution import run_concurrently
from tallymill.functions.weather import signed_longitude, valid_time
from tallymill.operators.forecast import fields
from tallymill.operators.forecast.archive import ForecastArchive, extract_region
from tallymill.operators.forecast.fields import GRID_KEY, BoundingBox
from tallymill.operators.forecast.messages import get_rejected_messages
from tallymill.sources import files
from tallymill.sources.parquet import read_parquet, write_if_absent
from tallymill.sources.tables import read_table
from tallymill.sources.versions import resolve_output_path

# Regional extract settings: the Iberian Peninsula with a margin, and the steps, variables and levels its charts use.
IBERIA = BoundingBox(south=34, north=46, west=-15, east=10)
EXTRACT_STEPS = (0, 6, 12, 18, 24)
EXTRACT_VARIABLES = ("t", "2t", "u", "v", "gh", "prmsl", "tp")
EXTRACT_LEVELS = """level_type = 'isobaricInhPa' AND level IN (500, 850)
    OR level_type = 'heightAboveGround' AND level = 2
    OR level_type IN ('meanSea', 'surface')"""
RUN_HOURS = (0, 6, 12, 18)


def _matches_run(run_date: str, run_hour: int) -> Column:
    if run_hour not in RUN_HOURS:
        raise ValueError(f"runs start at the hours {RUN_HOURS}")
    return expr(
        f"run_time = TIMESTAMP_NTZ '{date.fromisoformat(run_date)} {run_hour:02d}:00:00'"
    )


def forecast_region_extract(
    spark: SparkSession,
    data_dir: str,
    run_date: str | None = None,
    run_hour: int = 0,
    box: Sequence[float] = IBERIA,
    steps: Sequence[int] = EXTRACT_STEPS,
    output: str | None = None,
) -> DataFrame:
    """Write a region's chart fields from the feed to ``region`` by run and step; invalid messages go to ``quarantine``.

    ``box`` is (south, north, west, east). ``run_date`` and ``run_hour`` limit the job to one run. Steps already in the
    output are skipped. The job fails if the output was created with a different ``box`` or ``steps``.
    """
    messages = read_table(spark, data_dir, "forecast_messages")
    if run_date:
        messages = messages.filter(_matches_run(run_date, run_hour))
    steps_sql = ", ".join(f"{step:d}" for step in sorted(steps))
    predicate = f"step_h IN ({steps_sql or 'NULL'}) AND short_name IN {EXTRACT_VARIABLES} AND ({EXTRACT_LEVELS})"
    output = resolve_output_path(spark, output, "region-extract")
    region, _ = run_concurrently(
        spark,
        lambda: extract_region(
            messages, f"{output}/region", BoundingBox(*box), predicate
        ),
        lambda: _quarantine_messages(messages, output),
    )
    return region


def _quarantine_messages(messages: DataFrame, output: str) -> None:
    """Append rejected messages that are not yet quarantined as a new partition, so reruns are idempotent."""
    spark = messages.sparkSession
    path = f"{output}/quarantine"
    rejected = get_rejected_messages(messages)
    if n_loads := len(files.glob_paths(spark, path, "load_no=*")):
        rejected = rejected.join(
            read_parquet(spark, path, rejected.schema), "message_id", "left_anti"
        )
    if not n_loads or not rejected.isEmpty():
        write_if_absent(rejected, f"{path}/load_no={n_loads}")


def forecast_archive_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into ``archive``, a stored copy of the grid table; invalid messages go to ``quarantine``."""
    messages = read_table(spark, data_dir, "forecast_messages")
    output = resolve_output_path(spark, output, "forecast-archive")
    archive = ForecastArchive(spark, f"{output}/archive")
    grid = read_table(spark, data_dir, "forecast_grid")
    run_concurrently(
        spark,
        lambda: archive.seed(grid),
        lambda: _quarantine_messages(messages, output),
    )
    archive.catch_up(messages)
    return archive.read().select(*GRID_KEY, valid_time(), "value", "message_id")


def forecast_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the runs, fields and steps in the archive, reporting missing values and duplicate loads."""
    return fields.build_catalog(read_table(spark, data_dir, "forecast_grid"))


def forecast_convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the archive to display units, with valid times and longitudes from -180 to 180."""
    grid = fields.convert_units(read_table(spark, data_dir, "forecast_grid").distinct())
    return grid.withColumn("lon", signed_longitude()).select(
        *GRID_KEY, valid_time(), "converted", "unit", "fahrenheit"
    )

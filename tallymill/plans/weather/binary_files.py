"""Jobs that index and decode a directory of GRIB2 files.

Each job writes ``index`` (all fields, for selective reads), ``files`` (size, message count and unparsed bytes per
file) and ``metrics.json`` (counts of unreadable data). Overlapping fields are deduplicated by keeping the last
value, ordered by file name and then by offset.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, isnull

from tallymill.execution import ScratchTable, run_concurrently
from tallymill.functions.weather import celsius
from tallymill.operators.forecast import fields
from tallymill.operators.forecast.fields import FIELD_KEY, NODE_KEY, STEP_KEY
from tallymill.sources import files, grib
from tallymill.sources.parquet import write_and_read_back
from tallymill.sources.versions import job_folder

# Short names of the variables supported by the archive.
ARCHIVE_NAMES = ("t", "2t", "r", "tp", "u", "v", "prmsl", "z", "gh")

_LATEST_VALUE_EXPR = "max_by(value, struct(file, offset))"


def _stored_index(
    spark: SparkSession, grib_dir: str, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    index = write_and_read_back(
        grib.index_grib(spark, grib_dir, names), f"{folder}/index"
    )
    audit, problem_counts = run_concurrently(
        spark,
        lambda: write_and_read_back(
            grib.audit_files(index, grib_dir), f"{folder}/files"
        ),
        lambda: dict(
            index.filter("problem IS NOT NULL").groupBy("problem").count().collect()
        ),
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in audit.columns[1:]
    ]
    metrics = audit.agg(count("*").alias("n_files"), *sum_exprs).first().asDict() | {
        "problems": problem_counts
    }
    files.write_json(spark, f"{folder}/metrics.json", metrics)
    if problem_counts:
        warnings.warn(
            f"not everything under {grib_dir} can be read: {problem_counts}",
            RuntimeWarning,
            stacklevel=3,
        )
    return index


def index_forecast_files(
    spark: SparkSession,
    grib_dir: str,
    names: Sequence[str] = ARCHIVE_NAMES,
    output: str | None = None,
) -> DataFrame:
    """Index the metadata and location of each message, reading only the headers.

    A message is readable if its variable is among ``names`` and its grid and packing are supported.
    """
    with job_folder(spark, output, "grib-index") as folder:
        messages = _stored_index(spark, grib_dir, folder, names).filter(
            "n_bytes IS NOT NULL"
        )
    return messages.selectExpr(
        *(
            "file",
            "offset AS byte_offset",
            "n_bytes",
            *STEP_KEY,
            "member_no",
            *FIELD_KEY,
        ),
        *(
            "try_cast(n_lat AS int)",
            "try_cast(n_lon AS int)",
            "packing",
            "problem IS NULL AS is_readable",
        ),
    )


def decode_forecast_files(
    spark: SparkSession,
    grib_dir: str,
    short_names: Sequence[str] = (),
    level_types: Sequence[str] = (),
    levels: Sequence[int] = (),
    output: str | None = None,
) -> DataFrame:
    """Decode all fields, or selected variables and levels, into grid rows; ``member_no`` is null outside ensembles."""
    with job_folder(spark, output, "grib-index") as folder:
        index = _stored_index(spark, grib_dir, folder)
    for column, allowed_values in zip(FIELD_KEY, (short_names, level_types, levels)):
        index = (
            index.filter(col(column).isin(list(allowed_values)))
            if allowed_values
            else index
        )
    return (
        grib.decode_grib(index)
        .groupBy(*STEP_KEY, "member_no", *FIELD_KEY, *NODE_KEY)
        .agg(expr(f"{_LATEST_VALUE_EXPR} AS value"))
    )


def report_forecast_runs(
    spark: SparkSession, grib_dir: str, output: str | None = None
) -> DataFrame:
    """Report each run's min and max per-node mean 500 hPa temperature and its mean 850 to 500 hPa thickness.

    Only the three required fields are decoded, and ensemble members are excluded. Also writes ``node_means``,
    ``thickness`` and ``report`` to the output directory.
    """
    required_fields = {
        "kelvin": fields.TEMPERATURE_500,
        "top": fields.HEIGHT_500,
        "bottom": fields.HEIGHT_850,
    }
    with job_folder(spark, output, "run-report") as folder:
        index = _stored_index(spark, grib_dir, folder, ARCHIVE_NAMES)
        decoded = grib.decode_grib(
            index.filter(
                isnull("member_no")
                & fields.matches_any_field(*required_fields.values())
            )
        )
        latest_exprs = [
            expr(f"{_LATEST_VALUE_EXPR} FILTER (WHERE {field.condition()}) AS {name}")
            for name, field in required_fields.items()
        ]
        nodes = ScratchTable(
            decoded.groupBy(*STEP_KEY, *NODE_KEY)
            .agg(*latest_exprs)
            .dropna("all", subset=list(required_fields))
        )
        node_means = (
            nodes.rows.groupBy("run_time", *NODE_KEY)
            .agg(celsius(avg("kelvin")).alias("mean_c"))
            .dropna()
        )
        layers = nodes.rows.selectExpr(
            *STEP_KEY, *NODE_KEY, "top - bottom AS thickness_m"
        )
        node_means, _ = run_concurrently(
            spark,
            lambda: write_and_read_back(node_means, f"{folder}/node_means"),
            lambda: write_and_read_back(layers.dropna(), f"{folder}/thickness"),
        )
        report = (
            layers.unionByName(node_means, allowMissingColumns=True)
            .groupBy("run_time")
            .agg(
                count_distinct("step_h").alias("n_steps"),
                count("mean_c").alias("n_nodes"),
                F.min("mean_c").alias("min_mean_c"),
                F.max("mean_c").alias("max_mean_c"),
                count("thickness_m").alias("n_layers"),
                avg("thickness_m").alias("mean_thickness_m"),
            )
        )
        saved_report = write_and_read_back(report, f"{folder}/report")
    nodes.release()
    return saved_report

"""Command-line interface: ``python -m tallymill JOB ...`` runs a built-in job.

Job parameters are exposed as command-line arguments. Lists and mappings are passed as JSON.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.activity import estimates, statistics
from tallymill.plans.corpus import word_counts
from tallymill.plans.kernels import features, regression, similarity
from tallymill.plans.retail import column_types, purchases, sales
from tallymill.plans.storage import exports, load_tests, shop_orders
from tallymill.plans.streams import live_tables, running_summaries
from tallymill.plans.taxi import trips
from tallymill.plans.weather import binary_files, charts, derived, ingest, skill
from tallymill.sources.parquet import write_parquet

_JOB_MODULES = (
    *(shop_orders, exports, load_tests),
    *(sales, purchases, column_types, trips, word_counts),
    *(statistics, estimates, running_summaries, live_tables),
    *(similarity, features, regression),
    *(ingest, binary_files, derived, charts, skill),
)

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_JOB_MODULES)


def _get_arg_converter(annotation: Any) -> Callable[[str], Any] | None:
    """Return the argparse type converter for an annotation, or None if the parameter accepts a callable."""
    arg_types = (
        get_args(annotation) if isinstance(annotation, UnionType) else [annotation]
    )
    if Callable in arg_types:
        return None
    return arg_types[0] if arg_types[0] in (str, int, float) else json.loads


def build_parser(jobs: JobRegistry = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallymill", description="Run one of the ready-made Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if (converter := _get_arg_converter(parameter.annotation)) is None:
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, type=converter)
            else:
                flag = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder instead of showing it",
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: JobRegistry = JOBS) -> None:
    """Run the job named in ``argv`` using the ``spark-submit`` session or a default one."""
    args = vars(build_parser(jobs).parse_args(argv))
    name = args.pop("job")
    output_path = args.pop("save")
    spark = (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(f"tallymill {name}").getOrCreate()
    )
    result = jobs[name](spark, **args)
    if output_path:
        write_parquet(result, output_path)
    else:
        result.show(truncate=60)

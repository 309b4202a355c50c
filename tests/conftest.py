"""Shared pytest fixtures, including the Spark session."""

from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import spark_partition_id

from tallymill.operators import ordering
from tallymill.operators.forecast.messages import newest
from tallymill.sources.tables import SCHEMAS
from tests.awkward_tables import to_arrow_table, write_edge_case_tables, write_table
from tests.support import data_dir, collect_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession in a time zone with daylight saving, to expose time zone dependencies."""
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tallymill tests")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def tiny_blocks(monkeypatch):
    """Split even a few dozen rows into many blocks, so that small tests exercise block boundaries."""
    monkeypatch.setattr(ordering, "MIN_TASK_ROWS", 1)
    monkeypatch.setattr(ordering, "TARGET_TASK_ROWS", 25)


@pytest.fixture
def tiny_forecast_tasks(monkeypatch):
    """Set the task size to 200 forecast values, so that a few thousand values need more tasks than there are cores."""
    for module in ("archive", "messages"):
        monkeypatch.setattr(
            f"tallymill.operators.forecast.{module}.VALUES_PER_TASK", 200, raising=False
        )


@pytest.fixture
def forecast_task_rows(monkeypatch, tiny_forecast_tasks):
    """Return two lists recording partition row counts before and after the archive selects each node's latest value."""
    sizes_before, sizes_after = [], []

    def record_partition_sizes(input_df):
        latest_df = newest(input_df)
        for sizes, df in ((sizes_before, input_df), (sizes_after, latest_df)):
            sizes.extend(
                Counter(collect_rows(df.select(spark_partition_id()))).values()
            )
        return latest_df

    monkeypatch.setattr(
        "tallymill.operators.forecast.archive.newest", record_partition_sizes
    )
    return sizes_before, sizes_after


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small input tables covering edge cases."""
    base_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(base_dir)
    return str(base_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory of empty input tables."""
    base_dir = tmp_path_factory.mktemp("empty")
    for table_name in SCHEMAS:
        write_table(base_dir, table_name, [])
    return str(base_dir)


@pytest.fixture(scope="session")
def shared_dir():
    """Return a directory of realistic input tables."""
    return data_dir("sf0.01")


@pytest.fixture(params=["shared_dir", "awkward_dir"])
def tables_dir(request):
    """Parametrize a test over the realistic and the edge-case table directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(
        to_arrow_table(rows, schema), schema
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark session config, and restore the original values after the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)

"""Input readers and default parameters for the kernel jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.numeric import is_finite
from tallymill.functions.vectors import is_valid_vector
from tallymill.sources.tables import read_table

DIMENSION = 10
BANDWIDTH = 3.0
PENALTY = 0.01
LANDMARKS = 100
FEATURES = 500
SEED = 42


def read_valid_points(
    spark: SparkSession, data_dir: str, table_name: str = "kernel_points"
) -> DataFrame:
    """Read the points whose vector has exactly ``DIMENSION`` elements, all finite."""
    return read_table(spark, data_dir, table_name).filter(
        is_valid_vector("vec", DIMENSION)
    )


def read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid points that have a finite label."""
    return read_valid_points(spark, data_dir).filter(is_finite("y"))

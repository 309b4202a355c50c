"""Exact and approximate kernel values for given pairs of points."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, sqrt, try_divide

from tallymill.execution import repartition_if_small
from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.vectors import gaussian_kernel, squared_distance
from tallymill.operators.joins import lookup_join, add_placeholder_rows
from tallymill.operators.kernels.arrays import apply_in_chunks, to_list_array, to_matrix
from tallymill.operators.kernels.feature_maps import FeatureMap


def with_partner_vector(
    points: DataFrame, partners: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``partner_vec`` by looking up ``paired_id`` in ``partners``. Any number of points may share a partner."""
    return lookup_join(
        points,
        partners.selectExpr("point_id AS paired_id", "vec AS partner_vec"),
        "paired_id",
        how,
    )


def compute_exact_kernels(
    points: DataFrame, bandwidth: float, dimension: int | None = None
) -> DataFrame:
    """Join each point to its partner, adding ``partner_vec`` and ``exact_kernel``. Unmatched points are dropped."""
    pairs = with_partner_vector(
        repartition_if_small(points.select("point_id", "paired_id", "vec")), points
    )
    return pairs.withColumn(
        "exact_kernel",
        gaussian_kernel(squared_distance("vec", "partner_vec", dimension), bandwidth),
    )


def approximate_kernels(
    spark: SparkSession,
    feature_maps: Sequence[FeatureMap],
    left: str = "vec",
    right: str = "partner_vec",
) -> Column:
    """Return an array column with the dot product of two vector columns' features under each feature map.

    Features are much wider than the vectors, so they are computed after the join and never shuffled.
    """
    broadcast_maps = spark.sparkContext.broadcast(cloudpickle.dumps(list(feature_maps)))

    @arrow_udf("array<double>")
    def approximate(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_maps = cloudpickle.loads(broadcast_maps.value)
        for batch in batches:
            matrices = [to_matrix(vectors) for vectors in batch]
            yield to_list_array(
                np.column_stack(
                    [
                        apply_in_chunks(feature_map.paired_kernel, *matrices)
                        for feature_map in local_maps
                    ]
                )
            )

    return approximate(left, right)


def relative_error(exact: ColumnOrName, approximate: ColumnOrName) -> Column:
    """Return an aggregate expression for the Frobenius norm of the differences divided by that of the exact values."""
    exact = as_column(exact)
    difference = as_column(approximate) - exact
    return sqrt(try_divide(F.sum(difference * difference), F.sum(exact * exact)))


def approximation_errors(
    pairs: DataFrame, feature_maps: Sequence[FeatureMap]
) -> DataFrame:
    """Compute ``n_pairs`` and relative ``error`` per ``map_no`` in one pass over :func:`compute_exact_kernels` output."""
    values = pairs.select(
        "exact_kernel",
        approximate_kernels(pairs.sparkSession, feature_maps).alias("kernels"),
    )
    # With a plain explode, Spark would infer a "not empty" filter and recompute every kernel to evaluate it.
    kernels = values.selectExpr(
        "exact_kernel", "posexplode_outer(kernels) AS (map_no, kernel)"
    )
    per_map = add_placeholder_rows(kernels, "map_no", len(feature_maps)).groupBy(
        "map_no"
    )
    return per_map.agg(
        count("kernel").alias("n_pairs"),
        relative_error("exact_kernel", "kernel").alias("error"),
    )

"""Exact kernel values and accuracy reports for kernel approximations."""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, sqrt, stddev_pop, when

from tallymill.functions.columns import literal_at
from tallymill.functions.vectors import (
    gaussian_kernel,
    is_valid_vector,
    squared_distance,
)
from tallymill.operators.custom import aggregate_batches
from tallymill.operators.kernels.bandwidth import median_bandwidth
from tallymill.operators.kernels.budget import search_budgets
from tallymill.operators.kernels.feature_maps import (
    FOURIER_METHODS,
    FeatureMap,
    NystromMap,
)
from tallymill.operators.kernels.gram import cross_kernel, kernel_matrix
from tallymill.operators.kernels.landmarks import landmark_matrix
from tallymill.operators.kernels.pairs import (
    approximate_kernels,
    approximation_errors,
    compute_exact_kernels,
    with_partner_vector,
)
from tallymill.plans.kernels.points import (
    BANDWIDTH,
    DIMENSION,
    LANDMARKS,
    SEED,
    read_valid_points,
)
from tallymill.sources.parquet import write_and_read_back
from tallymill.sources.tables import read_table
from tallymill.sources.versions import job_folder

METHODS = (*FOURIER_METHODS, "nystrom")


def pair_distance_similarity(
    spark: SparkSession, data_dir: str, bandwidth: float = BANDWIDTH
) -> DataFrame:
    """Compute Euclidean distance and Gaussian similarity for each point pair, or null if either vector is invalid."""
    points = read_table(spark, data_dir, "kernel_points")
    points = points.select(
        "point_id",
        "paired_id",
        when(is_valid_vector("vec", DIMENSION), F.col("vec")).alias("vec"),
    )
    pairs = with_partner_vector(points, points, "left").withColumn(
        "squared", squared_distance("vec", "partner_vec", DIMENSION)
    )
    similarity = gaussian_kernel("squared", bandwidth).alias("similarity")
    return pairs.select(
        "point_id", "paired_id", sqrt("squared").alias("distance"), similarity
    )


def kernel_gram_matrix(
    spark: SparkSession, data_dir: str, bandwidth: float = BANDWIDTH
) -> DataFrame:
    """Return the upper triangle of each dataset's kernel matrix in long format."""
    return kernel_matrix(
        read_valid_points(spark, data_dir), bandwidth, dimension=DIMENSION
    )


def kernel_between_tables(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    bandwidth: float = BANDWIDTH,
    dimension: int = DIMENSION,
    output: str | None = None,
) -> DataFrame:
    """Compute the exact kernel between valid points in two Parquet tables of IDs and vectors; save it as ``kernel``."""
    left, right = (
        spark.read.parquet(path).where(is_valid_vector("vec", dimension))
        for path in (left_path, right_path)
    )
    with job_folder(spark, output, "cross-kernel") as folder:
        return write_and_read_back(
            cross_kernel(left, right, bandwidth, dimension), f"{folder}/kernel"
        )


def left_right_kernel(
    spark: SparkSession, data_dir: str, bandwidth: float = BANDWIDTH
) -> DataFrame:
    """Return pairwise kernel values between the valid points of ``left_points`` and ``right_points`` in long format."""
    left, right = (
        read_valid_points(spark, data_dir, name)
        for name in ("left_points", "right_points")
    )
    return cross_kernel(left, right, bandwidth, DIMENSION)


def kernel_spectrum(
    spark: SparkSession,
    data_dir: str,
    bandwidth: float = BANDWIDTH,
    n_landmarks: int = LANDMARKS,
) -> DataFrame:
    """Compute the eigenvalues of the whole table's approximate kernel matrix and their cumulative share of the trace.

    The matrix is ``Z @ Z.T`` for the Nystrom features ``Z``. It has the same nonzero eigenvalues as the smaller
    ``Z.T @ Z``, which is summed over batches of points.
    """
    points = read_valid_points(spark, data_dir)
    nystrom = NystromMap.on(landmark_matrix(points, n_landmarks), bandwidth)

    def compute_moments(batch: pd.DataFrame) -> pd.DataFrame:
        features, (row, col) = nystrom.transform(
            np.stack(batch["vec"])
        ), np.tril_indices(nystrom.width)
        return pd.DataFrame(
            {
                "row": row,
                "col": col,
                "total": (features.T @ features)[row, col],
                "n": len(batch),
            }
        )

    sums = aggregate_batches(
        points.select("vec"),
        compute_moments,
        "row int, col int, total double, n bigint",
        ["row", "col"],
    )
    row, col, total, n_points = (column.to_numpy() for column in sums.toArrow())
    lower = np.zeros((nystrom.width, nystrom.width))
    lower[row, col] = total
    eigvals = np.linalg.eigvalsh(lower)[::-1].clip(min=0)
    ranks = np.arange(1, nystrom.width + 1, dtype=np.int32)
    trace_ratios = np.minimum(eigvals.cumsum() / n_points.max(initial=1), 1)
    return spark.createDataFrame(
        pa.table(
            {"place": ranks, "eigenvalue": eigvals, "captured_share": trace_ratios}
        )
    )


def kernel_median_bandwidth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the kernel bandwidth from the median distance between points (the median heuristic)."""
    return median_bandwidth(read_valid_points(spark, data_dir), DIMENSION)


def kernel_budget_search(
    spark: SparkSession,
    data_dir: str,
    bandwidth: float = BANDWIDTH,
    tolerance: float = 0.1,
) -> DataFrame:
    """For each dataset, double the landmark count until the relative approximation error is below ``tolerance``."""
    return search_budgets(read_valid_points(spark, data_dir), bandwidth, tolerance)


def pair_kernel_approximations(
    spark: SparkSession,
    data_dir: str,
    bandwidth: float = BANDWIDTH,
    n_features: int = 2000,
    n_landmarks: int = LANDMARKS,
    seed: int = SEED,
) -> DataFrame:
    """Return the exact kernel value and its three approximations for each point pair."""
    points = read_valid_points(spark, data_dir)
    feature_maps = [
        factory(n_features, DIMENSION, bandwidth, seed)
        for factory in FOURIER_METHODS.values()
    ]
    feature_maps.append(
        NystromMap.on(landmark_matrix(points, n_landmarks, "random", seed), bandwidth)
    )
    pairs = compute_exact_kernels(points, bandwidth, DIMENSION).withColumn(
        "kernels", approximate_kernels(spark, feature_maps)
    )
    approximations = [
        f"kernels[{index}] AS {method}_kernel" for index, method in enumerate(METHODS)
    ]
    return pairs.selectExpr("point_id", "paired_id", "exact_kernel", *approximations)


def kernel_method_report(
    spark: SparkSession,
    data_dir: str,
    bandwidth: float = BANDWIDTH,
    budgets: Sequence[int] = (50, 100, 500),
    n_seeds: int = 5,
) -> DataFrame:
    """Report the error on all pairs per method and feature budget, as a mean and standard deviation across seeds."""
    points = read_valid_points(spark, data_dir)
    # A uniform subsample of a uniform sample is still uniform, so all trials can share one scan.
    candidates = landmark_matrix(points, n_seeds * max(budgets), "random")

    def build_feature_map(method: str, budget: int, seed: int) -> FeatureMap:
        if method in FOURIER_METHODS:
            return FOURIER_METHODS[method](budget, DIMENSION, bandwidth, seed)
        return NystromMap.on(
            np.random.default_rng(seed).permutation(candidates)[:budget], bandwidth
        )

    feature_maps = [
        build_feature_map(*params)
        for params in product(METHODS, budgets, range(n_seeds))
    ]
    errors = approximation_errors(
        compute_exact_kernels(points, bandwidth, DIMENSION), feature_maps
    )
    method = literal_at(
        METHODS, expr(f"int(map_no div {n_seeds * len(budgets)})")
    ).alias("method")
    budget = literal_at(
        budgets, expr(f"int(map_no div {n_seeds} % {len(budgets)})")
    ).alias("budget")
    return errors.groupBy(method, budget).agg(
        F.max("n_pairs").alias("n_pairs"),
        avg("error").alias("mean_error"),
        stddev_pop("error").alias("std_error"),
    )

"""Kernel ridge regression. A fitted model is stored as ``<method>.json``, and its errors in ``metrics.json``."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, isnull, when

from tallymill.execution import run_concurrently, repartition_if_small
from tallymill.functions.numeric import finite_or_null
from tallymill.operators.kernels.arrays import kernel_block, to_matrix
from tallymill.operators.kernels.exact_ridge import evaluate_holdout_per_set
from tallymill.operators.kernels.feature_maps import (
    FOURIER_METHODS,
    FeatureMap,
    NystromMap,
)
from tallymill.operators.kernels.gram import (
    cross_kernel,
    predict_from_matrix,
    store_matrix,
)
from tallymill.operators.kernels.landmarks import (
    holdout_split,
    landmark_matrix,
    select_landmarks,
)
from tallymill.operators.kernels.ridge import RidgeModel, fit_ridge
from tallymill.plans.kernels.points import (
    BANDWIDTH,
    DIMENSION,
    FEATURES,
    LANDMARKS,
    PENALTY,
    SEED,
    read_labelled_points,
    read_valid_points,
)
from tallymill.sources import files
from tallymill.sources.parquet import write_and_read_back
from tallymill.sources.versions import VersionStore, job_folder, resolve_output_path


def _fit_and_save(
    points: DataFrame,
    feature_maps: Mapping[str, FeatureMap],
    penalty: float,
    is_train: Column | None,
    output: str | None,
) -> dict[str, RidgeModel]:
    spark = points.sparkSession
    fits = run_concurrently(
        spark,
        *[
            partial(fit_ridge, points, fmap, penalty, is_train)
            for fmap in feature_maps.values()
        ],
    )
    models, metrics = (dict(zip(feature_maps, results)) for results in zip(*fits))
    with job_folder(spark, output, "ridge") as folder:
        for method, model in models.items():
            model.save(spark, f"{folder}/{method}.json")
        files.write_json(spark, f"{folder}/metrics.json", metrics)
    return models


def ridge_exact_holdout(
    spark: SparkSession,
    data_dir: str,
    bandwidth: float = BANDWIDTH,
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit an exact kernel ridge model per dataset, holding out the last 20% of each for evaluation."""
    return evaluate_holdout_per_set(
        read_labelled_points(spark, data_dir), bandwidth, penalty
    )


def ridge_nystrom_fit(
    spark: SparkSession,
    data_dir: str,
    n_landmarks: int = LANDMARKS,
    bandwidth: float = BANDWIDTH,
    penalty: float = PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Fit one Nystrom ridge model on the first 80% of labelled points and return dual coefficients and predictions."""
    points = read_labelled_points(spark, data_dir)
    is_train, landmarks = holdout_split(points, n_landmarks)
    feature_maps = {"nystrom": NystromMap.on(landmarks, bandwidth)}
    model = _fit_and_save(points, feature_maps, penalty, is_train, output)["nystrom"]
    scored = points.withColumns(
        {"is_train": is_train, "prediction": model.prediction()}
    )
    return scored.select(
        "point_id",
        "is_train",
        when(is_train, model.dual_coefficient()).alias("alpha"),
        "prediction",
    )


def ridge_rff_holdout(
    spark: SparkSession,
    data_dir: str,
    n_features: int = FEATURES,
    bandwidth: float = BANDWIDTH,
    penalty: float = PENALTY,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Fit ridge models on independent and orthogonal random features, and predict the last 20% of labelled points."""
    points = read_labelled_points(spark, data_dir)
    is_train, _ = holdout_split(points)
    feature_maps = {
        method: factory(n_features, DIMENSION, bandwidth, seed)
        for method, factory in FOURIER_METHODS.items()
    }
    models = _fit_and_save(points, feature_maps, penalty, is_train, output)
    test_points = repartition_if_small(
        points.filter(~is_train).select("point_id", "y", "vec")
    )
    scored = test_points.withColumns(
        {method: model.prediction() for method, model in models.items()}
    )
    by_method = scored.unpivot(["point_id", "y"], list(models), "method", "prediction")
    return by_method.select("method", "point_id", "y", "prediction")


def score_unlabelled(
    spark: SparkSession, data_dir: str, model: str, method: str = "nystrom"
) -> DataFrame:
    """Score unlabelled points. ``model`` is the ``output`` path of a training job; no training data is needed."""
    loaded_model = RidgeModel.load(
        spark, f"{VersionStore(spark, model).current().folder}/{method}.json"
    )
    unlabelled = read_valid_points(spark, data_dir).filter(isnull(finite_or_null("y")))
    return unlabelled.select("point_id", loaded_model.prediction().alias("prediction"))


def ridge_score_unlabelled(
    spark: SparkSession,
    data_dir: str,
    n_landmarks: int = LANDMARKS,
    bandwidth: float = BANDWIDTH,
    penalty: float = PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Train on all labelled points, save the model, and score the unlabelled points with the saved model."""
    points = read_labelled_points(spark, data_dir)
    output = resolve_output_path(spark, output, "ridge")
    feature_maps = {
        "nystrom": NystromMap.on(landmark_matrix(points, n_landmarks), bandwidth)
    }
    _fit_and_save(points, feature_maps, penalty, None, output)
    return score_unlabelled(spark, data_dir, output)


def kernel_cross_predict(
    spark: SparkSession,
    data_dir: str,
    n_landmarks: int = LANDMARKS,
    bandwidth: float = BANDWIDTH,
    penalty: float = PENALTY,
    output: str | None = None,
) -> DataFrame:
    """Save the exact kernel matrix between valid points and labelled landmarks, and use it to score each point.

    Predictions depend only on the two output tables: ``kernel`` and the landmark ``coefficients``.
    """
    selected = select_landmarks(
        read_labelled_points(spark, data_dir), n_landmarks, carry=["y"]
    ).toArrow()
    alpha = np.empty(0)
    if len(selected):
        ridge_matrix = kernel_block(
            vectors := to_matrix(selected["vec"]), vectors, bandwidth
        ) + penalty * np.eye(len(selected))
        alpha = np.linalg.solve(ridge_matrix, selected["y"].to_numpy())
    landmarks = spark.createDataFrame(selected.append_column("alpha", pa.array(alpha)))
    matrix = cross_kernel(
        read_valid_points(spark, data_dir), landmarks, bandwidth, DIMENSION
    )
    with job_folder(spark, output, "cross-kernel") as folder:
        matrix = store_matrix(matrix, f"{folder}/kernel")
        coefficients = write_and_read_back(
            landmarks.select("point_id", "alpha").coalesce(1), f"{folder}/coefficients"
        )
    # Two primitive arrays use half the memory of an array of structs. Neither column has nulls, so they stay aligned.
    list_aggs = (
        collect_list(name).alias(f"{name}s") for name in ("right_id", "kernel_value")
    )
    kernel_row = (
        "sort_array(arrays_zip(right_ids, kernel_values)).kernel_values AS kernel_row"
    )
    return predict_from_matrix(matrix, coefficients, *list_aggs).selectExpr(
        "left_id AS point_id", kernel_row, "prediction"
    )

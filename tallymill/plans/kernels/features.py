"""Feature tables whose dot products approximate the kernel. Each job saves its feature map as ``feature_map.json``."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.execution import repartition_if_small
from tallymill.operators.kernels.feature_maps import FeatureMap, FourierMap, NystromMap
from tallymill.operators.kernels.landmarks import landmark_matrix, select_landmarks
from tallymill.plans.kernels.points import (
    BANDWIDTH,
    DIMENSION,
    FEATURES,
    LANDMARKS,
    SEED,
    read_valid_points,
)
from tallymill.sources.versions import VersionStore, job_folder

MAP_FILE = "feature_map.json"


def _apply_feature_map(points: DataFrame, feature_map: FeatureMap) -> DataFrame:
    return repartition_if_small(points.select("point_id", "vec")).select(
        "point_id", feature_map.features().alias("features")
    )


def _save_and_apply_feature_map(
    points: DataFrame, feature_map: FeatureMap, output: str | None
) -> DataFrame:
    with job_folder(points.sparkSession, output, "feature-map") as folder:
        feature_map.save(points.sparkSession, f"{folder}/{MAP_FILE}")
    return _apply_feature_map(points, feature_map)


def rff_feature_table(
    spark: SparkSession,
    data_dir: str,
    n_features: int = FEATURES,
    bandwidth: float = BANDWIDTH,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Compute random Fourier features for each valid point."""
    feature_map = FourierMap.independent(n_features, DIMENSION, bandwidth, seed)
    return _save_and_apply_feature_map(
        read_valid_points(spark, data_dir), feature_map, output
    )


def orf_feature_table(
    spark: SparkSession,
    data_dir: str,
    n_features: int = FEATURES,
    bandwidth: float = BANDWIDTH,
    seed: int = SEED,
    output: str | None = None,
) -> DataFrame:
    """Compute orthogonal random features for each valid point. Orthogonality reduces error variance across seeds."""
    feature_map = FourierMap.orthogonal(n_features, DIMENSION, bandwidth, seed)
    return _save_and_apply_feature_map(
        read_valid_points(spark, data_dir), feature_map, output
    )


def nystrom_feature_table(
    spark: SparkSession,
    data_dir: str,
    n_landmarks: int = LANDMARKS,
    bandwidth: float = BANDWIDTH,
    output: str | None = None,
) -> DataFrame:
    """Compute Nystrom features for each valid point using evenly spaced landmarks."""
    points = read_valid_points(spark, data_dir)
    return _save_and_apply_feature_map(
        points, NystromMap.on(landmark_matrix(points, n_landmarks), bandwidth), output
    )


def map_new_points(spark: SparkSession, data_dir: str, feature_map: str) -> DataFrame:
    """Apply a saved feature map to new points. ``feature_map`` is the ``output`` path of a feature job."""
    loaded_map = FeatureMap.load(
        spark, f"{VersionStore(spark, feature_map).current().folder}/{MAP_FILE}"
    )
    return _apply_feature_map(read_valid_points(spark, data_dir), loaded_map)


def kernel_landmarks(
    spark: SparkSession,
    data_dir: str,
    n_landmarks: int = LANDMARKS,
    strategy: str = "stride",
    seed: int = SEED,
) -> DataFrame:
    """Select landmarks evenly spaced by ID ("stride") or by seeded uniform sampling ("random")."""
    return select_landmarks(
        read_valid_points(spark, data_dir), n_landmarks, strategy, seed
    )


def kernel_random_landmarks(
    spark: SparkSession, data_dir: str, n_landmarks: int = LANDMARKS, seed: int = SEED
) -> DataFrame:
    """Sample landmarks uniformly without replacement. Use this when ID order is correlated with the data."""
    return select_landmarks(
        read_valid_points(spark, data_dir), n_landmarks, "random", seed
    )

"""Ridge regression on mapped features, for any number of points.

With features Z the kernel is Z Z^T, and solving ``(Z^T Z + penalty I) w = Z^T y`` gives the same predictions as the
n by n dual system. Z^T Z is aggregated in a single pass, and its size depends only on the feature map.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit

from tallymill.execution import coalesce_for_summary, repartition_if_small
from tallymill.operators.kernels.arrays import apply_in_chunks, to_list_array, to_matrix
from tallymill.operators.kernels.feature_maps import FeatureMap
from tallymill.sources import files

CELLS_PER_STRIPE = 8192


@dataclass(frozen=True, eq=False)
class CrossProducts:
    """Cross-product matrix of the features, the label and the constant 1, in that order, summed over points."""

    matrix: np.ndarray

    @property
    def n_points(self) -> int:
        """The number of points aggregated."""
        return round(self.matrix[-1, -1])

    @property
    def features_by_label(self) -> np.ndarray:
        """The feature-label cross products, ``Z^T y``."""
        return self.matrix[:-2, -2]

    @property
    def squared_labels(self) -> float:
        """The sum of squared labels, ``y^T y``."""
        return self.matrix[-2, -2]

    def penalized(self, penalty: float) -> np.ndarray:
        """Return the regularised matrix ``Z^T Z + penalty I``."""
        return self.matrix[:-2, :-2] + penalty * np.eye(len(self.matrix) - 2)

    def solve(self, penalty: float) -> np.ndarray:
        """Return the weights that minimise the sum of squared errors plus the L2 penalty. No intercept is fitted."""
        return np.linalg.solve(self.penalized(penalty), self.features_by_label)

    def mean_squared_error(self, weights: np.ndarray) -> float | None:
        """Return the mean squared error of ``weights`` on the aggregated points, or None if there are no points."""
        residual_weights = np.append(weights, [-1.0, 0.0])
        return (
            max(float(residual_weights @ self.matrix @ residual_weights), 0.0)
            / self.n_points
            if self.n_points
            else None
        )


def sum_cross_products(
    points: DataFrame, feature_map: FeatureMap, is_train: Column
) -> tuple[CrossProducts, CrossProducts]:
    """Compute the :class:`CrossProducts` of the training points and of the test points.

    Each task computes partial sums. These are shuffled in stripes, so the final aggregation is spread over many tasks.
    """
    matrix_dim = feature_map.width + 2

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, matrix_dim, matrix_dim))
        for batch in batches:
            features = apply_in_chunks(feature_map.transform, to_matrix(batch["vec"]))
            rows = np.column_stack(
                [features, batch["y"].to_numpy(), np.ones(len(batch))]
            )
            train_mask = batch["is_train"].to_numpy(zero_copy_only=False)
            for total, split_rows in zip(sums, (rows[train_mask], rows[~train_mask])):
                total += split_rows.T @ split_rows
        stripes = np.pad(sums.ravel(), (0, -sums.size % CELLS_PER_STRIPE)).reshape(
            -1, CELLS_PER_STRIPE
        )
        nonzero_indices = np.flatnonzero(stripes.any(axis=1))
        yield pa.record_batch(
            {
                "stripe": nonzero_indices,
                "cells": to_list_array(stripes[nonzero_indices]),
            }
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for stripe, cells in zip(
                batch["stripe"].to_pylist(), to_matrix(batch["cells"])
            ):
                totals[stripe] = totals.get(stripe, 0.0) + cells
        if totals:
            yield pa.record_batch(
                {
                    "stripe": list(totals),
                    "cells": to_list_array(np.array(list(totals.values()))),
                }
            )

    schema = "stripe bigint, cells array<double>"
    labelled_points = coalesce_for_summary(
        repartition_if_small(points.select("vec", "y", is_train.alias("is_train")))
    )
    stripe_totals = (
        labelled_points.mapInArrow(compute_partial_sums, schema)
        .repartition("stripe")
        .mapInArrow(merge_partial_sums, schema)
        .toArrow()
    )
    cells = np.zeros(
        (2 * matrix_dim * matrix_dim // CELLS_PER_STRIPE + 1, CELLS_PER_STRIPE)
    )
    if len(stripe_totals):
        cells[stripe_totals["stripe"].to_numpy()] = to_matrix(stripe_totals["cells"])
    train, test = cells.ravel()[: 2 * matrix_dim * matrix_dim].reshape(
        2, matrix_dim, matrix_dim
    )
    return CrossProducts(train), CrossProducts(test)


@dataclass(frozen=True, eq=False)
class RidgeModel:
    """A fitted ridge regression model, with everything needed to score new points."""

    feature_map: FeatureMap
    weights: np.ndarray
    penalty: float

    def prediction(self, vector_column: str = "vec") -> Column:
        """Return the model's prediction for a vector column."""

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(
                apply_in_chunks(
                    lambda chunk: self.feature_map.transform(chunk) @ self.weights,
                    to_matrix(vectors),
                )
            )

        return predict(vector_column)

    def dual_coefficient(
        self, label_column: str = "y", prediction_column: str = "prediction"
    ) -> Column:
        """Return a training point's dual coefficient ``alpha``: its residual divided by the penalty."""
        return (col(label_column) - col(prediction_column)) / self.penalty

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its feature map as a JSON file."""
        payload = {
            "feature_map": self.feature_map.to_json(),
            "weights": self.weights.tolist(),
            "penalty": self.penalty,
        }
        files.commit_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model."""
        payload = files.read_json(spark, path)
        return cls(
            FeatureMap.from_json(payload["feature_map"]),
            np.array(payload["weights"]),
            payload["penalty"],
        )


def fit_ridge(
    points: DataFrame,
    feature_map: FeatureMap,
    penalty: float,
    is_train: Column | None = None,
) -> tuple[RidgeModel, dict[str, float | None]]:
    """Fit a model on the labelled points that match ``is_train``, and return it with train and test metrics."""
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    train, test = sum_cross_products(
        points, feature_map, lit(True) if is_train is None else is_train
    )
    weights = train.solve(penalty)
    metrics = {
        "n_train": train.n_points,
        "n_test": test.n_points,
        "train_mse": train.mean_squared_error(weights),
        "test_mse": test.mean_squared_error(weights),
    }
    return RidgeModel(feature_map, weights, penalty), metrics

"""Landmark selection and position-based train/test splits."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tallymill.operators.ordering import RowIndex
from tallymill.operators.ranking import top_k
from tallymill.operators.sketches.reservoir import random_order

STRATEGIES = ("stride", "random")
TRAIN_FRACTION = Fraction(4, 5)


def stride_positions(n_points: int, n_landmarks: int) -> list[int]:
    """Return evenly spaced positions from the first point to the last, or all positions if there are too few points."""
    count = min(n_landmarks, n_points)
    return [i * (n_points - 1) // max(count - 1, 1) for i in range(count)]


def select_landmarks(
    points: DataFrame,
    n_landmarks: int,
    strategy: str = "stride",
    seed: int = 42,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select distinct points as landmarks, either evenly spaced by id or randomly sampled.

    The result has ``landmark_no``, ``point_id``, ``vec`` and the ``carry`` columns.
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; choose from {STRATEGIES}")
    points = points.select("point_id", "vec", *carry)
    if strategy == "random":
        sampled = top_k(points, random_order("point_id", seed), n_landmarks)
        return sampled.selectExpr("place - 1 AS landmark_no", *points.columns)
    index = RowIndex(points, ["point_id"])
    positions = stride_positions(index.n_rows, n_landmarks)
    landmark_no_expr = f"int(array_position(cast(array({', '.join(map(str, positions))}) AS array<bigint>), position) - 1)"
    return index.rows_at(positions).selectExpr(
        f"{landmark_no_expr} AS landmark_no", *points.columns
    )


def landmark_matrix(
    points: DataFrame, n_landmarks: int, strategy: str = "stride", seed: int = 42
) -> np.ndarray:
    """Collect the vectors from :func:`select_landmarks` into a matrix, in landmark order."""
    return np.array(
        [
            row.vec
            for row in sorted(
                select_landmarks(points, n_landmarks, strategy, seed).collect()
            )
        ]
    )


def holdout_split(
    points: DataFrame, n_landmarks: int = 0, train_fraction: Fraction = TRAIN_FRACTION
) -> tuple[Column, np.ndarray]:
    """Return a predicate for the first ``train_fraction`` of points by id, and evenly spaced landmarks among them."""
    index = RowIndex(points.select("point_id", "vec"), ["point_id"])
    n_train = int(index.n_rows * train_fraction)
    if not n_train:
        return lit(False), np.empty((0, 0))
    positions = stride_positions(n_train, n_landmarks)
    rows_by_position = {
        row.position: row for row in index.rows_at([*positions, n_train - 1]).collect()
    }
    return col("point_id") <= rows_by_position[n_train - 1].point_id, np.array(
        [rows_by_position[position].vec for position in positions]
    )

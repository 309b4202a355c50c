"""Exact kernel ridge regression per data set, evaluated on held-out points."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, inline

from tallymill.execution import ScratchTable, materialize
from tallymill.operators.joins import lookup_join
from tallymill.operators.kernels.arrays import (
    inverse_cholesky,
    kernel_block,
    iter_kernel_strips,
    solve_ridge,
    to_matrix,
)
from tallymill.operators.kernels.elimination import SHAPE_COLUMNS, whitened_border
from tallymill.operators.kernels.landmarks import TRAIN_FRACTION
from tallymill.operators.kernels.sets import PointSets
from tallymill.operators.kernels.tiles import (
    RowDict,
    map_groups,
    merge_rows,
    pack,
    replicate_rows,
)

# Largest set processed in a single task. At this size, half of the training kernel matrix takes 400 MB.
MAX_TASK_POINTS = 12_500
TILE_POINTS = 1500

_PREDICTION_SCHEMA = (
    "point_id bigint, set_id bigint, y double, prediction double, set_mse double"
)


def _build_tiles(
    train: DataFrame, targets: DataFrame, tile_points: int
) -> ScratchTable:
    """Pack each set into training tiles followed by target tiles, plus an empty placeholder ``row`` for the labels."""
    points = train.selectExpr(
        "set_id", "point_id", "vec", "y", "true AS trains"
    ).unionByName(
        targets.selectExpr("set_id", "point_id", "vec", "0D AS y", "false AS trains")
    )
    n_columns, n_target_rows = (
        f"int(ceil(count_if({predicate}) / {tile_points}))"
        for predicate in ("trains", "NOT trains")
    )
    shape_exprs = expr(f"{n_columns} AS n_columns"), expr(
        f"{n_columns} + {n_target_rows} + 1 AS n_rows"
    )
    shapes = ScratchTable(
        points.groupBy("set_id")
        .agg(*shape_exprs)
        .filter("n_columns > 0 AND n_rows > n_columns + 1")
    )
    row_expr = "if(trains, pmod(hash(point_id), n_columns), n_columns + pmod(hash(point_id), n_rows - n_columns - 1))"
    tiled_points = lookup_join(points, shapes.rows, "set_id").withColumn(
        "row", expr(row_expr)
    )
    packed = pack(
        tiled_points, ["set_id", *SHAPE_COLUMNS, "row"], "point_id", "vec", "y"
    )
    tiles = ScratchTable(
        packed.unionByName(
            shapes.rows.selectExpr("*", "n_rows - 1 AS row"), allowMissingColumns=True
        )
    )
    shapes.release()
    return tiles


def predict_distributed(
    train: DataFrame,
    targets: DataFrame,
    bandwidth: float,
    penalty: float,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return ``point_id`` and ``prediction`` for each target, using exact regression on its set's training points.

    The regularised kernel matrix is bordered by the targets' kernel values and by the labels. After whitening, their
    product is the prediction. Targets whose set has no training points are omitted.
    """

    def compute_block(row: RowDict, column: RowDict) -> np.ndarray:
        return (
            kernel_block(row["vec"], column["vec"], bandwidth)
            if "vec" in row
            else column["y"]
        )

    def whiten(pivot: np.ndarray) -> np.ndarray:
        return inverse_cholesky(pivot + penalty * np.eye(len(pivot))).T

    def predict_tile(records: Iterator[RowDict]) -> Iterator[RowDict]:
        by_column = (
            merge_rows(group)
            for _, group in groupby(records, lambda record: record.get("col"))
        )
        if "point_id" in (tile := next(by_column)):
            predictions = sum(
                column["panel"] @ column["labels"] for column in by_column
            )
            yield {
                "point_id": tile["point_id"].tolist(),
                "prediction": predictions.tolist(),
            }

    tiles = _build_tiles(train, targets, tile_points)
    with whitened_border(
        tiles.rows.drop("point_id"), ["set_id"], compute_block, whiten
    ) as panels:
        labels = panels.filter("row = n_rows - 1").withColumnRenamed("panel", "labels")
        target_ids = tiles.rows.filter("row >= n_columns").select(
            "set_id", "row", "point_id"
        )
        tables = [
            target_ids,
            panels.filter("row < n_rows - 1"),
            replicate_rows(labels, "row", "n_rows - 1", first="n_columns"),
        ]
        schema = "point_id array<bigint>, prediction array<double>"
        tile_predictions = map_groups(
            tables, ["set_id", "row"], predict_tile, schema, order=["col"]
        )
        predictions = materialize(
            tile_predictions.select(inline(arrays_zip("point_id", "prediction")))
        )
    tiles.release()
    return predictions


def fit_distributed(
    train: DataFrame, bandwidth: float, penalty: float, tile_points: int = TILE_POINTS
) -> DataFrame:
    """Solve ``(K + penalty I) alpha = y`` for each set and return ``set_id``, ``point_id`` and ``alpha``."""
    fitted = train.join(
        predict_distributed(train, train, bandwidth, penalty, tile_points), "point_id"
    )
    return fitted.select(
        "set_id", "point_id", ((col("y") - col("prediction")) / penalty).alias("alpha")
    )


def evaluate_holdout_per_set(
    labelled_points: DataFrame,
    bandwidth: float,
    penalty: float,
    max_task_points: int = MAX_TASK_POINTS,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Train on the first 80% of each set by ``point_id`` and return the rest with ``prediction`` and ``set_mse``.

    Sets of up to ``max_task_points`` are each solved in a single task. Larger sets are solved together across the
    cluster, also with a direct solver. Larger tiles need fewer steps but more memory. Sets with no training points
    are omitted.
    """
    if bandwidth <= 0 or penalty <= 0:
        raise ValueError("bandwidth and penalty must be positive")

    def score_in_task(points: pa.Table) -> pa.Table:
        points = points.sort_by("point_id")
        n_train = int(len(points) * TRAIN_FRACTION)
        test = points.slice(n_train or len(points)).select(["point_id", "set_id", "y"])
        predictions = set_mse = np.empty(0)
        if n_train:
            (train_x, test_x), (train_y, test_y) = (
                np.split(values, [n_train])
                for values in (to_matrix(points["vec"]), points["y"].to_numpy())
            )
            alpha = solve_ridge(train_x, train_y, bandwidth, penalty)
            predictions = np.concatenate(
                [
                    strip @ alpha
                    for _, strip in iter_kernel_strips(test_x, train_x, bandwidth)
                ]
            )
            set_mse = np.full(len(test), np.mean((test_y - predictions) ** 2))
        return test.append_column("prediction", pa.array(predictions)).append_column(
            "set_mse", pa.array(set_mse)
        )

    def score_distributed(points: DataFrame) -> DataFrame:
        is_train = expr(
            f"position < set_size * {TRAIN_FRACTION.numerator} div {TRAIN_FRACTION.denominator}"
        )
        test = points.filter(~is_train)
        predictions = predict_distributed(
            points.filter(is_train), test, bandwidth, penalty, tile_points
        )
        scored = materialize(
            test.select("point_id", "set_id", "y").join(predictions, "point_id")
        )
        set_mse = materialize(
            scored.groupBy("set_id").agg(expr("avg(pow(y - prediction, 2)) AS set_mse"))
        )
        return lookup_join(scored, set_mse, "set_id")

    point_sets = PointSets(
        labelled_points.select("point_id", "set_id", "vec", "y"), max_task_points
    )
    small_set_scores = point_sets.map_small(score_in_task, _PREDICTION_SCHEMA)
    large_sets = point_sets.large()
    return (
        small_set_scores
        if large_sets is None
        else small_set_scores.unionByName(score_distributed(large_sets))
    )

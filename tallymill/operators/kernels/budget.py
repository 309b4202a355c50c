"""Find the number of landmarks each dataset needs for a Nystrom approximation of a given accuracy."""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, min_by

from tallymill.execution import ScratchTable, materialize
from tallymill.operators.joins import lookup_join, union_all
from tallymill.operators.kernels.arrays import iter_kernel_strips, to_matrix
from tallymill.operators.kernels.feature_maps import NystromMap
from tallymill.operators.kernels.landmarks import stride_positions
from tallymill.operators.kernels.sets import MAX_TASK_POINTS, PointSets
from tallymill.operators.kernels.tiled_nystrom import nystrom_errors
from tallymill.operators.kernels.tiles import TILE_KEY, pack, assign_tiles

NEGLIGIBLE_ERROR = 1e-6
TILE_POINTS = 2048
FIRST_ROUNDS = 7

_RESULT_SCHEMA = "set_id bigint, n_points bigint, rounds bigint, error double"


def _compute_error_local(vectors: np.ndarray, budget: int, bandwidth: float) -> float:
    features = NystromMap.on(
        vectors[stride_positions(len(vectors), budget)], bandwidth
    ).transform(vectors)
    transposed = features.T.copy()
    residual_sq_norm = 0.0
    kernel_sq_norm = 0.0
    for rows, strip in iter_kernel_strips(vectors, vectors, bandwidth):
        kernel_sq_norm += np.vdot(strip, strip)
        strip -= features[rows] @ transposed
        residual_sq_norm += np.vdot(strip, strip)
    return float(np.sqrt(residual_sq_norm / kernel_sq_norm))


def _search_distributed(
    points: DataFrame, bandwidth: float, tolerance: float
) -> DataFrame:
    """Search all large sets together, dropping each as it converges. The smallest budgets share the first iteration."""
    tiled = assign_tiles(points, TILE_POINTS)
    results = []
    tiles = ScratchTable(pack(tiled, [*TILE_KEY, "n_tiles", "set_size"], "vec"))
    active_sets = materialize(
        points.filter("position = 0").selectExpr("set_id", "set_size AS n_points")
    )
    budgets = [2**round_no for round_no in range(1, FIRST_ROUNDS + 1)]
    while not active_sets.isEmpty():
        active_inputs = (
            lookup_join(df, active_sets.select("set_id"), "set_id")
            for df in (tiled, tiles.rows)
        )
        errors = active_sets.join(
            nystrom_errors(*active_inputs, budgets, bandwidth), "set_id"
        )
        converged = errors.filter(
            (col("error") < tolerance) | (col("n_points") <= col("budget"))
        )
        min_budget_aggs = bit_count(F.min("budget") - 1).alias("rounds"), min_by(
            "error", "budget"
        ).alias("error")
        results.append(converged.groupBy("set_id", "n_points").agg(*min_budget_aggs))
        active_sets, budgets = materialize(
            active_sets.join(converged, "set_id", "left_anti")
        ), [2 * budgets[-1]]
    tiles.release()
    return union_all(results)


def search_budgets(
    points: DataFrame,
    bandwidth: float,
    tolerance: float,
    max_task_points: int = MAX_TASK_POINTS,
) -> DataFrame:
    """Double each set's number of evenly spaced landmarks until the approximation error is below ``tolerance``.

    The error is the relative Frobenius norm error over the full kernel matrix. Sets of up to ``max_task_points`` points
    are searched in one task. For larger sets, points and landmarks always stay distributed in tiles.
    """

    def search_in_task(group: pa.Table) -> pa.Table:
        vectors = to_matrix(group.sort_by("point_id")["vec"])
        errors = (
            (round_no, _compute_error_local(vectors, 2**round_no, bandwidth))
            for round_no in count(1)
        )
        round_no, error = next(
            (n, error)
            for n, error in errors
            if error < tolerance or 2**n >= len(vectors)
        )
        result_cols = {
            "n_points": [len(vectors)],
            "rounds": [round_no],
            "error": [error],
        }
        return pa.table({"set_id": group["set_id"][:1]} | result_cols)

    sets = PointSets(points.select("point_id", "set_id", "vec"), max_task_points)
    results = sets.map_small(search_in_task, _RESULT_SCHEMA)
    if (large_sets := sets.large()) is not None:
        results = results.unionByName(
            _search_distributed(large_sets, bandwidth, tolerance)
        )
    return results.selectExpr(
        "set_id",
        "n_points",
        "int(rounds) AS rounds",
        "int(least(pow(2, rounds), n_points)) AS n_landmarks",
        f"if(error < {NEGLIGIBLE_ERROR}, 0, error) AS final_error",
    )

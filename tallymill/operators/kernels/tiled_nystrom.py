"""Nystrom approximation error for cases where both the landmarks and the points may be too large for one task.

The landmarks' kernel matrix is bordered by the points' kernel values, and block elimination gives the points' features.
Landmarks may contain duplicates, so the factorisation must be rank-revealing: each pivot block is whitened by
eigendecomposition, with eigenvalues clipped at ``EIGENVALUE_FLOOR``. This matches the dense result if the landmarks fit
in one tile column, or if only exact duplicates push an eigenvalue below the floor. Near-duplicate landmarks are assigned
to the same column, so the floor applies to them consistently.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit, rint, transform, xxhash64

from tallymill.execution import ScratchTable, materialize
from tallymill.operators.kernels.arrays import kernel_block
from tallymill.operators.kernels.elimination import SHAPE_COLUMNS, whitened_border
from tallymill.operators.kernels.feature_maps import EIGENVALUE_FLOOR
from tallymill.operators.kernels.tiles import (
    RowDict,
    map_groups,
    merge_rows,
    pack,
    tile_pairs,
)
from tallymill.operators.ordering import with_position

COLUMN_LANDMARKS = 1024

# Up to NEIGHBOURS landmarks in the same grid cell are kept in one tile. CELL_WIDTH is in units of the bandwidth.
NEIGHBOURS = 64
CELL_WIDTH = 0.01

TRIAL_KEY = ["set_id", "budget"]


def _explode_budgets(rows: DataFrame, budgets: Sequence[int]) -> DataFrame:
    return rows.withColumn(
        "budget", explode(lit(list(budgets)).cast("array<bigint>"))
    ).selectExpr(
        "*",
        f"int(ceil(least(budget, set_size) / {COLUMN_LANDMARKS})) AS n_columns",
        "n_columns + n_tiles AS n_rows",
    )


def _build_landmark_tiles(
    points: DataFrame, budgets: Sequence[int], bandwidth: float
) -> DataFrame:
    # Landmark i is at position i * last_pos div n_gaps. Keep a point if it is itself the first landmark at or after it.
    last_pos = "greatest(set_size - 1, 1)"
    n_gaps = "greatest(least(budget, set_size) - 1, 1)"
    is_landmark = f"(position * {n_gaps} + {last_pos} - 1) div {last_pos} * {last_pos} div {n_gaps} = position"
    landmarks = _explode_budgets(points, budgets).filter(is_landmark)
    row_expr = lit(0)
    if max(budgets) > COLUMN_LANDMARKS:
        grid_cell = xxhash64(
            transform("vec", lambda x: rint(x / (CELL_WIDTH * bandwidth)))
        )
        landmarks = with_position(
            landmarks.withColumn("cell", grid_cell),
            ["point_id"],
            [*TRIAL_KEY, "cell"],
            "place",
        )
        row_expr = expr(f"int(pmod(xxhash64(cell, place div {NEIGHBOURS}), n_columns))")
    return pack(
        landmarks.withColumn("row", row_expr),
        [*TRIAL_KEY, *SHAPE_COLUMNS, "row"],
        "vec",
    )


def _whiten(pivot: np.ndarray) -> np.ndarray:
    """Return the symmetric inverse square root of ``pivot``.

    Unlike the eigenvectors it is unique, so a task retried on another executor gives the same result.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(pivot)
    return (
        eigenvectors / np.sqrt(eigenvalues.clip(min=EIGENVALUE_FLOOR)) @ eigenvectors.T
    )


def nystrom_errors(
    points: DataFrame, tiles: DataFrame, budgets: Sequence[int], bandwidth: float
) -> DataFrame:
    """Compute the full kernel matrix's relative ``error`` per ``set_id`` and ``budget`` of evenly spaced landmarks.

    ``points`` must have ``position``, ``set_size`` and ``n_tiles``, and ``tiles`` holds the same points packed. Each
    block of the exact kernel is computed once and reused for all budgets.
    """

    def compute_block(row: RowDict, column: RowDict) -> np.ndarray:
        return kernel_block(row["vec"], column["vec"], bandwidth)

    def compute_block_errors(rows: Iterator[RowDict]) -> Iterator[RowDict]:
        by_budget = groupby(rows, lambda row: row.get("budget"))
        if (
            "left_vec" in (tile_pair := merge_rows(next(by_budget)[1]))
            and "right_vec" in tile_pair
        ):
            # Off-diagonal blocks count twice because the matrix is symmetric.
            exact = kernel_block(
                tile_pair["left_vec"], tile_pair["right_vec"], bandwidth
            )
            multiplicity = 1 + (tile_pair["left"] != tile_pair["right"])
            for budget, panel_rows in by_budget:
                residual = exact.copy()
                for column in (
                    merge_rows(group)
                    for _, group in groupby(panel_rows, lambda row: row["col"])
                ):
                    residual -= column["left_panel"] @ column["right_panel"].T
                squared_norms = {
                    "error": np.vdot(residual, residual),
                    "exact": np.vdot(exact, exact),
                }
                yield {"budget": budget} | {
                    name: multiplicity * value for name, value in squared_norms.items()
                }

    point_tiles = _explode_budgets(tiles, budgets).select(
        *TRIAL_KEY, *SHAPE_COLUMNS, expr("n_columns + tile AS row"), "vec"
    )
    bordered = ScratchTable(
        _build_landmark_tiles(points, budgets, bandwidth).unionByName(point_tiles)
    )
    with whitened_border(bordered.rows, TRIAL_KEY, compute_block, _whiten) as border:
        features = border.selectExpr(
            *TRIAL_KEY,
            "row - n_columns AS tile",
            "n_rows - n_columns AS n_tiles",
            "col",
            "panel",
        )
        tables = [*tile_pairs(tiles, "vec"), *tile_pairs(features, "panel")]
        schema = "set_id bigint, budget bigint, error double, exact double"
        block_errors = map_groups(
            tables,
            ["set_id", "left", "right"],
            compute_block_errors,
            schema,
            order=["budget", "col"],
        )
        errors = materialize(
            block_errors.groupBy(*TRIAL_KEY).agg(
                expr("sqrt(sum(error) / sum(exact)) AS error")
            )
        )
    bordered.release()
    return errors

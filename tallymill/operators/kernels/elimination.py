"""Distributed blocked Cholesky factorisation of kernel matrices too large for a single machine.

The points of a matrix K are partitioned into tiles. A *border* matrix B is appended below K, with one block row per
additional tile. In step c, every row below c computes its next *panel* (block of the factor): it takes its block in
column c, subtracts the products of its earlier panels with those of row c, and multiplies the residual by the whitening
matrix of the pivot (c, c). Row c + 1 also computes the whitening matrix of its own pivot. The border's panels then form
F with F F^T = B K^-1 B^T, so no back substitution is needed.

This is a direct method: it takes one step per tile column, regardless of the data. Multiple matrices are batched into
the same steps. Each task streams its row two blocks at a time. Each panel is written once, and K is never materialized.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from tallymill.execution import new_scratch_path
from tallymill.operators.kernels.tiles import (
    RowDict,
    map_groups,
    merge_rows,
    replicate_rows,
)
from tallymill.sources.files import OwnedDirectory
from tallymill.sources.parquet import read_parquet, write_parquet

SHAPE_COLUMNS = ["n_columns", "n_rows"]


@contextmanager
def whitened_border(
    tiles: DataFrame,
    keys: Sequence[str],
    block_of: Callable[[RowDict, RowDict], np.ndarray],
    whiten: Callable[[np.ndarray], np.ndarray],
) -> Iterator[DataFrame]:
    """Yield F as one ``panel`` per border ``row`` and ``col``. Its files are deleted when the ``with`` block ends.

    ``tiles`` has the ``keys`` that identify a matrix, its ``SHAPE_COLUMNS``, a ``row`` and any packed array columns.
    The first ``n_columns`` rows belong to K, and any row may be missing. ``block_of`` computes a block from the arrays
    of a row tile and a column tile. ``whiten`` returns a matrix W such that W W^T is the inverse of a pivot block.
    """
    spark = tiles.sparkSession
    array_columns = [name for name, dtype in tiles.dtypes if dtype == "binary"]
    metadata_columns = [*keys, *SHAPE_COLUMNS, "row"]
    pivot_columns = ["whitening", *(f"pivot_{name}" for name in array_columns)]
    array_ddl = ", ".join(f"{name} binary" for name in ("panel", *pivot_columns))
    schema = f"{tiles.select(metadata_columns).schema.toNullable().toDDL()}, col int, {array_ddl}"
    tile_counts_by_width = dict(tiles.groupBy("n_columns").count().collect())

    def eliminate_row(step: int, records: Iterator[RowDict]) -> Iterator[RowDict]:
        by_column = (
            merge_rows(group)
            for _, group in groupby(records, lambda record: record.get("col"))
        )
        if "is_tile" not in (tile := next(by_column)):
            return
        next_pivot = (
            block_of(tile, tile)
            if tile["row"] == step + 1 < tile["n_columns"]
            else None
        )
        residual = (
            block_of(tile, {name: tile.get(f"pivot_{name}") for name in array_columns})
            if "whitening" in tile
            else None
        )
        for column in by_column:
            if residual is not None:
                residual = residual - column["panel"] @ column["pivot_panel"].T
            if next_pivot is not None:
                next_pivot -= column["panel"] @ column["panel"].T
        metadata = {name: tile[name] for name in metadata_columns}
        if residual is not None:
            yield metadata | {
                "col": step,
                "panel": (panel := residual @ tile["whitening"]),
            }
            next_pivot = None if next_pivot is None else next_pivot - panel @ panel.T
        if next_pivot is not None:
            yield metadata | dict(
                zip(pivot_columns, [whiten(next_pivot), *map(tile.get, array_columns)])
            )

    def compute_step(step: int, row_filter: str, *extra_dfs: DataFrame) -> DataFrame:
        flagged_tiles = tiles.selectExpr("*", "true AS is_tile", "int(NULL) AS col")
        tables = [df.filter(row_filter) for df in (flagged_tiles, *extra_dfs)]
        n_rows = sum(
            n_tiles
            for n_columns, n_tiles in tile_counts_by_width.items()
            if n_columns > step
        )
        return map_groups(
            tables,
            [*keys, "row"],
            partial(eliminate_row, step),
            schema,
            ["col"],
            n_rows,
        )

    def replicate_pivot_row(df: DataFrame, step: int, *columns: str) -> DataFrame:
        return replicate_rows(
            df.filter(f"row = {step}").selectExpr(*metadata_columns, *columns),
            "row",
            "n_rows",
            first="row + 1",
        )

    scratch_dir = OwnedDirectory(
        spark, scratch_path := new_scratch_path(spark, "panels")
    )
    scratch_dir.remove_at_exit()
    factors = compute_step(-1, "row = 0")
    for step in range(max(tile_counts_by_width, default=1)):
        pivots = replicate_pivot_row(
            factors.filter("col IS NULL"), step, *pivot_columns
        )
        panels = factors.filter("col IS NOT NULL")
        prior_panels = [
            panels.select(*metadata_columns, "col", "panel"),
            replicate_pivot_row(panels, step, "col", "panel AS pivot_panel"),
        ]
        step_df = compute_step(
            step,
            f"row > {step} AND n_columns > {step}",
            pivots,
            *(prior_panels if step else []),
        )
        write_parquet(step_df, f"{scratch_path}/step={step}", compression="none")
        factors = read_parquet(spark, scratch_path, schema)
    yield factors.filter("row >= n_columns").select(*metadata_columns, "col", "panel")
    scratch_dir.remove()

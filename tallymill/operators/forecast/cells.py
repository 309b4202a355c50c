"""Build cells from grid nodes and interpolate within them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallymill.functions.numeric import is_finite
from tallymill.functions.weather import NODES_AROUND_GLOBE, NODES_PER_DEGREE

# The (row, column) offsets of a cell's corners, anticlockwise from the south-west. Edge k joins corners k and k + 1.
CORNER_OFFSETS = ((0, 0), (0, 1), (1, 1), (1, 0))
CORNERS = [f"corner{corner}" for corner in range(4)]


def build_grid_cells(grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per ``keys`` group and cell, with its south-west node (``row``, ``col``) and its ``CORNERS``.

    Missing or non-finite corner values are null, and cells wrap around in longitude. This takes one shuffle and no
    join, and duplicate rows are counted once.
    """
    adjacent_cells_sql = ", ".join(
        f"struct(node_row - {row} AS row, pmod(node_col - {column}, {NODES_AROUND_GLOBE}) AS col, {corner} AS corner)"
        for corner, (row, column) in enumerate(CORNER_OFFSETS)
    )
    node_index_exprs = (
        f"int(lat * {NODES_PER_DEGREE}) AS node_row",
        f"int(lon * {NODES_PER_DEGREE}) AS node_col",
    )
    return (
        grid.filter(is_finite("value"))
        .selectExpr(*keys, "value", *node_index_exprs)
        .select(*keys, "value", expr(f"inline(array({adjacent_cells_sql}))"))
        .groupBy(*keys, "row", "col")
        .agg(
            *[
                expr(f"max(if(corner = {index}, value, NULL)) AS {name}")
                for index, name in enumerate(CORNERS)
            ]
        )
    )


def regrid(grid: DataFrame, keys: Sequence[str], per_degree: int) -> DataFrame:
    """Bilinearly interpolate to ``per_degree`` nodes per degree, returning ``lat_index``, ``lon_index`` and ``value``.

    An output node needs a value at every corner with non-zero weight, so nothing is extrapolated or imputed.
    Positions are computed in integers, and the new nodes are generated after the shuffle.
    """
    if per_degree < 1:
        raise ValueError("per_degree must be at least 1")

    def explode_axis(
        cells: DataFrame, source_index: str, target_index: str, weight: str
    ) -> DataFrame:
        start = f"int(ceil({source_index} * {per_degree} / {NODES_PER_DEGREE}))"
        candidates = f"explode(sequence({start}, {start} + {(per_degree - 1) // NODES_PER_DEGREE})) AS {target_index}"
        weight_sql = f"({target_index} * {NODES_PER_DEGREE} - {source_index} * {per_degree}) / {per_degree} AS {weight}"
        return (
            cells.selectExpr("*", candidates)
            .selectExpr("*", weight_sql)
            .filter(f"{weight} < 1")
        )

    def interpolate(start: str, end: str, weight: str) -> str:
        return f"if({weight} = 0, {start}, (1 - {weight}) * {start} + {weight} * {end})"

    nodes = explode_axis(
        explode_axis(build_grid_cells(grid, keys), "row", "lat_index", "north"),
        "col",
        "lon_index",
        "east",
    )
    value_sql = interpolate(
        interpolate("corner0", "corner1", "east"),
        interpolate("corner3", "corner2", "east"),
        "north",
    )
    return nodes.selectExpr(
        *keys, "lat_index", "lon_index", f"{value_sql} AS value"
    ).filter("value IS NOT NULL")

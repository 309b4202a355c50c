"""Compute contour lines with marching squares.

Spark aggregates the four corners of each grid cell and converts each contour crossing into a directed segment
between two cell edges. Only the segments, far fewer than the cells, are then grouped by contour and linked into
lines. Group size is bounded by the global grid's million cells, regardless of how many runs the table contains.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
)
from pyspark.sql.types import StructType

from tallymill.execution import repartition_by_keys
from tallymill.functions.weather import NODES_AROUND_GLOBE, NODES_PER_DEGREE
from tallymill.operators.forecast.cells import CORNER_OFFSETS, CORNERS, build_grid_cells

_LINE_SCHEMA = "line_no int, is_closed boolean, n_points int, lats array<double>, lons array<double>"


class EvenlySpacedLevels(NamedTuple):
    """Contour levels at every multiple of ``spacing`` from ``origin`` within the range of the data."""

    spacing: float
    origin: float = 0


def _get_edge_crossings(
    corner_mask: int, centre_is_above: bool
) -> list[tuple[int, int]]:
    """Return a cell's segments as (from, to) edges, with higher values on the left. The centre resolves saddles."""
    is_above = [bool(corner_mask >> (corner % 4) & 1) for corner in range(5)]
    direction = 1 if centre_is_above else -1
    exits = [edge for edge in range(4) if is_above[edge + 1] and not is_above[edge]]
    entries = [edge for edge in range(4) if is_above[edge] and not is_above[edge + 1]]
    return [
        (
            entry,
            min(exits, key=lambda edge, entry=entry: (edge - entry) * direction % 4),
        )
        for entry in entries
    ]


def _crossing_point_sql(edge_sql: str) -> str:
    """Build SQL for the point where the contour crosses an edge, with an id shared by both adjacent cells."""
    branches = []
    for edge in range(4):
        first, second = sorted((edge, (edge + 1) % 4), key=CORNER_OFFSETS.__getitem__)
        (row, column), is_vertical = CORNER_OFFSETS[first], edge % 2
        weight = f"(contour - corner{first}) / (corner{second} - corner{first})"
        first_node = f"(row + {row}) * {NODES_AROUND_GLOBE} + (col + {column}) % {NODES_AROUND_GLOBE}"
        branches.append(
            f"""WHEN {edge} THEN struct(
                ({first_node}) * 2 + {is_vertical} AS id,
                (row + {row} + {weight if is_vertical else 0}) / {NODES_PER_DEGREE} AS lat,
                pmod((col + {column} + {0 if is_vertical else weight}) / {NODES_PER_DEGREE} + 180, 360) - 180 AS lon)"""
        )
    return f"CASE {edge_sql} {' '.join(branches)} END"


def compute_contour_segments(
    grid: DataFrame, keys: Sequence[str], levels: EvenlySpacedLevels | Sequence[float]
) -> DataFrame:
    """Return one row per contour segment in a cell, with ``keys``, ``contour`` and the ``start`` and ``end`` points.

    Cells with a missing or non-finite corner value are skipped. Cells wrap around in longitude.
    """
    cell_min = least(*CORNERS)
    cell_max = greatest(*CORNERS)
    cells = build_grid_cells(grid, keys).dropna(subset=CORNERS)
    if isinstance(levels, EvenlySpacedLevels):
        spacing, origin = map(float, levels)
        multiples = sequence(
            floor((cell_min - origin) / spacing), ceil((cell_max - origin) / spacing)
        )
        candidates = cells.withColumn("k", explode(multiples)).withColumn(
            "contour", origin + spacing * col("k")
        )
    else:
        candidates = cells.withColumn(
            "contour", explode(lit([float(level) for level in levels]))
        )
    crossed_cells = candidates.filter(
        (cell_min <= col("contour")) & (col("contour") < cell_max)
    )
    case_table = [
        [4 * a + b for a, b in _get_edge_crossings(mask, centre)]
        for centre in (False, True)
        for mask in range(16)
    ]
    samples = [*CORNERS, f"({' + '.join(CORNERS)}) / 4"]
    case_index = expr(
        " + ".join(
            f"if({sample} > contour, {2**bit}, 0)" for bit, sample in enumerate(samples)
        )
    )
    segments = crossed_cells.withColumn(
        "edges",
        explode(get(from_json(lit(str(case_table)), "array<array<int>>"), case_index)),
    )
    endpoints = {
        "start": _crossing_point_sql("edges div 4"),
        "end": _crossing_point_sql("edges % 4"),
    }
    return segments.select(
        *keys,
        "contour",
        *[expr(point).alias(name) for name, point in endpoints.items()],
    )


def _trace_lines(
    start_ids: np.ndarray, end_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the traversal order of segments sorted by start id, and the offset of each line within that order.

    Open lines come first, each starting at its segment with no predecessor. A closed line starts at its smallest
    edge id. Uses pointer jumping: each pass doubles how far back along its line a segment points.
    """
    indices = np.arange(len(start_ids))
    n_passes = len(start_ids).bit_length()
    successor = np.searchsorted(start_ids, end_ids) % len(start_ids)
    has_successor = start_ids[successor] == end_ids
    predecessor = indices.copy()
    predecessor[successor[has_successor]] = indices[has_successor]
    min_index, ancestor = indices, predecessor
    for _ in range(n_passes):
        min_index = np.minimum(min_index, min_index[ancestor])
        ancestor = ancestor[ancestor]
    is_closed = predecessor[ancestor] != ancestor
    head = np.where(is_closed & (min_index == indices), indices, predecessor)
    rank = (head != indices).astype(np.int64)
    for _ in range(n_passes):
        rank, head = rank + rank[head], head[head]
    order = np.lexsort([rank, head, is_closed])
    return order, np.flatnonzero(rank[order] == 0)


def link_segments(segments: DataFrame) -> DataFrame:
    """Link the output of :func:`compute_contour_segments` into lines, one row each, numbered from 0 per contour.

    ``lats`` and ``lons`` (-180 to 180) list a line's points with higher values on the left. A closed line ends at
    its first point; an open line ends at the grid boundary or at missing values.
    """
    key_schema = segments.drop("start", "end").schema
    keys = key_schema.names

    def link_group(group: pa.Table) -> pa.Table:
        group = group.flatten()
        group = group.take(np.argsort(group["start.id"].to_numpy()))
        start_ids = group["start.id"].to_numpy()
        end_ids = group["end.id"].to_numpy()
        order, line_starts = _trace_lines(start_ids, end_ids)
        # A line consists of its first segment's start point followed by every segment's end point.
        points = np.insert(order + len(order), line_starts, order[line_starts])
        offsets = np.append(
            line_starts + np.arange(len(line_starts)), len(points)
        ).astype(np.int32)
        ids, lats, lons = (
            np.append(group[f"start.{x}"], group[f"end.{x}"])[points]
            for x in ("id", "lat", "lon")
        )
        line_columns = {
            "line_no": np.arange(len(line_starts), dtype=np.int32),
            "is_closed": ids[offsets[:-1]] == ids[offsets[1:] - 1],
            "n_points": np.diff(offsets),
            "lats": pa.ListArray.from_arrays(offsets, lats),
            "lons": pa.ListArray.from_arrays(offsets, lons),
        }
        return pa.table(
            {name: group[name][: len(line_starts)] for name in keys} | line_columns
        )

    contour_groups = repartition_by_keys(segments, *keys).groupBy(*keys)
    return contour_groups.applyInArrow(
        link_group, StructType([*key_schema, *StructType.fromDDL(_LINE_SCHEMA)])
    )

"""Tiled tables for vectors and matrices too large for one task. Each binary value is a serialized NumPy array."""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.execution import TASK_WAVES, get_parallelism, repartition_by_keys
from tallymill.operators.kernels.arrays import to_matrix

TILE_KEY = ["set_id", "tile"]

MIN_TILES = 3
MIN_TILE_POINTS = 1000

RowDict = dict[str, Any]


def _serialize_value(value: Any) -> Any:
    if not isinstance(value, np.ndarray):
        return value
    np.save(buffer := io.BytesIO(), value)
    return buffer.getvalue()


def _deserialize_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[RowDict]:
    for row in (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        non_null = {name: value for name, value in row.items() if value is not None}
        yield non_null | {
            name: np.load(io.BytesIO(value))
            for name, value in non_null.items()
            if isinstance(value, bytes)
        }


def merge_rows(rows: Iterable[RowDict]) -> RowDict:
    """Merge several rows into one, summing arrays in the same column."""
    merged = {}
    for name, value in (item for row in rows for item in row.items()):
        merged[name] = (
            merged[name] + value
            if isinstance(value, np.ndarray) and name in merged
            else value
        )
    return merged


def map_groups(
    tables: Sequence[DataFrame],
    keys: Sequence[str],
    function: Callable[[Iterator[RowDict]], Iterable[RowDict]],
    schema: str,
    order: Sequence[str] = (),
    n_groups: int = 0,
) -> DataFrame:
    """Union ``tables``, group by ``keys`` and stream each group's rows through ``function``, omitting null fields.

    Output rows are projected to ``schema``, with the keys filled in. If given, ``n_groups`` sets the partition count,
    and consecutive values of the last key go to different partitions, which hash partitioning would not guarantee.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, rows in groupby(
            _deserialize_rows(batches), lambda row: {name: row[name] for name in keys}
        ):
            for result in function(rows):
                output_row = {
                    name: _serialize_value((key | result).get(name))
                    for name in arrow_schema.names
                }
                yield pa.RecordBatch.from_pylist([output_row], arrow_schema)

    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    )
    if n_groups:
        partitioned = unioned.repartitionById(
            n_groups, pmod(F.hash(*keys[:-1]), n_groups) + col(keys[-1])
        )
    else:
        partitioned = repartition_by_keys(unioned, *keys)
    return partitioned.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def assign_tiles(points: DataFrame, max_points: int) -> DataFrame:
    """Derive ``n_tiles`` from ``set_size`` and assign each point a ``tile`` by hashing its id.

    Use the fewest tiles that still give every core a few blocks, because each tile is shuffled once per other tile.
    """
    tiles_for_parallelism = math.isqrt(
        2 * TASK_WAVES * get_parallelism(points.sparkSession)
    )
    lower_bounds = f"{MIN_TILES}, least({tiles_for_parallelism}, set_size div {MIN_TILE_POINTS}), ceil(set_size / {max_points})"
    with_tile_count = points.withColumn(
        "n_tiles", expr(f"int(greatest({lower_bounds}))")
    )
    return with_tile_count.withColumn("tile", expr("pmod(hash(point_id), n_tiles)"))


def pack(points: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Group by ``keys`` and pack each column's values into one serialized array, ordered by ``point_id``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("point_id")
        arrays = {
            name: to_matrix(group[name]) if name == "vec" else group[name].to_numpy()
            for name in columns
        }
        return pa.table(
            {key: group[key][:1] for key in keys}
            | {name: [_serialize_value(a)] for name, a in arrays.items()}
        )

    schema = ", ".join(
        [
            points.select(*keys).schema.toNullable().toDDL(),
            *(f"{name} binary" for name in columns),
        ]
    )
    projected = points.select(*dict.fromkeys([*keys, "point_id", *columns]))
    return (
        repartition_by_keys(projected, *keys)
        .groupBy(*keys)
        .applyInArrow(pack_group, schema)
    )


def replicate_rows(
    df: DataFrame, index_column: str = "tile", count: str = "n_tiles", first: str = "0"
) -> DataFrame:
    """Replicate each row once per ``index_column`` value in ``[first, count)``. Both bounds are SQL expressions."""
    return df.withColumn(index_column, expr(f"explode(sequence({first}, {count} - 1))"))


def tile_pairs(tiles: DataFrame, *columns: str) -> list[DataFrame]:
    """Replicate tiles to the ``left <= right`` blocks of a symmetric matrix, prefixing ``columns`` with their side."""
    left = replicate_rows(
        tiles.withColumnRenamed("tile", "left"), "right", first="left"
    )
    right = replicate_rows(
        tiles.withColumnRenamed("tile", "right"), "left", count="right + 1"
    )
    sides = {"left": left, "right": right}
    return [
        df.withColumnsRenamed({name: f"{side}_{name}" for name in columns})
        for side, df in sides.items()
    ]

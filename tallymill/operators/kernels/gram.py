"""Exact kernel matrices as long-format tables.

A matrix is partitioned into blocks, each with its own join key, so the work per task is independent of the matrix size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest, least

from tallymill.execution import get_parallelism, repartition_by_keys, with_session_conf
from tallymill.functions.vectors import gaussian_kernel, squared_distance
from tallymill.operators.joins import lookup_join
from tallymill.operators.kernels.sets import PointSets
from tallymill.sources.parquet import read_parquet, write_and_read_back
from tallymill.sources.splits import scan_one_split_per_task

TILE_POINTS = 512
# When matrix rows are collected into lists, a value takes about 150 bytes in the scan task and 17 bytes in a list.
VALUES_PER_FILE = 1_000_000
LISTED_VALUES_PER_TASK = 20_000_000

_BLOCK_KEY = ["set_id", "left_tile", "right_tile"]


def _replicate_to_blocks(
    points: DataFrame,
    side: str,
    other_side: str,
    first: str,
    last: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build one side of the block join: hash points into ``n_tiles`` and replicate them per tile of the other side."""
    replicated = points.withColumn(
        "tile", expr("pmod(hash(point_id), n_tiles)")
    ).selectExpr(
        "set_id",
        f"point_id AS {side}_id",
        *(f"{name} AS {side}_{name}" for name in ("vec", *carry)),
        f"tile AS {side}_tile",
        f"explode(sequence({first}, {last})) AS {other_side}_tile",
    )
    # Force a sort-merge join: Spark's size estimate ignores the replication, so it could wrongly choose a broadcast.
    return repartition_by_keys(replicated, *_BLOCK_KEY).hint("merge")


def pairs_within_sets(points: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return ids, vectors and ``carry`` columns for each unordered pair of points in a set, including self-pairs.

    ``points`` must have an ``n_tiles`` column.
    """
    left = _replicate_to_blocks(points, "left", "right", "tile", "n_tiles - 1", carry)
    pairs = left.join(
        _replicate_to_blocks(points, "right", "left", "0", "tile", carry), _BLOCK_KEY
    )
    return pairs.filter("left_tile < right_tile OR left_id <= right_id")


def kernel_matrix(
    points: DataFrame,
    bandwidth: float,
    dimension: int | None = None,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return ``set_id``, ``left_id``, ``right_id`` and ``kernel_value`` within each set, for ``left_id <= right_id``.

    The output size is inherently quadratic, so prefer a feature map when an approximation is acceptable.
    """
    points = points.select("set_id", "point_id", "vec")
    with_set_size = PointSets(points, tile_points).with_large_size(points)
    pairs = pairs_within_sets(
        with_set_size.withColumn(
            "n_tiles", expr(f"int(coalesce(ceil(set_size / {tile_points}), 1))")
        )
    )
    kernel_value = gaussian_kernel(
        squared_distance("left_vec", "right_vec", dimension), bandwidth
    ).alias("kernel_value")
    ordered_ids = least("left_id", "right_id").alias("left_id"), greatest(
        "left_id", "right_id"
    ).alias("right_id")
    return pairs.select("set_id", *ordered_ids, kernel_value)


def cross_kernel(
    left: DataFrame,
    right: DataFrame,
    bandwidth: float,
    dimension: int | None = None,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``kernel_value`` for the Cartesian product of two point tables.

    Each table is tiled according to its own size, so points are not replicated when joined with only a few landmarks.
    """
    n_left_tiles, n_right_tiles = (
        df.count() // tile_points + 1 for df in (left, right)
    )
    n_left_tiles = max(
        n_left_tiles, get_parallelism(left.sparkSession) // n_right_tiles
    )

    def build_side(
        points: DataFrame, side: str, other_side: str, n_tiles: int, n_other_tiles: int
    ) -> DataFrame:
        tiled = points.selectExpr(
            "0 AS set_id", "point_id", "vec", f"{n_tiles} AS n_tiles"
        )
        return _replicate_to_blocks(
            tiled, side, other_side, "0", str(n_other_tiles - 1)
        )

    pairs = build_side(left, "left", "right", n_left_tiles, n_right_tiles).join(
        build_side(right, "right", "left", n_right_tiles, n_left_tiles), _BLOCK_KEY
    )
    kernel_value = gaussian_kernel(
        squared_distance("left_vec", "right_vec", dimension), bandwidth
    )
    return pairs.select("left_id", "right_id", kernel_value.alias("kernel_value"))


def store_matrix(matrix: DataFrame, path: str) -> DataFrame:
    """Write a matrix and read it back so that its rows can be collected by ``left_id`` in tasks of bounded size.

    Spark collects lists by sorting a task's entire input, on both sides of the shuffle. File size is therefore capped,
    and each file is scanned by a separate task. If the session has too few shuffle partitions even for the collected
    lists, the values are first repartitioned into as many partitions as there are files.
    """
    spark = matrix.sparkSession
    stored = write_and_read_back(
        with_session_conf(
            matrix, {"spark.sql.files.maxRecordsPerFile": VALUES_PER_FILE}
        ),
        path,
    )
    values = scan_one_split_per_task(
        spark, lambda session: read_parquet(session, path, stored.schema)
    )
    n_files = len(stored.inputFiles())
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_files * VALUES_PER_FILE <= n_partitions * LISTED_VALUES_PER_TASK:
        return values
    return values.repartition(n_files, "left_id")


def predict_from_matrix(
    matrix: DataFrame, coefficients: DataFrame, *others: Column
) -> DataFrame:
    """Compute ``prediction`` per ``left_id``: the sum of its kernel values weighted by each training point's ``alpha``.

    ``others`` are additional aggregates over a point's row of the matrix.
    """
    weighted = lookup_join(
        matrix, coefficients.selectExpr("point_id AS right_id", "alpha"), "right_id"
    )
    return weighted.groupBy("left_id").agg(
        *others, expr("sum(kernel_value * alpha) AS prediction")
    )

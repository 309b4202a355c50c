"""Separate data sets that fit in a single task from those that must be partitioned into tiles."""

import warnings
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, desc, expr

from tallymill.execution import materialize, repartition_by_keys
from tallymill.operators.joins import salted_join
from tallymill.operators.ordering import with_position

# Exact computation is quadratic in the set size, so warn about sets with more points than this.
WARN_POINTS = 5000

# Largest set processed in a single task. At this size, the kernel matrix takes under 400 MB.
MAX_TASK_POINTS = 7000

MAX_BROADCAST_SETS = 100_000


class PointSets:
    """Points grouped by ``set_id``. One counting pass finds the large sets, those with more than ``max_points``."""

    def __init__(self, points: DataFrame, max_points: int):
        self._points = points
        sizes = points.groupBy("set_id").agg(count("*").alias("set_size"))
        above_threshold = sizes.filter(col("set_size") > min(max_points, WARN_POINTS))
        largest_sets = above_threshold.orderBy(desc("set_size"), "set_id").take(
            MAX_BROADCAST_SETS + 1
        )
        if largest_sets and largest_sets[0].set_size > WARN_POINTS:
            set_id, size = largest_sets[0]
            warnings.warn(
                f"set {set_id} has {size:,} points; the work on it is quadratic",
                RuntimeWarning,
                stacklevel=3,
            )
        self._sizes = sizes.filter(col("set_size") > max_points)
        self._large = [row for row in largest_sets if row.set_size > max_points]

    def with_large_size(self, points: DataFrame) -> DataFrame:
        """Add ``set_size``, which is null for points in small sets."""
        if not self._large:
            return points.withColumn("set_size", expr("bigint(NULL)"))
        if len(self._large) > MAX_BROADCAST_SETS:
            return salted_join(points, self._sizes, "set_id", "left")
        sizes = points.sparkSession.createDataFrame(
            pa.Table.from_pylist([row.asDict() for row in self._large])
        )
        return points.join(broadcast(sizes), "set_id", "left")

    def map_small(
        self, function: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``function`` to each set that fits in a single task."""
        small_sets = (
            self.with_large_size(self._points)
            .filter("set_size IS NULL")
            .drop("set_size")
        )
        return (
            repartition_by_keys(small_sets, "set_id")
            .groupBy("set_id")
            .applyInArrow(function, schema)
        )

    def large(self) -> DataFrame | None:
        """Materialize the large sets' points with ``set_size`` and ``position`` by id. Return None if there are none."""
        if not self._large:
            return None
        points = self.with_large_size(self._points).filter("set_size IS NOT NULL")
        return materialize(with_position(points, ["point_id"], ["set_id"]))

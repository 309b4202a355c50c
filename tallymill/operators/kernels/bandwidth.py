"""Estimate the kernel bandwidth with the median heuristic, without computing all pairwise distances.

Pairwise distances within random buckets give a confidence interval for the median. This suffices unless the median
falls at a gap between clusters of distances, where a few pairs determine which side it is on. The search then
continues level by level, as in a dual-tree algorithm (Gray and Moore 2000):

1. Partition the points into cells. Distance bounds resolve entire cell pairs as below or above the interval.
2. Prune cells whose pairs are all resolved. The next level partitions the remaining points more finely.
3. Classify the remaining cell pairs as *near* or *far*, and count each class exactly. Sampling then only has to
   estimate the misclassified point pairs. These are rare at a gap, so a small sample estimates their count accurately.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    ln,
    pmod,
    rint,
    xxhash64,
)

from tallymill.functions.vectors import squared_distance
from tallymill.operators.kernels.cell_pairs import CellPairs
from tallymill.operators.kernels.gram import TILE_POINTS, pairs_within_sets

TOLERANCE = 0.02
STANDARD_ERRORS = 6

INITIAL_PAIRS = 250_000
MIN_BUCKET_POINTS = 4
LEVEL_BUCKET_POINTS = 128
GROWTH_FACTOR = 4
BINS_PER_E_FOLD = 2000


def _histogram(
    points: DataFrame,
    n_points: int,
    n_buckets: int,
    near: DataFrame | None,
    dimension: int | None,
    seed: int,
) -> np.ndarray:
    """Return ascending log-scale bins of squared distances within random buckets, with far and near pair counts."""
    bucket = pmod(xxhash64(lit(seed), "point_id"), n_buckets)
    bucketed = points.withColumns(
        {"set_id": bucket, "n_tiles": lit(n_points // n_buckets // TILE_POINTS + 1)}
    )
    if near is None:
        pairs = pairs_within_sets(bucketed).withColumn("is_near", lit(None))
    else:
        join_keys = {
            "left": least("left_cell", "right_cell"),
            "right": greatest("left_cell", "right_cell"),
        }
        pairs = (
            pairs_within_sets(bucketed, carry=["cell"])
            .withColumns(join_keys)
            .join(broadcast(near), list(join_keys), "left")
        )
    bins = rint(
        ln(squared_distance("left_vec", "right_vec", dimension)) * BINS_PER_E_FOLD
    ).alias("bin")
    counts = (
        pairs.filter("left_id != right_id")
        .groupBy(bins)
        .agg(count_if(isnull("is_near")), count("is_near"))
    )
    histogram = counts.withColumn(
        "bin", expr(f"coalesce(exp(bin / {BINS_PER_E_FOLD}), 0)")
    )
    return np.array(histogram.toArrow().sort_by("bin").columns)


@dataclass
class _MedianSearch:
    """Search state for the two middle squared distances: their ``ranks`` among pairs of ``points``, and their bounds."""

    points: DataFrame
    n_points: int
    ranks: np.ndarray
    low: np.ndarray
    high: np.ndarray
    best: np.ndarray | None = None
    near: DataFrame | None = None
    n_near: int = 0

    def sample(self, n_buckets: int, dimension: int | None, seed: int) -> None:
        """Tighten the bounds to a confidence interval, or to the exact values if there is only one bucket.

        Two points share a bucket with probability ``1 / n_buckets``, and these events are pairwise independent, so
        the variance of a sampled pair count is at most its mean.
        """
        sq_dists, far_counts, near_counts = _histogram(
            self.points, self.n_points, n_buckets, self.near, dimension, seed
        )
        edges = np.concatenate([[0], sq_dists, [np.inf]])
        far_below = np.cumsum([0, *far_counts])
        near_above = near_counts.sum() - np.cumsum([0, *near_counts])
        deviation = (
            np.sqrt(far_below + near_above + STANDARD_ERRORS**2 / 4)
            + STANDARD_ERRORS / 2
        )
        margin = STANDARD_ERRORS * math.sqrt(n_buckets * (n_buckets - 1)) * deviation
        # Estimated cumulative pair count at each bin edge, minus each target rank.
        excess = (
            n_buckets * (far_below - near_above)
            + (self.n_near - self.ranks).astype(float)[:, None]
        )
        self.low = np.maximum(
            self.low, np.where(excess + margin < 0, edges[1:], 0).max(axis=1)
        )
        self.high = np.minimum(
            self.high, np.where(excess - margin >= 0, edges[:-1], np.inf).min(axis=1)
        )
        self.best = np.where(excess >= 0, edges[:-1], np.inf).min(axis=1)

    def settle(self, cells: CellPairs) -> None:
        """Tighten the bounds using the cell-pair bounds, prune fully resolved cells, and classify pairs as near or far."""
        self.low = np.maximum(self.low, cells.at_ranks(cells.lower, self.ranks))
        self.high = np.minimum(self.high, cells.at_ranks(cells.upper, self.ranks))
        bin_ratio = math.exp(1 / BINS_PER_E_FOLD)
        is_below = cells.upper * bin_ratio < self.low[0]
        is_above = cells.lower > self.high[1] * bin_ratio
        is_unresolved = ~is_below & ~is_above
        active_cells = np.union1d(cells.left[is_unresolved], cells.right[is_unresolved])
        is_retained = np.isin(cells.left, active_cells) & np.isin(
            cells.right, active_cells
        )
        self.ranks = self.ranks - cells.n_pairs[is_below & ~is_retained].sum()
        self.points = cells.members.rows.filter(col("cell").isin(active_cells.tolist()))
        self.n_points = self.points.count()

        distance_order = np.flatnonzero(is_retained)[
            np.argsort(cells.typical[is_retained])
        ]
        cumulative_counts = np.cumsum(np.append(0, cells.n_pairs[distance_order]))
        near_idx = distance_order[: np.abs(cumulative_counts - self.ranks[0]).argmin()]
        table = pa.table(
            {
                "left": cells.left[near_idx],
                "right": cells.right[near_idx],
                "is_near": np.ones(len(near_idx), bool),
            }
        )
        self.near, self.n_near = (
            self.points.sparkSession.createDataFrame(table),
            cumulative_counts[len(near_idx)],
        )

    def bandwidth(self, tolerance: float) -> float | None:
        """Return the best estimate clamped to within ``tolerance`` of both bounds, or None if they are too far apart."""
        middle_values = self.low, self.best.clip(self.low, self.high), self.high
        low, best, high = (math.sqrt(pair.mean() / 2) for pair in middle_values)
        min_allowed = high * (1 - tolerance)
        max_allowed = low * (1 + tolerance)
        return (
            min(max(best, min_allowed), max_allowed)
            if min_allowed <= max_allowed
            else None
        )


def _search(
    points: DataFrame, n_points: int, dimension: int | None, seed: int, tolerance: float
) -> float:
    n_pairs, levels = math.comb(n_points, 2), []
    ranks = np.array([(n_pairs + 1) // 2, n_pairs // 2 + 1], object)
    search = _MedianSearch(
        points.select("point_id", "vec"),
        n_points,
        ranks,
        np.zeros(2),
        np.full(2, np.inf),
    )
    search.sample(
        n_buckets := max(
            min(n_points // MIN_BUCKET_POINTS, n_pairs // INITIAL_PAIRS), 1
        ),
        dimension,
        seed,
    )
    while search.bandwidth(tolerance) is None and n_buckets > 1:
        levels.append(CellPairs.of(search.points, seed - len(levels) - 1))
        search.settle(levels[-1])
        n_buckets = max(
            min(n_buckets // GROWTH_FACTOR, search.n_points // LEVEL_BUCKET_POINTS), 1
        )
        if search.bandwidth(tolerance) is None:
            search.sample(n_buckets, dimension, seed + len(levels))
    for level in levels:
        level.members.release()
    return search.bandwidth(tolerance)


def median_bandwidth(
    points: DataFrame,
    dimension: int | None = None,
    seed: int = 42,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Return one row with ``n_points`` and ``bandwidth``, the square root of half the median pairwise squared distance.

    The estimate is within the relative ``tolerance`` at the confidence set by ``STANDARD_ERRORS``, and is null for
    fewer than two points. Only histograms and summaries of a fixed number of cells are collected to the driver.
    """
    n_points = points.count()
    bandwidth = (
        _search(points, n_points, dimension, seed, tolerance) if n_points > 1 else None
    )
    result_cols = lit(n_points).cast("bigint").alias("n_points"), lit(bandwidth).cast(
        "double"
    ).alias("bandwidth")
    return points.sparkSession.range(1, numPartitions=1).select(*result_cols)

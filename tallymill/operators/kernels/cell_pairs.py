"""Distance bounds between Voronoi cells, used to count point pairs without computing their distances.

Each point is assigned to the nearest of a few sampled pivots. One pass aggregates each cell's squared distances to
every pivot. Bounds follow from the triangle inequality and from projection onto the line between two pivots.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from tallymill.execution import ScratchTable, coalesce_for_summary, repartition_if_small
from tallymill.operators.kernels.arrays import to_matrix

NUM_CELLS = 256
CHUNK_ROWS = 1024

# Safety margin, well above the relative rounding error of a squared distance.
BOUND_TOLERANCE = 1e-9


def _squared_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Compute squared distances from coordinate differences, which preserves precision far from the origin."""
    with np.errstate(over="ignore"):
        return sum((a[:, None] - b) ** 2 for a, b in zip(points.T, pivots.T))


def _iter_distance_chunks(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    chunks = (
        batch[start : start + CHUNK_ROWS]
        for batch in batches
        for start in range(0, len(batch), CHUNK_ROWS)
    )
    return (
        (chunk, _squared_distances(to_matrix(chunk["vec"]), pivots)) for chunk in chunks
    )


def _summarize_cells(members: DataFrame, pivots: np.ndarray) -> np.ndarray:
    """Aggregate squared distances per cell and pivot: count, sum, min, max and minimum margin over the assigned pivot."""
    reducers = {
        "size": np.add,
        "total": np.add,
        "least": np.minimum,
        "greatest": np.maximum,
        "lead": np.minimum,
    }

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc = np.multiply.outer(
            [0, 0, np.inf, 0, np.inf], np.ones((len(pivots), len(pivots)))
        )
        for chunk, sq_dists in _iter_distance_chunks(batches, pivots):
            cells = chunk["cell"].to_numpy()
            margin = np.nan_to_num(
                sq_dists * (1 - BOUND_TOLERANCE) - sq_dists.min(axis=1, keepdims=True),
                posinf=0,
            )
            for stat, reducer, values in zip(
                acc, reducers.values(), (1, sq_dists, sq_dists, sq_dists, margin)
            ):
                reducer.at(stat, cells, values)
        flat_indices = np.flatnonzero(acc[0])
        yield pa.record_batch(
            [flat_indices, *(stat.take(flat_indices) for stat in acc)],
            ["place", *reducers],
        )

    partials = coalesce_for_summary(members).mapInArrow(
        summarize, "place bigint, " + ", ".join(f"{name} double" for name in reducers)
    )
    merged = partials.groupBy("place").agg(
        F.sum("size"), F.sum("total"), F.min("least"), F.max("greatest"), F.min("lead")
    )
    flat_indices, *columns = (column.to_numpy() for column in merged.toArrow())
    stats = np.zeros((len(reducers), len(pivots) ** 2))
    stats[:, flat_indices] = columns
    return stats.reshape(-1, len(pivots), len(pivots))


@dataclass(frozen=True)
class CellPairs:
    """Exact point-pair counts (``n_pairs``) and squared distance bounds for each cell pair with ``left <= right``.

    Squared distances lie in ``[lower, upper]``, mostly near ``typical``. ``members`` stores each point with its ``cell``.
    """

    members: ScratchTable
    left: np.ndarray
    right: np.ndarray
    n_pairs: np.ndarray
    lower: np.ndarray
    typical: np.ndarray
    upper: np.ndarray

    @classmethod
    def of(cls, points: DataFrame, seed: int) -> Self:
        """Partition two or more points into at most ``NUM_CELLS`` cells and compute the bounds for each cell pair."""
        sample = (
            points.orderBy(xxhash64(lit(seed), "point_id"))
            .limit(NUM_CELLS)
            .select("vec")
            .toArrow()
        )
        pivots = np.unique(to_matrix(sample["vec"]), axis=0)

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk, sq_dists in _iter_distance_chunks(batches, pivots):
                yield chunk.append_column("cell", pa.array(sq_dists.argmin(axis=1)))

        schema = "point_id bigint, vec array<double>, cell bigint"
        members = ScratchTable(
            repartition_if_small(points.select("point_id", "vec")).mapInArrow(
                assign_cells, schema
            )
        )
        sizes, sum_sq_dists, min_sq_dists, max_sq_dists, margin = _summarize_cells(
            members.rows, pivots
        )
        pivot_sq_dists = _squared_distances(pivots, pivots)
        radii = np.sqrt(max_sq_dists.diagonal()) * (1 + BOUND_TOLERANCE)
        with np.errstate(all="ignore"):
            projection_bound = np.where(
                pivot_sq_dists > 0,
                (margin + margin.T) / (2 * np.sqrt(pivot_sq_dists)),
                0,
            )
            triangle_lower = np.sqrt(min_sq_dists) - radii
            triangle_upper = np.sqrt(max_sq_dists) + radii
            lower = (
                np.fmax.reduce(
                    [projection_bound, triangle_lower, triangle_lower.T], initial=0
                )
                ** 2
            )
            upper = np.minimum(triangle_upper, triangle_upper.T) ** 2
            means = sum_sq_dists / sizes
            typical = means + means.T - pivot_sq_dists

        counts, (left, right) = sizes[:, 0].astype(np.int64).astype(
            object
        ), np.triu_indices(len(pivots))
        n_pairs = np.where(
            left == right,
            counts[left] * (counts[left] - 1) // 2,
            counts[left] * counts[right],
        )
        has_pairs = n_pairs > 0
        pair_idx = left[has_pairs], right[has_pairs]
        return cls(
            members,
            *pair_idx,
            n_pairs[has_pairs],
            lower[pair_idx],
            typical[pair_idx],
            upper[pair_idx],
        )

    def at_ranks(self, values: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the values at the given 1-based ranks, weighting each cell pair's value by its ``n_pairs``."""
        order = np.argsort(values)
        return values[order].take(
            np.searchsorted(np.cumsum(self.n_pairs[order]), ranks), mode="clip"
        )

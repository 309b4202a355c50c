"""Exact k-means on integer vectors, using equal-average equal-variance search (Baek, Jeon and Sung 1997).

A vector decomposes into its mean times (1, ..., 1) and an orthogonal residual, whose norm is its *deviation*. In n
dimensions, this gives two lower bounds on the squared distance between two vectors: n times the squared difference
of their means, and that value plus the squared difference of their deviations. The search sorts the centroids by
mean and scans outward from the vector's mean. The first bound terminates the scan and the second prunes individual
centroids, so exact integer distances are computed only for the remaining candidates.

Each iteration scans the data once. Tasks emit partial sums per centroid, so vectors are never shuffled, regardless
of cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    exists,
    explode,
    isnull,
    lit,
    posexplode,
    sha2,
    size,
)

from tallymill.execution import ScratchTable, coalesce_for_summary, materialize
from tallymill.llm.documents import repartition_small_corpus
from tallymill.operators.kernels.arrays import to_list_array, to_matrix

SLAB_VALUES = 1 << 18

# Centroids are broadcast to every task. This limit caps their total size at 128 MB.
MAX_CENTROID_VALUES = 1 << 24

# The lower bounds are doubles, so pruning uses a relative tolerance well above their rounding error.
TOLERANCE = 1e-9


def _mean_and_deviation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's scalar projection onto (1, ..., 1) and the norm of its residual."""
    means = vectors.mean(axis=1)
    return means * np.sqrt(vectors.shape[1]), np.linalg.norm(
        vectors - means[:, None], axis=1
    )


def _select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return ``np.int64`` if squared distances between rows cannot overflow it, else ``object`` (Python ints)."""
    max_abs = max(max(int(matrix.max()), -int(matrix.min())) for matrix in matrices)
    return np.int64 if 4 * max_abs**2 * matrices[0].shape[1] < 2**63 else object


def nearest(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Find the nearest centroid for each vector, breaking ties by lowest index.

    Return the centroid indices, the squared distances and the number of distances computed.
    """
    (mean, deviation), (centroid_means, centroid_devs) = _mean_and_deviation(
        vectors
    ), _mean_and_deviation(centroids)
    mean_order = np.argsort(centroid_means)
    margin = TOLERANCE * np.hypot(mean, deviation)
    start_pos = np.searchsorted(centroid_means[mean_order], mean)
    vectors = vectors.astype(_select_exact_dtype(vectors, centroids), copy=False)
    best_ids = np.full(len(vectors), -1)
    min_dists = np.zeros(len(vectors), vectors.dtype)
    radius = np.full(len(vectors), np.inf)
    n_computed = 0
    queue = [
        (np.arange(len(vectors)), start_pos, 1),
        (np.arange(len(vectors)), start_pos - 1, -1),
    ]
    while queue:
        rows, positions, direction = queue.pop(0)
        ids = mean_order.take(positions, mode="clip")
        mean_diff = np.abs(centroid_means[ids] - mean[rows])
        is_active = (
            (positions >= 0)
            & (positions < len(mean_order))
            & (mean_diff <= radius[rows])
        )
        if is_active.any():
            queue.append((rows[is_active], positions[is_active] + direction, direction))
        is_candidate = is_active & (
            np.hypot(mean_diff, centroid_devs[ids] - deviation[rows]) <= radius[rows]
        )
        rows, ids = rows[is_candidate], ids[is_candidate]
        diffs = vectors[rows] - centroids[ids].astype(vectors.dtype, copy=False)
        dists = np.einsum("ij,ij->i", diffs, diffs)
        n_computed = n_computed + len(rows)
        better = (
            (best_ids[rows] < 0)
            | (dists < min_dists[rows])
            | ((dists == min_dists[rows]) & (ids < best_ids[rows]))
        )
        rows = rows[better]
        best_ids[rows], min_dists[rows] = ids[better], dists[better]
        radius[rows] = (
            np.sqrt(dists[better].astype(float)) * (1 + TOLERANCE) + margin[rows]
        )
    return best_ids, min_dists, n_computed


def _split_batches(
    batches: Iterator[pa.RecordBatch], dimension: int
) -> Iterator[pa.RecordBatch]:
    max_rows = SLAB_VALUES // dimension + 1
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _update_centroids(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting the centroid of each non-empty cluster to its mean, rounded down."""
    centroids_bc = rows.sparkSession.sparkContext.broadcast(centroids)

    def sum_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_clusters, dimension = centroids_bc.value.shape
        # The last column holds the member count.
        sums = np.zeros((n_clusters, dimension + 1), object)
        for vectors in (
            to_matrix(batch["vector"]) for batch in _split_batches(batches, dimension)
        ):
            clusters = nearest(vectors, centroids_bc.value)[0]
            order = np.argsort(clusters)
            cluster_ids, starts = np.unique(clusters[order], return_index=True)
            padded = np.pad(vectors[order], ((0, 0), (0, 1)), constant_values=1).astype(
                _select_exact_dtype(vectors)
            )
            sums[cluster_ids] += np.add.reduceat(padded, starts).astype(object)
        for cluster_id in np.flatnonzero(sums[:, -1]):
            values = pa.array(
                [list(map(Decimal, sums[cluster_id]))], pa.list_(pa.decimal128(38))
            )
            yield pa.record_batch({"cluster": [cluster_id], "sums": values})

    partial_df = coalesce_for_summary(rows.select("vector")).mapInArrow(
        sum_vectors, "cluster bigint, sums array<decimal(38)>"
    )
    totals = (
        partial_df.select("cluster", posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    centroids_bc.destroy()
    sums = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    sums[totals[0].to_numpy(), totals[1].to_numpy()] = np.array(
        list(map(int, totals[2].to_pylist())), object
    )
    return np.where(
        sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids
    ).astype(np.int64)


def _filter_valid_vectors(vectors_df: DataFrame, dimension: int) -> DataFrame:
    df = vectors_df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )
    # The generator blocks predicate pushdown, which would re-evaluate the caller's vector expression for each filter.
    df = df.withColumn("vector", explode(array("vector")))
    return df.filter((size("vector") == dimension) & ~exists("vector", isnull))


def _assign_clusters(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    centroids_bc = rows.sparkSession.sparkContext.broadcast(centroids)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches, centroids_bc.value.shape[1]):
            clusters, sq_dists, _ = nearest(
                to_matrix(batch["vector"]), centroids_bc.value
            )
            if sq_dists.max() >= 2**63:
                raise OverflowError(
                    f"the squared distance of {batch['vec_id'][sq_dists.argmax()]} exceeds 64 bits"
                )
            assignments = {
                "cluster": clusters.astype(np.int32),
                "distance": sq_dists.astype(np.int64),
            }
            yield pa.record_batch({"vec_id": batch["vec_id"]} | assignments)

    return rows.mapInArrow(
        assign_partition, "vec_id bigint, cluster int, distance bigint"
    )


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model.

    ``centroids`` has one centroid per row. ``members`` has the ``vec_id``, ``cluster`` and squared ``distance`` of
    each training vector.
    """

    centroids: np.ndarray
    members: DataFrame

    def assign(self, vectors_df: DataFrame) -> DataFrame:
        """Assign new vectors to their nearest centroids, returning the same schema as ``members``."""
        return _assign_clusters(
            _filter_valid_vectors(vectors_df, self.centroids.shape[1]), self.centroids
        )

    def clusters(self) -> DataFrame:
        """Return one summary row per cluster, including empty clusters.

        The columns are ``cluster``, ``centroid``, ``n_members``, ``cluster_inertia`` and the total ``inertia``.
        """
        stats = np.zeros((2, len(self.centroids)), np.int64)
        for cluster_id, *values in (
            self.members.groupBy("cluster").agg(count("*"), F.sum("distance")).collect()
        ):
            stats[:, cluster_id] = values
        columns = {
            "cluster": np.arange(len(self.centroids), dtype=np.int32),
            "centroid": to_list_array(self.centroids),
            "n_members": stats[0],
            "cluster_inertia": stats[1],
            "inertia": np.full(len(self.centroids), np.int64(sum(stats[1].tolist()))),
        }
        return self.members.sparkSession.createDataFrame(pa.table(columns))


def fit(
    vectors_df: DataFrame, dimension: int, n_clusters: int, max_iter: int, seed: int = 0
) -> Clustering:
    """Fit k-means to a DataFrame with ``vec_id`` and integer ``vector`` columns.

    Only vectors with exactly ``dimension`` components and no nulls are used. Duplicate rows are all counted, and
    other columns are ignored.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order. Duplicate
    ids are ordered by vector, and null ids sort last. The number of centroids is capped at the number of vectors, so
    empty input produces none. Distance ties go to the lowest centroid index, and empty clusters keep their centroids.
    Components may have any magnitude, but a final squared distance or inertia that overflows 64 bits raises an error.
    """
    if (
        min(dimension, n_clusters) < 1
        or max_iter < 0
        or dimension * n_clusters > MAX_CENTROID_VALUES
    ):
        raise ValueError(
            f"the centroids must hold from 1 to {MAX_CENTROID_VALUES} values, and n_rounds be at least 0"
        )
    scratch = ScratchTable(
        _filter_valid_vectors(
            repartition_small_corpus(vectors_df.select("vec_id", "vector")), dimension
        )
    )
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        scratch.rows.orderBy(sample_key.asc_nulls_last(), "vector")
        .limit(n_clusters)
        .toArrow()
    )
    centroids = (
        to_matrix(sample["vector"])
        if len(sample)
        else np.zeros((0, dimension), np.int64)
    )
    for _ in range(max_iter):
        prev_centroids = centroids
        centroids = _update_centroids(scratch.rows, centroids)
        if np.array_equal(prev_centroids, centroids):
            break
    members_df = materialize(_assign_clusters(scratch.rows, centroids))
    scratch.release()
    return Clustering(centroids, members_df)

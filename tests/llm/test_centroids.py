"""Tests for integer k-means against a brute-force reference that compares every vector with every centroid."""

import hashlib
import math

import numpy as np
import pytest

from tallymill.llm import centroids, jobs
from tests.support import assert_rows, collect_rows, sql_rows

SCHEMA = "vec_id bigint, vector array<bigint>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def nearest_centroid(vector, centers):
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, center)), cluster_id)
        for cluster_id, center in enumerate(centers)
    )[::-1]


def reference_k_means(rows, n_clusters, n_iterations, seed):
    shuffled_rows = sorted(
        rows,
        key=lambda row: ("z" if row[0] is None else sha256(f"{seed}:{row[0]}"), row[1]),
    )
    centers = [vector for _, vector in shuffled_rows[:n_clusters]]
    for _ in range(n_iterations):
        labels = [nearest_centroid(vector, centers)[0] for _, vector in rows]
        groups = [
            [row[1] for row, label in zip(rows, labels) if label == cluster_id]
            for cluster_id in range(len(centers))
        ]
        centers = [
            [sum(values) // len(group) for values in zip(*group)] or center
            for group, center in zip(groups, centers)
        ]
    return centers, [
        (vec_id, *nearest_centroid(vector, centers)) for vec_id, vector in rows
    ]


@pytest.mark.parametrize(
    ("spread", "shift"), [(2, 0), (200, 0), (3, 2**60), (2**40, -(2**50))]
)
def test_nearest_centroid_is_exact_with_ties_and_large_components(spread, shift):
    vectors, centers = np.split(
        np.random.default_rng(0).integers(-spread, spread, (530, 4)) + shift, [500]
    )
    labels, sq_distances, _ = centroids.nearest(vectors, centers)
    assert list(zip(labels, sq_distances)) == [
        nearest_centroid(vector, centers.tolist()) for vector in vectors.tolist()
    ]


@pytest.mark.parametrize(
    "pattern", [[1, 1, 1, 1], [1, -1, 1, -1]], ids=["mean", "deviation"]
)
def test_each_bound_prunes_most_distance_computations(pattern):
    rng = np.random.default_rng(0)
    vectors, centers = np.split(
        rng.integers(0, 5000, (1100, 1)) * pattern + rng.integers(-9, 9, (1100, 4)),
        [1000],
    )
    labels, sq_distances, n_computed = centroids.nearest(vectors, centers)
    assert list(zip(labels, sq_distances)) == [
        nearest_centroid(vector, centers.tolist()) for vector in vectors.tolist()
    ]
    assert n_computed < len(vectors) * len(centers) / 10


def test_fit_handles_edge_case_rows_and_many_duplicates(frame, monkeypatch):
    monkeypatch.setattr(centroids, "SLAB_VALUES", 50)
    rows = list(
        enumerate(
            np.random.default_rng(1).integers(-9, 9, (80, 2)).tolist() + [[-3, 4]] * 60
        )
    )
    rows += [(None, [50, 50]), (5, [7, 7]), (5, [7, 7]), (5, [-7, 0])]
    invalid_rows = [(200, None), (201, []), (202, [1, None]), (203, [1, 2, 3])]
    vectors_df = (
        frame(rows + invalid_rows, SCHEMA)
        .selectExpr("*", "'x' AS cluster", "'y' AS distance")
        .repartition(3)
    )
    clustering, (centers, assignments) = centroids.fit(
        vectors_df, 2, 12, 3, seed=4
    ), reference_k_means(rows, 12, 3, 4)
    assert_rows(clustering.members, assignments)
    assert_rows(clustering.assign(vectors_df), assignments)
    cluster_sizes = [
        sum(label == cluster_id for _, label, _ in assignments)
        for cluster_id in range(12)
    ]
    assert 0 in cluster_sizes
    assert_rows(
        clustering.clusters().select("cluster", "centroid", "n_members"),
        zip(range(12), centers, cluster_sizes),
    )


def test_int64_overflow_and_fewer_vectors_than_clusters(frame):
    rows = [(vec_id, [2**62 + vec_id**2, -(2**62)]) for vec_id in range(5)]
    for n_clusters in (2, 9):
        clustering = centroids.fit(frame(rows, SCHEMA).coalesce(1), 2, n_clusters, 2)
        assert_rows(clustering.members, reference_k_means(rows, n_clusters, 2, 0)[1])
    with pytest.raises(Exception, match="exceeds 64 bits"):
        centroids.fit(frame([(1, [2**40]), (2, [0])], SCHEMA), 1, 1, 1)


def test_job_matches_reference_k_means(spark, small_dir):
    embedding_rows = sql_rows(small_dir, "SELECT vec_id, embedding FROM embeddings")
    rows = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embedding_rows
    ]
    centers, assignments = reference_k_means(rows, 40, 5, 2)
    inertias = [
        sum(sq_distance for _, label, sq_distance in assignments if label == cluster_id)
        for cluster_id in range(40)
    ]
    cluster_stats = [
        (inertia, sum(inertias), sha256(",".join(map(str, center))))
        for inertia, center in zip(inertias, centers)
    ]
    assert_rows(
        jobs.embedding_clusters(spark, small_dir),
        [(*row, *cluster_stats[row[1]]) for row in assignments],
    )


def test_empty_input(frame):
    clustering = centroids.fit(frame([], SCHEMA), 3, 4, 2)
    assert collect_rows(clustering.members) == collect_rows(clustering.clusters()) == []

"""Tests for the Voronoi top-k join, compared with brute-force scoring of all pairs."""

import math

import numpy as np
import pytest

from tallymill.llm import jobs, neighbours
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    expected_sql_path,
    collect_rows,
    sql_rows,
)

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_neighbours(rows, query_indices, k):
    for i in query_indices:
        query_id, query = rows[i]
        candidates = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in rows[:i] + rows[i + 1 :]
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        )


def test_clustered_and_duplicate_vectors_across_blocks(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 3 * 25)
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 3 * 500)
    rng = np.random.default_rng(0)
    clustered = rng.integers(-200, 200, (8, 3))[
        rng.integers(8, size=600)
    ] + rng.integers(-9, 9, (600, 3))
    rows = list(enumerate(clustered.tolist() + [[150, 150, 150]] * 300))
    df = frame(rows, SCHEMA)
    result = neighbours.top_k_join(df.filter("vec_id % 6 = 0"), df, 4, skip_own=True)
    assert_rows(result, brute_force_neighbours(rows, range(0, 900, 6), 4))


def test_edge_case_rows_with_fewer_than_k_neighbours(frame):
    rows = [
        (0, [0, 0]),
        (1, [3, -1]),
        (1, [3, -1]),
        (1, [2, 5]),
        (2, []),
        (3, [1, 1, 7]),
        (-4, [2**30 + 1, 1]),
    ]
    invalid_rows = [(None, [9, 9]), (5, None), (6, [1, None])]
    df = frame(rows + invalid_rows, SCHEMA).selectExpr(
        "*", "'x' AS row", "'y' AS cell", "'z' AS score"
    )
    assert_rows(
        neighbours.top_k_join(df, df, 9, skip_own=True),
        brute_force_neighbours(rows, range(len(rows)), 9),
    )


def test_queries_from_another_table(frame):
    df = frame([(1, [2**30 + 1, 0]), (2, [2**30, 1]), (3, [-1, 0])], SCHEMA)
    expected = [(1, 1, 1, (2**30 + 1) ** 2), (1, 2, 2, (2**30 + 1) ** 2 - 1)]
    assert_rows(
        neighbours.top_k_join(frame([(1, [2**30 + 1, 2**30])], SCHEMA), df, 2), expected
    )


def test_large_magnitude_vectors_raise_only_on_score_overflow(frame):
    rows = [
        (0, [256, 0]),
        (1, [2**54 + 1, 3]),
        (2, [2**54, 9]),
        (3, [5, 5]),
        (4, [-(2**62), 0]),
    ]
    df = frame(rows, SCHEMA)
    assert_rows(
        neighbours.top_k_join(df.filter("vec_id IN (0, 3)"), df, 2, True),
        brute_force_neighbours(rows, [0, 3], 2),
    )
    subset_df = frame(rows[:2], SCHEMA)
    assert_rows(
        neighbours.top_k_join(subset_df, subset_df, 2, True),
        brute_force_neighbours(rows[:2], [0, 1], 2),
    )
    with pytest.raises(Exception, match="a score of query 1 exceeds 64 bits"):
        collect_rows(neighbours.top_k_join(df.filter("vec_id = 1"), df, 2, True))


def test_bounds_prune_most_pairs_for_clusters_with_mixed_norms(spark, frame):
    rng = np.random.default_rng(0)
    n_scored = spark.sparkContext.accumulator(0)
    directions = rng.normal(size=(50, 16))[rng.integers(50, size=10_000)] + rng.normal(
        0, 0.03, (10_000, 16)
    )
    vectors = (directions * rng.uniform(30, 90, (10_000, 1))).astype(int)
    vectors[1], vectors[50] = 2 * vectors[1], 0
    df = frame(rows := list(enumerate(vectors.tolist())), SCHEMA)
    result = neighbours.top_k_join(df.filter("vec_id % 50 = 0"), df, 5, True, n_scored)
    assert_rows(result, brute_force_neighbours(rows, range(0, 10_000, 50), 5))
    assert 0 < n_scored.value < 200 * 10_000 / 5


def test_quantize_raises_on_component_overflow(frame):
    with pytest.raises(Exception, match="exceeds 64 bits"):
        collect_rows(
            frame([([0.5, 1e30],)], "v array<float>").select(
                neighbours.quantize("v", 256)
            )
        )


def test_job_matches_brute_force(spark, small_dir):
    embeddings = sql_rows(small_dir, "SELECT vec_id, embedding FROM embeddings")
    rows = [
        (vec_id, [math.floor(256 * x) for x in embedding])
        for vec_id, embedding in embeddings
    ]
    expected = brute_force_neighbours(
        rows, [i for i, row in enumerate(rows) if row[0] % 50 == 0], 5
    )
    assert_rows(jobs.nearest_embeddings(spark, small_dir), expected)


def test_quantize_handles_null_and_non_finite_values(frame):
    vectors = frame([([0.5, -0.001, NAN, INF, None, 1e30],), (None,)], "v array<float>")
    assert_rows(
        vectors.select(neighbours.quantize("v", 256)),
        [([128, -1, None, None, None, None],), (None,)],
    )


def test_job_matches_reference_sql(spark, small_dir):
    sql = expected_sql_path(jobs.nearest_embeddings).read_text()
    assert (
        assert_matches_sql(jobs.nearest_embeddings(spark, small_dir), small_dir, sql)
        == 50
    )


@pytest.mark.parametrize(("queries", "data"), [([], [(1, [1])]), ([(1, [1])], [])])
def test_empty_input(frame, queries, data):
    assert (
        collect_rows(
            neighbours.top_k_join(frame(queries, SCHEMA), frame(data, SCHEMA), 3)
        )
        == []
    )

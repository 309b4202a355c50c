"""Test kernel jobs against dense in-memory NumPy reference implementations."""

from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tallymill.operators.kernels import (
    bandwidth,
    budget,
    elimination,
    sets,
    tiled_nystrom,
)
from tallymill.operators.kernels.arrays import kernel_block, solve_ridge
from tallymill.operators.kernels.bandwidth import median_bandwidth
from tallymill.operators.kernels.budget import search_budgets
from tallymill.operators.kernels.cell_pairs import CellPairs
from tallymill.operators.kernels.exact_ridge import (
    fit_distributed,
    evaluate_holdout_per_set,
    predict_distributed,
)
from tallymill.operators.kernels.feature_maps import (
    FOURIER_METHODS,
    FourierMap,
    NystromMap,
)
from tallymill.operators.kernels.gram import (
    cross_kernel,
    kernel_matrix,
    predict_from_matrix,
)
from tallymill.operators.kernels.pairs import relative_error
from tallymill.plans.kernels import features, regression, similarity
from tallymill.plans.kernels.points import read_labelled_points, read_valid_points
from tests.awkward_tables import write_table
from tests.support import (
    assert_rows,
    read_metrics,
    get_physical_plan,
    latest_version_path,
    collect_rows,
    run_sql,
)

VALID_VECTOR_FILTER = (
    "len(vec) = 10 AND len(list_filter(vec, lambda x: isfinite(x))) = 10"
)


class Points:
    """Valid points matching a SQL condition, sorted by point ID."""

    def __init__(self, data_dir, condition="true"):
        table = run_sql(
            data_dir,
            f"FROM kernel_points WHERE {VALID_VECTOR_FILTER} AND {condition} ORDER BY point_id",
        ).to_pydict()
        self.ids, self.sets, self.x = (
            np.array(table[name]) for name in ("point_id", "set_id", "vec")
        )
        self.y = np.array(table["y"], float)
        self.partners = table["paired_id"]

    def by_set(self):
        return [
            (int(set_id), np.flatnonzero(self.sets == set_id))
            for set_id in np.unique(self.sets)
        ]


def squared_distances(a, b):
    return sum((a[:, None, axis] - b[None, :, axis]) ** 2 for axis in range(a.shape[1]))


def kernel(a, b):
    return np.exp(-squared_distances(a, b) / 18)


def strided_sample(x, n_samples):
    return (
        x
        if len(x) <= n_samples
        else x[np.arange(n_samples) * (len(x) - 1) // (n_samples - 1)]
    )


def nystrom_features(x, landmarks):
    eigenvalues, eigenvectors = np.linalg.eigh(kernel(landmarks, landmarks))
    return (
        kernel(x, landmarks)
        @ eigenvectors
        @ np.diag(np.maximum(eigenvalues, 1e-10) ** -0.5)
        @ eigenvectors.T
    )


def frobenius_error(approximate, exact):
    return np.linalg.norm(np.subtract(approximate, exact)) / np.linalg.norm(exact)


def dual_coefficients(gram, y):
    return np.linalg.solve(gram + 0.01 * np.eye(len(y)), y)


def feature_matrix(features_df):
    return np.array([vector for _, vector in sorted(collect_rows(features_df))])


def expected_holdout(points):
    for set_id, indices in points.by_set():
        train, test = np.split(indices, [4 * len(indices) // 5])
        if len(train):
            alpha = dual_coefficients(
                kernel(points.x[train], points.x[train]), points.y[train]
            )
            predictions = kernel(points.x[test], points.x[train]) @ alpha
            mse = np.mean((points.y[test] - predictions) ** 2)
            yield from (
                (int(points.ids[i]), set_id, points.y[i], pred, mse)
                for i, pred in zip(test, predictions)
            )


def expected_budgets(points, tolerance):
    for set_id, indices in points.by_set():
        x = points.x[indices]
        for attempt in range(1, 20):
            z = nystrom_features(x, strided_sample(x, 2**attempt))
            error = frobenius_error(z @ z.T, kernel(x, x))
            if error < tolerance or z.shape[1] == len(x):
                yield set_id, len(x), attempt, z.shape[1], (
                    error if error >= 1e-6 else 0.0
                )
                break


@pytest.mark.parametrize("distance", [50.0, 1e7, 1e200])
@pytest.mark.parametrize("n_far", [3, 30])
def test_kernel_block_is_accurate_with_outliers(distance, n_far):
    x = np.random.default_rng(0).normal(size=(40, 10))
    x[:n_far, 0] += distance
    with np.errstate(over="ignore"):
        np.testing.assert_allclose(
            kernel_block(x, x, 3), kernel(x, x), atol=1e-12, rtol=0
        )


@pytest.mark.parametrize("n_points", [1, 384, 1000])
def test_single_task_block_solver_matches_dense_solver(n_points):
    x = np.random.default_rng(0).normal(size=(n_points, 3)).round()
    y = np.sin(np.arange(n_points))
    np.testing.assert_allclose(
        solve_ridge(x, y, 3, 0.01),
        dual_coefficients(kernel(x, x), y),
        atol=1e-8,
        rtol=0,
    )


def test_exact_ridge_per_set(spark, tables_dir):
    assert_rows(
        regression.ridge_exact_holdout(spark, tables_dir),
        expected_holdout(Points(tables_dir, "isfinite(y)")),
    )


def test_exact_ridge_with_set_exceeding_task_limit(spark, awkward_dir):
    scored_df = evaluate_holdout_per_set(
        read_labelled_points(spark, awkward_dir), 3, 0.01, max_task_points=40
    )
    assert_rows(scored_df, expected_holdout(Points(awkward_dir, "isfinite(y)")))


POINTS_SCHEMA = "point_id bigint, set_id bigint, vec array<double>, y double"


def test_tiled_solver_matches_single_task_solver(spark, frame):
    x = np.random.default_rng(1).normal(size=(900, 4))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    points_df = frame(
        zip(
            range(900),
            [0] * 500 + [1] * 280 + [2] * 80 + [3] * 40,
            x.tolist(),
            np.sin(x).sum(1),
        ),
        POINTS_SCHEMA,
    )
    n_tables = len(list(checkpoint_dir.iterdir()))
    tiled_df = evaluate_holdout_per_set(
        points_df, 3, 0.01, max_task_points=50, tile_points=70
    )
    assert_rows(tiled_df, evaluate_holdout_per_set(points_df, 3, 0.01))
    assert len(list(checkpoint_dir.iterdir())) <= n_tables + 4


def test_tiled_ridge_step_count_is_fixed_with_duplicates_and_extreme_labels(
    frame, monkeypatch
):
    rows = []
    expected = []
    write_spy = Mock(wraps=elimination.write_parquet)
    monkeypatch.setattr(elimination, "write_parquet", write_spy)
    for set_id, (n_distinct, scale) in enumerate([(1, 1.0), (7, 1e6), (60, 0.0)]):
        rng = np.random.default_rng(2)
        ids = range(60 * set_id, 60 * set_id + 60)
        x = rng.normal(size=(n_distinct, 3))[np.arange(60) % n_distinct]
        y = scale * rng.normal(size=60)
        rows += zip(ids, [set_id] * 60, x.tolist(), y)
        expected += zip(ids, kernel(x, x) @ dual_coefficients(kernel(x, x), y))
    points_df = frame(rows, POINTS_SCHEMA)
    assert_rows(
        predict_distributed(points_df, points_df, 3, 0.01, tile_points=20), expected
    )
    assert write_spy.call_count == 3


def test_tiled_ridge_with_empty_tiles_and_missing_train_or_target_rows(frame):
    x = np.random.default_rng(4).normal(size=(9, 3))
    y = np.arange(9.0)
    points_df = frame(zip(range(9), [0] * 7 + [1, 2], x.tolist(), y), POINTS_SCHEMA)
    train_df = points_df.filter("point_id < 4 OR set_id = 1")
    target_df = points_df.filter("point_id >= 4 AND set_id != 1")
    expected = kernel(x[4:7], x[:4]) @ dual_coefficients(kernel(x[:4], x[:4]), y[:4])
    assert_rows(
        predict_distributed(train_df, target_df, 3, 0.01, tile_points=1),
        zip(range(4, 7), expected),
    )
    assert (
        collect_rows(predict_distributed(train_df.limit(0), target_df, 3, 0.01)) == []
    )


def test_tiled_ridge_returns_dual_coefficients(frame):
    x = np.random.default_rng(6).normal(size=(80, 3))
    points_df = frame(zip(range(80), [5] * 80, x.tolist(), x[:, 0]), POINTS_SCHEMA)
    expected = zip([5] * 80, range(80), dual_coefficients(kernel(x, x), x[:, 0]))
    assert_rows(fit_distributed(points_df, 3, 0.01, tile_points=40), expected)


def test_budget_search(spark, tables_dir):
    assert_rows(
        similarity.kernel_budget_search(spark, tables_dir),
        expected_budgets(Points(tables_dir), 0.1),
    )


@pytest.mark.parametrize("tolerance", [0.1, 0.001])
def test_budget_search_with_set_exceeding_task_limit(spark, awkward_dir, tolerance):
    result_df = search_budgets(
        read_valid_points(spark, awkward_dir), 3, tolerance, max_task_points=40
    )
    assert_rows(result_df, expected_budgets(Points(awkward_dir), tolerance))


def test_budget_search_with_landmarks_exceeding_task_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiled_nystrom, "COLUMN_LANDMARKS", 4)
    x = np.random.default_rng(3).normal(scale=3, size=(33, 10))
    # Place two landmarks close enough to trigger the eigenvalue floor, plus a point collinear with them.
    x[1], x[2], x[15] = x[0], x[0] + 5e-6, x[0] + 0.3
    write_table(
        tmp_path,
        "kernel_points",
        [(i, (i > 16) + (i > 27), None, list(x[i]), None) for i in range(33)],
    )
    result_df = search_budgets(
        read_valid_points(spark, str(tmp_path)), 3, 0.1, max_task_points=2
    )
    expected = list(expected_budgets(Points(str(tmp_path)), 0.1))
    assert [row[3] for row in expected] == [16, 11, 5]
    assert_rows(result_df, expected, tolerance=1e-6)


def test_budget_search_with_duplicate_landmarks_across_column_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tiled_nystrom, "COLUMN_LANDMARKS", 24)
    monkeypatch.setattr(tiled_nystrom, "NEIGHBOURS", 2)
    monkeypatch.setattr(budget, "FIRST_ROUNDS", 5)
    x = np.random.default_rng(5).normal(scale=1.6, size=(150, 10))
    x[:50] = x[0]
    write_table(
        tmp_path, "kernel_points", [(i, 0, None, list(x[i]), None) for i in range(150)]
    )
    expected = list(expected_budgets(Points(str(tmp_path)), 0.13))
    assert expected[0][3] == 64
    assert_rows(
        search_budgets(
            read_valid_points(spark, str(tmp_path)), 3, 0.13, max_task_points=2
        ),
        expected,
    )


def test_tiled_kernel_matrix_matches_untiled(spark, awkward_dir):
    tiled_df = kernel_matrix(
        read_valid_points(spark, awkward_dir), 3, dimension=10, tile_points=9
    )
    assert_rows(tiled_df, similarity.kernel_gram_matrix(spark, awkward_dir))
    assert "Cartesian" not in get_physical_plan(
        tiled_df
    ) and "NestedLoop" not in get_physical_plan(tiled_df)


def test_kernel_matrix_with_large_set_count_exceeding_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sets, "MAX_BROADCAST_SETS", 1)
    tiled_df = kernel_matrix(read_valid_points(spark, awkward_dir), 3, tile_points=9)
    assert_rows(tiled_df, similarity.kernel_gram_matrix(spark, awkward_dir))


def test_predictions_from_cross_kernel(spark, awkward_dir):
    points_df = read_labelled_points(spark, awkward_dir)
    left = Points(awkward_dir, "isfinite(y) AND point_id < 0")
    right = Points(awkward_dir, "isfinite(y) AND point_id > 0")
    kernel_df = cross_kernel(
        points_df.filter("point_id < 0"),
        points_df.filter("point_id > 0"),
        3,
        tile_points=50,
    )
    assert kernel_df.count() == len(left.x) * len(right.x)
    predictions_df = predict_from_matrix(
        kernel_df, points_df.withColumnRenamed("y", "alpha")
    )
    assert_rows(
        predictions_df, zip(left.ids.tolist(), kernel(left.x, right.x) @ right.y)
    )


def test_kernel_between_tables_writes_parquet(spark, frame, tmp_path):
    tables = {
        "a": [(1, [0.0, 0.0]), (2, [1.0])],
        "b": [(1, [0.0, 0.0]), (5, [3.0, 4.0])],
    }
    for name, rows in tables.items():
        frame(rows, "point_id bigint, vec array<double>").write.parquet(
            f"{tmp_path}/{name}"
        )
    similarity.kernel_between_tables(
        spark, f"{tmp_path}/a", f"{tmp_path}/b", 5, 2, f"{tmp_path}/out"
    )
    assert_rows(
        spark.read.parquet(f"{latest_version_path(tmp_path / 'out')}/kernel"),
        [(1, 1, 1.0), (1, 5, np.exp(-0.5))],
    )


def test_predictions_from_saved_kernel(spark, tables_dir):
    points = Points(tables_dir)
    labelled = Points(tables_dir, "isfinite(y)")
    landmarks = strided_sample(labelled.x, 100)
    kernel_rows = kernel(points.x, landmarks)
    alpha = dual_coefficients(
        kernel(landmarks, landmarks), strided_sample(labelled.y, 100)
    )
    expected = zip(points.ids.tolist(), kernel_rows.tolist(), kernel_rows @ alpha)
    assert_rows(regression.kernel_cross_predict(spark, tables_dir), expected)


@pytest.fixture(params=[10**6, 1000], ids=["enough partitions", "too few partitions"])
def tiny_kernel_files(request, monkeypatch):
    """Limit each file to 1,050 kernel values so that some kernel rows span two files."""
    for name, value in {
        "VALUES_PER_FILE": 1050,
        "LISTED_VALUES_PER_TASK": request.param,
    }.items():
        monkeypatch.setattr(
            f"tallymill.operators.kernels.gram.{name}", value, raising=False
        )
    return request.param


def test_saved_kernel_aggregation_bounds_partition_sizes(
    spark, tmp_path, monkeypatch, tiny_kernel_files
):
    x = np.random.default_rng(0).normal(size=(400, 10))
    write_table(
        tmp_path,
        "kernel_points",
        [(i, 0, None, vec, vec[0]) for i, vec in enumerate(x.tolist())],
    )
    monkeypatch.setattr(
        regression,
        "predict_from_matrix",
        predict_spy := Mock(wraps=predict_from_matrix),
    )
    result_df = regression.kernel_cross_predict(
        spark, str(tmp_path), output=f"{tmp_path}/out"
    )
    kernel_rows = kernel(x, landmarks := strided_sample(x, 100))
    alpha = dual_coefficients(kernel(landmarks, landmarks), landmarks[:, 0])
    assert_rows(result_df, zip(range(400), kernel_rows.tolist(), kernel_rows @ alpha))
    assert get_physical_plan(result_df).count("Exchange hashpartitioning") == 1

    rows_per_file = [
        pq.read_metadata(path).num_rows
        for path in latest_version_path(tmp_path / "out").glob("kernel/*.parquet")
    ]
    kernel_df = predict_spy.call_args.args[0]
    scan_partition_sizes, result_partition_sizes = (
        Counter(collect_rows(df.select(spark_partition_id())))
        for df in (kernel_df, result_df)
    )
    assert sum(rows_per_file) == 40_000 and max(rows_per_file) <= 1050
    assert (
        max(scan_partition_sizes.values()) < 3000
        and 100 * max(result_partition_sizes.values()) < 3 * tiny_kernel_files
    )
    assert (
        result_df.sparkSession is spark
        and spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
    )


def test_duplicate_or_null_point_ids_share_a_kernel_row(
    spark, tmp_path, settings, tiny_kernel_files
):
    settings({"spark.sql.shuffle.partitions": "1"})
    x = np.random.default_rng(0).normal(size=(6, 10))
    points = zip(
        [2, 1, 7, 7, None, None], x.tolist(), [1.0, -1.0, None, None, None, None]
    )
    invalid_rows = [
        (8, 0, None, None, 1.0),
        (9, 0, None, [], 1.0),
        (10, 0, None, [None] * 10, 1.0),
    ]
    write_table(
        tmp_path,
        "kernel_points",
        [(point_id, 0, None, vec, y) for point_id, vec, y in points] + invalid_rows,
    )
    kernel_rows = kernel(x, x[[1, 0]])
    predictions = kernel_rows @ dual_coefficients(kernel_rows[[1, 0]], [-1.0, 1.0])
    expected = [
        (
            point_id,
            np.sort(kernel_rows[indices].T).ravel().tolist(),
            predictions[indices].sum(),
        )
        for point_id, indices in {2: [0], 1: [1], 7: [2, 3], None: [4, 5]}.items()
    ]
    assert_rows(regression.kernel_cross_predict(spark, str(tmp_path)), expected)


def test_spectrum_matches_full_matrix_eigenvalues(spark, awkward_dir, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    z = nystrom_features(x := Points(awkward_dir).x, strided_sample(x, 100))
    eigenvalues = np.linalg.eigvalsh(z @ z.T)[::-1][:100]
    expected = zip(range(1, 101), eigenvalues, eigenvalues.cumsum() / len(x))
    assert_rows(
        similarity.kernel_spectrum(spark, awkward_dir), expected, tolerance=1e-7
    )


def test_kernel_matrix_warns_on_large_set(spark):
    points_df = spark.range(5001).selectExpr(
        "7L AS set_id", "id AS point_id", "array(double(id)) AS vec"
    )
    with pytest.warns(RuntimeWarning, match="set 7 has 5,001 points"):
        kernel_matrix(points_df, 3)


@pytest.mark.parametrize(
    "job", [features.rff_feature_table, features.orf_feature_table]
)
def test_random_features_approximate_the_kernel(spark, tables_dir, job):
    points = Points(tables_dir)
    z = feature_matrix(job(spark, tables_dir))
    assert z.shape == (len(points.x), 500) and np.abs(z).max() <= np.sqrt(2 / 500)
    assert frobenius_error(z @ z.T, kernel(points.x, points.x)) < 0.15


def test_nystrom_features(spark, tables_dir):
    x = Points(tables_dir).x
    z = feature_matrix(features.nystrom_feature_table(spark, tables_dir))
    np.testing.assert_allclose(
        z, nystrom_features(x, strided_sample(x, 100)), atol=1e-8, rtol=0
    )


@pytest.mark.parametrize(
    "job", [features.rff_feature_table, features.nystrom_feature_table]
)
def test_saved_feature_map_output_is_identical_across_batch_sizes(
    spark, awkward_dir, tmp_path, settings, job
):
    expected = feature_matrix(job(spark, awkward_dir, output=str(tmp_path)))
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    np.testing.assert_array_equal(
        feature_matrix(features.map_new_points(spark, awkward_dir, str(tmp_path))),
        expected,
    )


def test_orf_frequencies_are_orthogonal_within_blocks():
    frequencies = FourierMap.orthogonal(2005, 10, 3.0, seed=1).frequencies
    block_gram = frequencies[10:20] @ frequencies[10:20].T
    assert frequencies.shape == (2005, 10) and np.allclose(
        block_gram, np.diag(np.diag(block_gram))
    )
    assert abs(frequencies.mean()) < 0.01 and frequencies.std() == pytest.approx(
        1 / 3, rel=0.02
    )


@pytest.mark.parametrize("draw", FOURIER_METHODS.values(), ids=FOURIER_METHODS)
def test_random_features_are_unbiased(draw):
    a, b = np.random.default_rng(0).normal(size=(2, 1, 5))
    mean = np.mean(
        [draw(1000, 5, 3.0, seed).paired_kernel(a, b) for seed in range(200)]
    )
    assert mean == pytest.approx(kernel(a, b).item(), abs=0.01)


@pytest.mark.parametrize("draw", FOURIER_METHODS.values(), ids=FOURIER_METHODS)
def test_paired_kernel_with_large_coordinates(draw):
    a, b = np.random.default_rng(0).normal(size=(2, 300, 10)) + np.eye(10)[0] * 1.7e9
    a[0, 1], a[1] = 1e40, 1.7e308
    exact = np.append([0, 0], kernel(a[2:], b[2:]).diagonal())
    assert frobenius_error(draw(2000, 10, 3.0, 42).paired_kernel(a, b), exact) < 0.1


def test_paired_kernel_is_symmetric_with_duplicate_landmarks():
    a, b = np.random.default_rng(0).normal(size=(2, 300, 10))
    nystrom = NystromMap.on(a[np.arange(100) % 30], 3.0)
    np.testing.assert_array_equal(
        nystrom.paired_kernel(a, b), nystrom.paired_kernel(b, a)
    )


def test_orf_has_lower_variance_than_rff():
    a, b = np.zeros((1, 10)), np.full((1, 10), 1.4)
    maps_by_method = [
        [draw(20, 10, 3.0, seed) for seed in range(3000)]
        for draw in FOURIER_METHODS.values()
    ]
    rff, orf = (
        [feature_map.paired_kernel(a, b) for feature_map in feature_maps]
        for feature_maps in maps_by_method
    )
    assert np.var(orf) < 0.85 * np.var(rff)


def test_random_landmarks(spark, awkward_dir):
    landmarks, reseeded_landmarks = (
        features.kernel_random_landmarks(spark, awkward_dir, 20, seed).collect()
        for seed in (1, 2)
    )
    assert [row.landmark_no for row in landmarks] == list(
        range(20)
    ) and landmarks != reseeded_landmarks
    assert len({row.point_id for row in landmarks} & set(Points(awkward_dir).ids)) == 20
    with pytest.raises(ValueError, match="unknown strategy"):
        features.kernel_landmarks(spark, awkward_dir, strategy="nearest")


def test_pair_approximations(spark, tables_dir):
    points = Points(tables_dir)
    vectors = dict(zip(points.ids.tolist(), points.x))
    pairs = [
        (point_id, paired_id)
        for point_id, paired_id in zip(vectors, points.partners)
        if paired_id in vectors
    ]
    actual = sorted(
        collect_rows(similarity.pair_kernel_approximations(spark, tables_dir))
    )
    assert_rows(
        [row[:3] for row in actual],
        [
            (a, b, np.exp(-np.sum((vectors[a] - vectors[b]) ** 2) / 18))
            for a, b in pairs
        ],
    )
    exact, *approximations = np.array([row[2:] for row in actual]).T
    assert all(frobenius_error(values, exact) < 0.1 for values in approximations)


def test_method_report(spark, shared_dir):
    report = {
        (row.method, row.budget): row
        for row in similarity.kernel_method_report(spark, shared_dir).collect()
    }
    points = Points(shared_dir)
    assert len(report) == 9 and {row.n_pairs for row in report.values()} == {
        sum(np.isin(points.partners, points.ids))
    }
    for (method, budget), row in report.items():
        low, high = (
            (0, 0.15) if method == "nystrom" else (1 / budget**0.5, 3.5 / budget**0.5)
        )
        assert low < row.mean_error < high and 0 < row.std_error < row.mean_error
        assert report[method, 500].mean_error < report[method, 50].mean_error


def median_heuristic_bandwidth(x):
    return np.sqrt(np.median(squared_distances(x, x)[np.triu_indices(len(x), 1)]) / 2)


def test_median_bandwidth(spark, tables_dir):
    x = Points(tables_dir).x
    assert collect_rows(similarity.kernel_median_bandwidth(spark, tables_dir)) == [
        (len(x), pytest.approx(median_heuristic_bandwidth(x), rel=0.01))
    ]


@pytest.mark.parametrize("n_shifted", [2000, 2050])
def test_median_bandwidth_with_two_clusters(frame, n_shifted):
    x = np.random.default_rng(0).normal(size=(4000, 10))
    x[:n_shifted, 0] += 30
    points_df = frame(enumerate(x.tolist()), "point_id bigint, vec array<double>")
    assert collect_rows(median_bandwidth(points_df, 10)) == [
        (4000, pytest.approx(median_heuristic_bandwidth(x), rel=0.02))
    ]


BARE_POINTS_SCHEMA = "point_id bigint, vec array<double>"


@pytest.fixture
def measured(monkeypatch):
    """Record the number of pairs evaluated in each sample of the median search."""
    pair_counts = []
    original_histogram = bandwidth._histogram

    def histogram_spy(*args):
        pair_counts.append((histogram := original_histogram(*args))[1:].sum())
        return histogram

    monkeypatch.setattr(bandwidth, "_histogram", histogram_spy)
    return pair_counts


def test_evaluated_pair_count_is_subquadratic_for_two_equal_clusters(frame, measured):
    pair_totals = []
    for n_points in (3000, 9000, 27_000):
        x = np.random.default_rng(0).normal(size=(n_points, 10))
        half = n_points // 2
        x[:half] += 8
        # All intra-cluster distances are smaller, so the median lies between inter-cluster ranks n / 4 and n / 4 + 1.
        (a, b), inter_cluster_sq_dists = np.split(x, 2), np.empty(0)
        for chunk in np.array_split(a, 30):
            sq_dists = (
                (chunk**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * chunk @ b.T
            )
            inter_cluster_sq_dists = np.partition(
                np.append(inter_cluster_sq_dists, sq_dists), half
            )[:half]
        expected = np.sqrt(
            np.sort(inter_cluster_sq_dists)[half // 2 - 1 : half // 2 + 1].mean() / 2
        )
        result_df = median_bandwidth(
            frame(enumerate(x.tolist()), BARE_POINTS_SCHEMA), 10
        )
        assert collect_rows(result_df) == [
            (n_points, pytest.approx(expected, rel=0.02))
        ]
        pair_totals.append(sum(measured) - sum(pair_totals))
    assert (
        pair_totals[1] < 3**1.5 * pair_totals[0]
        and pair_totals[2] < 3**1.5 * pair_totals[1]
        and pair_totals[2] < 27_000**2 / 20
    )


@pytest.mark.parametrize("sizes", [(1000, 1000), (1035, 990), (1036, 990)])
def test_median_bandwidth_resolves_duplicate_groups_from_bounds(frame, measured, sizes):
    x = np.repeat([[1e9, 1.0], [1e9, 7.0]], sizes, axis=0)
    result_df = median_bandwidth(frame(enumerate(x.tolist()), BARE_POINTS_SCHEMA))
    assert (
        collect_rows(result_df)
        == [(len(x), pytest.approx(median_heuristic_bandwidth(x), rel=0.001))]
        and len(measured) == 1
    )


def test_median_bandwidth_with_cluster_gap_and_extreme_outliers(frame):
    x = np.random.default_rng(1).normal(size=(2020, 3))
    x[:1100, 0] += 40
    x[-10:] *= np.logspace(3, 200, 10)[:, None]
    with np.errstate(over="ignore"):
        expected = median_heuristic_bandwidth(x)
    result_df = median_bandwidth(frame(enumerate(x.tolist()), BARE_POINTS_SCHEMA))
    assert collect_rows(result_df) == [(2020, pytest.approx(expected, rel=0.02))]


def test_cell_bounds_hold_for_every_pair_of_points(frame):
    x = np.random.default_rng(2).standard_cauchy(size=(900, 3)).round(1) + 1e6
    cells = CellPairs.of(frame(enumerate(x.tolist()), BARE_POINTS_SCHEMA), seed=1)
    cell_ids = np.array(
        [cell for _, _, cell in sorted(collect_rows(cells.members.rows))]
    )
    pair_lookup = np.zeros((cell_ids.max() + 1,) * 2, int)
    pair_lookup[cells.left, cells.right] = pair_lookup[cells.right, cells.left] = range(
        len(cells.left)
    )
    a, b = np.triu_indices(len(x), 1)
    pair_ids = pair_lookup[cell_ids[a], cell_ids[b]]
    sq_dists = squared_distances(x, x)[a, b]
    assert np.bincount(pair_ids).tolist() == cells.n_pairs.tolist()
    assert (cells.lower[pair_ids] <= sq_dists * (1 + 1e-12)).all() and (
        sq_dists <= cells.upper[pair_ids] * (1 + 1e-12)
    ).all()


@pytest.mark.parametrize("values", [[], [1.0], [2.0, 2.0], [0.0, 1.0, 10.0, 100.0]])
def test_median_bandwidth_with_few_points(frame, values):
    points_df = frame(
        [(point_id, [value]) for point_id, value in enumerate(values)],
        "point_id bigint, vec array<double>",
    )
    expected = (
        pytest.approx(median_heuristic_bandwidth(np.c_[values]), rel=0.001)
        if len(values) > 1
        else None
    )
    assert collect_rows(median_bandwidth(points_df)) == [(len(values), expected)]


def test_nystrom_ridge_matches_dual_solution(spark, tables_dir, tmp_path):
    points = Points(tables_dir, "isfinite(y)")
    n_train = 4 * len(points.x) // 5
    z = nystrom_features(points.x, strided_sample(points.x[:n_train], 100))
    alpha = dual_coefficients(z[:n_train] @ z[:n_train].T, points.y[:n_train])
    predictions = z @ z[:n_train].T @ alpha
    expected = [
        (int(point_id), i < n_train, alpha[i] if i < n_train else None, predictions[i])
        for i, point_id in enumerate(points.ids)
    ]
    assert_rows(
        regression.ridge_nystrom_fit(spark, tables_dir, output=str(tmp_path)),
        expected,
        tolerance=1e-7,
    )
    assert read_metrics(tmp_path)["nystrom"]["test_mse"] == pytest.approx(
        np.mean((points.y - predictions)[n_train:] ** 2)
    )


def test_saved_model_scores_unlabelled_points(spark, tables_dir):
    train = Points(tables_dir, "isfinite(y)")
    unlabelled = Points(tables_dir, "isfinite(y) IS NOT TRUE")
    z, z_unlabelled = (
        nystrom_features(x, strided_sample(train.x, 100))
        for x in (train.x, unlabelled.x)
    )
    expected = z_unlabelled @ z.T @ dual_coefficients(z @ z.T, train.y)
    assert_rows(
        regression.ridge_score_unlabelled(spark, tables_dir),
        zip(unlabelled.ids.tolist(), expected),
    )


def test_random_feature_ridge_predicts_held_out_points(spark, tables_dir, tmp_path):
    points = Points(tables_dir, "isfinite(y)")
    n_train = 4 * len(points.x) // 5
    actual = sorted(
        collect_rows(
            regression.ridge_rff_holdout(spark, tables_dir, output=str(tmp_path))
        )
    )
    for method in FOURIER_METHODS:
        _, ids, y, predictions = map(
            np.array, zip(*(row for row in actual if row[0] == method))
        )
        mse = np.mean((y - predictions) ** 2)
        assert ids.tolist() == points.ids[n_train:].tolist()
        assert read_metrics(tmp_path)[method]["test_mse"] == pytest.approx(mse)
        assert mse <= (0.15 if n_train >= 1000 else 0.5) * np.mean(
            (y - points.y[:n_train].mean()) ** 2
        )


def test_relative_error_of_exact_and_all_zero_approximations(frame):
    df = frame([(0.5, 0.0), (1.0, 0.0)], "exact double, blank double")
    assert collect_rows(
        df.agg(relative_error("exact", "exact"), relative_error("exact", "blank"))
    ) == [(0, 1)]

"""Tests that run jobs on small synthetic inputs and check hand-calculated results."""

from datetime import datetime

import pytest

from tallymill.cli import JOBS
from tallymill.sources.tables import SCHEMAS
from tests.awkward_tables import to_arrow_table, write_table
from tests.support import INF, NAN, assert_rows

RUN = datetime(2025, 6, 30, 18)
NEXT = datetime(2025, 7, 1)
LAST = datetime(2025, 7, 1, 6)
T500 = ("t", "isobaricInhPa", 500)
T850 = ("t", "isobaricInhPa", 850)
GH500 = ("gh", "isobaricInhPa", 500)
GH850 = ("gh", "isobaricInhPa", 850)
T2M = ("2t", "heightAboveGround", 2)
RAIN = ("tp", "surface", 0)
A, B, C = (40.0, 0.0), (40.0, 359.75), (60.0, 0.0)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables and runs a job on them.

    Rows can be tuples or dicts. Columns omitted from a dict default to null.
    """

    def run_job(job, **tables):
        for name, rows in tables.items():
            columns = to_arrow_table([], SCHEMAS[name]).column_names
            row_tuples = [
                tuple(map(row.get, columns)) if isinstance(row, dict) else row
                for row in rows
            ]
            write_table(tmp_path, name, row_tuples)
        return JOBS[job](spark, str(tmp_path))

    return run_job


def at(run_time, step, field, values_by_point):
    return [
        (run_time, step, *field, *point, value)
        for point, value in values_by_point.items()
    ]


def members(point, values, field=T2M):
    return [
        (RUN, 6, member_id, *field, *point, value)
        for member_id, value in enumerate(values)
    ]


def test_ensemble_summary(run):
    rows = members(A, [60, 50, NAN, 40], RAIN) * 2 + members(A, [250], T500)
    expected = [
        (RUN, 6, *RAIN, *A, 3, 50.0, 10.0, 41.0, 45.0, 55.0, 59.0, 1 / 3),
        (RUN, 6, *T500, *A, 1, 250.0, None, 250.0, 250.0, 250.0, 250.0, None),
    ]
    assert_rows(run("ensemble_summary", ensemble_grid=rows), expected)


def test_ensemble_scores(run):
    rows = members(A, [280, 282]) + members(B, [290, 294]) * 2 + members(C, [1])
    # At A and B, CRPS is 1 - 1/2 and 4 - 2/2, ensemble mean error is 0 and 4, and variance is 2 and 8.
    result = run(
        "ensemble_scores",
        ensemble_grid=rows,
        forecast_grid=at(NEXT, 0, T2M, {A: 281, B: 296, C: 1}),
    )
    assert_rows(result, [(6, 2, 1.75, 8**0.5, 5**0.5)])


def test_ensemble_rank_histogram(run):
    rows = members(A, range(31)) + members(B, range(31)) + members(C, range(30))
    result = run(
        "ensemble_rank_histogram",
        ensemble_grid=rows,
        forecast_grid=at(NEXT, 0, T2M, {A: 3, B: 99, C: 5}),
    )
    assert_rows(
        result,
        [
            (6, rank, 1, 0.5) if rank in (3, 31) else (6, rank, 0, 0.0)
            for rank in range(32)
        ],
    )


def test_ensemble_reliability(run):
    rows = (
        members(A, [300] * 9 + [298.15]) + members(B, [300]) + members(C, [300, 0, 0])
    )
    analyses = at(NEXT, 0, T2M, {A: 299, B: 298.15, C: 290})
    expected = [(6, 9, 2, 0.95, 0.5), (6, 3, 1, 1 / 3, 0.0)]
    assert_rows(
        run("ensemble_reliability", ensemble_grid=rows, forecast_grid=analyses),
        expected,
    )


def test_forecast_rmse(run):
    forecasts = (
        at(RUN, 6, T500, {A: 251, B: 243, C: 0})
        + at(RUN, 6, T500, {A: 251})
        + at(RUN, 12, T500, {A: 1})
    )
    result = run(
        "forecast_rmse",
        forecast_grid=forecasts + at(NEXT, 0, T500, {A: 250, B: 250, C: NAN}),
    )
    assert_rows(result, [(*T500, 6, 2, 5.0)])


def test_forecast_anomaly_correlation(run):
    forecasts = at(RUN, 6, GH500, {A: 103, B: 104, (10.0, 0.0): 9}) + at(
        RUN, 12, GH500, {A: 103, B: 104}
    )
    analyses = at(NEXT, 0, GH500, {A: 104, B: 103, (10.0, 0.0): 9}) + at(
        LAST, 0, GH500, {A: 100, B: 95}
    )
    normals = [
        (*GH500, month, *point, value)
        for point in (A, B, (10.0, 0.0))
        for month, value in ((6, 0), (7, 100))
    ]
    result = run(
        "forecast_anomaly_correlation",
        forecast_grid=forecasts + analyses,
        climatology=normals,
    )
    assert_rows(result, [(RUN, 6, 2, 0.96, 12), (RUN, 12, 2, -0.8, 12)])


def test_forecast_t500_mean(run):
    rows = at(RUN, 0, T500, {A: 263.15, B: 243.15}) * 2 + at(
        RUN, 6, T500, {A: 253.15, B: INF}
    )
    rows += at(RUN, 0, T850, {A: 1}) + at(NEXT, 0, T500, {A: 274.15})
    expected = [
        (RUN, *A, 2, -15.0, -30.0, -15.0),
        (RUN, *B, 1, -30.0, -30.0, -15.0),
        (NEXT, *A, 1, 1.0, 1.0, 1.0),
    ]
    assert_rows(run("forecast_t500_mean", forecast_grid=rows), expected)


def test_forecast_thickness(run):
    gh500_rows = at(RUN, 0, GH500, {A: 5500, B: 5600}) * 2 + at(
        RUN, 6, GH500, {A: 5700}
    )
    gh850_rows = at(RUN, 0, GH850, {A: 1500, B: None, C: 1}) + at(
        RUN, 6, GH850, {A: 1400}
    )
    expected = [(RUN, 0, *A, 4000.0, 4150.0), (RUN, 6, *A, 4300.0, 4150.0)]
    assert_rows(
        run("forecast_thickness", forecast_grid=gh500_rows + gh850_rows), expected
    )


def test_forecast_catalog(run):
    rows = (
        at(RUN, 12, T500, {A: 1, B: NAN}) * 3
        + at(RUN, 0, T500, {A: 2, C: None})
        + at(RUN, 6, RAIN, {A: 0})
    )
    expected = [(RUN, *T500, [0, 12], 3, 2, 2, 4), (RUN, *RAIN, [6], 1, 1, 0, 0)]
    assert_rows(run("forecast_catalog", forecast_grid=rows), expected)


def test_forecast_region_stats(run):
    rows = at(RUN, 0, T500, {(0.0, 0.0): 30, C: 0, A: NAN}) + at(RUN, 0, T500, {C: 0})
    assert_rows(
        run("forecast_region_stats", forecast_grid=rows),
        [(RUN, 0, *T500, 2, 0.0, 30.0, 15.0, 20.0)],
    )


def test_forecast_nearest_level(run):
    tied = (
        at(RUN, 0, (*T850[:2], 825), {A: 1, C: 2})
        + at(RUN, 0, (*T850[:2], 875), {A: 3, B: NAN}) * 2
    )
    result = run(
        "forecast_nearest_level",
        forecast_grid=tied + at(RUN, 6, T500, {A: 4}) + at(RUN, 6, GH850, {A: 5}),
    )
    assert_rows(
        result,
        [(RUN, 0, *A, 875, 3.0), (RUN, 0, *B, 875, None), (RUN, 6, *A, 500, 4.0)],
    )


def test_forecast_latitude_band_mean(run):
    rows = at(
        RUN, 6, GH500, {A: 10, (49.75, 0.0): 20, (-32.0, 180.0): 7, B: None}
    ) + at(RUN, 6, GH500, {A: 10})
    expected = [(RUN, 6, 40, 0.0, NEXT, 2, 15.0), (RUN, 6, -40, -180.0, NEXT, 1, 7.0)]
    assert_rows(run("forecast_latitude_band_mean", forecast_grid=rows), expected)


def test_forecast_meteogram(run):
    values = {
        T2M: 293.15,
        ("prmsl", "meanSea", 0): 101_300,
        RAIN: 2,
        ("u", *T850[1:]): 3,
        ("v", *T850[1:]): -4,
    }
    rows = [(RUN, 6, *field, *B, value) for field, value in values.items()] + at(
        RUN, 6, ("u", *T850[1:]), {A: 1}
    )
    places = [
        (1, "west", 39.875, -0.13),
        (2, "halfway", 40.1, -0.125),
        (3, "off the grid", 40.125, 0.0),
    ]
    expected = [
        (1, RUN, 6, NEXT, 20.0, 1013.0, 2.0, 5.0),
        (2, RUN, 6, NEXT, None, None, None, None),
    ]
    assert_rows(run("forecast_meteogram", forecast_grid=rows, places=places), expected)


def test_forecast_rain_intervals(run):
    totals = [
        (RUN, step, *RAIN, *A, total)
        for step, total in ((0, 9), (6, 3), (6, 3), (12, NAN), (30, 1.8))
    ]
    expected = [
        (RUN, 6, *A, 0, NEXT, 3.0, 0.5),
        (RUN, 30, *A, 6, datetime(2025, 7, 2), -1.2, -0.05),
    ]
    result = run(
        "forecast_rain_intervals", forecast_grid=totals + at(NEXT, 6, RAIN, {A: 6})
    )
    assert_rows(result, [*expected, (NEXT, 6, *A, 0, LAST, 6.0, 1.0)])


def test_forecast_regrid(run):
    rows = at(
        RUN,
        0,
        T500,
        {
            (-0.25, 359.75): 100,
            (-0.25, 0.0): 0,
            (0.0, 359.75): 0,
            (0.0, 0.0): 0,
            (0.25, 0.0): NAN,
        },
    )
    interpolated = {
        (-2, 3598): 64.0,
        (-2, 3599): 32.0,
        (-1, 3598): 32.0,
        (-1, 3599): 16.0,
    }
    target_points = [(lat, lon) for lat in (-2, -1, 0) for lon in (3598, 3599, 0)]
    expected = [
        (RUN, 0, *T500, *point, interpolated.get(point, 0.0)) for point in target_points
    ]
    assert_rows(run("forecast_regrid", forecast_grid=rows * 2), expected)


@pytest.mark.parametrize(
    "job, expected",
    [
        ("word_count", [("öl", 3), ("a,", 1), ("b", 1)]),
        ("word_count_single_space", [("öl", 2), ("", 3), ("a,\tb öl", 1)]),
    ],
)
def test_word_counts(run, job, expected):
    texts = ["Öl  öl ", "A,\tb ÖL", "", None]
    assert_rows(run(job, documents=[{"text": text} for text in texts]), expected)


def test_user_buyer_membership(run):
    log = [{"user_id": user} for user in (1, 1, 2, None)]
    orders = [{"customer_id": user} for user in (1, 1, 3, None)]
    assert_rows(
        run("user_buyer_membership", user_log=log, purchases=orders),
        [(1, True), (2, False)],
    )


def test_log_duplicate_sessions(run):
    log = [
        {"seq": -seq, "session_id": session}
        for seq, session in enumerate([5, 6, None, 5, None, 5, 7])
    ]
    assert_rows(run("log_duplicate_sessions", user_log=log), [(5, 3, -5)])


def test_log_distinct_users(run):
    rows = [
        ("", "buy", 1, 7),
        ("", "buy", 1, 8),
        ("", "buy", None, 8),
        (None, "buy", None, None),
    ]
    log = [dict(zip(("region", "action", "user_id", "item_id"), row)) for row in rows]
    assert_rows(
        run("log_distinct_users", user_log=log),
        [("", "buy", 3, 1, 2), (None, "buy", 1, 0, 0)],
    )


def test_taxi_frequent_values(run):
    trips = [{"pickup_zone": zone} for zone in [*range(1, 12), *[9] * 9, None]]
    tied = [
        ("pickup_zone", rank, zone, 1, 0.05, 1)
        for rank, zone in enumerate(["1", "10", "11", *"234567"], 2)
    ]
    assert_rows(
        run("taxi_frequent_values", taxi_trips=trips),
        [("pickup_zone", 1, "9", 10, 0.5, 1), *tied],
    )


def test_country_sales_totals(run):
    rows = [("ES", 2.5), ("ES", 2.5), ("ES", -1), ("ES", INF), ("es", 1), (None, NAN)]
    result = run(
        "country_sales_totals",
        ventas=[{"pais": country, "importe": amount} for country, amount in rows],
    )
    assert_rows(result, [("ES", 4, 4.0), ("es", 1, 1.0), (None, 1, None)])

"""Tests that compare column expressions with plain Python results."""

import hashlib
import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import lit

from tallymill.functions import hashing, numeric, temporal, text, vectors, weather
from tests.support import INF, NAN, collect_rows


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates an expression over the given values of column ``x``."""
    return lambda expression, values, dtype: [
        row[0]
        for row in collect_rows(
            frame([(value,) for value in values], f"x {dtype}").select(expression)
        )
    ]


def test_safe_percentage_returns_zero_when_undefined(frame):
    rows = [
        (1.0, 4.0),
        (-1.0, 4.0),
        (2.0, 0.0),
        (0.0, -0.0),
        (None, 1.0),
        (1.0, NAN),
        (INF, 1.0),
        (1.0, INF),
    ]
    actual = collect_rows(
        frame(rows, "tip double, total double").select(
            numeric.safe_percentage("tip", "total")
        )
    )
    assert actual == [(25.0,), (-25.0,)] + [(0.0,)] * 6


def test_clip_preserves_null_and_nan(apply):
    clipped = apply(
        numeric.clip("x", -1, 10), [-5.0, 3.0, 11.0, INF, None, NAN], "double"
    )
    assert clipped[:5] == [-1, 3, 10, 10, None] and math.isnan(clipped[5])


def test_classify_uses_first_matching_rule(apply):
    rules = [("in", [1, 2], "listed"), ("<", 5, "small")]
    classes = apply(numeric.classify("x", rules, "other"), [1, 4, 5, None], "int")
    assert classes == ["listed", "small", "other", "unknown"]
    with pytest.raises(ValueError, match="unknown comparison"):
        numeric.classify("x", [("~", 1, "a")], "b")


def test_bins_include_upper_edge(apply):
    labels = apply(
        numeric.bin_label("x", [0, 50, 200], ["low", "mid"]),
        [0.0, 50.0, 50.01, 200.0, 201.0, NAN],
        "double",
    )
    assert labels == [None, "low", "mid", "mid", None, None]
    with pytest.raises(ValueError):
        numeric.bin_label("x", [1, 0], ["a"])


@pytest.mark.parametrize(
    "edges", [range(3, 28, 3), range(5400, 5881, 40), range(-10, 11, 5)]
)
def test_bin_index_is_exact_near_edges(apply, edges):
    values = [
        math.nextafter(edge, towards) for edge in edges for towards in (-INF, edge, INF)
    ] + [-1e300, 1e300]
    expected = [sum(edge < value for edge in edges) for value in values]
    assert apply(numeric.bin_index("x", edges), [*values, None], "double") == [
        *expected,
        None,
    ]


def test_to_cents_rounds_decimal_representation_half_up(apply):
    amounts = [0.07, -1234.56, 1.005, -2.675, 0.004, 1e20]
    expected = [
        (Decimal(repr(amount)) * 100).quantize(1, ROUND_HALF_UP) for amount in amounts
    ]
    assert apply(numeric.to_cents("x"), [*amounts, NAN, INF, None], "double") == [
        *expected,
        None,
        None,
        None,
    ]


def test_divide_and_round_avoids_double_rounding(frame):
    rows = [
        (Decimal(3), 2),
        (Decimal(-3), 2),
        (Decimal(4_999_999), 10_000_000),
        (Decimal(10**24), 3),
    ]
    means = frame([*rows, (None, 0)], "total decimal(38,0), n bigint").select(
        numeric.divide_and_round("total", "n")
    )
    assert collect_rows(means) == [
        ((total / n).quantize(1, ROUND_HALF_UP),) for total, n in rows
    ] + [(None,)]


@pytest.mark.parametrize("n_buckets", [1, 100, 1000, 2**31])
def test_sha256_bucket_uses_full_digest(apply, n_buckets):
    items = ["hello", "", "ñ📦", "-7"]
    expected = [
        int.from_bytes(hashlib.sha256(item.encode()).digest()) % n_buckets
        for item in items
    ]
    assert apply(hashing.sha256_bucket("x", n_buckets), items, "string") == expected


def test_hash_functions(apply):
    assert apply(hashing.sha256_prefix("x"), ["apple", None], "string") == [
        981193698,
        None,
    ]
    assert apply(hashing.seeded_hash("x", 1), [7], "int") == apply(
        hashing.seeded_hash("x", 1), [7], "bigint"
    )
    low, high = apply(
        hashing.hash_to_unit_interval("x"), [-(2**63), 2**63 - 1], "bigint"
    )
    assert 0 < low < 1e-15 and 1 - 1e-15 < high < 1


def test_labels_lookups_and_word_splitting(apply):
    assert apply(text.numbered_label("n", "x", digits=3), [7, 12345, None], "int") == [
        "n007",
        "n12345",
        None,
    ]
    assert apply(text.look_up("x", {"a": 1}), ["a", "A", None], "string") == [
        1,
        None,
        None,
    ]
    assert apply(text.split_words("x"), [" Uno\u00a0DOS\n", "", None], "string") == [
        ["uno", "dos"],
        [],
        None,
    ]


def test_temporal_functions_ignore_session_time_zone(apply):
    times = [datetime(2024, 3, 31, 2, 30, 0, 1), datetime(1969, 12, 31, 23, 59, 59)]
    assert (
        apply(
            temporal.from_epoch_micros(temporal.to_epoch_micros("x")),
            times,
            "timestamp_ntz",
        )
        == times
    )
    assert apply(temporal.format_iso_minute("x"), times, "timestamp_ntz") == [
        "2024-03-31T02:30",
        "1969-12-31T23:59",
    ]
    assert apply(temporal.truncate_to_hour("x"), times, "timestamp_ntz") == [
        datetime(2024, 3, 31, 2),
        datetime(1969, 12, 31, 23),
    ]
    assert apply(
        temporal.hours_between("x", temporal.add_hours("x", lit(30))),
        times,
        "timestamp_ntz",
    ) == [30, 30]
    dates = apply(
        temporal.parse_strict_date("x"),
        ["2024-02-29", "2023-02-29", "2024-2-9"],
        "string",
    )
    assert dates == [date(2024, 2, 29), None, None]


@pytest.mark.parametrize("dimension", [2, None])
def test_vector_arithmetic(frame, dimension):
    pairs = frame(
        [([0.0, 0.0], [3.0, 4.0]), ([0.1, 0.7], [0.1, 0.7])],
        "a array<double>, b array<double>",
    )
    sq_dist = vectors.squared_distance("a", "b", dimension)
    actual = collect_rows(
        pairs.select(
            sq_dist,
            vectors.gaussian_kernel(sq_dist, 5),
            vectors.dot("a", "b", dimension),
        )
    )
    assert actual == [
        (25.0, pytest.approx(math.exp(-0.5)), 0.0),
        (0.0, 1.0, pytest.approx(0.5)),
    ]


def test_is_valid_vector_requires_expected_length_and_finite_values(apply):
    candidates = [
        [1.0, 2.0],
        [1.0],
        [],
        None,
        [1.0, None],
        [None, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    assert (
        list(
            map(
                bool,
                apply(vectors.is_valid_vector("x", 2), candidates, "array<double>"),
            )
        )
        == [True] + [False] * 8
    )


def test_weather_unit_and_coordinate_conversions(apply):
    assert apply(weather.celsius_to_fahrenheit("x"), [0.0, 100.0, -40.0], "double") == [
        32,
        212,
        -40,
    ]
    signed_lons = apply(
        weather.signed_longitude("x"), [0.0, 179.75, 180.0, 359.75, -190.0], "double"
    )
    assert signed_lons == [0, 179.75, -180, -0.25, 170]
    assert apply(
        weather.nearest_longitude("x"), [-0.125, -0.126, 359.9, 0.125], "double"
    ) == [0, 359.75, 0, 0.25]

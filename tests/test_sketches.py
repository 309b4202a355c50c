"""Test batch and streaming sketches against exact results and their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.operators.sketches import tdigest
from tallymill.operators.sketches.bloom import BloomFilter
from tallymill.operators.sketches.count_min import CountMinSketch
from tallymill.operators.sketches.heavy_hitters import heavy_hitters
from tallymill.operators.sketches.hyperloglog import HyperLogLog
from tallymill.operators.sketches.kmv import KMinimumValues
from tallymill.operators.sketches.reservoir import Reservoir
from tallymill.operators.sketches.tdigest import TDigest
from tallymill.plans.activity import estimates
from tallymill.plans.corpus import word_counts
from tallymill.plans.streams import running_summaries
from tallymill.plans.taxi.trips import tdigest_trip_totals
from tallymill.sources.stored_table import StoredTable
from tests.support import assert_rows, expected_sql_path, collect_rows, sql_rows

BUILDERS = {
    "reservoir": lambda df, size=40: Reservoir.build(df, "id", size),
    "bloom": lambda df, size=999: BloomFilter.build(df, "item", size),
    "count_min": lambda df, size=50: CountMinSketch.build(df, "item", size, 3),
    "hyperloglog": lambda df, size=6: HyperLogLog.build(df, "item", size, ["key"]),
    "kmv": lambda df, size=16: KMinimumValues.build(df, "item", size, ["key"]),
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.range(2000).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "nullif(id * id % 701, 4) AS item"
    )


def grouped_values(data_dir, key_col, value_col, table):
    groups = defaultdict(list)
    for group, value in sql_rows(
        data_dir,
        f"SELECT {key_col}, {value_col} FROM {table} WHERE isfinite({value_col}) ORDER BY 2",
    ):
        groups[group].append(value)
    return groups


def assert_within_ranks(estimate, values, q, rank_error):
    n = len(values)
    low, high = (
        min(max(rank, 1), n)
        for rank in (
            math.floor((q - rank_error) * n),
            math.ceil((q + rank_error) * n) + 1,
        )
    )
    assert values[low - 1] <= estimate <= values[high - 1], (q, n)


@pytest.mark.parametrize("build", BUILDERS.values(), ids=BUILDERS)
def test_reloaded_and_merged_sketch_matches_full_build(spark, items, tmp_path, build):
    partial_sketch = build(items.filter("id < 300"))
    partial_sketch.save(StoredTable(spark, str(tmp_path)))
    merged = (
        type(partial_sketch)
        .load(StoredTable(spark, str(tmp_path)))
        .merge(build(items.filter("id >= 300")), build(items.limit(0)))
    )
    assert_rows(merged.table, build(items.repartition(3)).table)


@pytest.mark.parametrize("build", BUILDERS.values(), ids=BUILDERS)
def test_merge_rejects_incompatible_sketches(items, build):
    with pytest.raises(ValueError, match="differ"):
        build(items).merge(build(items, 7))


def test_load_rejects_wrong_sketch_type(spark, items, tmp_path):
    BUILDERS["bloom"](items).save(store := StoredTable(spark, str(tmp_path)))
    with pytest.raises(ValueError, match="does not hold"):
        CountMinSketch.load(store)


def test_reservoir_sample_is_complete_uniform_and_matches_streaming(spark, tables_dir):
    log = sql_rows(tables_dir, "SELECT seq, user_id, value FROM user_log ORDER BY seq")
    index_by_seq = {seq: index for index, (seq, *_) in enumerate(log)}
    sample = sorted(collect_rows(estimates.log_reservoir_sample(spark, tables_dir)))
    sampled_indices = sorted({index_by_seq[row[2]] for row in sample})
    assert len(sampled_indices) == min(1000, len(log))
    assert_rows(
        sample,
        [
            (row_no, len(log), *log[index])
            for row_no, index in enumerate(sampled_indices, start=1)
        ],
    )
    if len(log) >= 1000:
        assert all(
            70 <= bin_count <= 130
            for bin_count in np.bincount(np.array(sampled_indices) * 10 // len(log))
        )
    assert_rows(running_summaries.stream_reservoir_sample(spark, tables_dir), sample)


def test_reservoir_sample_varies_with_seed(items):
    first, second = (
        {row.id for row in Reservoir.build(items, "id", 50, seed).rows().collect()}
        for seed in (1, 2)
    )
    assert len(first & second) < 10


@pytest.mark.parametrize(
    "job", [estimates.bloom_buyer_probe, running_summaries.stream_bloom_filter]
)
def test_bloom_filter_has_no_false_negatives(spark, tables_dir, job):
    buyers = {
        buyer for (buyer,) in sql_rows(tables_dir, "SELECT customer_id FROM purchases")
    }
    users = {
        user
        for (user,) in sql_rows(
            tables_dir, "SELECT user_id FROM user_log WHERE user_id IS NOT NULL"
        )
    }
    probe_results = collect_rows(job(spark, tables_dir))
    positives = {
        user for user, maybe_present in probe_results if maybe_present is not False
    }
    assert (
        sorted(user for user, _ in probe_results) == sorted(users)
        and users & buyers <= positives
    )
    assert len(positives - buyers) <= 0.025 * len(users - buyers) + 3


def test_empty_and_saturated_bloom_filters(items):
    def get_distinct_probe_results(df):
        return collect_rows(
            BloomFilter.build(df, "item", 10, 1)
            .probe(items, "id")
            .select("maybe_present")
            .distinct()
        )

    assert get_distinct_probe_results(items.limit(0)) == [
        (False,)
    ] and get_distinct_probe_results(items) == [(True,)]


def test_count_min_never_undercounts_and_matches_streaming(spark, tables_dir):
    counts = dict(
        sql_rows(
            tables_dir,
            "SELECT item_id, count(*) FROM user_log WHERE item_id IS NOT NULL GROUP BY 1",
        )
    )
    total = sum(counts.values())
    actual = collect_rows(estimates.cms_item_frequencies(spark, tables_dir))
    assert sorted(item for item, *_ in actual) == sorted(counts)
    assert all(
        counts[item] <= estimate <= n_total == total
        for item, n_total, estimate in actual
    )
    assert (
        np.mean(
            [
                estimate - counts[item] <= 2.72 * total / 2000
                for item, _, estimate in actual
            ]
        )
        >= 0.98
    )
    assert_rows(running_summaries.stream_cms_frequencies(spark, tables_dir), actual)


def test_join_size_estimate(spark, tables_dir):
    sql = """SELECT (SELECT count(item_id) FROM user_log), (SELECT count(product_id) FROM purchases), count(*)
        FROM user_log JOIN purchases ON item_id = product_id"""
    ((n_left, n_right, size),) = sql_rows(tables_dir, sql)
    (actual,) = estimates.cms_join_size(spark, tables_dir).collect()
    assert (
        actual[:2] == (n_left, n_right)
        and size <= actual.estimate <= size + 2.72 * n_left * n_right / 2000
    )


def test_join_size_with_empty_or_incompatible_sketch(items):
    sketch, empty = (
        CountMinSketch.build(df, "item", 50, 3) for df in (items, items.limit(0))
    )
    assert sketch.join_size(empty).first()[1:] == (0, 0)
    assert {row.estimate for row in empty.estimate(items, "item").collect()} == {0}
    with pytest.raises(ValueError, match="differ"):
        sketch.join_size(CountMinSketch.build(items, "item", 50, 3, seed=1))


def test_hyperloglog_known_estimates(spark):
    numbers = spark.range(10_000)
    users = spark.range(1000).selectExpr("concat('user_', id) AS id")
    actual = [
        HyperLogLog.build(df, "id", 10).estimate().first().estimate
        for df in (numbers, users, users.limit(0))
    ]
    assert actual == pytest.approx([9674.441336, 1031.389192, 0])


@pytest.mark.parametrize("hash_name", ["sha256", "xxhash64"])
def test_hyperloglog_precision_reduction(spark, hash_name):
    high_precision, low_precision = (
        HyperLogLog.build(spark.range(50_000), "id", p, hash_name=hash_name)
        for p in (12, 5)
    )
    assert_rows(high_precision.reduced(5).table, low_precision.table)
    assert high_precision.estimate().first().estimate == pytest.approx(50_000, rel=0.05)


def test_distinct_users_per_item(spark, tables_dir):
    sql = "SELECT item_id, count(DISTINCT user_id) FROM user_log WHERE item_id + 0 * user_id IS NOT NULL GROUP BY 1"
    exact = dict(sql_rows(tables_dir, sql))
    actual = collect_rows(estimates.kmv_distinct_users(spark, tables_dir))
    assert sorted(item for item, *_ in actual) == sorted(exact)
    for item, is_exact, estimate in actual:
        assert is_exact == (exact[item] < 512) and estimate == pytest.approx(
            exact[item], rel=0 if is_exact else 0.25
        )


@pytest.mark.parametrize("n_values", [511, 512, 100_000])
def test_kmv_estimate_near_and_above_capacity(spark, n_values):
    ((is_exact, estimate),) = collect_rows(
        KMinimumValues.build(spark.range(n_values), "id").estimate()
    )
    assert is_exact == (n_values < 512) and estimate == pytest.approx(
        n_values, rel=0.15
    )


def assert_heavy_hitters(actual, counts, k):
    total = sum(counts.values())
    assert len(actual) <= k and {
        word for word, n in counts.items() if n > total / k
    } <= {word for word, *_ in actual}
    for word, estimate, n_total in actual:
        assert (
            n_total == total
            and max(counts[word] - total / k, 1) <= estimate <= counts[word]
        )


def test_frequent_words(spark, tables_dir):
    counts = dict(
        sql_rows(
            tables_dir,
            expected_sql_path(word_counts.word_count).read_text(encoding="utf-8"),
        )
    )
    assert_heavy_hitters(
        collect_rows(word_counts.word_heavy_hitters(spark, tables_dir)), counts, 1000
    )


@pytest.mark.parametrize(
    "item", ["if(id % 9 = 0, -1, id)", "if(id > 53000, -1, id % 40)", "7L", "id"]
)
def test_heavy_hitters_with_adversarial_input_order(spark, item):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(f"{item} AS item")
    assert_heavy_hitters(
        collect_rows(heavy_hitters(df, "item", 10)),
        Counter(value for (value,) in collect_rows(df)),
        10,
    )


@pytest.mark.parametrize(
    "job, key",
    [
        (estimates.tdigest_merged_quantiles, "action"),
        (running_summaries.stream_tdigest_quantiles, "region"),
    ],
)
def test_tdigest_quantiles_are_within_rank_error(spark, tables_dir, job, key):
    groups = grouped_values(tables_dir, key, "value", "user_log")
    actual = collect_rows(job(spark, tables_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (g, q, len(groups[g])) for g in groups for q in estimates.QUANTILES
    )
    for group, q, _, estimate in actual:
        assert_within_ranks(
            estimate, groups[group], q, 0.005 if q in (0.01, 0.99) else 0.02
        )


def test_trip_tdigests_preserve_total_weight_and_mean(spark, tables_dir):
    groups = grouped_values(tables_dir, "payment_type", "total_amount", "taxi_trips")
    actual = collect_rows(tdigest_trip_totals(spark, tables_dir))
    assert len(actual) == len(groups)
    for group, n, means, weights in actual:
        values = groups[group]
        assert n == len(values) == sum(weights) and all(
            w.is_integer() and 1 <= w <= max(1, n / 100) for w in weights
        )
        assert (
            means == sorted(means) and values[0] <= means[0] and means[-1] <= values[-1]
        )
        assert np.average(means, weights=weights) == pytest.approx(np.mean(values))


def test_tdigest_multilevel_merge_on_large_input(spark, monkeypatch):
    monkeypatch.setattr(tdigest, "BUFFER_ROWS", 15_000)
    monkeypatch.setattr(tdigest, "MAX_FAN_IN", 2)
    df = spark.range(400_000).selectExpr("if(id % 3 = 0, 2.5D, exp(randn(1))) AS x")
    digest = TDigest.build(df, "x")
    values = sorted(x for (x,) in collect_rows(df))
    assert digest.table.count() < 1000
    for q, n, estimate in collect_rows(
        digest.quantiles([0, 0.001, 0.01, 0.5, 0.7, 0.99, 1])
    ):
        assert n == 400_000
        assert_within_ranks(estimate, values, q, 0.04 * q * (1 - q))


def test_tdigest_with_empty_and_single_value_input(frame):
    empty, single = (
        TDigest.build(frame(rows, "x double"), "x") for rows in ([], [(42.0,)])
    )
    assert collect_rows(empty.quantiles([0.5])) == [(0.5, 0, 0.0)]
    assert collect_rows(empty.merge(single).quantiles([0, 1])) == [
        (0, 1, 42.0),
        (1, 1, 42.0),
    ]


def test_count_min_error_decreases_with_width(spark, tables_dir):
    counts = dict(
        sql_rows(
            tables_dir,
            "SELECT item_id, count(*) FROM user_log WHERE item_id IS NOT NULL GROUP BY 1",
        )
    )
    narrow, medium, wide = sorted(
        estimates.cms_error_report(spark, tables_dir).collect()
    )
    overcounts = [
        n - counts[item]
        for item, _, n in collect_rows(
            estimates.cms_item_frequencies(spark, tables_dir, 200)
        )
    ]
    assert_rows(
        [narrow[:4]], [(200, len(counts), np.mean(overcounts), max(overcounts))]
    )
    assert (
        narrow.mean_overcount >= medium.mean_overcount >= wide.mean_overcount
        and wide.share_within_bound > 0.99
    )


def test_bloom_false_positive_rates_match_theory(spark, tables_dir):
    sql = "SELECT count(DISTINCT user_id) FROM user_log ANTI JOIN purchases ON user_id = customer_id"
    ((n_non_buyers,),), report = (
        sql_rows(tables_dir, sql),
        estimates.bloom_error_report(spark, tables_dir).collect(),
    )
    assert [row.n_strangers for row in report] == [n_non_buyers] * 3
    for *_, rate, expected in report:
        assert abs(rate - expected) <= 4 * math.sqrt(expected / n_non_buyers)

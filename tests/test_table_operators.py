"""Tests for join, ranking, moment, partial aggregation and profiling operators."""

import statistics

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit, spark_partition_id

from tallymill.operators import (
    dictionary,
    joins,
    layout,
    moments,
    narrowing,
    profiling,
    revenue,
)
from tallymill.operators.checksums import assert_same_rows
from tallymill.operators.ranking import top_k_per_group
from tallymill.plans.corpus.word_counts import word_count
from tallymill.plans.retail import purchases, sales
from tallymill.plans.taxi import trips
from tallymill.sources.parquet import write_and_read_back
from tallymill.sources.tables import read_table
from tests.support import (
    INF,
    NAN,
    assert_rows,
    get_physical_plan,
    collect_rows,
    sql_rows,
)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    fact_df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 700 END AS key", "id"
    )
    dim_df = spark.range(600).selectExpr(
        "nullif(id % 500, 7) AS key", "id AS attribute"
    )
    assert_rows(
        joins.salted_join(fact_df, dim_df, "key", how), fact_df.join(dim_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    fact_df = spark.range(9000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    joined_df = joins.salted_join(fact_df, spark.range(9000).toDF("key"), "key")
    hot_key_counts = (
        joined_df.groupBy(spark_partition_id()).agg(expr("count_if(key = 0)")).collect()
    )
    assert max(n_rows for _, n_rows in hot_key_counts) < 2000


def test_lookup_join_broadcasts_only_small_dimensions(spark):
    fact_df = spark.range(10**7).toDF("key")
    assert "_salt" not in get_physical_plan(
        joins.lookup_join(fact_df, spark.range(10).toDF("key"), "key")
    )
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(fact_df, spark.range(10**9).toDF("key"), "key")
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(spark, k):
    ranked_df = top_k_per_group(
        spark.range(8000).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], k
    )
    assert_rows(
        ranked_df,
        [(key, 7998 + key - 2 * i, i + 1) for key in (0, 1) for i in range(k)],
    )
    assert (
        "Partial" in get_physical_plan(ranked_df)
        or get_physical_plan(ranked_df).count("Exchange") == 2
    )


def test_moments_of_known_values(frame):
    values = {
        "plain": [10, 20, 30, 40, 50],
        "offset": [1e9 + 1, 1e9 + 2, 1e9 + 3],
        "one": [4],
        "none": [NAN, None, INF],
    }
    df = frame(
        [(key, value) for key, group in values.items() for value in group],
        "key string, value double",
    )
    assert_rows(
        moments.describe(moments.summarize(df, "value", ["key"]), ["key"]),
        [
            ("plain", 5, 30.0, 250.0, 200.0, 250**0.5, 10.0, 50.0),
            ("offset", 3, 1e9 + 2, 1.0, 2 / 3, 1.0, 1e9 + 1, 1e9 + 3),
            ("one", 1, 4.0, 0.0, 0.0, 0.0, 4.0, 4.0),
            ("none", 0, 0.0, 0.0, 0.0, 0.0, INF, -INF),
        ],
    )


@pytest.mark.parametrize("by", [[], ["action"]])
def test_merging_stored_partial_moments_matches_full_aggregation(
    spark, awkward_dir, tmp_path, by
):
    log_df = read_table(spark, awkward_dir, "user_log")
    partials = [
        moments.summarize(log_df.filter(cond), "value", by)
        for cond in ("seq < 0", "seq >= 0", "false")
    ]
    stored_df = joins.union_all(
        write_and_read_back(df, f"{tmp_path}/{i}") for i, df in enumerate(partials)
    )
    assert_rows(moments.merge(stored_df, by), moments.summarize(log_df, "value", by))


def test_z_scores_use_sample_stddev_and_are_null_for_constant_columns(frame):
    df = frame([(1.0, 0.1), (2.0, 0.1), (6.0, 0.1), (NAN, None)], "a double, b double")
    scores_df = moments.standardize(df, {"a_z": "a", "b_z": "b"}, sample=True).select(
        "a_z", "b_z"
    )
    assert_rows(
        scores_df,
        [((a - 3) / statistics.stdev([1, 2, 6]), None) for a in (1, 2, 6)]
        + [(None, None)],
    )


def test_merging_partial_revenue_matches_full_report(spark, awkward_dir):
    purchases_df = read_table(spark, awkward_dir, "purchases")
    partials_df = joins.union_all(
        revenue.partial_band_revenue(purchases_df.filter(f"pmod(purchase_id, 3) = {n}"))
        for n in range(3)
    )
    merged_df = revenue.band_report(
        revenue.merge_revenue(partials_df, revenue.BAND_KEYS)
    )
    assert_rows(merged_df, purchases.price_bin_revenue(spark, awkward_dir))


def test_category_score_merges_custom_batch_function_results(spark, awkward_dir):
    def score(batch):
        is_valid = np.isfinite(batch.price) & (batch.price >= 0) & (batch.quantity >= 0)
        batch["score"] = np.sqrt(batch.price.filter(is_valid)) * np.log1p(
            batch.quantity.filter(is_valid)
        )
        return batch.groupby("category", as_index=False).agg(
            score_sum=("score", "sum"), score_count=("score", "count")
        )

    assert_rows(
        purchases.category_score(spark, awkward_dir, score),
        purchases.category_score(spark, awkward_dir),
    )


def test_custom_score_function_output_is_clipped(spark, awkward_dir):
    scores_df = trips.taxi_clipped_score(
        spark, awkward_dir, 0, 5, lambda batch: batch.passenger_count * 2.0
    )
    sql = """SELECT trip_id, if(passenger_count IS NULL, NULL, least(greatest(2 * passenger_count, 0), 5))::DOUBLE
        FROM taxi_trips"""
    assert_rows(scores_df, sql_rows(awkward_dir, sql))


def test_reports_are_sorted_descending(spark, shared_dir):
    totals = [
        row.total
        for row in sales.segment_product_sales(
            spark, shared_dir, "FR", "standard"
        ).collect()
    ]
    counts = word_count(spark, shared_dir).toArrow()["count"].to_pylist()
    assert (
        len(totals) > 3
        and totals == sorted(totals, reverse=True)
        and counts == sorted(counts, reverse=True)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, shared_dir):
    assert "ReadSchema: struct<price:double,quantity:bigint>" in get_physical_plan(
        purchases.total_revenue(spark, shared_dir)
    )
    plan = get_physical_plan(purchases.category_revenue(spark, shared_dir, "Home"))
    assert (
        "struct<category:string,price:double,quantity:bigint>" in plan
        and "EqualTo(category,Home)" in plan
    )
    plan = get_physical_plan(purchases.purchases_filtered_read(spark, shared_dir))
    predicates = [
        "EqualTo(country,Spain)",
        "GreaterThan(price,100.0)",
        "LessThanOrEqual(quantity,50)",
        "In(category",
    ]
    assert all(predicate in plan for predicate in predicates) and "note" not in plan


def test_numeric_profile(spark, tables_dir):
    profile = {
        row.column_name: row for row in trips.taxi_profile(spark, tables_dir).collect()
    }
    assert list(profile) == list(trips.MEASURED_COLUMNS)
    for name, row in profile.items():
        column = np.array(
            [
                value
                for (value,) in sql_rows(tables_dir, f"SELECT {name} FROM taxi_trips")
            ],
            float,
        )
        x = column[np.isfinite(column)]
        n_distinct = len(np.unique(x))
        m2, m3, m4 = (
            np.mean((x - x.mean()) ** power) if n_distinct > 1 else None
            for power in (2, 3, 4)
        )
        moment_stats = (
            (x.var(ddof=1), m3 / m2**1.5, m4 / m2**2 - 3)
            if n_distinct > 1
            else (0.0, None, None)
        )
        basic_stats = (x.min(), x.max(), x.mean()) if len(x) else (None, None, None)
        assert_rows(
            [row[1:3] + row[4:]],
            [(len(x), len(column) - len(x), *basic_stats, *moment_stats)],
        )
        assert abs(row.distinct_estimate - n_distinct) <= 0.03 * n_distinct


@pytest.mark.parametrize(
    "values, kind, narrow, stored",
    [
        ([0, 255], "bigint", "uint8", "smallint"),
        ([-128, 127], "bigint", "int8", "tinyint"),
        ([-1, 128], "int", "int16", "smallint"),
        ([1, 50_000], "bigint", "uint16", "int"),
        ([0, 2**32 - 1], "bigint", "uint32", "bigint"),
        ([-1, 2**31], "bigint", "int64", "bigint"),
        ([None], "bigint", "uint8", "tinyint"),
        ([16383.999, -0.001, NAN, INF, None], "double", "float32", "float"),
        ([16384.0], "double", "float64", "double"),
        ([0.0001], "double", "float64", "double"),
        (["a", "a", "a", None], "string", "category", "string"),
        (["a", "a", None, None], "string", "string", "string"),
    ],
)
def test_downcasting_preserves_values(frame, values, kind, narrow, stored):
    df = frame([(value,) for value in values], f"x {kind}")
    (choice,) = choices = narrowing.choose_types(df)
    assert (choice.narrow_type, choice.stored_type) == (narrow, stored)
    assert_same_rows(
        df,
        narrowing.restore_types(narrowing.downcast_columns(df, choices), df),
        "the narrowed table",
    )


def test_column_ranges_without_string_columns(frame):
    ranges = profiling.column_ranges(
        frame([(1, True), (3, True)], "id int, flag boolean"), "id"
    )
    assert_rows(
        ranges,
        [
            ("id", "int", 2, 1.0, 3.0, None, None, 8),
            ("flag", "boolean", 1, None, None, None, None, 2),
        ],
    )


@pytest.mark.parametrize(
    "changed", [[(1, None)], [(1, None), (1, None), (2, 2)], [(None, 1), (2, 2)], []]
)
def test_checksums_detect_row_changes(frame, changed):
    with pytest.raises(ValueError, match="same rows"):
        assert_same_rows(
            frame([(1, None), (2, 2)], "a int, b int"),
            frame(changed, "a int, b int"),
            "the copy",
        )


@pytest.mark.usefixtures("tiny_blocks")
@pytest.mark.parametrize("broadcast_bytes", [0, 2**80])
def test_dictionary_encoding_round_trip(
    spark, awkward_dir, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    notes_df = read_table(spark, awkward_dir, "purchases").select("purchase_id", "note")
    codes_df = dictionary.build_dictionary(notes_df, "note")
    assert_rows(
        codes_df,
        enumerate(sorted({note for _, note in collect_rows(notes_df)} - {None})),
    )
    assert_rows(
        dictionary.decode(
            dictionary.encode(notes_df, "note", codes_df), "note", codes_df
        ),
        notes_df,
    )


def test_row_counts_include_empty_partitions_and_salting_reduces_skew(spark):
    df = spark.range(1000).withColumn("key", lit("only"))

    def get_partition_sizes(n_salts):
        partitioned_df = layout.with_partition_no(
            layout.lay_out(df, 5, ["key"], n_salts)
        )
        return sorted(
            n_rows
            for _, n_rows in collect_rows(
                layout.count_rows_per_partition(partitioned_df, 5)
            )
        )

    assert get_partition_sizes(1) == [0, 0, 0, 0, 1000]
    assert (
        sum(salted_sizes := get_partition_sizes(100)) == 1000
        and max(salted_sizes) < 400
    )


def test_salted_skew_is_measured_from_actual_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        layout, "lay_out", lambda df, n_partitions, by, salts: df.repartition(salts)
    )
    skewed_df = spark.range(0, 100, numPartitions=1).withColumn("key", lit("same"))
    assert_rows(
        layout.measure_salted_skew(skewed_df, 5, ["key"], [1, 4]),
        [(1, 4, 100, 5.0), (4, 1, 25, 1.25)],
    )


def test_salting_report_matches_actual_partition_sizes(spark, tables_dir):
    df = read_table(spark, tables_dir, "ventas")
    report = sorted(sales.sales_salting_report(spark, tables_dir).collect())
    for row in report:
        sizes = [
            n
            for _, n in layout.lay_out(df, 5, ["pais"], row.salts)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        ]
        assert_rows(
            [row],
            [(row.salts, 5 - len(sizes), max(sizes), 5 * max(sizes) / sum(sizes))],
        )
    assert report[0].imbalance > 1.9 and report[-1].imbalance < 1.5

"""Test row positions and window statistics against brute force, using tiny blocks so every window spans several."""

import random
import statistics
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql.functions import count

from tallymill.operators import ordering
from tallymill.operators.ordering import (
    BLOCK_COLUMN,
    TARGET_TASK_ROWS,
    OrderedBlocks,
    RowIndex,
    with_position,
    with_slice,
)
from tests.support import INF, NAN, assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("tiny_blocks")

SCHEMA = "key string, seq bigint, value double"
MISSING_VALUE_ROWS = [("hot", -1, NAN), ("hot", 500_001, INF), (None, -2, None)]


def make_rows(n_rows, offset=0.0):
    rng = random.Random(n_rows)
    keys = ["hot", "hot", "hot", None, "", *map(str, range(3))]
    return [
        (rng.choice(keys), 2 * seq, offset + rng.uniform(-9, 9))
        for seq in rng.sample(range(10**6), n_rows)
    ]


def sorted_rows_by_group(rows, keyed):
    """Return each group's rows sorted by seq, treating all rows as one group if keyed is false."""
    group_key = (lambda row: repr(row[0])) if keyed else (lambda row: "")
    return [
        sorted(group_rows, key=itemgetter(1))
        for _, group_rows in groupby(sorted(rows, key=group_key), group_key)
    ]


@pytest.mark.parametrize("keyed", [False, True])
@pytest.mark.parametrize("n_rows", [0, 1, 400])
def test_positions(frame, n_rows, keyed):
    rows = make_rows(n_rows)
    expected = [
        (*row, position)
        for group_rows in sorted_rows_by_group(rows, keyed)
        for position, row in enumerate(group_rows)
    ]
    assert_rows(
        with_position(frame(rows, SCHEMA), ["seq"], ["key"] if keyed else []), expected
    )


def test_positions_with_edge_case_keys(frame):
    values = [None, -INF, -0.0, 1e-320, *map(float, range(1, 15)), INF, NAN]
    groups = [
        (datetime(2024, 3, 31, 2, 30, 0, micros), 'it\'s \\n\n${x} "📦"')
        for micros in (1, 2)
    ] + [(None, None)]
    rows = [(*group, value) for group in groups for value in values]
    df = frame(
        random.Random(1).sample(rows, len(rows)),
        "time timestamp_ntz, name string, value double",
    )
    result_df = with_position(df, ["value"], ["time", "name"])
    assert_rows(result_df, [(*row, i % len(values)) for i, row in enumerate(rows)])
    assert "BroadcastHashJoin" in get_physical_plan(result_df)


def test_skewed_key_is_split_evenly_across_blocks(spark):
    df = spark.range(100_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallymill.operators.ordering.TARGET_TASK_ROWS", 12_000)
        blocks = OrderedBlocks(df, ["id"], ["key"])
    block_sizes = [
        size for _, size in blocks.rows.groupBy(BLOCK_COLUMN).count().collect()
    ]
    assert (
        len(block_sizes) == blocks.n_tasks >= 8
        and max(block_sizes) < 2 * 100_000 / blocks.n_tasks
    )
    assert blocks.totals(count("*")).count() < 2 * blocks.n_tasks


@pytest.mark.parametrize("n_rows", [5, 16, 203])
def test_slices(spark, n_rows):
    expected = [
        (3 * row, i)
        for i in range(16)
        for row in range(i * n_rows // 16, (i + 1) * n_rows // 16)
    ]
    assert_rows(with_slice(spark.range(0, 3 * n_rows, 3), ["id"], 16), expected)


def test_rows_at_positions(spark):
    index = RowIndex(spark.range(0, 7000, 7).repartition(5), ["id"])
    assert_rows(
        index.rows_at([0, 1, 500, 999, 1000]),
        [(0, 0), (7, 1), (3500, 500), (6993, 999)],
    )
    assert index.rows_at([]).isEmpty()

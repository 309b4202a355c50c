"""Test that streaming jobs produce the same tables after a restart and retain only the state they need."""

import gc
import pickle
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import count

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tallymill.plans.streams import running_summaries
from tallymill.sources import files
from tallymill.sources.tables import SCHEMAS, table_path
from tallymill.streaming import tables
from tallymill.streaming.target import StreamTarget
from tests.awkward_tables import HEADER, to_arrow_table, write_table
from tests.support import assert_rows, collect_rows


def inject_second_batch_failure(patch, after_commit):
    """Make the first table commit of the second batch fail, just before or just after it takes effect."""
    attempts = count()

    def patch_commit(func_name, is_second_batch):
        commit = getattr(files, func_name)

        def failing_commit(spark, path, commit_arg):
            should_fail = is_second_batch(commit_arg) and next(attempts) == 0
            if after_commit or not should_fail:
                commit(spark, path, commit_arg)
            if should_fail:
                raise OSError("stopped for the test")

        patch.setattr(files, func_name, failing_commit)

    patch_commit("commit_json", lambda metadata: metadata.get("last_batch") == 1)
    patch_commit("rename", lambda new_path: new_path.endswith("/batch_id=1"))


def run_with_two_restarts(run_job):
    """Fail a job once before a commit and once after, then rerun it and return the result."""
    for after_commit in (False, True):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="for the test"
        ):
            inject_second_batch_failure(patch, after_commit)
            run_job()
    return run_job()


def test_prices_are_counted_exactly_once_across_restarts(spark, tmp_path):
    (input_dir := tmp_path / "inbox").mkdir()
    for price in (10, 20, 60):
        (input_dir / f"{price}.csv").write_text(
            f"{HEADER}\n1,1,Home,{price},1,Spain,\n"
        )
    stats_df = run_with_two_restarts(
        lambda: running_summaries.watch_order_prices(
            spark, str(input_dir), 1, f"{tmp_path}/job"
        )
    )
    assert_rows(stats_df, [(3, 30.0, (1400 / 3) ** 0.5, 10.0, 60.0)])


def make_event(seq, ts=None, value=1.0):
    return seq, ts, 7, None, None, None, None, "North", value


def test_single_file_source_is_replayed_in_multiple_batches(
    spark, shared_dir, tmp_path
):
    running_summaries.stream_hll_users(spark, shared_dir, output=str(tmp_path))
    assert len(list(tmp_path.glob("progress/commits/[0-9]"))) == 3


def test_restart_rejects_modified_single_file_source(spark, tmp_path):
    def run_with_events(*events):
        pq.write_table(
            to_arrow_table(events, SCHEMAS["user_log"]), tmp_path / "user_log.parquet"
        )
        running_summaries.stream_hll_users(
            spark, str(tmp_path), output=f"{tmp_path}/job"
        )

    run_with_events(make_event(1))
    with pytest.raises(RuntimeError, match="has changed"):
        run_with_events(make_event(1), make_event(2))


@pytest.mark.parametrize("partition_by", [[], ["region"]])
def test_directory_source_with_one_file_supports_appends(
    spark, frame, tmp_path, partition_by
):
    for seq in (1, 2):
        events_df = frame([make_event(seq)], SCHEMAS["user_log"]).coalesce(1)
        events_df.write.parquet(
            table_path(str(tmp_path), "user_log"), "append", partition_by
        )
        users_df = running_summaries.stream_hll_users(
            spark, str(tmp_path), output=f"{tmp_path}/job"
        )
        assert (
            collect_rows(users_df.drop("estimate")) == [("North", seq)]
            and not (tmp_path / "job/input").exists()
        )


def read_state_tails(spark, job_dir, batch_id):
    reader = spark.read.format("statestore").option("batchId", batch_id)
    return dict(
        collect_rows(
            reader.load(f"{job_dir}/progress").select(
                "key.key", "value.groupState.tail"
            )
        )
    )


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a function that appends events, runs a query into ``feed.target`` and returns its state metrics."""
    write_table(tmp_path, "user_log", [])
    stream = spark.readStream.schema(SCHEMAS["user_log"]).parquet(
        table_path(str(tmp_path), "user_log")
    )

    def process_events(events, start_query, *args, **kwargs):
        write_table(tmp_path, "user_log", events)
        query = start_query(stream, process_events.target, *args, **kwargs)
        query.awaitTermination()
        return next(
            progress for progress in query.recentProgress if progress.numInputRows
        ).stateOperators

    process_events.target = StreamTarget(spark, f"{tmp_path}/job")
    return process_events


def make_multi_user_events(*seqs):
    return [
        (
            seq,
            datetime(2024, 1, 1, seq % 10, 50),
            seq % 10,
            None,
            5,
            None,
            None,
            "North",
            seq,
        )
        for seq in seqs
    ]


@pytest.mark.parametrize(
    ("table", "keep", "arguments"),
    [
        (tables.LEADERS_TABLE, tables.keep_trending, ("ts", "item_id")),
        (
            tables.PANES_TABLE,
            tables.keep_time_windows,
            ("ts", "value", "1 hour", "15 minutes"),
        ),
    ],
)
def test_new_row_updates_one_state_key_without_reading_earlier_batches(
    feed, tmp_path, table, keep, arguments
):
    feed(make_multi_user_events(*range(60)), keep, *arguments)
    # Corrupt the first batch's files so that any later batch that reads them fails.
    for path in tmp_path.glob(f"job/{table}/batch_id=0/*.parquet"):
        path.write_bytes(b"damaged")
    (state,) = feed(make_multi_user_events(63), keep, *arguments)
    assert (state.numRowsTotal, state.numRowsUpdated) == (10, 1)
    assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert len(pq.read_table(tmp_path / "job" / table / "batch_id=1")) == 1


def test_panes_support_any_window_aligned_to_pane_boundaries(feed):
    epoch = datetime(1970, 1, 1)
    rng = random.Random(2)
    minutes = [rng.randrange(-200, 200) for _ in range(80)]
    for batch_minutes in (minutes[:50], minutes[50:]):
        events = [
            make_event(0, epoch + timedelta(minutes=minute), float(minute))
            for minute in batch_minutes
        ]
        feed(
            events, tables.keep_time_windows, "ts", "value", "50 minutes", "20 minutes"
        )
    for length, slide in ((50, 20), (10, 10), (120, 30)):
        values_by_window = {
            start: [m for m in minutes if start <= m < start + length]
            for start in range(-600, 600, slide)
        }
        expected = [
            (
                epoch + timedelta(minutes=start),
                len(values),
                sum(values) / len(values),
                min(values),
                max(values),
            )
            for start, values in values_by_window.items()
            if values
        ]
        assert_rows(
            tables.read_window_aggregates(
                feed.target, f"{length} minutes", f"{slide} minutes"
            ),
            expected,
        )
    with pytest.raises(Exception, match="cut the stored panes"):
        collect_rows(tables.read_window_aggregates(feed.target, "1 hour", "15 minutes"))


def test_late_events_promote_unranked_item_into_top_k(feed):
    hour, counts = datetime(2024, 1, 1, 5), Counter()
    for items in ([1, 1, 1, 1, 2, 2, 2, 3, 3, 4], [3, 3, 5], [4, 4, 4, 4, 2, 5]):
        events = [(0, hour, None, None, item, None, None, None, None) for item in items]
        feed(events, tables.keep_trending, "ts", "item_id", k=2)
        counts.update(items)
        top_k = sorted(counts.items(), key=lambda pair: (-pair[1], pair[0]))[:2]
        assert_rows(
            tables.read_trending_items(feed.target, "item_id", 2),
            [(hour, rank, *pair) for rank, pair in enumerate(top_k, 1)],
        )


@pytest.mark.parametrize("lateness, n_first_hour", [(None, 2), ("1 day", 1)])
def test_late_events_update_windows_only_within_watermark(
    spark, tmp_path, lateness, n_first_hour
):
    earlier_ts = datetime(2024, 3, 31, 2)
    later_ts = datetime(2024, 4, 9)
    write_table(tmp_path, "user_log", [])
    stream = spark.readStream.schema(SCHEMAS["user_log"]).parquet(
        table_path(str(tmp_path), "user_log")
    )
    target = StreamTarget(spark, f"{tmp_path}/job", every="100 milliseconds")
    for seq, ts in enumerate([earlier_ts, later_ts, later_ts, earlier_ts]):
        write_table(tmp_path, "user_log", [make_event(seq, ts)])
        query = tables.keep_time_windows(
            stream, target, "ts", "value", "1 hour", lateness=lateness
        )
        query.processAllAvailable()
        query.stop()
    windows = tables.read_window_aggregates(target, "1 hour").select(
        "window_start", "n_events"
    )
    assert sorted(collect_rows(windows)) == [(earlier_ts, n_first_hour), (later_ts, 2)]

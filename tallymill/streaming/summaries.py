"""Cumulative stream summaries, published after every micro-batch.

The summaries are independent of arrival order, so they need no watermark, and their state per group does not grow
with the stream.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallymill.execution import ScratchTable
from tallymill.operators import moments
from tallymill.operators.joins import union_all
from tallymill.operators.sketches.base import Sketch
from tallymill.streaming.tables import get_latest_totals
from tallymill.streaming.target import StreamTarget, make_idempotent_writer

MOMENTS_TABLE = "moments"
SKETCH_TABLE = "sketch"
ANSWERS_TABLE = "answers"


def start_moments_query(
    stream: DataFrame,
    target: StreamTarget,
    value: str,
    by: Sequence[str] = (),
    parse: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that appends the running count, mean, variance, min and max per group to ``MOMENTS_TABLE``.

    Each micro-batch's moments are merged with the previous result. If given, ``parse`` is applied to each batch first.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_moments = ScratchTable(
            moments.summarize(parse(batch_df) if parse else batch_df, value, by)
        )
        previous = (
            [target.batch(MOMENTS_TABLE, batch_id - 1, batch_moments.rows.schema)]
            if batch_id
            else []
        )
        target.add_batch(
            MOMENTS_TABLE,
            moments.merge(union_all([batch_moments.rows, *previous]), by),
            batch_id,
        )
        batch_moments.release()

    return target.start(stream, write_batch)


def read_latest_moments(target: StreamTarget, by: Sequence[str] = ()) -> DataFrame:
    """Read the latest statistics written by :func:`start_moments_query`."""
    return moments.describe(get_latest_totals(target.batches(MOMENTS_TABLE), by), by)


def start_stateful_sketch_query[S: Sketch](
    sketch: S,
    target: StreamTarget,
    answer: Callable[[S], DataFrame] | None = None,
    small_state: bool = False,
) -> StreamingQuery:
    """Start a query that maintains a sketch of a streaming DataFrame in Spark's state store.

    Each micro-batch writes ``answer(sketch)`` to ``ANSWERS_TABLE`` or, if ``answer`` is omitted, the sketch itself
    to ``SKETCH_TABLE``.
    """
    table = target.table(ANSWERS_TABLE if answer else SKETCH_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_sketch = replace(sketch, table=batch_df)
        if answer:
            table.replace(answer(current_sketch), batch_id)
        else:
            current_sketch.save(table, batch_id)

    return target.start(
        sketch.table,
        make_idempotent_writer(table, write_batch),
        "complete",
        small_state,
    )


def start_sketch_merge_query[S: Sketch](
    stream: DataFrame,
    target: StreamTarget,
    build: Callable[[DataFrame], S],
    answer: Callable[[S], DataFrame] | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch's sketch into ``SKETCH_TABLE``.

    If ``answer`` is given, ``answer(sketch)`` is written to ``ANSWERS_TABLE``. Use this for sketches that are not
    Spark aggregates or do not fit in memory. Unlike a per-key stateful function, it spreads a hot key across all tasks.
    """
    sketch_table = target.table(SKETCH_TABLE)
    answers_table = target.table(ANSWERS_TABLE)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sketch = build(batch_df)
        previous = [type(sketch).load(sketch_table)] if sketch_table.exists else []
        merged_sketch = sketch.merge(*previous).save(sketch_table, batch_id)
        if answer:
            answers_table.replace(answer(merged_sketch), batch_id)

    return target.start(stream, write_batch)

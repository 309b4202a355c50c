"""Distributed row ordering without a single-partition sort.

Rows are range-partitioned on ``(*by, *order)`` into blocks, using sampled keys as boundaries. Each block is processed
with a regular window function. Values carried over from preceding blocks come from a table of per-block totals, which
has at most two rows per block because only a group that contains a boundary can span blocks. Large groups are split
across many blocks, while small groups share one. If no group exceeds one task's share of the rows and hashing would
not overload any task, whole groups are hash-partitioned instead. The totals table is then empty and is optimized out
of the plan.

The boundaries are embedded in the plan as literals, so block assignment is independent of the input partitioning,
nothing needs to be persisted, and failed tasks can be retried. The key columns are read more than once, so the input
must be deterministic.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    equal_null,
    explode,
    expr,
    lit,
    pmod,
    rand,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallymill.execution import (
    estimate_size_bytes,
    coalesce_for_summary,
    get_parallelism,
)
from tallymill.functions.columns import quote_sql_string
from tallymill.operators.joins import null_safe_join

BLOCK_COLUMN = "_block"

MIN_TASKS = 2
MIN_TASK_ROWS = 256
# Chained windows buffer a task's rows once per sort, using about 350 bytes per row in total.
TARGET_TASK_ROWS = 1_000_000
MAX_TASKS = 1 << 16
MAX_BLOCKS = 1 << 17
SAMPLES_PER_TASK = 128
MAX_SAMPLES = 1 << 19
OVERSAMPLING = 8
BYTES_PER_KEY = 4

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _next_power_of_two(number: int) -> int:
    return 1 << max(number - 1, 0).bit_length()


def _build_in_predicate(column: str, values: Iterable[int]) -> str:
    """Build an IN predicate as a SQL string, which takes one JVM call instead of one per value."""
    return f"{column} IN ({', '.join(map(str, sorted(values))) or 'NULL'})"


class OrderedBlocks:
    """A DataFrame partitioned into ordered blocks. Construction triggers a scan of the key columns.

    ``rows`` is the input with ``BLOCK_COLUMN`` added. There are up to ``n_tasks * per_task`` blocks, and ``per_task``
    must be a power of two.
    """

    def __init__(
        self,
        df: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        per_task: int = 1,
    ):
        self.by = list(by)
        self.order = list(order)
        self._per_task = per_task
        self._cores = get_parallelism(df.sparkSession)
        self._keys = df.select(*by, *order)
        self._key = struct(*by, *order)
        self._group_hash = xxhash64(*by) if by else lit(0)

        # Estimate the row count from the size in bytes. Fall back to an exact count only if the estimate is far off.
        n_rows, sample = self._sample(
            min(estimate_size_bytes(self._keys) // BYTES_PER_KEY, 2**62)
        )
        if not sample or 2 * len(sample) < min(n_rows, self._sample_size(n_rows)):
            n_rows, sample = self._sample(df.count())
        self.n_tasks = self._tasks(n_rows)
        n_blocks = self.n_tasks * per_task
        max_group_samples = max(
            Counter(row.group_hash for row in sample).values(), default=0
        )
        max_task_samples = max(
            Counter(row.group_hash % n_blocks // per_task for row in sample).values(),
            default=0,
        )
        has_oversized_task = max_task_samples * n_rows > 2 * TARGET_TASK_ROWS * len(
            sample
        )
        if max_group_samples * self.n_tasks <= len(sample) and not has_oversized_task:
            self._cuts, self._cut_groups = [], set()
            self.rows = df.withColumn(
                BLOCK_COLUMN, pmod(self._group_hash, n_blocks).cast("int")
            )
        else:
            boundaries = [
                sample[block * len(sample) // n_blocks] for block in range(1, n_blocks)
            ]
            self._cuts = [row.key for row in boundaries]
            self._cut_groups = {row.group_hash for row in boundaries}
            self.rows = self._search(df)

    def _tasks(self, n_rows: int) -> int:
        usable_cores = min(self._cores, n_rows // MIN_TASK_ROWS)
        target_tasks = _next_power_of_two(
            max(MIN_TASKS, usable_cores, n_rows // TARGET_TASK_ROWS)
        )
        return min(target_tasks, MAX_TASKS, MAX_BLOCKS // self._per_task)

    def _sample_size(self, n_rows: int) -> int:
        return min(SAMPLES_PER_TASK * self._tasks(n_rows), MAX_SAMPLES)

    def _sample(self, expected_rows: int) -> tuple[int, list[Row]]:
        """Return the estimated row count and a sorted, bounded-size uniform sample of the keys."""
        size = self._sample_size(OVERSAMPLING * expected_rows)
        fraction = min(1.0, OVERSAMPLING * size / max(expected_rows, 1))
        sampled_df = (
            self._keys.withColumn("_draw", rand(0))
            .filter(f"_draw < {fraction}D")
            .orderBy("_draw")
            .limit(size)
        )
        key = to_json(self._key, _TIMESTAMP_FORMAT_OPTIONS).alias("key")
        group_hash = self._group_hash.alias("group_hash")
        sample = (
            sampled_df.orderBy(*self._keys.columns)
            .select(key, group_hash, "_draw")
            .collect()
        )
        if len(sample) == size:
            fraction = max(row["_draw"] for row in sample)
        return round(len(sample) / fraction), sample

    def _cut_of_block(self, boundaries: Sequence[str]) -> str:
        """Build a SQL expression that indexes into ``boundaries`` by the row's block number."""
        keys_json = quote_sql_string(f"[{','.join(boundaries)}]")
        schema_json = quote_sql_string(ArrayType(self._keys.schema).json())
        return f"get(from_json({keys_json}, {schema_json}), {BLOCK_COLUMN})"

    def _search(self, df: DataFrame) -> DataFrame:
        """Assign blocks by binary search over the boundaries, using one projection per bit of the block number."""
        assigned_df = df.withColumns({"_key": self._key, BLOCK_COLUMN: lit(0)})
        stride = len(self._cuts) + 1
        while stride > 1:
            midpoint = self._cut_of_block(self._cuts[stride // 2 - 1 :: stride])
            assigned_df = assigned_df.withColumn(
                BLOCK_COLUMN, expr(f"2 * {BLOCK_COLUMN} + if(_key > {midpoint}, 1, 0)")
            )
            stride //= 2
        return assigned_df.drop("_key")

    def is_on_cut(self) -> Column:
        """Return whether a row's key equals its block's upper boundary, as any sufficiently hot key does."""
        return equal_null(self._key, expr(self._cut_of_block(self._cuts)))

    def totals(self, *aggregates: Column, rows: DataFrame | None = None) -> DataFrame:
        """Aggregate by group and block for groups that span blocks. The result size is bounded by ``MAX_BLOCKS``."""
        hashed_df = (self.rows if rows is None else rows).withColumn(
            "_group", self._group_hash
        )
        split_groups_df = hashed_df.filter(
            _build_in_predicate("_group", self._cut_groups)
        )
        return (
            coalesce_for_summary(split_groups_df)
            .groupBy(*self.by, BLOCK_COLUMN)
            .agg(*aggregates)
        )

    def shuffled(self) -> DataFrame:
        """Repartition the rows so that each task processes one block."""
        return self.rows.repartitionById(self.n_tasks, BLOCK_COLUMN)

    def attach(self, rows: DataFrame, totals_df: DataFrame) -> DataFrame:
        """Broadcast a DataFrame derived from :meth:`totals` and left join it to ``rows`` on group and block."""
        return null_safe_join(
            rows, broadcast(totals_df), [*self.by, BLOCK_COLUMN], "left"
        )


def _with_position_and_size(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``_position`` and ``_size``. When ``by`` is empty, ``_size`` is the total row count."""
    blocks = OrderedBlocks(df, order, by)
    group_window = Window.partitionBy(*by).orderBy(BLOCK_COLUMN)
    offsets_df = blocks.totals(count("*").alias("_size")).withColumns(
        {
            "_offset": F.sum("_size").over(
                group_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_size": F.sum("_size").over(
                group_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    block_window = Window.partitionBy(*by, BLOCK_COLUMN).orderBy(*order)
    ranked_df = blocks.attach(
        blocks.shuffled().withColumn("_rank", row_number().over(block_window)),
        offsets_df,
    )
    return ranked_df.withColumn("_position", expr("coalesce(_offset, 0) + _rank - 1"))


def with_position(
    df: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    position_col: str = "position",
) -> DataFrame:
    """Add a 0-based row number, per group or globally, sorted by ``order`` ascending with nulls first.

    When ``by`` is empty, the result is globally sorted across partitions.
    """
    return _with_position_and_size(df, order, by).select(
        *df.columns, col("_position").alias(position_col)
    )


def with_slice(
    df: DataFrame, order: Sequence[str], n_slices: int, slice_col: str = "slice_no"
) -> DataFrame:
    """Assign N ordered rows to contiguous slices, where slice i starts at position ``i * N // n_slices``."""
    if n_slices < 1:
        raise ValueError("n_slices must be at least 1")
    slice_index = expr(f"int(((_position + 1) * {n_slices} - 1) div _size)")
    return _with_position_and_size(df, order).select(
        *df.columns, slice_index.alias(slice_col)
    )


class RowIndex:
    """Index for row lookup by position. Only the small blocks containing a requested row are shuffled and sorted."""

    BLOCKS_PER_TASK = 64

    def __init__(self, df: DataFrame, order: Sequence[str]):
        self._blocks = OrderedBlocks(df, order, per_task=self.BLOCKS_PER_TASK)
        block_sizes = dict(sorted(self._blocks.totals(count("*")).collect())) or {0: 0}
        self.n_rows = sum(block_sizes.values())
        self._starts = list(
            zip(accumulate(block_sizes.values(), initial=0), block_sizes)
        )

    def rows_at(self, positions: Sequence[int]) -> DataFrame:
        """Return the rows at the given 0-based positions, with a ``position`` column."""
        target_blocks = {
            self._starts[bisect_right(self._starts, (position, MAX_BLOCKS)) - 1]
            for position in positions
        }
        offsets_sql = (
            ", ".join(f"{block}, {start}L" for start, block in sorted(target_blocks))
            or "-1, 0L"
        )
        rows_df = self._blocks.rows.withColumn(
            "_start", expr(f"try_element_at(map({offsets_sql}), {BLOCK_COLUMN})")
        )
        rank = row_number().over(
            Window.partitionBy("_start").orderBy(*self._blocks.order)
        )
        # The explode prevents predicate pushdown, which would inline the entire binary search into the filter.
        candidates_df = rows_df.withColumn("_start", explode(array("_start"))).filter(
            "_start IS NOT NULL"
        )
        numbered_df = candidates_df.withColumn("position", expr("_start - 1") + rank)
        return numbered_df.filter(_build_in_predicate("position", positions)).drop(
            BLOCK_COLUMN, "_start"
        )

"""Count-Min sketches (Cormode and Muthukrishnan, 2005)."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, isnotnull

from tallymill.execution import materialize
from tallymill.functions.numeric import sum_or_zero
from tallymill.operators.joins import union_all
from tallymill.operators.keys import distinct_keys
from tallymill.operators.sketches.base import Sketch, explode_hash_positions

MAX_BROADCAST_COUNTERS = 1_000_000
_CELL_KEY = ["row_no", "column_no"]


def _hash_to_cells(
    df: DataFrame, item: str, width: int, depth: int, seed: int
) -> DataFrame:
    positions_df = explode_hash_positions(df, item, depth, width, seed)
    return positions_df.withColumnsRenamed(
        {"_hash_no": "row_no", "_position": "column_no"}
    )


@dataclass(frozen=True, eq=False)
class CountMinSketch(Sketch):
    """Approximate frequency counts using at most ``width * depth`` counters. Counts are never underestimated."""

    width: int
    depth: int
    seed: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        item: str,
        width: int,
        depth: int,
        seed: int = 0,
        weight: str | None = None,
    ) -> Self:
        """Build a sketch from the non-null values of a column, optionally weighted by the ``weight`` column.

        Each task emits at most one set of counters. Supports streaming DataFrames.
        """
        if min(width, depth) < 1:
            raise ValueError("width and depth must be at least 1")
        items_df = df.filter(isnotnull(item)).select(
            [item, weight] if weight else [item]
        )
        cells_df = _hash_to_cells(items_df, item, width, depth, seed)
        count_expr = F.sum(weight) if weight else count("*")
        return cls(
            cells_df.groupBy(*_CELL_KEY).agg(count_expr.alias("counter")),
            width,
            depth,
            seed,
        )

    def _pool(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*_CELL_KEY).agg(F.sum("counter").alias("counter"))

    def total(self) -> Column:
        """Return the exact number of values added, which equals the sum of any one row of counters."""
        return self.table.filter("row_no = 0").agg(sum_or_zero("counter")).scalar()

    def estimate(self, df: DataFrame, item: str) -> DataFrame:
        """Return each distinct non-null value with ``n_total`` and its frequency ``estimate`` (its minimum counter)."""
        counters_df = (
            broadcast(self.table)
            if self.width * self.depth <= MAX_BROADCAST_COUNTERS
            else self.table
        )
        joined_df = _hash_to_cells(
            distinct_keys(df, item), item, **self.parameters
        ).join(counters_df, _CELL_KEY, "left")
        estimates_df = joined_df.groupBy(item).agg(
            expr("min(coalesce(counter, 0)) AS estimate")
        )
        return estimates_df.select(item, self.total().alias("n_total"), "estimate")

    def join_size(self, other: Self) -> DataFrame:
        """Estimate the cardinality of an equi-join between the two sketches' inputs.

        Returns one row with ``n_left``, ``n_right`` and an upper-bound ``estimate``. The estimate is a decimal
        because the join size of two large tables can overflow a 64-bit integer.
        """
        self.require_like(other)
        left_df = self.table.selectExpr(*_CELL_KEY, "counter AS a", "0L AS b")
        right_df = other.table.selectExpr(*_CELL_KEY, "0L AS a", "counter AS b")
        inner_products_df = (
            left_df.union(right_df)
            .groupBy(*_CELL_KEY)
            .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
            .groupBy("row_no")
            .agg(
                F.sum("a").alias("a"),
                F.sum("b").alias("b"),
                expr("sum(cast(a AS decimal(18, 0)) * b) AS pairs"),
            )
        )
        return inner_products_df.selectExpr(
            "coalesce(max(a), 0) AS n_left",
            "coalesce(max(b), 0) AS n_right",
            "coalesce(min(pairs), 0) AS estimate",
        )


def width_report(
    df: DataFrame, item: str, widths: Sequence[int], depth: int
) -> DataFrame:
    """Report the overcount and the fraction of items within the ``e * n_total / width`` error bound for each width."""
    counts_df = materialize(
        df.filter(isnotnull(item)).groupBy(item).agg(count("*").alias("n_rows"))
    )

    def measure_overcount(width: int) -> DataFrame:
        estimates_df = CountMinSketch.build(
            counts_df, item, width, depth, weight="n_rows"
        ).estimate(counts_df, item)
        return estimates_df.join(counts_df, item).selectExpr(
            f"{width} AS width",
            "count(*) AS n_items",
            "avg(estimate - n_rows) AS mean_overcount",
            "max(estimate - n_rows) AS max_overcount",
            f"avg(int(estimate - n_rows <= e() * n_total / {width})) AS share_within_bound",
        )

    return union_all(map(measure_overcount, widths))

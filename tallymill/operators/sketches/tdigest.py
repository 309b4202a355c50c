"""t-digests for approximate quantiles (Dunning and Ertl, 2019)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit

from tallymill.execution import get_max_summary_tasks
from tallymill.functions.numeric import is_finite
from tallymill.operators.sketches.base import Sketch

BUFFER_ROWS = 500_000
MAX_FAN_IN = 256

# Compression multiplier for partial digests. The higher resolution keeps their contribution to the final error small.
PARTIAL_REFINEMENT = 5

# Centroids stop shrinking within this distance of quantiles 0 and 1, which bounds their count for any input size.
TAIL_SHARE = 1e-5


def _compress(
    means: np.ndarray, weights: np.ndarray, compression: float
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent centroids up to a weight limit of ``4 n q (1 - q) / compression`` at quantile ``q``."""
    order = np.argsort(means)
    means, weights = means[order], weights[order]
    ends = np.cumsum(weights)
    starts, total = ends - weights, ends[-1]
    weight_limits = (
        4
        * total
        / compression
        * np.maximum(starts / total * (1 - starts / total), TAIL_SHARE)
    )
    next_bounds = np.searchsorted(ends, starts + np.floor(weight_limits), side="right")
    bounds = [0]
    while bounds[-1] < len(means):
        bounds.append(max(next_bounds[bounds[-1]], bounds[-1] + 1))
    first = np.array(bounds[:-1])
    last = np.array(bounds[1:]) - 1
    merged_weights = np.add.reduceat(weights, first)
    normalized_weights = weights / np.repeat(merged_weights, last - first + 1)
    return (
        np.clip(
            np.add.reduceat(means * normalized_weights, first),
            means[first],
            means[last],
        ),
        merged_weights,
    )


def _compress_groups(
    centroids: pa.Table, by: Sequence[str], compression: float
) -> pa.Table:
    if not by:
        return pa.table(
            list(_compress(*(c.to_numpy() for c in centroids.columns), compression)),
            centroids.column_names,
        )
    groups = centroids.group_by(list(by), use_threads=False).aggregate(
        [("mean", "list"), ("weight", "list")]
    )
    digests = [
        _compress(means.values.to_numpy(), weights.values.to_numpy(), compression)
        for means, weights in zip(groups["mean_list"], groups["weight_list"])
    ]
    keys = groups.select(by).take(
        np.repeat(np.arange(len(digests)), [len(means) for means, _ in digests])
    )
    return pa.table(
        [*keys.columns, *map(np.concatenate, zip(*digests))], centroids.column_names
    )


def _compress_partitions(
    centroids: DataFrame, by: Sequence[str], compression: float
) -> DataFrame:
    """Compress each partition into partial digests using a bounded buffer."""

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= BUFFER_ROWS:
                buffer = (
                    _compress_groups(pa.Table.from_batches(buffer), by, compression)
                    .cast(batch.schema)
                    .to_batches()
                )
                if sum(map(len, buffer)) >= BUFFER_ROWS // 2:
                    yield from buffer
                    buffer = []
        if buffer:
            yield from _compress_groups(
                pa.Table.from_batches(buffer), by, compression
            ).to_batches()

    return centroids.mapInArrow(compress_batches, centroids.schema.toNullable())


@dataclass(frozen=True, eq=False)
class TDigest(Sketch):
    """Quantile sketch with a few hundred centroids (``mean``, ``weight``) per group, most accurate in the tails."""

    compression: float
    by: tuple[str, ...]

    @classmethod
    def build(
        cls,
        df: DataFrame,
        value: str,
        compression: float = 100.0,
        by: Sequence[str] = (),
    ) -> Self:
        """Build a digest per group from the finite values of a column. Only centroids are shuffled, not raw values."""
        return cls.of_values(df, value, compression, by).merge()

    @classmethod
    def of_values(
        cls,
        df: DataFrame,
        value: str,
        compression: float = 100.0,
        by: Sequence[str] = (),
    ) -> Self:
        """Create an uncompressed digest with one centroid per finite value, for merging into another digest."""
        if compression <= 0:
            raise ValueError("compression must be positive")
        values = df.select(
            *by, col(value).cast("double").alias("mean"), lit(1.0).alias("weight")
        )
        return cls(values.filter(is_finite("mean")), compression, tuple(by))

    def _pool(self, rows: DataFrame) -> DataFrame:
        by = self.by
        compression = self.compression
        partial_compression = self.compression * PARTIAL_REFINEMENT
        n_tasks = get_max_summary_tasks(rows)
        partial = _compress_partitions(
            rows.select(*by, "mean", "weight").coalesce(n_tasks),
            by,
            partial_compression,
        )
        if n_tasks > 2 * MAX_FAN_IN:
            partial = _compress_partitions(
                partial.repartition(n_tasks // MAX_FAN_IN), by, partial_compression
            )
        return partial.groupBy(*by).applyInArrow(
            lambda group: _compress_groups(group, by, compression), partial.schema
        )

    def rolled_up(self, by: Sequence[str] = ()) -> Self:
        """Roll up to the grouping columns in ``by``, or to a single global digest if ``by`` is empty."""
        return replace(self, by=tuple(by)).merge()

    def centroids(self) -> DataFrame:
        """Return one row per group with ``n_values`` and the ``means`` and ``weights`` arrays, sorted by mean."""
        aggregated = self.table.groupBy(*self.by).agg(
            expr("bigint(coalesce(sum(weight), 0)) AS n_values"),
            expr("sort_array(collect_list(struct(mean, weight))) AS _all"),
        )
        return aggregated.select(
            *self.by,
            "n_values",
            expr("_all.mean AS means"),
            expr("_all.weight AS weights"),
        )

    def quantiles(self, probabilities: Sequence[float]) -> DataFrame:
        """Return ``n_values`` and the quantile ``estimate`` for each group and probability ``q``.

        The estimate is the mean of the first centroid whose cumulative weight reaches ``q * n_values``. An empty
        ungrouped digest returns an estimate of 0.
        """
        if not all(0 <= q <= 1 for q in probabilities):
            raise ValueError("quantiles lie between 0 and 1")
        window = Window.partitionBy(*self.by).orderBy("mean")
        cumulative = self.table.withColumns(
            {
                "_reached": F.sum("weight").over(window),
                "_total": F.sum("weight").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        quantile_sql = "struct({q}D AS q, coalesce(min(if(_reached >= {q}D * _total, mean, NULL)), 0) AS estimate)"
        estimates = cumulative.groupBy(*self.by).agg(
            expr("bigint(coalesce(sum(weight), 0)) AS n_values"),
            array(
                *[expr(quantile_sql.format(q=float(q))) for q in probabilities]
            ).alias("_answers"),
        )
        return estimates.select("*", inline("_answers")).select(
            *self.by, "q", "n_values", "estimate"
        )

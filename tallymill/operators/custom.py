"""Run user-defined pandas functions on executors, for logic that column expressions do not support."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf, struct


def apply_vectorized_udf(
    func: Callable[[pd.DataFrame], pd.Series],
    columns: Sequence[str],
    returns: str = "double",
) -> Column:
    """Apply ``func`` as a pandas UDF that receives batches of ``columns`` and returns one value per row."""

    @pandas_udf(returns)
    def apply(batch: pd.DataFrame) -> pd.Series:
        return func(batch)

    return apply(struct(*columns))


def aggregate_batches(
    df: DataFrame,
    partial_agg: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pre-aggregate each batch with ``partial_agg``, then group by ``keys`` and sum the remaining columns.

    ``partial_agg`` must return additive values such as sums and counts, not means, so that the result does not
    depend on how the rows are batched.
    """

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(partial_agg, batches)

    partials = df.mapInPandas(aggregate_partition, schema)
    return partials.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in partials.columns if name not in keys]
    )

"""Frequent items in bounded memory (Misra and Gries, 1982), using mergeable summaries (Agarwal et al., 2012)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from pyspark.sql.types import ArrayType

from tallymill.execution import coalesce_for_summary


def _add_batch(counters: pa.Table | None, items: pa.Array, k: int) -> pa.Table:
    """Merge a batch into at most ``k`` counters. If there are more, subtract the (k+1)-th largest count from each."""
    item_counts = pa.table(pc.value_counts(items).flatten(), names=["item", "estimate"])
    if counters is not None:
        by_item = pa.concat_tables([counters, item_counts]).group_by(
            "item", use_threads=False
        )
        item_counts = by_item.aggregate([("estimate", "sum")]).rename_columns(
            ["item", "estimate"]
        )
    if len(item_counts) <= k:
        return item_counts
    counts = item_counts["estimate"].to_numpy()
    decremented_counts = counts - np.partition(counts, -k - 1)[-k - 1]
    return pa.table(
        {"item": item_counts["item"], "estimate": decremented_counts}
    ).filter(decremented_counts > 0)


def heavy_hitters(df: DataFrame, item: str, k: int) -> DataFrame:
    """Return up to ``k`` frequent values with a count ``estimate`` and ``n_total``, the number of non-null values.

    Every value that occurs more than ``n_total / k`` times is included. Estimates never overcount, and undercount
    by at most ``n_total / k``. Each task emits at most ``k`` counters, regardless of cardinality. For array columns,
    the individual elements are counted.
    """
    dtype = df.schema[item].dataType
    is_array = isinstance(dtype, ArrayType)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counters, n_seen = None, 0
        for batch in batches:
            items = (batch[0].flatten() if is_array else batch[0]).drop_null()
            counters = _add_batch(counters, items, k)
            n_seen += len(items)
        if counters is not None:
            yield from counters.to_batches()
            yield pa.record_batch(
                {"item": [None], "estimate": [n_seen]}, schema=counters.schema
            )

    schema = f"item {(dtype.elementType if is_array else dtype).simpleString()}, estimate bigint"
    summaries_df = coalesce_for_summary(df.select(item)).mapInArrow(
        summarize_partition, schema
    )
    # The total count is stored in a sentinel row with a null item, which always sorts first.
    merged_df = summaries_df.groupBy("item").agg(F.sum("estimate").alias("estimate"))
    top_df = merged_df.orderBy(desc("estimate"), "item").limit(k + 1)
    with_total_df = top_df.withColumn(
        "n_total", F.max("estimate").over(Window.partitionBy())
    )
    return with_total_df.filter("item IS NOT NULL").withColumnRenamed("item", item)

"""Validate, unpack and deduplicate forecast messages, each containing one rectangular tile of one field.

``lat0`` and ``lon0`` locate the tile's north-west node. ``vals`` contains ``n_lat`` rows of ``n_lon`` values, west to
east and then north to south. Where messages overlap, the highest ``message_id`` takes precedence.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, max_by, posexplode

from tallymill.execution import get_parallelism
from tallymill.functions.numeric import finite_or_null
from tallymill.functions.weather import NODES_PER_DEGREE
from tallymill.operators.forecast.fields import FIELD_KEY, GRID_KEY, STEP_KEY

VALUES_PER_TASK = 1_000_000


def num_tasks_for_values(spark: SparkSession, n_values: int) -> int:
    """Return the number of tasks needed to stay within ``VALUES_PER_TASK``, with at least one per core.

    Byte sizes are misleading here: a value and its key take a few bytes on disk but over a hundred in task memory.
    """
    return max(get_parallelism(spark), math.ceil(n_values / VALUES_PER_TASK))


def is_complete() -> Column:
    """Return a predicate checking that a message's value count matches its header. Never null."""
    return expr("array_size(vals) <=> bigint(n_lat) * n_lon")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail :func:`is_complete`, with a rejection ``reason``."""
    reason = "format_string('%d values for a tile of %d by %d', coalesce(array_size(vals), 0), n_lat, n_lon)"
    return messages.filter(~is_complete()).withColumn("reason", expr(reason))


def unpack(messages: DataFrame) -> DataFrame:
    """Explode complete messages into one grid row per value, keeping ``message_id``. Non-finite values become null."""
    exploded = messages.filter(is_complete()).select(
        "*", posexplode("vals").alias("_index", "value")
    )
    return exploded.select(
        *STEP_KEY,
        *FIELD_KEY,
        expr(f"lat0 - (_index div n_lon) / {NODES_PER_DEGREE} AS lat"),
        expr(f"pmod(lon0 + (_index % n_lon) / {NODES_PER_DEGREE}, 360) AS lon"),
        finite_or_null("value").alias("value"),
        "message_id",
    )


def newest(df: DataFrame) -> DataFrame:
    """Return the row from the latest message for each step, field and node, even if its value is null.

    Rows with a null ``message_id`` are treated as oldest. The input is counted eagerly to size the partitions. It is
    repartitioned before grouping because few rows share a key, so map-side aggregation would only buffer each whole
    split in memory. The partial and final aggregations then run in the same task, so the row count is doubled. Input
    partitions should be bounded in size, since a shuffle into many partitions sorts each map task's entire output.
    """
    repartitioned = df.repartition(
        num_tasks_for_values(df.sparkSession, 2 * df.count()), *GRID_KEY
    )
    latest_value = max_by("value", coalesce("message_id", lit(-(2**63))))
    return repartitioned.groupBy(*GRID_KEY).agg(
        latest_value.alias("value"), F.max("message_id").alias("message_id")
    )

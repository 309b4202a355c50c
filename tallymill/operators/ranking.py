"""Global and per-group top-k selection without a full sort or shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, row_number

from tallymill.execution import coalesce_for_summary, get_parallelism
from tallymill.functions.columns import ColumnOrName


def top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, ranked from 1. Each task emits only its local top ``k``."""
    top_df = coalesce_for_summary(df).orderBy(*order).limit(k)
    return top_df.withColumn(rank_col, row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    For small ``k``, Spark's window group limit keeps ``k`` rows per group in each task before the shuffle. For
    larger ``k``, a salted top-k pass runs first so that no task receives an entire group.
    """
    if not by:
        return top_k(df, order, k, rank_col)

    def limit_per_group(input_df: DataFrame, *keys: ColumnOrName) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
        return ranked_df.filter(col(rank_col) <= k)

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(
            df, *by, pmod(F.hash(*df.columns), get_parallelism(df.sparkSession))
        )
    return limit_per_group(df, *by)

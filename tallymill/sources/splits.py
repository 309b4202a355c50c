"""File scans that read at most one file split per task."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"


def scan_one_split_per_task(
    spark: SparkSession,
    scan: Callable[[SparkSession], DataFrame],
    get_split_bytes: Callable[[DataFrame], int] | None = None,
) -> DataFrame:
    """Build a scan whose file open cost equals the split size, so Spark never packs two splits into one task.

    A scan takes these settings from the session that created it, so it is built in a cloned session and then rebound
    to the caller's session, leaving other scans unaffected. ``get_split_bytes`` can request a smaller split size.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    source_df = scan(cloned_session)
    split_bytes = spark._jconf.filesMaxPartitionBytes()
    if get_split_bytes:
        split_bytes = min(split_bytes, get_split_bytes(source_df))
    for key in (_MAX_PARTITION_BYTES_KEY, _OPEN_COST_KEY):
        cloned_session.conf.set(key, split_bytes)
    cloned_session.conf.unset("spark.sql.files.maxPartitionNum")
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(
            spark._jsparkSession, source_df._jdf.queryExecution().analyzed()
        ),
        spark,
    )

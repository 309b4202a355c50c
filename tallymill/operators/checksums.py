"""Checksums for verifying that a copy has the same rows as its source, without a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, xxhash64


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum that detects missing, duplicated or modified rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)"))


def assert_same_rows(source: DataFrame, target: DataFrame, target_name: str) -> None:
    """Raise ``ValueError`` unless both DataFrames contain the same rows, including duplicate counts.

    Each DataFrame is scanned once, and no input rows are shuffled.
    """
    combined = source.withColumn("_is_copy", lit(False)).unionByName(
        target.withColumn("_is_copy", lit(True))
    )
    checksums = dict(
        combined.groupBy("_is_copy").agg(checksum(source.columns)).collect()
    )
    if checksums.get(True) != checksums.get(False):
        raise ValueError(f"{target_name} does not hold the same rows as its source")

"""Parquet I/O: basic reads and writes, idempotent writes, predicate pushdown and partitioning by key."""

from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_replace,
    sha2,
    substring,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallymill.functions.numeric import compare, is_finite
from tallymill.sources import files

Condition = tuple[str, str, Any]


def write_parquet(
    df: DataFrame,
    path: str,
    compression: str = "snappy",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a new Parquet directory. ``compression`` is snappy, zstd, none or any other codec that Spark supports."""
    df.write.partitionBy(*partition_by).parquet(path, compression=compression)


def write_if_absent(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write a Parquet directory atomically. Returns ``False`` if it already exists."""
    if files.exists(df.sparkSession, path):
        return False
    staging_path = files.temp_sibling_path(path)
    write_parquet(df, staging_path, partition_by=partition_by)
    files.rename(df.sparkSession, staging_path, path)
    return True


def parquet_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the footer of one of the files."""
    return spark.read.parquet(path).columns


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet files with an explicit schema, skipping schema inference."""
    return spark.read.schema(schema).parquet(path)


def write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back."""
    write_parquet(df, path, partition_by=partition_by)
    return read_parquet(df.sparkSession, path, df.schema)


def filter_by_conditions(df: DataFrame, conditions: Iterable[Condition]) -> DataFrame:
    """Keep rows that satisfy every ``(column, comparison, value)``. Null, NaN and infinite values never match.

    These simple predicates can be pushed down to a Parquet scan, which skips row groups using their statistics.
    """
    dtypes = dict(df.dtypes)
    for name, comparison, value in conditions:
        df = df.filter(compare(name, comparison, value))
        if dtypes[name] in ("float", "double"):
            df = df.filter(is_finite(name))
    return df


def _partition_dir_name(value: Column) -> Column:
    """Return the directory name for a value: itself if path-safe, otherwise a short ASCII slug with a hash suffix."""
    text = nullif(value.cast("string"), lit(""))
    slug = substring(regexp_replace(text, r"\W+", "_"), 1, 40)
    escaped = concat(slug, lit("~"), substring(sha2(text, 256), 1, 24))
    return when(text.rlike(r"\A(?!_)[\w-]{1,64}\z"), text).otherwise(escaped)


def write_by_key(df: DataFrame, path: str, key: str) -> None:
    """Write one partition directory per value of ``key``. Null and empty values share a partition.

    The key column is kept in the data files, so any string round-trips. Rebalancing writes one file for a rare key
    and splits a skewed key across many tasks.
    """
    partition_col = f"{key}_folder"
    write_parquet(
        df.withColumn(partition_col, _partition_dir_name(df[key])).hint(
            "rebalance", partition_col
        ),
        path,
        partition_by=[partition_col],
    )


def read_by_key(
    spark: SparkSession,
    path: str,
    schema: StructType,
    key: str,
    values: Sequence[Any] | None = None,
) -> DataFrame:
    """Read the output of :func:`write_by_key`, pruning to the partitions for ``values`` if given."""
    partition_col = f"{key}_folder"
    df = spark.read.schema(
        StructType([*schema.fields, StructField(partition_col, StringType())])
    ).parquet(path)
    if values is not None:
        null_key = lit("")
        df = df.filter(
            coalesce(partition_col, null_key).isin(
                [coalesce(_partition_dir_name(lit(v)), null_key) for v in values]
            )
        )
    return df.drop(partition_col)

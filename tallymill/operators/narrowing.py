"""Type downcasting: select, apply and verify the smallest data type for each column."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, expr, posexplode, rint
from pyspark.sql.types import DoubleType, IntegralType, StringType, StructField

from tallymill.execution import run_concurrently
from tallymill.functions.numeric import finite_or_null
from tallymill.operators.profiling import value_width

# Integer types in ascending order of width, and the Spark SQL names of the signed types.
INTEGER_TYPES = ("uint8", "int8", "uint16", "int16", "uint32", "int32", "int64")
SIGNED_SPARK_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
}

# Below this magnitude, float32 rounding error is under 0.0005, so three decimal places are preserved.
FLOAT32_LIMIT = 16384
FLOAT32_SCALE = 1000

CATEGORY_MAX_DISTINCT_RATIO = 0.5


@dataclass(frozen=True)
class TypeChoice:
    """The downcast selected for a column.

    ``narrow_type`` is the smallest type that fits. ``stored_type`` is the Spark type used to store it, since Spark
    has no unsigned types.
    """

    column_name: str
    narrow_type: str
    stored_type: str
    bytes_before: int
    bytes_after: int


def _round_to_three_decimals(value: Column) -> Column:
    return rint(value * FLOAT32_SCALE) / FLOAT32_SCALE


def _collect_numeric_stats(df: DataFrame) -> Row:
    """Collect the row count, the range of each integer column, and whether each double column needs 64 bits."""
    stat_exprs = [count("*").alias("_rows")]
    for field in df.schema:
        if isinstance(field.dataType, IntegralType):
            stat_exprs.append(
                array(F.min(field.name), F.max(field.name)).alias(field.name)
            )
        elif isinstance(field.dataType, DoubleType):
            x = finite_or_null(field.name)
            stat_exprs.append(
                bool_or(
                    (F.abs(x) >= FLOAT32_LIMIT) | (_round_to_three_decimals(x) != x)
                ).alias(field.name)
            )
    return df.agg(*stat_exprs).first()


def _collect_string_stats(df: DataFrame) -> dict[str, Row]:
    """Collect total and distinct value counts and byte sizes for each string column with non-null values."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    if not string_columns:
        return {}
    unpivoted_df = df.select(
        posexplode(array(*string_columns)).alias("column_no", "text")
    ).filter("text IS NOT NULL")
    stats_df = (
        unpivoted_df.groupBy("column_no", "text")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("n_values"),
            count("*").alias("n_distinct"),
            expr("sum(octet_length(text) * count) AS all_bytes"),
            expr("sum(octet_length(text)) AS distinct_bytes"),
        )
    )
    return {string_columns[row.column_no]: row for row in stats_df.collect()}


def _smallest_integer_type(
    candidates: Sequence[str], bounds: Sequence[int | None]
) -> str:
    low, high = (bound or 0 for bound in bounds)
    return next(
        dtype
        for dtype in candidates
        if np.iinfo(dtype).min <= low and high <= np.iinfo(dtype).max
    )


def _choose_string_type(name: str, stats: Row | None, n_rows: int) -> TypeChoice:
    if stats is None:
        return TypeChoice(name, "string", "string", 0, 0)
    if stats.n_distinct >= stats.n_values * CATEGORY_MAX_DISTINCT_RATIO:
        return TypeChoice(name, "string", "string", stats.all_bytes, stats.all_bytes)
    code_width = np.dtype(
        _smallest_integer_type(list(SIGNED_SPARK_TYPES), (0, stats.n_distinct))
    ).itemsize
    return TypeChoice(
        name,
        "category",
        "string",
        stats.all_bytes,
        stats.distinct_bytes + n_rows * code_width,
    )


def _choose_fixed_width_type(field: StructField, stats: Row, n_rows: int) -> TypeChoice:
    name = field.name
    current_type = field.dataType.simpleString()
    bytes_before = value_width(field) * n_rows
    if isinstance(field.dataType, IntegralType):
        narrow_type = _smallest_integer_type(INTEGER_TYPES, stats[name])
        stored_type = SIGNED_SPARK_TYPES[
            _smallest_integer_type(list(SIGNED_SPARK_TYPES), stats[name])
        ]
    elif isinstance(field.dataType, DoubleType):
        narrow_type, stored_type = (
            ("float64", "double") if stats[name] else ("float32", "float")
        )
    else:
        return TypeChoice(
            name,
            current_type.removesuffix("_ntz"),
            current_type,
            bytes_before,
            bytes_before,
        )
    return TypeChoice(
        name,
        narrow_type,
        stored_type,
        bytes_before,
        np.dtype(narrow_type).itemsize * n_rows,
    )


def choose_types(df: DataFrame) -> list[TypeChoice]:
    """Select the smallest type that fits each column, based on a full scan.

    A string column is categorical when its distinct count is less than half its non-null count. Its stored type
    remains string because Parquet applies dictionary encoding automatically.
    """
    numeric_stats, string_stats = run_concurrently(
        df.sparkSession,
        lambda: _collect_numeric_stats(df),
        lambda: _collect_string_stats(df),
    )
    return [
        (
            _choose_string_type(
                field.name, string_stats.get(field.name), numeric_stats["_rows"]
            )
            if isinstance(field.dataType, StringType)
            else _choose_fixed_width_type(field, numeric_stats, numeric_stats["_rows"])
        )
        for field in df.schema
    ]


def downcast_columns(df: DataFrame, choices: Sequence[TypeChoice]) -> DataFrame:
    """Cast every column to its stored type."""
    return df.withColumns(
        {
            choice.column_name: col(choice.column_name).cast(choice.stored_type)
            for choice in choices
        }
    )


def restore_types(downcast_df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Restore the original types after :func:`downcast_columns`, rounding downcast doubles to three decimals."""
    restored_columns = {}
    for (name, original_type), (_, stored_type) in zip(
        original_df.dtypes, downcast_df.dtypes
    ):
        value = col(name).cast(original_type)
        restored_columns[name] = (
            _round_to_three_decimals(value)
            if (original_type, stored_type) == ("double", "float")
            else value
        )
    return downcast_df.withColumns(restored_columns)


def reduction_ratio(bytes_before: int, bytes_after: int) -> float:
    """Return the ratio of the original size to the reduced size, or 0 if ``bytes_after`` is 0."""
    return bytes_before / bytes_after if bytes_after else 0.0

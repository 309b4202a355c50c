"""Schema inference for CSV files with no declared schema, based on every value in every file.

Spark's built-in inference trims numbers, accepts many timestamp formats, has a fixed type precedence, and reads the
data twice. This module infers candidate types from a sample and validates all records against them during the write.
The table is rewritten with the corrected types only if a record fails that validation.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    length,
    lit,
    nullif,
    struct,
    when,
)

from tallymill.functions.numeric import finite_or_null
from tallymill.functions.temporal import DATE_PATTERN
from tallymill.sources import files
from tallymill.sources.parquet import read_parquet, write_parquet
from tallymill.sources.reports import write_with_metrics

PROPOSING_VALUES = 20_000

# Candidate types in order of precedence, with the pattern that their values must match.
TYPE_PATTERNS = {
    "bigint": r"-?\d+",
    "double": r"-?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?|NaN|-?Infinity",
    "timestamp_ntz": rf"{DATE_PATTERN} \d\d:\d\d:\d\d(?:\.\d+)?",
}

# Sets of types are stored as bitmasks, so a column's compatible types are the bitwise AND of its values' masks.
_TYPE_BITS = {dtype: 1 << bit for bit, dtype in enumerate(TYPE_PATTERNS)}
_COMPATIBLE_TYPE_MASKS = _TYPE_BITS | {
    "bigint": _TYPE_BITS["bigint"] | _TYPE_BITS["double"]
}
_ALL_TYPES_MASK = sum(_TYPE_BITS.values())


def _rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since headers may contain dots, spaces or backticks."""
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))


def _matching_type_mask(text: Column, candidate_mask: int) -> Column:
    """Return the mask of candidate types that fit a value. Matching short-circuits, so most values need one regex."""
    matched_mask = when(coalesce(text, lit("")) == "", candidate_mask)
    for dtype, pattern in TYPE_PATTERNS.items():
        if candidate_mask & _TYPE_BITS[dtype]:
            matches_pattern = text.rlike(rf"\A(?:{pattern})\z")
            is_valid = (
                matches_pattern
                if dtype == "double"
                else matches_pattern & isnotnull(text.try_cast(dtype))
            )
            matched_mask = matched_mask.when(
                is_valid, candidate_mask & _COMPATIBLE_TYPE_MASKS[dtype]
            )
    return matched_mask.otherwise(0)


def _sample_candidate_types(plain: DataFrame) -> list[int]:
    """Infer a type mask per column from the first values read, running only as many tasks as the sample needs."""
    type_masks = [
        _ALL_TYPES_MASK if dtype == "string" else 0 for _, dtype in plain.dtypes
    ]
    values = plain.selectExpr(
        f"posexplode(array({', '.join(f'string({name})' for name in plain.columns)}))"
    )
    for position, mask in values.select(
        "pos", _matching_type_mask(col("col"), _ALL_TYPES_MASK)
    ).take(PROPOSING_VALUES):
        type_masks[position] &= mask
    return type_masks


def _aggregate_type_masks(type_masks: Sequence[int]) -> Column:
    """Build an aggregate that narrows each column's mask to the types compatible with all of its values."""
    narrowed_masks = (
        (
            coalesce(bit_and(_matching_type_mask(col(f"c{index}"), mask)), lit(mask))
            if mask
            else lit(0)
        )
        for index, mask in enumerate(type_masks)
    )
    return concat_ws(",", *narrowed_masks).alias("types")


def _resolve_types(type_masks: Sequence[int]) -> list[str]:
    effective_masks = (0 if mask == _ALL_TYPES_MASK else mask for mask in type_masks)
    return [
        next((dtype for dtype, bit in _TYPE_BITS.items() if mask & bit), "string")
        for mask in effective_masks
    ]


def _cast_columns(plain: DataFrame, dtypes: Sequence[str]) -> DataFrame:
    casts = {
        name: dtype
        for (name, source_dtype), dtype in zip(plain.dtypes, dtypes)
        if source_dtype == "string"
    }
    return plain.withColumns(
        {name: nullif(name, lit("")).try_cast(dtype) for name, dtype in casts.items()}
    )


def write_with_inferred_types(
    df: DataFrame, path: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a new Parquet directory, casting each string column to the first type that fits all of its values.

    Empty strings become null, and columns with no values remain strings. Returns the table as read back and its write
    metrics: rows, columns, bytes and the number of ``passes`` (one or two).
    """
    spark = df.sparkSession
    renamed_df = _rename_columns_by_position(df)
    type_masks = _sample_candidate_types(renamed_df)
    written_dtypes = None
    metrics = {"passes": 0}
    staging_dir = files.OwnedDirectory(
        spark, staging_root := files.temp_sibling_path(path)
    )
    while (dtypes := _resolve_types(type_masks)) != written_dtypes:
        observation = Observation()
        staging_path = f"{staging_root}/{metrics['passes']}"
        typed_df = _cast_columns(
            renamed_df.observe(observation, _aggregate_type_masks(type_masks)), dtypes
        ).toDF(*df.columns)
        metrics = write_with_metrics(typed_df, staging_path, write_parquet) | {
            "path": path,
            "passes": metrics["passes"] + 1,
        }
        type_masks = list(map(int, observation.get["types"].split(",")))
        written_dtypes = dtypes
    files.rename(spark, staging_path, path)
    staging_dir.remove()
    return read_parquet(spark, path, typed_df.schema), metrics


def describe_columns(table: DataFrame) -> DataFrame:
    """Profile each column: inferred type, value and null counts, finite numeric min and max, total string length."""

    def build_column_stats(index: int, name: str, dtype: str) -> Column:
        value = col(f"c{index}")
        numeric = (
            finite_or_null(value.cast("double"))
            if dtype in ("bigint", "double")
            else lit(None).cast("double")
        )
        return struct(
            lit(name).alias("column_name"),
            lit(index + 1).alias("column_no"),
            lit(dtype.removesuffix("_ntz")).alias("inferred_type"),
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_missing"),
            F.min(numeric).alias("min_value"),
            F.max(numeric).alias("max_value"),
            F.sum(length(value) if dtype == "string" else lit(None).cast("int")).alias(
                "n_chars"
            ),
        )

    column_stats = [
        build_column_stats(index, *column) for index, column in enumerate(table.dtypes)
    ]
    return (
        _rename_columns_by_position(table)
        .agg(array(*column_stats).alias("columns"))
        .select(inline("columns"))
    )

"""Column profiling. Each result has a few rows per column, regardless of the input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    expr,
    isnull,
    length,
    lit,
    named_struct,
    posexplode,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tallymill.execution import coalesce_for_summary
from tallymill.functions.columns import literal_at
from tallymill.functions.numeric import finite_or_null, sum_or_zero
from tallymill.functions.temporal import to_epoch_micros
from tallymill.operators.joins import add_placeholder_rows
from tallymill.operators.ranking import top_k_per_group

# Bytes per value of the fixed-width types that are not 8 bytes wide.
NARROW_WIDTHS = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "float": 4,
    "date": 4,
}


def value_width(column: StructField) -> int:
    """Return the in-memory size in bytes of one value of a fixed-width column."""
    return NARROW_WIDTHS.get(column.dataType.simpleString(), 8)


def numeric_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile numeric columns in one pass: missing count, approximate distinct count, range and first four moments."""
    unpivoted_df = df.select(
        posexplode(array(*[col(name).cast("double") for name in columns])).alias(
            "column_no", "x"
        )
    )
    # Add zero to normalize -0.0 to 0.0 before hashing.
    values_df = unpivoted_df.withColumns(
        {"x": finite_or_null("x") + 0.0, "is_row": lit(True)}
    )
    stat_exprs = [
        "count(x) AS n_values",
        "count(is_row) - count(x) AS n_missing",
        "hll_sketch_estimate(hll_sketch_agg(if(x IS NULL, NULL, xxhash64(x)), 14)) AS distinct_estimate",
        "min(x) AS min_value",
        "max(x) AS max_value",
        "avg(x) AS mean",
        "coalesce(var_samp(x), 0) AS variance",
        "if(min(x) < max(x), skewness(x), NULL) AS skewness",
        "if(min(x) < max(x), kurtosis(x), NULL) AS kurtosis",
    ]
    by_column = coalesce_for_summary(
        add_placeholder_rows(values_df, "column_no", len(columns))
    ).groupBy("column_no")
    profile_df = by_column.agg(*map(expr, stat_exprs))
    return profile_df.select(
        literal_at(columns, "column_no").alias("column_name"), "*"
    ).drop("column_no")


def frequent_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's ``k`` most frequent values as strings, with their share and the column's null count."""
    string_values = array(*[col(name).cast("string") for name in columns])
    unpivoted_df = df.select(posexplode(string_values).alias("column_no", "value_text"))
    counts_df = unpivoted_df.groupBy("column_no", "value_text").agg(
        count("*").alias("n_rows")
    )
    totals_df = counts_df.groupBy("column_no").agg(
        expr("sum(if(value_text IS NULL, 0, n_rows)) AS n_present"),
        expr("sum(if(value_text IS NULL, n_rows, 0)) AS n_missing"),
    )
    # Rank nulls last and filter them afterwards, so that both branches share one scan and one shuffle.
    ranked_df = top_k_per_group(
        counts_df,
        ["column_no"],
        [isnull("value_text"), desc("n_rows"), "value_text"],
        k,
    )
    return (
        ranked_df.filter("value_text IS NOT NULL")
        .join(broadcast(totals_df), "column_no")
        .withColumn("column_name", literal_at(columns, "column_no"))
        .selectExpr(
            "column_name",
            "place",
            "value_text",
            "n_rows",
            "n_rows / n_present AS share",
            "n_missing",
        )
    )


def _encode_value(column: StructField) -> Column:
    """Encode a column of any type as a struct with a common schema, keeping distinct values distinct."""
    fields = {
        "whole": expr("bigint(NULL)"),
        "real": expr("double(NULL)"),
        "text": expr("string(NULL)"),
    }
    if isinstance(column.dataType, IntegralType):
        fields["whole"] = col(column.name).cast("long")
    elif isinstance(column.dataType, TimestampNTZType):
        fields["whole"] = to_epoch_micros(column.name)
    elif isinstance(column.dataType, FloatType | DoubleType):
        fields["real"] = finite_or_null(column.name).cast("double")
    else:
        fields["text"] = col(column.name).cast("string")
    return named_struct(
        *[arg for name, value in fields.items() for arg in (lit(name), value)]
    )


def _get_sample_values(
    df: DataFrame, columns: Sequence[str], order: str, k: int
) -> DataFrame:
    string_values = array(*columns).cast("array<string>")
    unpivoted_df = df.select(
        order, posexplode(string_values).alias("column_no", "text")
    ).filter("text IS NOT NULL")
    first_seen_df = unpivoted_df.groupBy("column_no", "text").agg(
        F.min(order).alias("first_seen")
    )
    earliest_df = top_k_per_group(
        first_seen_df, ["column_no"], ["first_seen", "text"], k
    )
    samples_df = earliest_df.groupBy("column_no").agg(
        expr("sort_array(collect_list(struct(place, text))).text AS samples")
    )
    return samples_df.select(
        literal_at(columns, "column_no").cast("string").alias("column_name"), "samples"
    )


def column_ranges(df: DataFrame, order: str, n_samples: int = 5) -> DataFrame:
    """Profile each column's type, exact distinct count, numeric range or maximum string length, and size.

    String columns also get ``samples``, their first distinct values by ``order``. Null, NaN and infinite values are
    ignored. ``logical_bytes`` is the total UTF-8 length for strings, and the type width times the row count otherwise.
    """
    fields = df.schema.fields
    unpivoted_df = df.select(
        posexplode(array(*map(_encode_value, fields))).alias("column_no", "cell")
    )
    counts_df = unpivoted_df.groupBy(
        "column_no", "cell.whole", "cell.real", "cell.text"
    ).agg(count("*").alias("n_rows"))
    stats_df = (
        add_placeholder_rows(counts_df, "column_no", len(fields))
        .withColumn(
            "is_number",
            literal_at(
                [isinstance(field.dataType, NumericType) for field in fields],
                "column_no",
            ),
        )
        .withColumn(
            "number",
            expr(
                "if(is_number, coalesce(whole, real, try_cast(text AS double)), NULL)"
            ),
        )
        .groupBy("column_no")
        .agg(
            expr(
                "count_if(whole IS NOT NULL OR real IS NOT NULL OR text IS NOT NULL) AS n_distinct"
            ),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.max(length("text")).alias("max_length"),
            expr("coalesce(sum(octet_length(text) * n_rows), 0) AS text_bytes"),
            sum_or_zero("n_rows").alias("n_rows"),
        )
    )
    string_columns = [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]
    profile_df = stats_df.withColumns(
        {
            "column_name": literal_at(df.columns, "column_no"),
            "column_type": literal_at([dtype for _, dtype in df.dtypes], "column_no"),
            "width": literal_at(map(value_width, fields), "column_no"),
        }
    )
    return profile_df.join(
        broadcast(_get_sample_values(df, string_columns, order, n_samples)),
        "column_name",
        "left",
    ).selectExpr(
        "column_name",
        "column_type",
        "n_distinct",
        "min_value",
        "max_value",
        "if(column_type = 'string', max_length, NULL) AS max_length",
        "samples",
        "if(column_type = 'string', text_bytes, n_rows * width) AS logical_bytes",
    )

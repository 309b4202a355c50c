"""Dictionary encoding of repeated strings as small integer codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from tallymill.execution import materialize
from tallymill.operators.joins import lookup_join
from tallymill.operators.keys import distinct_keys
from tallymill.operators.ordering import with_position

NULL_CODE = -1


def build_dictionary(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` of the column with a zero-based ``code``, assigned in code point order."""
    distinct_values = materialize(distinct_keys(df, column).toDF("value"))
    return with_position(distinct_values, ["value"]).selectExpr(
        "int(position) AS code", "value"
    )


def encode(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Replace a column with ``<column>_code``. Nulls and values missing from the dictionary are encoded as -1."""
    code_column = f"{column}_code"
    encoded = lookup_join(
        df, dictionary.select("value", "code").toDF(column, code_column), column, "left"
    )
    return encoded.withColumn(code_column, coalesce(code_column, lit(NULL_CODE))).drop(
        column
    )


def decode(df: DataFrame, column: str, dictionary: DataFrame) -> DataFrame:
    """Replace ``<column>_code`` with its dictionary value, reversing :func:`encode`."""
    code_column = f"{column}_code"
    return lookup_join(
        df,
        dictionary.select("value", "code").toDF(column, code_column),
        code_column,
        "left",
    ).drop(code_column)

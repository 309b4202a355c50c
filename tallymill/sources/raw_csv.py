"""Reader for untrusted CSV files: one record per line, strictly validated against a declared schema.

Spark's built-in parser accepts padded numbers, exponents, stray quotes and partial timestamps, and does not report why
it rejected a line. This module therefore reads the files as text and parses them with column expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    format_string,
    get,
    getbit,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_replace,
    replace,
    rlike,
    size,
    split,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tallymill.functions.columns import let, literal_at
from tallymill.functions.temporal import DATE_PATTERN
from tallymill.sources.text_lines import read_lines

# The pattern that values of each supported type must match.
TYPE_PATTERNS = {
    "tinyint": r"-?\d+",
    "smallint": r"-?\d+",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "float": r"-?\d+(?:\.\d+)?",
    "double": r"-?\d+(?:\.\d+)?",
    "date": DATE_PATTERN,
    "timestamp_ntz": rf"{DATE_PATTERN} \d\d:\d\d:\d\d",
}

# Inference reports the first of these types that fits every value, falling back to "string".
INFERRED_TYPES = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz"}

# A comma followed by an RFC 4180 field, either quoted (with inner quotes doubled) or unquoted.
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"|([^",\r]*+))'

# Fast path that covers nearly all values: numbers too short to overflow, and dates that are valid in every year.
_FAST_PATH_DATE_PATTERN = r"(?!0000)\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_FAST_PATH_PATTERNS = TYPE_PATTERNS | {
    "tinyint": r"-?\d{1,2}+",
    "smallint": r"-?\d{1,4}+",
    "int": r"-?\d{1,9}+",
    "bigint": r"-?\d{1,18}+",
    "date": _FAST_PATH_DATE_PATTERN,
    "timestamp_ntz": rf"{_FAST_PATH_DATE_PATTERN} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "string": r'[^",\r]++|"[^"]*+(?:""[^"]*+)*+"',
}


def _split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null for malformed quoting. Most lines skip the field regex."""
    prefixed_line = concat(lit(","), line)
    newline_delimited = replace(
        regexp_replace(prefixed_line, _FIELD_PATTERN, "\n$1$2"), lit('""'), lit('"')
    )
    is_simple = ~(line.contains('"') | line.contains("\r"))
    return when(is_simple, split(line, ",")).when(
        prefixed_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"),
        split(substr(newline_delimited, lit(2)), "\n"),
    )


def _cast_field(text: Column, dtype: str) -> Column:
    """Cast ``text`` to ``dtype``, returning null if it is empty or invalid for that type."""
    if dtype == "string":
        return nullif(text, lit(""))
    if dtype not in TYPE_PATTERNS:
        raise ValueError(f"cannot read {dtype} from CSV")
    return when(rlike(text, lit(rf"\A{TYPE_PATTERNS[dtype]}\z")), text.try_cast(dtype))


def _rejection_reason(fields: Column, dtypes: dict[str, str]) -> Column:
    reason = when(isnull(fields), "broken quoting").when(
        size(fields) != len(dtypes),
        format_string(f"%d fields instead of {len(dtypes)}", size(fields)),
    )
    for index, (name, dtype) in enumerate(dtypes.items()):
        reason = reason.when(
            isnull(_cast_field(fields[index], dtype)) & (fields[index] != ""),
            f"{name} is not a {dtype}",
        )
    return reason


def parse_lines(lines: DataFrame, schema: str) -> DataFrame:
    """Add ``reason``, which is null unless ``line`` is invalid, and ``record``, the typed fields of a valid line.

    A single whole-line regex validates nearly all lines. Only the rest are validated field by field, and only the
    fields that the caller uses are cast.
    """
    dtypes = {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(schema)
    }
    line = col("line")
    slow_path_reason = let(
        _split_fields(line), lambda fields: _rejection_reason(fields, dtypes)
    )
    is_fast_path = line.rlike(
        r"\A"
        + ",".join(f"(?:{_FAST_PATH_PATTERNS[dtype]})?+" for dtype in dtypes.values())
        + r"\z"
    )
    is_blank = (line < "!") & line.rlike(r"\A[\x00- ]*\z")
    reason = when(is_blank, "blank line").when(~is_fast_path, slow_path_reason)
    # The generator blocks predicate pushdown. Without it, every downstream filter would revalidate the line.
    validated = lines.withColumn("reason", explode(array(reason)))
    # Avoid splitting lines without quotes: extract each required field as a substring instead.
    validated = validated.withColumn(
        "unquoted", when(line.contains('"'), _split_fields(line))
    )
    substrings = [
        substring_index(substring_index(line, ",", index + 1), ",", -1)
        for index in range(len(dtypes))
    ]
    values = [
        coalesce(get("unquoted", index), substring)
        for index, substring in enumerate(substrings)
    ]
    values = [
        nullif(text, lit("")) if dtype == "string" else text
        for text, dtype in zip(values, dtypes.values())
    ]
    record = struct(
        *[
            text.try_cast(dtype).alias(name)
            for text, (name, dtype) in zip(values, dtypes.items())
        ]
    )
    return validated.select(*lines.columns, record.alias("record"), "reason")


def parse_valid_records(lines: DataFrame, schema: str) -> DataFrame:
    """Parse lines into typed columns, dropping invalid lines."""
    return parse_lines(lines, schema).filter("reason IS NULL").select("record.*")


def read_valid(
    spark: SparkSession, path: str, schema: str, having: tuple[str, str] | None = None
) -> DataFrame:
    """Read the valid lines of all files under ``path`` as typed records.

    ``having`` is a ``(column, text)`` equality filter. Lines that do not contain the text are dropped before parsing.
    """
    lines = read_lines(spark, path)
    if having is None:
        return parse_valid_records(lines, schema)
    column, text = having
    candidates = lines.filter(col("line").contains(text.replace('"', '""')))
    return parse_valid_records(candidates, schema).filter(col(column) == text)


def read_rejected(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Return ``file``, ``line`` and ``reason`` for every invalid line, excluding file headers."""
    return (
        parse_lines(read_lines(spark, path), schema)
        .filter("reason IS NOT NULL")
        .drop("record")
    )


def infer_types(
    lines: DataFrame, column_names: Sequence[str], by: str = "file"
) -> DataFrame:
    """Compute ``inferred_type`` and ``n_values`` per ``by`` group and column, from lines with the expected field count.

    Each value is mapped to a bitmask of its compatible types, so a column's type follows from their bitwise AND.
    """
    n_columns = len(column_names)
    field_values = (
        lines.select(by, _split_fields(col("line")).alias("fields")).select(
            by,
            expr(
                f"if(size(fields) = {n_columns}, fields, array_repeat('', {n_columns})) AS fields"
            ),
        )
        # With a non-outer explode, Spark would infer a non-empty filter and split every line again to evaluate it.
        .select(by, posexplode_outer("fields").alias("position", "text"))
    )
    text = col("text")
    type_mask = sum(
        isnotnull(_cast_field(text, dtype)).cast("int") * 2**bit
        for bit, dtype in enumerate(INFERRED_TYPES.values())
    )
    column_stats = field_values.groupBy(by, "position").agg(
        bit_and(when(text != "", type_mask)).alias("fits"),
        count_if(text != "").alias("n_values"),
    )
    candidates = [
        when(getbit("fits", lit(bit)) == 1, name)
        for bit, name in enumerate(INFERRED_TYPES)
    ]
    return column_stats.select(
        by,
        literal_at(column_names, "position").alias("column_name"),
        coalesce(*candidates, lit("string")).alias("inferred_type"),
        "n_values",
    )

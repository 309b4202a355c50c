"""Lossless reading and writing of well-formed CSV.

A round trip preserves commas, quotes, surrounding whitespace, line breaks, empty strings versus nulls, and
microsecond precision. For external files, see :mod:`tallymill.sources.raw_csv` if they may contain malformed lines,
and :mod:`tallymill.sources.split_csv` if they are large or their schema is unknown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Cap the file size: multiline CSV is not splittable, so each file is read by a single task.
ROWS_PER_FILE = 2_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An unquoted empty field is always read as null. Setting nullValue to a sentinel that never occurs (a Unicode
# noncharacter) prevents quoted empty strings from also being read as null.
_NULL_SENTINEL = "\uffff"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers to a new directory."""
    timestamp_casts = {
        name: df[name].cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    writer = (
        df.withColumns(timestamp_casts)
        .write.partitionBy(*partition_by)
        .options(**_DIALECT)
    )
    writer.options(
        maxRecordsPerFile=ROWS_PER_FILE, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSSXXX"
    ).csv(path)


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of one of the files."""
    return spark.read.options(**_DIALECT).csv(path).columns


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a file, directory or glob of CSV files with headers, and fail on a malformed record.

    If no schema is given it is inferred, which requires an extra pass over the files.
    """
    reader = spark.read.options(
        **_DIALECT, multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)

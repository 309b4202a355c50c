"""Read text files in a single JVM-only scan, skipping the first line of each file regardless of its content.

Spark's header option skips blank lines when looking for a header, and Spark does not expose line numbers. It does
number the rows within a task, so with one split per task, a file's first line is row 0 of the split at byte 0.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamReader

from tallymill.execution import MIN_SPLIT_BYTES, estimate_size_bytes, get_parallelism
from tallymill.sources.splits import scan_one_split_per_task

# The lower 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def _read_text_with_metadata(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    text_df = reader.text(path, lineSep="\n")
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        "value",
    )


def drop_header_lines(text_df: DataFrame) -> DataFrame:
    """Drop each file's first line from an unmodified :func:`stream_text` micro-batch, matching :func:`read_lines`."""
    is_data_line = expr(
        f"(monotonically_increasing_id() & {_ROW_INDEX_MASK}) > 0 OR split_start > 0"
    )
    line = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
    )
    return text_df.filter(is_data_line).select("file", line)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``file`` and ``line``, skipping each first line and stripping LF or CRLF."""

    def get_split_bytes(text_df: DataFrame) -> int:
        return max(
            estimate_size_bytes(text_df.select("value")) // get_parallelism(spark) + 1,
            MIN_SPLIT_BYTES,
        )

    return drop_header_lines(
        scan_one_split_per_task(
            spark,
            lambda session: _read_text_with_metadata(session.read, path),
            get_split_bytes,
        )
    )


def stream_text(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Stream text files from a directory. Drop headers per micro-batch, as Spark cannot number a stream's rows."""
    options = {"maxFilesPerTrigger": files_per_batch}
    return scan_one_split_per_task(
        spark,
        lambda session: _read_text_with_metadata(
            session.readStream.options(**options), path
        ),
    )

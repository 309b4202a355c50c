"""Read column metadata and statistics from Parquet footers."""

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.execution import coalesce_for_summary
from tallymill.functions.numeric import sum_or_zero
from tallymill.sources.files import get_arrow_fs_and_path, list_files

CHUNK_SCHEMA = """file string, row_group int, column_name string, physical_type string, logical_type string,
    is_integer boolean, n_rows bigint, stored_bytes bigint, compression string, null_count bigint, min_text string,
    max_text string, from_footer boolean"""


def _get_chunk_statistics(
    parquet_file: pq.ParquetFile, row_group: int, column_index: int, is_integer: bool
) -> dict[str, Any]:
    """Return a column chunk's null count, min and max, reading its data only if footer statistics are missing."""
    chunk = parquet_file.metadata.row_group(row_group).column(column_index)
    stats = chunk.statistics
    has_null_count = stats is not None and stats.has_null_count
    from_footer = has_null_count and (
        stats.has_min_max or not is_integer or stats.null_count == chunk.num_values
    )
    if from_footer:
        null_count, min_max = stats.null_count, (stats.min, stats.max)
    elif chunk.path_in_schema in parquet_file.schema_arrow.names:
        values = parquet_file.read_row_group(
            row_group, columns=[chunk.path_in_schema]
        ).column(0)
        null_count, min_max = values.null_count, (
            pc.min_max(values).as_py().values() if is_integer else (None, None)
        )
    else:
        null_count, min_max = None, (None, None)
    min_text, max_text = (None if bound is None else str(bound) for bound in min_max)
    return {
        "null_count": null_count,
        "min_text": min_text,
        "max_text": max_text,
        "from_footer": from_footer,
    }


def _chunks(path: str) -> Iterator[dict[str, Any]]:
    fs, file_path = get_arrow_fs_and_path(path)
    with pq.ParquetFile(file_path, filesystem=fs) as parquet_file:
        for column_index, column in enumerate(parquet_file.schema):
            is_integer = column.physical_type in (
                "INT32",
                "INT64",
            ) and column.logical_type.type in ("NONE", "INT")
            column_info = {
                "file": path,
                "column_name": column.path,
                "physical_type": column.physical_type,
                "logical_type": str(column.logical_type),
                "is_integer": is_integer,
            }
            if parquet_file.num_row_groups == 0:
                yield column_info | {"null_count": 0}
            for row_group in range(parquet_file.num_row_groups):
                metadata = parquet_file.metadata.row_group(row_group)
                yield column_info | _get_chunk_statistics(
                    parquet_file, row_group, column_index, is_integer
                ) | {
                    "row_group": row_group,
                    "n_rows": metadata.num_rows,
                    "stored_bytes": metadata.column(column_index).total_compressed_size,
                    "compression": metadata.column(column_index).compression,
                }


def read_footers(spark: SparkSession, path: str) -> DataFrame:
    """Return types and statistics per file, row group and column. Footers are read on the executors."""
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_chunk_metadata(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(_chunks(file_path)), schema=arrow_schema
                )

    return coalesce_for_summary(list_files(spark, path)).mapInArrow(
        read_chunk_metadata, schema
    )


def summarize_footers(chunks: DataFrame) -> DataFrame:
    """Aggregate chunk statistics by column. Min and max are given only for integer columns, where they are exact."""
    return chunks.groupBy("column_name").agg(
        sum_or_zero("n_rows").alias("n_rows"),
        F.sum("null_count").alias("null_count"),
        expr("min(if(is_integer, try_cast(min_text AS bigint), NULL)) AS min_value"),
        expr("max(if(is_integer, try_cast(max_text AS bigint), NULL)) AS max_value"),
        expr("count_if(coalesce(row_group, 0) = 0) AS n_files"),
        count("row_group").alias("n_row_groups"),
        sum_or_zero("stored_bytes").alias("stored_bytes"),
    )

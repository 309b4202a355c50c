"""Export tables to other formats and layouts, and validate the copies."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, length, lit, try_divide
from pyspark.sql.types import StructType

from tallymill.execution import MIN_SPLIT_BYTES, run_concurrently, repartition_if_small
from tallymill.functions.numeric import sum_or_zero
from tallymill.operators.checksums import assert_same_rows
from tallymill.operators.joins import union_all, add_placeholder_rows
from tallymill.operators.ordering import with_position, with_slice
from tallymill.operators.revenue import partial_revenue, revenue
from tallymill.sources import files
from tallymill.sources.csv_files import csv_columns, read_csv, write_csv
from tallymill.sources.feather import feather_columns, read_feather, write_feather
from tallymill.sources.footers import read_footers, summarize_footers
from tallymill.sources.inferred_csv import describe_columns, write_with_inferred_types
from tallymill.sources.parquet import (
    parquet_columns,
    read_by_key,
    read_parquet,
    write_and_read_back,
    write_by_key,
    write_parquet,
)
from tallymill.sources.reports import write_markdown, write_with_metrics
from tallymill.sources.split_csv import read_csv_text
from tallymill.sources.tables import read_table, table_path
from tallymill.sources.versions import VersionStore, job_folder, resolve_output_path


class FileFormat(NamedTuple):
    """Format-specific functions to write a table, read it with a schema, and list its stored columns."""

    write: Callable[[DataFrame, str], None]
    read: Callable[[SparkSession, str, StructType], DataFrame]
    columns: Callable[[SparkSession, str], list[str]]


FORMATS = {
    "csv": FileFormat(write_csv, read_csv, csv_columns),
    "parquet_snappy": FileFormat(
        partial(write_parquet, compression="snappy"), read_parquet, parquet_columns
    ),
    "parquet_zstd": FileFormat(
        partial(write_parquet, compression="zstd"), read_parquet, parquet_columns
    ),
    "parquet_none": FileFormat(
        partial(write_parquet, compression="none"), read_parquet, parquet_columns
    ),
    "feather": FileFormat(write_feather, read_feather, feather_columns),
}


def log_csv_round_trip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    metrics_path: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """Export the activity log to CSV, convert it to Parquet, and read four columns back losslessly.

    Reuses a CSV copy already published under ``output``. The job fails if the two copies differ in those columns.
    """
    log_df = read_table(spark, data_dir, "user_log")
    selected_columns = ["seq", "ts", "user_id", "value"]
    output = resolve_output_path(spark, output, "log-round-trip")
    repartitioned_df = repartition_if_small(log_df, enough_bytes=MIN_SPLIT_BYTES)
    csv_path = (
        VersionStore(spark, f"{output}/csv").publish_once(
            lambda folder: write_csv(repartitioned_df, f"{folder}/rows")
        )
        + "/rows"
    )
    csv_df = read_csv(spark, csv_path, log_df.schema)
    with VersionStore(spark, f"{output}/parquet").publish() as version:
        parquet_metrics = write_with_metrics(
            csv_df, f"{version.folder}/rows", write_parquet
        )
        parquet_df = read_parquet(spark, parquet_metrics["path"], log_df.schema).select(
            *selected_columns
        )
        assert_same_rows(
            csv_df.select(*selected_columns), parquet_df, "the Parquet copy"
        )
        metrics = [
            parquet_metrics
            | {"path": csv_path, "bytes": files.size_bytes(spark, csv_path)},
            parquet_metrics,
        ]
        files.write_json(
            spark,
            metrics_path or f"{version.folder}/metrics.json",
            dict(zip(("csv", "parquet"), metrics)),
        )
        write_markdown(
            spark,
            summary_path or f"{version.folder}/summary.md",
            {"Copies of the activity log": metrics},
        )
    return parquet_df


def purchases_format_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export purchases to CSV, Parquet (three compression settings) and Feather; read each back and compare sizes."""
    purchases = read_table(spark, data_dir, "purchases")
    # Spark prunes columns automatically for built-in formats; the Feather reader needs an explicit projection.
    read_schemas = {"feather": purchases.select("price", "quantity", "note").schema}
    sum_exprs = [
        sum_or_zero(revenue()).alias("revenue"),
        sum_or_zero(length("note")).alias("note_chars"),
    ]

    def export_format(folder: str, format_name: str) -> tuple[DataFrame, int]:
        file_format = FORMATS[format_name]
        path = f"{folder}/{format_name}"
        file_format.write(purchases, path)
        size_bytes = files.size_bytes(spark, path)
        report = file_format.read(
            spark, path, read_schemas.get(format_name, purchases.schema)
        ).agg(
            lit(format_name).alias("format_name"),
            count("*").alias("n_rows"),
            lit(len(file_format.columns(spark, path))).alias("n_columns"),
            *sum_exprs,
            lit(size_bytes).cast("long").alias("size_bytes"),
        )
        return report, size_bytes

    with job_folder(spark, output, "purchase-formats") as folder:
        reports, sizes = zip(
            *run_concurrently(
                spark, *[partial(export_format, folder, name) for name in FORMATS]
            )
        )
    csv_bytes = dict(zip(FORMATS, sizes))["csv"]
    return union_all(reports).withColumn(
        "csv_ratio", try_divide(lit(csv_bytes), "size_bytes")
    )


def purchases_feather_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write purchases to multiple Feather files and read three columns back."""
    purchases = read_table(spark, data_dir, "purchases")
    with job_folder(spark, output, "purchase-feather") as folder:
        write_feather(
            repartition_if_small(purchases, at_least=2), f"{folder}/purchases"
        )
    return read_feather(
        spark,
        f"{folder}/purchases",
        purchases.select("purchase_id", "price", "quantity").schema,
    )


def purchases_partitioned_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write purchases partitioned by category, and report the row count and revenue of each partition."""
    purchases = read_table(spark, data_dir, "purchases")
    with job_folder(spark, output, "purchases-by-category") as folder:
        write_by_key(purchases, f"{folder}/purchases", "category")
    stored_df = read_by_key(spark, f"{folder}/purchases", purchases.schema, "category")
    totals = partial_revenue(stored_df, [expr("nullif(category, '') AS category")])
    return totals.selectExpr("category", "n_rows", "revenue_sum AS revenue")


def purchases_split_files(
    spark: SparkSession, data_dir: str, n_slices: int = 16, output: str | None = None
) -> DataFrame:
    """Split purchases into contiguous, equal-sized slices, write each as Parquet and CSV, and summarize them."""
    sliced_df = with_slice(
        read_table(spark, data_dir, "purchases"), ["purchase_id"], n_slices
    )
    with job_folder(spark, output, "purchase-slices") as folder:
        stored_df = write_and_read_back(
            sliced_df, f"{folder}/parquet", partition_by=["slice_no"]
        )
        write_csv(stored_df, f"{folder}/csv", partition_by=["slice_no"])
        assert_same_rows(
            stored_df,
            read_csv(spark, f"{folder}/csv", stored_df.schema),
            "the CSV copy",
        )
    slices = add_placeholder_rows(
        stored_df.select("slice_no", "purchase_id"), "slice_no", n_slices
    ).groupBy("slice_no")
    return slices.agg(
        count("purchase_id").alias("n_rows"),
        F.min("purchase_id").alias("first_id"),
        F.max("purchase_id").alias("last_id"),
    )


def purchases_sorted_by_price(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write purchases globally sorted across files by ascending price, with missing prices last."""
    purchases = read_table(spark, data_dir, "purchases")
    # NaN sorts after every number, so replacing nulls with NaN puts them last too.
    keyed_df = purchases.withColumn(
        "sort_price", expr("coalesce(price, double('NaN'))")
    )
    indexed_df = with_position(keyed_df, ["sort_price", "purchase_id"])
    sorted_df = indexed_df.selectExpr(*purchases.columns, "position + 1 AS row_no")
    with job_folder(spark, output, "purchases-by-price") as folder:
        return write_and_read_back(sorted_df, f"{folder}/purchases").select(
            "purchase_id", "price", "row_no"
        )


def parquet_footer_audit(
    spark: SparkSession,
    data_dir: str,
    table: str = "purchases",
    output: str | None = None,
) -> DataFrame:
    """Return each column's row count, null count, integer range and stored size from a table's Parquet footers.

    The ``chunks`` output contains the type and statistics per file, row group and column.
    """
    with job_folder(spark, output, "footer-audit") as folder:
        return summarize_footers(
            write_and_read_back(
                read_footers(spark, table_path(data_dir, table)), f"{folder}/chunks"
            )
        )


def _write_typed_table(raw_df: DataFrame, output: str | None) -> DataFrame:
    with job_folder(raw_df.sparkSession, output, "inferred-load") as folder:
        typed_df, metrics = write_with_inferred_types(raw_df, f"{folder}/table")
        files.write_json(raw_df.sparkSession, f"{folder}/metrics.json", metrics)
    return typed_df


def load_csv_folder(
    spark: SparkSession, csv_dir: str, output: str | None = None
) -> DataFrame:
    """Convert a folder of CSV files to Parquet using header names and inferred types, and describe the columns.

    The output contains ``table`` and a ``metrics.json`` with its rows, columns and size in bytes.
    """
    return describe_columns(
        _write_typed_table(read_csv_text(spark, csv_dir, strict=False), output)
    )


def load_csv_file(
    spark: SparkSession, csv_file: str, output: str | None = None
) -> DataFrame:
    """Convert one CSV file of any size to Parquet, with inferred types and record numbers, and read it back.

    The file is read in parallel, even with multiline records. The output contains ``table`` and ``metrics.json``.
    """
    return _write_typed_table(
        read_csv_text(spark, csv_file, record_no="record_no", strict=False), output
    )


def superseded_versions(spark: SparkSession, output: str) -> DataFrame:
    """List the superseded version folders of a job output or stored table, with their sizes.

    Nothing is deleted. Pass the list to the storage retention tool once those versions have no active readers.
    """
    folders = [f"{output}/{name}" for name in VersionStore(spark, output).superseded()]
    sizes = [(folder, files.size_bytes(spark, folder)) for folder in folders]
    return spark.createDataFrame(sizes, "folder string, n_bytes bigint")

"""Reduce the size of ``purchases`` with column profiling, type downcasting and dictionary encoding."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallymill.execution import run_concurrently
from tallymill.operators.checksums import assert_same_rows
from tallymill.operators.dictionary import build_dictionary, encode
from tallymill.operators.narrowing import (
    choose_types,
    downcast_columns,
    reduction_ratio,
    restore_types,
)
from tallymill.operators.profiling import column_ranges
from tallymill.sources import files
from tallymill.sources.parquet import write_and_read_back
from tallymill.sources.tables import read_table
from tallymill.sources.versions import job_folder


def purchases_column_ranges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Each column's distinct values, range and size. ``metrics.json`` has their types and the total size."""
    ranges = column_ranges(
        read_table(spark, data_dir, "purchases"), order="purchase_id"
    ).toArrow()
    column_stats = ranges.to_pydict()
    metrics = {
        "types": dict(zip(column_stats["column_name"], column_stats["column_type"])),
        "total_bytes": sum(column_stats["logical_bytes"]),
    }
    with job_folder(spark, output, "column-ranges") as folder:
        files.write_json(spark, f"{folder}/metrics.json", metrics)
    return spark.createDataFrame(ranges.drop_columns("column_type"))


def purchases_narrow_types(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Downcast each column to its smallest type, write the table, and report the bytes saved.

    The job fails without publishing if any value cannot be restored from the downcast table.
    """
    purchases = read_table(spark, data_dir, "purchases")
    type_choices = choose_types(purchases)
    column_stats = [
        asdict(choice)
        | {"reduction": reduction_ratio(choice.bytes_before, choice.bytes_after)}
        for choice in type_choices
    ]
    bytes_before, bytes_after = (
        sum(stats[key] for stats in column_stats)
        for key in ("bytes_before", "bytes_after")
    )
    with job_folder(spark, output, "narrow-types") as folder:
        downcast_df = write_and_read_back(
            downcast_columns(purchases, type_choices), f"{folder}/purchases"
        )
        assert_same_rows(
            purchases, restore_types(downcast_df, purchases), "the narrowed table"
        )
        metrics = {
            "columns": column_stats,
            "bytes_saved": bytes_before - bytes_after,
            "reduction": reduction_ratio(bytes_before, bytes_after),
        }
        files.write_json(spark, f"{folder}/metrics.json", metrics)
    return spark.createDataFrame(
        pa.Table.from_pylist(column_stats).drop_columns("stored_type")
    )


def purchases_dictionary_encode(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("category", "country"),
    output: str | None = None,
) -> DataFrame:
    """Dictionary-encode string columns as integers. Each dictionary is written to a folder named after its column."""
    purchases = read_table(spark, data_dir, "purchases")

    def write_dictionary(folder: str, column: str) -> DataFrame:
        return write_and_read_back(
            build_dictionary(purchases, column), f"{folder}/{column}"
        )

    with job_folder(spark, output, "dictionaries") as folder:
        dictionaries = run_concurrently(
            spark, *[partial(write_dictionary, folder, column) for column in columns]
        )
    encoded_df = purchases.select("purchase_id", *columns)
    for column, dictionary in zip(columns, dictionaries):
        encoded_df = encode(encoded_df, column, dictionary)
    return encoded_df

"""Jobs over a folder of raw order CSV files."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id, try_divide

from tallymill.execution import ScratchTable, run_concurrently, repartition_if_small
from tallymill.functions.numeric import sum_or_zero
from tallymill.operators.joins import union_all
from tallymill.operators.revenue import (
    BAND_KEYS,
    band_report,
    merge_revenue,
    partial_band_revenue,
)
from tallymill.sources import files, raw_csv
from tallymill.sources.parquet import write_parquet
from tallymill.sources.reports import write_with_metrics
from tallymill.sources.tables import read_table
from tallymill.sources.text_lines import read_lines
from tallymill.sources.versions import VersionStore, job_folder, resolve_output_path

ORDER_HEADER = (
    "order_id",
    "product_id",
    "category",
    "price",
    "quantity",
    "country",
    "timestamp",
)
ORDER_SCHEMA = """order_id bigint, product_id bigint, category string, price double, quantity bigint, country string,
    ordered_at timestamp_ntz"""


def orders_to_parquet(
    spark: SparkSession, csv_dir: str, output: str | None = None
) -> DataFrame:
    """Convert raw order files to Parquet, quarantining invalid lines with their source file and rejection reason.

    The output contains ``orders``, ``quarantine`` and ``metrics.json``. Output that is already published is reused.
    """

    def convert(folder: str) -> None:
        parsed_df = raw_csv.parse_lines(read_lines(spark, csv_dir), ORDER_SCHEMA)
        scratch_table = ScratchTable(
            parsed_df.withColumn("line", expr("if(reason IS NULL, NULL, line)"))
        )
        valid_df = scratch_table.rows.filter("reason IS NULL")
        invalid_df = scratch_table.rows.filter("reason IS NOT NULL")
        order_metrics, quarantine_metrics = run_concurrently(
            spark,
            lambda: write_with_metrics(
                valid_df.select("record.*"), f"{folder}/orders", write_parquet
            ),
            lambda: write_with_metrics(
                invalid_df.drop("record"), f"{folder}/quarantine", write_parquet
            ),
        )
        scratch_table.release()
        files.write_json(
            spark,
            f"{folder}/metrics.json",
            {"orders": order_metrics, "quarantine": quarantine_metrics},
        )

    published_folder = VersionStore(
        spark, resolve_output_path(spark, output, "orders")
    ).publish_once(convert)
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{published_folder}/orders")


def order_price_totals(
    spark: SparkSession, csv_dir: str, output: str | None = None
) -> DataFrame:
    """Total, row count and average of the price over raw order files, also saved as ``metrics.json``.

    The average is per order line, so a line without a price counts as 0.
    """
    orders = raw_csv.read_valid(spark, csv_dir, ORDER_SCHEMA)
    totals = orders.agg(
        sum_or_zero("price").alias("total_sum"), count("*").alias("total_count")
    )
    metrics = totals.withColumn(
        "avg_price", try_divide("total_sum", "total_count")
    ).toArrow()
    with job_folder(spark, output, "order-price-totals") as folder:
        files.write_json(spark, f"{folder}/metrics.json", metrics.to_pylist()[0])
    return spark.createDataFrame(metrics)


def extract_orders(
    spark: SparkSession,
    csv_dir: str,
    category: str = "Electronics",
    output: str | None = None,
) -> DataFrame:
    """Extract one category's valid records from raw order files into the Parquet table ``orders``."""
    orders = raw_csv.read_valid(
        spark, csv_dir, ORDER_SCHEMA, having=("category", category)
    )
    with job_folder(spark, output, "order-extract") as folder:
        files.write_json(
            spark,
            f"{folder}/metrics.json",
            write_with_metrics(orders, f"{folder}/orders", write_parquet),
        )
    return spark.read.schema(ORDER_SCHEMA).parquet(f"{folder}/orders")


def order_revenue_report(
    spark: SparkSession, csv_dir: str, n_slices: int = 16, output: str | None = None
) -> DataFrame:
    """Stage raw order files as Parquet slices and compute revenue per category and price band.

    The output contains ``slices``, ``report`` and the row counts in ``metrics.json``. Each slice is aggregated
    independently and the partial aggregates are merged.
    """
    with job_folder(spark, output, "order-revenue") as folder:
        observation = Observation()
        parsed_df = raw_csv.parse_lines(
            repartition_if_small(read_lines(spark, csv_dir), at_least=n_slices),
            ORDER_SCHEMA,
        )
        orders = (
            parsed_df.observe(observation, count("reason").alias("invalid"))
            .filter("reason IS NULL")
            .select("record.*")
        )
        sliced_df = orders.withColumn("slice_no", spark_partition_id() % n_slices)
        slice_metrics = write_with_metrics(
            sliced_df, f"{folder}/slices", write_parquet, partition_by=["slice_no"]
        )
        partials = partial_band_revenue(
            spark.read.schema(sliced_df.schema).parquet(slice_metrics["path"]),
            by=["slice_no"],
        )
        report = band_report(merge_revenue(partials, BAND_KEYS))
        report_metrics = write_with_metrics(report, f"{folder}/report", write_parquet)
        metrics = {
            "invalid_lines": observation.get["invalid"],
            "slices": slice_metrics,
            "report": report_metrics,
        }
        files.write_json(spark, f"{folder}/metrics.json", metrics)
    return spark.read.schema(report.schema).parquet(report_metrics["path"])


def infer_order_types(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Infer the column types of each raw order file in a folder."""
    return raw_csv.infer_types(read_lines(spark, csv_dir), ORDER_HEADER)


def count_order_rejects(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Count invalid lines per raw order file and rejection reason, with an example of each."""
    invalid_df = raw_csv.read_rejected(spark, csv_dir, ORDER_SCHEMA)
    return invalid_df.groupBy("file", "reason").agg(
        count("*").alias("n_lines"), F.min("line").alias("example")
    )


def shop_csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each order file to reveal schema drift."""
    # Blank out headers instead of dropping them, so that header-only files are still reported.
    lines = read_table(spark, data_dir, "shop_csv").selectExpr(
        "file_id", "if(line_no > 1, line, '') AS line"
    )
    return raw_csv.infer_types(repartition_if_small(lines), ORDER_HEADER, by="file_id")


def _read_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "shop_csv").filter("line_no > 1")
    )


def shop_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid lines per order file and rejection reason, with the first line number, for reporting upstream."""
    invalid_df = raw_csv.parse_lines(
        _read_data_lines(spark, data_dir), ORDER_SCHEMA
    ).filter("reason IS NOT NULL")
    return invalid_df.groupBy("file_id", "reason").agg(
        count("*").alias("n_lines"), F.min("line_no").alias("first_line")
    )


def combined_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge partial aggregates of the raw orders and typed purchases into revenue per category and price band."""
    sources = [
        raw_csv.parse_valid_records(_read_data_lines(spark, data_dir), ORDER_SCHEMA),
        read_table(spark, data_dir, "purchases"),
    ]
    return band_report(
        merge_revenue(union_all(map(partial_band_revenue, sources)), BAND_KEYS)
    )

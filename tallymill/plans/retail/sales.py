"""Reports over the fact table ``ventas`` and its dimension ``clientes``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, length, lit, upper

from tallymill.execution import run_concurrently
from tallymill.functions.numeric import (
    to_cents,
    classify,
    finite_or_null,
    divide_and_round,
)
from tallymill.functions.temporal import parse_strict_date
from tallymill.functions.text import look_up, numbered_label
from tallymill.operators.joins import lookup_join, union_all
from tallymill.operators.layout import (
    lay_out,
    count_rows_per_partition,
    measure_salted_skew,
    with_file_no,
    with_partition_no,
)
from tallymill.sources.parquet import write_and_read_back, write_parquet
from tallymill.sources.tables import read_table
from tallymill.sources.versions import job_folder

COUNTRY_NAMES = {
    "ES": "Spain",
    "FR": "France",
    "DE": "Germany",
    "IT": "Italy",
    "PT": "Portugal",
}
AGE_RULES = (("<", 18, "child"), ("<", 65, "adult"))
LAYOUTS = {"by_country": ["pais"], "even": []}


def segment_product_sales(
    spark: SparkSession,
    data_dir: str,
    country: str = "ES",
    client_type: str = "premium",
) -> DataFrame:
    """Return sales count, total and mean per product for one country and client type, by descending total.

    Amounts are summed as exact cents. The join tolerates skew from clients with a very large share of the sales.
    """
    sales = read_table(spark, data_dir, "ventas").filter(col("pais") == country)
    clients = (
        read_table(spark, data_dir, "clientes")
        .filter(col("tipo") == client_type)
        .select("cliente_id")
    )
    product_stats = (
        lookup_join(
            sales.select("cliente_id", "producto", "importe"), clients, "cliente_id"
        )
        .withColumn("cents", to_cents("importe"))
        .groupBy("producto")
        .agg(
            count("*").alias("num_ventas"),
            F.sum("cents").alias("total"),
            count("cents").alias("n_amounts"),
        )
        .withColumn("media", divide_and_round("total", "n_amounts"))
        .selectExpr(
            "producto",
            "num_ventas",
            "double(total / 100) AS total",
            "double(media / 100) AS media",
        )
    )
    return product_stats.orderBy(desc("total"), "producto")


def country_sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales count and total per country. Map-side aggregation avoids skew from a dominant country."""
    sales = read_table(spark, data_dir, "ventas")
    return sales.groupBy("pais").agg(
        count("*").alias("n_sales"), F.sum(finite_or_null("importe")).alias("total")
    )


def product_vat(
    spark: SparkSession, data_dir: str, rate: float = 0.21, output: str | None = None
) -> DataFrame:
    """Return VAT per product. Sales with VAT above 100 are also written to the ``heavily_taxed`` output."""
    sales_with_vat = read_table(spark, data_dir, "ventas").withColumn(
        "iva", finite_or_null("importe") * rate
    )
    is_high_vat = expr("iva > 100")
    with job_folder(spark, output, "product-vat") as folder:
        write_parquet(sales_with_vat.filter(is_high_vat), f"{folder}/heavily_taxed")
    return sales_with_vat.groupBy("producto").agg(
        count("*").alias("n_sales"),
        F.sum("iva").alias("iva_total"),
        count_if(is_high_vat).alias("n_over_100"),
    )


def sales_layout_report(
    spark: SparkSession,
    data_dir: str,
    n_partitions: int = 5,
    n_files: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write sales partitioned by country and evenly, and report row counts to reveal skewed and empty partitions.

    If ``n_files`` is set, adjacent partitions are coalesced into that many files without another shuffle.
    """
    sales = read_table(spark, data_dir, "ventas")

    def write_and_profile_layout(folder: str, layout: str) -> DataFrame:
        partitioned_df = lay_out(sales, n_partitions, LAYOUTS[layout])
        stored_df = write_and_read_back(
            partitioned_df.coalesce(n_files) if n_files else partitioned_df,
            f"{folder}/{layout}",
        )
        # Coalesced files lose the partition boundaries, so recompute the partitioning for just the country column.
        with_partition_df = (
            with_partition_no(partitioned_df) if n_files else with_file_no(stored_df)
        )
        return count_rows_per_partition(
            with_partition_df, n_partitions, "pais"
        ).withColumn("layout", lit(layout))

    with job_folder(spark, output, "sales-layouts") as folder:
        partition_stats = union_all(
            run_concurrently(
                spark,
                *[
                    partial(write_and_profile_layout, folder, layout)
                    for layout in LAYOUTS
                ],
            )
        )
    table_rows = F.sum("n_rows").over(Window.partitionBy("layout")).alias("table_rows")
    return partition_stats.select(
        "layout", "partition_no", table_rows, "n_rows", expr("keys AS countries")
    )


def sales_salting_report(
    spark: SparkSession,
    data_dir: str,
    n_partitions: int = 5,
    salt_counts: Sequence[int] = (1, 4, 16, 64),
) -> DataFrame:
    """Measure partition skew for each salt count when sales are partitioned by country."""
    return measure_salted_skew(
        read_table(spark, data_dir, "ventas"), n_partitions, ["pais"], salt_counts
    )


def sales_labels_and_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each sale's date, and derive its display labels and country name."""
    return read_table(spark, data_dir, "ventas").select(
        "venta_id",
        parse_strict_date("fecha").alias("sale_date"),
        upper("producto").alias("product_upper"),
        length("producto").alias("product_length"),
        numbered_label("Cliente_", "cliente_id").alias("client_label"),
        look_up("pais", COUNTRY_NAMES).alias("country_name"),
    )


def client_age_classes(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence = AGE_RULES,
    default: str = "senior",
) -> DataFrame:
    """Classify each client by the first matching ``(operator, age, label)`` rule."""
    clients = read_table(spark, data_dir, "clientes")
    return clients.select(
        "cliente_id", "edad", classify("edad", rules, default).alias("age_class")
    )

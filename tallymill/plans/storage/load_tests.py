"""Generate synthetic tables for load testing. Row counts default to those of the corresponding real tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.execution import run_concurrently
from tallymill.sources import files, synthetic
from tallymill.sources.csv_files import write_csv
from tallymill.sources.parquet import read_by_key, write_and_read_back, write_by_key
from tallymill.sources.reports import write_with_metrics
from tallymill.sources.tables import read_table
from tallymill.sources.versions import VersionStore, job_folder, resolve_output_path


def _size(spark: SparkSession, data_dir: str, table: str, n_rows: int | None) -> int:
    return read_table(spark, data_dir, table).count() if n_rows is None else n_rows


def generate_event_log(
    spark: SparkSession,
    data_dir: str = ".",
    n_rows: int | None = None,
    seed: int = 42,
    preset: str = "activity",
    output: str | None = None,
) -> DataFrame:
    """A seeded event log, written as CSV with ``metrics.json`` unless that very log has been written before."""
    n_rows = _size(spark, data_dir, "user_log", n_rows)
    log_df = synthetic.event_log(spark, n_rows, seed, preset)

    def write_log(folder: str) -> None:
        files.write_json(
            spark,
            f"{folder}/metrics.json",
            write_with_metrics(log_df, f"{folder}/csv", write_csv),
        )

    VersionStore(
        spark,
        f"{resolve_output_path(spark, output, 'event-log')}/{preset}-{n_rows}-rows-seed-{seed}",
    ).publish_once(write_log)
    return log_df


def generate_sales_table(
    spark: SparkSession,
    data_dir: str = ".",
    n_rows: int | None = None,
    seed: int = 42,
    preset: str = "dated",
    output: str | None = None,
) -> DataFrame:
    """Generate a seeded table of order lines, and write it as CSV and as Parquet partitioned by category."""
    sales = synthetic.sales_table(
        spark, _size(spark, data_dir, "purchases", n_rows), seed, preset
    )
    with job_folder(spark, output, "sales-table") as folder:
        run_concurrently(
            spark,
            lambda: write_csv(sales, f"{folder}/csv"),
            lambda: write_by_key(sales, f"{folder}/parquet", "category"),
        )
    return read_by_key(spark, f"{folder}/parquet", sales.schema, "category")


def generate_star_tables(
    spark: SparkSession,
    data_dir: str = ".",
    n_sales: int | None = None,
    n_clients: int | None = None,
    seed: int = 42,
    output: str | None = None,
) -> DataFrame:
    """Generate a seeded, skewed fact table and its dimension, write them separately, and return their join.

    The output uses the real table names, so the sales jobs can run on the output folder.
    """
    row_counts = run_concurrently(
        spark,
        lambda: _size(spark, data_dir, "ventas", n_sales),
        lambda: _size(spark, data_dir, "clientes", n_clients),
    )
    sales, clients = synthetic.star_tables(spark, *row_counts, seed)
    with job_folder(spark, output, "star-tables") as folder:
        stored_sales, stored_clients = run_concurrently(
            spark,
            lambda: write_and_read_back(sales, f"{folder}/ventas.parquet"),
            lambda: write_and_read_back(clients, f"{folder}/clientes.parquet"),
        )
    return stored_sales.join(stored_clients, "cliente_id").select(
        *sales.columns, "nombre", "tipo"
    )

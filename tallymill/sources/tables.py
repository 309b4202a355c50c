"""Input tables for the built-in jobs.

Schemas are declared explicitly, so opening a table reads no files and schema drift fails loudly.
"""

from pyspark.sql import DataFrame, SparkSession

_FIELD_SCHEMA = "short_name string, level_type string, level int"
_NODE_VALUE_SCHEMA = "lat double, lon double, value double"

SCHEMAS = {
    "user_log": """seq bigint, ts timestamp_ntz, user_id bigint, session_id bigint, item_id bigint, action string,
        category string, region string, value double""",
    "purchases": """purchase_id bigint, sold_at timestamp_ntz, product_id bigint, category string, price double,
        quantity bigint, customer_id bigint, country string, note string""",
    "shop_csv": "file_id bigint, line_no bigint, line string",
    "ventas": "venta_id bigint, pais string, producto string, importe double, fecha string, cliente_id bigint",
    "clientes": "cliente_id bigint, nombre string, tipo string, edad bigint",
    "taxi_trips": """trip_id bigint, vendor_code int, pickup_at timestamp_ntz, dropoff_at timestamp_ntz,
        passenger_count bigint, trip_distance double, rate_code bigint, store_and_fwd_flag string, pickup_zone int,
        dropoff_zone int, payment_type bigint, fare_amount double, extra double, tip_amount double,
        tolls_amount double, total_amount double""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "kernel_points": "point_id bigint, set_id bigint, paired_id bigint, vec array<double>, y double",
    "left_points": "point_id bigint, vec array<double>",
    "right_points": "point_id bigint, vec array<double>",
    "forecast_grid": f"run_time timestamp_ntz, step_h int, {_FIELD_SCHEMA}, {_NODE_VALUE_SCHEMA}",
    "ensemble_grid": f"run_time timestamp_ntz, step_h int, member_no int, {_FIELD_SCHEMA}, {_NODE_VALUE_SCHEMA}",
    "forecast_messages": f"""message_id bigint, received_at timestamp_ntz, run_time timestamp_ntz, step_h int,
        {_FIELD_SCHEMA}, lat0 double, lon0 double, n_lat int, n_lon int, vals array<double>""",
    "forecast_files": "file_id bigint, content binary",
    "climatology": f"{_FIELD_SCHEMA}, month_no int, {_NODE_VALUE_SCHEMA}",
    "places": "place_id bigint, place_name string, lat double, lon double",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))

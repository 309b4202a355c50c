"""Seeded synthetic tables of any size, for load tests.

Each row is derived from its row ID alone, so generation needs no shuffle and is independent of partitioning.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_date

from tallymill.execution import get_parallelism
from tallymill.functions.draws import RandomColumnGenerator
from tallymill.functions.temporal import timestamp_at_index
from tallymill.functions.text import numbered_label

ROWS_PER_TASK = 4_000_000

# Categorical values sampled by the presets.
REGIONS = ("North", "South", "East", "West")
ACTIONS = ("open", "browse", "compare", "order", "leave")
SALES_CATEGORIES = ("Electronics", "Clothing", "Home", "Sports", "Food")
DEPARTMENTS = ("Bakery", "Hardware", "Pharmacy", "Stationery")
CITIES = ("Accra", "Hanoi", "Lima", "Oslo", "Perth")
STAR_COUNTRY_PERCENT = {"ES": 40, "FR": 20, "DE": 15, "IT": 15, "PT": 10}
STAR_PRODUCTS = (
    "laptop",
    "tablet",
    "phone",
    "monitor",
    "keyboard",
    "mouse",
    "headphones",
)
CLIENT_TYPES = ("premium", "standard")

Preset = Callable[[RandomColumnGenerator], list[Column]]

EVENT_PRESETS: dict[str, Preset] = {
    "activity": lambda rng: [
        timestamp_at_index("2024-01-01", "id").alias("ts"),
        rng.integer("user_id", 1, 99_999),
        rng.integer("item_id", 1, 999),
        rng.normal("value", 50, 20),
        rng.choice("category", "ABCD"),
        rng.choice("region", REGIONS),
    ],
    "hourly": lambda rng: [
        timestamp_at_index("2024-01-01", "id", seconds_apart=3600).alias("ts"),
        rng.integer("user_id", 1, 10_000),
        rng.uniform("value", 0, 100),
        rng.choice("category", "ABCDE"),
    ],
    "sessions": lambda rng: [
        timestamp_at_index("2024-01-01", "id").alias("ts"),
        rng.integer("user_id", 1, 50_000),
        col("id").alias("session_id"),
        rng.choice("action", ACTIONS),
        rng.uniform("value", 0, 1000),
    ],
}

SALES_PRESETS: dict[str, Preset] = {
    "dated": lambda rng: [
        timestamp_at_index("2020-01-01", "id").alias("sold_at"),
        *SALES_PRESETS["undated"](rng),
    ],
    "undated": lambda rng: [
        rng.integer("product_id", 1, 9_999),
        rng.choice("category", SALES_CATEGORIES),
        rng.amount("price", 1, 1000),
        rng.integer("quantity", 1, 49),
        rng.integer("customer_id", 1, 99_999),
    ],
    "countries": lambda rng: [
        timestamp_at_index("2024-01-01", "id").alias("sold_at"),
        rng.integer("product_id", 1, 50_000),
        numbered_label("aisle_", rng.integer("category", 1, 15)).alias("category"),
        rng.amount("price", 0.01, 999.99),
        rng.integer("quantity", 1, 100),
        numbered_label("land_", rng.integer("country", 1, 30)).alias("country"),
    ],
    "cities": lambda rng: [
        timestamp_at_index("2020-01-01", "id").alias("sold_at"),
        rng.choice("category", DEPARTMENTS),
        numbered_label("prod_", rng.integer("product", 0, 999)).alias("product"),
        rng.amount("price", 1, 1000),
        rng.integer("quantity", 1, 49),
        rng.choice("city", CITIES),
    ],
}


def _generate(
    spark: SparkSession,
    n_rows: int,
    id_name: str,
    columns: list[Column],
    first_id: int = 0,
) -> DataFrame:
    n_partitions = max(get_parallelism(spark), n_rows // ROWS_PER_TASK)
    return spark.range(first_id, first_id + n_rows, numPartitions=n_partitions).select(
        col("id").alias(id_name), *columns
    )


def _preset_columns(presets: dict[str, Preset], name: str, seed: int) -> list[Column]:
    if name not in presets:
        raise ValueError(f"unknown preset {name!r}; choose from {list(presets)}")
    return presets[name](RandomColumnGenerator(seed))


def event_log(
    spark: SparkSession, n_rows: int, seed: int = 42, preset: str = "activity"
) -> DataFrame:
    """Generate an event log with ``row_no`` and the columns of a preset from ``EVENT_PRESETS``."""
    return _generate(
        spark, n_rows, "row_no", _preset_columns(EVENT_PRESETS, preset, seed)
    )


def sales_table(
    spark: SparkSession, n_rows: int, seed: int = 42, preset: str = "dated"
) -> DataFrame:
    """Generate order lines with ``row_no`` and the columns of a preset from ``SALES_PRESETS``."""
    return _generate(
        spark, n_rows, "row_no", _preset_columns(SALES_PRESETS, preset, seed)
    )


def star_tables(
    spark: SparkSession, n_sales: int, n_clients: int, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Generate a sales fact table skewed by country, and its client dimension table."""
    if n_sales and not n_clients:
        raise ValueError("sales need at least one client")
    rng = RandomColumnGenerator(seed)
    sale_date = make_date(
        lit(2025), rng.integer("month", 1, 12), rng.integer("day", 1, 28)
    )
    sale_cols = [
        rng.weighted_choice("pais", STAR_COUNTRY_PERCENT),
        rng.choice("producto", STAR_PRODUCTS),
        rng.amount("importe", 10, 2000),
        sale_date.cast("string").alias("fecha"),
        rng.integer("cliente_id", 1, n_clients),
    ]
    client_cols = [
        numbered_label("Cliente_", "id").alias("nombre"),
        rng.choice("tipo", CLIENT_TYPES),
    ]
    return _generate(spark, n_sales, "venta_id", sale_cols), _generate(
        spark, n_clients, "cliente_id", client_cols, first_id=1
    )

"""Select fields from a grid table and align them by grid node."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    expr,
    greatest,
    least,
    radians,
    sort_array,
    when,
)

from tallymill.functions.columns import quote_sql_string
from tallymill.functions.numeric import finite_or_null, is_finite
from tallymill.functions.weather import (
    celsius,
    celsius_to_fahrenheit,
    hectopascals,
    height_metres,
    signed_longitude,
)
from tallymill.operators.joins import broadcast_if_small

STEP_KEY = ["run_time", "step_h"]
FIELD_KEY = ["short_name", "level_type", "level"]
NODE_KEY = ["lat", "lon"]
GRID_KEY = [*STEP_KEY, *FIELD_KEY, *NODE_KEY]

ISOBARIC = "isobaricInhPa"


class Field(NamedTuple):
    """A forecast variable at one vertical level."""

    short_name: str
    level_type: str
    level: int

    def condition(self) -> str:
        """Return a SQL predicate for this field that can be pushed down to the Parquet scan."""
        name_sql = quote_sql_string(self.short_name)
        level_type_sql = quote_sql_string(self.level_type)
        return f"short_name = {name_sql} AND level_type = {level_type_sql} AND level = {self.level:d}"

    def matches(self) -> Column:
        """Return :meth:`condition` as a boolean column."""
        return expr(self.condition())


def matches_any_field(*fields: Field) -> Column:
    """Return a predicate matching rows that belong to any of the fields."""
    return reduce(operator.or_, (field.matches() for field in fields))


TEMPERATURE_2M = Field("2t", "heightAboveGround", 2)
TEMPERATURE_500 = Field("t", ISOBARIC, 500)
TEMPERATURE_850 = Field("t", ISOBARIC, 850)
HEIGHT_500 = Field("gh", ISOBARIC, 500)
HEIGHT_850 = Field("gh", ISOBARIC, 850)
U_WIND_850 = Field("u", ISOBARIC, 850)
V_WIND_850 = Field("v", ISOBARIC, 850)
SEA_LEVEL_PRESSURE = Field("prmsl", "meanSea", 0)
TOTAL_PRECIPITATION = Field("tp", "surface", 0)

# Display unit and conversion function for each variable stored in a different unit.
UNIT_CONVERSIONS = {
    "t": ("C", celsius),
    "2t": ("C", celsius),
    "prmsl": ("hPa", hectopascals),
    "z": ("m", height_metres),
}


class BoundingBox(NamedTuple):
    """A region with inclusive bounds. Longitudes range from -180 to 180; ``west > east`` crosses the antimeridian."""

    south: float
    north: float
    west: float
    east: float

    def contains(self) -> Column:
        """Return a predicate matching nodes inside the box, for either signed or 0-360 longitudes."""
        lon = signed_longitude()
        if self.west <= self.east:
            in_lon_range = lon.between(self.west, self.east) | (lon + 360 <= self.east)
        else:
            in_lon_range = (lon >= self.west) | (lon <= self.east)
        return col("lat").between(self.south, self.north) & in_lon_range


def filter_finite_values(grid: DataFrame) -> DataFrame:
    """Return the distinct rows with a finite value."""
    return grid.filter(is_finite("value")).distinct()


def select_field_values(
    grid: DataFrame, field: Field, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Select one field's finite values across all runs and steps, dropping the field key columns.

    Set ``partition_by`` to run the deduplication shuffle on keys that the next operation can reuse.
    """
    field_rows = grid.filter(field.matches()).drop(*FIELD_KEY)
    return filter_finite_values(
        field_rows.repartition(*partition_by) if partition_by else field_rows
    )


def pivot_fields(grid: DataFrame, **fields: Field) -> DataFrame:
    """Pivot fields into columns, with one row per step and node that has any of them. Uses one shuffle and no join."""
    field_rows = grid.filter(matches_any_field(*fields.values())).filter(
        is_finite("value")
    )
    value = col("value")
    columns = [
        F.max(when(field.matches(), value)).alias(name)
        for name, field in fields.items()
    ]
    return field_rows.groupBy(*STEP_KEY, *NODE_KEY).agg(*columns)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join per-run or per-step aggregates back onto each row.

    A window or a shuffle join would move an entire run into a single task.
    """
    return df.join(broadcast_if_small(df.groupBy(*keys).agg(*aggregates)), list(keys))


def select_nearest_level(grid: DataFrame, target: Field) -> DataFrame:
    """Select the variable at the available level closest to the target for each step. Ties go to the larger level."""
    candidates = grid.filter(
        (col("short_name") == target.short_name)
        & (col("level_type") == target.level_type)
    )
    # The 0.25 offset breaks ties without otherwise changing the ordering.
    nearest = candidates.groupBy(*STEP_KEY).agg(
        expr(f"min_by(level, abs(level - {target.level + 0.25}D)) AS level")
    )
    selected = candidates.join(
        broadcast_if_small(nearest), [*STEP_KEY, "level"], "left_semi"
    )
    return selected.select(
        *STEP_KEY, *NODE_KEY, "level", finite_or_null("value").alias("value")
    ).distinct()


def convert_units(grid: DataFrame) -> DataFrame:
    """Add ``converted``, ``unit`` and, for temperatures, ``fahrenheit``. Variables with no conversion keep their value."""
    value = finite_or_null("value")
    name_matches = {name: col("short_name") == name for name in UNIT_CONVERSIONS}
    converted = [
        when(name_matches[name], convert(value))
        for name, (_, convert) in UNIT_CONVERSIONS.items()
    ]
    units = [
        when(name_matches[name], unit) for name, (unit, _) in UNIT_CONVERSIONS.items()
    ]
    with_units = grid.withColumns(
        {"converted": coalesce(*converted, value), "unit": coalesce(*units)}
    )
    return with_units.withColumn(
        "fahrenheit", when(expr("unit = 'C'"), celsius_to_fahrenheit("converted"))
    )


def region_stats(grid: DataFrame) -> DataFrame:
    """Compute the node count, minimum, maximum, mean and area-weighted mean per step and field."""
    weighted = filter_finite_values(grid).withColumn("area", cos(radians("lat")))
    stats = weighted.groupBy(*STEP_KEY, *FIELD_KEY).agg(
        count("*").alias("n_nodes"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        expr("sum(value * area) / sum(area) AS area_mean"),
    )
    # Clamp the means, since rounding error can push a constant field's mean outside [min, max].
    return stats.withColumns(
        {
            m: least(greatest(m, "min_value"), "max_value")
            for m in ("mean_value", "area_mean")
        }
    )


def build_catalog(grid: DataFrame) -> DataFrame:
    """List the steps and count the nodes and the present, missing and duplicate values per run and field."""
    run_and_field = ["run_time", *FIELD_KEY]
    deduplicated = grid.groupBy(*GRID_KEY).agg(
        count("*").alias("copies"), F.max(finite_or_null("value")).alias("value")
    )
    by_step_or_node = deduplicated.groupingSets(
        [[*run_and_field, "step_h"], [*run_and_field, *NODE_KEY]], *GRID_KEY
    ).agg(
        F.sum("copies").alias("n_copies"),
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
    )
    step_filter = "FILTER (WHERE step_h IS NOT NULL)"
    return by_step_or_node.groupBy(*run_and_field).agg(
        sort_array(collect_list("step_h")).alias("step_list"),
        count("lat").alias("n_nodes"),
        expr(f"sum(n_values) {step_filter} AS n_values"),
        expr(f"sum(n_rows - n_values) {step_filter} AS n_missing"),
        expr(f"sum(n_copies - n_rows) {step_filter} AS n_repeats"),
    )

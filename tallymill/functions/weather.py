"""Unit conversions and coordinate helpers for gridded forecasts."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, pmod, replace, sqrt

from tallymill.functions.columns import ColumnOrName, as_column
from tallymill.functions.temporal import format_iso_minute, add_hours

# Physical constants used in unit conversions.
FREEZING_POINT_K = 273.15
PASCALS_PER_HPA = 100
GRAVITY = 9.807

NODES_PER_DEGREE = 4
NODES_AROUND_GLOBE = 360 * NODES_PER_DEGREE


def celsius(kelvin: ColumnOrName) -> Column:
    """Convert kelvin to degrees Celsius."""
    return as_column(kelvin) - FREEZING_POINT_K


def celsius_to_fahrenheit(degrees_celsius: ColumnOrName) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return as_column(degrees_celsius) * 9 / 5 + 32


def hectopascals(pascals: ColumnOrName) -> Column:
    """Convert pascals to hectopascals."""
    return as_column(pascals) / PASCALS_PER_HPA


def height_metres(geopotential: ColumnOrName) -> Column:
    """Convert geopotential in m^2/s^2 to geopotential height in metres."""
    return as_column(geopotential) / GRAVITY


def wind_speed(u: ColumnOrName, v: ColumnOrName) -> Column:
    """Compute wind speed from the eastward component ``u`` and northward component ``v``."""
    u, v = as_column(u), as_column(v)
    return sqrt(u * u + v * v)


def signed_longitude(lon: ColumnOrName = "lon") -> Column:
    """Normalize a longitude to [-180, 180)."""
    return pmod(as_column(lon) + 180, 360) - 180


def nearest_latitude(lat: ColumnOrName) -> Column:
    """Snap a latitude to the nearest grid point. Ties round north."""
    return floor(as_column(lat) * NODES_PER_DEGREE + 0.5) / NODES_PER_DEGREE


def nearest_longitude(lon: ColumnOrName) -> Column:
    """Snap a longitude to the nearest grid point in [0, 360). Ties round east."""
    index = floor((as_column(lon) * NODES_PER_DEGREE + 0.5) % NODES_AROUND_GLOBE)
    return pmod(index, NODES_AROUND_GLOBE) / NODES_PER_DEGREE


def valid_time() -> Column:
    """Return the forecast valid time: ``run_time`` plus ``step_h`` hours."""
    return add_hours("run_time", "step_h").alias("valid_time")


def run_label() -> Column:
    """Format ``run_time`` for use as a directory name, e.g. 20250630T0600."""
    return replace(replace(format_iso_minute("run_time"), lit("-")), lit(":"))

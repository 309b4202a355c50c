"""Date and TIMESTAMP_NTZ expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    lit,
    make_dt_interval,
    overlay,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

from tallymill.functions.columns import ColumnOrName, as_column, quote_sql_string

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def parse_strict_date(text: ColumnOrName) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format, returning null for anything else."""
    text = as_column(text)
    return when(text.rlike(rf"\A{DATE_PATTERN}\z"), text.try_cast("date"))


def to_epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    return call_function("div", as_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ. Inverse of :func:`to_epoch_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * as_column(micros)


def to_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC and return a TIMESTAMP, as required by Spark's windows and watermarks."""
    return timestamp_micros(to_epoch_micros(timestamp))


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP to a TIMESTAMP_NTZ in UTC. Inverse of :func:`to_instant`."""
    return from_epoch_micros(unix_micros(instant))


def duration_micros(duration: str) -> Column:
    """Convert a duration string such as "15 minutes" to microseconds."""
    return to_epoch_micros(expr(f"{_EPOCH} + INTERVAL {quote_sql_string(duration)}"))


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    micros = to_epoch_micros(timestamp)
    return from_epoch_micros(micros - pmod(micros, 3_600_000_000))


def timestamp_at_index(
    start: str, index: ColumnOrName, seconds_apart: int = 1
) -> Column:
    """Return the timestamp at a 0-based index in an evenly spaced series."""
    return lit(start).cast("timestamp_ntz") + make_dt_interval(
        secs=lit(seconds_apart)
    ) * as_column(index)


def add_hours(timestamp: ColumnOrName, hours: ColumnOrName) -> Column:
    """Add whole hours to a timestamp."""
    return as_column(timestamp) + expr("INTERVAL 1 HOUR") * as_column(hours)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole hours from ``start`` to ``end``."""
    return call_function(
        "div", as_column(end) - as_column(start), expr("INTERVAL 1 HOUR")
    )


def format_iso_minute(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 with minute precision, e.g. 2025-06-30T06:00."""
    return overlay(substring(as_column(timestamp).cast("string"), 1, 16), lit("T"), 11)

"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr

from riskloom.functions.exact import ColumnOrName, to_column, integer_divide

# Durations in microseconds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
_CENTIMINUTE = MINUTE // 100

_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01. The result is never negative."""
    return integer_divide(to_column(timestamp) - expr(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds back to a timestamp; the inverse of :func:`to_micros`."""
    return expr(_EPOCH) + expr(_MICROSECOND) * to_column(micros)


def to_centiminutes(duration: ColumnOrName) -> Column:
    """Convert a non-negative duration to hundredths of a minute, rounding half up."""
    return integer_divide(to_column(duration) + _CENTIMINUTE // 2, _CENTIMINUTE)


def max_duration_rounding_to(minutes: int) -> int:
    """Return the longest duration, in microseconds, that rounds to at most ``minutes`` at two decimal places."""
    return minutes * MINUTE + _CENTIMINUTE // 2 - 1


def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")

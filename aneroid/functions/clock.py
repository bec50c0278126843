"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc` and `unix_timestamp` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. These helpers avoid that conversion, so results are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    explode,
    expr,
    hour,
    lit,
    month,
    pmod,
    unix_date,
    year,
)

# Durations in microseconds, the unit returned by `to_epoch_micros`.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

EPOCH = "1970-01-01 00:00:00"


def timestamp_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from a string."""
    return lit(text).cast("timestamp_ntz")


def load_timestamp() -> Column:
    """Return the current UTC time for use in a select. It is fixed on the driver, so retried tasks get the same value.

    A plain literal would be inlined in the generated code, forcing recompilation for every year and batch.
    """
    return explode(
        array(timestamp_literal(datetime.now(UTC).replace(tzinfo=None).isoformat()))
    )


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for any bigint."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def hours_interval(hours: Column | int) -> Column:
    """Return an interval of the given number of hours."""
    return expr("INTERVAL 1 HOUR") * hours


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return call_function(
        "div", timestamp - timestamp_literal(EPOCH), expr("INTERVAL 1 MICROSECOND")
    )


def from_epoch_micros(epoch_micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * epoch_micros


def to_epoch_day(timestamp: Column) -> Column:
    """Convert a timestamp to days since the Unix epoch, rounding down."""
    return unix_date(timestamp.cast("date"))


def to_epoch_hour(timestamp: Column) -> Column:
    """Convert a timestamp to hours since the Unix epoch, rounding down."""
    return to_epoch_day(timestamp).cast("long") * 24 + hour(timestamp)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to the timestamp at the start of that hour."""
    return timestamp_literal(EPOCH) + hours_interval(epoch_hour)


def year_month(timestamp: Column) -> Column:
    """Return the year and month as a YYYYMM integer such as 202409, or 0 for a null timestamp."""
    return coalesce(year(timestamp) * 100 + month(timestamp), lit(0))

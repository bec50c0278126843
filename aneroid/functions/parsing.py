"""Strict parsers for numbers, timestamps and comma-separated fields in source text. Invalid input returns null.

Spark's casts also accept `NaN`, `5d`, `1e3` and dates without a time, so each cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    regexp_replace,
    split,
    substring_index,
    when,
)

_DECIMAL_PATTERN = r" *[+-]?[0-9]+(?:\.[0-9]+)? *"
_REPORT_TIME_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
)
_COMPACT_DATE_PATTERN = r"^(?!0000)([0-9]{4})([0-9]{2})([0-9]{2})\z"


def decimal(text: Column) -> Column:
    """Parse a plain decimal: ASCII digits with an optional sign, fractional part and surrounding spaces."""
    return when(text.rlike(rf"^{_DECIMAL_PATTERN}\z"), text.try_cast("double"))


def part(field: Column, position: int) -> Column:
    """Extract the comma-separated part at a 1-based position, or null if there are too few parts."""
    if position == 1:
        return substring_index(field, ",", 1)
    return get(split(field, ",", position + 1), position - 1)


def has_decimal_part(field: Column, position: int) -> Column:
    """Return whether the part at a 1-based position exists and is a plain decimal. Never returns null."""
    return field.isNotNull() & field.rlike(
        "^" + "[^,]*," * (position - 1) + rf"{_DECIMAL_PATTERN}(?:,|\z)"
    )


def report_time(text: Column) -> Column:
    """The time in text like `2024-09-03T01:53:00`, zero padding optional."""
    return when(text.rlike(_REPORT_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def compact_date(text: Column) -> Column:
    """Parse a date of exactly eight digits, such as `20240903`, as a timestamp at midnight."""
    iso_date = regexp_replace(text, _COMPACT_DATE_PATTERN, "$1-$2-$3")
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_date.try_cast("timestamp_ntz"))


def first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that evaluates to false or null, or null if all pass."""
    return coalesce(
        *[when(passed, None).otherwise(name) for name, passed in checks.items()]
    )

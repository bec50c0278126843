"""Conversions from the source's metric units to the warehouse's imperial units, rounded to two decimal places."""

from pyspark.sql import Column
from pyspark.sql.functions import rint

# Imperial units per metric unit.
INHG_PER_HPA = 0.02953
MPH_PER_METRE_PER_SECOND = 2.23694
MILES_PER_METRE = 0.000621371
FEET_PER_METRE = 3.28084
INCHES_PER_MILLIMETRE = 0.0393701

# Makes decimal ties round away from zero even when floating-point error leaves them just short of the midpoint.
_ROUNDING_TIE_FACTOR = 1 + 1e-14


def round_half_up(value: Column, decimals: int = 2) -> Column:
    """Round `value` to `decimals` places, with ties rounded away from zero.

    Spark's built-in converts every double to a string and then a BigDecimal, which costs more than parsing the report.
    """
    scale = 10.0**decimals
    return rint(value * (scale * _ROUNDING_TIE_FACTOR)) / scale + 0.0


def fahrenheit(tenths_celsius: Column) -> Column:
    """Convert tenths of a degree Celsius to degrees Fahrenheit."""
    return round_half_up(tenths_celsius / 10 * 1.8 + 32)


def inches_of_mercury(tenths_hpa: Column) -> Column:
    """Convert tenths of a hectopascal to inches of mercury."""
    return round_half_up(tenths_hpa / 10 * INHG_PER_HPA)


def miles_per_hour(tenths_metres_per_second: Column) -> Column:
    """Convert tenths of a metre per second to miles per hour."""
    return round_half_up(tenths_metres_per_second / 10 * MPH_PER_METRE_PER_SECOND)


def miles(metres: Column) -> Column:
    """Convert metres to miles."""
    return round_half_up(metres * MILES_PER_METRE)


def metres_to_feet(metres: Column) -> Column:
    """Convert metres to feet."""
    return round_half_up(metres * FEET_PER_METRE)


def inches(tenths_millimetres: Column) -> Column:
    """Convert tenths of a millimetre to inches."""
    return round_half_up(tenths_millimetres / 10 * INCHES_PER_MILLIMETRE)

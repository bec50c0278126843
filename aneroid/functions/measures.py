"""Report type filters and plausibility checks for stored measures."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

SYNOPTIC = "FM-12"
ROUTINE = "FM-15"

# Physically plausible ranges, inclusive, in warehouse units.
PLAUSIBLE_RANGES = {
    "wnd": (0, 250),
    "cig": (0, 14),
    "vis": (0, 100),
    "tmp": (-130, 140),
    "dew": (-130, 140),
    "slp": (20, 35),
    "prp": (0, 10),
}

# The source's missing-value codes in warehouse units, since cleaning converts them like any other value.
CONVERTED_MISSING_CODES = {
    "wnd": 2236.72,
    "cig": 62.14,
    "vis": 621.37,
    "tmp": 1831.82,
    "dew": 1831.82,
    "slp": 295.3,
    "prp": 39.37,
}

# Pressure changes in inHg that count as a significant fall over 3, 6 and 24 hours or readings.
PRESSURE_FALL_THRESHOLDS = {3: -0.06, 6: -0.10, 24: -0.20}

# Spike filter: an hourly pressure is valid only if the previous or next hour is within this many inHg.
MAX_HOURLY_JUMP = 0.10


def is_routine() -> Column:
    """Return whether a row is a routine report, sent at least hourly."""
    return col("report_type") == ROUTINE


def is_synoptic() -> Column:
    """Return whether a row is a synoptic report, sent every three or six hours."""
    return col("report_type") == SYNOPTIC


def is_supported_report_type() -> Column:
    """Return whether a row has one of the two report types stored in the warehouse."""
    return col("report_type").isin(SYNOPTIC, ROUTINE)


def is_plausible(measure: str) -> Column:
    """Return whether the measure is within its plausible range, or null if the value is null."""
    return col(measure).between(*PLAUSIBLE_RANGES[measure])


def plausible_or_null(measure: str) -> Column:
    """Return the measure with out-of-range values replaced by null."""
    return when(is_plausible(measure), col(measure))


def is_rain_in_bounds() -> Column:
    """Return the pressure analysis's filter for precipitation sentinel values. It has no lower bound."""
    return col("prp") <= PLAUSIBLE_RANGES["prp"][1]

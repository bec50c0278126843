"""Explicit schemas. Inference is avoided because station ids have leading zeros and timestamps are naive UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
BYTES = BinaryType()
TIME = TimestampNTZType()

REPORT_KEY = ("station", "obs_date", "source", "report_type")
MEASURES = ("wnd", "cig", "vis", "tmp", "dew", "slp", "prp")
REPORT_COLUMNS = (*REPORT_KEY, *MEASURES)
RAW_COLUMNS = (*REPORT_KEY, "wnd", "cig", "vis", "tmp", "dew", "slp", "aa1")
STATION_LABELS = ("usaf", "wban", "station_name", "ctry", "state", "icao")
REGION_COLUMNS = ("state", "region", "sub_region", "tz_abbreviation")
PRESSURE_DIFFS = ("slp_3hr_diff", "slp_6hr_diff", "slp_24hr_diff")

# Validation keeps valid and invalid rows together so that a load scans its input only once. This column is null for
# valid rows. For invalid rows it is a struct of the original record and the rejection reason.
REJECTED = "rejected"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from stored files or has a different type."""


def schema(*column_specs: tuple[str | tuple[str, ...], DataType]) -> StructType:
    """Build a schema from `(names, type)` pairs, where `names` is a column name or a tuple of names."""
    return StructType(
        [
            StructField(name, dtype)
            for names, dtype in column_specs
            for name in ([names] if isinstance(names, str) else names)
        ]
    )


def check_schema(actual: StructType, expected: StructType, location: str) -> None:
    """Raise `SchemaMismatch` unless `actual` contains every column of `expected` with a matching type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'absent')}, not {field.dataType.simpleString()}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{location}: {'; '.join(mismatches)}")

"""The schema and storage layout of every warehouse table."""

from collections.abc import Mapping

from aneroid.schemas import (
    BYTES,
    DOUBLE,
    FLAG,
    INT,
    LONG,
    MEASURES,
    PRESSURE_DIFFS,
    RAW_COLUMNS,
    REGION_COLUMNS,
    STATION_LABELS,
    TEXT,
    TIME,
    schema,
)
from aneroid.warehouse.layout import (
    BY_FILE_YEAR,
    Table,
    by_day_of,
    by_month_of,
    by_station,
    by_year_of,
)

_STATION_TIME_ORDER = ("station", "obs_date")
_REPORT_FIELDS = (
    ("station", TEXT),
    ("obs_date", TIME),
    (("source", "report_type"), TEXT),
    (MEASURES, DOUBLE),
)
_TIME_ZONE_TEXT_SCHEMA = schema(
    (("abbreviation", "time_zone_name", "utc_offset"), TEXT)
)

# Raw source tables.

STATION_FILE_LINES = Table(
    "station_file_lines",
    schema(("file_path", TEXT), ("line_no", LONG), ("line_text", TEXT)),
)
REGION_LINES = Table("region_lines", schema(("line_no", LONG), ("line_text", TEXT)))
WATCHED_STATIONS = Table("watched_stations", schema(("station", TEXT)))
STATION_HISTORY = Table(
    "station_history",
    schema(
        (STATION_LABELS, TEXT),
        (("lat", "lon", "elev_m", "begin_date", "end_date"), TEXT),
    ),
    separator=",",
)
RAW_TIME_ZONES = Table("raw_time_zones", _TIME_ZONE_TEXT_SCHEMA, separator="\t")
RAW_OBSERVATIONS = Table(
    "raw_observations",
    schema((RAW_COLUMNS, TEXT), ("file_year", INT), ("landed_at", TIME)),
    BY_FILE_YEAR,
)

# Facts and dimensions.

OBSERVATIONS = Table(
    "observations",
    schema(("id", LONG), *_REPORT_FIELDS, ("loaded_at", TIME)),
    by_month_of("obs_date"),
    _STATION_TIME_ORDER,
    serial="id",
)
LOCATIONS = Table(
    "locations",
    schema(
        ("location_id", LONG),
        (("station", *STATION_LABELS), TEXT),
        (("lat", "lon", "elevation"), DOUBLE),
        (("begin_date", "end_date", "loaded_at"), TIME),
    ),
    serial="location_id",
)
LOCATION_HISTORY = Table(
    "location_history",
    schema(
        ("station", TEXT),
        ("is_current", FLAG),
        (("change", "station_name", "state"), TEXT),
        (("lat", "lon"), DOUBLE),
        ("merged_at", TIME),
    ),
)
REGIONS = Table("regions", schema(("id", LONG), (REGION_COLUMNS, TEXT)))
CLEAN_TIME_ZONES = Table("clean_time_zones", _TIME_ZONE_TEXT_SCHEMA, separator="|")
TIME_ZONES = Table(
    "time_zones",
    schema(
        (("abbreviation", "time_zone_name", "offset_text"), TEXT), ("utc_offset", INT)
    ),
)

# Quarantine tables: records rejected during a load, in raw form, with the rejection reason.

REJECTED_LINES = Table(
    "rejected_lines",
    schema((("file_path", "line_text"), TEXT), ("file_year", INT), ("reason", TEXT)),
    BY_FILE_YEAR,
)
REJECTED_OBSERVATIONS = Table(
    "rejected_observations",
    schema((RAW_COLUMNS, TEXT), ("file_year", INT), ("reason", TEXT)),
    BY_FILE_YEAR,
)
REJECTED_LOCATIONS = Table(
    "rejected_locations",
    schema(
        (
            (
                "usaf",
                "wban",
                "station_name",
                "lat",
                "lon",
                "elev_m",
                "begin_date",
                "end_date",
                "reason",
            ),
            TEXT,
        )
    ),
)
REJECTED_REGIONS = Table(
    "rejected_regions", schema(("line_no", LONG), (("line_text", "reason"), TEXT))
)
REJECTED_TIME_ZONES = Table("rejected_time_zones", _TIME_ZONE_TEXT_SCHEMA)

# Batch job outputs.

SUPERSEDED_OBSERVATIONS = Table(
    "superseded_observations",
    schema(("id", LONG), *_REPORT_FIELDS, ("loaded_at", TIME), ("superseded_by", LONG)),
)
BARO_IMPACT = Table(
    "obs_baro_impact",
    schema(
        ("id", LONG),
        (("station", "station_name", "region", "sub_region", "state"), TEXT),
        ("obs_date", TIME),
        (("rdg_year", "rdg_month", "rdg_day", "rdg_hour"), INT),
        (PRESSURE_DIFFS, DOUBLE),
    ),
    by_station(),
    _STATION_TIME_ORDER,
)
NETWORK_BARO_IMPACT = Table(
    "network_baro_impact", BARO_IMPACT.schema, by_station(), _STATION_TIME_ORDER
)
PRESSURE_CHANGES = Table(
    "pressure_changes",
    schema(("station", TEXT), ("obs_date", TIME), (("slp", *PRESSURE_DIFFS), DOUBLE)),
    by_month_of("obs_date"),
    _STATION_TIME_ORDER,
)
HOURLY_WEATHER = Table(
    "hourly_weather",
    schema(
        ("station", TEXT),
        ("obs_hour", TIME),
        (("n_reports", "n_faulty"), LONG),
        (MEASURES, DOUBLE),
    ),
    by_month_of("obs_hour"),
    ("station", "obs_hour"),
)
MISSING_LOADS = Table(
    "missing_loads",
    schema((("file_path", "file_year", "station"), TEXT)),
    separator=",",
)
LOAD_COUNTS = Table(
    "load_counts",
    schema(
        ("obs_year", INT),
        ("station", TEXT),
        (("matching_lines", "typed_lines", "table_rows", "difference"), LONG),
        ("status", TEXT),
    ),
)
MONTH_SKETCHES = Table(
    "month_sketches",
    schema(
        (("obs_year", "obs_month"), INT),
        ("n_rows", LONG),
        (("stations", "station_hours"), BYTES),
    ),
)
CHART_SAMPLE = Table(
    "chart_sample",
    schema(
        ("station", TEXT),
        (("obs_year", "sample_no"), INT),
        (("n_readings", "id"), LONG),
        ("obs_date", TIME),
        ("slp", DOUBLE),
    ),
    separator=",",
)

# Streaming job outputs.

NEWEST_OBSERVATIONS = Table(
    "newest_observations",
    schema(*_REPORT_FIELDS, ("landed_at", TIME)),
    by_day_of("obs_date"),
    _STATION_TIME_ORDER,
)
STATION_HOUR_TOTALS = Table(
    "station_hour_totals",
    schema(
        (("region", "station"), TEXT),
        ("obs_hour", TIME),
        ("n_readings", LONG),
        (("min_slp", "max_slp", "sum_slp"), DOUBLE),
    ),
    by_month_of("obs_hour"),
    ("obs_hour",),
)
REGION_HOURS = Table(
    "region_hours",
    schema(
        ("region", TEXT),
        ("obs_hour", TIME),
        (("n_readings", "n_stations"), LONG),
        (("min_slp", "max_slp", "mean_slp"), DOUBLE),
    ),
    by_year_of("obs_hour"),
    ("region", "obs_hour"),
)
TIMELY_PRESSURES = Table(
    "timely_pressures",
    schema(("station", TEXT), (("obs_hour", "obs_date"), TIME), ("slp", DOUBLE)),
    by_month_of("obs_hour"),
    ("obs_hour",),
)
PRESSURE_ALERTS = Table(
    "pressure_alerts",
    schema(("station", TEXT), ("obs_hour", TIME), (("slp", "change_3h"), DOUBLE)),
    by_month_of("obs_hour"),
    ("station", "obs_hour"),
)
TOO_LATE_FOR_ALERTS = Table(
    "too_late_for_alerts",
    schema(("station", TEXT), ("obs_date", TIME), ("slp", DOUBLE), ("landed_at", TIME)),
)
LATEST_CONDITIONS = Table(
    "latest_conditions",
    schema(
        ("station", TEXT),
        ("last_seen", TIME),
        ("n_reports", LONG),
        ("slp", DOUBLE),
        ("slp_date", TIME),
        ("tmp", DOUBLE),
        ("tmp_date", TIME),
    ),
)
STATION_SESSIONS = Table(
    "station_sessions",
    schema(
        ("station", TEXT), (("session_start", "session_end"), TIME), ("n_reports", LONG)
    ),
    by_year_of("session_end"),
    ("station", "session_start"),
)
LATE_PERIODS = Table(
    "late_periods",
    schema(
        (("obs_year", "obs_month"), INT),
        (("n_rows", "n_late", "n_after_month"), LONG),
        ("last_landed", TIME),
        ("needs_refresh", FLAG),
    ),
)

BY_NAME: Mapping[str, Table] = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}


def named(name: str) -> Table:
    """Look up a table definition by name."""
    if name not in BY_NAME:
        raise ValueError(f"there is no table {name}")
    return BY_NAME[name]

"""Clean raw reports into observations: parse the fields, convert units and filter to the supported report types."""

from collections.abc import Callable
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when, year

from aneroid.functions import units
from aneroid.functions.measures import is_supported_report_type
from aneroid.functions.parsing import (
    decimal,
    first_failed_check,
    has_decimal_part,
    part,
    report_time,
)
from aneroid.schemas import RAW_COLUMNS, REJECTED


class MeasureSpec(NamedTuple):
    """A warehouse measure's raw field, the positions of its value and quality code, and its unit conversion."""

    field: str
    part: int
    quality_part: int
    convert: Callable[[Column], Column]


class MetricSpec(NamedTuple):
    """A metric-unit value's raw field, position, scaling divisor and missing-value sentinel."""

    field: str
    part: int
    divisor: int
    missing: int


MEASURE_SPECS = {
    "wnd": MeasureSpec("wnd", 4, 5, units.miles_per_hour),
    "cig": MeasureSpec("cig", 1, 2, units.miles),
    "vis": MeasureSpec("vis", 1, 2, units.miles),
    "tmp": MeasureSpec("tmp", 1, 2, units.fahrenheit),
    "dew": MeasureSpec("dew", 1, 2, units.fahrenheit),
    "slp": MeasureSpec("slp", 1, 2, units.inches_of_mercury),
    "prp": MeasureSpec("aa1", 2, 4, units.inches),
}

METRIC_SPECS = {
    "wind_deg": MetricSpec("wnd", 1, 1, 999),
    "wind_ms": MetricSpec("wnd", 4, 10, 9999),
    "ceiling_m": MetricSpec("cig", 1, 1, 99999),
    "visibility_m": MetricSpec("vis", 1, 1, 999999),
    "tmp_c": MetricSpec("tmp", 1, 10, 9999),
    "dew_c": MetricSpec("dew", 1, 10, 9999),
    "slp_hpa": MetricSpec("slp", 1, 10, 99999),
    "prp_hours": MetricSpec("aa1", 1, 1, 99),
    "prp_mm": MetricSpec("aa1", 2, 10, 9999),
}

# Quality codes that the source assigns to each value.
QUALITY_CODES = {"good": ["1", "5"], "suspect": ["2", "6"], "wrong": ["3", "7"]}
FLAGGED_QUALITY_CODES = QUALITY_CODES["suspect"] + QUALITY_CODES["wrong"]

OTHER_YEAR = "other_year"


def parse_report_time() -> Column:
    """Parse a raw report's timestamp, returning null if it is invalid."""
    return report_time(col("obs_date"))


def quality_code(measure: str) -> Column:
    """Return a raw report's quality code for `measure`, or null if absent."""
    return part(col(MEASURE_SPECS[measure].field), MEASURE_SPECS[measure].quality_part)


def year_rule() -> dict[str, Column]:
    """Return the rule that a report's year must match its file's, so rerunning a period load cannot duplicate it."""
    return {OTHER_YEAR: year("time") == col("file_year")}


def clean(raw: DataFrame, *extra_columns: str) -> DataFrame:
    """Return well-formed reports of supported types in warehouse units, passing through `extra_columns`.

    Quality codes are ignored and missing-value sentinels are converted like data; analyses filter them out by range.
    """
    valid_df = raw.filter(
        reduce(
            and_,
            _field_checks(parse_report_time()).values(),
            is_supported_report_type(),
        )
    )
    return valid_df.select(
        *_observation_columns(col("obs_date").try_cast("timestamp_ntz"), lit(True)),
        *extra_columns,
    )


def get_rejected_reports(raw: DataFrame) -> DataFrame:
    """Return the reports of supported types that `clean` drops, with the first invalid field as `reason`."""
    reason = first_failed_check(_field_checks(parse_report_time()))
    return raw.filter(is_supported_report_type() & reason.isNotNull()).select(
        *RAW_COLUMNS, "file_year", reason.alias("reason")
    )


def validate_reports(
    raw: DataFrame, *extra_columns: str, rules: dict[str, Column] | None = None
) -> DataFrame:
    """Combine `clean` and `get_rejected_reports` in one pass, storing each rejected row in the `rejected` column.

    `rules` maps rejection reasons to additional conditions that the raw row and its parsed `time` must satisfy.
    """
    is_valid = col("reason").isNull()
    rejected_record = when(~is_valid, struct(*RAW_COLUMNS, "file_year", "reason"))
    validated_df = _with_rejection_reason(
        raw.filter(is_supported_report_type()), rules or {}
    )
    return validated_df.select(
        *_observation_columns(col("time"), is_valid),
        *extra_columns,
        rejected_record.alias(REJECTED),
    )


def split_valid_and_rejected(validated_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split validated reports or lines into valid and rejected rows. The input should be materialized."""
    is_valid = col(REJECTED).isNull()
    return validated_df.filter(is_valid).drop(REJECTED), validated_df.filter(
        ~is_valid
    ).select(f"{REJECTED}.*")


def count_load_outcomes(raw: DataFrame) -> DataFrame:
    """Count raw rows by expected load outcome per file year, and flag whether a strict load would succeed."""
    is_supported = col("wanted")
    reason = col("reason")
    return (
        _with_rejection_reason(raw, year_rule())
        .withColumn("wanted", is_supported_report_type().eqNullSafe(True))
        .groupBy("file_year")
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_supported).alias("n_other_type"),
            count_if(is_supported & (reason != OTHER_YEAR)).alias("n_malformed"),
            count_if(is_supported & (reason == OTHER_YEAR)).alias("n_out_of_year"),
            count_if(is_supported & reason.isNull()).alias("n_loadable"),
        )
        .withColumn("strict_ok", col("n_malformed") == 0)
    )


def unpack_metric(raw: DataFrame) -> DataFrame:
    """Decode all report types into unrounded metric values. Missing or unparseable values are nulled individually."""
    parsed_df = raw.withColumns(
        {
            name: decimal(part(col(spec.field), spec.part))
            for name, spec in METRIC_SPECS.items()
        }
    )
    is_suspect = reduce(
        or_,
        [
            quality_code(measure).isin(FLAGGED_QUALITY_CODES)
            for measure in ("tmp", "dew", "slp")
        ],
    )
    return parsed_df.select(
        "station",
        "obs_date",
        "report_type",
        *[
            when(col(name) != spec.missing, col(name) / spec.divisor).alias(name)
            for name, spec in METRIC_SPECS.items()
        ],
        is_suspect.eqNullSafe(True).alias("suspect"),
    )


def _with_rejection_reason(raw: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add the parsed `time` and the rejection `reason`, which is null for valid reports."""
    return raw.withColumn("time", parse_report_time()).withColumn(
        "reason", first_failed_check(_field_checks(col("time")) | rules)
    )


def _field_checks(timestamp: Column) -> dict[str, Column]:
    """Return the validation checks for a raw report, keyed by field name. Only precipitation is optional."""
    checks = {
        spec.field: has_decimal_part(col(spec.field), spec.part)
        for spec in MEASURE_SPECS.values()
    }
    return (
        {"obs_date": timestamp.isNotNull()}
        | checks
        | {"aa1": ~_has_precipitation() | checks["aa1"]}
    )


def _observation_columns(
    timestamp: Column, is_well_formed: Column
) -> list[Column | str]:
    """Build the observation columns. Measures of malformed reports are skipped because failed casts are slow."""
    measures = {
        name: spec.convert(part(col(spec.field), spec.part).try_cast("double"))
        for name, spec in MEASURE_SPECS.items()
    }
    measures["prp"] = when(_has_precipitation(), measures["prp"]).otherwise(0.0)
    key_columns = ["station", timestamp.alias("obs_date"), "source", "report_type"]
    return key_columns + [
        when(is_well_formed, value).alias(name) for name, value in measures.items()
    ]


def _has_precipitation() -> Column:
    return expr("aa1 IS NOT NULL AND contains(aa1, ',')")

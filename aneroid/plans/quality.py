"""Data quality checks for the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import coverage, sensors
from aneroid.plans.inputs import Inputs


def baro_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations filtered out by each step of the pressure analysis, per station.

    Use this to diagnose why a station has few or no rows in the impact table.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.filter_funnel(inputs.observations, inputs.locations, inputs.regions)


def dimension_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and orphaned keys that would cause joins to duplicate or drop readings.

    The tables do not enforce key constraints. The result is empty if all keys are valid.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.key_problems(
        inputs.observations, inputs.locations, inputs.regions, inputs.raw_zones
    )


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the proportion of hours with a report, per station and month.

    Every month from a station's first to its last is included, even if it has no reports.
    """
    return coverage.completeness(Inputs(spark, data_dir).observations)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station outages longer than two hours.

    Synoptic reports inside a gap show that the station was up and only its routine reports are missing.
    """
    return coverage.reporting_gaps(Inputs(spark, data_dir).observations)


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and converted missing-value sentinels per year, report type and measure.

    Sentinels look like real values, so they bias any mean that does not filter them out.
    """
    return coverage.missing_value_profile(Inputs(spark, data_dir).observations)


def quality_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values flagged by the source as suspect or erroneous that reach the analyses, per year and measure.

    The cleaning step ignores these quality codes, and the counts show the impact of doing so.
    """
    return coverage.quality_code_profile(Inputs(spark, data_dir).raw)


def readings_outside_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations dated outside their station's service periods.

    These indicate that the station list is stale or that the station id has been reassigned.
    """
    inputs = Inputs(spark, data_dir)
    return coverage.outside_service(inputs.observations, inputs.locations)


def pressure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-reading pressure spikes that revert immediately.

    These values are plausible in isolation, but the resulting pressure changes could be mistaken for a storm.
    """
    return sensors.find_pressure_spikes(Inputs(spark, data_dir).observations)


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor reports a constant value for hours.

    Eight hours of identical temperature or pressure readings are more likely a fault than calm weather.
    """
    return sensors.stuck_sensors(Inputs(spark, data_dir).observations)


def synoptic_hourly_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each station's synoptic and routine reports agree on pressure.

    Each synoptic report is matched to the routine report nearest in time, with a 30-minute tolerance.
    """
    return sensors.synoptic_agreement(Inputs(spark, data_dir).observations)

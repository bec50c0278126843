"""Climate summaries."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import climate
from aneroid.jobs import summaries
from aneroid.plans.inputs import Inputs
from aneroid.warehouse.tables import HOURLY_WEATHER, OBSERVATIONS


def build_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the cleaned table of weather by station and hour.

    Use it as the starting point for analysis: duplicates, missing-value codes, spikes and stuck-sensor readings are
    removed, and no values are imputed.
    """
    warehouse = Inputs(spark, data_dir).trial_warehouse(OBSERVATIONS)
    summaries.build_hourly_weather(warehouse)
    return warehouse.read(HOURLY_WEATHER)


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize temperature, pressure, wind, precipitation and degree days per station and day.

    Only the latest loaded version of each report is used, and implausible values are excluded.
    """
    return climate.daily_summary(Inputs(spark, data_dir).observations)


def monthly_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly temperatures with each station's climate normal and with the previous year.

    Days are weighted equally, regardless of their report counts.
    """
    return climate.temperature_anomalies(Inputs(spark, data_dir).observations)


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's all-time extremes and when they occurred.

    Values outside the plausible ranges, such as missing-value codes, are excluded.
    """
    return climate.station_records(Inputs(spark, data_dir).observations)


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hours with precipitation into rain events.

    Wet hours at most six hours apart belong to the same event. An event's minimum pressure links it to the
    low-pressure system that caused it.
    """
    return climate.rain_events(Inputs(spark, data_dir).observations)


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's wind distribution by compass sector and speed class.

    Calm and variable winds have their own sectors, and each station's shares sum to 1.
    """
    return climate.wind_rose(Inputs(spark, data_dir).raw)


def low_visibility_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours of fog, poor visibility and low cloud per state and calendar month.

    Each station-hour counts once, using its worst report, so stations that report often are not overweighted.
    """
    inputs = Inputs(spark, data_dir)
    return climate.low_visibility(inputs.observations, inputs.locations)


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between pressure and each of the other measures per station.

    `slope` is the change in the measure per inHg. At least 24 pairs are required.
    """
    return climate.measure_correlations(Inputs(spark, data_dir).observations)

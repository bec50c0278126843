"""Streaming plans. Each runs until all available input is processed, then returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.plans.inputs import Inputs
from aneroid.schemas import RAW_COLUMNS, REPORT_COLUMNS
from aneroid.streaming import alerts, loading, monitors
from aneroid.warehouse import tables


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append station files to the raw layer as they arrive.

    Each file is parsed using its own header and ingested exactly once.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    loading.ingest_files(inputs.downloads, warehouse).awaitTermination()
    return warehouse.read(tables.RAW_OBSERVATIONS).select(*RAW_COLUMNS, "file_year")


def stream_files_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load arriving station files through the raw layer into the observations table, with one commit per batch.

    This loads a new station's file without waiting for the next refresh.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    loading.ingest_files(inputs.downloads, warehouse, load=True).awaitTermination()
    return warehouse.read(tables.OBSERVATIONS).select(*REPORT_COLUMNS)


def stream_clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicate and append raw reports as they arrive.

    Duplicates are dropped no matter how late they arrive; a correction is appended as a new row.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    loading.append_distinct(
        inputs.stream(tables.RAW_OBSERVATIONS), warehouse
    ).awaitTermination()
    return warehouse.read(tables.OBSERVATIONS).select(*REPORT_COLUMNS)


def stream_upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert reports as corrections arrive, keeping the latest version of each.

    The version with the latest arrival time is kept, regardless of processing order.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    loading.keep_newest(
        inputs.stream(tables.RAW_OBSERVATIONS), warehouse
    ).awaitTermination()
    return warehouse.read(tables.NEWEST_OBSERVATIONS)


def stream_pressure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a station's pressure starts to fall rapidly.

    Each episode triggers one alert. Reports that arrive more than six hours late are excluded as stale.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    alerts.pressure_alerts(
        inputs.stream(tables.RAW_OBSERVATIONS), warehouse
    ).awaitTermination()
    return warehouse.read(tables.PRESSURE_ALERTS)


def stream_late_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months made stale by late-arriving reports.

    `needs_refresh` is true once a report arrives a day or more after the end of its month.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    monitors.late_periods(
        inputs.stream(tables.RAW_OBSERVATIONS), warehouse
    ).awaitTermination()
    return warehouse.read(tables.LATE_PERIODS)


def stream_region_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live hourly pressure aggregates per region.

    Aggregation is by event time, so a late reading counts towards the hour in which it was observed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    monitors.region_hours(
        inputs.stream(tables.OBSERVATIONS), inputs.station_regions, warehouse
    ).awaitTermination()
    return warehouse.read(tables.REGION_HOURS)


def stream_latest_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's latest report time, pressure and temperature.

    An out-of-order report never overwrites one with a later event time.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    monitors.latest_conditions(
        inputs.stream(tables.OBSERVATIONS), warehouse
    ).awaitTermination()
    return warehouse.read(tables.LATEST_CONDITIONS)


def stream_station_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each station's continuous reporting sessions.

    A four-hour inactivity gap ends a session. A late report that closes the gap merges the two sessions.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    monitors.station_sessions(
        inputs.stream(tables.OBSERVATIONS), warehouse
    ).awaitTermination()
    return warehouse.read(tables.STATION_SESSIONS)

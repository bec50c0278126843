"""CLI subcommands. Periods use the format `2024` or `2024-09`; `downloads` is a folder of `YEAR/STATION.csv` files."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import deliveries
from aneroid.analysis.places import station_regions
from aneroid.jobs import (
    audits,
    backfill,
    dimensions,
    impact,
    ingest,
    publish,
    refresh,
    repair,
    summaries,
)
from aneroid.periods import Period
from aneroid.plans.catalog import PLANS
from aneroid.sources.database import SETTINGS_PREFIX, Database
from aneroid.sources.delimited import read_delimited, read_lines
from aneroid.sources.downloads import Downloads
from aneroid.sources.streams import parquet_stream
from aneroid.streaming import alerts, loading, monitors
from aneroid.warehouse import Table, Warehouse, tables

COMMANDS: list[Callable] = []


def command(function: Callable) -> Callable:
    """Register a function as a subcommand."""
    COMMANDS.append(function)
    return function


@command
def plans() -> None:
    """List the analyses and dry-run jobs that `run` accepts."""
    for name, plan in PLANS.items():
        print(f"{name:31}{inspect.getdoc(plan).splitlines()[0]}")


@command
def run(
    spark: SparkSession,
    plan: str,
    data_dir: str,
    year: int | None = None,
    month: int | None = None,
    save_to: str | None = None,
) -> DataFrame:
    """Run a plan on a warehouse or a folder of Parquet tables without modifying the input.

    A plan that trains a model saves it to the new folder given by --save-to.
    """
    function = _resolve_choice(PLANS, plan)
    options = {"year": year, "month": month, "save_to": save_to}
    kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := kwargs.keys() - inspect.signature(function).parameters.keys():
        raise SystemExit(f"{plan} takes no {' or '.join(sorted(unsupported))}")
    return function(spark, data_dir, **kwargs)


@command
def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL query with the warehouse tables registered as temporary views."""
    snapshot = warehouse.snapshot()
    for table in filter(snapshot.has, tables.BY_NAME.values()):
        snapshot.read(table).createOrReplaceTempView(table.name)
    return warehouse.spark.sql(statement)


@command
def adopt(warehouse: Warehouse, table: Table, path: str) -> None:
    """Register existing Parquet data as a table without copying it."""
    with warehouse.change() as transaction:
        transaction.adopt(table, path)
        transaction.check_files(table)


@command
def ingest_year(warehouse: Warehouse, downloads: Downloads, year: int) -> None:
    """Ingest one year's station files into the raw layer."""
    if year not in downloads.years():
        raise SystemExit(f"the downloads hold no station file of {year}")
    ingest.ingest_year(warehouse, downloads, year)


@command
def validate_year(warehouse: Warehouse, year: int, strict: bool = False) -> DataFrame:
    """Validate a year of raw data before loading it; with --strict, fail if a report is malformed."""
    return ingest.validate_raw(warehouse.snapshot(), [year], strict)


@command
def preview_period(warehouse: Warehouse, period: Period) -> DataFrame:
    """Show what refreshing a year or a month would keep, remove and add."""
    return refresh.preview_refresh(warehouse.snapshot(), period)


@command
def refresh_period(warehouse: Warehouse, period: Period, strict: bool = False) -> None:
    """Reload a year or a month of observations from the raw layer."""
    refresh.refresh(warehouse, period, strict)


@command
def export_year(warehouse: Warehouse, year: int) -> None:
    """Export a year of observations as Parquet and print the output path."""
    print(refresh.export_year(warehouse, year))


@command
def process_year(warehouse: Warehouse, year: int, strict: bool = False) -> None:
    """Refresh and export a year, then print the output path."""
    print(refresh.process_year(warehouse, year, strict))


@command
def backfill_years(
    warehouse: Warehouse, downloads: Downloads, run_name: str = "backfill"
) -> None:
    """Ingest and refresh every downloaded year. Reuse a run name to resume that run."""
    backfill.backfill(warehouse, downloads, run_name)


@command
def rebuild(
    warehouse: Warehouse,
    downloads: Downloads,
    station_list: str,
    region_file: str,
    run_name: str = "rebuild",
) -> None:
    """Rebuild a warehouse from source files alone, up to and including the pressure-impact table."""
    stations = _read_source_file(warehouse, tables.STATION_HISTORY, station_list)
    backfill.rebuild(
        warehouse,
        downloads,
        stations,
        read_lines(warehouse.spark, region_file),
        run_name,
    )


@command
def build_locations(
    warehouse: Warehouse, station_list: str, keep_history: bool = False
) -> None:
    """Rebuild the locations table from the station list, a CSV file with a header."""
    stations = _read_source_file(warehouse, tables.STATION_HISTORY, station_list)
    if keep_history:
        dimensions.merge_location_history(warehouse, stations)
    dimensions.build_locations(warehouse, stations)


@command
def build_regions(warehouse: Warehouse, region_file: str) -> None:
    """Rebuild the regions table from a CSV file without a header."""
    dimensions.build_regions(warehouse, read_lines(warehouse.spark, region_file))


@command
def build_time_zones(warehouse: Warehouse, zone_file: str) -> None:
    """Rebuild the time zones table from a tab-separated file with a header."""
    dimensions.build_time_zones(
        warehouse, _read_source_file(warehouse, tables.RAW_TIME_ZONES, zone_file)
    )


@command
def build_impact(warehouse: Warehouse, stations: list[str]) -> None:
    """Rebuild obs_baro_impact for the given stations (all stations by default)."""
    impact.build_baro_impact(warehouse, stations or None)


@command
def build_network_impact(warehouse: Warehouse) -> None:
    """Rebuild network_baro_impact, which is unaffected by duplicate dimension keys."""
    impact.build_network_baro_impact(warehouse)


@command
def station_impact(
    warehouse: Warehouse, station: str, network: bool = False
) -> DataFrame:
    """Read one station from obs_baro_impact, or from network_baro_impact with --network."""
    table = tables.NETWORK_BARO_IMPACT if network else tables.BARO_IMPACT
    return impact.read_station(warehouse, station, table).orderBy("obs_date")


@command
def update_changes(warehouse: Warehouse, since: Period | None = None) -> None:
    """Recompute the stored pressure changes, either in full or from a reloaded period onwards."""
    if since:
        impact.update_pressure_changes(warehouse, since.year, since.month or 1)
    else:
        impact.build_pressure_changes(warehouse)


@command
def build_hourly(warehouse: Warehouse) -> None:
    """Rebuild hourly_weather, the cleaned table of all measures by station and hour."""
    summaries.build_hourly_weather(warehouse)


@command
def update_sketches(warehouse: Warehouse, period: Period | None = None) -> DataFrame:
    """Recompute the monthly distinct-count sketches, either in full or for a reloaded period."""
    return summaries.update_month_sketches(warehouse, period)


@command
def sample_readings(warehouse: Warehouse, size: int = 50) -> DataFrame:
    """Write a deterministic sample of readings per station and year as CSV."""
    return summaries.write_chart_sample(warehouse, size)


@command
def count_records(downloads: Downloads, year: int) -> DataFrame:
    """Count the FM-12 and FM-15 lines in each station file for a year."""
    return deliveries.record_counts(downloads, year).orderBy("file_no")


@command
def reconcile(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Reconcile source record counts with loaded row counts per station and year."""
    return audits.reconcile_load_counts(warehouse, downloads)


@command
def find_missing(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """List the station files that have no loaded observations."""
    return audits.audit_missing_loads(warehouse, downloads)


@command
def load_missing(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Load only the station files that have no loaded observations."""
    return repair.load_missing_files(warehouse, downloads)


@command
def upsert(warehouse: Warehouse, raw_reports: str) -> None:
    """Upsert a Parquet table of late-arriving and corrected raw reports into the observations table."""
    raw = warehouse.spark.read.schema(tables.RAW_OBSERVATIONS.schema).parquet(
        raw_reports
    )
    repair.upsert_observations(warehouse, raw)


@command
def dedupe(warehouse: Warehouse) -> None:
    """Deduplicate observations, keeping the last loaded version of each."""
    repair.dedupe_observations(warehouse)


@command
def compact(warehouse: Warehouse, table: Table) -> None:
    """Compact a table's fragmented partitions and print the folders it no longer uses."""
    repair.compact(warehouse, table)
    for folder in warehouse.unused_folders(table):
        print(folder)


@command
def publish_period(warehouse: Warehouse, period: Period) -> None:
    """Overwrite a year or a month of observations in the configured database."""
    publish.publish(warehouse.snapshot(), _get_database(warehouse.spark), period)


@command
def publish_table(warehouse: Warehouse, table: Table) -> None:
    """Overwrite a dimension or result table in the configured database."""
    publish.publish_table(warehouse.snapshot(), _get_database(warehouse.spark), table)


@command
def watch_downloads(
    warehouse: Warehouse,
    downloads: Downloads,
    every: str | None = None,
    files_per_batch: int | None = None,
    load: bool = False,
) -> None:
    """Append new station files to the raw layer; with --load, also append them to the observations table.

    Like all watch commands, it exits after processing the available data unless given a trigger interval such as
    --every '5 minutes'.
    """
    loading.ingest_files(
        downloads, warehouse, every, files_per_batch, load
    ).awaitTermination()


@command
def watch_reports(
    warehouse: Warehouse, job: str, folder: str, every: str | None = None
) -> None:
    """Stream raw reports from a Parquet folder into a job: clean, newest, alerts or late-periods."""
    jobs = {
        "clean": loading.append_distinct,
        "newest": loading.keep_newest,
        "alerts": alerts.pressure_alerts,
        "late-periods": monitors.late_periods,
    }
    reports = parquet_stream(warehouse.spark, folder, tables.RAW_OBSERVATIONS.schema)
    _resolve_choice(jobs, job)(reports, warehouse, every).awaitTermination()


@command
def watch_observations(
    warehouse: Warehouse, job: str, folder: str, every: str | None = None
) -> None:
    """Stream observations from a Parquet folder into a job: conditions, sessions or regions."""
    region_lookup = station_regions(
        warehouse.read(tables.LOCATIONS), warehouse.read(tables.REGIONS)
    )
    jobs = {
        "conditions": monitors.latest_conditions,
        "sessions": monitors.station_sessions,
        "regions": lambda df, *args: monitors.region_hours(df, region_lookup, *args),
    }
    observations = parquet_stream(warehouse.spark, folder, tables.OBSERVATIONS.schema)
    _resolve_choice(jobs, job)(observations, warehouse, every).awaitTermination()


def _resolve_choice(choices: dict[str, Callable], name: str) -> Callable:
    if name not in choices:
        raise SystemExit(f"{name} is none of {', '.join(choices)}")
    return choices[name]


def _read_source_file(warehouse: Warehouse, table: Table, path: str) -> DataFrame:
    return read_delimited(warehouse.spark, path, table.schema, table.separator)


def _get_database(spark: SparkSession) -> Database:
    if database := Database.configured(spark):
        return database
    raise SystemExit(f"set {SETTINGS_PREFIX}url to the JDBC address of the database")

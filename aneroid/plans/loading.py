"""Plans that load, refresh and repair the observations table."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.jobs import backfill, ingest, publish, refresh, repair, storage
from aneroid.periods import Period
from aneroid.plans.inputs import CURRENT_MONTH, CURRENT_YEAR, LAST_YEAR, Inputs
from aneroid.schemas import RAW_COLUMNS, REPORT_COLUMNS
from aneroid.scratch import materialize
from aneroid.sources.database import Database
from aneroid.transforms import cleaning
from aneroid.warehouse.tables import (
    OBSERVATIONS,
    RAW_OBSERVATIONS,
    REJECTED_OBSERVATIONS,
)


def ingest_year(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Ingest a year's station files, parsing each with its own header, and return the raw partition as written.

    Values are stored as strings so the year can be reprocessed without the source files. Invalid lines are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    ingest.ingest_year(warehouse, inputs.downloads, year)
    return warehouse.read(RAW_OBSERVATIONS, [year]).select(*RAW_COLUMNS)


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw reports for all years and convert them to imperial units.

    Every load applies this cleaning. Only well-formed FM-12 and FM-15 reports are kept; duplicates are not removed.
    """
    return cleaning.clean(Inputs(spark, data_dir).raw)


def unpack_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw reports of every type into metric units, replacing missing-value codes with nulls.

    Use this for data that cleaning discards: other report types, wind direction and unrounded values.
    """
    return cleaning.unpack_metric(Inputs(spark, data_dir).raw)


def rejected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed raw reports by file year and return them with their rejection reasons.

    The reason names the first field that failed to parse, so the problem can be reported upstream.
    """
    warehouse = Inputs(spark, data_dir).trial_warehouse(RAW_OBSERVATIONS)
    refresh.quarantine_malformed(warehouse)
    return warehouse.read(REJECTED_OBSERVATIONS)


def validate_raw_years(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Validate the raw layer's schema and count each year's rows by load outcome. `strict` fails on malformed rows.

    Run this before a refresh, which overwrites a year even if there are no rows to load.
    """
    return ingest.validate_raw(
        Inputs(spark, data_dir).trial_warehouse(RAW_OBSERVATIONS).snapshot(),
        strict=strict,
    )


def preview_year_refresh(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Report what reloading a year would keep, remove and add, per station and month.

    This is a dry run. A large number of removed rows suggests a truncated download.
    """
    warehouse = Inputs(spark, data_dir).trial_warehouse(RAW_OBSERVATIONS, OBSERVATIONS)
    return refresh.preview_refresh(warehouse.snapshot(), Period(year))


def refresh_year(
    spark: SparkSession, data_dir: str, year: int = LAST_YEAR
) -> DataFrame:
    """Reload one year from the raw layer and return the full observations table.

    Overwriting the whole year picks up upstream revisions to past reports. Other years and rows with a null timestamp
    are unchanged.
    """
    warehouse = Inputs(spark, data_dir).trial_warehouse(RAW_OBSERVATIONS, OBSERVATIONS)
    refresh.refresh(warehouse, Period(year))
    return warehouse.read(OBSERVATIONS).select(*REPORT_COLUMNS)


def refresh_month(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    month: int = CURRENT_MONTH,
) -> DataFrame:
    """Reload one month from the raw layer and return the full observations table.

    This is the routine incremental load. It overwrites only that month's partition.
    """
    warehouse = Inputs(spark, data_dir).trial_warehouse(RAW_OBSERVATIONS, OBSERVATIONS)
    refresh.refresh(warehouse, Period(year, month))
    return warehouse.read(OBSERVATIONS).select(*REPORT_COLUMNS)


def process_current_year(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Reload a year, export it from the table, and return the export.

    The export is read from the table, so it shows exactly what was loaded.
    """
    warehouse = Inputs(spark, data_dir).trial_warehouse(RAW_OBSERVATIONS, OBSERVATIONS)
    return (
        spark.read.schema(OBSERVATIONS.schema)
        .parquet(refresh.process_year(warehouse, year))
        .select(*REPORT_COLUMNS)
    )


def export_year(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Export a year of the observations table without reloading it, and return the export.

    The export is a plain Parquet directory at a fixed path, for tools that cannot read the warehouse format.
    """
    warehouse = Inputs(spark, data_dir).trial_warehouse(OBSERVATIONS)
    return spark.read.schema(OBSERVATIONS.schema).parquet(
        refresh.export_year(warehouse, year)
    )


def backfill_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and reload every downloaded year, and return the full observations table.

    Each completed year is checkpointed with its row count, so a restart skips it.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse(OBSERVATIONS)
    backfill.backfill(warehouse, inputs.downloads)
    return warehouse.read(OBSERVATIONS).select(*REPORT_COLUMNS)


def load_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the station files that have no observations yet, and return the appended rows.

    This fills the gaps found by `audit_missing_loads` without modifying existing rows.
    """
    inputs = Inputs(spark, data_dir)
    return repair.load_missing_files(
        inputs.trial_warehouse(OBSERVATIONS), inputs.downloads
    ).select(*REPORT_COLUMNS)


def upsert_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw layer into the observations table by natural key, and return the table with each row's action.

    Unlike a refresh, this keeps existing reports that are absent from the source.
    """
    inputs = Inputs(spark, data_dir)
    merged = repair.upsert_observations(
        inputs.trial_warehouse(OBSERVATIONS), inputs.raw
    )
    return merged.select(*REPORT_COLUMNS, "action")


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and return the observations table, keeping the latest loaded version of each report.

    Duplicates distort changes computed with row-based lags. Removed rows are written to `superseded_observations`.
    """
    return repair.dedupe_observations(
        Inputs(spark, data_dir).trial_warehouse(OBSERVATIONS)
    ).drop("loaded_at")


def free_replaced_data(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    month: int = CURRENT_MONTH,
) -> DataFrame:
    """Reload a raw year, one of its months and the previous year, vacuum the replaced data, and count rows by period.

    `n_before` and `n_after` count the rows visible to readers. `n_stored` counts the rows in the remaining files; if
    it equals `n_after`, all storage used by replaced rows has been reclaimed.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.trial_warehouse()
    with warehouse.change() as txn:
        for table in storage.RELOADED_TABLES:
            txn.replace(table, inputs.read(table))
    before_counts = materialize(storage.count_current_rows(warehouse))

    with warehouse.change() as txn:
        txn.replace(RAW_OBSERVATIONS, txn.read(RAW_OBSERVATIONS, [year]), [year])
    for period in (Period(year - 1), Period(year, month)):
        refresh.refresh(warehouse, period)
    storage.vacuum_replaced_folders(warehouse)

    after_counts = storage.count_current_rows(warehouse)
    stored_counts = storage.count_stored_rows(warehouse)
    return storage.compare_row_counts(
        n_before=before_counts, n_after=after_counts, n_stored=stored_counts
    )


def publish_month_to_database(
    spark: SparkSession,
    data_dir: str,
    year: int = CURRENT_YEAR,
    month: int = CURRENT_MONTH,
) -> DataFrame:
    """Overwrite a month in a relational copy of the observations table, and read the year back from the database.

    Uses the database in the session config, falling back to an embedded database created for this run.
    """
    database = Database.configured(spark) or Database.for_trial(spark)
    warehouse = Inputs(spark, data_dir).trial_warehouse(RAW_OBSERVATIONS, OBSERVATIONS)
    publish.publish(warehouse.snapshot(), database, Period(year, month))
    return publish.read_year(database, year).select(*REPORT_COLUMNS)

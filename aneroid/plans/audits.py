"""Audits of the downloaded files and reconciliation against the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import coverage, deliveries
from aneroid.jobs import audits
from aneroid.plans.inputs import CURRENT_YEAR, Inputs
from aneroid.warehouse.tables import OBSERVATIONS


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every downloaded path, with its year and station unless the file is ignored.

    No file is opened, so this is the quickest way to see what was delivered.
    """
    return deliveries.manifest(Inputs(spark, data_dir).downloads.paths())


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing columns and malformed lines per station file.

    Ingestion silently fills a missing column with nulls, so use this audit to detect schema drift.
    """
    return deliveries.audit_headers(Inputs(spark, data_dir).downloads.lines())


def audit_record_counts(
    spark: SparkSession, data_dir: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Count the FM-12 and FM-15 lines in each station file for a year, with running and grand totals.

    Lines are matched as plain text, so the count is independent of the parser it validates.
    """
    return deliveries.record_counts(Inputs(spark, data_dir).downloads, year)


def loaded_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the coverage of the observations table, grouped and sorted by year and station.

    Rows with a null station or timestamp form their own groups, so the counts sum to the table's row count.
    """
    return coverage.loaded_station_years(Inputs(spark, data_dir).observations).orderBy(
        "obs_year", "station"
    )


def audit_missing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station files whose year and station have no rows in the observations table.

    These files were downloaded after their year's last load or contained no valid records.
    """
    inputs = Inputs(spark, data_dir)
    return audits.audit_missing_loads(
        inputs.trial_warehouse(OBSERVATIONS), inputs.downloads
    )


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source record counts with loaded row counts per station and year.

    `status` is match, mismatch, not_loaded or no_file. Yearly totals are logged.
    """
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_load_counts(
        inputs.trial_warehouse(OBSERVATIONS), inputs.downloads
    )


def yearly_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source record counts with loaded row counts per year, for sign-off after a load."""
    inputs = Inputs(spark, data_dir)
    return deliveries.yearly_load_totals(
        deliveries.load_counts(inputs.downloads, inputs.observations)
    )

"""Ingest downloaded station files into the raw layer, and validate that layer before a load."""

import logging

from pyspark.sql import DataFrame

from aneroid.sources.downloads import Downloads
from aneroid.transforms import cleaning, station_files
from aneroid.warehouse import Change, Snapshot, Warehouse
from aneroid.warehouse.tables import RAW_OBSERVATIONS, REJECTED_LINES

log = logging.getLogger(__name__)


class MalformedReports(ValueError):
    """Raised when a strict load finds reports of a supported type that cannot be cleaned."""


def ingest_year(warehouse: Warehouse, downloads: Downloads, year: int) -> None:
    """Overwrite a year's raw partition with the records from its station files, and quarantine invalid lines."""
    with warehouse.change() as change:
        stage_year(change, downloads, year)
    log.info("landed the raw year %d", year)


def stage_year(change: Change, downloads: Downloads, year: int) -> None:
    """Stage the writes for `ingest_year` as part of an existing change."""
    write_result = change.replace(
        RAW_OBSERVATIONS, station_files.validate_lines(downloads.lines(year)), [year]
    )
    change.replace(REJECTED_LINES, write_result.rejects, [year])


def validate_raw(
    snapshot: Snapshot, years: list[int] | None = None, strict: bool = False
) -> DataFrame:
    """Validate the raw files against the declared schema, and count each year's rows by load outcome.

    With `strict`, raise `MalformedReports` if any of the years contains a malformed report. No data is modified.
    """
    snapshot.check_files(RAW_OBSERVATIONS, years)
    outcomes = cleaning.count_load_outcomes(snapshot.read(RAW_OBSERVATIONS, years))
    if strict and (failed := sorted(outcomes.filter("NOT strict_ok").collect())):
        raise MalformedReports(
            ", ".join(
                f"{row.n_malformed} malformed reports in {row.file_year}"
                for row in failed
            )
        )
    return outcomes

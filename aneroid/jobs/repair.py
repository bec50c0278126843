"""Repair the observations table without reloading entire periods."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from aneroid.analysis.deliveries import find_unloaded_files
from aneroid.functions.paths import is_station_file, extract_station
from aneroid.operators.joins import join_lookup
from aneroid.schemas import REPORT_KEY
from aneroid.scratch import materialize
from aneroid.sources.downloads import Downloads
from aneroid.transforms import cleaning, station_files, versions
from aneroid.warehouse import Table, Warehouse
from aneroid.warehouse.edits import (
    append_idempotently,
    with_load_metadata,
    get_affected_partitions,
)
from aneroid.warehouse.tables import (
    OBSERVATIONS,
    REJECTED_LINES,
    REJECTED_OBSERVATIONS,
    SUPERSEDED_OBSERVATIONS,
)

log = logging.getLogger(__name__)


def load_missing_files(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Append station files whose station has no observations in the file's year, and return the appended rows.

    Reports whose station or year does not match the file path are quarantined, which keeps the job idempotent.
    """
    path = col("file_path")
    rules = cleaning.year_rule() | {
        "other_station": col("station") == extract_station(path)
    }
    with warehouse.change() as change:
        missing_files = find_unloaded_files(
            downloads.paths().filter(is_station_file(path)), change.read(OBSERVATIONS)
        )
        lines = downloads.lines_of_files(materialize(missing_files.select(path)))
        raw, rejected_lines = cleaning.split_valid_and_rejected(
            materialize(station_files.validate_lines(lines, "file_path"))
        )
        write_result = change.append(
            OBSERVATIONS,
            with_load_metadata(
                OBSERVATIONS, cleaning.validate_reports(raw, rules=rules)
            ),
        )
        append_idempotently(change, REJECTED_LINES, rejected_lines)
        append_idempotently(change, REJECTED_OBSERVATIONS, write_result.rejects)
    return write_result.rows


def upsert_observations(warehouse: Warehouse, raw: DataFrame) -> DataFrame:
    """Upsert late-arriving and corrected raw reports by natural key, rewriting only the affected month partitions.

    The latest version of each incoming key replaces all existing rows with that key. Returns the full table with each
    row's `action`: inserted, updated or kept.
    """
    reports, rejects = cleaning.split_valid_and_rejected(
        materialize(cleaning.validate_reports(raw, "landed_at"))
    )
    months = get_affected_partitions(OBSERVATIONS, reports.dropna(subset="station"))
    with warehouse.change() as change:
        existing = change.read(OBSERVATIONS, months)
        upserts = materialize(
            versions.classify_upserts(reports, existing).drop("landed_at")
        )
        updated_keys = upserts.filter("action = 'updated'").select(*REPORT_KEY)
        unchanged = join_lookup(
            existing, updated_keys, REPORT_KEY, "left_anti", null_safe=True
        ).withColumn("action", lit("kept"))
        unaffected_rows = change.read_without(OBSERVATIONS, months).withColumn(
            "action", lit("kept")
        )
        append_idempotently(change, REJECTED_OBSERVATIONS, rejects)
        write_result = change.replace(
            OBSERVATIONS,
            unchanged.unionByName(with_load_metadata(OBSERVATIONS, upserts)),
            months,
        )
    log.info("merged reports into %d months", len(months))
    return unaffected_rows.unionByName(write_result.rows)


def dedupe_observations(warehouse: Warehouse) -> DataFrame:
    """Deduplicate by natural key, keeping the last loaded row and moving the rest to `superseded_observations`.

    Only month partitions with duplicates are rewritten. Returns the full table with `n_versions` and `conflicting`.
    """
    with warehouse.change() as change:
        duplicate_keys = materialize(
            versions.find_duplicate_keys(change.read(OBSERVATIONS))
        )
        months = get_affected_partitions(OBSERVATIONS, duplicate_keys)
        unaffected_rows = change.read_without(OBSERVATIONS, months).withColumn(
            "n_versions", lit(1)
        )
        flagged_rows = versions.flag_superseded(
            change.read(OBSERVATIONS, months), duplicate_keys
        )
        write_result = change.replace(OBSERVATIONS, flagged_rows, months)
        change.append(SUPERSEDED_OBSERVATIONS, write_result.rejects)
    log.info("removed repeats from %d months", len(months))
    return versions.with_conflict_flag(
        unaffected_rows.unionByName(write_result.rows), write_result.rejects
    )


def compact(warehouse: Warehouse, table: Table, max_folders: int = 8) -> list[int]:
    """Compact and return the partitions that appends have fragmented across more than `max_folders` folders."""
    with warehouse.change() as change:
        fragmented = [
            part
            for part in change.partitions(table)
            if len(change.folders(table, [part])) > max_folders
        ]
        if fragmented:
            partitions = fragmented if table.partitioning else None
            change.replace(table, change.read(table, partitions), partitions)
    log.info("compacted %d partitions of %s", len(fragmented), table.name)
    return fragmented

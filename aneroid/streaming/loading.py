"""Streams that load the warehouse: files into the raw layer, and raw reports into observations.

Reports can arrive arbitrarily late, so no watermark could safely evict state. Instead of keeping all history in a
state store, each batch is deduplicated against the stored rows in its time range.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from aneroid.operators.joins import join_lookup, join_null_safe
from aneroid.schemas import REPORT_KEY
from aneroid.scratch import materialize
from aneroid.sources.downloads import Downloads
from aneroid.streaming.runner import start_stream
from aneroid.transforms import cleaning, station_files, versions
from aneroid.warehouse import Change, Warehouse
from aneroid.warehouse.edits import with_load_metadata, read_time_range, upsert
from aneroid.warehouse.tables import (
    NEWEST_OBSERVATIONS,
    OBSERVATIONS,
    RAW_OBSERVATIONS,
    REJECTED_LINES,
    REJECTED_OBSERVATIONS,
)


def ingest_files(
    downloads: Downloads,
    warehouse: Warehouse,
    every: str | None = None,
    files_per_batch: int | None = None,
    load: bool = False,
) -> StreamingQuery:
    """Append the records of each new station file to the raw layer and quarantine its invalid lines.

    With `load`, the same commit also loads the records into observations, as `append_distinct` does. Each path is
    processed only once, so use `jobs.ingest.ingest_year` for re-downloaded files.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        written = change.append(
            RAW_OBSERVATIONS,
            station_files.validate_lines(downloads.lines_of_batch(batch_df)),
        )
        change.append(REJECTED_LINES, written.rejects)
        if load:
            _append_new_reports(change, written.rows)

    return start_stream(
        "ingest_files",
        downloads.watch(files_per_batch),
        warehouse,
        process_batch,
        every,
    )


def append_distinct(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Clean and deduplicate a stream of raw reports, appending new ones to the observations table."""
    return start_stream("append_distinct", raw, warehouse, _append_new_reports, every)


def keep_newest(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert each report's latest version by `landed_at` into `newest_observations`, regardless of read order."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        latest_df = versions.get_latest_versions(
            _clean_and_quarantine(change, batch_df, "landed_at")
        )
        if change.has(NEWEST_OBSERVATIONS):
            incoming_df = materialize(latest_df)
            stored_df = read_time_range(change, NEWEST_OBSERVATIONS, incoming_df)
            matched_df = materialize(
                join_null_safe(stored_df, incoming_df, REPORT_KEY, "left_semi")
            )
            latest_df = (
                versions.get_latest_versions(matched_df.unionByName(incoming_df))
                .select(*matched_df.columns)
                .subtract(matched_df)
            )
        upsert(change, NEWEST_OBSERVATIONS, latest_df, REPORT_KEY)

    return start_stream("keep_newest", raw, warehouse, process_batch, every)


def _append_new_reports(change: Change, raw: DataFrame) -> None:
    reports = _clean_and_quarantine(change, raw)
    new_reports = versions.find_new_reports(
        reports, _read_matching_observations(change, reports)
    )
    change.append(OBSERVATIONS, with_load_metadata(OBSERVATIONS, new_reports))


def _clean_and_quarantine(
    change: Change, batch_df: DataFrame, *extra_columns: str
) -> DataFrame:
    valid_df, rejected_df = cleaning.split_valid_and_rejected(
        materialize(cleaning.validate_reports(batch_df, *extra_columns))
    )
    change.append(REJECTED_OBSERVATIONS, rejected_df)
    return valid_df


def _read_matching_observations(change: Change, reports: DataFrame) -> DataFrame:
    """Read the observations that match a report on station and time. Small batches avoid shuffling them."""
    if not change.has(OBSERVATIONS):
        return reports.limit(0)
    keys_df = materialize(reports.select("station", "obs_date").distinct())
    stored_df = read_time_range(change, OBSERVATIONS, keys_df)
    return join_lookup(stored_df, keys_df, keys_df.columns, "left_semi", null_safe=True)

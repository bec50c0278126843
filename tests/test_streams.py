"""Tests that streaming results match a single batch run, regardless of batching, arrival order and restarts."""

import pytest
from pyspark.sql.functions import input_file_name

from aneroid.operators.skew import TASK_ROWS_SETTING
from aneroid.plans.inputs import Inputs
from aneroid.schemas import RAW_COLUMNS, REPORT_COLUMNS
from aneroid.sources.downloads import CsvFolder
from aneroid.sources.streams import parquet_stream
from aneroid.streaming import alerts, loading, monitors, runner
from aneroid.streaming.runner import start_stream
from aneroid.warehouse import tables
from aneroid.warehouse.edits import upsert
from tests.awkward import make_edge_case_files, make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    make_observation,
    get_physical_plan,
    make_raw_report,
    collect_sorted_rows,
    overwrite_table,
    write_files,
    write_parquet,
)

RAW = tables.RAW_OBSERVATIONS
CLEAN = tables.OBSERVATIONS


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that writes rows to a new landing file and runs a streaming job on all available files."""
    landing_dir = tmp_path / "landing"

    def write_and_run(job, table, rows):
        write_parquet(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet", table, rows
        )
        job(
            parquet_stream(spark, str(landing_dir), table.schema, files_per_batch=1),
            warehouse,
        ).awaitTermination()

    return write_and_run


@pytest.fixture
def feed_roughly(feed, stopped_before_commit):
    """Return a function that streams an edge-case table in three out-of-order batches, failing the second once."""

    def run_with_restart(job, table):
        rows = make_edge_case_tables()[table.name]
        feed(job, table, rows[0::3])
        with stopped_before_commit():
            feed(job, table, rows[1::3])
        feed(job, table, rows[2::3])

    return run_with_restart


@pytest.mark.parametrize(
    ("name", "job", "source", "result"),
    [
        (
            "stream_upsert_observations",
            loading.keep_newest,
            RAW,
            tables.NEWEST_OBSERVATIONS,
        ),
        ("stream_pressure_alerts", alerts.pressure_alerts, RAW, tables.PRESSURE_ALERTS),
        ("stream_late_periods", monitors.late_periods, RAW, tables.LATE_PERIODS),
        (
            "stream_latest_conditions",
            monitors.latest_conditions,
            CLEAN,
            tables.LATEST_CONDITIONS,
        ),
        (
            "stream_station_uptime",
            monitors.station_sessions,
            CLEAN,
            tables.STATION_SESSIONS,
        ),
    ],
    ids=["newest", "alerts", "late periods", "conditions", "sessions"],
)
def test_batches_and_restarts_do_not_change_the_result(
    feed_roughly, warehouse, awkward_dir, name, job, source, result
):
    feed_roughly(job, source)
    assert_matches_sql(warehouse.read(result), name, awkward_dir)


def test_region_hours_counts_distinct_stations_across_batches(
    spark, feed_roughly, warehouse, awkward_dir
):
    regions_df = Inputs(spark, awkward_dir).station_regions
    feed_roughly(
        lambda df, target: monitors.region_hours(df, regions_df, target), CLEAN
    )
    assert_matches_sql(
        warehouse.read(tables.REGION_HOURS), "stream_region_hourly", awkward_dir
    )


def test_region_hours_processes_backlog_without_shuffling_stored_station_hours(
    spark, feed, warehouse, awkward_dir, as_for_large_data, setting, monkeypatch
):
    def upsert_and_capture_plan(txn, table, updates_df, key):
        plans.append(get_physical_plan(updates_df))
        upsert(txn, table, updates_df, key)

    plans = []
    regions_df = Inputs(spark, awkward_dir).station_regions
    monkeypatch.setattr(monitors, "upsert", upsert_and_capture_plan)
    setting(TASK_ROWS_SETTING, 1)
    feed(
        lambda df, target: monitors.region_hours(df, regions_df, target),
        CLEAN,
        make_edge_case_tables()[CLEAN.name],
    )
    assert [plan.count("Exchange ") for plan in plans] == [1]
    assert_matches_sql(
        warehouse.read(tables.REGION_HOURS), "stream_region_hourly", awkward_dir
    )
    key_files_df = (
        warehouse.read(tables.STATION_HOUR_TOTALS)
        .select("region", "obs_hour", input_file_name())
        .distinct()
    )
    assert key_files_df.count() == warehouse.read(tables.REGION_HOURS).count()


def test_large_batch_updating_existing_hour_counts_station_once(
    spark, feed, warehouse, setting
):
    setting(TASK_ROWS_SETTING, 1)
    regions_df = make_df(
        spark, "station string, region string", [("00000000001", "EAST")]
    )
    may, june, july = (
        [make_observation(1, f"2024-{month:02}-01 0{hour}:10") for hour in (0, 1, 1)]
        for month in (5, 6, 7)
    )
    null_key_rows = [
        make_observation(2, None),
        make_observation(3, "2024-05-01 00:10", station=None),
    ]
    for batch in (null_key_rows, may, june + null_key_rows, may + july):
        feed(
            lambda df, target: monitors.region_hours(df, regions_df, target),
            CLEAN,
            batch,
        )
    hourly_counts = collect_sorted_rows(
        warehouse.read(tables.REGION_HOURS), "obs_hour", "n_readings", "n_stations"
    )
    assert [row[1:] for row in hourly_counts] == [
        (2, 1),
        (4, 1),
        (1, 1),
        (2, 1),
        (1, 1),
        (2, 1),
    ]


def test_new_station_files_are_ingested_exactly_once(
    spark, warehouse, tmp_path, awkward_dir, stopped_before_commit
):
    files = list(make_edge_case_files().items())

    def write_and_ingest(new_files):
        downloads = CsvFolder(
            spark, write_files(tmp_path / "downloads", dict(new_files))
        )
        loading.ingest_files(downloads, warehouse, load=True).awaitTermination()

    write_and_ingest(files[0::3])
    with stopped_before_commit():
        write_and_ingest(files[1::3])
    write_and_ingest(files[2::3])
    assert_matches_sql(
        warehouse.read(RAW).select(*RAW_COLUMNS, "file_year"),
        "stream_ingest_files",
        awkward_dir,
    )
    assert_matches_sql(
        warehouse.read(CLEAN).select(*REPORT_COLUMNS),
        "stream_files_to_observations",
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("job", "result"),
    [
        (monitors.latest_conditions, tables.LATEST_CONDITIONS),
        (monitors.station_sessions, tables.STATION_SESSIONS),
    ],
    ids=["state in Spark", "state in the warehouse"],
)
def test_replaying_committed_batch_is_idempotent(
    feed, warehouse, stopped_after_commit, job, result
):
    with stopped_after_commit():
        feed(job, CLEAN, [make_observation(1, "2024-09-01 00:00")])
    feed(job, CLEAN, [make_observation(2, "2024-09-01 01:00")])
    feed(job, CLEAN, [])
    assert collect_sorted_rows(warehouse.read(result), "n_reports") == [(2,)]


def test_batch_is_retried_after_commit_conflict(feed, warehouse):
    def append_with_concurrent_commit(txn, batch_df):
        txn.append(CLEAN, batch_df)
        if not warehouse.exists():
            overwrite_table(warehouse, CLEAN, [make_observation(1, "2024-08-01")])

    def start_copy_stream(df, target):
        return start_stream("copy", df, target, append_with_concurrent_commit)

    feed(start_copy_stream, CLEAN, [make_observation(2, "2024-09-01")])
    assert collect_sorted_rows(warehouse.read(CLEAN), "id") == [(1,), (2,)]


def test_upsert_rewrites_only_day_partitions_with_newer_versions(feed, warehouse):
    def feed_and_list_folders(*reports):
        feed(loading.keep_newest, RAW, reports)
        return set(warehouse.snapshot().folders(tables.NEWEST_OBSERVATIONS))

    first = feed_and_list_folders(make_raw_report())
    stale_report = make_raw_report(slp="10200", landed_at=at("2024-09-03 02:00"))
    second = feed_and_list_folders(
        make_raw_report(), stale_report, make_raw_report("2024-09-04T00:00:00")
    )
    third = feed_and_list_folders(
        make_raw_report(slp="10000", landed_at=at("2024-09-05"))
    )
    assert first < second and first.isdisjoint(third) and second - first < third
    assert collect_sorted_rows(warehouse.read(tables.NEWEST_OBSERVATIONS), "slp") == [
        (29.53,),
        (29.98,),
    ]


def test_late_report_rewrites_only_year_partition_of_affected_session(feed, warehouse):
    def feed_and_list_folders(*reports):
        feed(monitors.station_sessions, CLEAN, reports)
        return set(warehouse.snapshot().folders(tables.STATION_SESSIONS))

    initial_folders = feed_and_list_folders(
        *[make_observation(year, f"{year}-06-01") for year in range(2021, 2025)]
    )
    assert initial_folders < feed_and_list_folders(
        make_observation(1, "2021-06-01", station="new")
    )
    (rewritten_folder,) = initial_folders - feed_and_list_folders(
        make_observation(2, "2022-06-01 01:00")
    )
    assert rewritten_folder.endswith("year=2022")


def test_compaction_limits_folder_count_and_skips_large_folder(
    feed, warehouse, monkeypatch
):
    def start_copy_stream(df, target):
        return start_stream(
            "copy", df, target, lambda txn, batch_df: txn.append(CLEAN, batch_df)
        )

    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_PARTITION", 3)
    overwrite_table(
        warehouse,
        CLEAN,
        [make_observation(-i, "2024-09-01", slp=i / 7) for i in range(1, 20_001)],
    )
    (large_folder,) = warehouse.snapshot().folders(CLEAN)
    for i in range(7):
        feed(start_copy_stream, CLEAN, [make_observation(i, "2024-09-02")])
        assert (
            large_folder in warehouse.snapshot().folders(CLEAN)
            and len(warehouse.snapshot().folders(CLEAN)) <= 3
        )
    assert collect_sorted_rows(warehouse.read(CLEAN), "id") == list(
        zip(range(-20_000, 7))
    )


def test_late_report_merges_sessions_across_year_boundary(feed, warehouse):
    feed(
        monitors.station_sessions,
        CLEAN,
        [
            make_observation(1, "2023-12-31 22:00"),
            make_observation(2, "2024-01-01 02:00"),
        ],
    )
    assert warehouse.read(tables.STATION_SESSIONS).count() == 2
    feed(monitors.station_sessions, CLEAN, [make_observation(3, "2024-01-01 01:00")])
    sessions = collect_sorted_rows(
        warehouse.read(tables.STATION_SESSIONS),
        "session_start",
        "session_end",
        "n_reports",
    )
    assert sessions == [(at("2023-12-31 22:00"), at("2024-01-01 02:00"), 3)]


def test_alert_is_raised_immediately_and_backdated_by_late_reports(feed, warehouse):
    def make_report(time, slp, landed_at="2024-09-01 01:00"):
        return make_raw_report(f"2024-{time}:00:00", slp=slp, landed_at=at(landed_at))

    too_late = make_report("08-31T19", "10150", landed_at="2024-09-01 01:01")
    feed(
        alerts.pressure_alerts,
        RAW,
        [make_report("08-31T21", "10150"), make_report("09-01T00", "10100"), too_late],
    )
    assert collect_sorted_rows(warehouse.read(tables.PRESSURE_ALERTS), "obs_hour") == [
        (at("2024-09-01 00:00"),)
    ]
    assert collect_sorted_rows(
        warehouse.read(tables.TOO_LATE_FOR_ALERTS), "obs_date"
    ) == [(at("2024-08-31 19:00"),)]

    feed(
        alerts.pressure_alerts,
        RAW,
        [make_report("08-31T20", "10150"), make_report("08-31T23", "10110")],
    )
    assert collect_sorted_rows(warehouse.read(tables.PRESSURE_ALERTS), "obs_hour") == [
        (at("2024-08-31 23:00"),)
    ]

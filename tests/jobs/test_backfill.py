"""Test that interrupted backfills and rebuilds resume without repeating completed work."""

import pytest

from aneroid.jobs.backfill import backfill, rebuild
from aneroid.sources.downloads import CsvFolder
from aneroid.warehouse.tables import (
    BARO_IMPACT,
    LOCATIONS,
    OBSERVATIONS,
    REGION_LINES,
    REGIONS,
    STATION_HISTORY,
)
from tests.support import (
    CSV_HEADER,
    STATION_HISTORY_ROW,
    csv_line,
    make_df,
    make_raw_report,
    collect_sorted_rows,
    write_files,
)


def make_year_file(year, n_reports):
    return {
        f"{year}/a.csv": [
            CSV_HEADER,
            *[
                csv_line(make_raw_report(f"{year}-1-1T{hour}:0:0"))
                for hour in range(n_reports)
            ],
        ]
    }


@pytest.fixture
def download(spark, tmp_path):
    return lambda files: CsvFolder(spark, write_files(tmp_path / "downloads", files))


def test_backfill_skips_completed_years_on_restart_but_not_on_new_run(
    warehouse, download, stopped_before_commit
):
    with stopped_before_commit(2):
        backfill(warehouse, download(make_year_file(2023, 1) | make_year_file(2024, 2)))
    assert warehouse.read(OBSERVATIONS).count() == 1

    downloads = download(make_year_file(2023, 5))
    assert backfill(warehouse, downloads) == {2023: 1, 2024: 2}
    assert warehouse.read(OBSERVATIONS).count() == 3

    assert backfill(warehouse, downloads, run="again") == {2023: 5, 2024: 2}
    assert warehouse.read(OBSERVATIONS).count() == 7


def test_rebuild_resumes_from_first_incomplete_stage(
    spark, warehouse, download, stopped_before_commit
):
    reference_dfs = make_df(spark, STATION_HISTORY, [STATION_HISTORY_ROW]), make_df(
        spark, REGION_LINES, [(1, "AA,NORTH,COAST,T1")]
    )
    downloads = download(make_year_file(2024, 2))
    with stopped_before_commit(5):
        rebuild(warehouse, downloads, *reference_dfs)
    partial_snapshot = warehouse.snapshot()
    assert partial_snapshot.has(LOCATIONS) and not partial_snapshot.has(REGIONS)

    rebuild(warehouse, downloads, *reference_dfs)
    assert all(
        warehouse.snapshot().folders(table) == partial_snapshot.folders(table)
        for table in (OBSERVATIONS, LOCATIONS)
    )
    assert collect_sorted_rows(warehouse.read(BARO_IMPACT), "region", "rdg_hour") == [
        ("NORTH", 0),
        ("NORTH", 1),
    ]

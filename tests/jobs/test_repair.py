"""Test the repair jobs for the observations table. The malformed input is synthetic."""

import pytest

from aneroid.analysis import deliveries
from aneroid.jobs.audits import audit_missing_loads, reconcile_load_counts
from aneroid.jobs.repair import (
    dedupe_observations,
    load_missing_files,
    upsert_observations,
)
from aneroid.sources.downloads import CsvFolder, LineTable
from aneroid.warehouse.tables import (
    OBSERVATIONS,
    RAW_OBSERVATIONS,
    REJECTED_LINES,
    REJECTED_OBSERVATIONS,
    SUPERSEDED_OBSERVATIONS,
)
from tests.support import (
    CSV_HEADER,
    at,
    csv_line,
    make_df,
    make_observation,
    get_physical_plan,
    make_raw_report,
    collect_sorted_rows,
    overwrite_table,
    write_files,
)


def test_loads_only_missing_files_exactly_once(
    spark, warehouse, tmp_path, stopped_before_commit
):
    overwrite_table(
        warehouse, OBSERVATIONS, [make_observation(1, "2024-01-01", station="old")]
    )
    reports = [
        make_raw_report(station="new"),
        make_raw_report(station="other"),
        make_raw_report("2023-1-1T0:0:0", station="new"),
    ]
    files = {
        "2024/old.csv": [CSV_HEADER, csv_line(make_raw_report(station="old")), "cut"],
        "2024/new.csv": [CSV_HEADER, *map(csv_line, reports), "cut"],
    }
    downloads = CsvFolder(spark, write_files(tmp_path / "downloads", files))
    with stopped_before_commit():
        load_missing_files(warehouse, downloads)
    assert collect_sorted_rows(audit_missing_loads(warehouse, downloads)) == [
        ("2024/new.csv", "2024", "new", 1)
    ]

    assert collect_sorted_rows(load_missing_files(warehouse, downloads), "station") == [
        ("new",)
    ]
    assert collect_sorted_rows(load_missing_files(warehouse, downloads)) == []
    assert collect_sorted_rows(warehouse.read(OBSERVATIONS), "station") == [
        ("new",),
        ("old",),
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED_LINES), "file_path") == [
        ("2024/new.csv",)
    ]
    assert collect_sorted_rows(warehouse.read(REJECTED_OBSERVATIONS), "reason") == [
        ("other_station",),
        ("other_year",),
    ]


@pytest.mark.parametrize("n_wanted", [0, 3, 1_500])
def test_line_table_pushes_down_path_filter_for_any_file_count(
    spark, tmp_path, setting, n_wanted
):
    setting("spark.sql.maxMetadataStringLength", 100_000)
    path = str(tmp_path / "lines.parquet")
    file_path_expr = "format_string('2024/%04d.csv', id) AS file_path"
    spark.range(3_000).selectExpr(
        file_path_expr, "id AS line_no", "'text' AS line_text"
    ).write.parquet(path)
    lines_df = LineTable(spark, path).lines_of_files(
        spark.range(0, 2 * n_wanted, 2).selectExpr(file_path_expr)
    )
    assert collect_sorted_rows(lines_df, "line_no") == list(
        zip(range(0, 2 * n_wanted, 2))
    )
    assert (
        "GreaterThanOrEqual(file_path,2024/0000.csv)" in get_physical_plan(lines_df)
    ) == (n_wanted > 0)


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    existing_rows = [
        make_observation(1, "2024-08-01"),
        make_observation(2, "2024-09-01"),
    ]
    existing_rows += [
        make_observation(row_id, "2024-09-03 01:53", source=None) for row_id in (3, 4)
    ]
    overwrite_table(warehouse, OBSERVATIONS, existing_rows)
    august_folders = warehouse.snapshot().folders(OBSERVATIONS, [202408])
    correction = make_raw_report(source=None, slp="10000,1", landed_at=at("2024-09-04"))
    reports = [
        make_raw_report(source=None),
        correction,
        make_raw_report(source="4"),
        make_raw_report(source=None, slp="?"),
    ]
    raw_df = make_df(spark, RAW_OBSERVATIONS, reports)

    actions = collect_sorted_rows(
        upsert_observations(warehouse, raw_df), "slp", "action"
    )
    assert actions == [
        (29.53, "updated"),
        (29.98, "inserted"),
        (30.0, "kept"),
        (30.0, "kept"),
    ]
    upsert_observations(warehouse, raw_df)
    assert collect_sorted_rows(warehouse.read(OBSERVATIONS), "slp") == [
        (29.53,),
        (29.98,),
        (30.0,),
        (30.0,),
    ]
    assert collect_sorted_rows(warehouse.read(OBSERVATIONS), "id")[:2] == [(1,), (2,)]
    assert collect_sorted_rows(warehouse.read(REJECTED_OBSERVATIONS), "reason") == [
        ("slp",)
    ]
    assert warehouse.snapshot().folders(OBSERVATIONS, [202408]) == august_folders


def test_deduplication_archives_all_superseded_versions(warehouse):
    rows = [
        make_observation(1, "2024-09-01", tmp=None),
        make_observation(2, "2024-09-01"),
        make_observation(3, "2024-08-01"),
    ]
    overwrite_table(
        warehouse,
        OBSERVATIONS,
        [*rows, make_observation(4, None), make_observation(5, None)],
    )

    deduplicated_rows = collect_sorted_rows(
        dedupe_observations(warehouse), "id", "n_versions", "conflicting"
    )
    assert deduplicated_rows == [
        (2, 2, True),
        (3, 1, False),
        (4, 1, False),
        (5, 1, False),
    ]
    dedupe_observations(warehouse)
    assert collect_sorted_rows(
        warehouse.read(SUPERSEDED_OBSERVATIONS), "id", "superseded_by"
    ) == [(1, 2)]
    assert collect_sorted_rows(warehouse.read(OBSERVATIONS, [202409]), "id") == [(2,)]


def test_audits_and_loads_include_empty_and_hidden_files(spark, warehouse, tmp_path):
    files = {
        f"2024/{station}.csv": [CSV_HEADER, csv_line(make_raw_report(station=station))]
        for station in ("[a]*", "_x")
    }
    files |= {"2024/EMPTY.csv": [], "2022/E.csv": [], "_notes/.old": ["note"]}
    downloads = CsvFolder(spark, write_files(tmp_path / "downloads", files))
    overwrite_table(warehouse, OBSERVATIONS, [])

    assert downloads.years() == [2022, 2024]
    assert collect_sorted_rows(
        deliveries.manifest(downloads.paths()), "file_path"
    ) == sorted(zip(files))
    assert collect_sorted_rows(
        audit_missing_loads(warehouse, downloads), "station"
    ) == [("E",), ("EMPTY",), ("[a]*",), ("_x",)]
    counts = collect_sorted_rows(
        deliveries.record_counts(downloads, 2024),
        "file_path",
        "matching_lines",
        "total_files",
    )
    assert counts == [
        ("2024/EMPTY.csv", 0, 3),
        ("2024/[a]*.csv", 1, 3),
        ("2024/_x.csv", 1, 3),
    ]
    assert collect_sorted_rows(load_missing_files(warehouse, downloads), "station") == [
        ("[a]*",),
        ("_x",),
    ]
    reconciled = collect_sorted_rows(
        reconcile_load_counts(warehouse, downloads),
        "station",
        "typed_lines",
        "table_rows",
    )
    assert reconciled == [("E", 0, 0), ("EMPTY", 0, 0), ("[a]*", 1, 1), ("_x", 1, 1)]

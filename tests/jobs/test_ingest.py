"""Test ingestion of CSV files from disk into the raw layer. The malformed lines and error page are synthetic."""

import pytest

from aneroid.analysis import deliveries
from aneroid.jobs.ingest import ingest_year, validate_raw
from aneroid.schemas import RAW_COLUMNS, SchemaMismatch
from aneroid.sources.downloads import CsvFolder
from aneroid.warehouse.tables import RAW_OBSERVATIONS, REJECTED_LINES
from tests.awkward import make_edge_case_files
from tests.support import (
    CSV_HEADER,
    assert_matches_sql,
    csv_line,
    make_df,
    make_raw_report,
    collect_sorted_rows,
    write_files,
)

VALID_LINE = csv_line(make_raw_report())


@pytest.fixture
def download(spark, tmp_path):
    """Return a factory that writes files and returns their CsvFolder, using a folder name that needs escaping."""
    return lambda files: CsvFolder(spark, write_files(tmp_path / "down loads+é", files))


def test_each_file_is_parsed_with_its_own_header(warehouse, download):
    reordered_csv = [
        '"TMP",NAME,STATION,DATE',
        '"+0010,1","A ""B"", C",007,2024-01-01T00:00:00',
    ]
    ingest_year(
        warehouse,
        download({"2024/a.csv": [CSV_HEADER, VALID_LINE], "2024/b.csv": reordered_csv}),
        2024,
    )
    assert collect_sorted_rows(
        warehouse.read(RAW_OBSERVATIONS), "station", "tmp", "aa1", "file_year"
    ) == [
        ("00000000001", "+0150,1", "01,0025,9,5", 2024),
        ("007", "+0010,1", None, 2024),
    ]


def test_handles_byte_order_mark_and_crlf_line_endings(warehouse, download):
    ingest_year(
        warehouse,
        download({"2024/a.csv": [f"\ufeff{CSV_HEADER}\r", f"{VALID_LINE}\r"]}),
        2024,
    )
    assert collect_sorted_rows(warehouse.read(RAW_OBSERVATIONS), "station", "aa1") == [
        ("00000000001", "01,0025,9,5")
    ]


@pytest.mark.parametrize("count", [1, 1_001])
def test_opens_only_requested_files(spark, tmp_path, count):
    requested_paths = [f"2024/{i:04d}.csv" for i in range(count)]
    downloads = CsvFolder(
        spark,
        write_files(
            tmp_path, dict.fromkeys([*requested_paths, "2024/other.csv"], [CSV_HEADER])
        ),
    )
    lines_df = downloads.lines_of_files(
        make_df(spark, "file_path string", zip(requested_paths))
    )
    (tmp_path / "2024" / "other.csv").unlink()
    assert collect_sorted_rows(lines_df, "file_path") == list(zip(requested_paths))


def test_malformed_lines_and_files_are_quarantined_with_file_path(warehouse, download):
    files = {
        "2024/a.csv": [
            CSV_HEADER,
            VALID_LINE,
            "",
            CSV_HEADER,
            VALID_LINE[:-1],
            VALID_LINE + ",x",
        ],
        "2024/b.csv": ["<html>"],
    }
    ingest_year(warehouse, download(files), 2024)
    assert warehouse.read(RAW_OBSERVATIONS).count() == 1
    assert collect_sorted_rows(
        warehouse.read(REJECTED_LINES, [2024]), "file_path", "line_text", "reason"
    ) == [
        ("2024/a.csv", VALID_LINE[:-1], "unclosed_quote"),
        ("2024/a.csv", VALID_LINE + ",x", "field_count"),
        ("2024/b.csv", "<html>", "header"),
    ]


def test_files_split_across_partitions_keep_their_header(
    warehouse, download, setting, awkward_dir
):
    setting("spark.sql.files.maxPartitionBytes", 16_384)
    downloads = download(make_edge_case_files())
    ingest_year(warehouse, downloads, 2024)
    assert_matches_sql(
        warehouse.read(RAW_OBSERVATIONS).select(*RAW_COLUMNS),
        "ingest_year",
        awkward_dir,
    )
    assert_matches_sql(
        deliveries.audit_headers(downloads.lines()), "file_header_audit", awkward_dir
    )
    assert_matches_sql(
        deliveries.record_counts(downloads, 2024), "audit_record_counts", awkward_dir
    )
    assert_matches_sql(
        deliveries.manifest(downloads.paths()), "file_manifest", awkward_dir
    )


def test_handles_skewed_file_sizes_without_broadcasting_headers(
    warehouse, download, as_for_large_data
):
    ingest_year(
        warehouse,
        download(
            {
                "2024/hot.csv": [CSV_HEADER] + [VALID_LINE] * 3000,
                "2024/a.csv": [CSV_HEADER, VALID_LINE],
            }
        ),
        2024,
    )
    assert (
        collect_sorted_rows(warehouse.read(RAW_OBSERVATIONS), "slp")
        == [("10154,1",)] * 3001
    )


def test_atomically_overwrites_only_target_year(
    warehouse, download, stopped_before_commit
):
    downloads = download(
        {
            "2023/a.csv": [CSV_HEADER, VALID_LINE],
            "2024/a.csv": [CSV_HEADER, VALID_LINE, "cut"],
        }
    )
    for year in (2022, 2023, 2024):
        ingest_year(warehouse, downloads, year)

    download({"2024/a.csv": [CSV_HEADER, VALID_LINE, VALID_LINE]})
    with stopped_before_commit():
        ingest_year(warehouse, downloads, 2024)
    assert collect_sorted_rows(warehouse.read(RAW_OBSERVATIONS), "file_year") == [
        (2023,),
        (2024,),
    ]

    ingest_year(warehouse, downloads, 2024)
    assert collect_sorted_rows(warehouse.read(RAW_OBSERVATIONS), "file_year") == [
        (2023,),
        (2024,),
        (2024,),
    ]
    assert warehouse.read(REJECTED_LINES).count() == 0


def test_raw_layer_with_inferred_schema_fails_validation(spark, warehouse, tmp_path):
    inferred_df = make_df(spark, "station long, file_year int", [(1, 2024)])
    inferred_df.write.parquet(str(tmp_path / "raw"))
    with warehouse.change() as transaction:
        transaction.adopt(RAW_OBSERVATIONS, str(tmp_path / "raw"))
    with pytest.raises(
        SchemaMismatch, match="station is bigint, not string; obs_date is absent"
    ):
        validate_raw(warehouse.snapshot())

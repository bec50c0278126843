"""End-to-end CLI tests, from source files to query results, using a synthetic station and reports."""

import pytest

from aneroid import cli
from aneroid.plans.catalog import PLANS
from aneroid.warehouse import tables
from tests.support import (
    CSV_HEADER,
    STATION_HISTORY_ROW,
    csv_line,
    make_observation,
    make_raw_report,
    collect_sorted_rows,
    overwrite_table,
    write_files,
    write_parquet,
)

STATION = "00000000001"
REPORTS = [
    make_raw_report(f"2024-09-03T0{hour}:53:00", slp=f"{10150 - 10 * hour},1")
    for hour in range(4)
]
SOURCE_FILES = {
    f"downloads/2024/{STATION}.csv": [CSV_HEADER, *map(csv_line, REPORTS)],
    "stations.csv": [
        ",".join(f'"{field}"' for field in row)
        for row in (STATION_HISTORY_ROW, STATION_HISTORY_ROW.values())
    ],
    "regions.csv": ["AA,NORTH,COAST,T1"],
    "zones.tsv": [
        "ABBREVIATION\tTIME_ZONE_NAME\tUTC_OFFSET",
        "T1\tFIRST TIME\tUTC - 6",
    ],
}


@pytest.fixture
def aneroid(spark, monkeypatch, tmp_path, capsys):
    """Return a function that runs a CLI command in the test Spark session and returns stdout with spaces removed.

    An `@` in the command expands to the test's temporary directory, which contains the source files.
    """
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    write_files(tmp_path, SOURCE_FILES)

    def run_cli(command, *extra_args):
        cli.main(
            [
                *[arg.replace("@", f"{tmp_path}/") for arg in command.split()],
                *extra_args,
            ]
        )
        return capsys.readouterr().out.replace(" ", "").strip()

    return run_cli


def test_builds_validates_and_queries_warehouse(spark, aneroid, tmp_path):
    assert f"|2024/{STATION}.csv|1|4|4|1|4|" in aneroid("count-records @downloads 2024")
    aneroid("ingest-year @warehouse @downloads 2024")
    assert "|2024|4|0|0|0|4|true|" in aneroid("validate-year @warehouse 2024")
    assert f"|{STATION}|9|0|4|0|0|4|" in aneroid("preview-period @warehouse 2024-09")
    aneroid("refresh-period @warehouse 2024-09 --strict")
    aneroid("build-locations @warehouse @stations.csv --keep-history")
    aneroid("build-regions @warehouse @regions.csv")
    aneroid("build-time-zones @warehouse @zones.tsv")
    aneroid(f"build-impact @warehouse {STATION}")
    query = """
        SELECT station_name, rdg_hour, slp_3hr_diff, utc_offset
        FROM obs_baro_impact JOIN regions USING (state) JOIN time_zones ON abbreviation = tz_abbreviation
        WHERE slp_3hr_diff < 0"""
    aneroid("sql --output @answer @warehouse", query)
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("ONE", 3, -0.09, -6)
    ]
    assert "|match|" in aneroid("reconcile @warehouse @downloads")
    assert f"|{STATION}|9|4|4|4|0|0|" in aneroid(
        "run preview_year_refresh @warehouse --year 2024"
    )


def test_builds_derived_tables_and_exports_after_rebuild(spark, aneroid, warehouse):
    aneroid("rebuild @warehouse @downloads @stations.csv @regions.csv")
    aneroid("build-network-impact @warehouse")
    assert "|-0.09|" in aneroid(f"station-impact @warehouse {STATION} --network")
    aneroid("update-changes @warehouse --since 2024")
    assert warehouse.read(tables.PRESSURE_CHANGES).count() == 4
    aneroid("build-hourly @warehouse")
    assert warehouse.read(tables.HOURLY_WEATHER).count() == 4
    assert "|2024|9|4|1|4|" in aneroid("update-sketches @warehouse --period 2024-09")
    assert aneroid("sample-readings @warehouse --size 2").count(STATION) == 2
    for command in ("export-year", "process-year"):
        assert spark.read.parquet(aneroid(f"{command} @warehouse 2024")).count() == 4


@pytest.mark.parametrize(
    ("line", "result", "n_rows"),
    [
        ("watch-downloads @warehouse @downloads --load", tables.OBSERVATIONS, 4),
        ("watch-reports @warehouse alerts @reports", tables.PRESSURE_ALERTS, 1),
        ("watch-observations @warehouse regions @observations", tables.REGION_HOURS, 1),
    ],
    ids=["downloads", "reports", "observations"],
)
def test_watch_commands_exit_after_processing_available_data(
    aneroid, warehouse, tmp_path, line, result, n_rows
):
    write_parquet(tmp_path / "reports" / "0.parquet", tables.RAW_OBSERVATIONS, REPORTS)
    write_parquet(
        tmp_path / "observations" / "0.parquet",
        tables.OBSERVATIONS,
        [make_observation(1, "2024-09-01")],
    )
    overwrite_table(warehouse, tables.LOCATIONS, [{"station": STATION, "state": "AA"}])
    overwrite_table(warehouse, tables.REGIONS, [(1, "AA", "NORTH")])
    aneroid(line)
    assert warehouse.read(result).count() == n_rows


def test_every_plan_is_listed(aneroid):
    assert all(
        line.startswith(name)
        for line, name in zip(aneroid("plans").splitlines(), PLANS, strict=True)
    )


@pytest.mark.parametrize(
    "line",
    [
        "refresh-period @warehouse 2024-13",
        "refresh-period @warehouse 2024",
        "ingest-year @warehouse @no_such_folder 2024",
        "ingest-year @warehouse @downloads 1999",
        "build-impact @warehouse",
        "export-year @warehouse 2024",
        "--conf no_value plans",
        "compact @warehouse no_such_table",
        "run no_such_plan @warehouse",
        "run wind_rose @warehouse",
        "run wind_rose @warehouse --year 2024",
        "publish-period @warehouse 2024",
        "watch-reports @warehouse no_such_job @downloads",
    ],
)
def test_invalid_commands_exit_with_error_and_create_no_warehouse(
    aneroid, tmp_path, line
):
    with pytest.raises(SystemExit) as exc_info:
        aneroid(line)
    assert exc_info.value.code
    assert not (tmp_path / "warehouse").exists()

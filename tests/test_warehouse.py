"""Test that warehouse transactions are atomic and never corrupt existing data."""

import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext

from aneroid.jobs.repair import compact
from aneroid.schemas import LONG, SchemaMismatch, schema
from aneroid.warehouse import ConcurrentChange, Table, Warehouse
from aneroid.warehouse.tables import OBSERVATIONS, REGIONS, WATCHED_STATIONS
from tests.support import (
    SimulatedJobFailure,
    make_df,
    make_observation,
    collect_sorted_rows,
    overwrite_table,
    write_parquet,
)

ROWS = [
    make_observation(1, "2024-08-31 23:59:59.999999"),
    make_observation(2, "2024-09-01"),
    make_observation(3, None),
]


def ids(df):
    return [row_id for (row_id,) in collect_sorted_rows(df, "id")]


@pytest.fixture(params=["written", "adopted", "borrowed"])
def filled(request, spark, warehouse, tmp_path):
    """Return a warehouse populated with `ROWS` from a direct write, an existing Parquet file or another warehouse."""
    if request.param == "written":
        overwrite_table(warehouse, OBSERVATIONS, ROWS)
        return warehouse
    with warehouse.change() as txn:
        if request.param == "adopted":
            txn.adopt(
                OBSERVATIONS,
                write_parquet(tmp_path / "given.parquet", OBSERVATIONS, ROWS),
            )
        else:
            source_warehouse = Warehouse(spark, str(tmp_path / "lender"))
            overwrite_table(source_warehouse, OBSERVATIONS, ROWS)
            txn.borrow(OBSERVATIONS, source_warehouse.snapshot())
    return warehouse


def test_partitions_are_read_and_overwritten_independently(spark, filled):
    assert [
        ids(filled.read(OBSERVATIONS, [month])) for month in (202408, 202409, 0, 202410)
    ] == [[1], [2], [3], []]
    with filled.change() as txn:
        txn.replace(
            OBSERVATIONS,
            make_df(spark, OBSERVATIONS, [make_observation(9, "2024-10-05")]),
            [202409, 202410],
        )
    assert ids(filled.read(OBSERVATIONS)) == [1, 3, 9]
    assert ids(filled.read(OBSERVATIONS, [202409])) == []


def test_append_assigns_unique_increasing_ids(spark, filled):
    for _ in range(2):
        existing_ids = ids(filled.read(OBSERVATIONS))
        with filled.change() as txn:
            write_result = txn.append(
                OBSERVATIONS,
                make_df(spark, OBSERVATIONS, [row | {"id": None} for row in ROWS]),
            )
        new_ids = ids(write_result.rows)
        assert len(set(new_ids)) == len(ROWS) and min(new_ids) > max(existing_ids)


def test_overwrite_preserves_existing_files_and_old_snapshots(filled, tmp_path):
    original_contents = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    old_snapshot = filled.snapshot()
    overwrite_table(filled, OBSERVATIONS, [])
    assert ids(filled.read(OBSERVATIONS)) == []
    assert ids(old_snapshot.read(OBSERVATIONS)) == [1, 2, 3]
    assert original_contents == {path: path.read_bytes() for path in original_contents}


def test_copied_warehouse_directory_is_self_contained(spark, warehouse, tmp_path):
    overwrite_table(warehouse, OBSERVATIONS, ROWS)
    copied_df = Warehouse(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "elsewhere"))
    ).read(OBSERVATIONS)
    assert ids(copied_df) == [1, 2, 3]
    assert all("/elsewhere/" in path for path in copied_df.inputFiles())


def test_failed_transaction_rolls_back_all_changes(spark, warehouse):
    overwrite_table(warehouse, OBSERVATIONS, ROWS)
    with pytest.raises(SimulatedJobFailure), warehouse.change() as txn:
        txn.clear(OBSERVATIONS)
        txn.replace(WATCHED_STATIONS, make_df(spark, WATCHED_STATIONS, [("a",)]))
        txn.record("progress", 1)
        assert ids(txn.read(OBSERVATIONS)) == []
        raise SimulatedJobFailure
    snapshot = warehouse.snapshot()
    assert ids(snapshot.read(OBSERVATIONS)) == [1, 2, 3]
    assert not snapshot.has(WATCHED_STATIONS) and snapshot.note("progress") is None


def test_retried_tasks_write_each_row_exactly_once(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")

    table = Table("numbered", schema((("id", "value"), LONG)), serial="id")
    df = spark.range(0, 30_000, numPartitions=2).selectExpr(
        "bigint(null) AS id", "id AS value"
    )
    with warehouse.change() as txn:
        txn.append(table, df.mapInArrow(fail_on_first_attempt, table.schema))
    counts_df = warehouse.read(table).selectExpr(
        "count(*)", "count(DISTINCT id)", "count(DISTINCT value)"
    )
    assert collect_sorted_rows(counts_df) == [(30_000, 30_000, 30_000)]


def test_concurrent_transactions_conflict_only_on_same_table(spark, warehouse):
    with warehouse.change() as txn:
        txn.replace(WATCHED_STATIONS, make_df(spark, WATCHED_STATIONS, [("first",)]))
        overwrite_table(warehouse, REGIONS, [(1, "AA")])
    assert warehouse.snapshot().has(WATCHED_STATIONS) and ids(
        warehouse.read(REGIONS)
    ) == [1]

    with pytest.raises(ConcurrentChange), warehouse.change() as txn:
        txn.append(WATCHED_STATIONS, make_df(spark, WATCHED_STATIONS, [("slow",)]))
        overwrite_table(warehouse, WATCHED_STATIONS, [("quick",)])
    assert collect_sorted_rows(warehouse.read(WATCHED_STATIONS)) == [("quick",)]


def test_single_station_month_is_written_by_multiple_tasks(
    spark, warehouse, as_for_large_data
):
    rows = [make_observation(day, f"2024-09-{day:02d}") for day in range(1, 31)]
    with warehouse.change() as txn:
        write_result = txn.replace(
            OBSERVATIONS, make_df(spark, OBSERVATIONS, rows), [202409]
        )
    assert len(write_result.rows.inputFiles()) > 2


def test_rejects_schema_mismatch_and_rows_outside_target_partitions(spark, warehouse):
    with pytest.raises(
        SchemaMismatch, match="station is int"
    ), warehouse.change() as txn:
        txn.replace(WATCHED_STATIONS, make_df(spark, "station int", [(1,)]))
    with pytest.raises(ValueError, match="202408"), warehouse.change() as txn:
        txn.replace(OBSERVATIONS, make_df(spark, OBSERVATIONS, ROWS[:2]), [202409])
    assert not warehouse.exists()


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse
):
    for row_id in range(3):
        with warehouse.change() as txn:
            txn.append(
                OBSERVATIONS,
                make_df(spark, OBSERVATIONS, [make_observation(row_id, "2024-09-01")]),
            )
    old_folders = warehouse.snapshot().folders(OBSERVATIONS)
    assert warehouse.unused_folders(OBSERVATIONS) == []

    assert compact(warehouse, OBSERVATIONS, max_folders=2) == [202409]
    assert ids(warehouse.read(OBSERVATIONS)) == [0, 1, 2]
    assert len(warehouse.snapshot().folders(OBSERVATIONS)) == 1
    assert warehouse.unused_folders(OBSERVATIONS) == sorted(old_folders)
    assert all(Path(folder.removeprefix("file:")).exists() for folder in old_folders)

"""Test that vacuuming replaced data preserves current rows and data written by other runs."""

from aneroid.jobs.storage import (
    count_current_rows,
    vacuum_replaced_folders,
    count_stored_rows,
)
from aneroid.warehouse import Warehouse
from aneroid.warehouse.tables import OBSERVATIONS, RAW_OBSERVATIONS
from tests.support import make_observation, overwrite_table

ROWS = [
    make_observation(1, "2024-08-15"),
    make_observation(2, "2024-09-15"),
    make_observation(3, None),
]
EXPECTED_COUNTS = [
    ("observations", None, None, 1),
    ("observations", 2024, 8, 1),
    ("observations", 2024, 9, 2),
]


def test_vacuum_lists_but_does_not_delete_folders_from_other_runs(spark, warehouse):
    overwrite_table(warehouse, OBSERVATIONS, ROWS)
    old_snapshot = warehouse.snapshot()
    next_run_warehouse = Warehouse(spark, warehouse.root.path)
    overwrite_table(next_run_warehouse, OBSERVATIONS, ROWS[:1])
    assert vacuum_replaced_folders(next_run_warehouse) == sorted(
        old_snapshot.folders(OBSERVATIONS)
    )
    assert old_snapshot.read(OBSERVATIONS).count() == len(ROWS)

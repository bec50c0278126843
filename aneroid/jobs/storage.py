"""Vacuum data replaced by reloads, and count the rows that remain in storage."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, month, year

from aneroid.warehouse import Table, Warehouse
from aneroid.warehouse.files import read_folders
from aneroid.warehouse.tables import OBSERVATIONS, RAW_OBSERVATIONS

log = logging.getLogger(__name__)

RELOADED_TABLES = (RAW_OBSERVATIONS, OBSERVATIONS)

_PERIOD_KEY = ("table_name", "period_year", "period_month")


def vacuum_replaced_folders(
    warehouse: Warehouse, tables: Sequence[Table] = RELOADED_TABLES
) -> list[str]:
    """Delete table folders that this run wrote and later replaced, and return the remaining unused folders.

    The remaining folders belong to other runs and are left for an operator who can confirm that no job needs them.
    Only folders with no current rows are deleted, so the job is safe to interrupt and rerun. Input files, exports and
    quarantined data are not affected.
    """
    for table in tables:
        warehouse.free(table)
    remaining = [
        folder for table in tables for folder in warehouse.unused_folders(table)
    ]
    if remaining:
        log.info("%d unused folders of other runs remain", len(remaining))
    return remaining


def count_current_rows(warehouse: Warehouse) -> DataFrame:
    """Return the `count` of rows visible to readers in the two reloaded tables, by table and period."""
    return _count_by_period(*map(warehouse.read, RELOADED_TABLES))


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Count rows like `count_current_rows`, but across all files in the table folders, including replaced ones."""

    def read_all_files(table: Table) -> DataFrame:
        table_dir = warehouse.root.child(table.name)
        return read_folders(
            warehouse.spark,
            table,
            [table_dir.path] if table_dir.exists() else [],
            table.schema,
        )

    return _count_by_period(*map(read_all_files, RELOADED_TABLES))


def compare_row_counts(**counts: DataFrame) -> DataFrame:
    """Pivot `count_current_rows` or `count_stored_rows` results into one column per keyword; missing counts are 0."""
    combined = reduce(
        DataFrame.union,
        [df.withColumn("figure", lit(name)) for name, df in counts.items()],
    )
    return (
        combined.groupBy(*_PERIOD_KEY)
        .pivot("figure", list(counts))
        .sum("count")
        .fillna(0, list(counts))
    )


def _count_by_period(raw: DataFrame, observations: DataFrame) -> DataFrame:
    years = raw.select(lit(RAW_OBSERVATIONS.name), "file_year", lit(None).cast("int"))
    months = observations.select(
        lit(OBSERVATIONS.name), year("obs_date"), month("obs_date")
    )
    return years.union(months).toDF(*_PERIOD_KEY).groupBy(*_PERIOD_KEY).count()

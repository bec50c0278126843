"""Audit jobs that persist their results in the warehouse and log summary metrics."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aneroid.analysis import deliveries
from aneroid.sources.downloads import Downloads
from aneroid.warehouse import Warehouse
from aneroid.warehouse.tables import LOAD_COUNTS, MISSING_LOADS, OBSERVATIONS

log = logging.getLogger(__name__)


def audit_missing_loads(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """List downloaded station files with no observations, sorted by year and station, with a `total_missing` count."""
    sort_columns = ["file_year", "station", "file_path"]
    with warehouse.change() as change:
        unloaded_files = deliveries.find_unloaded_files(
            downloads.paths(), change.read(OBSERVATIONS)
        )
        missing_loads = change.replace(
            MISSING_LOADS, unloaded_files.orderBy(*sort_columns)
        ).rows
    total = missing_loads.count()
    log.info(
        "%d station files are not loaded; the list is in %s",
        total,
        *change.folders(MISSING_LOADS)
    )
    return missing_loads.withColumn("total_missing", lit(total).cast("long")).orderBy(
        *sort_columns
    )


def reconcile_load_counts(warehouse: Warehouse, downloads: Downloads) -> DataFrame:
    """Compare each station file's record count with its row count in the table, and log the totals per year."""
    with warehouse.change() as change:
        comparison = deliveries.load_counts(downloads, change.read(OBSERVATIONS))
        counts = change.replace(LOAD_COUNTS, comparison).rows
    for year_totals in sorted(deliveries.yearly_load_totals(counts).collect()):
        log.info(
            "%(obs_year)d: %(matching_lines)d records in %(n_files)d files, %(table_rows)d rows in the table, "
            "a difference of %(difference)d",
            year_totals.asDict(),
        )
    return counts

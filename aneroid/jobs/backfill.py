"""Resumable backfills. Completed stages are checkpointed in the warehouse under the run name and skipped on restart.

To force a full reload, for example after new downloads, use a new run name.
"""

import logging

from pyspark.sql import DataFrame

from aneroid.analysis.impact import TIES_BY_VALUE
from aneroid.jobs.dimensions import build_locations, build_regions
from aneroid.jobs.impact import build_baro_impact
from aneroid.jobs.ingest import stage_year
from aneroid.jobs.refresh import replace_period
from aneroid.periods import Period
from aneroid.sources.downloads import Downloads
from aneroid.warehouse import Warehouse
from aneroid.warehouse.tables import OBSERVATIONS

log = logging.getLogger(__name__)


def backfill(
    warehouse: Warehouse, downloads: Downloads, run: str = "backfill"
) -> dict[int, int]:
    """Ingest and refresh every downloaded year, and return the number of observations loaded per year.

    Each year's raw rows, observations, quarantined rows and checkpoint are committed atomically.
    """
    counts_by_year = {}
    for year in downloads.years():
        with warehouse.change() as change:
            if change.note(f"{run}/{year}") is None:
                stage_year(change, downloads, year)
                change.record(
                    f"{run}/{year}",
                    {"rows": replace_period(change, Period(year)).rows.count()},
                )
        counts_by_year[year] = change.note(f"{run}/{year}")["rows"]
        log.info(
            "%s: %d is loaded with %d observations", run, year, counts_by_year[year]
        )
    if not counts_by_year:
        log.warning("%s: the downloads hold no year to load", run)
        with warehouse.change() as change:
            change.create(OBSERVATIONS)
    return counts_by_year


def rebuild(
    warehouse: Warehouse,
    downloads: Downloads,
    station_list: DataFrame,
    region_lines: DataFrame,
    run: str = "rebuild",
) -> None:
    """Build a warehouse from the source files alone, up to and including `obs_baro_impact` for all stations."""
    stages = {
        "observations": lambda: backfill(warehouse, downloads, run),
        "locations": lambda: build_locations(warehouse, station_list),
        "regions": lambda: build_regions(warehouse, region_lines),
        "baro_impact": lambda: build_baro_impact(warehouse, ties=TIES_BY_VALUE),
    }
    for name, stage in stages.items():
        if not warehouse.snapshot().note(f"{run}/{name}"):
            stage()
            with warehouse.change() as change:
                change.record(f"{run}/{name}", "finished")
        log.info("%s: %s is finished", run, name)

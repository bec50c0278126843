"""Build compact summaries of the observations table and persist them in the warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from aneroid.analysis import hourly, sketches
from aneroid.periods import Period
from aneroid.warehouse import Warehouse
from aneroid.warehouse.tables import (
    CHART_SAMPLE,
    HOURLY_WEATHER,
    MONTH_SKETCHES,
    OBSERVATIONS,
)

log = logging.getLogger(__name__)


def build_hourly_weather(warehouse: Warehouse) -> None:
    """Overwrite `hourly_weather` with all cleaned measures by station and hour."""
    with warehouse.change() as change:
        change.require(OBSERVATIONS)
        change.replace(
            HOURLY_WEATHER, hourly.clean_hourly_observations(change.read(OBSERVATIONS))
        )


def update_month_sketches(
    warehouse: Warehouse, period: Period | None = None
) -> DataFrame:
    """Rebuild the distinct-count sketches for all months, or only for the months in a refreshed `period`.

    Returns monthly, yearly and overall estimates derived from the stored sketches.
    """
    with warehouse.change() as change:
        month_sketches = sketches.month_sketches(
            change.read(OBSERVATIONS, period.months if period else None)
        )
        if period:
            in_period = (col("obs_year") * 100 + col("obs_month")).isin(period.months)
            month_sketches = (
                change.read(MONTH_SKETCHES)
                .filter(~in_period)
                .unionByName(month_sketches)
            )
        return sketches.estimate_distinct_counts(
            change.replace(MONTH_SKETCHES, month_sketches).rows
        )


def write_chart_sample(warehouse: Warehouse, size: int = 50) -> DataFrame:
    """Write a sample of readings stratified by station and year as CSV with a header, and return it."""
    with warehouse.change() as change:
        sample = change.replace(
            CHART_SAMPLE, sketches.stratified_sample(change.read(OBSERVATIONS), size)
        ).rows
    log.info("the sample is in %s", *change.folders(CHART_SAMPLE))
    return sample

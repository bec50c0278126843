"""Approximate aggregates and samples of the observations table."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import sketches
from aneroid.jobs import summaries
from aneroid.plans.inputs import Inputs
from aneroid.warehouse.tables import OBSERVATIONS


def approx_pressure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pressure quantiles per region and year, and across all years.

    Only compact sketches are shuffled, and the relative rank error is at most 0.001.
    """
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_pressure_quantiles(
        inputs.observations, inputs.station_regions
    )


def approx_station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per month, and estimate distinct stations and station-hours from the stored sketches.

    Sketches are mergeable, so only the refreshed month needs to be rescanned after a refresh.
    """
    return summaries.update_month_sketches(
        Inputs(spark, data_dir).trial_warehouse(OBSERVATIONS)
    )


def sample_for_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deterministic, stratified sample of 50 readings per station and year as CSV, and return it.

    High-volume stations are not overrepresented, and the same input always produces the same sample.
    """
    return summaries.write_chart_sample(
        Inputs(spark, data_dir).trial_warehouse(OBSERVATIONS)
    )

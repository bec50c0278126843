"""Spatial plans: neighbouring station comparisons, pressure maps and storm tracking."""

from pyspark.sql import DataFrame, SparkSession

from aneroid.analysis import neighbours, storms, weather_maps
from aneroid.plans.inputs import Inputs


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest established stations for each reporting station.

    An established station has pressure readings on at least seven days. The search is exact at any distance.
    """
    inputs = Inputs(spark, data_dir)
    return neighbours.find_nearest_stations(inputs.observations, inputs.locations)


def neighbour_pressure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly pressures that are outliers relative to neighbouring stations.

    Outliers are at least 0.20 inHg from the neighbours' median. This catches errors too long-lived for spike detection.
    """
    inputs = Inputs(spark, data_dir)
    return neighbours.find_pressure_outliers(inputs.observations, inputs.locations)


def pressure_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many hours a station's pressure changes lead or lag its nearest neighbour's.

    The lag with the highest correlation is the time weather takes to travel between the two stations.
    """
    inputs = Inputs(spark, data_dir)
    return neighbours.lagged_correlations(inputs.observations, inputs.locations)


def barometer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each barometer's constant offset relative to the other stations in its state.

    The offset cancels out of a station's own pressure changes, but distorts maps and cross-station comparisons.
    """
    inputs = Inputs(spark, data_dir)
    return neighbours.barometer_bias(inputs.observations, inputs.locations)


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station ids by physical site.

    Station ids change over time. Stations that are within a kilometre or share a call sign are grouped transitively.
    """
    return neighbours.group_stations_by_site(Inputs(spark, data_dir).locations)


def daily_pressure_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate daily pressure onto a one-degree grid.

    Each grid point requires a station within 150 km, and closer stations have higher weights.
    """
    inputs = Inputs(spark, data_dir)
    return weather_maps.interpolate_pressure_grid(inputs.observations, inputs.locations)


def low_pressure_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group low-pressure days at neighbouring stations into weather systems.

    The result has one row per system, with its duration, station count and depth.
    """
    inputs = Inputs(spark, data_dir)
    return weather_maps.find_low_pressure_systems(inputs.observations, inputs.locations)


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the centres of low-pressure systems by hour, with their path, speed and deepening.

    `low_pressure_systems` describes the area a low covered, while this plan describes its movement.
    """
    inputs = Inputs(spark, data_dir)
    return storms.build_storm_tracks(inputs.observations, inputs.locations)


def storm_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per storm, with its duration, path length, speed, fastest deepening and deepest point.

    Use this to select storms to examine in detail in `storm_tracks`.
    """
    return storms.summarise_tracks(storm_tracks(spark, data_dir))

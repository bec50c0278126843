"""Spatial pressure analyses: daily interpolated grids and low-pressure systems."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    count_distinct,
    datediff,
    degrees,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from aneroid.analysis.neighbours import find_neighbours_within_radius
from aneroid.analysis.places import station_positions
from aneroid.analysis.series import daily_pressure, filter_plausible_pressures
from aneroid.functions.geo import EARTH_RADIUS_KM, KM_PER_DEGREE, distance_km
from aneroid.operators.components import with_components
from aneroid.operators.runs import number_runs
from aneroid.scratch import materialize

# Sea-level pressure in inHg at or below which a station is considered part of a low-pressure system.
LOW_PRESSURE_THRESHOLD = 29.60


def interpolate_pressure_grid(
    observations: DataFrame, locations: DataFrame, radius_km: float = 150.0
) -> DataFrame:
    """Interpolate daily pressure to a one-degree grid, weighting stations in the radius by inverse squared distance."""
    weights = materialize(_grid_weights(station_positions(locations), radius_km))
    return (
        daily_pressure(observations)
        .join(weights, "station")
        .groupBy("obs_day", "grid_lat", "grid_lon")
        .agg(
            count("*").alias("n_stations"),
            (F.sum(col("slp") * col("weight")) / F.sum("weight")).alias("slp"),
        )
    )


def find_low_pressure_systems(
    observations: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find connected components of low-pressure station-days, linked by consecutive days and neighbouring stations.

    Each station's consecutive low-pressure days are first collapsed into one node (`spell`), which greatly reduces the
    size of the graph.
    """
    daily_window = Window.partitionBy("station").orderBy("day")
    daily_minima = materialize(
        filter_plausible_pressures(observations)
        .groupBy("station", col("obs_date").cast("date").alias("day"))
        .agg(F.min("slp").alias("depth"))
    )
    low_pressure_days = daily_minima.filter(col("depth") <= LOW_PRESSURE_THRESHOLD)
    lows = materialize(
        number_runs(
            low_pressure_days,
            daily_window,
            datediff("day", lag("day").over(daily_window)) == 1,
        ).select("station", "day", "depth", struct("station", "run").alias("spell"))
    )
    neighbours = find_neighbours_within_radius(daily_minima, locations)
    neighbour_lows = lows.select(
        col("station").alias("neighbour"), "day", col("spell").alias("next_door")
    )
    edges = (
        lows.join(neighbours, "station")
        .join(neighbour_lows, ["neighbour", "day"])
        .select("spell", "next_door")
    )
    return (
        with_components(lows, "spell", edges)
        .groupBy("component")
        .agg(
            F.min("day").alias("first_day"),
            F.min(struct("day", "station"))["station"].alias("first_station"),
            F.max("day").alias("last_day"),
            count("*").alias("n_lows"),
            count_distinct("station").alias("n_stations"),
            F.min("depth").alias("min_slp"),
        )
        .drop("component")
    )


def _grid_weights(positions: DataFrame, radius_km: float) -> DataFrame:
    """Compute the `weight` of each grid point within a station's radius, taking candidates from its bounding box."""
    lat, lon = col("lat"), col("lon")
    lat_delta = radius_km / KM_PER_DEGREE
    sin_lon_delta = math.sin(radius_km / EARTH_RADIUS_KM) / cos(radians(lat))
    lon_delta = degrees(asin(sin_lon_delta))
    covers_pole = F.abs(lat) + lat_delta >= 90
    lats = sequence(
        greatest(floor(lat - lat_delta), lit(-89)),
        least(ceil(lat + lat_delta), lit(89)),
    )
    lons = sequence(
        when(covers_pole, -180).otherwise(floor(lon - lon_delta)),
        when(covers_pole, 179).otherwise(ceil(lon + lon_delta)),
    )
    distance = distance_km(lat, lon, col("grid_lat"), col("grid_lon"))
    return (
        positions.withColumn("grid_lat", explode(lats.cast("array<int>")))
        .withColumn("grid_lon", explode(lons.cast("array<int>")))
        .withColumn("grid_lon", pmod(col("grid_lon") + 180, lit(360)) - 180)
        .filter(distance <= radius_km)
        .select(
            "station",
            "grid_lat",
            "grid_lon",
            F.pow(greatest(distance, lit(1.0)), -2).alias("weight"),
        )
    )

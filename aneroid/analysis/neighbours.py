"""Comparisons between each station and its nearest neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count_distinct,
    explode,
    first,
    get,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    when,
)

from aneroid.analysis.places import current_locations, station_positions, station_states
from aneroid.analysis.series import (
    daily_pressure,
    build_day_curves,
    hourly_changes,
    build_pressure_curves,
)
from aneroid.functions.clock import from_epoch_hour
from aneroid.functions.geo import is_valid_position
from aneroid.functions.measures import is_plausible, is_routine
from aneroid.functions.statistics import correlation
from aneroid.functions.units import round_half_up
from aneroid.operators.components import with_components
from aneroid.operators.joins import fits_broadcast, join_lookup
from aneroid.operators.proximity import links_within_radius, nearest
from aneroid.scratch import materialize

NUM_NEIGHBOURS = 5

# Days of pressure data a station needs to count as established and be eligible as a neighbour.
MIN_REPORTING_DAYS = 7

# Maximum distance at which two stations are assumed to have comparable weather.
NEIGHBOUR_RADIUS_KM = 500


def find_nearest_stations(
    observations: DataFrame, locations: DataFrame, count: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Find the `count` nearest established neighbours of each reporting station with valid coordinates.

    The output columns are `station`, `place`, `neighbour` and `distance_km`.
    """
    pressure_day = when(
        is_routine() & is_plausible("slp"), col("obs_date").cast("date")
    )
    stations = observations.groupBy("station").agg(
        count_distinct(pressure_day).alias("n_days")
    )
    return _find_nearest_established(stations, locations, count)


def find_neighbours_within_radius(
    pressure_days: DataFrame, locations: DataFrame
) -> DataFrame:
    """Find neighbours as in `find_nearest_stations`, limited to `NEIGHBOUR_RADIUS_KM`.

    `pressure_days` must have one row per station and day with pressure data.
    """
    stations = pressure_days.groupBy("station").agg(F.count("*").alias("n_days"))
    return _find_nearest_established(stations, locations, NUM_NEIGHBOURS).filter(
        col("distance_km") <= NEIGHBOUR_RADIUS_KM
    )


def join_neighbour_curves(
    day_curves: DataFrame, curve_col: str, neighbours: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join each station-day to every neighbour's `curve_col` for the same day, aliased as `theirs`.

    `day_curves` is the materialized output of `build_day_curves`. The join key is neighbour and day, which avoids skew
    when many stations share a neighbour. Curves are never broadcast because they are many times larger in memory than
    on disk.
    """
    neighbour_curves = day_curves.select(
        col("station").alias("neighbour"), "day", col(curve_col).alias("theirs")
    ).hint("merge")
    return day_curves.join(materialize(neighbours), ["station", *on]).join(
        neighbour_curves, ["neighbour", "day"]
    )


def find_pressure_outliers(
    observations: DataFrame, locations: DataFrame, min_deviation: float = 0.20
) -> DataFrame:
    """Find hourly pressures far from the median of at least two neighbours within `NEIGHBOUR_RADIUS_KM`."""
    day_curves = materialize(build_pressure_curves(observations))
    neighbour_pressures = [get(get("theirs", i), "slot") for i in range(NUM_NEIGHBOURS)]
    n = col("n_neighbours")
    median = (
        get("descending", shiftright(n - 1, 1)) + get("descending", shiftright(n, 1))
    ) / 2
    obs_hour = from_epoch_hour(col("day") * 24 + col("slot"))
    return (
        join_neighbour_curves(
            day_curves, "slp", find_neighbours_within_radius(day_curves, locations)
        )
        .groupBy("station", "day")
        .agg(first("slp").alias("own"), collect_list("theirs").alias("theirs"))
        .select("station", "day", "theirs", posexplode("own").alias("slot", "slp"))
        .withColumn(
            "n_neighbours",
            sum(value.isNotNull().cast("int") for value in neighbour_pressures),
        )
        .withColumn("descending", sort_array(array(*neighbour_pressures), asc=False))
        .withColumns(
            {
                "neighbour_slp": median,
                "deviation": round_half_up(col("slp") - median, 3),
            }
        )
        .filter((n >= 2) & (F.abs("deviation") >= min_deviation))
        .select(
            "station",
            obs_hour.alias("obs_hour"),
            "slp",
            n,
            "neighbour_slp",
            "deviation",
        )
    )


def lagged_correlations(
    observations: DataFrame, locations: DataFrame, max_lag: int = 6, min_pairs: int = 24
) -> DataFrame:
    """Cross-correlate each station's 3-hour changes with its nearest neighbour's, at lags up to `max_lag` hours.

    A positive lag means the station leads. Hours and lags are exploded just before the partial aggregation, so the
    exploded rows are never shuffled.
    """
    day_curves = materialize(
        build_day_curves(hourly_changes(observations, 3), ["change"], margin=max_lag)
    )
    station_change = col("own")
    neighbour_change = col("later")
    return (
        join_neighbour_curves(
            day_curves,
            "change",
            find_nearest_stations(observations, locations, count=1),
        )
        .withColumn("lag_hours", explode(sequence(lit(-max_lag), lit(max_lag))))
        .select(
            "*", posexplode(F.slice("change", max_lag + 1, 24)).alias("slot", "own")
        )
        .withColumn("later", get("theirs", col("slot") + col("lag_hours") + max_lag))
        .filter(station_change.isNotNull() & neighbour_change.isNotNull())
        .groupBy("station", "lag_hours", "neighbour")
        .agg(
            F.count("*").alias("n_pairs"),
            correlation(station_change, neighbour_change).alias("correlation"),
        )
        .filter(col("n_pairs") >= min_pairs)
    )


def barometer_bias(
    observations: DataFrame, locations: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Estimate each barometer's constant bias relative to the other stations in its state.

    Stations report on different days, so simple means would be confounded by the weather. Instead, each iteration
    estimates every state's daily pressure level given the biases, then every bias given the levels. If the levels are
    small enough to broadcast, the station-days are shuffled only once across all iterations.
    """
    state_day_key = ["state", "obs_day"]

    def estimate_state_levels(station_days: DataFrame) -> DataFrame:
        level = when(F.count("*") >= 2, avg(col("slp") - col("bias")))
        return (
            station_days.groupBy(*state_day_key)
            .agg(level.alias("level"))
            .dropna(subset="level")
        )

    daily = materialize(
        daily_pressure(observations).join(station_states(locations), "station")
    )
    by_station = daily.repartition("station")
    with_bias = daily.withColumn("bias", lit(0.0))
    join_hint = (
        "broadcast" if fits_broadcast(estimate_state_levels(with_bias)) else "merge"
    )
    bias = avg(col("slp") - col("level")).over(Window.partitionBy("station"))
    for _ in range(num_iterations):
        with_bias = by_station.join(
            estimate_state_levels(with_bias).hint(join_hint), state_day_key
        ).withColumn("bias", bias)
    return with_bias.groupBy("station", "state").agg(
        F.count("*").alias("n_days"), first("bias").alias("bias")
    )


def group_stations_by_site(locations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Assign each station to a physical site: a connected component linked by proximity or a shared ICAO code."""
    stations = materialize(current_locations(locations, "icao", "lat", "lon"))
    points = stations.filter(is_valid_position(col("lat"), col("lon"))).selectExpr(
        "station AS point", "lat", "lon"
    )
    icao_stations = stations.filter(col("icao") != "")
    first_station_per_icao = icao_stations.groupBy("icao").agg(
        F.min("station").alias("first")
    )
    icao_edges = join_lookup(
        icao_stations, first_station_per_icao, ["icao"], spread_by="station"
    ).select("station", "first")
    edges = links_within_radius(points, radius_km).union(icao_edges)
    members = materialize(with_components(stations.select("station"), "station", edges))
    sites = members.groupBy("component").agg(
        F.min("station").alias("site_id"), F.count("*").alias("site_size")
    )
    return join_lookup(members, sites, ["component"], spread_by="station").select(
        "station", "site_id", "site_size"
    )


def _find_nearest_established(
    stations: DataFrame, locations: DataFrame, count: int
) -> DataFrame:
    points = materialize(
        stations.join(station_positions(locations), "station").withColumnRenamed(
            "station", "point"
        )
    )
    established = points.filter(col("n_days") >= MIN_REPORTING_DAYS)
    return nearest(points, established, count).withColumnRenamed("point", "station")

"""Hourly tracking of low-pressure centres.

Low-pressure stations are grouped into grid cells half of `CENTRE_RADIUS_KM` wide, each represented by its
lowest-pressure station. A centre is a representative with lower pressure than all other representatives within
`CENTRE_RADIUS_KM`, so it is not masked by the edge of a deeper low whose own centre is out of range. Its position is the
depth-weighted centroid of the low-pressure stations in those cells, so it moves smoothly between stations.

A track segment (`leg`) is a run of consecutive hours in which the same station has the lowest pressure. Segments are
linked into tracks where one ends and another begins nearby.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    first,
    hypot,
    lag,
    lit,
    pmod,
    regr_slope,
    row_number,
    sequence,
    struct,
    when,
)

from aneroid.analysis.places import station_positions, with_place
from aneroid.analysis.series import (
    hourly_window,
    hourly_pressure,
    is_pressure_confirmed,
)
from aneroid.analysis.weather_maps import LOW_PRESSURE_THRESHOLD
from aneroid.functions.clock import from_epoch_hour
from aneroid.functions.geo import (
    AXES,
    distance_km,
    east_north_components,
    cartesian_to_lat_lon,
)
from aneroid.functions.units import round_half_up
from aneroid.operators.components import with_components
from aneroid.operators.proximity import cell, covering_cells, with_coordinates
from aneroid.operators.runs import number_runs
from aneroid.operators.selection import top_n_per_key
from aneroid.scratch import materialize

CENTRE_RADIUS_KM = 800.0

# Maximum distance and time gap between the end of one track segment and the start of the next.
MAX_LINK_KM = 500.0
MAX_LINK_HOURS = 3

SMOOTHING_HOURS = 6


def build_storm_tracks(
    observations: DataFrame,
    locations: DataFrame,
    min_points: int = 6,
    min_stations: int = 2,
) -> DataFrame:
    """Build storm tracks, with one row per track and hour.

    A track needs at least `min_points` hourly points and at least `min_stations` stations at one of them. Shorter dips
    are not storms, and a low at a single station may be a faulty barometer.

    `track_id` combines the track's first hour and station. `station` and `slp` come from the station with the lowest
    pressure among the `n_stations` in the low. `heading` is in degrees clockwise from north, `deepening` is the
    pressure fall in inHg per hour, and `path_km` is the cumulative distance.
    """
    is_consecutive_hour = col("hour") - lag("hour").over(hourly_window()) == 1
    runs = number_runs(
        _find_storm_centres(observations, locations),
        hourly_window(),
        is_consecutive_hour,
    )
    points = materialize(runs.withColumn("leg", struct("station", "run")))

    # A track has at most one point per hour, which bounds the window partition size.
    track_window = Window.partitionBy("component").orderBy("hour")
    full_track_window = track_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    step_km = distance_km(
        lag("lat").over(track_window),
        lag("lon").over(track_window),
        col("lat"),
        col("lon"),
    )
    return (
        _with_motion(
            with_components(points, "leg", _link_track_segments(points)), track_window
        )
        .withColumns(
            {
                "obs_hour": from_epoch_hour(col("hour")),
                "step_km": coalesce(step_km, lit(0.0)),
                "n_points": count("*").over(full_track_window),
                "most_stations": F.max("n_stations").over(full_track_window),
            }
        )
        .filter(
            (col("n_points") >= min_points) & (col("most_stations") >= min_stations)
        )
        .select(
            first(concat_ws(" ", col("obs_hour").cast("string"), "station"))
            .over(track_window)
            .alias("track_id"),
            row_number().over(track_window).alias("point_no"),
            *["n_points", "obs_hour", "lat", "lon", "station", "slp", "n_stations"],
            *["speed_kmh", "heading", "deepening"],
            round_half_up(F.sum("step_km").over(track_window), 1).alias("path_km"),
        )
    )


def summarise_tracks(tracks: DataFrame) -> DataFrame:
    """Summarise each track from `build_storm_tracks`: time range, distance, speed and point of minimum pressure."""
    min_pressure_point = F.min(struct("slp", "obs_hour", "lat", "lon"))
    return tracks.groupBy("track_id").agg(
        F.min("obs_hour").alias("first_hour"),
        F.max("obs_hour").alias("last_hour"),
        F.max("path_km").alias("path_km"),
        round_half_up(avg("speed_kmh"), 1).alias("mean_speed_kmh"),
        F.max("deepening").alias("max_deepening"),
        F.max("n_stations").alias("max_stations"),
        min_pressure_point["slp"].alias("min_slp"),
        min_pressure_point["obs_hour"].alias("deepest_hour"),
        min_pressure_point["lat"].alias("deepest_lat"),
        min_pressure_point["lon"].alias("deepest_lon"),
    )


def _with_motion(points: DataFrame, track_window: WindowSpec) -> DataFrame:
    """Smooth `lat` and `lon`, and add `speed_kmh`, `heading` and `deepening`, which are null for an isolated point.

    In a sparse network, a centre stays at one station and then jumps to the next. All five columns are therefore
    derived from linear regressions over the track's points within `SMOOTHING_HOURS`. Unlike moving averages, these
    do not lag at the ends of a track.
    """
    smoothing_window = track_window.rangeBetween(-SMOOTHING_HOURS, SMOOTHING_HOURS)
    regression_cols = {
        f"{name}_rate": regr_slope(name, "hour").over(smoothing_window)
        for name in (*AXES, "slp")
    }
    regression_cols |= {
        f"{name}_mean": avg(name).over(smoothing_window) for name in (*AXES, "hour")
    }
    fitted_coords = [
        expr(f"{axis}_mean + coalesce({axis}_rate, 0) * (hour - hour_mean)")
        for axis in AXES
    ]
    east, north = east_north_components(
        [col(f"{axis}_rate") for axis in AXES], col("lat"), col("lon")
    )
    speed = round_half_up(hypot(east, north), 1)
    heading = when(
        speed > 0, pmod(round_half_up(F.degrees(atan2(east, north)), 0), lit(360))
    )
    return (
        with_coordinates(points)
        .withColumns(regression_cols)
        .withColumns(
            {
                name: round_half_up(degrees, 4)
                for name, degrees in cartesian_to_lat_lon(*fitted_coords).items()
            }
        )
        .withColumns(
            {
                "speed_kmh": speed,
                "heading": heading,
                "deepening": round_half_up(-col("slp_rate"), 4),
            }
        )
    )


def _find_storm_centres(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Find each hour's centres, with `station`, `slp`, `lat`, `lon` and the `n_stations` in the surrounding low.

    Each cell of a coarse grid is first reduced to its lowest-pressure station, so the comparisons per hour are bounded
    by the number of cells on the globe rather than the number of stations.
    """
    slp = col("slp")
    weight = F.pow(LOW_PRESSURE_THRESHOLD + 0.01 - slp, 2)
    cells = materialize(
        hourly_pressure(observations)
        .withColumn("confirmed", is_pressure_confirmed())
        .filter((slp <= LOW_PRESSURE_THRESHOLD) & col("confirmed"))
        .transform(with_place, with_coordinates(station_positions(locations)))
        .groupBy("hour", cell(CENTRE_RADIUS_KM / 2))
        .agg(
            F.min(struct("slp", "station", "lat", "lon")).alias("deepest"),
            struct(*[F.sum(weight * col(axis)).alias(axis) for axis in AXES]).alias(
                "pull"
            ),
            count("*").alias("n_stations"),
        )
        .select("hour", "deepest.*", "pull", "n_stations")
    )
    centroid = cartesian_to_lat_lon(*[F.sum(f"other.pull.{axis}") for axis in AXES])
    return (
        _join_nearby_by_hour(cells, cells, CENTRE_RADIUS_KM)
        .groupBy("hour", "station", "slp")
        .agg(
            F.min(struct("other.slp", "other.station"))["station"].alias(
                "deepest_around"
            ),
            F.sum("other.n_stations").alias("n_stations"),
            *[
                round_half_up(degrees, 4).alias(name)
                for name, degrees in centroid.items()
            ],
        )
        .filter(col("station") == col("deepest_around"))
        .drop("deepest_around")
    )


def _link_track_segments(points: DataFrame) -> DataFrame:
    """Link each segment to at most one successor, ranked by time gap and then distance. Links are one-to-one."""
    track_point = struct("hour", "lat", "lon")
    segments = points.groupBy("leg").agg(
        F.min(track_point).alias("first"), F.max(track_point).alias("last")
    )
    segment_ends = segments.select(
        "leg", "last.*", explode(sequence(lit(1), lit(MAX_LINK_HOURS))).alias("wait")
    ).withColumn("hour", col("hour") + col("wait"))
    candidates = _join_nearby_by_hour(
        segment_ends, segments.select("leg", "first.*"), MAX_LINK_KM
    ).select(
        "leg",
        col("other.leg").alias("successor"),
        "wait",
        _distance_to_other_km().alias("km"),
    )
    best_successors = top_n_per_key(candidates, ["leg"], ["wait", "km", "successor"], 1)
    return top_n_per_key(
        best_successors, ["successor"], ["wait", "km", "leg"], 1
    ).select("leg", "successor")


def _join_nearby_by_hour(
    left: DataFrame, right: DataFrame, radius_km: float
) -> DataFrame:
    """Join rows of the same hour within `radius_km`, adding the right row as the `other` struct.

    Intended for inputs that are sparse relative to the radius.
    """
    cell_size_km = 2 * radius_km
    right_cells = with_coordinates(right).select(
        "hour", cell(cell_size_km).alias("area"), struct(*right.columns).alias("other")
    )
    left_cells = with_coordinates(left).withColumn(
        "area", explode(covering_cells(cell_size_km, radius_km))
    )
    return left_cells.join(right_cells.hint("merge"), ["hour", "area"]).filter(
        _distance_to_other_km() <= radius_km
    )


def _distance_to_other_km() -> Column:
    return distance_km(col("lat"), col("lon"), col("other.lat"), col("other.lon"))

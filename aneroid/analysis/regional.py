"""Regional comparisons of hourly pressure changes. `station_regions` is the output of `places.station_regions`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    month,
    pmod,
    struct,
    when,
    year,
)

from aneroid.analysis.places import with_place, timezone_offsets
from aneroid.analysis.series import (
    hourly_window,
    hourly_changes,
    hourly_pressure,
    hourly_weather,
    pressure_change,
)
from aneroid.functions.clock import floor_div, from_epoch_hour
from aneroid.functions.measures import PRESSURE_FALL_THRESHOLDS
from aneroid.functions.statistics import fraction_where
from aneroid.operators.joins import join_lookup
from aneroid.operators.ordered import with_running_totals
from aneroid.operators.selection import top_n_per_key
from aneroid.scratch import materialize

PERCENTILES = (1, 5, 50, 95, 99)

# Absolute 3-hour change, in inHg, below which pressure is classified as steady.
STEADY_CHANGE_THRESHOLD = 0.02


def find_largest_drops(
    observations: DataFrame, station_regions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` largest 24-hour pressure drops per region and year.

    Each station contributes at most one drop per day, so a single storm does not dominate the ranking.
    """
    largest_daily_drops = (
        hourly_changes(observations, 24)
        .filter(col("change") < 0)
        .groupBy("station", floor_div(col("hour"), 24))
        .agg(F.min(struct("change", "hour", "slp")).alias("fall"))
        .select(
            "station",
            from_epoch_hour(col("fall.hour")).alias("obs_hour"),
            "fall.slp",
            "fall.change",
        )
    )
    candidates = with_place(largest_daily_drops, station_regions).withColumn(
        "obs_year", year("obs_hour")
    )
    return top_n_per_key(
        candidates, ["region", "obs_year"], ["change", "obs_hour", "station"], top_n
    ).select(
        "region",
        "obs_year",
        "place",
        "station",
        "obs_hour",
        "slp",
        col("change").alias("change_24h"),
    )


def rank_stations(
    observations: DataFrame, station_regions: DataFrame, min_changes: int = 24
) -> DataFrame:
    """Rank stations by the fraction of their 3-hour changes that reach the fall threshold, per region and overall."""
    station_stats = materialize(
        hourly_changes(observations, 3)
        .groupBy("station")
        .agg(
            count("*").alias("n_changes"),
            fraction_where(col("change") <= PRESSURE_FALL_THRESHOLDS[3]).alias(
                "fall_share"
            ),
            avg(F.abs("change")).alias("mean_abs_change"),
        )
        .filter(col("n_changes") >= min_changes)
        .transform(with_place, station_regions.select("station", "region"))
    )
    # Rank each station in two scopes, regional and overall. Its rank is 1 plus the number of stations with a higher
    # share, derived from a running total.
    rank_scopes = array(
        struct(col("region")), struct(lit(None).cast("string").alias("region"))
    )
    scoped_stats = station_stats.withColumn("contest", explode(rank_scopes))
    share_counts = (
        scoped_stats.groupBy("contest", "fall_share")
        .count()
        .withColumn("falling_order", -col("fall_share"))
    )
    cumulative_counts = with_running_totals(
        share_counts, "contest", ["falling_order"], {"at_or_above": col("count")}
    )
    rank = (col("at_or_above") - col("count") + 1).cast("int")
    is_overall = col("contest.region").isNull()
    return (
        join_lookup(
            scoped_stats,
            materialize(cumulative_counts),
            ["contest", "fall_share"],
            spread_by="station",
        )
        .groupBy("station", "region", "n_changes", "fall_share", "mean_abs_change")
        .agg(
            F.max(when(~is_overall, rank)).alias("region_rank"),
            F.max(when(is_overall, rank)).alias("overall_rank"),
        )
    )


def change_percentiles(
    observations: DataFrame, station_regions: DataFrame
) -> DataFrame:
    """Compute exact percentiles of the 24-hour pressure change per region and calendar month.

    Changes have two decimal places and a bounded range, so an exact histogram needs at most 3,001 rows per group.
    """
    histogram = (
        hourly_changes(observations, 24)
        .transform(with_place, station_regions)
        .groupBy(
            "region", month(from_epoch_hour(col("hour"))).alias("obs_month"), "change"
        )
        .count()
    )
    region_month_window = Window.partitionBy("region", "obs_month")
    percentile_conditions = [
        (p, col("at_or_below") * 100 >= col("total") * p) for p in PERCENTILES
    ]
    return (
        histogram.withColumn(
            "at_or_below", F.sum("count").over(region_month_window.orderBy("change"))
        )
        .withColumn("total", F.sum("count").over(region_month_window))
        .groupBy("region", "obs_month")
        .agg(
            F.sum("count").alias("n_changes"),
            *[
                F.min(when(condition, col("change"))).alias(f"p{p:02d}")
                for p, condition in percentile_conditions
            ],
        )
    )


def diurnal_pressure_cycle(
    observations: DataFrame, station_regions: DataFrame, raw_zones: DataFrame
) -> DataFrame:
    """Average the departure from daily mean pressure per region and local hour, using only complete local days."""
    station_offsets = station_regions.join(
        timezone_offsets(raw_zones), "tz_abbreviation"
    ).select("station", "region", "utc_offset")
    local_epoch_hour = col("hour") + col("utc_offset")
    day_window = Window.partitionBy("station", "local_day")
    return (
        hourly_pressure(observations)
        .repartition("station")
        .transform(with_place, station_offsets)
        .withColumns(
            {
                "local_day": floor_div(local_epoch_hour, 24),
                "local_hour": pmod(local_epoch_hour, lit(24)).cast("int"),
            }
        )
        .withColumns(
            {
                "n_hours": count("*").over(day_window),
                "departure": col("slp") - avg("slp").over(day_window),
            }
        )
        .filter(col("n_hours") == 24)
        .groupBy("region", "local_hour")
        .agg(count("*").alias("n_days"), avg("departure").alias("mean_departure"))
    )


def weather_after_change(
    observations: DataFrame, station_regions: DataFrame, hours_ahead: int = 6
) -> DataFrame:
    """Compute rain frequency and mean peak wind over the next `hours_ahead` hours, per region and 3-hour tendency."""
    lookahead_window = hourly_window().rangeBetween(1, hours_ahead)
    change = col("change")
    tendency = (
        when(change <= PRESSURE_FALL_THRESHOLDS[3], "falling_fast")
        .when(change <= -STEADY_CHANGE_THRESHOLD, "falling")
        .when(change < STEADY_CHANGE_THRESHOLD, "steady")
        .when(change < -PRESSURE_FALL_THRESHOLDS[3], "rising")
        .otherwise("rising_fast")
    )
    return (
        hourly_weather(observations)
        .select(
            "station",
            pressure_change(3).alias("change"),
            count("*").over(lookahead_window).alias("hours_after"),
            F.max("prp").over(lookahead_window).alias("peak_rain"),
            F.max("wnd").over(lookahead_window).alias("peak_wind"),
        )
        .filter(change.isNotNull() & (col("hours_after") > 0))
        .transform(with_place, station_regions)
        .groupBy("region", tendency.alias("tendency"))
        .agg(
            count("*").alias("n_hours"),
            fraction_where(col("peak_rain") > 0).alias("rain_share"),
            avg("peak_wind").alias("mean_peak_wind"),
        )
    )


def find_widespread_drops(
    observations: DataFrame, station_regions: DataFrame
) -> DataFrame:
    """Find hours in which at least half of a region's stations, and at least two, reach the 6-hour fall threshold."""
    return (
        hourly_changes(observations, 6)
        .transform(with_place, station_regions)
        .groupBy("region", from_epoch_hour(col("hour")).alias("obs_hour"))
        .agg(
            count("*").alias("n_stations"),
            count_if(col("change") <= PRESSURE_FALL_THRESHOLDS[6]).alias("n_falling"),
            F.min("change").alias("min_change"),
        )
        .filter((col("n_falling") >= 2) & (col("n_falling") * 2 >= col("n_stations")))
    )

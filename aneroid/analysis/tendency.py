"""Per-station pressure tendency analyses using time-based windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from aneroid.analysis.series import (
    hourly_window,
    hourly_pressure,
    hourly_weather,
    value_at_hour_offset,
    is_pressure_confirmed,
    filter_valid_readings,
)
from aneroid.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    from_epoch_hour,
    to_epoch_micros,
)
from aneroid.functions.units import round_half_up
from aneroid.operators.runs import number_runs, smooth_exponentially
from aneroid.operators.timeline import (
    assign_time_blocks,
    with_rolling_aggregates,
    apply_windows_per_timestamp,
)

CHANGE_SPANS = (3, 6, 24)


def asof_pressure_changes(observations: DataFrame) -> DataFrame:
    """Compute each reading's pressure change over 3, 6 and 24 hours using as-of lookups.

    The baseline is the station's latest reading from at least that many hours earlier, with a tolerance of less than
    one hour. The change is null if there is no such reading.
    """
    block_window = Window.partitionBy("block", "station").orderBy("at")
    baselines, changes = {}, []
    for span_hours in CHANGE_SPANS:
        name = f"before_{span_hours}h"
        baselines[name] = F.max("latest").over(
            block_window.rangeBetween(
                Window.unboundedPreceding, -span_hours * MICROS_PER_HOUR
            )
        )
        is_within_tolerance = (
            col("at") - col(f"{name}.at") < (span_hours + 1) * MICROS_PER_HOUR
        )
        changes.append(
            when(
                is_within_tolerance, round_half_up(col("slp") - col(f"{name}.slp"))
            ).alias(f"change_{span_hours}h")
        )

    def with_baselines(df: DataFrame) -> DataFrame:
        return (
            assign_time_blocks(df, look_back=(max(CHANGE_SPANS) + 1) * MICROS_PER_HOUR)
            .withColumns(baselines)
            .filter("at_home")
        )

    readings = _readings_with_epoch_micros(observations).withColumn(
        "latest", struct("at", "id", "slp")
    )
    readings_with_baselines = apply_windows_per_timestamp(
        readings, "station", {"latest": F.max}, with_baselines
    )
    return readings_with_baselines.select("id", "station", "obs_date", "slp", *changes)


def rolling_pressure_stats(observations: DataFrame) -> DataFrame:
    """For each reading, compute the station's trailing 24-hour count, min, max and mean, and the drop from that max."""
    slp = col("slp")
    agg_funcs = {
        "n_readings": F.sum,
        "sum_slp": F.sum,
        "min_slp": F.min,
        "max_slp": F.max,
    }
    agg_inputs = {"n_readings": lit(1), "sum_slp": slp, "min_slp": slp, "max_slp": slp}
    readings = _readings_with_epoch_micros(observations).withColumns(agg_inputs)
    return apply_windows_per_timestamp(
        readings,
        "station",
        agg_funcs,
        lambda df: with_rolling_aggregates(df, "station", MICROS_PER_DAY, agg_funcs),
    ).select(
        "id",
        "station",
        "obs_date",
        "n_readings",
        "min_slp",
        "max_slp",
        (col("sum_slp") / col("n_readings")).alias("mean_slp"),
        round_half_up(col("max_slp") - slp).alias("below_peak"),
    )


def find_pressure_fall_episodes(
    observations: DataFrame, min_fall: float = 0.10
) -> DataFrame:
    """Find runs of consecutive hours where a station's pressure never rises and falls at least `min_fall` in total."""
    hour, slp = col("hour"), col("slp")
    continues_episode = (lag(hour).over(hourly_window()) == hour - 1) & (
        slp <= lag(slp).over(hourly_window())
    )
    return (
        number_runs(hourly_pressure(observations), hourly_window(), continues_episode)
        .groupBy("station", "run")
        .agg(
            from_epoch_hour(F.min(hour)).alias("start_hour"),
            from_epoch_hour(F.max(hour)).alias("end_hour"),
            count("*").cast("int").alias("n_hours"),
            round_half_up(F.max(slp) - F.min(slp)).alias("total_fall"),
            F.min(slp).alias("end_slp"),
        )
        .filter(col("total_fall") >= min_fall)
        .drop("run")
    )


def find_troughs(
    observations: DataFrame, half_window_hours: int = 6, min_depth: float = 0.06
) -> DataFrame:
    """Find the hours when a front or low passed a station, with the surrounding peak wind and total precipitation.

    The window extends `half_window_hours` on either side. A trough is the first hour with the window's minimum
    pressure and must be at least `min_depth` below both endpoints. Isolated spikes are excluded.
    """
    slp = col("slp")
    centred_window = hourly_window().rangeBetween(-half_window_hours, half_window_hours)
    is_local_min = (
        slp < F.min(slp).over(hourly_window().rangeBetween(-half_window_hours, -1))
    ) & (slp == F.min(slp).over(centred_window))
    return (
        hourly_weather(observations)
        .select(
            "station",
            from_epoch_hour(col("hour")).alias("obs_hour"),
            slp,
            round_half_up(value_at_hour_offset("slp", -half_window_hours) - slp).alias(
                "fall"
            ),
            round_half_up(value_at_hour_offset("slp", half_window_hours) - slp).alias(
                "rise"
            ),
            F.max("wnd").over(centred_window).alias("peak_wind"),
            round_half_up(F.sum("prp").over(centred_window)).alias("total_prp"),
            (is_local_min & is_pressure_confirmed()).alias("is_bottom"),
        )
        .filter(
            col("is_bottom") & (col("fall") >= min_depth) & (col("rise") >= min_depth)
        )
        .drop("is_bottom")
    )


def interpolate_hourly_pressure(observations: DataFrame, max_gap: int = 6) -> DataFrame:
    """Return hourly pressure with gaps of up to `max_gap` hours linearly interpolated and flagged as `filled`."""
    slp = col("slp")
    step = col("step")
    hours_to_next = col("to_next")
    last_step = when(hours_to_next <= max_gap + 1, hours_to_next - 1).otherwise(0)
    return (
        hourly_pressure(observations)
        .withColumn("to_next", lead("hour").over(hourly_window()) - col("hour"))
        .withColumn("rise", lead(slp).over(hourly_window()) - slp)
        .withColumn("step", explode(sequence(lit(0), last_step)))
        .select(
            "station",
            from_epoch_hour(col("hour") + step).alias("obs_hour"),
            when(step > 0, slp + col("rise") * step / hours_to_next)
            .otherwise(slp)
            .alias("slp"),
            (step > 0).alias("filled"),
        )
    )


def smooth_hourly_pressure(
    observations: DataFrame, alpha: float = 0.2, max_step: int = 6
) -> DataFrame:
    """Return hourly pressure with its exponential moving average, reset when rows are over `max_step` hours apart."""
    is_within_max_step = col("hour") - lag("hour").over(hourly_window()) <= max_step
    runs = number_runs(
        hourly_pressure(observations), hourly_window(), is_within_max_step
    )
    smoothed = smooth_exponentially(runs, ["station", "run"], "hour", "slp", alpha)
    return smoothed.select(
        "station", from_epoch_hour(col("hour")).alias("obs_hour"), "slp", "smoothed"
    )


def _readings_with_epoch_micros(observations: DataFrame) -> DataFrame:
    return filter_valid_readings(observations).select(
        "id", "station", "obs_date", "slp", to_epoch_micros(col("obs_date")).alias("at")
    )

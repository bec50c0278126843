"""Base views of the observations table shared by the analyses.

Hourly and daily series are aggregated before the shuffle and contain at most one row per station and hour. A station's
series is therefore limited to 8,784 rows a year regardless of data skew, so windows over these series can safely be
partitioned by station alone. Windows over individual reports have no such bound and must use
`operators.ordered` or `operators.timeline`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    expr,
    first,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
)

from aneroid.functions.clock import (
    MICROS_PER_HOUR,
    to_epoch_day,
    floor_div,
    to_epoch_hour,
    to_epoch_micros,
)
from aneroid.functions.measures import (
    MAX_HOURLY_JUMP,
    is_plausible,
    is_rain_in_bounds,
    is_routine,
    plausible_or_null,
)
from aneroid.functions.units import round_half_up
from aneroid.operators.selection import deduplicate_by_max_id


def filter_valid_keys(observations: DataFrame) -> DataFrame:
    """Return observations with a non-null station and timestamp."""
    return observations.filter(col("station").isNotNull() & col("obs_date").isNotNull())


def filter_routine_reports(observations: DataFrame) -> DataFrame:
    """Return routine reports with valid keys."""
    return filter_valid_keys(observations).filter(is_routine())


def filter_plausible_pressures(observations: DataFrame) -> DataFrame:
    """Return routine reports with valid keys and a plausible pressure."""
    return filter_routine_reports(observations).filter(is_plausible("slp"))


def is_valid_reading() -> Column:
    """Check whether a row is valid for pressure analysis: routine, with plausible pressure and precipitation."""
    return is_routine() & is_plausible("slp") & is_rain_in_bounds()


def filter_valid_readings(observations: DataFrame) -> DataFrame:
    """Return observations that have valid keys and pass `is_valid_reading`."""
    return filter_valid_keys(observations).filter(is_valid_reading())


def get_latest_versions(
    observations: DataFrame, measures: Sequence[str], *, regroup: bool = False
) -> DataFrame:
    """Deduplicate by station, time and report type, keeping the `id` and `measures` of the last loaded version.

    A table too large for one task is repartitioned by station and `day`. With `regroup`, the result then retains `day`,
    so grouping by both columns needs no further shuffle.
    """
    reports = filter_valid_keys(observations).withColumn(
        "day", to_epoch_day(col("obs_date"))
    )
    key_cols = ["station", "obs_date", "report_type"]
    return deduplicate_by_max_id(
        reports, key_cols, "id", measures, together=["station", "day"], regroup=regroup
    )


def aggregate_hourly(
    observations: DataFrame, *extra_group_cols: str, **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates by `station`, `hour` (hours since the epoch) and any `extra_group_cols`."""
    grouped = observations.groupBy(
        "station", *extra_group_cols, to_epoch_hour(col("obs_date")).alias("hour")
    )
    return grouped.agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def latest_plausible(measure: str) -> Column:
    """Build an `aggregate_hourly` expression for the hour's latest plausible value, breaking ties by highest id.

    Time and id are packed into one decimal because ordering by a struct would force a sort aggregate instead of a hash
    aggregate.
    """
    micros_into_hour = pmod(
        to_epoch_micros(col("obs_date")), lit(MICROS_PER_HOUR)
    ).cast("decimal(10)")
    return max_by(
        measure,
        when(is_plausible(measure), micros_into_hour * expr(f"{2**64}BD") + col("id")),
    )


def hourly_pressure(observations: DataFrame) -> DataFrame:
    """Return the latest plausible routine pressure (`slp`) for each `station` and `hour` that has one."""
    return aggregate_hourly(
        filter_plausible_pressures(observations), slp=latest_plausible("slp")
    )


def hourly_weather(observations: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Aggregate routine reports by station and hour.

    Returns the latest plausible `slp` (if any), the maximum plausible `prp` and `wnd`, and any `extra_aggregates`.
    """
    max_aggregates = {
        measure: F.max(plausible_or_null(measure)) for measure in ("prp", "wnd")
    }
    return aggregate_hourly(
        filter_routine_reports(observations),
        slp=latest_plausible("slp"),
        **max_aggregates,
        **extra_aggregates,
    )


def daily_pressure(observations: DataFrame) -> DataFrame:
    """Return the mean plausible routine pressure (`slp`) for each `station` and `obs_day` that has one."""
    grouped = filter_plausible_pressures(observations).groupBy(
        "station", col("obs_date").cast("date").alias("obs_day")
    )
    return grouped.agg(avg("slp").alias("slp"))


def hourly_window() -> WindowSpec:
    """Return a window partitioned by station and ordered by hour."""
    return Window.partitionBy("station").orderBy("hour")


def value_at_hour_offset(column: str, offset: int) -> Column:
    """Return the station's hourly value exactly `offset` hours later (earlier if negative), or null if missing."""
    return first(column).over(hourly_window().rangeBetween(offset, offset))


def pressure_change(span_hours: int) -> Column:
    """Return the hourly pressure minus the pressure `span_hours` earlier, or null if either is missing."""
    return round_half_up(col("slp") - value_at_hour_offset("slp", -span_hours))


def is_pressure_confirmed() -> Column:
    """Check whether the hourly pressure is within `MAX_HOURLY_JUMP` of an adjacent hour's; null if both are missing."""
    return (
        least(F.abs(pressure_change(1)), F.abs(pressure_change(-1))) <= MAX_HOURLY_JUMP
    )


def hourly_changes(observations: DataFrame, span_hours: int) -> DataFrame:
    """Return `hourly_pressure` with its `change` over `span_hours`, dropping rows where the change is null."""
    return (
        hourly_pressure(observations)
        .withColumn("change", pressure_change(span_hours))
        .filter(col("change").isNotNull())
    )


def build_day_curves(
    hourly: DataFrame, columns: Sequence[str], margin: int = 0
) -> DataFrame:
    """Pivot an hourly series to one row per `station` and epoch `day`, so joins shuffle one row per day.

    Each of `columns` becomes an array covering the day's hours plus `margin` hours on either side, with nulls for
    missing hours. The input should already be partitioned by station to avoid shuffling nearly empty arrays.
    """
    hour = col("hour")
    slots = range(-margin, 24 + margin)
    curve_exprs = [
        f"array({', '.join(f'max(if(slot = {slot}, {name}, null))' for slot in slots)})"
        for name in columns
    ]
    return (
        hourly.withColumn(
            "day",
            explode(
                sequence(floor_div(hour - margin, 24), floor_div(hour + margin, 24))
            ),
        )
        .withColumn("slot", hour - col("day") * 24)
        .groupBy("station", "day")
        .agg(
            *[
                expr(curve_expr).alias(name)
                for name, curve_expr in zip(columns, curve_exprs)
            ]
        )
    )


def build_pressure_curves(observations: DataFrame) -> DataFrame:
    """Pivot `hourly_pressure` into daily arrays with `build_day_curves`."""
    return build_day_curves(
        hourly_pressure(observations).repartition("station"), ["slp"]
    )

"""Streaming alerts for the onset of a rapid pressure drop at a station."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by, sequence, struct
from pyspark.sql.streaming import StreamingQuery

from aneroid.analysis.series import (
    value_at_hour_offset,
    aggregate_hourly,
    pressure_change,
    filter_plausible_pressures,
)
from aneroid.functions.clock import from_epoch_hour, hours_interval
from aneroid.functions.measures import PRESSURE_FALL_THRESHOLDS
from aneroid.scratch import materialize
from aneroid.streaming.runner import start_stream
from aneroid.transforms.cleaning import clean
from aneroid.warehouse import Change, Warehouse
from aneroid.warehouse.edits import get_affected_partitions, read_time_range
from aneroid.warehouse.tables import (
    PRESSURE_ALERTS,
    TIMELY_PRESSURES,
    TOO_LATE_FOR_ALERTS,
)

# A report is late if it lands more than this many hours after its observation time.
MAX_LATENESS_HOURS = 6

# An alert compares this hour's 3-hour change with the previous hour's, so the lookback is four hours.
_CHANGE_HOURS = 3
_LOOK_BACK_HOURS = _CHANGE_HOURS + 1


def is_on_time() -> Column:
    """Return whether a report landed within `MAX_LATENESS_HOURS` of its observation time."""
    return col("landed_at") <= col("obs_date") + hours_interval(MAX_LATENESS_HOURS)


def pressure_alerts(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain `pressure_alerts` with one row per rapid pressure drop. Late reports go to a separate table.

    An alert is written by the first batch that detects the drop. Each batch recomputes the station-hours that its
    reports can affect, so a later report may still shift or retract an alert, and the result does not depend on how
    reports were batched.
    """

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        reports = materialize(
            filter_plausible_pressures(clean(batch_df, "landed_at")).select(
                *TOO_LATE_FOR_ALERTS.columns
            )
        )
        change.append(TOO_LATE_FOR_ALERTS, reports.filter(~is_on_time()))
        has_history = change.has(TIMELY_PRESSURES)
        new_pressures = change.append(
            TIMELY_PRESSURES,
            _latest_report_per_hour(reports.filter(is_on_time())).drop("hour"),
        ).rows
        if has_history:
            _recompute_alerts(change, new_pressures)
        else:
            change.append(PRESSURE_ALERTS, detect_pressure_drop_onsets(new_pressures))

    return start_stream(PRESSURE_ALERTS.name, raw, warehouse, process_batch, every)


def detect_pressure_drop_onsets(reports: DataFrame) -> DataFrame:
    """Return the first hour of each run of rapid 3-hour pressure drops. Requires `station`, `obs_date` and `slp`."""
    return (
        _latest_report_per_hour(reports)
        .withColumn("change_3h", pressure_change(_CHANGE_HOURS))
        .filter(col("change_3h") <= PRESSURE_FALL_THRESHOLDS[_CHANGE_HOURS])
        .withColumn("fall_before", value_at_hour_offset("change_3h", -1))
        .filter(col("fall_before").isNull())
        .select(*PRESSURE_ALERTS.columns)
    )


def _latest_report_per_hour(reports: DataFrame) -> DataFrame:
    """Return the latest report per station and clock hour, breaking ties by lowest pressure."""
    latest_df = aggregate_hourly(
        reports,
        obs_date=F.max("obs_date"),
        slp=max_by("slp", struct("obs_date", -col("slp"))),
    )
    return latest_df.withColumn("obs_hour", from_epoch_hour(col("hour")))


def _recompute_alerts(change: Change, new_pressures: DataFrame) -> None:
    """Replace the alerts for station-hours whose lookback window includes a new pressure reading."""
    join_keys = ["station", "obs_hour"]
    affected_hours = materialize(
        _explode_hour_range(new_pressures, 0, _LOOK_BACK_HOURS).distinct()
    )
    context_hours = _explode_hour_range(
        new_pressures, -_LOOK_BACK_HOURS, _LOOK_BACK_HOURS
    )
    recomputed_df = detect_pressure_drop_onsets(
        read_time_range(change, TIMELY_PRESSURES, context_hours, "obs_hour")
    ).join(affected_hours, join_keys, "left_semi")

    months = get_affected_partitions(PRESSURE_ALERTS, affected_hours)
    unaffected_df = change.read(PRESSURE_ALERTS, months).join(
        affected_hours, join_keys, "left_anti"
    )
    change.replace(PRESSURE_ALERTS, unaffected_df.unionByName(recomputed_df), months)


def _explode_hour_range(df: DataFrame, start_offset: int, end_offset: int) -> DataFrame:
    """Expand each row into one (`station`, `obs_hour`) row per hour offset in the inclusive range."""
    exploded_df = df.withColumn(
        "step", explode(sequence(lit(start_offset), lit(end_offset)))
    )
    return exploded_df.select(
        "station", (col("obs_hour") + hours_interval(col("step"))).alias("obs_hour")
    )

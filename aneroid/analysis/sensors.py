"""Detection of individual sensor faults that pass the plausibility checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from aneroid.analysis.series import (
    filter_valid_keys,
    filter_plausible_pressures,
    filter_routine_reports,
)
from aneroid.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    to_epoch_micros,
    from_epoch_micros,
)
from aneroid.functions.measures import (
    is_plausible,
    is_routine,
    is_synoptic,
    is_supported_report_type,
)
from aneroid.functions.units import round_half_up
from aneroid.operators.grouping import merge_duplicates
from aneroid.operators.runs import number_runs
from aneroid.operators.selection import max_by_id_aggregates, deduplicate_by_max_id
from aneroid.operators.timeline import assign_time_blocks

_BLOCK_KEY = ("station", "block")


def find_pressure_spikes(
    observations: DataFrame,
    min_delta: float = 0.30,
    max_gap_micros: int = 3 * MICROS_PER_HOUR,
) -> DataFrame:
    """Find pressures at least `min_delta` above, or below, both adjacent readings, each within `max_gap_micros`."""
    reports = assign_time_blocks(
        _with_epoch_micros(filter_plausible_pressures(observations)),
        max_gap_micros,
        max_gap_micros,
    )
    window = Window.partitionBy(*_BLOCK_KEY).orderBy("at")
    ts, slp = col("at"), col("slp")
    deltas = [
        round_half_up(slp - col(adjacent_col))
        for adjacent_col in ("previous_slp", "next_slp")
    ]
    return (
        deduplicate_by_max_id(
            reports,
            [*_BLOCK_KEY, "at_home", "at", "obs_date"],
            "id",
            ["slp"],
            together=_BLOCK_KEY,
        )
        .withColumns(
            {
                "previous_slp": lag(slp).over(window),
                "next_slp": lead(slp).over(window),
                "enclosed": (ts - lag(ts).over(window) <= max_gap_micros)
                & (lead(ts).over(window) - ts <= max_gap_micros),
            }
        )
        .filter(
            col("at_home")
            & col("enclosed")
            & ((least(*deltas) >= min_delta) | (greatest(*deltas) <= -min_delta))
        )
        .select("id", "station", "obs_date", "slp", "previous_slp", "next_slp")
    )


def stuck_sensors(
    observations: DataFrame,
    min_duration_micros: int = 8 * MICROS_PER_HOUR,
    max_gap_micros: int = 2 * MICROS_PER_HOUR,
) -> DataFrame:
    """Find runs of at least `min_duration_micros` in which a thermometer or barometer reports a constant value.

    Runs are first detected within time blocks. Only long runs and runs at a block boundary are then merged across
    blocks, so the row count of that step is bounded by the time span covered.
    """
    measures = ["tmp", "slp"]
    reports = assign_time_blocks(
        _with_epoch_micros(filter_routine_reports(observations))
    )
    latest_plausible_aggs = {}
    for name in measures:
        reports = reports.withColumn(f"{name}_id", when(is_plausible(name), col("id")))
        latest_plausible_aggs |= max_by_id_aggregates(f"{name}_id", [name])
    # Unlike `unpivot`, `inline` preserves partitioning, so the windows need no further shuffle after deduplication.
    measure_structs = [
        struct(lit(name).alias("measure"), col(name).alias("stuck_value"))
        for name in measures
    ]
    readings = (
        merge_duplicates(
            reports, [*_BLOCK_KEY, "at"], latest_plausible_aggs, together=_BLOCK_KEY
        )
        .select(*_BLOCK_KEY, "at", inline(array(*measure_structs)))
        .dropna(subset="stuck_value")
        .selectExpr("*", "at AS first_at", "at AS last_at", "1 AS n_readings")
    )
    meets_min_duration = col("last_at") - col("first_at") >= min_duration_micros
    partition_cols = ["block", "station", "measure"]
    block_runs = (
        _merge_adjacent_runs(readings, partition_cols, max_gap_micros)
        .withColumn(
            "ends_block",
            col("run") == F.max("run").over(Window.partitionBy(*partition_cols)),
        )
        .filter(meets_min_duration | (col("run") == 1) | col("ends_block"))
    )
    date_cols = [
        from_epoch_micros(col(f"{bound}_at")).alias(f"{bound}_date")
        for bound in ("first", "last")
    ]
    return (
        _merge_adjacent_runs(
            block_runs, ["station", "measure"], max_gap_micros, only_after="ends_block"
        )
        .filter(meets_min_duration)
        .select("station", "measure", *date_cols, "stuck_value", "n_readings")
    )


def synoptic_agreement(
    observations: DataFrame,
    max_gap_micros: int = 30 * MICROS_PER_MINUTE,
    tolerance: float = 0.03,
) -> DataFrame:
    """Compare each station's synoptic pressures with the routine pressure nearest in time, within `max_gap_micros`."""
    ts, slp = col("at"), col("slp")
    reports = _with_epoch_micros(
        filter_valid_keys(observations).filter(
            is_supported_report_type() & is_plausible("slp")
        )
    ).withColumns(
        {
            "synoptic": when(is_synoptic(), slp),
            "routine": when(is_routine(), slp),
            "copies": lit(1).cast("long"),
        }
    )
    dedup_key = [*_BLOCK_KEY, "at_home", "at", "synoptic"]
    routine_aggs = max_by_id_aggregates("id", ["routine"])
    deduplicated = merge_duplicates(
        assign_time_blocks(reports, max_gap_micros, max_gap_micros),
        dedup_key,
        routine_aggs | {"copies": F.sum("copies")},
        _BLOCK_KEY,
    )
    block_window = Window.partitionBy(*_BLOCK_KEY)
    routine_reading = when(col("routine").isNotNull(), struct("at", "routine"))
    adjacent_readings = {
        "before": last(routine_reading, ignorenulls=True).over(
            block_window.orderBy(ts)
        ),
        "after": last(routine_reading, ignorenulls=True).over(
            block_window.orderBy(ts.desc())
        ),
    }
    time_gaps = {side: F.abs(col(f"{side}.at") - ts) for side in adjacent_readings}
    candidates = {
        side: struct(time_gaps[side].alias("away"), col(side).alias("report"))
        for side in adjacent_readings
    }
    nearest_match = least(
        *[
            when(time_gaps[side] <= max_gap_micros, candidate)
            for side, candidate in candidates.items()
        ]
    )
    report_count = col("copies")
    difference = col("difference")
    n_matched = F.sum(when(difference.isNotNull(), report_count).otherwise(0))
    return (
        deduplicated.withColumns(adjacent_readings)
        .filter(col("at_home") & col("synoptic").isNotNull())
        .withColumn(
            "difference",
            F.abs(round_half_up(col("synoptic") - nearest_match["report"]["routine"])),
        )
        .groupBy("station")
        .agg(
            F.sum(report_count).alias("n_synoptic"),
            n_matched.alias("n_matched"),
            F.sum(when(difference > tolerance, report_count).otherwise(0)).alias(
                "n_disagree"
            ),
            try_divide(F.sum(difference * report_count), n_matched).alias(
                "mean_abs_diff"
            ),
            F.max(difference).alias("max_abs_diff"),
        )
    )


def _with_epoch_micros(observations: DataFrame) -> DataFrame:
    return observations.withColumn("at", to_epoch_micros(col("obs_date")))


def _merge_adjacent_runs(
    runs: DataFrame,
    partition_cols: list[str],
    max_gap_micros: int,
    only_after: str | None = None,
) -> DataFrame:
    """Merge consecutive runs that have the same value and are at most `max_gap_micros` apart.

    If `only_after` names a boolean column, it must also be true for the earlier run of each pair.
    """
    window = Window.partitionBy(*partition_cols).orderBy("first_at")
    gap = col("first_at") - lag("last_at").over(window)
    continues_run = (col("stuck_value") == lag("stuck_value").over(window)) & (
        gap <= max_gap_micros
    )
    if only_after:
        continues_run &= lag(only_after).over(window)
    return (
        number_runs(runs, window, continues_run)
        .groupBy(*partition_cols, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("n_readings").alias("n_readings"),
        )
    )

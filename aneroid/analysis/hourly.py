"""Hourly time series with sensor faults removed, and the long-term trends derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    get,
    lit,
    max_by,
    month,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    year,
)

from aneroid.analysis.sensors import find_pressure_spikes, stuck_sensors
from aneroid.analysis.series import (
    hourly_changes,
    get_latest_versions,
    filter_plausible_pressures,
)
from aneroid.functions.clock import (
    MICROS_PER_HOUR,
    to_epoch_hour,
    from_epoch_hour,
    to_epoch_micros,
)
from aneroid.functions.measures import (
    is_plausible,
    is_routine,
    is_supported_report_type,
    plausible_or_null,
)
from aneroid.functions.units import round_half_up
from aneroid.operators.joins import join_lookup
from aneroid.operators.skew import task_count
from aneroid.schemas import MEASURES
from aneroid.scratch import materialize

SWING_PERCENTILE = 90
MIN_CHANGES_PER_MONTH = 12


def clean_hourly_observations(observations: DataFrame) -> DataFrame:
    """Return one row of valid measures for each station and clock hour that has reports.

    Reports are deduplicated to their last loaded version. A plausible value is faulty if it is a pressure spike or
    falls within a stuck-sensor run. Each measure takes the hour's latest valid routine value, falling back to the
    latest valid synoptic one. Precipitation takes the maximum routine value, since synoptic reports accumulate it
    over six hours.
    """
    reports = materialize(
        get_latest_versions(observations.filter(is_supported_report_type()), MEASURES)
    )
    spikes = materialize(
        find_pressure_spikes(observations).select("id", lit(True).alias("is_spike"))
    )
    num_partitions = task_count(reports.sparkSession, reports.count())
    flagged = join_lookup(reports, spikes, ["id"], "left", tasks=num_partitions)
    flagged = flagged.withColumn("hour", to_epoch_hour(col("obs_date")))
    flagged = join_lookup(
        flagged,
        _stuck_runs_by_hour(observations),
        ["station", "hour"],
        "left",
        tasks=num_partitions,
    )

    is_suspect = {
        "tmp": _in_stuck_run("tmp"),
        "slp": _in_stuck_run("slp") | col("is_spike"),
    }
    is_faulty = {
        measure: (flag & is_plausible(measure)).eqNullSafe(True)
        for measure, flag in is_suspect.items()
    }
    valid_values = {
        measure: when(~is_faulty.get(measure, lit(False)), plausible_or_null(measure))
        for measure in MEASURES
    }
    precedence = pmod(to_epoch_micros(col("obs_date")), lit(MICROS_PER_HOUR)) + when(
        is_routine(), MICROS_PER_HOUR
    ).otherwise(0)
    measure_aggs = {
        measure: max_by(value, when(value.isNotNull(), precedence))
        for measure, value in valid_values.items()
    }
    measure_aggs["prp"] = F.max(when(is_routine(), valid_values["prp"]))
    # Most hours have a single report, so map-side aggregation would only add memory pressure to the scan tasks.
    by_hour = flagged.withColumn("obs_hour", from_epoch_hour(col("hour"))).repartition(
        num_partitions, "station", "obs_hour"
    )
    return by_hour.groupBy("station", "obs_hour").agg(
        count("*").alias("n_reports"),
        sum(map(count_if, is_faulty.values())).alias("n_faulty"),
        *[value.alias(measure) for measure, value in measure_aggs.items()],
    )


def swing_trends(observations: DataFrame) -> DataFrame:
    """Compute the seasonal Sen's slope of each station's large 24-hour pressure changes, in inHg per year.

    A month's swing is the `SWING_PERCENTILE` percentile of its absolute changes, excluding spikes. A slope is computed
    for every pair of years within a calendar month, and `trend` is their median (the lower median for an even count).
    All collected arrays are bounded: at most 744 changes per month, and one swing per year.
    """
    spikes = materialize(
        find_pressure_spikes(observations).select("station", "obs_date")
    )
    valid_pressures = join_lookup(
        filter_plausible_pressures(observations), spikes, spikes.columns, "left_anti"
    )
    obs_hour = from_epoch_hour(col("hour"))
    monthly_swings = (
        hourly_changes(valid_pressures, 24)
        .groupBy(
            "station", month(obs_hour).alias("month"), year(obs_hour).alias("year")
        )
        .agg(
            _percentile(F.abs("change"), SWING_PERCENTILE).alias("swing"),
            count("*").alias("n_changes"),
        )
        .filter(col("n_changes") >= MIN_CHANGES_PER_MONTH)
    )
    slope = round_half_up(col("later.swing") - col("earlier.swing")) / (
        col("later.year") - col("earlier.year")
    )
    return (
        monthly_swings.groupBy("station", "month")
        .agg(collect_list(struct("year", "swing")).alias("years"))
        .select("station", "years", explode("years").alias("earlier"))
        .select("station", "earlier", explode("years").alias("later"))
        .filter("earlier.year < later.year")
        .groupBy("station")
        .agg(
            F.min("earlier.year").alias("first_year"),
            F.max("later.year").alias("last_year"),
            count("*").alias("n_pairs"),
            count_if(slope > 0).alias("n_growing"),
            count_if(slope < 0).alias("n_shrinking"),
            _percentile(slope, 50).alias("trend"),
        )
    )


def _stuck_runs_by_hour(observations: DataFrame) -> DataFrame:
    """Collect the stuck-sensor `runs` that overlap each station-hour (at most two per measure)."""
    hours = sequence(to_epoch_hour(col("first_date")), to_epoch_hour(col("last_date")))
    by_hour = (
        stuck_sensors(observations)
        .withColumn("hour", explode(hours))
        .groupBy("station", "hour")
    )
    return materialize(
        by_hour.agg(
            collect_list(struct("measure", "first_date", "last_date")).alias("runs")
        )
    )


def _in_stuck_run(measure: str) -> Column:
    obs_date = col("obs_date")
    return exists(
        "runs",
        lambda run: (run.measure == measure)
        & obs_date.between(run.first_date, run.last_date),
    )


def _percentile(value: Column, percent: int) -> Column:
    """Build an exact nearest-rank percentile aggregate. Collects all values, so use it only on small groups."""
    return get(
        sort_array(collect_list(value)),
        expr(f"int((count(*) * {percent} - 1) div 100)"),
    )

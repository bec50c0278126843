"""Per-station climate summaries: daily and monthly aggregates, extremes, rain, wind and visibility."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    first,
    get,
    lit,
    month,
    try_divide,
    when,
    year,
)

from aneroid.analysis.places import station_states
from aneroid.analysis.series import (
    hourly_window,
    filter_valid_keys,
    get_latest_versions,
    aggregate_hourly,
    filter_routine_reports,
)
from aneroid.functions.clock import from_epoch_hour
from aneroid.functions.measures import (
    is_plausible,
    is_routine,
    is_supported_report_type,
    plausible_or_null,
)
from aneroid.functions.parsing import part
from aneroid.functions.statistics import correlation, slope
from aneroid.functions.units import MPH_PER_METRE_PER_SECOND, round_half_up
from aneroid.operators.joins import join_lookup
from aneroid.operators.runs import number_runs
from aneroid.scratch import materialize
from aneroid.transforms.cleaning import METRIC_SPECS

# Base temperature for heating and cooling degree days, in Fahrenheit.
DEGREE_DAY_BASE = 65

# Compass sectors clockwise from north, and the lower bounds in mph of wind speed classes 1, 2 and 3.
SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
SPEED_CLASS_LOWER_BOUNDS = (5, 15, 25)

# Visibility or ceiling, in miles, below which an hour is classified as fog, poor visibility or low cloud.
FOG_VISIBILITY_THRESHOLD = 0.62
POOR_VISIBILITY_THRESHOLD = 3
LOW_CEILING_THRESHOLD = 0.19


def daily_summary(observations: DataFrame) -> DataFrame:
    """Aggregate temperature, pressure, wind, precipitation and degree days per station and day.

    Routine reports repeat the past hour's precipitation, so only each hour's maximum counts towards the total.
    """
    reports = get_latest_versions(
        observations, ["tmp", "slp", "wnd", "prp"], regroup=True
    )
    # If reports are already partitioned by day, aggregate within partitions so only daily aggregates are reshuffled.
    partition_cols = ["day"] if "day" in reports.columns else []
    hourly = aggregate_hourly(
        reports,
        *partition_cols,
        reports=count("*"),
        tmp_low=F.min(plausible_or_null("tmp")),
        tmp_high=F.max(plausible_or_null("tmp")),
        slp_low=F.min(plausible_or_null("slp")),
        slp_high=F.max(plausible_or_null("slp")),
        slp_sum=F.sum(plausible_or_null("slp")),
        slp_count=count(plausible_or_null("slp")),
        wnd=F.max(plausible_or_null("wnd")),
        prp=F.max(when(is_routine(), plausible_or_null("prp"))),
    )
    degrees_above_base = (F.min("tmp_low") + F.max("tmp_high")) / 2 - DEGREE_DAY_BASE
    return hourly.groupBy(
        "station", from_epoch_hour(col("hour")).cast("date").alias("obs_day")
    ).agg(
        F.sum("reports").alias("n_reports"),
        F.min("tmp_low").alias("tmp_min"),
        F.max("tmp_high").alias("tmp_max"),
        F.min("slp_low").alias("slp_min"),
        F.max("slp_high").alias("slp_max"),
        try_divide(F.sum("slp_sum"), F.sum("slp_count")).alias("slp_mean"),
        F.max("wnd").alias("wnd_max"),
        F.sum("prp").alias("prp_total"),
        round_half_up(_clip_at_zero(-degrees_above_base), 3).alias("heating_degrees"),
        round_half_up(_clip_at_zero(degrees_above_base), 3).alias("cooling_degrees"),
    )


def temperature_anomalies(observations: DataFrame) -> DataFrame:
    """Compare each station's monthly mean temperature with its calendar-month normal and with the previous year."""
    monthly_means = (
        get_latest_versions(observations, ["tmp"])
        .filter(is_plausible("tmp"))
        .groupBy("station", col("obs_date").cast("date").alias("day"))
        .agg(avg("tmp").alias("tmp"))
        .groupBy(
            "station", year("day").alias("obs_year"), month("day").alias("obs_month")
        )
        .agg(count("*").alias("n_days"), avg("tmp").alias("mean_tmp"))
    )
    mean = col("mean_tmp")
    year_window = Window.partitionBy("station", "obs_month").orderBy("obs_year")
    all_years_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return monthly_means.withColumns(
        {
            "normal_tmp": avg(mean).over(all_years_window),
            "anomaly": when(
                count("*").over(all_years_window) > 1,
                mean - avg(mean).over(all_years_window),
            ),
            "vs_last_year": mean - first(mean).over(year_window.rangeBetween(-1, -1)),
        }
    )


def station_records(observations: DataFrame) -> DataFrame:
    """Return each station's all-time extremes, with their first and last occurrence and occurrence count."""
    record_specs = {
        "lowest_tmp": (F.min, plausible_or_null("tmp")),
        "highest_tmp": (F.max, plausible_or_null("tmp")),
        "lowest_slp": (F.min, plausible_or_null("slp")),
        "highest_slp": (F.max, plausible_or_null("slp")),
        "highest_wnd": (F.max, plausible_or_null("wnd")),
        "highest_prp": (F.max, when(is_routine(), plausible_or_null("prp"))),
    }
    reports = filter_valid_keys(observations)
    extremes = reports.groupBy("station").agg(
        *[agg_fn(value).alias(kind) for kind, (agg_fn, value) in record_specs.items()]
    )
    return (
        join_lookup(reports, materialize(extremes), ["station"])
        .withColumns(
            {
                kind: when(value == col(kind), col(kind))
                for kind, (_, value) in record_specs.items()
            }
        )
        .unpivot(
            ["station", "obs_date"], list(record_specs), "record_kind", "record_value"
        )
        .filter(col("record_value").isNotNull())
        .distinct()
        .groupBy("station", "record_kind", "record_value")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            count("*").alias("n_times"),
        )
    )


def rain_events(observations: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Sessionize wet hours at most `max_gap_hours` apart into events, with rainfall and minimum pressure for each."""
    hourly = aggregate_hourly(
        filter_routine_reports(observations),
        rain=F.max(when(col("prp") > 0, plausible_or_null("prp"))),
        slp=F.min(plausible_or_null("slp")),
    )
    is_dry = col("rain").isNull()
    wet_hour = when(~is_dry, col("hour"))
    previous_wet_hour = F.max(wet_hour).over(
        hourly_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        number_runs(
            hourly,
            hourly_window(),
            is_dry | (col("hour") - previous_wet_hour <= max_gap_hours),
        )
        .withColumn(
            "last_wet", F.max(wet_hour).over(Window.partitionBy("station", "run"))
        )
        .filter(col("hour") <= col("last_wet"))
        .groupBy("station", "run")
        .agg(
            from_epoch_hour(F.min("hour")).alias("start_hour"),
            from_epoch_hour(F.max("hour")).alias("end_hour"),
            count("rain").alias("wet_hours"),
            round_half_up(F.sum("rain")).alias("total_prp"),
            F.max("rain").alias("peak_prp"),
            F.min("slp").alias("min_slp"),
        )
        .drop("run")
    )


def wind_rose(raw: DataFrame) -> DataFrame:
    """Count each station's reports by compass sector and speed class. Only the raw layer has wind direction."""
    winds = raw.filter(
        col("station").isNotNull()
        & is_supported_report_type()
        & col("wnd").rlike(r"^[0-9]+,[^,]*,[^,]*,[0-9]+(?:,|\z)")
    ).select(
        "station",
        part(col("wnd"), METRIC_SPECS["wind_deg"].part)
        .try_cast("double")
        .alias("direction"),
        part(col("wnd"), METRIC_SPECS["wind_ms"].part)
        .try_cast("double")
        .alias("speed"),
    )
    direction = col("direction")
    speed = col("speed")
    compass_sector = get(
        lit(list(SECTORS)), (direction / 45 + 0.5).try_cast("int") % len(SECTORS)
    )
    sector = (
        when(speed == 0, "CALM").when(direction > 360, "VAR").otherwise(compass_sector)
    )
    speed_class = sum(
        (speed / 10 * MPH_PER_METRE_PER_SECOND >= bound).cast("int")
        for bound in SPEED_CLASS_LOWER_BOUNDS
    )
    return (
        winds.filter(speed != METRIC_SPECS["wind_ms"].missing)
        .groupBy("station", sector.alias("sector"), speed_class.alias("speed_class"))
        .agg(count("*").alias("n_reports"))
        .withColumn(
            "share",
            col("n_reports") / F.sum("n_reports").over(Window.partitionBy("station")),
        )
    )


def low_visibility(observations: DataFrame, locations: DataFrame) -> DataFrame:
    """Count station-hours with fog, poor visibility and low cloud per state and calendar month."""
    has_poor_visibility = col("vis") < POOR_VISIBILITY_THRESHOLD
    has_low_cloud = col("cig") < LOW_CEILING_THRESHOLD
    conditions = {
        "n_hours": lit(True),
        "fog_hours": col("vis") < FOG_VISIBILITY_THRESHOLD,
        "poor_vis_hours": has_poor_visibility,
        "low_cloud_hours": has_low_cloud,
        "restricted_hours": has_poor_visibility | has_low_cloud,
    }
    valid_reports = filter_valid_keys(observations).filter(
        is_plausible("vis") | is_plausible("cig")
    )
    return (
        aggregate_hourly(
            valid_reports,
            vis=F.min(plausible_or_null("vis")),
            cig=F.min(plausible_or_null("cig")),
        )
        .groupBy("station", month(from_epoch_hour(col("hour"))).alias("obs_month"))
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
        .join(station_states(locations), "station")
        .groupBy("state", "obs_month")
        .agg(*[F.sum(name).alias(name) for name in conditions])
        .withColumn("restricted_share", col("restricted_hours") / col("n_hours"))
        .drop("restricted_hours")
    )


def measure_correlations(observations: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Compute the correlation with pressure and the least-squares slope per inHg for each station and measure."""
    other_measures = ["tmp", "dew", "wnd", "vis", "prp"]
    slp, value = col("slp"), col("value")
    return (
        get_latest_versions(
            filter_routine_reports(observations), ["slp", *other_measures]
        )
        .filter(is_plausible("slp"))
        .withColumns(
            {measure: plausible_or_null(measure) for measure in other_measures}
        )
        .unpivot(["station", "slp"], other_measures, "measure", "value")
        .filter(value.isNotNull())
        .groupBy("station", "measure")
        .agg(
            count("*").alias("n_pairs"),
            correlation(slp, value).alias("correlation"),
            slope(slp, value).alias("slope"),
        )
        .filter(col("n_pairs") >= min_pairs)
    )


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0.0).otherwise(value)

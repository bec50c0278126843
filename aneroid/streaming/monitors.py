"""Streams that maintain small status tables.

Bounded state (one row per station or month) is kept in Spark's state store. State that grows over time is kept in
warehouse tables, and each batch reads only the partitions that it can affect.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    last_day,
    lit,
    month,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from aneroid.analysis.series import (
    filter_valid_keys,
    aggregate_hourly,
    filter_valid_readings,
)
from aneroid.functions.clock import from_epoch_hour, hours_interval, year_month
from aneroid.functions.measures import is_plausible, is_supported_report_type
from aneroid.operators.runs import number_runs
from aneroid.operators.skew import task_rows
from aneroid.scratch import materialize
from aneroid.streaming.alerts import is_on_time
from aneroid.streaming.runner import start_stream
from aneroid.transforms.cleaning import parse_report_time
from aneroid.warehouse import Change, Table, Warehouse
from aneroid.warehouse.edits import get_affected_partitions, read_time_range, upsert
from aneroid.warehouse.layout import by_month_clustered_by_region_day
from aneroid.warehouse.tables import (
    LATE_PERIODS,
    LATEST_CONDITIONS,
    REGION_HOURS,
    STATION_HOUR_TOTALS,
    STATION_SESSIONS,
)

# A reporting session ends after this many hours of inactivity.
SESSION_GAP_HOURS = 4

# A month is refreshed this many hours after it ends; data landing from then on requires another refresh.
REFRESH_DELAY_HOURS = 24


def latest_conditions(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each station's last report time, report count and latest plausible pressure and temperature."""

    def latest_reading(measure: str) -> list[Column]:
        report = F.max(when(is_plausible(measure), struct("obs_date", "id", measure)))
        return [
            report[measure].alias(measure),
            report["obs_date"].alias(f"{measure}_date"),
        ]

    conditions = (
        filter_valid_keys(observations)
        .groupBy("station")
        .agg(
            F.max("obs_date").alias("last_seen"),
            count("*").alias("n_reports"),
            *latest_reading("slp"),
            *latest_reading("tmp"),
        )
    )
    return _start_upsert_stream(
        conditions, warehouse, LATEST_CONDITIONS, ["station"], every
    )


def late_periods(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly counts of late-arriving raw reports, and flag months in which any missed the refresh."""
    obs_date = col("obs_date")
    landed_at = col("landed_at")
    month_end = date_add(last_day(obs_date), 1).cast("timestamp_ntz")
    periods = (
        raw.filter(is_supported_report_type())
        .select(parse_report_time().alias("obs_date"), landed_at)
        .filter(obs_date.isNotNull())
        .groupBy(F.year(obs_date).alias("obs_year"), month(obs_date).alias("obs_month"))
        .agg(
            count("*").alias("n_rows"),
            count_if(~is_on_time()).alias("n_late"),
            count_if(year_month(landed_at) > year_month(obs_date)).alias(
                "n_after_month"
            ),
            F.max(landed_at).alias("last_landed"),
            bool_or(landed_at >= month_end + hours_interval(REFRESH_DELAY_HOURS)).alias(
                "needs_refresh"
            ),
        )
    )
    return _start_upsert_stream(
        periods, warehouse, LATE_PERIODS, ["obs_year", "obs_month"], every
    )


def region_hours(
    observations: DataFrame,
    station_regions: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain pressure statistics per region and hour.

    Distinct station counts are not additive across batches, so each batch appends partial aggregates per station and
    hour, and the affected region-hours are recomputed from all of their partial aggregates.

    A batch too large for one task clusters its aggregates by region and day. In months with no earlier data, each
    station has one row per hour, because it appears once in `station_regions`. Those rows can then be counted by the
    task that reads their file, avoiding the shuffle for a distinct count.
    """
    key = ["region", "obs_hour"]
    regions = materialize(station_regions.select("station", "region"))
    clustered_table = replace(
        STATION_HOUR_TOTALS, partitioning=by_month_clustered_by_region_day("obs_hour")
    )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        hourly_df = aggregate_hourly(
            filter_valid_readings(batch_df),
            n_readings=count("*"),
            min_slp=F.min("slp"),
            max_slp=F.max("slp"),
            sum_slp=F.sum("slp"),
        )
        enriched_df = hourly_df.join(regions, "station").withColumn(
            "obs_hour", from_epoch_hour(col("hour"))
        )
        is_large = bool(batch_df.select(lit(1)).offset(task_rows(change.spark)).take(1))
        table = clustered_table if is_large else STATION_HOUR_TOTALS
        stored_months = set(change.partitions(table))
        written = change.append(table, enriched_df.select(*table.columns))
        totals = written.rows
        has_history = not stored_months.isdisjoint(written.folders.values())
        if has_history:
            affected_hours = totals.select(*key).distinct()
            totals = read_time_range(
                change, STATION_HOUR_TOTALS, totals, "obs_hour"
            ).join(affected_hours, key, "left_semi")
        region_stats = totals.groupBy(*key).agg(
            F.sum("n_readings").alias("n_readings"),
            (
                count("*")
                if is_large and not has_history
                else count_distinct("station")
            ).alias("n_stations"),
            F.min("min_slp").alias("min_slp"),
            F.max("max_slp").alias("max_slp"),
            (F.sum("sum_slp") / F.sum("n_readings")).alias("mean_slp"),
        )
        upsert(change, REGION_HOURS, region_stats, key)

    return start_stream(
        REGION_HOURS.name, observations, warehouse, process_batch, every
    )


def station_sessions(
    observations: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize each station's reports. A late report that closes a gap merges two sessions."""

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        # Reports in the same clock hour always share a session, so pre-aggregate to at most one row per station-hour.
        partial_sessions = aggregate_hourly(
            filter_valid_keys(batch_df),
            session_start=F.min("obs_date"),
            session_end=F.max("obs_date"),
            n_reports=count("*"),
        ).drop("hour")
        if not change.has(STATION_SESSIONS):
            change.append(STATION_SESSIONS, _merge_sessions(partial_sessions))
            return
        partial_sessions = materialize(_merge_sessions(partial_sessions))
        mergeable_df = materialize(_read_mergeable_sessions(change, partial_sessions))
        years = get_affected_partitions(STATION_SESSIONS, mergeable_df)
        unaffected_df = change.read(STATION_SESSIONS, years).join(
            mergeable_df, ["station", "session_start"], "left_anti"
        )
        change.clear(STATION_SESSIONS, years)
        change.append(
            STATION_SESSIONS,
            unaffected_df.unionByName(
                _merge_sessions(partial_sessions.unionByName(mergeable_df))
            ),
        )

    return start_stream(
        STATION_SESSIONS.name, observations, warehouse, process_batch, every
    )


def _read_mergeable_sessions(change: Change, partial_sessions: DataFrame) -> DataFrame:
    """Read stored sessions that overlap, or are less than the session gap from, a partial session of their station."""
    gap = hours_interval(SESSION_GAP_HOURS)
    start = col("session_start")
    end = col("session_end")
    bounds_df = partial_sessions.select(
        col("station").alias("of"),
        (start - gap).alias("after"),
        (end + gap).alias("before"),
    )
    first_year = bounds_df.agg(F.min(F.year("after"))).first()[0]
    years = [
        year
        for year in change.partitions(STATION_SESSIONS)
        if first_year is not None and year >= first_year
    ]
    join_condition = (
        (col("station") == col("of")) & (end > col("after")) & (start < col("before"))
    )
    return change.read(STATION_SESSIONS, years).join(
        bounds_df, join_condition, "left_semi"
    )


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each station's partial sessions that overlap or are less than the session gap apart."""
    window = Window.partitionBy("station").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        number_runs(
            partial_sessions,
            window,
            col("session_start") < max_previous_end + hours_interval(SESSION_GAP_HOURS),
        )
        .groupBy("station", "run")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("run")
    )


def _start_upsert_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    key: list[str],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that upserts each batch of updated aggregate rows into `table`."""
    return start_stream(
        table.name,
        aggregated_df,
        warehouse,
        lambda change, batch_df: upsert(change, table, batch_df, key),
        every,
    )

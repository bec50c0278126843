"""Test that task count scales with the input and task size stays bounded, regardless of spark.sql.shuffle.partitions."""

import re
from datetime import date, timedelta

import pytest

from aneroid.analysis import climate, hourly, sensors, series
from aneroid.plans.catalog import PLANS
from aneroid.warehouse.tables import OBSERVATIONS
from tests.support import (
    assert_matches_sql,
    at,
    make_df,
    largest_task_share,
    make_observation,
    get_physical_plan,
    collect_sorted_rows,
)

TASK_ROWS = 100


@pytest.fixture(autouse=True)
def small_tasks(as_for_large_data, setting):
    setting("spark.aneroid.taskRows", TASK_ROWS)
    setting("spark.sql.shuffle.partitions", 2)


@pytest.fixture(params=[1_200, 3_600])
def n_reports(request):
    return request.param


@pytest.fixture
def reports(spark, n_reports):
    """Return six reports per station, two hours apart, with alternating pressure and constant temperature."""
    timestamps = [at("2024-01-01") + timedelta(hours=hour) for hour in range(0, 12, 2)]
    rows = [
        make_observation(n, timestamps[n % 6], station=f"S{n // 6}", slp=29.0 + n % 2)
        for n in range(n_reports)
    ]
    return make_df(spark, OBSERVATIONS, rows)


def assert_repartitioned_before_windows(df, n_reports):
    *_, second_stage, scan_stage = get_physical_plan(df).split("Exchange ")
    assert "Aggregate" not in scan_stage and "Window [" in second_stage
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", scan_stage)[1])
        >= n_reports / TASK_ROWS
    )


def test_stuck_sensor_detection_has_bounded_task_size(reports, n_reports):
    assert_repartitioned_before_windows(sensors.stuck_sensors(reports), n_reports)


def test_spike_detection_has_bounded_task_size(reports, n_reports):
    assert_repartitioned_before_windows(
        sensors.find_pressure_spikes(reports), n_reports
    )


def test_synoptic_agreement_has_bounded_task_size(reports, n_reports):
    assert_repartitioned_before_windows(sensors.synoptic_agreement(reports), n_reports)


def test_get_latest_versions_has_bounded_task_size(reports, n_reports):
    assert (
        largest_task_share(series.get_latest_versions(reports, ["slp"])) * n_reports
        <= 2.5 * TASK_ROWS
    )


def test_daily_summary_deduplicates_and_preaggregates_in_one_stage_with_half_size_tasks(
    reports, n_reports
):
    *_, second_stage, scan_stage = stages = get_physical_plan(
        climate.daily_summary(reports)
    ).split("Exchange ")
    assert len(stages) == 3 and "partial_sum(reports" in second_stage
    assert (
        int(re.search(r"(\d+)\), REPARTITION_BY_NUM", scan_stage)[1])
        >= 2 * n_reports / TASK_ROWS
    )


def test_daily_summary_skips_null_keys_and_counts_duplicates_once(spark):
    rows = [
        make_observation(1, "1969-12-31 23:10", prp=0.5),
        make_observation(2, "1969-12-31 23:10", prp=0.25),
        make_observation(3, "1969-12-31 23:10", report_type=None, prp=4.0),
        make_observation(4, "1970-01-01 00:00", prp=None, slp=None),
        make_observation(5, "1970-01-01 00:00", station=None),
        make_observation(6, None),
    ]
    daily_df = climate.daily_summary(make_df(spark, OBSERVATIONS, rows * TASK_ROWS))
    assert collect_sorted_rows(
        daily_df, "obs_day", "n_reports", "prp_total", "slp_mean"
    ) == [
        (date(1969, 12, 31), 2, 0.25, 30.0),
        (date(1970, 1, 1), 1, None, None),
    ]
    assert (
        collect_sorted_rows(climate.daily_summary(make_df(spark, OBSERVATIONS, [])))
        == []
    )


def test_hourly_cleaning_joins_and_aggregates_with_bounded_task_size(
    reports, n_reports
):
    hourly_df = hourly.clean_hourly_observations(reports)
    assert largest_task_share(hourly_df) * n_reports <= 2.5 * TASK_ROWS
    assert get_physical_plan(hourly_df).count(
        "SortMergeJoin"
    ) == 2 and "ENSURE_REQUIREMENTS" not in get_physical_plan(hourly_df)


@pytest.mark.parametrize(
    "name",
    [
        "stuck_sensors",
        "build_hourly_weather",
        "synoptic_hourly_agreement",
        "daily_station_summary",
    ],
)
def test_task_size_does_not_affect_results(spark, awkward_dir, name):
    assert_matches_sql(PLANS[name](spark, awkward_dir), name, awkward_dir)

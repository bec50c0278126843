"""Tests for physical plan properties that drive cost at scale: shuffles, sorts and predicate pushdown."""

import re

import pytest

from aneroid.analysis import series
from aneroid.periods import Period
from aneroid.plans.catalog import PLANS
from aneroid.plans.inputs import Inputs
from aneroid.transforms import station_files
from aneroid.warehouse.tables import OBSERVATIONS
from tests.support import get_physical_plan


@pytest.fixture
def inputs(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


@pytest.fixture(autouse=True)
def whole_plans(setting):
    setting("spark.sql.maxMetadataStringLength", 10_000)


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def get_pushed_filters(df):
    return " ".join(
        re.findall(r"PushedFilters: (.*?), ReadSchema", get_physical_plan(df))
    )


@pytest.mark.parametrize(
    ("name", "at_most"),
    [
        ("clean_observations", 0),
        ("unpack_measurements", 0),
        ("missing_value_profile", 1),
        ("pressure_change_by_clock", 1),
        ("rolling_pressure_range", 1),
        ("smoothed_pressure", 2),
        ("pressure_fall_episodes", 2),
        ("pressure_troughs", 2),
        ("rain_events", 2),
    ],
)
def test_shuffle_count_is_within_limit(spark, awkward_dir, name, at_most):
    assert count_shuffles(PLANS[name](spark, awkward_dir)) <= at_most


def test_hourly_series_are_aggregated_without_a_sort(inputs):
    assert "Sort" not in get_physical_plan(series.hourly_pressure(inputs.observations))
    assert "Sort" not in get_physical_plan(series.hourly_weather(inputs.observations))


def test_header_detection_does_not_sort_input_lines(inputs):
    first_stage = get_physical_plan(
        station_files.find_candidate_headers(inputs.downloads.lines())
    ).rpartition("Exchange ")[2]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_period_filter_is_pushed_down_to_external_table_scan(inputs):
    september_df = inputs.trial_warehouse(OBSERVATIONS).read(
        OBSERVATIONS, Period(2024, 9).months
    )
    assert (
        "GreaterThanOrEqual(obs_date,2024-09-01T00:00), LessThan(obs_date,2024-10-01"
        in get_pushed_filters(september_df)
    )

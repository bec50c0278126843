"""Test analysis boundary conditions on small synthetic datasets against hand-computed results."""

from datetime import timedelta

import pytest

from aneroid.plans.catalog import PLANS
from tests.support import (
    CSV_HEADER,
    assert_same_rows,
    at,
    csv_line,
    make_observation,
    make_raw_report,
    collect_sorted_rows,
    write_inputs,
)

START = at("2024-01-01")


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def make_time_series(station, measure, values, start=START, step=1):
    """Build reports from a sequence of values spaced `step` hours apart, or a dict mapping hour offsets to values."""
    points = (
        values.items()
        if isinstance(values, dict)
        else [(step * i, value) for i, value in enumerate(values)]
    )
    return [
        make_observation(
            0, start + timedelta(hours=hour), station=station, **{measure: value}
        )
        for hour, value in points
    ]


def make_locations(*stations):
    defaults = {"state": "AA", "lat": 40.0}
    return [
        defaults | {"location_id": i, "station": station, "lon": -100.0 + i}
        for i, station in enumerate(stations)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that assigns sequential ids to reports and runs a plan on them and any additional tables."""

    def run_plan(name, reports, *columns, **tables):
        reports_with_ids = [
            report | {"id": row_id} for row_id, report in enumerate(reports)
        ]
        return collect_sorted_rows(
            PLANS[name](
                spark, write_inputs(tmp_path, observations=reports_with_ids, **tables)
            ),
            *columns,
        )

    return run_plan


def test_trough_is_earliest_minimum_and_meets_depth_threshold_on_both_sides(run):
    def make_trough(station, end_slp, min_slp=29.94):
        return make_time_series(
            station, "slp", {0: 30.0, 5: 29.95, 6: min_slp, 7: 29.94, 12: end_slp}
        )

    reports = (
        make_trough("deep enough", 30.0)
        + make_trough("too flat", 29.99)
        + make_trough("a spike", 30.0, min_slp=29.5)
    )
    reports[1] |= {"wnd": 31.0, "prp": 0.25}
    assert run("pressure_troughs", reports) == [
        ("deep enough", hours_after_start(6), 29.94, 0.06, 0.06, 31.0, 0.25)
    ]


def test_quality_counts_sum_to_total_and_exclude_absent_precipitation_fields(run):
    raw_reports = [
        make_raw_report(slp=slp, aa1=None)
        for slp in ("10154,5", "10154,2", "99999,7", "99999,9")
    ]
    raw_reports += [
        make_raw_report(slp="10154", aa1="01,0025,9,3"),
        make_raw_report(aa1="01"),
    ]
    actual = [
        row[1:]
        for row in run("quality_code_profile", [], raw_observations=raw_reports)
        if row[1] in ("prp", "slp")
    ]
    assert actual == [("prp", 1, 0, 0, 1, 0, 1), ("slp", 6, 2, 1, 1, 2, 1)]


def test_yearly_totals_include_matches_in_remarks_and_stations_without_files(run):
    valid_line = csv_line(make_raw_report())
    files = {
        "2024/A.csv": [CSV_HEADER, valid_line],
        "2024/B.csv": [CSV_HEADER, valid_line, valid_line, "about FM-12"],
        "2024/B.old.csv": [valid_line],
    }
    lines = [
        (path, line_number, line)
        for path, content in files.items()
        for line_number, line in enumerate(content)
    ]
    reports = [
        make_observation(0, "2024-05-01", station=station) for station in "ABC"
    ] + [make_observation(0, "2023-05-01")]
    assert run("yearly_load_totals", reports, station_file_lines=lines) == [
        (2024, 2, 2, 4, 3, 3, 1)
    ]


def test_barometer_bias_ignores_single_station_days(run):
    reports = make_time_series(
        "A", "slp", [30.1, 29.6, 21.0], step=24
    ) + make_time_series("B", "slp", [29.9, 29.4], step=24)
    actual = run("barometer_bias", reports, locations=make_locations("A", "B"))
    assert_same_rows(actual, [("A", "AA", 2, 0.1), ("B", "AA", 2, -0.1)])


def test_stuck_sensor_requires_eight_hour_run_with_max_two_hour_gaps(run):
    hours_by_station = {
        "stuck": [0, 2, 4, 6, 8],
        "too short": [0, 2, 4, 6, 7.9],
        "interrupted": [0, 2, 4.1, 6, 8],
    }
    reports = [
        row
        for station, hours in hours_by_station.items()
        for row in make_time_series(station, "tmp", dict.fromkeys(hours, 50.0))
    ]
    reports += make_time_series("stuck", "tmp", {3: 1831.82})
    actual = run("stuck_sensors", [report | {"slp": None} for report in reports])
    assert actual == [
        ("stuck", "tmp", hours_after_start(0), hours_after_start(8), 50.0, 5)
    ]


def test_rain_event_spans_six_hour_gap_and_min_pressure_includes_dry_hours(run):
    reports = make_time_series(
        "A", "prp", {0.1: 0.1, 0.5: 0.3, 6.9: 0.2, 13: 0.05, 14: 39.37}
    )
    reports += make_time_series("A", "slp", {3: 29.5, 7: 29.0})
    expected = [
        ("A", hours_after_start(0), hours_after_start(6), 2, 0.5, 0.3, 29.5),
        ("A", hours_after_start(13), hours_after_start(13), 1, 0.05, 0.05, 30.0),
    ]
    assert run("rain_events", reports) == expected


def test_lead_lag_correlation_detects_two_hour_shift(run):
    pressures = [round(29.5 + hour**2 % 53 / 100, 2) for hour in range(24 * 40)]
    reports = make_time_series("west", "slp", pressures) + make_time_series(
        "east", "slp", pressures, start=hours_after_start(2)
    )
    actual = run("pressure_lead_lag", reports, locations=make_locations("west", "east"))
    perfectly_correlated = [row[:4] for row in actual if row[4] == pytest.approx(1)]
    assert (len(actual), perfectly_correlated) == (
        26,
        [("east", -2, "west", 957), ("west", 2, "east", 957)],
    )


def test_hourly_weather_prefers_valid_routine_values_and_falls_back_to_synoptic(run):
    reports = make_time_series(
        "A", "slp", {0: 30.0, 1.2: 30.3, 2.1: 30.0}
    ) + make_time_series("A", "tmp", {0: 1831.82})
    reports += [
        row | {"report_type": "FM-12", "prp": 0.9}
        for row in make_time_series("A", "slp", {1: 30.01, 2.5: 30.02})
    ]
    assert run(
        "build_hourly_weather",
        reports,
        "obs_hour",
        "n_reports",
        "n_faulty",
        "tmp",
        "slp",
        "prp",
    ) == [
        (hours_after_start(0), 1, 0, None, 30.0, 0.0),
        (hours_after_start(1), 2, 1, 60.0, 30.01, 0.0),
        (hours_after_start(2), 2, 0, 60.0, 30.0, 0.0),
    ]


def test_trend_is_lower_median_of_slopes_within_calendar_months(run):
    def make_month_reports(year_month, swing, n_changes=12):
        pressures = {hour: 30.0 for hour in range(n_changes)} | {
            24 + hour: 30 + swing for hour in range(n_changes)
        }
        return make_time_series(
            "A", "slp", pressures | {24: 30.29}, start=at(f"{year_month}-01")
        )

    reports = (
        make_month_reports("2021-03", 0.10)
        + make_month_reports("2022-03", 0.20)
        + make_month_reports("2023-03", 0.16)
    )
    reports += (
        make_month_reports("2020-07", 0.05)
        + make_month_reports("2022-07", 0.05)
        + make_month_reports("2024-07", 0.25, n_changes=11)
    )
    assert run("pressure_swing_trends", reports) == [("A", 2020, 2023, 4, 2, 1, 0.0)]

"""Tests for timestamp arithmetic and calendar periods."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from aneroid.functions import clock
from aneroid.periods import Period
from tests.support import at, make_df, collect_sorted_rows

# Covers a pre-epoch time, the DST gap, the DST overlap and the end of the supported date range.
TIMES = [
    at("1969-12-31 23:59:59.999999"),
    at("2024-03-10 02:30"),
    at("2024-11-03 01:30"),
    at("9999-12-31 23:59:59.1"),
]


def test_epoch_conversions_round_trip_without_time_zone_shift(spark):
    time = col("time")
    result_df = make_df(spark, "time timestamp_ntz", zip(TIMES)).select(
        clock.to_epoch_micros(time),
        clock.from_epoch_micros(clock.to_epoch_micros(time)),
        clock.from_epoch_hour(clock.to_epoch_hour(time)),
    )
    assert collect_sorted_rows(result_df) == [
        (
            (t - at("1970-01-01")) // timedelta(microseconds=1),
            t,
            t.replace(minute=0, second=0, microsecond=0),
        )
        for t in TIMES
    ]


def test_period_bounds_months_and_previous_period():
    december = Period.parse("2023-12")
    assert (december.start, december.end, december.months) == (
        "2023-12-01 00:00:00",
        "2024-01-01 00:00:00",
        [202312],
    )
    assert Period(2024, 1).previous == december
    assert Period.parse("2023").end == december.end
    assert Period(2024).previous.months == list(range(202301, 202313))


@pytest.mark.parametrize("text", ["2024-13", "2024-0", "2024-", "12345", "September"])
def test_period_parse_rejects_invalid_input(text):
    with pytest.raises(ValueError):
        Period.parse(text)

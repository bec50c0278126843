"""Joins stay balanced without AQE when a third of all stations have the same call sign, position or `fall_share`."""

import pytest
from pyspark.sql.functions import lit

from aneroid.analysis import neighbours, regional
from aneroid.operators import components, joins, proximity
from aneroid.warehouse.tables import LOCATIONS, OBSERVATIONS
from tests.support import make_df, largest_task_share, make_observation

STATIONS = range(3_000)


@pytest.fixture
def join_shares(as_for_large_data, setting, monkeypatch):
    """Record the fraction of rows in the largest partition of each large join in the modules under test."""
    setting("spark.sql.adaptive.skewJoin.enabled", False)
    setting("spark.sql.shuffle.partitions", 12)
    shares = []

    def join_and_record_skew(*args, **kwargs):
        joined_df = joins.join_lookup(*args, **kwargs)
        # Skip the final graph iterations, which join too few rows for any key to reach the hot-key threshold.
        if args[0].count() >= len(STATIONS) / 2:
            shares.append(largest_task_share(joined_df.select()))
        return joined_df

    for module in (components, proximity, regional):
        monkeypatch.setattr(module, "join_lookup", join_and_record_skew)
    return shares


def test_site_grouping_handles_skewed_call_signs_and_positions(spark, join_shares):
    def make_location(n):
        lon = 170.0 if n % 3 == 1 else -170 + n / 10
        return {
            "location_id": n,
            "station": f"S{n}",
            "icao": "" if n % 3 else "HUB",
            "lat": 10.0,
            "lon": lon,
        }

    sites_df = neighbours.group_stations_by_site(
        make_df(spark, LOCATIONS, map(make_location, STATIONS))
    )
    assert sites_df.filter("site_size = 1000").count() == 2_000
    assert len(join_shares) >= 3 and max(join_shares) < 0.25


def test_station_ranking_handles_skewed_fall_share(spark, join_shares):
    reports = [
        make_observation(
            n * 30 + step,
            f"2024-01-{1 + step // 8:02d} {step % 8 * 3:02d}:00",
            station=f"S{n}",
            slp=slp,
        )
        for n in STATIONS
        for step in range(10 + n % 19)
        for slp in [30 - 0.1 * min(step, 1 + n % 7) * bool(n % 3)]
    ]
    observations_df = make_df(spark, OBSERVATIONS, reports)
    regions_df = observations_df.select(
        "station", lit("NORTH").alias("region")
    ).distinct()
    assert (
        regional.rank_stations(observations_df, regions_df, min_changes=1)
        .filter("fall_share = 0")
        .count()
        == 1_000
    )
    assert len(join_shares) == 1 and max(join_shares) < 0.2

"""Tests that storm tracking recovers simulated low-pressure systems moving across a synthetic station network."""

import math
from datetime import timedelta

import numpy as np
import pytest

from aneroid.analysis.storms import build_storm_tracks, summarise_tracks
from aneroid.plans import spatial
from aneroid.warehouse.tables import LOCATIONS, OBSERVATIONS
from tests.support import at, distance_km, make_df, make_observation

START, HOURS = at("2023-12-31 12:00"), 30


def storm_centre(lat, hour):
    """Return the (lat, lon) at the given hour of a storm moving due east across the date line."""
    return lat, 172 + 0.5 * hour


def make_storm_weather(lows):
    """Simulate a two-degree station grid around lows deepening by 0.01 inHg/hour. One distant station has a spike."""
    positions = [
        (lat + lat_offset, lon)
        for lat in lows
        for lat_offset in (-3, -1, 1, 3)
        for lon in range(166, 196, 2)
    ]
    locations = [
        {
            "location_id": i,
            "station": str(i),
            "lat": float(lat),
            "lon": (lon + 180.0) % 360 - 180,
        }
        for i, (lat, lon) in enumerate([*positions, (0, 20)])
    ]
    observations = []
    for hour in range(HOURS):
        for location in locations:
            km = min(
                distance_km((location["lat"], location["lon"]), storm_centre(lat, hour))
                for lat in lows
            )
            slp = 30.0 - (0.7 + 0.01 * hour) * math.exp(-((km / 600) ** 2))
            slp = 28.0 if location is locations[-1] and hour == 9 else round(slp, 2)
            time = START + timedelta(hours=hour, minutes=53)
            observations.append(
                make_observation(
                    len(observations), time, station=location["station"], slp=slp
                )
            )
    return observations, locations


def split_tracks(tracks_df):
    points = tracks_df.toArrow().to_pandas().sort_values("point_no")
    return [track for _, track in points.groupby("track_id")]


def test_tracks_two_lows_with_expected_path_speed_and_deepening(spark):
    observations, locations = make_storm_weather(lows=[-40, 50])
    input_dfs = make_df(spark, OBSERVATIONS, observations), make_df(
        spark, LOCATIONS, locations
    )
    tracks_df = build_storm_tracks(*input_dfs, min_points=1, min_stations=1)
    tracks = sorted(split_tracks(tracks_df), key=lambda track: track.lat.mean())

    assert [len(track) for track in tracks] == [HOURS, HOURS]
    for track, lat in zip(tracks, [-40, 50]):
        errors_km = [
            distance_km(position, storm_centre(lat, hour))
            for hour, position in enumerate(zip(track.lat, track.lon))
        ]
        assert max(errors_km) < 60
        assert track.speed_kmh.to_numpy() == pytest.approx(
            distance_km(storm_centre(lat, 0), storm_centre(lat, 1)), rel=0.15
        )
        assert track.heading.to_numpy() == pytest.approx(90, abs=3)
        assert track.deepening.mean() == pytest.approx(0.01, abs=0.002)

    summaries = summarise_tracks(tracks_df).toArrow().to_pandas().set_index("track_id")
    assert len(summaries) == len(tracks)
    for track in tracks:
        summary = summaries.loc[track.track_id.iloc[0]]
        deepest = track.loc[track.slp.idxmin()]
        assert (summary.first_hour, summary.last_hour) == (
            START,
            START + timedelta(hours=HOURS - 1),
        )
        assert summary.path_km == pytest.approx(
            summary.mean_speed_kmh * (HOURS - 1), rel=0.02
        )
        assert list(summary[["min_slp", "deepest_hour", "deepest_lon"]]) == list(
            deepest[["slp", "obs_hour", "lon"]]
        )


def test_low_pressure_at_single_station_produces_no_track(spark):
    readings = [
        make_observation(hour, START + timedelta(hours=hour), station="0", slp=29.0)
        for hour in range(HOURS)
    ]
    locations_df = make_df(
        spark, LOCATIONS, [{"location_id": 0, "station": "0", "lat": 40.0, "lon": 5.0}]
    )
    assert build_storm_tracks(
        make_df(spark, OBSERVATIONS, readings), locations_df
    ).isEmpty()


def test_track_points_are_unique_chronological_and_low_pressure(spark, data_dir):
    tracks = split_tracks(spatial.storm_tracks(spark, data_dir))
    points = [point for track in tracks for point in zip(track.station, track.obs_hour)]
    assert 0 < len(points) == len(set(points))
    for track in tracks:
        assert track.point_no.tolist() == list(range(1, track.n_points.max() + 1))
        assert set(np.diff(track.obs_hour) / np.timedelta64(1, "h")) <= {1, 2, 3}
        assert track.path_km.is_monotonic_increasing and track.slp.max() <= 29.6

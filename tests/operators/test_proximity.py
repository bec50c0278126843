"""Test spherical proximity searches against a brute-force comparison of all pairs."""

import math
import random
from itertools import combinations

import pytest

from aneroid.operators import proximity
from aneroid.operators.proximity import links_within_radius, nearest
from tests.support import (
    assert_same_rows,
    reference_connected_components,
    distance_km,
    make_df,
    collect_sorted_rows,
)

POINTS_SCHEMA = "point int, lat double, lon double"


@pytest.fixture(
    params=[proximity.FEW_TARGETS, 2], ids=["stopping early", "descending fully"]
)
def depth(request, monkeypatch):
    monkeypatch.setattr(proximity, "FEW_TARGETS", request.param)


def make_points():
    """Generate points worldwide, in a dense cluster, at one location, near a pole and along the antimeridian."""
    rng = random.Random(11)
    positions = [
        (math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180))
        for _ in range(120)
    ]
    positions += [(rng.gauss(48, 0.05), rng.gauss(11, 0.05)) for _ in range(250)]
    positions += [(48.0, 11.0)] * 200
    positions += [(rng.uniform(89.96, 90), rng.uniform(-180, 180)) for _ in range(30)]
    positions += [
        (rng.uniform(0, 0.1), rng.choice([-1, 1]) * rng.uniform(179.98, 180))
        for _ in range(30)
    ]
    return [(point_id, *position) for point_id, position in enumerate(positions)]


def brute_force_nearest_neighbours(origins, targets, k):
    for origin_id, *origin in origins:
        candidates = [
            (distance_km(origin, target), target_id)
            for target_id, *target in targets
            if target_id != origin_id
        ]
        candidates.sort(key=lambda pair: (math.floor(pair[0] * 1000 + 0.5), pair[1]))
        yield from (
            (origin_id, rank, target_id, km)
            for rank, (km, target_id) in enumerate(candidates[:k], 1)
        )


def test_finds_nearest_neighbours_at_any_distance(spark, depth):
    points = make_points()
    targets = points[::2]
    result_df = nearest(
        make_df(spark, POINTS_SCHEMA, points), make_df(spark, POINTS_SCHEMA, targets), 5
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        brute_force_nearest_neighbours(points, targets, 5),
    )


def test_returns_all_targets_including_antipodes_when_fewer_than_k(spark):
    points = [(1, 10.0, 20.0), (2, -10.0, -160.0), (3, 10.0, 20.0)]
    points_df = make_df(spark, POINTS_SCHEMA, points)
    assert collect_sorted_rows(
        nearest(points_df, points_df, 5), "point", "place", "neighbour"
    ) == [row[:3] for row in brute_force_nearest_neighbours(points, points, 5)]


def test_excludes_targets_from_other_groups(spark):
    points_df = make_df(
        spark,
        f"{POINTS_SCHEMA}, week int",
        [(1, 0.0, 1.0, 1), (2, 0.0, 1.1, 2), (3, 50.0, 1.0, 1)],
    )
    assert collect_sorted_rows(
        nearest(points_df, points_df, 1, within=["week"]), "point", "neighbour"
    ) == [(1, 3), (3, 1)]


def test_links_within_radius_preserve_connectivity_with_fewer_edges(spark, depth):
    points = make_points()
    close_pairs = [
        (a[0], b[0])
        for a, b in combinations(points, 2)
        if distance_km(a[1:], b[1:]) <= 1
    ]
    edges = collect_sorted_rows(
        links_within_radius(make_df(spark, POINTS_SCHEMA, points), 1.0)
    )
    assert reference_connected_components(
        range(len(points)), edges
    ) == reference_connected_components(range(len(points)), close_pairs)
    assert len(edges) < len(close_pairs) / 5

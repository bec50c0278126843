"""Test least squares, k-means and exponential smoothing against NumPy and pure Python references."""

import numpy as np
import pytest

from aneroid.operators.kmeans import with_clusters
from aneroid.operators.regression import fit_per_group
from aneroid.operators.runs import smooth_exponentially
from tests.support import assert_same_rows, make_df, collect_sorted_rows

VECTORS_SCHEMA = "id int, vector array<double>"


def test_fits_least_squares_per_group_and_skips_rank_deficient_groups(spark):
    rng = np.random.default_rng(2)
    rows = []
    expected = []
    for key in "abc":
        features = rng.normal(size=(60, 2))
        target = features @ rng.normal(size=2) + rng.normal(5, 1, size=60)
        coefficients, (rss,), *_ = np.linalg.lstsq(
            np.column_stack([features, np.ones(60)]), target
        )
        rows += [
            (key, *values) for values in np.column_stack([features, target]).tolist()
        ]
        expected.append((key, *coefficients.tolist(), float(np.sqrt(rss / 60))))
    rows += [("collinear", x / 7, 2 * x / 7, x % 3.0) for x in range(9)] + [
        ("alone", 1.0, 2.0, 3.0)
    ]

    fits_df = fit_per_group(
        make_df(spark, "key string, u double, v double, y double", rows),
        "key",
        ["u", "v"],
        "y",
    )
    assert_same_rows(
        collect_sorted_rows(fits_df, "key", "u", "v", "intercept", "rmse"), expected
    )


def test_kmeans_converges_and_is_independent_of_row_order(spark):
    vectors = np.random.default_rng(4).normal(size=(150, 3))
    rows = list(enumerate(vectors.tolist()))
    assignments = collect_sorted_rows(
        with_clusters(make_df(spark, VECTORS_SCHEMA, rows), "id", "vector", 4),
        "id",
        "cluster",
    )
    assert assignments == collect_sorted_rows(
        with_clusters(make_df(spark, VECTORS_SCHEMA, rows[::-1]), "id", "vector", 4),
        "id",
        "cluster",
    )

    clusters = np.array([cluster for _, cluster in assignments])
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()


def test_cluster_count_is_capped_at_distinct_vector_count(spark):
    rows = [(i, [float(i % 2)]) for i in range(10)]
    assert (
        len(
            set(
                collect_sorted_rows(
                    with_clusters(
                        make_df(spark, VECTORS_SCHEMA, rows), "id", "vector", 4
                    ),
                    "cluster",
                )
            )
        )
        == 2
    )


@pytest.mark.parametrize("weight", [0.01, 0.2, 0.9])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rows = [
        ("a", step, value)
        for step, value in enumerate(
            np.random.default_rng(6).normal(30, 1, 10_000).tolist()
        )
    ]
    rows += [("b", 0, 29.0)]
    expected, smoothed = [], None
    for series, step, value in rows:
        smoothed = value if step == 0 else weight * value + (1 - weight) * smoothed
        expected.append((series, step, value, smoothed))
    input_df = make_df(spark, "series string, step int, value double", rows)
    assert_same_rows(
        collect_sorted_rows(
            smooth_exponentially(input_df, ["series"], "step", "value", weight)
        ),
        expected,
    )

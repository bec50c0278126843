"""Test nearest-neighbour search on the sharded graph index against brute-force search."""

import math

import numpy as np
import pytest

from aneroid.llm.neighbours import build_index, search
from tests.llm.support import make_corpus_df
from tests.support import assert_same_rows, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def test_recall_on_random_and_clustered_vectors_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6_000, 48))
    points[::3] = points[0] + rng.normal(0, 0.05, (2_000, 48))
    points *= rng.uniform(0.1, 10, (6_000, 1))
    vectors_df = make_corpus_df(spark, enumerate(points.tolist()), VECTORS_SCHEMA)
    index = build_index(vectors_df, shard_vectors=3_000)
    actual = collect_sorted_rows(
        search(index, vectors_df.filter("vec_id % 20 = 0"), 5, queries_per_block=100)
    )

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    similarities = unit_vectors[::20] @ unit_vectors.T
    exact_neighbours = {
        (20 * query, neighbour)
        for query, row in enumerate(np.argsort(-similarities)[:, 1:6])
        for neighbour in row
    }
    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 6_000, 20) for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [similarities[row[0] // 20, row[2]] for row in actual], abs=1e-12
    )
    assert len(exact_neighbours & {(row[0], row[2]) for row in actual}) >= 0.95 * len(
        exact_neighbours
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 0.0]),
        *((vec_id, [3.0, 4.0]) for vec_id in range(100, 600)),
    ]
    rows += [
        (10, [1.0, 0.0]),
        (11, [1e300, 0.0]),
        (11, [1e300, 0.0]),
        (20, [1.0, 2.0, 2.0]),
        (21, [-1.0, 0.0, 0.0]),
    ]
    vectors_df = make_corpus_df(spark, rows, VECTORS_SCHEMA)
    actual_df = search(
        build_index(vectors_df, shard_vectors=200),
        vectors_df.filter("vec_id <= 20 OR vec_id = 101"),
        2,
    )
    expected = [
        (10, 1, 11, 1.0),
        (10, 2, 100, 0.6),
        (11, 1, 10, 1.0),
        (11, 2, 100, 0.6),
        (20, 1, 21, -1 / 3),
    ]
    assert_same_rows(
        collect_sorted_rows(actual_df),
        [*expected, (101, 1, 100, 1.0), (101, 2, 102, 1.0)],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbours(spark, rows):
    vectors_df = make_corpus_df(spark, rows, VECTORS_SCHEMA)
    assert collect_sorted_rows(search(build_index(vectors_df), vectors_df, 5)) == []

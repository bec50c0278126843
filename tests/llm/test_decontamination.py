"""Test greedy string tiling against a brute-force reference, using synthetic benchmark items."""

import random
from itertools import count, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aneroid.llm.decontamination import (
    find_benchmark_overlaps,
    contamination_report,
    drop_contaminated,
)
from aneroid.llm.tiling import greedy_tiles
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, random_words
from tests.support import sort_rows, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which river runs through the old town? The blue river runs past the mill."


def brute_force_tiles(pattern: list, text: list, min_length: int) -> list[tuple]:
    pattern, text, tiles = [*pattern, None], [*text, None], []

    def match_at(p: int, t: int) -> tuple:
        return (
            p,
            t,
            next(
                n
                for n in count()
                if pattern[p + n] is None or pattern[p + n] != text[t + n]
            ),
        )

    while True:
        p, t, length = max(
            (
                match_at(*starts)
                for starts in product(range(len(pattern)), range(len(text)))
            ),
            key=lambda m: m[2],
        )
        if length < min_length:
            return tiles
        pattern[p : p + length] = text[t : t + length] = [None] * length
        tiles.append((p, t, length))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(1, 2), max_size=40),
    st.lists(st.sampled_from([1, 1, 2, 2, None]), max_size=60),
    st.integers(1, 5),
)
def test_running_karp_rabin_tiling_matches_brute_force(pattern, text, min_length):
    assert greedy_tiles(pattern, text, min_length) == brute_force_tiles(
        pattern, text, min_length
    )


@pytest.mark.parametrize("bytes_per_pass", [10**6, 150])
def test_seed_join_finds_all_pairs_in_single_or_multiple_passes(spark, bytes_per_pass):
    rng = random.Random(3)
    items = [random_words(rng, rng.randint(6, 20), vocabulary=4) for _ in range(8)]
    texts = [random_words(rng, rng.randint(0, 60), vocabulary=4) for _ in range(60)]
    expected = [
        (doc_id, item_id, coverage, sorted(tiles))
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        for tiles in [brute_force_tiles(item, text, 4)]
        if (coverage := sum(tile[2] for tile in tiles) / len(item)) >= 0.5
    ]
    docs_df = make_corpus_df(spark, enumerate(map(" ".join, texts)))
    benchmark_df = make_corpus_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = collect_sorted_rows(
        find_benchmark_overlaps(docs_df, benchmark_df, bytes_per_pass=bytes_per_pass)
    )
    assert len(expected) > 30
    assert [
        (*row[:3], [tuple(tile.values()) for tile in row[3]]) for row in actual
    ] == expected


def test_detects_reordered_items_and_keeps_clean_edge_case_rows(spark):
    reordered = (
        "THE BLUE RIVER runs past the mill - so “which river runs through the old town”"
    )
    contaminated_rows = [
        (20, reordered),
        (20, reordered),
        (None, "pad " * 50_000 + QUESTION),
        (22, QUESTION[:38]),
    ]
    docs_df = make_corpus_df(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            *contaminated_rows,
            (23, "Which river runs through the city?"),
        ],
    )
    items = [
        (8, QUESTION),
        (7, QUESTION),
        (7, QUESTION),
        (1, None),
        (2, ""),
        (3, "one"),
        (None, "not like it at all"),
    ]
    overlaps_df = find_benchmark_overlaps(
        docs_df, make_corpus_df(spark, items, ITEMS_SCHEMA)
    )

    clean_ids = [*range(len(EDGE_CASE_TEXTS)), 23]
    expected_flagged = [
        (20, True, 2, 1.0, 7),
        (20, True, 2, 1.0, 7),
        (None, True, 2, 1.0, 7),
        (22, True, 2, 0.5, 7),
    ]
    assert collect_sorted_rows(contamination_report(docs_df, overlaps_df)) == sort_rows(
        expected_flagged + [(doc_id, False, 0, 0.0, None) for doc_id in clean_ids]
    )
    clean_df = drop_contaminated(docs_df, overlaps_df)
    assert (clean_df.columns, collect_sorted_rows(clean_df, "doc_id")) == (
        docs_df.columns,
        list(zip(clean_ids)),
    )


def test_empty_corpus_or_benchmark_has_no_overlaps(spark):
    assert (
        collect_sorted_rows(
            find_benchmark_overlaps(
                make_corpus_df(spark, []),
                make_corpus_df(spark, [(1, QUESTION)], ITEMS_SCHEMA),
            )
        )
        == []
    )
    assert (
        collect_sorted_rows(
            find_benchmark_overlaps(
                make_corpus_df(spark, [(1, QUESTION)]),
                make_corpus_df(spark, [], ITEMS_SCHEMA),
            )
        )
        == []
    )

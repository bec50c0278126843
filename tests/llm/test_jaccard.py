"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from aneroid.llm import jaccard
from aneroid.llm.arrays import lengths_to_offsets, mix64
from aneroid.llm.divide_skip import InvertedIndex, merge_skip
from aneroid.llm.jaccard import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, random_words, split_words
from tests.support import reference_connected_components, sort_rows, collect_sorted_rows


def brute_force_clusters(
    rows: list[tuple], size: int = 5, percent: int = 75
) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = [word.encode().lower() for word in split_words(text)]
        return {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }

    shingles = [get_shingles(text) for _, text in rows]
    pairs = combinations(
        [i for i, row in enumerate(rows) if shingles[i] and row[0] is not None], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    return sort_rows(
        (
            rows[i][0],
            len(shingles[i]),
            min(rows[member][0] for member in component),
            degrees[i],
        )
        for component in reference_connected_components(range(len(rows)), edges)
        for i in component
    )


@settings(deadline=None, database=None)
@given(st.lists(st.sets(st.integers(0, 12)).map(sorted), max_size=9), st.integers(1, 6))
def test_merge_skip_finds_all_ids_meeting_occurrence_threshold(
    posting_lists, min_occurrences
):
    counts = Counter(set_id for postings in posting_lists for set_id in postings)
    assert merge_skip(posting_lists, min_occurrences) == sorted(
        item for item in counts.items() if item[1] >= min_occurrences
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 30), min_size=8), min_size=2, max_size=20),
    st.integers(1, 16),
)
def test_divide_skip_returns_exact_overlaps(sets, min_overlap):
    query, *sets = sets
    hashes = [mix64(np.array(sorted(members), np.uint64)) for members in (query, *sets)]
    index = InvertedIndex(
        np.concatenate(hashes[1:]),
        lengths_to_offsets([len(members) for members in sets]),
    )
    overlaps = [(set_id, len(query & members)) for set_id, members in enumerate(sets)][
        1:
    ]
    actual = index.search(hashes[0], min_overlap, range(1, len(sets)))
    assert list(zip(*actual)) == [item for item in overlaps if item[1] >= min_overlap]


def test_slicing_preserves_edges_in_chains_dense_clusters_and_templated_texts(spark):
    rng = random.Random(5)

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        words = words[: len(words) - rng.randrange(3)]
        for position in rng.sample(range(len(words)), n_edits):
            words[position] = rng.choice(["x", "y", f"own{rng.random()}"])
        return words

    long_text = random_words(rng, 400)
    base = random_words(rng, 90)
    template = random_words(rng, 12)
    texts = [long_text[start : start + 74] for start in range(0, 300, 10)]
    texts += [apply_random_edits(base, rng.randrange(4)) for _ in range(150)]
    texts += [
        [*template, *(f"serial{n}-{k}-{n_unique}" for k in range(n_unique))]
        for n_unique in (1, 2)
        for n in range(20)
    ]
    texts += [random_words(rng, 30) + base[:20] for _ in range(40)] + [
        template[:10],
        template,
    ]
    rng.shuffle(texts)
    rows = list(enumerate(map(" ".join, texts)))
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_corpus_df(spark, rows), slice_classes=16)
    ) == brute_force_clusters(rows)


def test_dense_cluster_is_counted_without_all_pairs_comparison(spark, monkeypatch):
    def spy_on_tiles(*args):
        tile_counts.extend(original_tiles(*args).count().collect())
        return original_tiles(*args)

    rng = random.Random(7)
    original_tiles = jaccard._tiles
    tile_counts = []
    base = random_words(rng, 300)
    edit_positions = [
        rng.sample(range(300), 7 if doc_id % 200 == 99 else 2) for doc_id in range(600)
    ]
    texts = [
        ["x" if i in positions else word for i, word in enumerate(base)]
        for positions in edit_positions
    ]
    rows = list(enumerate(map(" ".join, texts)))
    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_corpus_df(spark, rows), slice_classes=8)
    ) == brute_force_clusters(rows)
    assert sum(tile["count"] for tile in tile_counts) < 5 * len(rows)


def test_custom_shingle_size_and_threshold_on_heavily_overlapping_sets(
    spark, as_for_large_data
):
    rng = random.Random(6)
    rows = [
        (doc_id, " ".join(random_words(rng, rng.randint(1, 14), vocabulary=4)))
        for doc_id in range(150)
    ]
    groups_df = find_near_duplicate_groups(
        make_corpus_df(spark, rows),
        shingle_words=2,
        min_similarity=0.6,
        slice_classes=20,
    )
    assert collect_sorted_rows(groups_df) == brute_force_clusters(
        rows, size=2, percent=60
    )


def test_groups_edge_case_rows_and_keeps_lowest_id_per_group(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (None, "one"),
        (70, "a repeated row"),
        (70, "a repeated row"),
    ]
    docs_df = make_corpus_df(spark, rows)
    expected = brute_force_clusters(rows)
    groups_df = find_near_duplicate_groups(docs_df)
    assert collect_sorted_rows(groups_df) == expected
    deduplicated_df = drop_near_duplicates(docs_df, groups_df)
    assert (
        deduplicated_df.columns,
        collect_sorted_rows(deduplicated_df, "doc_id"),
    ) == (docs_df.columns, sort_rows({row[2:3] for row in expected}))


def test_empty_corpus_has_no_groups(spark):
    assert (
        collect_sorted_rows(find_near_duplicate_groups(make_corpus_df(spark, []))) == []
    )

"""Test anchor-based substring deduplication against a brute-force comparison of all windows."""

import math
import random
from itertools import groupby

import pytest

from aneroid.llm.substrings import difference_cover, remove_repeated_passages
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, random_words, split_words
from tests.support import sort_rows, collect_sorted_rows


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_rank, results = {}, []
    for _, rank, words in sorted(docs, key=lambda doc: doc[1]):
        for start in range(len(words) - window + 1):
            first_rank.setdefault(tuple(words[start : start + window]), rank)
    for doc_id, rank, words in docs:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if first_rank[tuple(words[i : i + window])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        deduped_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed),
                deduped_text,
                [(span[0], span[-1] + 1) for span in spans],
            )
        )
    return sort_rows(results)


def run_substring_dedup(spark, rows: list[tuple], window: int) -> list[tuple]:
    result = remove_repeated_passages(make_corpus_df(spark, rows), window).collect()
    return sort_rows(
        (*row[:4], [tuple(span) for span in row.removed]) for row in result
    )


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_cover_covers_every_offset(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    assert all(
        any((residue + offset) % period in cover for residue in cover)
        for offset in range(period)
    )


@pytest.mark.parametrize("window", [2, 13, 50])
def test_removes_only_full_window_duplicates_at_every_alignment(spark, window):
    rng, texts = random.Random(window), []
    for offset_a, offset_b, length in [
        (a, b, window - delta) for a in range(21) for b in range(21) for delta in (0, 1)
    ]:
        passage = random_words(rng, length)
        texts += [
            random_words(rng, offset) + passage + random_words(rng, offset % 3)
            for offset in (offset_a, offset_b)
        ]
    texts += [random_words(rng, 300, vocabulary=2) for _ in range(10)]
    rows = list(enumerate(map(" ".join, texts)))
    assert run_substring_dedup(spark, rows, window) == brute_force_dedup(rows, window)


def test_handles_edge_case_texts_duplicate_rows_and_null_ids(spark):
    passage = "\t\n".join(random_words(random.Random(0), 20))
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (-5, passage),
        (-5, passage),
        (None, passage),
        (90, passage.upper()),
    ]
    assert run_substring_dedup(spark, rows, 13) == brute_force_dedup(rows, 13)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert collect_sorted_rows(
        remove_repeated_passages(make_corpus_df(spark, rows))
    ) == brute_force_dedup(rows, 13)

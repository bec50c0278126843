"""Test word splitting, hashing and grouping against pure Python reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from aneroid.llm.arrays import (
    coverage_mask,
    group_hashes,
    pack_segments,
    unpack_segments,
)
from aneroid.llm.documents import batch_slices
from aneroid.llm.words import Words, split_on_whitespace, extract_lowercase_words
from tests.llm.support import EDGE_CASE_TEXTS, split_words

TEXTS = [text or "" for text in EDGE_CASE_TEXTS]


def to_word_lists(words: Words) -> list[list[str]]:
    flat_words = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [flat_words[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aaaaab\x00é \n", max_size=40), max_size=8))
@example(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_on_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    assert to_word_lists(words) == [split_words(text) for text in texts]
    flat_words = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_normalization_lowercases_and_strips_punctuation_across_scripts():
    words = extract_lowercase_words(
        pa.array(["“Ärger”, don't—ΣΟΦΙΑ 42!", "...", "a b"])
    )
    assert to_word_lists(words) == [
        ["ärger", "don", "t", "σοφια", "42"],
        [],
        ["a", "b"],
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 1, 2, 2**63, 2**63 + 1, 2**64 - 1]), max_size=30))
def test_grouping_distinguishes_hashes_differing_only_in_low_bits(values):
    hashes = np.array(values, np.uint64)
    groups = group_hashes(hashes)
    expected_arrays = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    for actual, expected in zip(
        (groups.keys, groups.first_places(), groups.numbers(), groups.sizes()),
        expected_arrays,
    ):
        assert actual.tolist() == expected.tolist()


def test_batching_limits_size_without_splitting_texts():
    texts = pa.array(["aa", "bb", "c" * 9, "", "dddd", "e"])
    batches = [texts[row_slice].to_pylist() for row_slice in batch_slices(texts, 4)]
    assert batches == [["aa", "bb"], ["c" * 9], ["", "dddd"], ["e"]]


def test_unpacks_segments_from_sliced_array():
    values, offsets = unpack_segments(
        pack_segments(np.arange(6, dtype=np.uint32), np.array([0, 2, 2, 6]))[1:],
        np.uint32,
    )
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5], [0, 0, 4])


def test_coverage_mask_handles_overlapping_and_out_of_bounds_spans():
    assert np.flatnonzero(coverage_mask(np.array([-2, 4, 5, 9]), 3, 10)).tolist() == [
        0,
        4,
        5,
        6,
        7,
        9,
    ]

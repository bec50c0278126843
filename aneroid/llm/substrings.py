"""Substring deduplication: remove passages found in an earlier document, using difference-cover anchors.

A difference cover modulo v is a set of residues whose pairwise differences produce every residue. For any two
positions, there is therefore a common shift of less than v that moves both into the cover. An anchor is the sequence of
`window - v + 1` words starting at a position in the cover. Two equal windows always share an anchor at the same offset,
wherever they occur, even though only some positions are hashed: 3 in 7 for 13-word windows, 6 in 31 for 60-word ones.

Each repeated anchor is extended by v - 1 words on both sides, and only the windows within that range are compared.
The result is identical to comparing all windows.
"""

from itertools import combinations, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from aneroid.llm.arrays import (
    HashGroups,
    coverage_mask,
    group_hashes,
    lengths_to_offsets,
    pack_segments,
    concat_ranges,
    segment_sums,
)
from aneroid.llm.blocks import DocumentBlocks, HashAggregates
from aneroid.llm.documents import select_id_and_text
from aneroid.llm.words import Words, split_on_whitespace, rolling_hashes

WINDOW_WORDS = 13

# Periods that have a perfect difference cover, in which each nonzero difference occurs exactly once.
_PERFECT_PERIODS = (1, 3, 7, 13, 21, 31)

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every sequence of `window` words that also appears in a document with a smaller `doc_id`.

    Each output row has `doc_id`, `n_words`, `n_removed`, the remaining words joined by single spaces as `text`, and the
    `removed` spans as zero-based, end-exclusive word ranges. Windows are matched on the original text, before removal.

    Null text has no words. Repeats within a document are kept, and rows with the same id are not deduplicated against
    each other. Rows with a null id are ordered last.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    period = max(period for period in _PERFECT_PERIODS if 2 * period <= window + 2)
    search = _RepeatedPassageSearch(window, period, difference_cover(period))
    blocks = DocumentBlocks(select_id_and_text(docs))
    anchor_counts = blocks.totals(search.count_anchors, [np.add])
    min_doc_ids = blocks.totals(
        search.claim_windows, [np.minimum], given=[anchor_counts]
    )
    return blocks.map(search.cut, _RESULT_SCHEMA, given=[anchor_counts, min_doc_ids])


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum-size set of residues whose pairwise differences cover every residue modulo `period`."""
    candidates = (
        (0, *rest) for size in count() for rest in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


class _RepeatedPassageSearch(NamedTuple):
    """The three passes over a document block: count anchors, find each window's minimum `doc_id`, remove duplicates."""

    window: int
    period: int
    cover: tuple[int, ...]

    def count_anchors(self, docs: pa.RecordBatch) -> HashAggregates:
        words = split_on_whitespace(docs["text"])
        _, anchors = self._anchors(words, words.hashes())
        return HashAggregates(anchors.keys, anchors.sizes())

    def claim_windows(
        self, docs: pa.RecordBatch, anchor_counts: np.ndarray
    ) -> HashAggregates:
        words = split_on_whitespace(docs["text"])
        starts, windows = self._extended(words, anchor_counts)
        return HashAggregates(
            windows.keys,
            windows.reduce(np.minimum, _doc_ids_by_word(docs, words)[starts]),
        )

    def cut(
        self, docs: pa.RecordBatch, anchor_counts: np.ndarray, min_doc_ids: np.ndarray
    ) -> dict:
        words = split_on_whitespace(docs["text"])
        starts, windows = self._extended(words, anchor_counts)
        duplicate_starts = starts[
            min_doc_ids[windows.numbers()] < _doc_ids_by_word(docs, words)[starts]
        ]
        is_removed = coverage_mask(duplicate_starts, self.window, len(words.starts))
        return {
            "doc_id": docs["doc_id"],
            "n_words": words.counts(),
            "n_removed": segment_sums(is_removed, words.offsets),
            "text": _join_selected_words(words, ~is_removed),
            "removed": _selected_spans(words, is_removed),
        }

    def _anchors(
        self, words: Words, hashes: np.ndarray
    ) -> tuple[np.ndarray, HashGroups]:
        length = self.window - self.period + 1
        starts = words.window_starts(length)
        in_cover = np.isin(np.arange(self.period), self.cover)
        starts = starts[
            in_cover[concat_ranges(0, words.counts())[starts] % self.period]
        ]
        return starts, group_hashes(rolling_hashes(hashes, length)[starts])

    def _extended(
        self, words: Words, anchor_counts: np.ndarray
    ) -> tuple[np.ndarray, HashGroups]:
        """Return the starts and hash groups of windows that contain an anchor repeated in the corpus."""
        hashes = words.hashes()
        anchor_starts, anchors = self._anchors(words, hashes)
        repeated_starts = anchor_starts[anchor_counts[anchors.numbers()] > 1]
        starts = words.window_starts(self.window)
        starts = starts[
            coverage_mask(
                repeated_starts - (self.period - 1), self.period, len(hashes)
            )[starts]
        ]
        return starts, group_hashes(rolling_hashes(hashes, self.window)[starts])


def _doc_ids_by_word(docs: pa.RecordBatch, words: Words) -> np.ndarray:
    return np.repeat(
        docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), words.counts()
    )


def _join_selected_words(words: Words, mask: np.ndarray) -> pa.Array:
    """Join the words selected by `mask` in each text with single spaces."""
    boundaries = np.zeros(len(words.data) + 1, np.int8)
    boundaries[words.starts[mask]], boundaries[words.ends[mask]] = 1, -1
    selected_bytes = words.data[np.cumsum(boundaries[:-1], dtype=np.int8).view(bool)]
    selected_words = pack_segments(
        selected_bytes, lengths_to_offsets((words.ends - words.starts)[mask])
    ).cast(pa.string())
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lengths_to_offsets(mask)[words.offsets], selected_words
        ),
        " ",
    )


def _selected_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive words selected by `mask` in each text."""
    positions = concat_ranges(0, words.counts())[mask]
    text_indices = words.text_numbers()[mask]
    is_start = (np.diff(positions, prepend=-2) != 1) | (
        np.diff(text_indices, prepend=-1) != 0
    )
    spans = pa.StructArray.from_arrays(
        [positions[is_start], positions[np.roll(is_start, -1)] + 1], ["start", "end"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices[is_start], np.arange(len(words.offsets))), spans
    )

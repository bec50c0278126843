"""Vectorized word tokenization and hashing for batches of texts, without creating a Python object per word.

Words and n-grams are compared by 64-bit hashes. Among n distinct values, a given one collides with another
with probability n / 2**64.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aneroid.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mix64,
    unpack_segments,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Odd multiplier for the Karp-Rabin hashes: 2**64 divided by the golden ratio.
HASH_BASE = 0x9E3779B97F4A7C15

_NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Tokenized texts: word w is `data[starts[w]:ends[w]]`, and text t has words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that lies within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(self.counts() - length + 1, 0)
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts into the matches of `WORD_PATTERN`, without normalizing them."""
    return _split(texts, _NON_WHITESPACE)


def extract_lowercase_words(texts: pa.Array) -> Words:
    """Extract lowercased runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return _split(normalized, _ALPHANUMERIC)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in 8-byte chunks, so that most words need a single step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, n_extra_chunks)
    positions = np.repeat(starts[long_spans], n_extra_chunks) + 8 * chunk_indices
    chunks = (
        uint64_view[positions]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_extra_chunks) - positions, 8)
        ]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + chunk_indices.view(np.uint64) * HASH_BASE),
        lengths_to_offsets(n_extra_chunks)[:-1],
    )
    return mix64(hashes + lengths.astype(np.uint64))


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of `length` consecutive hashes, indexed by start position."""
    n_windows = max(len(hashes) - length + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, length):
        window_hashes *= HASH_BASE
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes


def _split(texts: pa.Array, word_byte_table: bytes) -> Words:
    # Append a space to each text so its last word does not merge with the first word of the next.
    data, offsets = unpack_segments(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" "), np.uint8
    )
    in_word = np.frombuffer(data.tobytes().translate(word_byte_table), bool)
    starts, ends = (
        np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, offsets))

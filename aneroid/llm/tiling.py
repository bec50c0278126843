"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993).

A tile is a substring common to two sequences. Tiles are selected longest first and never overlap in either
sequence. They can appear in any order, so copied text is detected even when its sentences are reordered.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from aneroid.llm.words import HASH_BASE

_INITIAL_SEARCH_LENGTH = 16
_MODULUS = 1 << 64


class Tile(NamedTuple):
    """A match of `length` tokens, starting at `pattern_start` in the pattern and `text_start` in the text."""

    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Return the tiles of at least `min_length` tokens, longest first. None tokens never match.

    Ties are broken by earliest position in the pattern, then in the text. Each pass scans the unmarked tokens for
    matches of at least the search length, which is halved between passes until it reaches `min_length`.
    """
    pattern = list(pattern)
    text = list(text)
    tiles = []
    search_length = max(min(_INITIAL_SEARCH_LENGTH, len(pattern)), min_length)
    while True:
        tiles += _mark_tiles(
            pattern,
            text,
            list(_find_maximal_matches(pattern, text, search_length)),
            search_length,
        )
        if (
            search_length == min_length
            or len(pattern) - pattern.count(None) < min_length
        ):
            return tiles
        search_length = max(search_length // 2, min_length)


def _rolling_hashes(tokens: list[int | None], length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of every window of `length` unmarked tokens."""
    outgoing_weight = pow(HASH_BASE, length, _MODULUS)
    hash_value = run_length = 0
    for end, token in enumerate(tokens):
        if token is None:
            hash_value = run_length = 0
            continue
        outgoing = tokens[end - length] if run_length >= length else 0
        hash_value = (
            hash_value * HASH_BASE + token - outgoing * outgoing_weight
        ) % _MODULUS
        run_length = run_length + 1
        if run_length >= length:
            yield end - length + 1, hash_value


def _find_maximal_matches(
    pattern: list[int | None], text: list[int | None], search_length: int
) -> Iterator[Tile]:
    """Yield matches of at least `search_length` unmarked tokens that cannot be extended in either direction."""

    def tokens_match(p: int, t: int) -> bool:
        return (
            0 <= p < len(pattern)
            and 0 <= t < len(text)
            and pattern[p] is not None
            and pattern[p] == text[t]
        )

    starts_by_hash = defaultdict(list)
    for p, hash_value in _rolling_hashes(pattern, search_length):
        starts_by_hash[hash_value].append(p)
    for t, hash_value in _rolling_hashes(text, search_length):
        for p in starts_by_hash.get(hash_value, ()):
            if tokens_match(p - 1, t - 1):
                continue
            length = 0
            while tokens_match(p + length, t + length):
                length += 1
            if length >= search_length:
                yield Tile(p, t, length)
            if length == len(pattern):
                return


def _mark_tiles(
    pattern: list[int | None],
    text: list[int | None],
    matches: list[Tile],
    search_length: int,
) -> list[Tile]:
    """Select tiles from the matches and mark their tokens in place. Requeue the unmarked parts of occluded matches."""
    queue = [(-length, p, t) for p, t, length in matches]
    tiles = []
    heapq.heapify(queue)
    while queue:
        neg_length, p, t = heapq.heappop(queue)
        length = -neg_length
        unmarked = [
            pattern[p + offset] is not None and text[t + offset] is not None
            for offset in range(length)
        ]
        if all(unmarked):
            pattern[p : p + length] = text[t : t + length] = [None] * length
            tiles.append(Tile(p, t, length))
            continue
        for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
            offsets = list(run)
            if is_unmarked and len(offsets) >= search_length:
                heapq.heappush(queue, (-len(offsets), p + offsets[0], t + offsets[0]))
    return tiles

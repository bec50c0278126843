"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015): a self-indexing sequence of token ids.

Each id is encoded as its index in the sorted alphabet. Bit plane 0 holds the most significant bit of every code. The
codes are then stably partitioned by that bit, zeros first, and plane 1 holds their next bit, and so on. Rank (counting
the ones before a position) maps a position to the next plane, and select (finding the n-th one or zero) maps it back.
"""

from typing import NamedTuple

import numpy as np

from aneroid.llm.arrays import find, lengths_to_offsets

BLOCK_BITS = 512

_BLOCK_WORDS = BLOCK_BITS // 64
_LOW_BIT_MASKS = np.array([(1 << count) - 1 for count in range(65)], np.uint64)

# Planes are reordered in chunks that fit in the CPU cache.
_CHUNK_BITS = 64 * BLOCK_BITS


class WaveletMatrix(NamedTuple):
    """A sequence of `size` token ids from the sorted `alphabet`, supporting access, rank and select queries.

    `planes` has one row of little-endian 64-bit words per code bit, packed LSB first and zero-padded to
    `size // BLOCK_BITS + 1` blocks. `directory` holds the number of ones before each block of each plane.
    """

    size: int
    alphabet: np.ndarray
    planes: np.ndarray
    directory: np.ndarray

    def to_columns(self) -> dict[str, int | bytes]:
        """Serialize the matrix to the column values stored in a shard file."""
        arrays = {
            "alphabet": self.alphabet,
            "planes": self.planes,
            "directory": self.directory,
        }
        return {"n_tokens": self.size} | {
            name: array.tobytes() for name, array in arrays.items()
        }

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for level, plane in enumerate(self.planes):
            bits = plane.view(np.uint8)[positions >> 3] >> (positions & 7) & 1
            codes = codes << 1 | bits
            positions = self._descend(level, positions, bits)
        return self.alphabet[codes]

    def rank(self, token: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each position in `ends`."""
        code = self._code(token)
        if code < 0:
            return np.zeros(len(ends), np.int64)
        positions = self._bottom(code, np.append(0, ends))
        return positions[1:] - positions[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `token` with the given zero-based ranks, which must exist."""
        if not len(ranks):
            return np.empty(0, np.int64)
        code = self._code(token)
        positions = self._bottom(code, np.zeros(1, np.int64)) + ranks
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            bit = code >> shift & 1
            positions = self._nth_bit(level, bit, positions - bit * self._zeros(level))
        return positions

    def decode(self) -> np.ndarray:
        """Reconstruct the full id sequence by inverting each plane's permutation, last plane first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, level in enumerate(reversed(range(len(self.planes)))):
            zeros, ones = np.split(codes, [self._zeros(level)])
            ones |= 1 << shift
            unread = [zeros, ones]
            codes = np.empty_like(codes)
            bits = np.unpackbits(
                self.planes[level].view(np.uint8), count=self.size, bitorder="little"
            ).view(bool)
            for start in range(0, self.size, _CHUNK_BITS):
                chunk = slice(start, start + _CHUNK_BITS)
                for bit, mask in enumerate((~bits[chunk], bits[chunk])):
                    positions = np.flatnonzero(mask)
                    codes[chunk][positions], unread[bit] = (
                        unread[bit][: len(positions)],
                        unread[bit][len(positions) :],
                    )
        return self.alphabet[codes]

    def _code(self, token: int) -> int:
        return int(find(self.alphabet, np.array([token]))[0])

    def _ones_before(self, level: int, positions: np.ndarray) -> np.ndarray:
        blocks, bit_offsets = np.divmod(positions, BLOCK_BITS)
        counted_bits = np.clip(
            bit_offsets[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        )
        words = (
            self.planes[level].reshape(-1, _BLOCK_WORDS)[blocks]
            & _LOW_BIT_MASKS[counted_bits]
        )
        return self.directory[level, blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def _zeros(self, level: int) -> int:
        return self.size - int(self._ones_before(level, np.array([self.size]))[0])

    def _descend(
        self, level: int, positions: np.ndarray, bits: np.ndarray | int
    ) -> np.ndarray:
        ones = self._ones_before(level, positions)
        return np.where(bits, self._zeros(level) + ones, positions - ones)

    def _bottom(self, code: int, positions: np.ndarray) -> np.ndarray:
        """Map positions through every plane to the bottom level, following the bits of `code`."""
        for level, shift in enumerate(reversed(range(len(self.planes)))):
            positions = self._descend(level, positions, code >> shift & 1)
        return positions

    def _nth_bit(self, level: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Locate the ones or zeros with the given ranks by binary search in the directory, then within the block."""
        ones = self.directory[level].astype(np.int64)
        block_ranks = ones if bit else BLOCK_BITS * np.arange(len(ones)) - ones
        positions = BLOCK_BITS * (np.searchsorted(block_ranks, ranks, "right") - 1)
        for power in reversed(range(BLOCK_BITS.bit_length() - 1)):
            candidates = positions + (1 << power)
            ones = self._ones_before(level, candidates)
            positions = np.where(
                (ones if bit else candidates - ones) <= ranks, candidates, positions
            )
        return positions


def build(ids: np.ndarray) -> WaveletMatrix:
    """Build a wavelet matrix from a non-empty array of fewer than 2**32 ids."""
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    alphabet = np.flatnonzero(is_present).astype("<u4")
    codes = (np.cumsum(is_present) - 1).astype(np.min_scalar_type(len(alphabet)))[ids]
    n_levels, n_blocks = _shape(len(ids), len(alphabet))
    planes = np.zeros((n_levels, n_blocks * _BLOCK_WORDS), "<u8")
    for level, plane in enumerate(planes):
        bits = codes & (1 << n_levels - 1 - level) != 0
        packed = np.packbits(bits, bitorder="little")
        plane.view(np.uint8)[: len(packed)] = packed
        if level + 1 < n_levels:
            chunks = [
                slice(start, start + _CHUNK_BITS)
                for start in range(0, len(ids), _CHUNK_BITS)
            ]
            codes = np.concatenate(
                [
                    codes[chunk].compress(mask[chunk])
                    for mask in (~bits, bits)
                    for chunk in chunks
                ]
            )
    block_ones = (
        np.bitwise_count(planes).reshape(n_levels, n_blocks, _BLOCK_WORDS).sum(axis=2)
    )
    directory = np.array([lengths_to_offsets(ones)[:-1] for ones in block_ones], "<u4")
    return WaveletMatrix(len(ids), alphabet, planes, directory)


def from_columns(
    n_tokens: int, alphabet: bytes, planes: bytes, directory: bytes
) -> WaveletMatrix:
    """Deserialize a matrix from the values returned by `to_columns`."""
    ids = np.frombuffer(alphabet, "<u4")
    n_levels, _ = _shape(n_tokens, len(ids))
    words = np.frombuffer(planes, "<u8")
    counts = np.frombuffer(directory, "<u4")
    return WaveletMatrix(
        n_tokens, ids, words.reshape(n_levels, -1), counts.reshape(n_levels, -1)
    )


def _shape(size: int, alphabet_size: int) -> tuple[int, int]:
    """Return the number of planes and the number of blocks per plane."""
    return max((alphabet_size - 1).bit_length(), 1), size // BLOCK_BITS + 1

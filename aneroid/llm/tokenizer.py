"""Text tokenization using a vocabulary file from the `tokenizers` library."""

import json
import os
import string
import unicodedata
from array import array
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from aneroid.llm.arrays import (
    find,
    group_hashes,
    lengths_to_offsets,
    pack_segments,
    concat_ranges,
    segment_sums,
    unpack_segments,
)
from aneroid.llm.words import hash_spans

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_REMEMBERED_PIECES = 1 << 21
_PIECES_PER_TEXT = 16
_TEXTS_PER_CALL = 64

# UTF-8 leading bytes that cannot start a whitespace character. The four excluded bytes can start non-ASCII whitespace.
_IS_NON_WHITESPACE_BYTE = np.array(
    [byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)]
)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`.

    Operators take the file contents and serialize them with their tasks, so executors do not need access to the file.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class Encoder:
    """Caching encoder that returns the same ids as running `tokenizers` on full texts without adding special tokens.

    A byte-level tokenizer always starts a new token at a space followed by a visible character, and at punctuation
    following a letter. Texts are split into pieces at these boundaries, and only cache misses are passed to the
    library. Other tokenizer types fall back to encoding full texts. Truncation and padding are disabled.
    """

    def __init__(self, vocabulary: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        description = json.loads(vocabulary)
        self._token_bytes = _byte_level_token_lengths(description)
        self._is_mark = _splittable_punctuation_mask(description)
        self._ends_letter = _letter_suffix_mask()
        self._known = np.empty(0, np.uint64)
        self._known_spans = np.empty((2, 0), np.int64)
        self._known_ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            return self._ask_library(texts)
        id_buffer, (starts, lengths), piece_offsets = self._encode_by_piece(texts)
        return (
            id_buffer[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[piece_offsets],
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        if self._token_bytes is None:
            return np.diff(self._ask_library(texts)[1])
        _, (_, lengths), piece_offsets = self._encode_by_piece(texts)
        return segment_sums(lengths, piece_offsets)

    def _encode_by_piece(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer, each piece's start and length in it, and each text's offset into the pieces."""
        data, offsets = unpack_segments(texts, np.uint8)
        bounds, joinable = self._cuts(data, offsets)
        pieces = group_hashes(hash_spans(data, bounds[:-1], bounds[1:]))
        cache_indices = find(self._known, pieces.keys)
        is_miss = cache_indices < 0
        misses = pieces.first_places()[is_miss]
        ids, id_offsets = self._encode_pieces(
            data,
            bounds[misses],
            bounds[misses + 1] - bounds[misses],
            joinable[bounds[misses]],
        )

        id_buffer = np.concatenate([self._known_ids, ids])
        spans = np.empty((2, len(cache_indices)), np.int64)
        spans[:, ~is_miss] = self._known_spans[:, cache_indices[~is_miss]]
        spans[:, is_miss] = len(self._known_ids) + id_offsets[:-1], np.diff(id_offsets)
        if max(len(self._known), len(self._known_ids) // 8) < _REMEMBERED_PIECES:
            insert_indices = np.searchsorted(self._known, pieces.keys[is_miss])
            self._known = np.insert(self._known, insert_indices, pieces.keys[is_miss])
            self._known_spans = np.insert(
                self._known_spans, insert_indices, spans[:, is_miss], axis=1
            )
            self._known_ids = id_buffer
        return (
            id_buffer,
            spans.take(pieces.numbers(), axis=1),
            np.searchsorted(bounds, offsets),
        )

    def _cuts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the piece boundaries and a per-byte mask of where joinable pieces start.

        A joinable piece encodes to the same ids when appended to any other piece.
        """
        joinable = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        joinable[spaces] = _IS_NON_WHITESPACE_BYTE[data[spaces + 1]]
        joinable[offsets[offsets > 0] - 1] = False

        is_boundary = joinable.copy()
        punctuation = (
            np.flatnonzero(
                np.frombuffer(data[2:].tobytes().translate(self._is_mark), bool)
            )
            + 2
        )
        is_boundary[punctuation] = self._ends_letter[
            data[punctuation - 2], data[punctuation - 1]
        ]
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary), joinable

    def _encode_pieces(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        joinable: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces concatenated into longer texts, then split the ids by piece using each token's byte length."""
        byte_offsets = lengths_to_offsets(sizes)
        is_text_start = ~joinable | (np.arange(len(starts)) % _PIECES_PER_TEXT == 0)
        joined_texts = pack_segments(
            data[concat_ranges(starts, sizes)],
            byte_offsets[np.append(is_text_start, True)],
        )
        ids, _ = self._ask_library(joined_texts.cast(pa.string()))
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        encodings = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        ids, offsets = array("I"), [0]
        for encoding in chain.from_iterable(encodings):
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return np.array(ids, np.uint32), np.array(offsets, np.int64)


def _splittable_punctuation_mask(description: dict) -> bytes:
    """Return a byte lookup table marking punctuation that does not appear in any added token."""
    punctuation = set(string.punctuation).difference(
        *(token["content"] for token in description["added_tokens"])
    )
    return bytes(chr(byte) in punctuation for byte in range(256))


def _letter_suffix_mask() -> np.ndarray:
    """Return a lookup table of UTF-8 byte pairs guaranteed to end a letter in both old and new Unicode versions."""
    mask = np.zeros((256, 256), bool)
    for character in map(chr, range(0x800)):
        if character.isalpha() and unicodedata.ucd_3_2_0.category(character).startswith(
            "L"
        ):
            mask[..., *character.encode()] = True
    return mask


def _byte_level_token_lengths(description: dict) -> np.ndarray | None:
    """Return the byte length of each token by id, or None if texts cannot safely be encoded in pieces."""
    pre_tokenizer = description["pre_tokenizer"] or {}
    model = description["model"]
    added_tokens = description["added_tokens"]
    splits_at_spaces = (
        pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
    )
    alters_text = description["normalizer"] or pre_tokenizer.get("add_prefix_space")
    alters_tokens = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    spans_spaces = any(
        token["lstrip"] or token["rstrip"] or " " in token["content"]
        for token in added_tokens
    )
    if (
        not splits_at_spaces
        or model.get("type") != "BPE"
        or alters_text
        or alters_tokens
        or spans_spaces
    ):
        return None
    if (
        any(token["single_word"] for token in added_tokens)
        or sum(len(token) == 1 for token in model["vocab"]) < 256
    ):
        return None
    length_by_id = {token_id: len(token) for token, token_id in model["vocab"].items()}
    length_by_id |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    lengths = np.zeros(max(length_by_id) + 1, np.int64)
    lengths[list(length_by_id)] = list(length_by_id.values())
    return lengths

"""Test cached piecewise encoding against full-text encoding with the Hugging Face tokenizer."""

import os
import string
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Tokenizer

from aneroid.llm import tokenizer
from aneroid.llm.tokenizer import Encoder, read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS

FRAGMENTS = [
    *" " * 6,
    *"\n\t\x1c\x85\xa0  　aé7.'«—あ😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXTS = [text or "" for text in EDGE_CASE_TEXTS]


def assert_encoding_matches_library(
    encoder: Encoder, hf_tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [
        encoding.ids
        for encoding in hf_tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder.lengths(pa.array(texts, pa.string())).tolist() == [
        len(token_ids) for token_ids in expected
    ]


@pytest.fixture(scope="module")
def byte_level() -> tuple[Encoder, Tokenizer]:
    return Encoder(read_vocabulary()), Tokenizer.from_str(read_vocabulary())


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=8)
)
@example(TEXTS)
@example(["ends in a blank ", "starts with a letter", " ", " a", "a"])
def test_piecewise_encoding_matches_full_text_encoding(byte_level, texts):
    assert_encoding_matches_library(*byte_level, texts)


def test_punctuation_after_low_code_points_matches_hf_tokenizer(byte_level):
    texts = [
        "".join(f" {code:c}{punct}s{code:c}{punct}." for punct in string.punctuation)
        for code in range(0x900)
    ]
    assert_encoding_matches_library(*byte_level, texts)


@pytest.mark.parametrize(
    "added", [AddedToken("[end.turn]"), AddedToken("turn", single_word=True)]
)
def test_splitting_preserves_added_token_matches(added):
    hf_tokenizer = Tokenizer.from_str(read_vocabulary())
    hf_tokenizer.add_tokens([added])
    texts = ["so[end.turn], then", "a turn_ and a turn, or a [end.turn"]
    assert_encoding_matches_library(Encoder(hf_tokenizer.to_str()), hf_tokenizer, texts)


def test_full_cache_does_not_change_token_ids(byte_level, monkeypatch):
    monkeypatch.setattr(tokenizer, "_REMEMBERED_PIECES", 2)
    encoder = Encoder(read_vocabulary())
    for texts in (["one two three"], ["two three four five"], ["four five one"]):
        assert_encoding_matches_library(encoder, byte_level[1], texts)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    vocabulary = read_vocabulary(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    assert_encoding_matches_library(
        Encoder(vocabulary), Tokenizer.from_str(vocabulary), TEXTS
    )

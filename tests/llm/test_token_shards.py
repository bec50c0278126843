"""Test wavelet matrices and shard files against the raw token ID sequence."""

from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from aneroid.llm import wavelet
from aneroid.llm.token_shards import TokenStore, write_tokens
from aneroid.llm.tokenizer import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import sort_rows, collect_sorted_rows

# Listed in token stream order: sorted by doc_id (nulls last), then by text.
ROWS = [
    (-(2**62), "first"),
    *enumerate(EDGE_CASE_TEXTS),
    (50, "a tie"),
    (50, "twice"),
    (50, "twice"),
    (None, "no id!"),
]


@pytest.mark.parametrize("size", [1, 511, 512, 513, 70_001])
@pytest.mark.parametrize("different", [1, 2, 256, 257, 200_000])
def test_wavelet_matrix_queries_match_raw_sequence(size, different):
    rng = np.random.default_rng(size)
    ids = (3 * rng.permutation(size) % (3 * different)).astype(np.uint32)
    matrix = wavelet.from_columns(**wavelet.build(ids).to_columns())
    positions = np.append(rng.integers(0, size, 50), [0, size - 1])
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(positions), ids[positions])
    for token in (int(ids[0]), int(ids.max()), 1):
        occurrences = np.flatnonzero(ids == token)
        assert np.array_equal(
            matrix.rank(token, positions + 1),
            np.searchsorted(occurrences, positions + 1),
        )
        assert np.array_equal(
            matrix.select(token, np.arange(len(occurrences))), occurrences
        )


@pytest.fixture(scope="module")
def encoded() -> list[list[int]]:
    hf_tokenizer = Tokenizer.from_str(read_vocabulary())
    return [
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in ROWS
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens")
    write_tokens(
        make_corpus_df(spark, reversed(ROWS)),
        str(path),
        read_vocabulary(),
        shard_tokens=4,
    )
    return path


def test_documents_round_trip_in_id_order(spark, folder, encoded):
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (row[0], start, len(ids), np.array(ids, "<u4").tobytes())
        for row, start, ids in zip(ROWS, starts, encoded)
    ]
    assert collect_sorted_rows(TokenStore(spark, str(folder)).documents()) == sort_rows(
        expected
    )


def test_manifest_lists_one_file_per_shard(spark, folder, encoded):
    manifest = collect_sorted_rows(
        TokenStore(spark, str(folder)).manifest, "file", "n_tokens", "n_docs"
    )
    assert [row[0] for row in manifest] == sorted(
        path.name for path in folder.glob("shards/*.parquet")
    )
    assert [sum(row[1] for row in manifest), sum(row[2] for row in manifest)] == [
        sum(map(len, encoded)),
        len(ROWS),
    ]


def test_store_fetches_counts_and_locates_tokens(spark, folder, encoded):
    store = TokenStore(spark, str(folder))
    doc_tokens = [
        (row[0], offset, token)
        for row, ids in zip(ROWS, encoded)
        for offset, token in enumerate(ids)
    ]
    stream = [(position, *doc_token) for position, doc_token in enumerate(doc_tokens)]
    last = len(stream) - 1
    doc_ends = [row[:3] for row in stream if row[3] == 0]
    assert collect_sorted_rows(store.tokens_at([0, 900, last, last + 1, -1])) == [
        stream[0],
        stream[900],
        stream[last],
    ]
    assert collect_sorted_rows(store.tokens_at([last + 1])) == []
    assert collect_sorted_rows(store.occurrences(0)) == doc_ends
    assert collect_sorted_rows(store.count([0, 99_999])) == [
        (0, len(doc_ends)),
        (99_999, 0),
    ]


def test_write_fails_if_store_exists(spark, folder):
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(make_corpus_df(spark, ROWS[:1]), str(folder), read_vocabulary())


def test_empty_corpus_produces_empty_store(spark, tmp_path):
    assert (
        collect_sorted_rows(
            write_tokens(
                make_corpus_df(spark, []), str(tmp_path), read_vocabulary()
            ).documents()
        )
        == []
    )

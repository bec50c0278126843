"""Test the token length histogram against per-document counts."""

from tokenizers import Tokenizer

from aneroid.llm.token_counts import (
    count_tokens,
    length_histogram,
    length_quantiles,
    truncation_totals,
)
from aneroid.llm.tokenizer import read_vocabulary
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import make_df, sort_rows, collect_sorted_rows


def build_length_histogram(spark, lengths):
    return length_histogram(make_df(spark, "n_tokens long", zip(lengths)))


def test_token_counts_match_hf_tokenizer(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    hf_tokenizer = Tokenizer.from_str(read_vocabulary())
    expected = [
        (doc_id, len(hf_tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        count_tokens(make_corpus_df(spark, rows), read_vocabulary())
    ) == sort_rows(expected)


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The invalid UTF-8 byte is synthetic test data.
    docs_df = make_corpus_df(
        spark,
        [(1, b"a \xff b"), (2, "a \ufffd b".encode())],
        "doc_id long, text binary",
    )
    assert collect_sorted_rows(count_tokens(docs_df, read_vocabulary())) == [
        (1, 3),
        (2, 3),
    ]


def test_suffix_sums_give_truncated_total_for_every_length(spark, as_for_large_data):
    lengths = [i * i % 1_009 for i in range(1_500)]
    expected = []
    for limit in sorted(set(lengths)):
        tail = [n for n in lengths if n >= limit]
        truncated_total = sum(min(n, limit) for n in lengths)
        expected.append(
            (
                limit,
                lengths.count(limit),
                len(tail),
                sum(tail),
                truncated_total,
                1_500,
                sum(lengths),
            )
        )
    assert collect_sorted_rows(build_length_histogram(spark, lengths)) == expected


def test_quantiles_and_truncation_totals_are_exact_at_ties_and_between_lengths(spark):
    histogram_df = build_length_histogram(spark, [None, 2, 2, 5, 5, 5, 7, 9, 9, 30])
    quantiles_df = length_quantiles(histogram_df, [0, 0.3, 0.31, 0.7, 1])
    assert collect_sorted_rows(quantiles_df) == [
        (0, 0),
        (0.3, 2),
        (0.31, 5),
        (0.7, 7),
        (1, 30),
    ]
    expected = [(0, 9, 74, 0), (5, 4, 35, 39), (6, 4, 31, 43), (99, 0, 0, 74)]
    assert (
        collect_sorted_rows(truncation_totals(histogram_df, [0, 5, 6, 6, 99]))
        == expected
    )


def test_empty_corpus_produces_empty_histogram(spark):
    histogram_df = length_histogram(
        count_tokens(make_corpus_df(spark, []), read_vocabulary())
    )
    assert (
        collect_sorted_rows(histogram_df)
        == collect_sorted_rows(length_quantiles(histogram_df, [0.5]))
        == []
    )

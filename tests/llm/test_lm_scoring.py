"""Test the backoff automaton's scores against a token-by-token implementation of the interpolation formula."""

import math
import random
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from aneroid.llm import automaton, lm_scoring
from aneroid.llm.lm_scoring import score_documents
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, random_words, split_words
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows

INTERPOLATION_WEIGHTS = np.random.default_rng(0).uniform(0, 0.9, (4, 64))
COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "unigram_score", "score")


def reference_scores(rows: list[tuple], order: int) -> list[tuple]:
    texts = [
        ("begin", *(word.encode().lower() for word in split_words(text)), "end")
        for _, text in rows
    ]
    ngram_counts = Counter()
    context_counts = Counter()
    for text in (
        text
        for (doc_id, _), text in zip(rows, texts)
        if doc_id is not None and doc_id % 5
    ):
        for start, end in (
            (start, end)
            for end in range(1, len(text))
            for start in range(end - order + 1, end + 1)
        ):
            if start >= 0:
                ngram_counts[text[start : end + 1]] += 1
                context_counts[text[start:end]] += 1
    denominator = (
        context_counts[()] + sum(len(ngram) == 1 for ngram in ngram_counts) + 1
    )

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 1) / denominator
        context_count = context_counts[ngram[:-1]]
        weight = (
            INTERPOLATION_WEIGHTS[len(ngram) - 2, context_count.bit_length()]
            if context_count
            else 0
        )
        return weight * ngram_counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * compute_probability(ngram[1:])

    def score(text: tuple, ngram_order: int) -> float:
        return sum(
            math.log10(
                compute_probability(text[max(end - ngram_order + 1, 0) : end + 1])
            )
            for end in range(1, len(text))
        )

    known_token_counts = [
        sum((token,) in ngram_counts for token in text) for text in texts
    ]
    return [
        (
            row[0],
            len(text) - 1,
            n_known,
            context_counts[()],
            score(text, 1),
            score(text, order),
        )
        for row, text, n_known in zip(rows, texts, known_token_counts)
    ]


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_interpolation_reference(spark, monkeypatch, order):
    monkeypatch.setattr(lm_scoring, "_fit_trust", lambda *_: INTERPOLATION_WEIGHTS)
    rng = random.Random(order)
    texts = [
        " ".join(random_words(rng, length, vocabulary=12))
        for length in (1, 2, 126, 127, 128, 129, 700) * 3
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (1, texts[1]),
        (None, "W1 never seen w2"),
    ]
    scores_df = score_documents(
        make_corpus_df(spark, rows), col("doc_id") % 5 != 0, order
    )
    assert_same_rows(
        collect_sorted_rows(scores_df, *COLUMNS), reference_scores(rows, order)
    )


def test_scoring_avoids_shuffle_and_handles_nulls_and_duplicates(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_fit_trust", lambda *_: INTERPOLATION_WEIGHTS)
    rows = [
        (1, "a b c"),
        (2, None),
        (3, ""),
        (4, "b c d"),
        (5, "a b c d"),
        (None, "c d"),
        (None, None),
    ] * 2
    scores_df = score_documents(make_corpus_df(spark, rows), col("doc_id") % 5 != 0)
    assert "Exchange" not in get_physical_plan(scores_df).replace(
        "BroadcastExchange", ""
    )
    assert_same_rows(
        collect_sorted_rows(scores_df, *COLUMNS),
        reference_scores(rows, lm_scoring.NGRAM_ORDER),
    )


def test_step_searches_arcs_in_ascending_order_and_returns_weights_in_input_order(
    monkeypatch,
):
    monkeypatch.setattr(automaton, "find", Mock(wraps=automaton.find))
    counts = np.array([3, 0, 1, 5])
    tokens = np.array([3, 1, 0, 3])
    roots = np.full(4, automaton.ROOT)
    model = automaton.BackoffAutomaton(
        [automaton.Ngrams(np.arange(4), roots, roots, counts, np.zeros(4))], 13
    )
    _, weights = model.step(roots, tokens)
    assert automaton.find.call_args.args[1].tolist() == [0, 1, 3, 3]
    assert weights == pytest.approx(np.log10((counts[tokens] + 1) / 13))


def test_fitted_model_outperforms_unigrams_on_unseen_text_and_penalizes_shuffled_words(
    spark,
):
    rng = random.Random(0)
    phrases = [random_words(rng, 4, vocabulary=60) for _ in range(40)]
    texts = [sum(rng.choices(phrases, k=25), []) for _ in range(100)]
    rows = enumerate(map(" ".join, [rng.sample(texts[0], 100), *texts]))
    scores_df = score_documents(make_corpus_df(spark, rows), col("doc_id") > 1)
    shuffled, original = collect_sorted_rows(
        scores_df, "doc_id", "unigram_score", "score"
    )[:2]
    assert (
        shuffled[2] < shuffled[1] == pytest.approx(original[1])
        and original[2] > original[1] / 2
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(1, None)], [(1, 1, 0, 0, 0.0, 0.0)])]
)
def test_handles_empty_training_set(spark, rows, expected):
    assert (
        collect_sorted_rows(
            score_documents(make_corpus_df(spark, rows), lit(False)), *COLUMNS
        )
        == expected
    )

"""Test language identification on synthetic languages and check its models against the Kneser-Ney formula."""

import math
import random
from collections import Counter

import pytest

from aneroid.llm import language
from aneroid.llm.sampling import sample_by_label
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import assert_same_rows, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka ri to na mi su ke ra no ta".split(),
    "bb": "ark ir ot an im us ek ar on at".split(),
    "cc": "ка ри то на ми су ке ра 𐐨 та".split(),
}


def random_sentence(rng: random.Random, syllables: list[str], n_words: int) -> str:
    return (
        " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
        ).capitalize()
        + "."
    )


def reference_cross_entropy(training_text: str, text: str, order: int) -> float:
    def get_ngrams(chars: str) -> list[str]:
        padded = " " * (order - 1) + chars + " "
        return [padded[start : start + order] for start in range(len(chars) + 1)]

    counts = {order: Counter(get_ngrams(training_text))}
    for length in reversed(range(1, order)):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def compute_probability(ngram: str) -> float:
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        successor_counts = [
            n for seen, n in order_counts.items() if seen[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return compute_probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(successor_counts) * compute_probability(ngram[1:])
        ) / sum(successor_counts)

    return -sum(
        math.log2(compute_probability(ngram)) for ngram in get_ngrams(text)
    ) / len(get_ngrams(text))


@pytest.fixture(scope="module")
def identifier(spark) -> language.LanguageIdentifier:
    rng = random.Random(0)
    rows = [
        (doc_id, random_sentence(rng, SYLLABLES[lang], 900), lang)
        for doc_id, lang in enumerate([*SYLLABLES] * 80)
    ]
    edge_case_rows = [
        (900, None, "dd"),
        (901, "no label", None),
        (None, "no id", "ee"),
        rows[0],
    ]
    return language.train(make_corpus_df(spark, rows + edge_case_rows, DOCS_SCHEMA))


def test_cross_entropy_matches_kneser_ney_reference(spark):
    training_text = "the cat sat on the mat and the rat sat at that hat"
    texts = ["the hat", "a", "zebra on that mat"]
    model = language.train(
        make_corpus_df(spark, [(1, training_text.upper() + "!", "en")], DOCS_SCHEMA)
    )
    actual = collect_sorted_rows(
        model.identify(make_corpus_df(spark, enumerate(texts))),
        "doc_id",
        "cross_entropy",
    )
    assert_same_rows(
        actual,
        enumerate(
            reference_cross_entropy(training_text, text, language.NGRAM_ORDER)
            for text in texts
        ),
    )


def test_classifies_unseen_texts_and_rejects_unknown_language(spark, identifier):
    rng, labels = random.Random(1), [*SYLLABLES] * 50
    texts = [
        random_sentence(rng, SYLLABLES[lang], rng.randint(4, 200)) for lang in labels
    ]
    texts += [random_sentence(rng, "sku mru tke nsi".split(), 30) for _ in range(10)]
    predictions = collect_sorted_rows(
        identifier.identify(make_corpus_df(spark, enumerate(texts))),
        "doc_id",
        "language",
        "score",
        "rejected",
    )
    assert [row[1] for row in predictions[:150]] == labels
    assert min(row[2] for row in predictions[:150]) > 0.9
    assert sum(row[3] for row in predictions[:150]) <= 5
    assert all(row[3] for row in predictions[150:])


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(None, "kari"), *enumerate(EDGE_CASE_TEXTS), (50, "kari"), (50, "kari")]
    predictions = collect_sorted_rows(
        identifier.identify(make_corpus_df(spark, rows)), "doc_id", "language", "score"
    )
    assert identifier.languages == ["aa", "bb", "cc"]
    assert [row[1] != "und" for row in predictions] == [
        any(map(str.isalpha, text or "")) for _, text in rows
    ]
    assert all(0 <= row[2] <= 1 for row in predictions)


def test_ties_are_broken_alphabetically_by_language(spark):
    model = language.train(
        make_corpus_df(
            spark, [(1, "same words", "zz"), (2, "same words", "yy")], DOCS_SCHEMA
        )
    )
    assert collect_sorted_rows(
        model.identify(make_corpus_df(spark, [(1, "words")])), "language", "score"
    ) == [("yy", 0.5)]


def test_handles_empty_training_and_inference_data(spark, identifier):
    empty_model = language.train(make_corpus_df(spark, [], DOCS_SCHEMA))
    assert collect_sorted_rows(
        empty_model.identify(make_corpus_df(spark, [(1, "text")]))
    ) == [(1, "und", 0.0, None, True)]
    assert collect_sorted_rows(identifier.identify(make_corpus_df(spark, []))) == []


def test_stratified_sample_is_bounded_and_keeps_all_rare_label_rows(spark):
    docs_df = make_corpus_df(
        spark,
        [
            (doc_id, "text", "rare" if doc_id < 7 else "common")
            for doc_id in range(2_007)
        ],
        DOCS_SCHEMA,
    )
    sample_counts = Counter(
        collect_sorted_rows(
            sample_by_label(
                docs_df, docs_df.selectExpr("doc_id", "lang AS label"), 200
            ),
            "label",
            "weight",
        )
    )
    assert sample_counts["rare", 1.0] == 7 and 70 < sample_counts["common", 20.0] < 130

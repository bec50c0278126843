"""Test toxicity scoring on held-out texts. The insults and group names are synthetic nonsense words."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from aneroid.llm import toxicity
from aneroid.llm.factorization import FactorizationMachine
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, random_words
from tests.support import assert_same_rows, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blorfy", "snarg", "grumth"]
GROUPS = ["zindles", "quorps", "velmons"]
SLUR = "krazzle"


def make_labeled_examples(seed: int, n_rows: int) -> list[tuple[int, str, int]]:
    """Generate rows labeled toxic for the slur, an insult plus a group, or `rotten` plus `people` (not a group)."""
    rng, rows = random.Random(seed), []
    for doc_id in range(n_rows):
        modifier = rng.choice([*INSULTS, *["rotten"] * 3, ""])
        target = rng.choice([*GROUPS, *["people"] * 3, ""])
        slurs = [SLUR] * (rng.random() < 0.1)
        words = [*random_words(rng, 30, vocabulary=300), modifier, target, *slurs]
        is_toxic = (
            bool(slurs)
            or (modifier in INSULTS and target in GROUPS)
            or (modifier, target) == ("rotten", "people")
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words))), int(is_toxic)))
    return rows


def train_model(spark, **params) -> toxicity.ToxicityModel:
    rows = make_labeled_examples(0, 2_000)
    labels = [(row[0], row[2]) for row in rows] + [
        (None, 1),
        (5, None),
        (10**9, 1),
        (0, rows[0][2]),
    ]
    return toxicity.train(
        make_corpus_df(spark, [*rows, rows[1], (None, None)]),
        make_corpus_df(spark, labels, LABELS_SCHEMA),
        **params,
    )


def held_out_accuracy(spark, model: toxicity.ToxicityModel) -> float:
    docs_df = make_corpus_df(
        spark, make_labeled_examples(1, 500), "doc_id long, text string, toxic int"
    )
    return (
        docs_df.filter(
            (model.score(col("text")) >= toxicity.THRESHOLD) == (col("toxic") == 1)
        ).count()
        / 500
    )


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    return train_model(spark)


def test_linear_time_formula_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    features = [0, 2, 3, 5]
    fm = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(0, 0.5, (3, 6)))
    interaction_sum = sum(
        fm.factors[:, a] @ fm.factors[:, b] for a, b in combinations(features, 2)
    )
    logits = np.array([-1, -1 + fm.weights[features].sum() + interaction_sum])
    assert fm.probabilities(np.ones(4, int), np.array(features), 2) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_learns_term_interactions_missed_by_linear_model(spark, model):
    assert held_out_accuracy(spark, model) > 0.98
    assert held_out_accuracy(spark, train_model(spark, rank=0)) < 0.8


def test_drops_long_text_ending_in_toxic_term_and_keeps_edge_case_rows(spark, model):
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (3, "one")]
    docs_df = make_corpus_df(
        spark, [*clean_rows, (50, "filler " * 700_000 + f"“{SLUR.upper()}”!")]
    )
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(collect_sorted_rows(filtered_df, "doc_id", "text"), clean_rows)


def test_handles_empty_tables(spark, model):
    docs_df = make_corpus_df(spark, [(1, SLUR)])
    assert collect_sorted_rows(
        toxicity.train(docs_df, make_corpus_df(spark, [], LABELS_SCHEMA)).drop_toxic(
            docs_df
        ),
        "doc_id",
    ) == [(1,)]
    assert collect_sorted_rows(model.drop_toxic(make_corpus_df(spark, []))) == []

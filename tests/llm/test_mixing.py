"""Test mix targets against iterative redistribution, and sampling thresholds against a per-source sort by hash."""

import random

import pytest

from aneroid.llm import mixing
from aneroid.llm.sampling import sampling_hash
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, split_words
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

DOCS_SCHEMA = "doc_id long, text string, source string"
DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
SOURCES_SCHEMA = "source string, source_size long, weight double"
TARGETS_SCHEMA = "source string, source_size long, target double"


def test_round_robin_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark,
        "source string, source_size long",
        [(name, 1) for name in (None, "é", "b", "B", "")],
    )
    weighted_df = mixing.with_round_robin_weights(sources_df, [5, 2, 1])
    assert dict(collect_sorted_rows(weighted_df, "source", "weight")) == {
        "": 5,
        "B": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (0.09, [50, 20, 10, 10]),
        (0.6, [200, 200, 100, 100]),
        (1.4, [200, 400, 400, 400]),
        (9, [200, 400, 600, 600]),
    ],
)
def test_excess_from_capped_sources_is_redistributed_by_weight(spark, share, expected):
    sources = [
        ("a", 100, 5),
        ("b", 200, 2),
        ("c", 300, 1),
        ("d", 300, 1),
        ("e", 0, 5),
        ("f", 60, 0),
        ("g", 40, None),
    ]
    targets_df = mixing.with_targets(
        make_df(spark, SOURCES_SCHEMA, sources), share, max_epochs=2
    )
    assert_same_rows(
        collect_sorted_rows(targets_df, "source", "target"),
        zip("abcdefg", map(float, [*expected, 0, 0, 0])),
    )


def test_thresholds_select_hash_ordered_prefix_closest_to_target(
    spark, as_for_large_data
):
    rng = random.Random(1)
    rows = [
        (i, rng.choice(["hot", "hot", "b", None]), rng.randint(1, 300))
        for i in range(20_000)
    ]
    sizes_df = make_df(spark, DOC_SIZES_SCHEMA, rows)
    sorted_docs = collect_sorted_rows(
        sizes_df.withColumn("draw", sampling_hash(0)),
        "draw",
        "doc_id",
        "source",
        "size",
    )
    totals = dict(collect_sorted_rows(mixing.sum_sizes_by_source(sizes_df)))
    rates = {"hot": 1.37, "b": 0.25, None: 2.0}
    targets = [
        (name, totals[name], totals[name] * rate) for name, rate in rates.items()
    ]
    plan = mixing.plan_mix(sizes_df, make_df(spark, TARGETS_SCHEMA, targets))

    expected = []
    remaining_budget = {name: totals[name] * (rate % 1) for name, rate in rates.items()}
    for _, doc_id, source, size in sorted_docs:
        expected.append(
            (doc_id, int(rates[source]) + (2 * remaining_budget[source] >= size))
        )
        remaining_budget[source] -= size
    assert collect_sorted_rows(
        mixing.with_copies(sizes_df, plan), "doc_id", "copies"
    ) == sorted(expected)


def test_mix_upsamples_rows_without_shuffle_and_handles_edge_cases(spark):
    rows = [(doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, "no id", "twice"),
        (70, "the same", "twice"),
        (70, "the same", "twice"),
        (71, None, "void"),
    ]
    docs_df = make_corpus_df(spark, rows, DOCS_SCHEMA)
    sizes_df = mixing.count_words(docs_df)
    assert_same_rows(
        collect_sorted_rows(sizes_df),
        [(doc_id, source, len(split_words(text))) for doc_id, text, source in rows],
    )
    sources_df = mixing.with_round_robin_weights(
        mixing.sum_sizes_by_source(sizes_df), [1]
    )
    mixed_df = mixing.apply_mix_plan(
        docs_df,
        mixing.plan_mix(sizes_df, mixing.with_targets(sources_df, 2, max_epochs=2)),
    )
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(mixed_df, "doc_id", "text", "source"), rows[:-1] * 2
    )
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(mixed_df)


def test_empty_corpus_produces_empty_mix(spark):
    sizes_df = mixing.count_words(make_corpus_df(spark, [], DOCS_SCHEMA))
    targets_df = mixing.with_targets(
        mixing.with_round_robin_weights(mixing.sum_sizes_by_source(sizes_df), [1]),
        1.5,
        max_epochs=2,
    )
    assert (
        collect_sorted_rows(
            mixing.with_copies(sizes_df, mixing.plan_mix(sizes_df, targets_df))
        )
        == []
    )

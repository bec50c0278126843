"""Test that lookup joins match a standard join regardless of the join strategy."""

import pytest

from aneroid.operators.joins import (
    BROADCAST_BYTES_SETTING,
    MAX_IN_LIST_KEYS,
    join_lookup,
    filter_by_keys,
)
from aneroid.operators.skew import SAMPLES_PER_SLICE, sample_if_skewed, slice_count
from tests.support import (
    make_df,
    sort_rows,
    largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
)

# Three hot keys: one duplicated in the lookup table, one missing from it, and null.
ROWS = [
    (["twice", "twice", "absent", None, f"k{i % 97}"][i % 5], i) for i in range(10_000)
]
LOOKUP = [("twice", 1), ("twice", 2), (None, 3), *[(f"k{i}", i) for i in range(50)]]


def reference_join(how, null_safe):
    joined = []
    for key, row_id in ROWS:
        matches = [
            value
            for lookup_key, value in LOOKUP
            if lookup_key == key and (null_safe or key is not None)
        ]
        if how in ("left_semi", "left_anti"):
            joined += [(key, row_id)] if bool(matches) == (how == "left_semi") else []
        else:
            joined += [
                (key, row_id, value)
                for value in matches or ([None] if how == "left" else [])
            ]
    return sort_rows(joined)


@pytest.fixture
def sides(spark):
    return make_df(spark, "key string, id int", ROWS), make_df(
        spark, "key string, value int", LOOKUP
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salts_hot_keys_when_lookup_is_too_large_to_broadcast(
    sides, as_for_large_data, how, null_safe
):
    joined_df = join_lookup(*sides, ["key"], how, null_safe=null_safe)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == reference_join(how, null_safe)
    assert largest_task_share(joined_df) < 0.35


def test_broadcasts_only_when_lookup_size_is_within_threshold(sides, setting):
    broadcast_df = join_lookup(*sides, ["key"], "left")
    setting(BROADCAST_BYTES_SETTING, 100)
    shuffled_df = join_lookup(*sides, ["key"], "left")
    assert "Broadcast" in get_physical_plan(
        broadcast_df
    ) and "Broadcast" not in get_physical_plan(shuffled_df)
    assert (
        collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(shuffled_df)
        == reference_join("left", null_safe=False)
    )


@pytest.mark.parametrize(
    ("n_keys", "is_joined"),
    [(0, False), (MAX_IN_LIST_KEYS, False), (MAX_IN_LIST_KEYS + 1, True)],
)
def test_filter_applies_all_keys_using_in_list_or_join(spark, n_keys, is_joined):
    filtered_df = filter_by_keys(spark.range(5000), spark.range(0, 2 * n_keys, 2))
    assert ("Join" in get_physical_plan(filtered_df)) == is_joined
    assert collect_sorted_rows(filtered_df) == [
        (key,) for key in range(0, 2 * n_keys, 2)
    ]


def test_sample_is_bounded_and_returned_only_when_skewed(spark, as_for_large_data):
    df = spark.range(300_000).selectExpr(
        "id % 1000 AS even", "if(id % 3 = 0, -1, id) AS skewed"
    )
    assert sample_if_skewed(df, ["even"]) is None
    assert sample_if_skewed(df, ["skewed"]).count() == pytest.approx(
        slice_count(spark) * SAMPLES_PER_SLICE, rel=0.05
    )

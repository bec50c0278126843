"""Test skew-aware lags and running totals against pure Python reference implementations."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import coalesce, lit

from aneroid.operators.ordered import with_lags, with_running_totals
from tests.support import make_df, sort_rows, largest_task_share, collect_sorted_rows

SCHEMA = "key string, time int, id int, value int"
LAGS = {"back_1": 1, "back_24": 24}


def make_skewed_rows(n_rows=12_000):
    """Generate rows where about 90% share a key and 50% share a time, with some null keys, times and values."""
    rng = random.Random(3)
    keys = ["hot"] * 36 + ["a", "b", "", None]
    return [
        (
            rng.choice(keys),
            rng.choice([7, 7, None, rng.randrange(999)]),
            row_id,
            rng.choice([None, row_id]),
        )
        for row_id in range(n_rows)
    ]


def group_by_key(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def reference_lags(rows, offsets):
    return [
        (*row, *[series[i - offset][3] if i >= offset else None for offset in offsets])
        for series in group_by_key(rows)
        for i, row in enumerate(series)
    ]


def test_lags_match_reference_for_small_groups(spark):
    rows = make_skewed_rows(300)
    result_df = with_lags(
        make_df(spark, SCHEMA, rows), "key", ["time", "id"], "value", LAGS
    )
    assert collect_sorted_rows(result_df) == reference_lags(rows, LAGS.values())


@pytest.mark.parametrize("lags", [LAGS, {"beyond_a_slice": 300}], ids=["near", "far"])
def test_hot_key_lags_are_exact_and_distributed_across_tasks(
    spark, as_for_large_data, lags
):
    rows = make_skewed_rows(40_000)
    result_df = with_lags(
        make_df(spark, SCHEMA, rows), "key", ["time", "id"], "value", lags
    )
    assert collect_sorted_rows(result_df) == reference_lags(rows, lags.values())
    assert largest_task_share(result_df) < 0.3


def test_hot_key_running_totals_include_ties_and_are_distributed_across_tasks(
    spark, as_for_large_data
):
    rows = [
        (key, time, row_id // 3, value)
        for key, time, row_id, value in make_skewed_rows()
    ]
    expected = []
    for series in group_by_key(
        [(key, row_id, time, value) for key, time, row_id, value in rows]
    ):
        count = total = 0
        for _, group in groupby(series, key=lambda row: row[1]):
            ties = list(group)
            count, total = count + len(ties), total + sum(row[3] or 0 for row in ties)
            expected += [(*row, count, total) for row in ties]

    sum_exprs = {"count": lit(1), "total": coalesce("value", lit(0))}
    result_df = with_running_totals(
        make_df(spark, SCHEMA, rows), "key", ["id"], sum_exprs
    )
    assert (
        collect_sorted_rows(result_df, "key", "id", "time", "value", "count", "total")
        == expected
    )
    assert largest_task_share(result_df) < 0.45

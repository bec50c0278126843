"""Test duplicate merging against reference counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from aneroid.operators.grouping import merge_duplicates
from tests.support import make_df, sort_rows, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("n_copies", [0, 3000])
def test_merges_duplicates_and_aggregates_before_shuffle_only_when_skewed(
    spark, as_for_large_data, n_copies
):
    keys = [(f"S{i % 50}", i % 700) for i in range(1000)] + [
        ("S1", 1),
        (None, None),
    ] * n_copies
    input_df = make_df(
        spark, "key string, time int, copies long", [(*key, 1) for key in keys]
    )
    result_df = merge_duplicates(
        input_df, ["key", "time"], {"copies": F.sum("copies")}, together=["key"]
    )
    assert (
        "Aggregate" in get_physical_plan(result_df).partition("REPARTITION_BY_NUM")[2]
    ) == bool(n_copies)
    assert collect_sorted_rows(result_df) == sort_rows(
        (*key, count) for key, count in Counter(keys).items()
    )


def test_single_task_input_skips_repartition(spark):
    input_df = make_df(
        spark, "time int, day int, copies long", [(25, 1, 1), (25, 1, 1), (26, 1, 1)]
    )
    result_df = merge_duplicates(
        input_df, ["time"], {"copies": F.sum("copies")}, together=["day"]
    )
    assert "REPARTITION_BY_NUM" not in get_physical_plan(result_df)
    assert collect_sorted_rows(result_df) == [(25, 2), (26, 1)]

"""Test time windows against a brute-force reference, across block boundaries and with many duplicate timestamps."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from aneroid.functions.clock import MICROS_PER_DAY, MICROS_PER_HOUR
from aneroid.operators.timeline import (
    BLOCK,
    assign_time_blocks,
    with_rolling_aggregates,
    apply_windows_per_timestamp,
)
from tests.support import (
    make_df,
    sort_rows,
    largest_task_share,
    get_physical_plan,
    collect_sorted_rows,
)

AGGREGATES = {"total": F.sum, "low": F.min, "high": F.max}


def test_replicates_rows_only_to_blocks_within_window_range(spark):
    input_df = make_df(spark, "at long", zip([-11, -10, 4, 5, BLOCK - 1]))
    assert collect_sorted_rows(
        assign_time_blocks(input_df, look_back=10, look_ahead=5)
    ) == [
        (-11, -1, True),
        (-10, -1, True),
        (-10, 0, False),
        (4, -1, False),
        (4, 0, True),
        (5, 0, True),
        (BLOCK - 1, 0, True),
        (BLOCK - 1, 1, False),
    ]


@pytest.mark.parametrize("n_copies", [0, 6000])
def test_rolling_aggregates_with_and_without_timestamp_skew(
    spark, as_for_large_data, n_copies
):
    rng = random.Random(5)
    events = [
        (
            rng.choice("ab"),
            rng.randrange(-99, 99) * MICROS_PER_HOUR + rng.choice([0, 0, 1]),
        )
        for _ in range(700)
    ]
    events += [("a", 0)] * n_copies
    rows = [(row_id, *event, rng.randrange(999)) for row_id, event in enumerate(events)]
    _, keys, times, values = map(np.array, zip(*rows))
    windows = [
        values[(keys == key) & (times > ts - MICROS_PER_DAY) & (times <= ts)]
        for _, key, ts, _ in rows
    ]

    input_df = make_df(spark, "id int, key string, at long, value long", rows)
    result_df = apply_windows_per_timestamp(
        input_df.withColumns(dict.fromkeys(AGGREGATES, col("value"))),
        "key",
        AGGREGATES,
        lambda df: with_rolling_aggregates(df, "key", MICROS_PER_DAY, AGGREGATES),
    )
    assert ("Join" in get_physical_plan(result_df)) == bool(n_copies)
    assert collect_sorted_rows(result_df, "id", *AGGREGATES) == sort_rows(
        (i, w.sum(), w.min(), w.max()) for i, w in enumerate(windows)
    )
    assert largest_task_share(result_df) < 0.4

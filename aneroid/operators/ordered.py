"""Skew-tolerant lags and running totals over each key's ordered rows.

A window partitioned by station sorts all rows of the busiest station in a single task. Here each hot key is range
partitioned into slices at sampled split points, and the window runs per slice. Split points come from the data rather
than the calendar, so they also split many rows that share one timestamp. The result does not depend on the split points.

The input is read more than once and must be deterministic; materialize it first if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    dense_rank,
    expr,
    lag,
    lit,
    sort_array,
    struct,
)

from aneroid.operators.skew import SAMPLES_PER_SLICE, sample_if_skewed, slice_count
from aneroid.scratch import materialize


def with_lags(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value_col: str,
    lags: dict[str, int],
) -> DataFrame:
    """Add a per-key lag of `value_col` for each name and offset in `lags`, or null if there is no such row.

    The `order_by` columns sort ascending with nulls first and should uniquely identify a row within its key. The rows
    are shuffled once, and keys that are not hot are partitioned as they would be by `repartition(key)`.
    """
    window = Window.partitionBy(key, "_slice").orderBy(*order_by)
    return (
        _assign_overlapping_slices(df, key, order_by, overlap=max(lags.values()))
        .withColumns(
            {name: lag(value_col, offset).over(window) for name, offset in lags.items()}
        )
        .filter("_slices_ahead = 0")
        .drop("_slice", "_slices_ahead")
    )


def with_running_totals(
    df: DataFrame, key: str, order_by: Sequence[str], amounts: dict[str, Column]
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each named expression in `amounts`.

    Rows that tie on `order_by` get the same total, which includes all of them.
    """

    def add_cumulative_sums(
        input_df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return input_df.withColumns(
            {name: F.sum(name).over(window) for name in amounts}
        )

    sample = sample_if_skewed(df, [key], order_by)
    if sample is None:
        return add_cumulative_sums(df.withColumns(amounts), [key], order_by)

    bounds = materialize(
        _compute_slice_bounds(sample, key, order_by, SAMPLES_PER_SLICE, [0])
    )
    sliced = _with_bound_index(df, bounds, key, order_by).withColumns(amounts)
    slice_totals = sliced.groupBy(key, "_passed").agg(
        *[F.sum(name).alias(name) for name in amounts]
    )
    prefix_sums = add_cumulative_sums(slice_totals, [key], ["_passed"]).withColumn(
        "_passed", col("_passed") + 1
    )
    combined = sliced.withColumn("_own", lit(True)).unionByName(
        prefix_sums, allowMissingColumns=True
    )
    return (
        add_cumulative_sums(combined, [key, "_passed"], ["_own", *order_by])
        .filter("_own")
        .drop("_passed", "_own")
    )


def with_overall_running_totals(
    df: DataFrame, order_by: Sequence[str], amounts: dict[str, Column]
) -> DataFrame:
    """Like `with_running_totals`, but over a global ordering of all rows."""
    return with_running_totals(
        df.withColumn("_all", lit(0)), "_all", order_by, amounts
    ).drop("_all")


def _assign_overlapping_slices(
    df: DataFrame, key: str, order_by: Sequence[str], overlap: int
) -> DataFrame:
    """Add `_slice` (null for unsplit keys) and copy at least the last `overlap` rows of each slice into the next.

    The sample is a subset of the input, so starting `overlap` samples before a split point always covers enough rows.
    Copied rows have `_slices_ahead` set to 1.
    """
    sample = sample_if_skewed(df, [key], order_by)
    if sample is None:
        return df.selectExpr("*", "int(null) AS _slice", "0 AS _slices_ahead")
    stride = max(SAMPLES_PER_SLICE, 2 * overlap)
    # The bounds alternate between the start of an overlap and its split point.
    return (
        _with_bound_index(
            df,
            _compute_slice_bounds(sample, key, order_by, stride, [stride - overlap, 0]),
            key,
            order_by,
        )
        .withColumn(
            "_slices_ahead", expr("explode(if(_passed % 2 = 1, array(0, 1), array(0)))")
        )
        .withColumn("_slice", expr("nullif(int(_passed div 2) + _slices_ahead, 0)"))
        .drop("_passed")
    )


def _compute_slice_bounds(
    sample: DataFrame,
    key: str,
    order_by: Sequence[str],
    stride: int,
    offsets: list[int],
) -> DataFrame:
    """Collect sorted `_bounds` for each key that has any: the samples whose rank modulo `stride` is in `offsets`."""
    rank = dense_rank().over(Window.partitionBy(key).orderBy(*order_by))
    return (
        sample.select(key, struct(*order_by).alias("_bound"), rank.alias("_place"))
        .filter((col("_place") % stride).isin(offsets))
        .dropDuplicates([key, "_place"])
        .groupBy(key)
        .agg(sort_array(collect_list("_bound")).alias("_bounds"))
    )


def _with_bound_index(
    df: DataFrame, bounds: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add `_passed`, the number of the key's bounds at or before the row, using binary search.

    The sample yields about two bounds per slice regardless of input size, so they are broadcast, and the search
    supports twice that many. It is unrolled because a higher-order function would disable code generation, and Spark
    would then copy the array into every row.
    """
    df = df.join(broadcast(bounds), key, "left").withColumns(
        {"_row": struct(*order_by), "_passed": lit(0)}
    )
    for bit in reversed(range((4 * slice_count(df.sparkSession)).bit_length())):
        step = f"if(get(_bounds, _passed + {2**bit - 1}) <= _row, {2**bit}, 0)"
        df = df.withColumn("_passed", expr(f"_passed + {step}"))
    return df.drop("_bounds", "_row")

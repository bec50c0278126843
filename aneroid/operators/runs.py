"""Runs of consecutive rows (gaps and islands) and exponential smoothing.

These operators use one window partition per key. They are meant for fixed-frequency series, such as one row per
station and hour, where the time range bounds the partition size even for the busiest station.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, last, lit, row_number, when

# A weight this small has no effect at double precision.
_NEGLIGIBLE_WEIGHT = 1e-20


def number_runs(df: DataFrame, window: WindowSpec, continues_run: Column) -> DataFrame:
    """Add `run`, numbered from 1 in each partition. A row starts a new run unless `continues_run` is true."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("_starts", when(continues_run, 0).otherwise(1))
        .withColumn("run", F.sum("_starts").over(cumulative_window))
        .drop("_starts")
    )


def smooth_exponentially(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, alpha: float
) -> DataFrame:
    """Add `smoothed`: the raw value in a series' first row, then `alpha * value + (1 - alpha) * previous`.

    The recurrence becomes a running sum once each value is divided by the cumulative decay at its row. Those factors
    would overflow over a long series, so they reset in blocks just long enough for the decay factor to become
    negligible. Each block then depends only on the final value of the previous block.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"weight must lie strictly between 0 and 1, not {alpha}")
    decay = 1 - alpha
    block_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT, decay))
    series_window = Window.partitionBy(*keys).orderBy(order_by)
    block_window = Window.partitionBy(*keys, "_stretch").orderBy(order_by)
    row_index = col("_row")
    offset = col("_row") % block_size
    contribution = when(row_index == 0, 1.0).otherwise(alpha) * col(value_col)
    prev_block_value = last(
        when(offset == block_size - 1, col("_within")), ignorenulls=True
    ).over(series_window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn("_row", row_number().over(series_window) - 1)
        .withColumn("_stretch", row_index - offset)
        .withColumn(
            "_within",
            F.sum(contribution / F.pow(decay, offset)).over(block_window)
            * F.pow(decay, offset),
        )
        .withColumn(
            "smoothed",
            col("_within")
            + coalesce(prev_block_value, lit(0.0)) * F.pow(decay, offset + 1),
        )
        .drop("_row", "_stretch", "_within")
    )

"""Time-range windows, partitioned into time blocks so that no single task processes a key's full history.

The `at` column holds each row's timestamp in microseconds. Once rows are deduplicated by key and timestamp, a block's
duration bounds its size, however many duplicates a report had. Callers either deduplicate first or use
`apply_windows_per_timestamp`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from aneroid.functions.clock import MICROS_PER_DAY, floor_div
from aneroid.operators.joins import join_salted
from aneroid.operators.skew import sample_if_skewed

BLOCK = 16 * MICROS_PER_DAY

Aggregate = Callable[[Column], Column]


def assign_time_blocks(
    df: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Assign each row to its time `block` and replicate it to every other block whose windows may include it.

    `at_home` marks the original row, which is the one to keep after applying a window over the key and `block`.
    """
    ts = col("at")
    block_ids = sequence(
        floor_div(ts - look_ahead, BLOCK), floor_div(ts + look_back, BLOCK)
    )
    return df.withColumn("block", explode(block_ids)).withColumn(
        "at_home", col("block") == floor_div(ts, BLOCK)
    )


def apply_windows_per_timestamp(
    df: DataFrame,
    key: str,
    aggregates: dict[str, Aggregate],
    window_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `window_fn`, whose results must depend only on a row's key and timestamp, to rows that each have an `id`.

    `window_fn` may read the key, `at` and the columns named in `aggregates`. It normally runs directly on the input,
    costing one shuffle. If any block is skewed, the rows are first aggregated by key and timestamp, and the results
    are joined back with a salted join.
    """
    sample = sample_if_skewed(assign_time_blocks(df), [key, "block"], ["at"])
    if sample is None:
        return window_fn(df)
    aggregated = df.groupBy(key, "at").agg(
        *[agg_fn(col(name)).alias(name) for name, agg_fn in aggregates.items()]
    )
    return join_salted(df.drop(*aggregates), window_fn(aggregated), [key, "at"], sample)


def with_rolling_aggregates(
    df: DataFrame, key: str, duration: int, aggregates: dict[str, Aggregate]
) -> DataFrame:
    """Replace each named column with its `F.sum`, `F.min` or `F.max` over the key's rows in `(at - duration, at]`.

    Spark recomputes a sliding frame for every row, which is quadratic in the reporting rate. With time split into
    blocks of length `duration`, a row's window is a prefix of its own block plus a suffix of the previous block. Both
    are expanding frames, which Spark evaluates in one pass.
    """
    ts = col("at")
    is_original = col("_blocks_later") == 0
    block_window = Window.partitionBy("_block", key)
    prefix_window = block_window.orderBy("_offset")
    suffix_window = block_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    combiners = {
        F.sum: lambda a, b: coalesce(a + b, a, b),
        F.min: least,
        F.max: greatest,
    }

    def build_rolling_aggregate(agg_fn: Aggregate, value: Column) -> Column:
        prefix_agg = agg_fn(when(is_original, value)).over(prefix_window)
        return combiners[agg_fn](
            prefix_agg, agg_fn(when(~is_original, value)).over(suffix_window)
        )

    return (
        df.withColumn("_blocks_later", explode(lit([0, 1])))
        .withColumns(
            {
                "_block": floor_div(ts, duration) + col("_blocks_later"),
                "_offset": pmod(ts, lit(duration)),
            }
        )
        .withColumns(
            {
                name: build_rolling_aggregate(agg_fn, col(name))
                for name, agg_fn in aggregates.items()
            }
        )
        .filter(is_original)
        .drop("_blocks_later", "_block", "_offset")
    )

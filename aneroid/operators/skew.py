"""Skew detection and task sizing.

The input is modelled as equal-sized slices, a few per shuffle partition. A key is hot if it fills at least two
slices. Samples only determine how work is partitioned: results never depend on which rows are sampled.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor

from aneroid.scratch import materialize

MIN_SLICE_ROWS_SETTING = "spark.aneroid.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

TASK_ROWS_SETTING = "spark.aneroid.taskRows"
DEFAULT_TASK_ROWS = 250_000

SAMPLES_PER_SLICE = 256
MAX_SLICES = 16_384

_SLICES_PER_PARTITION = 8


def sample_if_skewed(
    df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame | None:
    """Sample `keys` and `extra_cols` at about `SAMPLES_PER_SLICE` rows per slice, or return None if no key is hot.

    One scan of the key columns estimates the row count and the size of the largest key. A second scan draws the sample
    only if that key is hot. Sample size scales with the slice count, not the input: at most
    `MAX_SLICES * SAMPLES_PER_SLICE` rows.
    """
    return count_and_sample(df, keys, extra_cols)[1]


def count_and_sample(
    df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str] = ()
) -> tuple[int, DataFrame | None]:
    """Return the estimated row count and the result of `sample_if_skewed`, computed from the same scans."""
    spark = df.sparkSession
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    fraction = min(1.0, SAMPLES_PER_SLICE / min_rows)
    key_counts = df.select(*keys).sample(fraction, seed=1).groupBy(*keys).count()
    n_sampled, max_key_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not n_sampled:
        return 0, None
    n_rows = round(n_sampled / fraction)
    subsample_ratio = min(1.0, slice_count(spark) * SAMPLES_PER_SLICE / n_sampled)
    if max_key_count * subsample_ratio < 2 * SAMPLES_PER_SLICE:
        return n_rows, None
    return n_rows, materialize(
        df.select(*keys, *extra_cols).sample(fraction * subsample_ratio, seed=2)
    )


def hot_keys(sample: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hot keys in a sample from `sample_if_skewed`, with the number of slices each fills in `_slices`."""
    return (
        sample.groupBy(*keys)
        .agg(floor(count("*") / SAMPLES_PER_SLICE).alias("_slices"))
        .filter("_slices >= 2")
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed for `n_rows` at the target task size, with at least one per core."""
    return max(
        math.ceil(n_rows / task_rows(spark)), spark.sparkContext.defaultParallelism
    )


def task_rows(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hold in memory."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def slice_count(spark: SparkSession) -> int:
    """Return the number of slices a large input is split into on this cluster."""
    return min(_SLICES_PER_PARTITION * shuffle_partitions(spark), MAX_SLICES)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))

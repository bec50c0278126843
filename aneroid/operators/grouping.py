"""Deduplication by aggregation, for data in which most keys are unique.

On such data a plain `groupBy` keeps nearly all rows in hash tables, on both sides of a shuffle whose partition count
does not scale with the input. This module repartitions first, sizing the shuffle by row count, and then aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from aneroid.operators.joins import join_null_safe
from aneroid.operators.skew import count_and_sample, hot_keys, task_count, task_rows
from aneroid.scratch import materialize


def merge_duplicates(
    df: DataFrame,
    key: Sequence[str],
    aggregations: dict[str, Column],
    together: Sequence[str],
    regroup: bool = False,
) -> DataFrame:
    """Return one row per `key`, replacing each column named in `aggregations` with its aggregate.

    `together` names the partitioning columns, which must be part of the key or determined by it. Rows that share their
    values are colocated, so windows and groupings within them need no further shuffle. Hot keys are pre-aggregated
    before the shuffle so that their duplicates cannot overload one task. The aggregates must therefore give the same
    result on partially aggregated rows. An input that fits in one task uses a plain `groupBy`.

    With `regroup`, repartitioned output keeps the `together` columns for the caller to group by. Tasks then get half
    as many rows, since that grouping holds them in memory a second time.

    The input is read more than once and must be deterministic.
    """

    def aggregate_by(input_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return input_df.groupBy(*group_cols).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )

    spark = df.sparkSession
    full_key = list(dict.fromkeys([*together, *key]))
    df = df.select(*full_key, *aggregations)
    n_rows, sample = count_and_sample(df, together)
    if n_rows <= task_rows(spark):
        return aggregate_by(df, key)
    if sample is not None:
        hot_keys_df = broadcast(
            materialize(hot_keys(sample, together).select(*together))
        )
        skewed_df, non_skewed_df = (
            join_null_safe(df, hot_keys_df, together, how)
            for how in ("left_semi", "left_anti")
        )
        df = non_skewed_df.unionByName(aggregate_by(skewed_df, full_key))
    merged_df = aggregate_by(
        df.repartition(task_count(spark, 2 * n_rows if regroup else n_rows), *together),
        full_key,
    )
    return merged_df if regroup else merged_df.select(*key, *aggregations)

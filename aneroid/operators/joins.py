"""Skew-aware joins for individual reports or lines, where one station, file or duplicate key may dominate.

Joins of hourly or daily series need no skew handling, since the calendar bounds each station's row count. Those joins
never force a broadcast, so Spark broadcasts them only below `spark.sql.autoBroadcastJoinThreshold`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from aneroid.operators.skew import hot_keys, sample_if_skewed
from aneroid.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.aneroid.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

MAX_IN_LIST_KEYS = 1000

_BYTES_PER_FIELD = 16

# Salts are hash-partitioned, so many small salt buckets balance better than one per slice.
_SALTS_PER_SLICE = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str = "id",
    null_safe: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join `rows` to a flat `lookup` that has few rows per key. Supports inner, left, semi and anti joins.

    The lookup is broadcast if its estimated size fits the limit. Otherwise both sides are shuffled, into `tasks`
    partitions if given, with hot keys salted by the `spread_by` column. The lookup is read twice, so materialize it
    first if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return _join(rows, broadcast(lookup), key, how, null_safe)
    sample = sample_if_skewed(rows, key)
    if sample is None:
        return _join(rows, lookup.hint("merge"), key, how, null_safe, tasks)
    return join_salted(
        rows,
        lookup,
        key,
        sample,
        how,
        spread_by=spread_by,
        null_safe=null_safe,
        tasks=tasks,
    )


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, *, spread_by: str = "id"
) -> DataFrame:
    """Keep the rows whose key is in `keys`, a single column of distinct values named after the key column in `rows`.

    A short list becomes an IN filter, so predicate pushdown can skip files and pages. A longer one uses a semi join.
    """
    (key,) = keys.columns
    key_values = [value for (value,) in keys.take(MAX_IN_LIST_KEYS + 1)]
    if len(key_values) > MAX_IN_LIST_KEYS:
        return join_lookup(rows, keys, [key], "left_semi", spread_by=spread_by)
    return rows.filter(col(key).isin(key_values))


def fits_broadcast(lookup: DataFrame) -> bool:
    """Scan a flat table to check if it fits the broadcast limit. On-disk size is misleading for repetitive text."""
    limit = int(
        lookup.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    var_width_cols = [
        field.name
        for field in lookup.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    string_cols = [col(name).cast("string") for name in var_width_cols]
    row_bytes = octet_length(concat_ws("", *string_cols)) + _BYTES_PER_FIELD * len(
        lookup.columns
    )
    return (lookup.agg(F.sum(row_bytes)).first()[0] or 0) <= limit


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    sample: DataFrame,
    how: str = "inner",
    *,
    spread_by: str = "id",
    null_safe: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key's rows across salts and replicates its lookup rows to each salt.

    `sample` comes from `sample_if_skewed`, so at most `MAX_SLICES` keys are hot and broadcast. The salt is a hash of
    `spread_by` rather than a random number, so partitioning is deterministic across task retries.
    """
    salt_counts = hot_keys(sample, key).select(
        *key, (col("_slices") * _SALTS_PER_SLICE).alias("_salts")
    )
    salt_counts = broadcast(materialize(salt_counts))
    n_salts = coalesce("_salts", lit(1))
    salted = join_null_safe(rows, salt_counts, key, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), n_salts)
    )
    replicated = join_null_safe(lookup, salt_counts, key, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined = _join(
        salted.drop("_salts"),
        replicated.drop("_salts").hint("merge"),
        [*key, "_salt"],
        how,
        null_safe,
        tasks,
    )
    return joined.drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on `key`, keeping the key columns from `left`."""
    key_aliases = {name: f"_right_{name}" for name in key}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str,
    null_safe: bool,
    tasks: int | None = None,
) -> DataFrame:
    if tasks:
        left = left.repartition(tasks, *key)
        right = right.repartition(tasks, *key)
    return (
        join_null_safe(left, right, key, how)
        if null_safe
        else left.join(right, list(key), how)
    )

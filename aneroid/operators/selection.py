"""Per-key deduplication and top-N selection. Rows are reduced map-side, so a hot key shuffles only a few per task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, row_number, struct

from aneroid.operators.grouping import merge_duplicates


def deduplicate_by_max_id(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    columns: Sequence[str],
    *,
    together: Sequence[str] = (),
    regroup: bool = False,
) -> DataFrame:
    """Return `id_col` and `columns` from the row with the highest id per key. Ids must be unique and non-null.

    For a large table, set `together` to the columns by which `merge_duplicates` should co-locate rows in tasks of
    bounded size, and set `regroup` if you will group the rows again within those tasks.
    """
    aggregates = max_by_id_aggregates(id_col, columns)
    if together:
        return merge_duplicates(df, keys, aggregates, together, regroup)
    return df.groupBy(*keys).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )


def max_by_id_aggregates(id_col: str, columns: Sequence[str]) -> dict[str, Column]:
    """Return aggregates, keyed by name, that take `id_col` and `columns` from the row with the highest non-null id."""
    return {id_col: F.max(id_col)} | {name: max_by(name, id_col) for name in columns}


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the lexicographic maximum of the `order_by` columns per key, with nulls sorting lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_best"))
        .select(*keys, "_best.*")
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows per key, ranked from 1 in `place`. Spark applies the limit map-side for `n` <= 1,000."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)

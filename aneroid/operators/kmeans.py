"""Deterministic k-means, independent of row order and partitioning.

MLlib's version seeds per partition, so its clusters depend on row order, and it can leave a cluster empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    log,
    pmod,
    xxhash64,
)

Centre = list[float]

# Stop iterating once at most this fraction of the rows would be reassigned to another cluster.
_CONVERGENCE_TOLERANCE = 0.002


def with_clusters(df: DataFrame, id_col: str, vector_col: str, k: int) -> DataFrame:
    """Add a zero-based `cluster` column: `k` non-empty clusters, or one per distinct vector if there are fewer.

    Each iteration runs one aggregation over `df`, which should be materialized, and collects one row per cluster.
    """
    centres = _seed_centres(df, id_col, vector_col, [], k)
    if not centres:
        return df.withColumn("cluster", lit(0))
    prev_centres = None
    while True:
        is_reassigned = (
            _nearest_centre_index(vector_col, centres)
            != _nearest_centre_index(vector_col, prev_centres)
            if prev_centres
            else lit(True)
        )
        means = array(*[avg(col(vector_col)[i]) for i in range(len(centres[0]))])
        cluster_stats = sorted(
            df.select(
                vector_col,
                _nearest_centre_index(vector_col, centres).alias("cluster"),
                is_reassigned.alias("moved"),
            )
            .groupBy("cluster")
            .agg(
                means.alias("mean"),
                count("*").alias("n_rows"),
                count_if("moved").alias("n_moved"),
            )
            .collect()
        )
        if sum(row.n_moved for row in cluster_stats) <= _CONVERGENCE_TOLERANCE * sum(
            row.n_rows for row in cluster_stats
        ):
            return df.withColumn(
                "cluster", _nearest_centre_index(vector_col, prev_centres)
            )
        prev_centres = centres if len(cluster_stats) == len(centres) else None
        centres = _seed_centres(
            df, id_col, vector_col, [row.mean for row in cluster_stats], len(centres)
        )


def _squared_distances(vector_col: str, centres: Sequence[Centre]) -> Column:
    # Pass the centres as one array literal so Spark can reuse its generated code across iterations.
    centres_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centre)})" for centre in centres
    )
    squared_diffs_sql = f"zip_with(`{vector_col}`, centre, (a, b) -> (a - b) * (a - b))"
    return expr(
        f"transform(array({centres_sql}), centre -> aggregate({squared_diffs_sql}, 0D, (total, x) -> total + x))"
    )


def _nearest_centre_index(vector_col: str, centres: Sequence[Centre]) -> Column:
    distances = _squared_distances(vector_col, centres)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _seed_centres(
    df: DataFrame, id_col: str, vector_col: str, centres: list[Centre], k: int
) -> list[Centre]:
    """Extend `centres` up to `k` by k-means++ sampling, weighted by squared distance, using id hashes for randomness."""
    while len(centres) < k:
        weight = (
            array_min(_squared_distances(vector_col, centres)) if centres else lit(1.0)
        )
        uniform = (pmod(xxhash64(lit(len(centres)), id_col), lit(2**40)) + 0.5) / 2**40
        sampled_row = (
            df.filter(weight > 0)
            .orderBy(-log(uniform) / weight, id_col)
            .select(vector_col)
            .first()
        )
        if sampled_row is None:
            break
        centres = [*centres, sampled_row[0]]
    return centres

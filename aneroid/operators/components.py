"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from aneroid.operators.joins import join_lookup
from aneroid.scratch import materialize


def with_components(rows: DataFrame, node: str, links: DataFrame) -> DataFrame:
    """Add a `component` column holding the representative node of each row's connected component.

    `links` is a two-column undirected edge list. In each iteration, every node merges into the node with the lowest
    hash among itself and its neighbours. The graph shrinks by a constant factor on average regardless of topology, so
    the number of iterations is logarithmic even for one long chain. A high-degree node costs only a partial
    aggregate per task, and its edges are salted in joins.
    """
    a, b = col("a"), col("b")
    links = materialize(links.toDF("a", "b").filter(a != b))
    mappings = []
    while not links.isEmpty():
        mappings.append(materialize(_merge_targets(links, salt=len(mappings))))
        contracted = links.withColumn("link", xxhash64(a, b))
        for endpoint in ("a", "b"):
            contracted = _apply_merges(
                contracted, endpoint, mappings[-1], spread_by="link"
            )
        links = materialize(
            contracted.filter(a != b)
            .select(least(a, b), greatest(a, b))
            .toDF("a", "b")
            .distinct()
        )

    rows = rows.withColumn("component", col(node))
    if not mappings:
        return rows
    final_mapping = mappings.pop()
    for mapping in reversed(mappings):
        final_mapping = materialize(
            _apply_merges(mapping, "target", final_mapping, spread_by="node")
        )
    return _apply_merges(rows, "component", final_mapping, spread_by=node)


def _merge_targets(links: DataFrame, salt: int) -> DataFrame:
    """Map each `node` in the edge list to the `target` that it merges into."""
    endpoints = [
        struct(xxhash64(lit(salt), name).alias("draw"), col(name).alias("node"))
        for name in ("a", "b")
    ]
    return (
        links.select(
            explode(array("a", "b")).alias("node"), least(*endpoints).alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("target"))
    )


def _apply_merges(
    rows: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Replace each node in `column` with its merge target, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("target").alias("_target"))
    joined = join_lookup(rows, lookup, [column], "left", spread_by=spread_by)
    return joined.withColumn(column, coalesce("_target", column)).select(*rows.columns)

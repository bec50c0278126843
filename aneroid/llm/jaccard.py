"""Group near-duplicate documents with an exact self-join on the Jaccard similarity of their word shingles.

1. Compute each shingle's document frequency. A shingle unique to one document cannot be part of an overlap, so most
   documents have too few shared shingles to reach the threshold and are pruned.
2. Collapse documents with the same size and shared shingles into one equivalence class, as they have the same links.
   This covers exact duplicates and copies of a template that differ only in words unique to each copy.
3. Apply prefix filtering: similar sets share one of their rarest shingles. Each shingle maps to a cell keyed by the
   first documents that contain it, and each class is assigned to the cells of its rarest shingles. For near duplicates
   these mostly coincide.
4. In a hot cell, the classes within half the maximum distance of the most typical class (the pivot) form a clique, by
   the triangle inequality for Jaccard distance. Their links are counted without a search, which keeps the cost linear.
5. Within a cell, run each class as a T-occurrence query against an inverted index of the larger classes. Hot cells are
   split into slices that are compared pairwise, so no task holds more than two slices. To avoid double counting, a
   link is only counted in the cell of the pair's rarest common shingle.
6. Tasks return link counts and spanning star graphs instead of all pairs, and connected components merges the stars.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    arrow_udf,
    bool_and,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    shiftright,
    size,
    when,
    xxhash64,
)

from aneroid.llm.blocks import DocumentBlocks, materialize_large_rows
from aneroid.llm.documents import select_id_and_text, semi_join_by_id, anti_join_by_id
from aneroid.llm.shingles import ShingleJoin
from aneroid.operators.components import with_components
from aneroid.operators.joins import join_lookup
from aneroid.operators.skew import shuffle_partitions
from aneroid.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.75
CLASSES_PER_SLICE = 256

# When sizing slices, a class counts as one extra class per this many shingles.
_SHINGLES_PER_CLASS = 4096

_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, shared binary, cells array<long>, typicality double"
)
_STAR_SCHEMA = "node long, hub long, n long"


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    slice_classes: int = CLASSES_PER_SLICE,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` (the number of similar rows) for each row.

    A document's shingles are its distinct n-grams of `shingle_words` whitespace-separated words, with A-Z lowercased; a
    shorter text is a single shingle. Two documents are linked if their similarity is at least `min_similarity`, using
    integer arithmetic. `component_id` is the smallest ID in the document's connected component, including its own.

    Null or blank texts have no shingles or links. Rows with a null ID have no links or component. Duplicate rows link
    to each other, and linked rows with the same ID but different texts are counted as having their combined links.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    shingle_join = ShingleJoin(
        shingle_words,
        *Fraction(min_similarity).limit_denominator(10_000).as_integer_ratio(),
    )
    blocks = DocumentBlocks(select_id_and_text(docs))
    shingle_stats = blocks.totals(shingle_join.count_holders, [np.add, np.minimum])
    profiles = blocks.map(shingle_join.profile, _PROFILE_SCHEMA, given=[shingle_stats])
    fingerprint = concat_ws(":", "n_shingles", sha2("shared", 224))
    profiles = materialize_large_rows(
        profiles.withColumn("class", when(length("shared") > 0, fingerprint))
    )

    classes = _with_cliques(
        materialize_large_rows(_build_equivalence_classes(profiles)),
        shingle_join,
        slice_classes,
    )
    star_edges = materialize_large_rows(
        _tiles(classes, slice_classes).applyInArrow(
            lambda tile: shingle_join.link(tile), _STAR_SCHEMA
        )
    )
    return _expand_to_documents(
        profiles, _linked_classes(classes, star_edges, shingle_join)
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the rows with the smallest ID in each near-duplicate group and those with a null ID, preserving all columns.

    Linked rows are also deduplicated on `doc_id` and `text`.
    """
    is_first = bool_and(col("component_id") == col("doc_id")).alias("is_first")
    linked_ids = (
        groups.filter("n_links > 0")
        .groupBy("doc_id")
        .agg(is_first, count("*").alias("n_rows"))
    )
    duplicate_ids = materialize(linked_ids.filter("NOT is_first OR n_rows > 1"))
    unique_docs = anti_join_by_id(docs, duplicate_ids)
    repeated_canonical_ids = duplicate_ids.filter("is_first")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        semi_join_by_id(docs, repeated_canonical_ids).dropDuplicates(["doc_id", "text"])
    )


def _build_equivalence_classes(profiles: DataFrame) -> DataFrame:
    """Return one row per class, with its smallest ID as `node`. Each task emits one row per class of any size."""
    class_attrs = [
        first(name).alias(name)
        for name in ("n_shingles", "shared", "cells", "typicality")
    ]
    by_class = profiles.filter(col("class").isNotNull()).groupBy("class")
    return by_class.agg(
        F.min("doc_id").alias("node"), count("*").alias("members"), *class_attrs
    )


def _with_cliques(
    classes: DataFrame, shingle_join: ShingleJoin, slice_classes: int
) -> DataFrame:
    """Add `clique`: the class's primary cell if that cell is hot and the class is near its pivot, otherwise null."""

    @arrow_udf("boolean")
    def is_near_pivot(
        shared_shingles: pa.Array, sizes: pa.Array, pivots: pa.Array
    ) -> pa.Array:
        return shingle_join.near_pivot(shared_shingles, sizes, pivots)

    with_primary_cell = classes.withColumn(
        "home", get(array_sort("cells"), shiftright(size("cells"), 1))
    )
    cell_stats = with_primary_cell.groupBy("home").agg(
        count("*").alias("n"), max_by("shared", "typicality").alias("pivot")
    )
    pivots = materialize_large_rows(
        cell_stats.filter(col("n") > slice_classes).drop("n")
    )
    if pivots.isEmpty():
        return classes.withColumn("clique", lit(None).cast("long"))
    clique = when(is_near_pivot("shared", "n_shingles", "pivot"), col("home")).alias(
        "clique"
    )
    return materialize_large_rows(
        join_lookup(
            with_primary_cell, pivots, ["home"], "left", spread_by="node"
        ).select(*classes.columns, clique)
    )


def _slice_counts(cell_classes: DataFrame, slice_classes: int) -> DataFrame:
    """Return the `main` clique, its `main_slices` and the total `slices` for cells with a clique or multiple slices."""
    load = col("load")
    clique_load = when(col("clique").isNotNull(), col("load"))
    weight = 1 + floor(col("n_shingles") / _SHINGLES_PER_CLASS)
    main_load = coalesce(F.max(clique_load), lit(0))
    main_slices, other_slices = (
        ceil(group_load / slice_classes)
        for group_load in (main_load, F.sum(load) - main_load)
    )
    return materialize(
        cell_classes.groupBy("cell", "clique")
        .agg(F.sum(weight).alias("load"))
        .groupBy("cell")
        .agg(
            max_by("clique", clique_load).alias("main"),
            main_slices.alias("main_slices"),
            (main_slices + other_slices).alias("slices"),
        )
        .filter("slices > 1 OR main_slices > 0")
    )


def _tiles(classes: DataFrame, slice_classes: int) -> GroupedData:
    """Group each cell's classes into one tile per pair of slices, skipping pairs within the cell's main clique."""
    cell_classes = classes.withColumn("cell", explode(array_distinct("cells")))
    with_slice_counts = join_lookup(
        cell_classes,
        _slice_counts(cell_classes, slice_classes),
        ["cell"],
        "left",
        spread_by="node",
    )
    main_slices = col("main_slices")
    total_slices = col("slices")
    class_hash = xxhash64("class")
    in_main_clique = col("clique") == col("main")
    slice_id = when(in_main_clique, pmod(class_hash, main_slices)).otherwise(
        main_slices + pmod(class_hash, total_slices - main_slices)
    )
    first_paired_slice = when(in_main_clique, main_slices).otherwise(0)
    replicated = with_slice_counts.fillna({"main_slices": 0, "slices": 1}).select(
        *cell_classes.drop("class", "typicality").columns,
        slice_id.alias("slice"),
        explode(
            when(
                first_paired_slice < total_slices,
                sequence(first_paired_slice, total_slices - 1),
            )
        ).alias("other"),
    )
    slice_pair_cols = {
        "first_slice": least("slice", "other"),
        "second_slice": greatest("slice", "other"),
    }
    tile_keys = ["cell", *slice_pair_cols]
    # Tiles are small but expensive to process, so set the partition count to stop AQE from coalescing them by size.
    return (
        replicated.withColumns(slice_pair_cols)
        .repartition(shuffle_partitions(classes.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
    )


def _linked_classes(
    classes: DataFrame, star_edges: DataFrame, shingle_join: ShingleJoin
) -> DataFrame:
    """Return `component_id` and `n_links` for each class with any links, including links between its own members."""
    external_links = star_edges.groupBy("node").agg(F.sum("n").alias("outside"))
    by_clique = classes.dropna(subset="clique").groupBy("clique")
    cliques = materialize(
        by_clique.agg(F.min("node").alias("hub"), F.sum("members").alias("in_clique"))
    )
    members_are_similar = shingle_join.similar(
        length("shared") / 8, 2 * col("n_shingles")
    )
    internal_links = (
        coalesce("in_clique", when(members_are_similar, col("members")), lit(1)) - 1
    )
    link_counts = materialize(
        join_lookup(classes, cliques, ["clique"], "left", spread_by="node")
        .select("class", "node", "hub", internal_links.alias("inside"))
        .join(external_links, "node", "left")
        .select(
            "class",
            "node",
            "hub",
            (col("inside") + coalesce("outside", lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    components = materialize(
        with_components(
            link_counts,
            "node",
            star_edges.select("node", "hub").union(link_counts["node", "hub"]),
        )
    )
    component_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labelled_classes = join_lookup(
        components, component_ids, ["component"], spread_by="node"
    )
    return materialize(labelled_classes.select("class", "component_id", "n_links"))


def _expand_to_documents(profiles: DataFrame, linked_classes: DataFrame) -> DataFrame:
    members = profiles.select("doc_id", "n_shingles", "class")
    return join_lookup(
        members, linked_classes, ["class"], "left", spread_by="doc_id"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )

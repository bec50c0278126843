"""Exact nearest-neighbour and radius searches on the sphere, without an all-pairs comparison.

Inputs have the columns `point` (a unique id), `lat` and `lon`. They are read several times and should be materialized.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    floor,
    lit,
    sqrt,
    when,
)

from aneroid.functions.geo import AXES, cartesian_km, distance_km
from aneroid.operators.joins import join_lookup
from aneroid.operators.selection import top_n_per_key
from aneroid.scratch import materialize

# Edge lengths of nested cubic grid cells, down to half a metre. A cell of infinite size contains every point.
_CELL_SIZES_KM = tuple(2048 / 4**level for level in range(12))

# Origins are grouped into cells this many times smaller than target cells, which loosens distance bounds only slightly.
_REFINEMENT_FACTOR = 4

# With at most this many candidate targets left, a search stops refining and computes the distance to each.
FEW_TARGETS = 128

# Distances are compared to the nearest metre, so a cell this far beyond the bound may still contain a neighbour.
_TIE_TOLERANCE_KM = 0.002


def nearest(
    origins: DataFrame,
    targets: DataFrame,
    count: int,
    within: Sequence[str] = (),
    spread_km: float = math.inf,
) -> DataFrame:
    """Return the `count` nearest targets of each origin, at any distance, excluding the origin itself.

    Only targets that match the origin on the `within` columns qualify. Distances are compared in whole metres, and
    ties are broken by the smaller id. The result has the `within` columns, `point`, `place` (the rank), `neighbour` and
    `distance_km`. To speed up the search, set `spread_km` to the approximate extent of each group's targets.

    The search traverses a hierarchical grid from coarse to fine. At each level, cell counts and bounding boxes give an
    upper bound on the distance to the k-th neighbour, and cells beyond it are pruned. An origin far from a dense
    cluster therefore expands only the cells on the cluster's near edge.
    """
    # Search for one extra neighbour, since the origin may be among the targets. At most that many targets with the
    # same coordinates can appear in the result.
    k = count + 1
    columns = [*within, "point", "lat", "lon"]
    targets = top_n_per_key(targets, [*within, "lat", "lon"], ["point"], k)
    targets = materialize(with_coordinates(targets.select(*columns)))
    origins = with_coordinates(origins.select(*columns))
    levels = _descend(
        origins,
        targets,
        within,
        k,
        [size for size in _CELL_SIZES_KM if size < spread_km],
    )
    pairs = (
        _pair_points(origins, targets, within, levels)
        .filter(col("point") != col("neighbour"))
        .withColumn(
            "distance_km",
            distance_km(*map(col, ["lat", "lon", "their_lat", "their_lon"])),
        )
    )
    ranked = top_n_per_key(
        pairs,
        ["point", *within],
        [floor(col("distance_km") * 1000 + 0.5), "neighbour"],
        count,
    )
    return ranked.select(*within, "point", "place", "neighbour", "distance_km")


def links_within_radius(points: DataFrame, radius_km: float) -> DataFrame:
    """Return O(n) edges with the same connected components as the graph of all pairs at most `radius_km` apart.

    Cells are small enough that all points in one are in range of each other, so a point needs only one edge per nearby
    cell: to any point if the cell is fully in range, otherwise to its nearest point if that is in range. The radius
    should be small relative to the Earth's.
    """
    cell_size = 0.98 * radius_km / math.sqrt(3)
    area_size = 4 * cell_size
    points = with_coordinates(points).withColumn("own_cell", cell(cell_size))
    cells = points.groupBy(
        cell(area_size).alias("area"), col("own_cell").alias("near_cell")
    ).agg(F.min("point").alias("first_point"), *_bounding_box("other"))
    point_areas = points.withColumn(
        "area", explode(covering_cells(area_size, radius_km))
    )
    candidates = materialize(
        join_lookup(point_areas, materialize(cells), ["area"], spread_by="point")
        .withColumns(
            {
                f"own_{bound}_{axis}": col(axis)
                for bound in ("min", "max")
                for axis in AXES
            }
        )
        .filter(
            (col("own_cell") <= col("near_cell"))
            & (_min_box_distance_km() <= radius_km + _TIE_TOLERANCE_KM)
        )
        .select(
            "point",
            "lat",
            "lon",
            "near_cell",
            "first_point",
            (_max_box_distance_km() < 0.99 * radius_km).alias("wholly"),
        )
    )
    targets = points.withColumnRenamed("own_cell", "near_cell")
    return (
        nearest(
            candidates.filter("NOT wholly"),
            targets,
            1,
            within=["near_cell"],
            spread_km=cell_size / 2,
        )
        .filter(col("distance_km") <= radius_km)
        .select("point", "neighbour")
        .union(candidates.filter("wholly").select("point", "first_point"))
    )


def with_coordinates(points: DataFrame) -> DataFrame:
    """Add the Cartesian `x`, `y` and `z` columns required by `cell` and `covering_cells`."""
    return points.withColumns(cartesian_km(col("lat"), col("lon")))


def cell(size_km: float | str, offsets_km: Sequence[float] = (0, 0, 0)) -> Column:
    """Return the cubic grid cell of the row's point, optionally offset per axis. `size_km` is a number or SQL."""
    size_sql = size_km if isinstance(size_km, str) else f"double('{size_km}')"
    indexes = [
        f"floor(({axis} + {offset}D) / ({size_sql})) AS {axis}"
        for axis, offset in zip(AXES, offsets_km)
    ]
    return expr(f"struct({', '.join(indexes)})")


def covering_cells(size_km: float, radius_km: float) -> Column:
    """Return the cells, at most eight, that cover everything within `radius_km` of the row's point."""
    if size_km < 2 * radius_km:
        raise ValueError("cells must be at least twice as wide as the radius")
    return array_distinct(
        array(
            *[
                cell(size_km, offsets)
                for offsets in product((-radius_km, radius_km), repeat=3)
            ]
        )
    )


def _descend(
    origins: DataFrame,
    targets: DataFrame,
    within: Sequence[str],
    k: int,
    cell_sizes: Sequence[float],
) -> dict[float, DataFrame]:
    """Return candidate pairs of origin (`own`) and target (`other`) cells, keyed by the size where refinement ended."""
    size, levels = math.inf, {}
    root_cells = [cell(size).alias(side) for side in ("own", "other")]
    pairs = targets.groupBy(*within, *root_cells).agg(
        (F.count("*") <= FEW_TARGETS).alias("done")
    )
    for child_size in cell_sizes:
        pending = pairs.filter("NOT done")
        if pending.isEmpty():
            break
        levels[size] = pairs.filter("done")
        origin_cells = _inner_cells(
            origins,
            "own",
            within,
            size / _REFINEMENT_FACTOR,
            child_size / _REFINEMENT_FACTOR,
        )
        target_cells = _inner_cells(targets, "other", within, size, child_size)
        expanded = pending.join(target_cells, [*within, "other"]).repartition(
            *within, "own"
        )
        size, pairs = child_size, materialize(
            _prune_cell_pairs(expanded.join(origin_cells, [*within, "own"]), within, k)
        )
    return levels | {size: pairs}


def _pair_points(
    origins: DataFrame,
    targets: DataFrame,
    within: Sequence[str],
    levels: dict[float, DataFrame],
) -> DataFrame:
    """Join each origin to every target in its final candidate cells."""
    cell_pairs = reduce(
        lambda a, b: a.union(b),
        [df.withColumn("edge", lit(size)) for size, df in levels.items()],
    )
    cell_sizes = explode(lit(list(levels)))
    indexed_origins = origins.withColumn("edge", cell_sizes).withColumn(
        "own", cell(f"edge / {_REFINEMENT_FACTOR}")
    )
    indexed_targets = (
        targets.withColumn("edge", cell_sizes)
        .withColumn("other", cell("edge"))
        .selectExpr(
            *within,
            "edge",
            "other",
            "point AS neighbour",
            "lat AS their_lat",
            "lon AS their_lon",
        )
    )
    candidates = join_lookup(
        indexed_origins, cell_pairs, [*within, "edge", "own"], spread_by="point"
    )
    return join_lookup(
        candidates, indexed_targets, [*within, "edge", "other"], spread_by="point"
    )


def _inner_cells(
    points: DataFrame,
    side: str,
    within: Sequence[str],
    parent_size: float,
    child_size: float,
) -> DataFrame:
    """Return the non-empty child cells, each with its point count, bounding box and parent cell."""
    cells = points.groupBy(
        *within, cell(parent_size).alias(side), cell(child_size).alias(f"{side}_inner")
    )
    return cells.agg(F.count("*").alias(f"{side}_count"), *_bounding_box(side))


def _prune_cell_pairs(
    candidates: DataFrame, within: Sequence[str], k: int
) -> DataFrame:
    """Keep the child cell pairs whose minimum distance is within the smallest radius known to contain `k` targets."""
    distance_window = Window.partitionBy(*within, "own", "own_inner").orderBy(
        "farthest"
    )
    full_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        candidates.withColumns(
            {"nearest": _min_box_distance_km(), "farthest": _max_box_distance_km()}
        )
        .withColumn("enough", F.sum("other_count").over(distance_window) >= k)
        .withColumn(
            "reach", F.min(when(col("enough"), col("farthest"))).over(full_window)
        )
        .filter(
            col("reach").isNull() | (col("nearest") <= col("reach") + _TIE_TOLERANCE_KM)
        )
        .withColumn("done", F.sum("other_count").over(full_window) <= FEW_TARGETS)
        .selectExpr(*within, "own_inner AS own", "other_inner AS other", "done")
    )


def _bounding_box(side: str) -> list[Column]:
    """Return aggregate expressions for the bounding box of a cell's points."""
    return [
        expr(f"{bound}({axis}) AS {side}_{bound}_{axis}")
        for bound in ("min", "max")
        for axis in AXES
    ]


def _min_box_distance_km() -> Column:
    """Return the minimum Euclidean distance between the `own` and `other` bounding boxes."""
    return _euclidean_norm(
        [
            f"greatest(other_min_{a} - own_max_{a}, own_min_{a} - other_max_{a}, 0)"
            for a in AXES
        ]
    )


def _max_box_distance_km() -> Column:
    """Return the maximum Euclidean distance between the `own` and `other` bounding boxes."""
    return _euclidean_norm(
        [
            f"greatest(other_max_{a} - own_min_{a}, own_max_{a} - other_min_{a})"
            for a in AXES
        ]
    )


def _euclidean_norm(components: Sequence[str]) -> Column:
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in components)))

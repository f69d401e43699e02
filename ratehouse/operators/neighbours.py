"""Nearest neighbours by Euclidean distance, without comparing all pairs.

The space is partitioned into cells of bounded size. Searching a point's own cell gives an upper
bound on the distance to its neighbours, and only the other cells within that radius are searched.
Most of those barely overlap the radius and contain no neighbour. For approximate search, an exact
search on a sample estimates the fraction of the radius needed to meet the target recall.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_repeat,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    max_by,
    percentile,
    percentile_approx,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from ratehouse.operators.lookup import lookup_join
from ratehouse.sources.scratch import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    materialize,
)

CELL_SIZE = 4_096
SAMPLE_SIZE = 2_000

_SLABS_PER_SPLIT = 4
_QUERIES_PER_BLOCK = 512
_QUERIES_PER_TASK = 65_536
# Relative tolerance for floating-point comparisons, so rounding never excludes a true neighbour.
_DISTANCE_TOLERANCE = 1e-9


def nearest_neighbours(
    points: DataFrame, k: int, cell_size: int = CELL_SIZE, recall: float = 1.0
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``name, place, peer, distance``.

    ``points`` has a unique ``name``, a ``vector`` of doubles, and ``position``: that vector in any
    orthonormal basis. Cells are split along its axes, and pruning works best when a few axes hold
    most of the variance. Ties are broken by name. With ``recall`` below 1, about that fraction of
    the results are true nearest neighbours.
    """
    if cell_size <= k:
        raise ValueError("a cell must hold more than k points")
    points = materialize(points)
    # Ties are broken by name, so only the first k + 1 duplicates of a vector can be neighbours. The
    # first one serves as the query for all of them.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("name"))
    indexed_points, levels = _partition_into_cells(
        points.withColumn("copy", duplicate_rank).where(col("copy") <= k + 1), cell_size
    )
    queries = indexed_points.where(col("copy") == 1)
    candidates = _search(
        queries.withColumn("reach", lit(np.inf)), indexed_points, ["cell"], k + 1
    )
    if levels:
        candidates = materialize(candidates)
        radius = when(F.count("*") > k, F.max("distance")).otherwise(np.inf)
        queries_with_radius = queries.join(
            candidates.groupBy("name").agg(radius.alias("reach")), "name"
        )
        radius_fraction = 1.0
        if recall < 1:
            queries_with_radius = materialize(queries_with_radius)
            radius_fraction = _estimate_radius_fraction(
                queries_with_radius, candidates, indexed_points, levels, k, recall
            )
        cross_cell_queries = _find_candidate_cells(
            queries_with_radius, levels, radius_fraction
        )
        candidates = candidates.union(_visit(cross_cell_queries, indexed_points, k + 1))

    distance_rank = row_number().over(
        Window.partitionBy("name").orderBy("distance", "peer")
    )
    neighbours_by_vector = materialize(
        candidates.withColumn("closest", distance_rank)
        .where(col("closest") <= k + 1)
        .groupBy("name")
        .agg(sort_array(collect_list(struct("distance", "peer"))).alias("shortlist"))
        .join(queries, "name")
        .select("vector", "shortlist")
    )
    neighbours_without_self = F.filter(
        "shortlist", lambda entry: entry["peer"] != col("name")
    )
    return (
        lookup_join(points.drop("position"), neighbours_by_vector, "vector")
        .select("name", posexplode(F.slice(neighbours_without_self, 1, k)))
        .select("name", (col("pos") + 1).alias("place"), "col.peer", "col.distance")
    )


def _estimate_radius_fraction(
    queries: DataFrame,
    own_cell_candidates: DataFrame,
    residents: DataFrame,
    levels: list[DataFrame],
    k: int,
    recall: float,
) -> float:
    """Estimate the fraction of the search radius needed for ``recall`` by exact search on a sample."""
    sample = materialize(queries.orderBy(xxhash64("name")).limit(SAMPLE_SIZE))
    cross_cell_queries = _find_candidate_cells(sample, levels, 1.0)
    sample_candidates = own_cell_candidates.join(
        broadcast(sample.select("name")), "name", "semi"
    )
    distance_rank = row_number().over(
        Window.partitionBy("name").orderBy("distance", "peer")
    )
    true_neighbours = (
        sample_candidates.union(_visit(cross_cell_queries, residents, k + 1))
        .withColumn("place", distance_rank)
        .where(col("place").between(2, k + 1))
    )
    neighbour_cells = residents.select(col("name").alias("peer"), "cell").join(
        broadcast(true_neighbours), "peer"
    )
    fraction = coalesce(try_divide("cell_distance", "reach"), lit(0.0))
    return (
        neighbour_cells.join(cross_cell_queries, ["name", "cell"], "left")
        .agg(percentile(fraction, recall))
        .first()[0]
    )


def _axis_coordinate() -> Column:
    return get("position", col("axis"))


def _child_cell_id(slab: Column) -> Column:
    """Return the child cell ID for ``slab``. A cell that was not split keeps its ID."""
    child_id = concat("cell", slab.cast("string"))
    return when(col("cuts").isNull(), col("cell")).otherwise(child_id)


def _partition_into_cells(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their assigned ``cell``, and one table of splits per tree level.

    Each oversized cell is split into slabs of about equal size along its highest-variance axis.
    While the splits are small enough to broadcast, cell assignments are recomputed rather than
    materialized at each level.
    """
    points = materialize(points.withColumn("cell", lit("")))
    levels: list[DataFrame] = []
    while True:
        oversized_cells = broadcast_if_small(
            points.select("cell", posexplode("position"))
            .groupBy("cell", "pos")
            .agg(F.count("*").alias("size"), var_pop("col").alias("spread"))
            .where((col("size") > cell_size) & (col("spread") > 0))
            .groupBy("cell")
            .agg(max_by("pos", "spread").alias("axis"))
        )
        if oversized_cells.isEmpty():
            return materialize(points) if levels else points, levels
        coord = _axis_coordinate()
        quantiles = percentile_approx(
            coord, [slab / _SLABS_PER_SPLIT for slab in range(1, _SLABS_PER_SPLIT)], 100
        )
        # A split at the maximum would separate no points, so use the midpoint of the range instead.
        max_coord, midpoint = col("top"), (col("bottom") + col("top")) / 2
        splits = transform(
            "cuts", lambda split: when(split < max_coord, split).otherwise(midpoint)
        )
        level = broadcast_if_small(
            points.join(oversized_cells, "cell")
            .groupBy("cell", "axis")
            .agg(
                quantiles.alias("cuts"),
                F.min(coord).alias("bottom"),
                F.max(coord).alias("top"),
            )
            .select("cell", "axis", sort_array(array_distinct(splits)).alias("cuts"))
        )
        levels.append(level)
        slab = size(F.filter("cuts", lambda split: split < coord))
        reassigned_points = points.join(level, "cell", "left").withColumn(
            "cell", _child_cell_id(slab)
        )
        points = reassigned_points.drop("axis", "cuts")
        if level.count() > MAX_BROADCAST_ROWS:
            points = materialize(points)


def _find_candidate_cells(
    queries: DataFrame, levels: list[DataFrame], radius_fraction: float
) -> DataFrame:
    """Materialize one row per query and other cell within ``radius_fraction`` of its search radius.

    Queries traverse the tree level by level. ``reach`` holds the search radius, and ``gaps`` holds
    the per-axis distance from the query to the cell.
    """
    coord, slab = _axis_coordinate(), col("slab")
    axis_distance = greatest(get("cuts", slab - 1) - coord, coord - get("cuts", slab))
    axis_distances = transform(
        "gaps",
        lambda previous, axis: greatest(
            previous, when(axis == col("axis"), col("gap"))
        ),
    )
    distance = sqrt(aggregate("gaps", lit(0.0), lambda acc, x: acc + x * x))
    routed_queries = queries.withColumns(
        {
            "home": col("cell"),
            "cell": lit(""),
            "gaps": array_repeat(lit(0.0), size("position")),
            "slack": array_max(transform("position", lambda value: F.abs(value)))
            * _DISTANCE_TOLERANCE,
        }
    )
    for level in levels:
        routed_queries = (
            routed_queries.join(level, "cell", "left")
            .withColumn("slab", explode_outer(sequence(lit(0), array_size("cuts"))))
            .withColumn("gap", axis_distance)
            .withColumns({"gaps": axis_distances, "cell": _child_cell_id(slab)})
            .where(
                distance
                <= col("reach") * (radius_fraction + _DISTANCE_TOLERANCE) + col("slack")
            )
            .select(*routed_queries.columns)
        )
    cross_cell_queries = routed_queries.where(col("cell") != col("home")).withColumn(
        "cell_distance", distance
    )
    return materialize(
        cross_cell_queries.select("cell", "name", "vector", "reach", "cell_distance")
    )


def _visit(visitors: DataFrame, residents: DataFrame, count: int) -> DataFrame:
    """Run the cross-cell queries in ``visitors``, salting hot cells to spread them across tasks."""
    salt_count = ceil(F.count("*") / _QUERIES_PER_TASK).alias("shares")
    salts_per_cell = broadcast_if_small(visitors.groupBy("cell").agg(salt_count))
    all_salts = explode(sequence(lit(0), col("shares") - 1))
    return _search(
        visitors.join(salts_per_cell, "cell").withColumn(
            "share", pmod(xxhash64("name"), "shares")
        ),
        residents.join(salts_per_cell, "cell").withColumn("share", all_salts),
        ["cell", "share"],
        count,
    )


def _search(
    queries: DataFrame, residents: DataFrame, group_cols: list[str], count: int
) -> DataFrame:
    """Find each query's ``count`` nearest points in ``residents``, within its group and radius."""
    aliased_cols = (col(name).alias(name) for name in (*group_cols, "name", "vector"))
    return (
        queries.select(*group_cols, "name", "vector", "reach")
        .groupBy(*group_cols)
        .cogroup(residents.select(*aliased_cols).groupBy(*group_cols))
        .applyInPandas(
            lambda left, right: _find_nearest_in_cell(left, right, count),
            "name string, peer string, distance double",
        )
    )


def _find_nearest_in_cell(
    queries: pd.DataFrame, residents: pd.DataFrame, count: int
) -> pd.DataFrame:
    """Search one cell: select candidates with a matrix product, then compute exact distances."""
    if queries.empty or residents.empty:
        return pd.DataFrame()
    residents = residents.sort_values("name")
    target_names = residents["name"].to_numpy()
    targets = np.stack(residents["vector"].to_numpy())
    centroid = targets.mean(axis=0)
    centred = targets - centroid
    squared_norms = np.square(centred).sum(axis=1)
    kth = min(count, len(target_names)) - 1
    results = []
    for start in range(0, len(queries), _QUERIES_PER_BLOCK):
        block = queries.iloc[start : start + _QUERIES_PER_BLOCK]
        vectors = np.stack(block["vector"].to_numpy())
        scores = squared_norms - 2 * (vectors - centroid) @ centred.T
        tolerance = _DISTANCE_TOLERANCE * (
            squared_norms.max() + np.square(vectors - centroid).sum(axis=1)
        )
        thresholds = np.partition(scores, kth, axis=1)[:, kth] + tolerance
        query_idx, target_idx = np.nonzero(scores <= thresholds[:, None])
        distance = np.sqrt(
            np.square(vectors[query_idx] - targets[target_idx]).sum(axis=1)
        )
        pairs = pd.DataFrame(
            {
                "name": block["name"].to_numpy()[query_idx],
                "peer": target_names[target_idx],
                "distance": distance,
            }
        )
        within_radius = pairs[distance <= block["reach"].to_numpy()[query_idx]]
        results.append(
            within_radius.sort_values("distance", kind="stable")
            .groupby("name")
            .head(count)
        )
    return pd.concat(results)

"""Nearest neighbours and clusters of entities by path: the last decade of unscaled rates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    get,
    lit,
    max_by,
    size,
    sqrt,
    transform,
    zip_with,
)

from ratehouse.operators.highlights import TREND_SPAN, within_span
from ratehouse.operators.neighbours import nearest_neighbours
from ratehouse.operators.versions import (
    get_current_rates,
    build_entity_series,
    get_recent_years,
)
from ratehouse.sources.scratch import broadcast_if_small, materialize

PATH_YEARS = TREND_SPAN + 1
PEERS = 5
PEER_RECALL = 0.94
CLUSTERS = 5
# Clustering has converged once at most this share of entities is closer to another cluster's mean.
MAX_MISPLACED = 0.005

_MILLION = 1_000_000


def decade_paths(current: DataFrame, last_year: Column) -> DataFrame:
    """Return the ``rates`` of entities with data for all eleven years up to ``last_year``."""
    series = build_entity_series(current.filter(within_span(last_year, TREND_SPAN)))
    return series.filter(size("rates") == PATH_YEARS).select("entity", "rates")


def paths_from_history(facts: DataFrame) -> DataFrame:
    """Return ``decade_paths`` up to a load history's latest year, reading only that decade."""
    decade = get_recent_years(facts, TREND_SPAN)
    return decade_paths(get_current_rates(facts, decade), lit(decade.stop - 1))


def _cosine_transform(vector: str) -> Column:
    """Apply the orthonormal discrete cosine transform (DCT-II) to ``vector``, preserving distances.

    Adjacent years have similar rates, so nearly all the variance is in the first few coefficients.
    """

    def coefficient_sql(freq: int) -> str:
        scale = math.sqrt((2 if freq else 1) / PATH_YEARS)
        angles = (math.pi * freq * (i + 0.5) / PATH_YEARS for i in range(PATH_YEARS))
        weights = (scale * math.cos(angle) for angle in angles)
        return " + ".join(
            f"{vector}[{i}] * {weight!r}D" for i, weight in enumerate(weights)
        )

    return array(*(expr(coefficient_sql(freq)) for freq in range(PATH_YEARS)))


def peers(
    paths: DataFrame, count: int = PEERS, recall: float = PEER_RECALL
) -> DataFrame:
    """Find each entity's ``count`` approximate nearest neighbours by path, with exact distances.

    ``recall`` is the approximate fraction of true nearest neighbours returned; 1 makes the search
    exact. Ties are broken by name.
    """
    # Scale the rates to whole numbers of millionths so that tied distances compare exactly equal.
    points = paths.select(
        col("entity").alias("name"),
        transform("rates", lambda rate: (rate * _MILLION).cast("double")).alias(
            "vector"
        ),
    )
    points = points.withColumn("position", _cosine_transform("vector"))
    neighbours = nearest_neighbours(points, count, recall=recall)
    return neighbours.withColumnRenamed("name", "entity").withColumn(
        "distance", col("distance") / _MILLION
    )


@dataclass(frozen=True)
class Clusters:
    """Each entity's cluster in ``members``; each cluster's size and mean path in ``means``."""

    members: DataFrame
    means: DataFrame


def _squared_distances(centres: list[list[float]]) -> Column:
    def squared_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow(path[{i}] - {value!r}D, 2)" for i, value in enumerate(centre)
        )

    return array(*(expr(squared_distance_sql(c)) for c in centres)).cast(
        "array<double>"
    )


def _nearest_centre(squared_distances: str) -> Column:
    return (array_position(squared_distances, array_min(squared_distances)) - 1).cast(
        "int"
    )


def _assign_clusters(points: DataFrame, centres: list[list[float]]) -> DataFrame:
    with_distances = points.withColumn("to_centres", _squared_distances(centres))
    return with_distances.withColumn("cluster_no", _nearest_centre("to_centres"))


def _cluster_means(members: DataFrame) -> DataFrame:
    mean_path = array(*(avg(get("path", i)) for i in range(PATH_YEARS)))
    return members.groupBy("cluster_no").agg(
        F.count("*").alias("entity_count"), mean_path.alias("mean_path")
    )


def cluster(paths: DataFrame, count: int = CLUSTERS, seed: int = 0) -> Clusters:
    """Group entities into ``count`` non-empty k-means clusters, or one per distinct path if fewer.

    MLlib provides the initial centres. It may stop early or leave a cluster empty, so the centres
    are refined until convergence, reseeding empty clusters at the path farthest from any centre.
    """
    points = materialize(
        paths.select("entity", col("rates").cast("array<double>").alias("path"))
    )
    centres = [
        row.path
        for row in points.select("path").distinct().orderBy("path").take(count + 1)
    ]
    if len(centres) > count:
        centres = _refine_centres(points, _starting_centres(points, count, seed), count)

    members = _assign_clusters(points, centres)
    means = broadcast_if_small(_cluster_means(members))
    squared_diffs = zip_with("path", "mean_path", lambda rate, mean: (rate - mean) ** 2)

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    return Clusters(
        members.join(means, "cluster_no").select(
            "entity",
            (array_sum(col("path")) / PATH_YEARS).alias("avg_rate"),
            "cluster_no",
            sqrt(array_sum(squared_diffs)).alias("distance"),
        ),
        means,
    )


def _starting_centres(points: DataFrame, count: int, seed: int) -> list[list[float]]:
    features = points.select(array_to_vector("path").alias("features"))
    model = KMeans(k=count, seed=seed, maxIter=100, tol=1e-2).fit(features)
    return [centre.tolist() for centre in model.clusterCenters()]


def _refine_centres(
    points: DataFrame, centres: list[list[float]], count: int
) -> list[list[float]]:
    """Run Lloyd's algorithm until the centres give ``count`` non-empty, converged clusters.

    Each iteration lowers the sum of squared distances, so the loop terminates, usually after one.
    """
    while True:
        members = _assign_clusters(points, centres)
        means = [row.mean_path for row in sorted(_cluster_means(members).collect())]
        misassigned_share, farthest_path = (
            members.withColumn("to_means", _squared_distances(means))
            .agg(
                avg((_nearest_centre("to_means") != col("cluster_no")).cast("double")),
                max_by("path", array_min("to_means")),
            )
            .first()
        )
        if misassigned_share > MAX_MISPLACED:
            centres = means
        elif len(means) < count:
            centres = [*means, farthest_path]
        else:
            return centres

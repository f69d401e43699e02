"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from ratehouse.operators.lookup import lookup_join
from ratehouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its component's minimum, as ``component``.

    The minimum nodes themselves are omitted. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long chains converge in
    a logarithmic number of iterations, the edge count never grows, and no adjacency list is
    collected.
    """
    directed_edges = materialize(
        edges.filter(col("a") != col("b"))
        .select(greatest("a", "b").alias("node"), least("a", "b").alias("other"))
        .distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(
            _small_star(materialize(_large_star(directed_edges)))
        )
    return directed_edges.withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = struct("node", "other")
    backward = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(forward, backward)))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    return lookup_join(edges, min_neighbours, "other", how="left").select(
        "node", coalesce("least", "other").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them."""
    new_source = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    return (
        lookup_join(edges, _min_neighbours(edges), "node")
        .select(new_source.alias("node"), col("least").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter((col("least") < col("node")) & (col("degree") > 1)).isEmpty()

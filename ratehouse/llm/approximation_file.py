"""Exact top-k search by inner product with vector-approximation files (Weber et al., 1998).

Each component is quantized to one of a few cells. Scanning the cells gives lower and upper bounds
on each vector's score. Candidates are then scored exactly, in descending order of upper bound,
until no remaining candidate can reach the kth best score. Distance is defined as the negated inner
product, so its lower bound corresponds to the score's upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    desc,
    lit,
    percentile_approx,
    posexplode,
)
from pyspark.sql.types import IntegralType

from ratehouse.llm import vector_search as vectors
from ratehouse.sources.scratch import materialize

QUERIES_PER_SCAN = 32
# The inner product of two vectors with squared norms below this limit fits in 64 bits.
MAX_SQUARED_LENGTH = 9.2e18
# Bounds are widened by this fraction of their terms to allow for floating-point error.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class ApproximationFile:
    """A vector-approximation file (VA-file) index.

    ``rows`` has the columns vec_id, embedding and cells. The boundaries of cell ``c`` on axis ``a``
    are ``marks[a, c : c + 2]``.
    """

    rows: DataFrame
    marks: np.ndarray

    @classmethod
    def build(cls, embeddings_df: DataFrame, bits: int = 6) -> ApproximationFile:
        """Quantize integer embeddings (vec_id, embedding) into equal-frequency cells on each axis.

        A vector is excluded if it is null or empty, contains a null, has a null id, does not have
        the most common dimension, or could produce scores that overflow 64 bits. Zero vectors are
        included. Rows are deduplicated by id, and other columns are ignored. Empty input produces
        an index that returns no results.
        """
        if not 1 <= bits <= 8:
            raise ValueError("a cell number has 1 to 8 bits")
        dimension = vectors.infer_dimension(_filter_valid_vectors(embeddings_df))
        valid_df = vectors.filter_by_dimension(
            _filter_valid_vectors(embeddings_df), dimension
        )
        boundaries = _compute_cell_boundaries(valid_df, dimension, 1 << bits)

        @arrow_udf("binary")
        def quantize(embedding: pa.Array) -> pa.Array:
            axes = zip(boundaries, vectors.as_matrix(embedding, dimension).T)
            cell_indices = [
                np.searchsorted(axis_boundaries[1:-1], values, "right")
                for axis_boundaries, values in axes
            ]
            return vectors.as_binary(np.array(cell_indices, np.uint8).T)

        quantized_df = vectors.deduplicate_by_id(valid_df).withColumn(
            "cells", quantize("embedding")
        )
        return cls(materialize(quantized_df), boundaries)

    def top_k(
        self, queries_df: DataFrame, k: int = 10, **shard_options: int
    ) -> DataFrame:
        """Return the ``k`` highest inner products per query as (query_id, rank, vec_id, score).

        Ties are broken by ascending id, and a query's own id is excluded. Queries are filtered as
        in ``build``. ``shard_options`` is passed to ``search_shards`` and never affects the result.
        """
        boundaries = self.marks

        def search_shard(
            query_ids: np.ndarray, query_vectors: np.ndarray, shard: pa.Table
        ) -> Iterator[tuple]:
            ids = shard["vec_id"].to_numpy()
            shard_vectors = vectors.as_matrix(shard["embedding"], len(boundaries))
            bounds = score_bounds(
                query_vectors, vectors.as_byte_rows(shard["cells"]), boundaries
            )
            for query_id, query_vector, (lower, upper) in zip(
                query_ids, query_vectors, bounds
            ):
                candidates, scores = refine_candidates(
                    query_vector, shard_vectors, lower, upper, ids != query_id, k
                )
                top_indices = np.lexsort((ids[candidates], -scores))[:k]
                yield ids[candidates[top_indices]], scores[top_indices]

        valid_queries_df = materialize(
            vectors.deduplicate_by_id(
                vectors.filter_by_dimension(
                    _filter_valid_vectors(queries_df), len(boundaries)
                )
            )
        )
        return vectors.search_shards(
            valid_queries_df,
            self.rows,
            len(boundaries),
            search_shard,
            k,
            pa.int64(),
            desc("score"),
            **shard_options,
        )


def score_bounds(
    query_vectors: np.ndarray, cells: np.ndarray, boundaries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query vector, yield lower and upper inner product bounds for all rows of ``cells``."""
    axes = np.arange(len(boundaries))
    low = boundaries[:, :-1][axes, cells]
    high = boundaries[:, 1:][axes, cells]
    midpoints = (low + high) / 2
    half_widths = (high - low) / 2 + ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high))
    for start in range(0, len(query_vectors), QUERIES_PER_SCAN):
        batch = query_vectors[start : start + QUERIES_PER_SCAN].astype(np.float64)
        estimate = batch @ midpoints.T
        error = np.abs(batch) @ half_widths.T
        yield from zip(estimate - error, estimate + error)


def refine_candidates(
    query_vector: np.ndarray,
    shard_vectors: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    candidate_mask: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the evaluated rows, including the top ``k`` and ties."""
    candidates = np.flatnonzero(candidate_mask)
    if len(candidates) > k:
        candidates = candidates[
            upper[candidates] >= np.partition(lower[candidates], -k)[-k]
        ]
    candidates = candidates[np.argsort(-upper[candidates], kind="stable")]
    scores = shard_vectors[candidates[:k]] @ query_vector
    while (num_scored := len(scores)) < len(candidates) and upper[
        candidates[num_scored]
    ] >= np.partition(scores, -k)[-k]:
        # Grow the batch size so that a long run of ties does not cost one call per candidate.
        scores = np.append(
            scores,
            shard_vectors[candidates[num_scored : num_scored + 1 + num_scored // 2]]
            @ query_vector,
        )
    return candidates[: len(scores)], scores


def _filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    finite_df = vectors.filter_finite_vectors(embeddings_df)
    if not isinstance(finite_df.schema["embedding"].dataType.elementType, IntegralType):
        raise TypeError(
            "exact scores need integer components: scale and round the vectors first"
        )
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return finite_df.filter(squared_norm < MAX_SQUARED_LENGTH).withColumn(
        "embedding", col("embedding").cast("array<bigint>")
    )


def _compute_cell_boundaries(
    valid_df: DataFrame, dimension: int, num_cells: int
) -> np.ndarray:
    """Compute per-axis quantiles over all vectors. Only the minimum and maximum must be exact."""
    inner_quantiles = percentile_approx(
        "value", [cell / num_cells for cell in range(1, num_cells)], 4 * num_cells
    )
    boundaries_df = (
        valid_df.select(posexplode("embedding").alias("axis", "value"))
        .groupBy("axis")
        .agg(concat(array(F.min("value")), inner_quantiles, array(F.max("value"))))
    )
    boundaries = np.zeros((dimension, num_cells + 1))
    for axis, axis_boundaries in boundaries_df.collect():
        boundaries[axis] = axis_boundaries
    return boundaries

"""Shared vector search utilities: search each query block against each index shard once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    forall,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from ratehouse.llm.texts import flatten_bytes

ROWS_PER_SHARD = 8_192
SHARDS_BEFORE_GROWING = 32
MAX_COMPONENTS_PER_SHARD = 1 << 22
QUERIES_PER_BLOCK = 16_384

ShardSearch = Callable[
    [np.ndarray, np.ndarray, pa.Table], Iterator[tuple[np.ndarray, np.ndarray]]
]
"""Takes query ids, query vectors and a shard; yields each query's top ids and their scores."""


def filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from rows with an id and a non-empty, finite vector."""
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < np.inf)
    )
    return vectors.select(
        col("vec_id").cast("long").alias("vec_id"), "embedding"
    ).where(col("vec_id").isNotNull() & (size("embedding") > 0) & is_finite)


def infer_dimension(vectors: DataFrame) -> int:
    """Return the most common dimension (the largest on a tie), or 1 if there are no vectors."""
    dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
    return dim_counts.agg(max_by("length", struct("count", "length"))).first()[0] or 1


def filter_by_dimension(vectors: DataFrame, dim: int) -> DataFrame:
    """Keep only the vectors of dimension ``dim``."""
    return vectors.where(size("embedding") == dim)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate on ``vec_id``, keeping the embedding that sorts first."""
    row_number = F.row_number().over(Window.partitionBy("vec_id").orderBy("embedding"))
    return (
        vectors.withColumn("place", row_number).where(col("place") == 1).drop("place")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert Arrow lists of length ``dim`` to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(-1, dim)


def as_byte_rows(values: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length binary values to a byte matrix with one row per value."""
    return flatten_bytes(values.combine_chunks())[0].reshape(len(values), -1)


def as_binary(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a byte matrix to an Arrow binary value."""
    return pa.array([row.tobytes() for row in matrix], pa.binary())


def choose_shard_size(num_rows: int, dim: int) -> int:
    """Return the rows per shard for an index of ``num_rows`` vectors of dimension ``dim``.

    Small shards increase parallelism, but each needs a copy of the queries and produces its own
    results. Once there are enough shards, their size grows instead, up to the task memory limit.
    """
    target_size = max(-(-num_rows // SHARDS_BEFORE_GROWING), ROWS_PER_SHARD)
    return max(min(target_size, MAX_COMPONENTS_PER_SHARD // dim), 1)


def search_shards(
    queries: DataFrame,
    index: DataFrame,
    dim: int,
    search_fn: ShardSearch,
    k: int,
    score_type: pa.DataType,
    score_order: Column,
    rows_per_shard: int | None = None,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's global top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Shards and blocks are hash-partitioned by id, so task input is bounded however the vectors are
    distributed, and neither side is broadcast. A task returns at most ``k`` rows per query.
    """
    index_size = index.count()
    num_shards = max(
        -(-index_size // (rows_per_shard or choose_shard_size(index_size, dim))), 1
    )
    num_blocks = max(-(-queries.count() // queries_per_block), 1)

    def bucket_and_replicate(
        df: DataFrame, key: str, buckets: int, copy_key: str, copies: int
    ):
        return (
            df.withColumn(key, pmod(xxhash64("vec_id"), lit(buckets)).cast("int"))
            .withColumn(copy_key, explode(sequence(lit(0), lit(copies - 1))))
            .groupBy("block", "shard")
        )

    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
    )

    def search_block(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (block.num_rows and shard.num_rows):
            return schema.empty_table()
        query_ids = block["vec_id"].to_numpy()
        query_vectors = as_matrix(block["embedding"], len(block["embedding"][0]))
        ids, scores = zip(*search_fn(query_ids, query_vectors, shard))
        query_id_col = np.repeat(query_ids, [len(matches) for matches in ids])
        return pa.table(
            [query_id_col, np.concatenate(ids), np.concatenate(scores)], schema=schema
        )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(score_order, "vec_id")
    )
    return (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(bucket_and_replicate(index, "shard", num_shards, "block", num_blocks))
        .applyInArrow(search_block, from_arrow_schema(schema))
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
    )

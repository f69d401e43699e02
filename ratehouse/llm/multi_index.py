"""Approximate nearest neighbour search using multi-index hashing (Norouzi et al., 2012).

Vectors are encoded as binary codes using a rotation learned by iterative quantisation (Gong and
Lazebnik, 2011). Each code is split into ``m`` substrings, each with its own hash table. Codes that
differ in fewer than ``m * (s + 1)`` bits differ in at most ``s`` bits within some substring, so
probing the tables to radius ``s`` finds them all. Candidates are then reranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, asc, count, exists, lit, xxhash64

from ratehouse.llm import vector_search as vectors
from ratehouse.sources.scratch import materialize

MIN_SUBSTRING_BITS = 4
ROTATION_STEPS = 15
CALIBRATION_QUERIES = 200


@dataclass(frozen=True)
class Rotation:
    """Maps vectors to binary codes, with one sign bit per hyperplane through ``centre``."""

    centre: np.ndarray
    axes: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, num_bits: int, seed: int = 0) -> Rotation:
        """Fit the rotation by alternately binarising ``sample`` and minimising quantisation error."""
        centre = sample.sum(axis=0) / max(len(sample), 1)
        centred = sample - centre
        axes = _orthonormalize(
            np.random.default_rng(seed).standard_normal((len(centre), num_bits))
        )
        for _ in range(ROTATION_STEPS if centred.any() else 0):
            axes = _orthonormalize(centred.T @ np.sign(centred @ axes))
        return cls(centre, axes)

    def encode(self, embeddings: np.ndarray) -> np.ndarray:
        """Return bit-packed codes, one row of bytes per vector."""
        return np.packbits((embeddings - self.centre) @ self.axes > 0, axis=1)


class SubstringTables:
    """Hash tables that index one shard's codes by each of their substrings.

    Each table has about as many buckets as there are codes, so few buckets are empty or overloaded.
    """

    def __init__(self, codes: np.ndarray) -> None:
        self._words = _words(codes)
        num_bits = 8 * codes.shape[1]
        num_tables = -(-num_bits // max(len(codes).bit_length(), MIN_SUBSTRING_BITS))
        self._width = -(-num_bits // num_tables)
        self._tables = np.arange(num_tables) << self._width
        buckets = self._buckets(codes).ravel()
        # Probes are random access, so keep these tables small to reduce CPU cache misses.
        self._rows = (np.argsort(buckets, kind="stable") // num_tables).astype(np.int32)
        sizes = np.bincount(buckets, minlength=num_tables << self._width)
        self._filled = sizes > 0
        self._bounds = np.append(0, np.cumsum(sizes)).astype(np.int32)
        flip_masks = np.arange(1 << self._width)
        popcounts = np.bitwise_count(flip_masks)
        self._flips = [
            flip_masks[popcounts == popcount] for popcount in range(self._width + 1)
        ]

    def within(self, code: np.ndarray, radius: int, at_least: int = 0) -> np.ndarray:
        """Return the row indices of all codes within Hamming distance ``radius`` of ``code``.

        The radius expands as needed to include ``at_least`` codes.
        """
        query_buckets = self._buckets(code[None])[0]
        unvisited = np.iinfo(np.int32).max
        distances = np.full(self._words.shape[1], unvisited, np.int32)
        at_least = min(at_least, len(distances))
        for probe_radius, flip_masks in enumerate(self._flips):
            is_candidate = np.zeros(len(distances), bool)
            is_candidate[
                self._rows_in((query_buckets[:, None] ^ flip_masks).ravel())
            ] = True
            new_rows = np.flatnonzero(is_candidate & (distances == unvisited))
            distances[new_rows] = _hamming(self._words.take(new_rows, axis=1), code)
            covered_radius = len(self._tables) * (probe_radius + 1) - 1
            if (
                covered_radius >= radius
                and np.count_nonzero(distances <= covered_radius) >= at_least
            ):
                break
        if at_least:
            radius = max(radius, np.partition(distances, at_least - 1)[at_least - 1])
        return np.flatnonzero(distances <= radius)

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's bucket in each table. Bits are assigned to substrings round-robin."""
        bits = np.unpackbits(codes, axis=1, count=self._width * len(self._tables))
        bit_values = 1 << np.arange(self._width, dtype=np.int32)
        return bit_values @ bits.reshape(len(codes), self._width, -1) + self._tables

    def _rows_in(self, buckets: np.ndarray) -> np.ndarray:
        buckets = buckets.compress(self._filled.take(buckets))
        starts = self._bounds.take(buckets)
        ends = self._bounds[1:].take(buckets)
        sizes = ends - starts
        # Build the gather indices as a cumulative sum of unit steps, with a jump at each bucket start.
        steps = np.ones(sizes.sum(), np.intp)
        steps[np.cumsum(sizes) - sizes] = starts - np.append(0, ends[:-1] - 1)
        return self._rows.take(np.cumsum(steps)).astype(np.intp)


@dataclass(frozen=True)
class MultiIndex:
    """An index of ``rows`` (vec_id, embedding, code), with its rotation and training sample."""

    rows: DataFrame
    rotation: Rotation
    sample: np.ndarray

    @classmethod
    def build(
        cls,
        embeddings_df: DataFrame,
        num_bits: int = 256,
        sample_rows: int = vectors.ROWS_PER_SHARD,
        seed: int = 0,
    ) -> MultiIndex:
        """Index ``embeddings_df`` (vec_id, embedding), fitting on at most ``sample_rows`` rows.

        A vector is excluded if it is null, empty or zero, contains a null or non-finite component,
        has no id, or does not have the most common dimension. Rows are deduplicated by id. Empty
        input produces an empty index, and other columns are ignored.
        """
        if num_bits < 64 or num_bits % 64:
            raise ValueError("codes are a multiple of 64 bits long")
        dimension = vectors.infer_dimension(_filter_valid_vectors(embeddings_df))
        valid_df = vectors.filter_by_dimension(
            _filter_valid_vectors(embeddings_df), dimension
        )
        sample_table = (
            valid_df.orderBy(xxhash64("vec_id", lit(seed))).limit(sample_rows).toArrow()
        )
        sample = vectors.as_matrix(sample_table["embedding"], dimension).astype(
            np.float64
        )
        rotation = Rotation.learn(sample, num_bits, seed)

        @arrow_udf("binary")
        def encode_udf(embedding: pa.Array) -> pa.Array:
            return vectors.as_binary(
                rotation.encode(vectors.as_matrix(embedding, dimension))
            )

        encoded_df = vectors.deduplicate_by_id(valid_df).withColumn(
            "code", encode_udf("embedding")
        )
        return cls(materialize(encoded_df), rotation, sample)

    def nearest(
        self,
        queries_df: DataFrame,
        k: int = 10,
        target_recall: float = 0.98,
        **shard_options: int,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours: query_id, rank, vec_id, score.

        The score is the Euclidean distance in double precision, with ties broken by the smaller id.
        A query never matches its own id. Queries are filtered and deduplicated as in ``build``. In
        each shard, the Hamming radius starts at an eighth of the code length and expands until it
        includes as many candidates as the sample needed for ``target_recall``, scaled up
        proportionally for larger shards. ``shard_options`` are passed to ``search_shards``.
        """
        rotation = self.rotation
        sample_size = max(len(self.sample), 1)
        shortlist_size = self._shortlist(k, target_recall)
        radius = rotation.axes.shape[1] // 8

        def probe_shard(
            query_ids: np.ndarray, query_vectors: np.ndarray, shard: pa.Table
        ) -> Iterator[tuple]:
            ids, embeddings = _ids_and_vectors(shard, query_vectors.shape[1])
            tables = SubstringTables(vectors.as_byte_rows(shard["code"]))
            min_candidates = max(
                shortlist_size, shortlist_size * len(ids) // sample_size
            )
            for query_id, query_vector, code in zip(
                query_ids, query_vectors, rotation.encode(query_vectors)
            ):
                rows = tables.within(code, radius, min_candidates)
                yield _nearest_neighbours(
                    query_id, query_vector, ids[rows], embeddings[rows], k
                )

        return self._search(queries_df, probe_shard, k, shard_options)

    def recall(
        self, queries_df: DataFrame, k: int = 10, target_recall: float = 0.98
    ) -> float:
        """Return the recall@k of ``nearest`` against an exact brute-force search."""

        def scan_shard(
            query_ids: np.ndarray, query_vectors: np.ndarray, shard: pa.Table
        ) -> Iterator[tuple]:
            ids, embeddings = _ids_and_vectors(shard, query_vectors.shape[1])
            return (
                _nearest_neighbours(*query, ids, embeddings, k)
                for query in zip(query_ids, query_vectors)
            )

        join_keys = ["query_id", "vec_id"]
        approximate_df = self.nearest(queries_df, k, target_recall).select(
            *join_keys, lit(1).alias("found")
        )
        ground_truth_df = self._search(queries_df, scan_shard, k, {}).join(
            approximate_df, join_keys, "left"
        )
        hits, total = ground_truth_df.agg(count("found"), count("*")).first()
        return hits / total if total else 1.0

    def _search(
        self,
        queries_df: DataFrame,
        search_fn: vectors.ShardSearch,
        k: int,
        shard_options: dict[str, int],
    ) -> DataFrame:
        dimension = len(self.rotation.centre)
        valid_queries_df = materialize(
            vectors.deduplicate_by_id(
                vectors.filter_by_dimension(
                    _filter_valid_vectors(queries_df), dimension
                )
            )
        )
        return vectors.search_shards(
            valid_queries_df,
            self.rows,
            dimension,
            search_fn,
            k,
            pa.float64(),
            asc("score"),
            **shard_options,
        )

    def _shortlist(self, k: int, target_recall: float) -> int:
        """Estimate how many Hamming-ranked candidates reach ``target_recall`` on the sample."""
        codes = self.rotation.encode(self.sample)
        rows, words = np.arange(len(codes)), _words(codes)
        ranks = [k + 1]
        for row in rows[:CALIBRATION_QUERIES]:
            neighbours, _ = _nearest_neighbours(
                row, self.sample[row], rows, self.sample, k
            )
            distances = _hamming(words, codes[row])
            ranks.extend(
                np.searchsorted(np.sort(distances), distances[neighbours], "right")
            )
        return max(k + 1, int(np.quantile(ranks, target_recall, method="higher")))


def _filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    return vectors.filter_finite_vectors(embeddings_df).filter(
        exists("embedding", lambda x: x != 0)
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def _words(codes: np.ndarray) -> np.ndarray:
    """Pack each code into a column of 64-bit words, so Hamming distances sum contiguous rows."""
    return np.array(codes).view(np.uint64).T.copy()


def _hamming(words: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words ^ code.view(np.uint64)[:, None]).sum(
        axis=0, dtype=np.int32
    )


def _ids_and_vectors(shard: pa.Table, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    embeddings = vectors.as_matrix(shard["embedding"], dimension).astype(np.float64)
    return shard["vec_id"].to_numpy(), embeddings


def _nearest_neighbours(
    query_id: int,
    query_vector: np.ndarray,
    ids: np.ndarray,
    embeddings: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    distances = np.sqrt(np.square(embeddings - query_vector).sum(axis=1))
    order = np.lexsort((ids, distances))[: k + 1]
    top_k = order[ids[order] != query_id][:k]
    return ids[top_k], distances[top_k]

"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints that differ in at most ``d`` bits agree in all but ``d`` of their blocks (Manku et al.,
2007). Distinct fingerprints are therefore self-joined on each combination of such blocks, and the
candidate pairs are verified by Hamming distance. Identical fingerprints are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    struct,
    when,
)

from ratehouse.llm.identity import ROW_KEY_TYPE, deduplicate_documents, row_key
from ratehouse.llm.texts import batch_slices, sanitize_text
from ratehouse.operators.components import connected_components
from ratehouse.operators.lookup import lookup_join
from ratehouse.sources.scratch import materialize

BITS = 64
HASH_SEED = 42
HASHES_PER_COUNT = 1 << 15


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 of each ASCII-lowercased word shingle. Short texts form a single shingle."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    return np.fromiter(hashes, "<u8")


def fingerprint_documents(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``row_key`` and ``fingerprint``, the bitwise majority of its hashes."""

    def compute_majority_bits(hashes: np.ndarray) -> np.ndarray:
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), HASHES_PER_COUNT):
            bits = np.unpackbits(
                hashes[start : start + HASHES_PER_COUNT].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
        return 2 * bit_counts > len(hashes)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            texts = batch["text"].to_pylist()
            bits = [
                compute_majority_bits(shingle_hashes(text, shingle_words))
                for text in texts
            ]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "fingerprint": np.packbits(bits).view("<i8"),
                }
            )

    keyed_df = documents.select(
        row_key().alias("row_key"), sanitize_text().cast("binary").alias("text")
    )
    return keyed_df.mapInArrow(
        fingerprint_batches, f"row_key {ROW_KEY_TYPE}, fingerprint long"
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shared_blocks: int = 3,
    crowd: int = 64,
) -> DataFrame:
    """Group ``documents`` (doc_id, text) transitively by fingerprints within ``max_distance`` bits.

    Each output row has ``doc_id``, ``fingerprint`` as a signed long, the group's smallest id as
    ``component_id``, its ``row_key``, and ``is_first``, which marks the group's representative.
    ``shared_blocks`` and ``crowd`` tune ``find_near_duplicate_edges`` and never change the result.

    Null, empty and blank texts have fingerprint 0 and are grouped normally. Long texts are not
    truncated. Each duplicate row gets an output row. Null ids are grouped normally but sort last,
    so ``component_id`` is null only if every id in the group is null. Empty input gives empty
    output. Other columns are ignored.
    """
    fingerprints_df = materialize(fingerprint_documents(documents, shingle_words))
    sort_key = struct(col("row_key.doc_id").isNull().alias("unnamed"), "row_key")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    edges_df = find_near_duplicate_edges(
        distinct_df.select("fingerprint"), max_distance, shared_blocks, crowd
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    members_df = materialize(
        distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "component", coalesce("component", "fingerprint")
        )
    )
    # Most documents are singletons. Only the rest need to look up their group's representative.
    groups_df = materialize(
        members_df.groupBy("component")
        .agg(
            F.min("first").alias("first"),
            count("*").alias("members"),
            F.sum("rows").alias("n"),
        )
        .filter(col("n") > 1)
        .select("component", col("first.row_key").alias("first"), "members")
    )
    representatives_df = materialize(
        lookup_join(
            members_df.drop("first"), groups_df, "component", counted_in="members"
        )
    )
    representative_key = coalesce("first", "row_key")
    return lookup_join(
        fingerprints_df,
        representatives_df,
        "fingerprint",
        how="left",
        counted_in="rows",
    ).select(
        "row_key.doc_id",
        "fingerprint",
        representative_key["doc_id"].alias("component_id"),
        "row_key",
        (representative_key == col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(documents: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with all its columns."""
    representatives_df = groups_df.filter("is_first").select("row_key").distinct()
    return (
        deduplicate_documents(documents)
        .join(representatives_df, "row_key", "left_semi")
        .select("document.*")
    )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    shared_blocks: int = 3,
    crowd: int = 64,
) -> DataFrame:
    """Return edges ``(a, b)`` within ``max_distance`` connecting all such pairs of distinct values.

    Each fingerprint is split into ``max_distance + shared_blocks`` blocks and assigned to one
    bucket per combination of ``shared_blocks`` blocks. The default join keys have at least 38 bits,
    which keeps random collisions rare up to 10^11 fingerprints. Buckets larger than ``crowd`` skip
    the self-join; ``_find_edges_in_hot_buckets`` connects their members exactly.
    """
    masks = _block_masks(max_distance + shared_blocks, shared_blocks)
    bucket_keys = ["mask", "bits"]
    bucketed_df = fingerprints_df.select(
        "fingerprint", explode(_signed_long_array(masks)).alias("mask")
    ).withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
    bucket_sizes_df = materialize(
        bucketed_df.groupBy(*bucket_keys).count().filter(col("count") > 1)
    )
    candidates_df = materialize(
        lookup_join(bucketed_df, bucket_sizes_df, *bucket_keys, counted_in="count")
    )

    small_buckets_df = candidates_df.filter(col("count") <= crowd)
    distance = bit_count(col("a").bitwiseXOR(col("b")))
    verified_df = (
        small_buckets_df.select(*bucket_keys, col("fingerprint").alias("a"))
        .join(
            small_buckets_df.select(*bucket_keys, col("fingerprint").alias("b")),
            bucket_keys,
        )
        .filter((col("a") < col("b")) & (distance <= max_distance))
        .select("a", "b")
    )
    hot_buckets_df = (
        candidates_df.filter(col("count") > crowd).select("fingerprint").distinct()
    )
    return verified_df.unionByName(
        _find_edges_in_hot_buckets(hot_buckets_df, max_distance)
    )


def _find_edges_in_hot_buckets(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Connect near-duplicate fingerprints with work linear in the number of fingerprints.

    Two fingerprints within ``max_distance`` reach a common value by each flipping up to half that
    many bits, one rounding down and the other up. Every fingerprint that reaches a value is linked
    to the smallest one that reaches it within the rounded-down limit.
    """
    flip_masks = [
        sum(1 << bit for bit in flipped_bits)
        for num_flips in range((max_distance + 1) // 2 + 1)
        for flipped_bits in combinations(range(BITS), num_flips)
    ]
    representative = F.min(when(bit_count("flip") <= max_distance // 2, col("a")))
    return (
        fingerprints_df.select(
            col("fingerprint").alias("a"),
            explode(_signed_long_array(flip_masks)).alias("flip"),
        )
        .select(
            "a",
            representative.over(
                Window.partitionBy(col("a").bitwiseXOR(col("flip")))
            ).alias("b"),
        )
        .filter(col("a") != col("b"))
    )


def _block_masks(num_blocks: int, shared_blocks: int) -> list[int]:
    bounds = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return [sum(selected) for selected in combinations(masks, shared_blocks)]


def _signed_long_array(unsigned: list[int]) -> Column:
    signed = np.array(unsigned, np.uint64).view(np.int64)
    return from_json(lit(str(signed.tolist())), "array<bigint>")

"""Pack documents into training sequences so that similar documents share a sequence.

Each document's hashed token counts are randomly projected to a few dimensions. The documents are
sorted by their Hilbert curve index in that space, concatenated, and split into full sequences.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    call_function,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from tokenizers import Tokenizer

from ratehouse.llm.hilbert import hilbert_keys
from ratehouse.llm.ordering import bind, with_exclusive_prefix_sum
from ratehouse.llm.texts import batch_slices, flatten_bytes, list_array, sanitize_text
from ratehouse.llm.token_ids import Encoder, id_format
from ratehouse.sources.scratch import materialize

HASH_BITS = 9
# Larger slices have a lower ratio of distinct words to total words.
SLICE_BYTES = 8 << 20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)


def pack_along_curve(
    documents_df: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    sequence_length: int = 4096,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Split ``documents_df`` (doc_id, text) into pieces that fill fixed-length sequences.

    Only the last sequence may be partial. Each piece has ``doc_id``, its ``start`` and ``length``
    within the document, its ``token_ids``, its ``sequence_id`` and ``offset`` within that sequence,
    and the document's ``doc_tokens``, ``curve_key`` and ``doc_position`` (the number of tokens
    packed before the document).

    ``eos_id`` is appended to every document, so null or empty text yields only that token. Long
    documents span multiple sequences. Ties on the curve key are broken by id, nulls first.
    Duplicate rows are packed separately and differ in ``doc_position``. Empty input yields an empty
    result. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoded_df = _encode(documents_df, tokenizer_json, eos_id, dimensions, seed)
    # The row id only breaks ties between duplicates, so they can span multiple range partitions.
    positioned_df = with_exclusive_prefix_sum(
        materialize(encoded_df.withColumn("row", monotonically_increasing_id())),
        ["curve_key", "doc_id", "text_hash", "row"],
        col("doc_tokens"),
        "doc_position",
    )
    id_dtype = np.dtype(id_format(Tokenizer.from_str(tokenizer_json)))
    return positioned_df.select(
        "*", inline(_split_into_pieces(sequence_length, id_dtype.itemsize))
    ).select(
        "doc_id",
        "start",
        "length",
        _unpack(col("own_ids"), id_dtype).alias("token_ids"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "doc_position",
    )


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Group pieces into sequences of padded ``token_ids``, with ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    padding = array_repeat(lit(pad_id), (sequence_length - col("tokens")).cast("int"))
    return (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("tokens"))
        .select(
            "sequence_id",
            concat(flatten("pieces.token_ids"), padding).alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            "tokens",
        )
    )


def _encode(
    documents_df: DataFrame,
    tokenizer_json: str,
    eos_id: int,
    dimensions: int,
    seed: int,
) -> DataFrame:
    tokenizer_broadcast = documents_df.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )
    projection = np.random.default_rng(seed).standard_normal(
        (1 << HASH_BITS, dimensions)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_broadcast.value)
        for batch in batch_slices(batches, max_bytes=SLICE_BYTES):
            ids = encoder.encode(batch["text"], [eos_id])
            encoded_batch = batch.drop_columns("text").append_column("ids", ids)
            for chunk in batch_slices([encoded_batch], "ids"):
                packed_ids, offsets = flatten_bytes(chunk["ids"])
                tokens = packed_ids.view(encoder.format)
                lengths = np.diff(offsets) // tokens.itemsize
                keys = _compute_hilbert_keys(tokens, lengths, projection)
                yield chunk.append_column("curve_key", keys).append_column(
                    "doc_tokens", lengths
                )

    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
        sanitize_text().alias("text"),
    ).mapInArrow(
        encode_batches,
        "doc_id long, text_hash long, ids binary, curve_key long, doc_tokens long",
    )


def _compute_hilbert_keys(
    tokens: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    num_features, dimensions = projection.shape
    buckets = np.repeat(np.arange(len(lengths)) * num_features, lengths)
    buckets += tokens * _GOLDEN_RATIO >> np.uint32(32 - HASH_BITS)
    counts = np.bincount(buckets, minlength=len(lengths) * num_features).reshape(
        -1, num_features
    )
    # Square-root frequencies have unit norm, so coordinates are near standard normal in any corpus.
    points = np.sqrt(counts / lengths[:, None]) @ projection
    bits_per_dim = min(63 // dimensions, 15)
    grid_coords = ((1 << bits_per_dim) - 1) / (1 + np.exp(-1.7 * points))
    return hilbert_keys(grid_coords, bits_per_dim)


def _split_into_pieces(sequence_length: int, id_bytes: int) -> Column:
    """Split a document at sequence boundaries. Each piece holds only its own slice of token ids."""
    doc_start = col("doc_position")
    doc_end = doc_start + col("doc_tokens")
    bounds = (
        call_function("div", pos, lit(sequence_length))
        for pos in (doc_start, doc_end - 1)
    )
    sequence_ids = sequence(*bounds)

    def build_piece(ids: Column, sequence_id: Column) -> Column:
        global_start = greatest(doc_start, sequence_id * sequence_length)
        start = global_start - doc_start
        length = least(doc_end, (sequence_id + 1) * sequence_length) - global_start
        token_ids = ids.substr(
            (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
        )
        return struct(
            start.alias("start"),
            length.alias("length"),
            token_ids.alias("own_ids"),
            sequence_id.alias("sequence_id"),
            (global_start % sequence_length).alias("offset"),
        )

    return bind(
        col("ids"),
        lambda ids: transform(sequence_ids, lambda seq_id: build_piece(ids, seq_id)),
    )


def _unpack(ids: Column, id_dtype: np.dtype) -> Column:
    @arrow_udf("array<int>")
    def unpack(pieces: pa.Array) -> pa.Array:
        packed_ids, offsets = flatten_bytes(pieces)
        return list_array(
            packed_ids.view(id_dtype).astype(np.int32), offsets // id_dtype.itemsize
        )

    return unpack(ids)

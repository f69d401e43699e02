"""Queries that run the corpus operators with production settings on a data directory's tables."""

from __future__ import annotations

import os
import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from ratehouse.llm import language_model, mixing, packing, sharding, simhash, toxicity
from ratehouse.llm.approximation_file import ApproximationFile
from ratehouse.llm.multi_index import MultiIndex
from ratehouse.llm.personal_data import HIGH_CONFIDENCE_KINDS, find_personal_data
from ratehouse.llm.secret_scan import (
    KNOWN_FORMATS,
    SecretScanner,
    find_secrets,
    build_labelled_tokens,
)
from ratehouse.llm.spans import format_spans
from ratehouse.llm.tables import in_fold, read_table, table_path
from ratehouse.llm.texts import set_default_arrow_batch_size
from ratehouse.llm.vector_search import filter_finite_vectors

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_LENGTH = 4096
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_COPIES = 2
QUERY_STRIDE = 100
NEIGHBOURS = 10
INTEGER_SCALE = 1024
SHARDS = 8


def pack_documents(
    documents_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return pieces of 4096-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    set_default_arrow_batch_size(documents_df.sparkSession)
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    return packing.pack_along_curve(
        documents_df, tokenizer_path, END_ID, SEQUENCE_LENGTH
    )


def train_toxicity_model(
    documents_df: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the ``labels`` table, holding out one fold for testing."""
    set_default_arrow_batch_size(documents_df.sparkSession)
    labels_df = read_table(documents_df.sparkSession, data_dir, "labels")
    return toxicity.train_toxicity(
        documents_df, labels_df.filter(~in_fold(TOXICITY_TEST_FOLD))
    )


def find_duplicate_groups(documents_df: DataFrame) -> DataFrame:
    """Group near duplicates by SimHash of 3-word shingles, with a maximum Hamming distance of 2."""
    set_default_arrow_batch_size(documents_df.sparkSession)
    return simhash.near_duplicate_groups(documents_df, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def train_secret_scanner(documents_df: DataFrame) -> SecretScanner:
    """Train a secret scanner, including words from ``documents_df`` as negative examples."""
    set_default_arrow_batch_size(documents_df.sparkSession)
    return SecretScanner.train(build_labelled_tokens(documents_df))


def build_mix_plan(documents_df: DataFrame) -> DataFrame:
    """Plan a mix targeting 150% of the corpus word count, with at most two copies per document.

    Source weights 5, 2 and 1 are assigned round-robin.
    """
    weight_fn = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.plan_mix(documents_df, weight_fn, MIX_VOLUME, MAX_COPIES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""

    @arrow_udf("long")
    def checksum(token_ids: pa.Array) -> pa.Array:
        ids = token_ids.values.to_numpy().astype("<u4")
        bounds = pairwise(token_ids.offsets.to_numpy())
        return pa.array(
            np.array([zlib.crc32(ids[start:end]) for start, end in bounds], np.int64)
        )

    return pack_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        checksum("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    documents_df = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        documents_df, train_toxicity_model(documents_df, data_dir)
    ).select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return find_duplicate_groups(read_table(spark, data_dir, "documents")).select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors by multi-index hashing for every 100th vector's 10 nearest neighbours."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings_df).nearest(
        _select_query_vectors(embeddings_df), NEIGHBOURS
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize to steps of 1/1024 and return every 100th vector's exact top 10 inner products."""
    quantized = transform(
        "embedding", lambda x: floor(x.cast("double") * INTEGER_SCALE)
    )
    embeddings_df = filter_finite_vectors(read_table(spark, data_dir, "embeddings"))
    quantized_df = embeddings_df.withColumn("embedding", quantized)
    return ApproximationFile.build(quantized_df).top_k(
        _select_query_vectors(quantized_df), NEIGHBOURS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the high-confidence spans."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents")).found
    return _build_span_report(spans_df, HIGH_CONFIDENCE_KINDS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    sampled_words = col("size") * col("copies")
    return build_mix_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of those in known formats."""
    documents_df = read_table(spark, data_dir, "documents")
    spans_df = find_secrets(documents_df, train_secret_scanner(documents_df))
    return _build_span_report(spans_df, [rule.kind for rule in KNOWN_FORMATS])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and recurrent models."""
    documents_df = read_table(spark, data_dir, "documents")
    return language_model.score_documents(
        documents_df, in_fold(LANGUAGE_MODEL_TEST_FOLD)
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's checksum and position in eight shuffled shards of equal row count."""
    sharded_df = sharding.shuffle_table_into_shards(
        spark, table_path(data_dir, "documents"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _select_query_vectors(embeddings_df: DataFrame) -> DataFrame:
    return embeddings_df.filter(col("vec_id") % QUERY_STRIDE == 0)


def _build_span_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )

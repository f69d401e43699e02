"""Score documents with a gated recurrent language model trained on the same corpus."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, posexplode, xxhash64

from ratehouse.llm.recurrent import Network
from ratehouse.llm.texts import batch_slices, flatten_bytes, sanitize_text
from ratehouse.llm.vocabulary import SMOOTHING, SYMBOL_TYPE, Vocabulary

WAVE_GROWTH = 12
MAX_IMBALANCE = 4
SCORING_BYTES = 8 << 20


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. None of them samples or truncates the input text.

    ``own_symbols`` words are predicted directly, in ``classes`` classes, from a hidden state of
    size ``hidden``. Backpropagation is truncated to ``window`` tokens. Each task trains on about
    ``tokens_per_replica`` tokens. Tasks hold counts for up to ``words_in_memory`` words in memory,
    and the remaining counts are looked up with a join.
    """

    hidden: int = 16
    own_symbols: int = 768
    classes: int = 24
    window: int = 16
    learning_rate: float = 0.03
    epochs: int = 1
    tokens_per_replica: int = 1_000_000
    words_in_memory: int = 250_000
    seed: int = 0


def score_documents(
    documents_df: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the rows of ``documents_df`` (doc_id, text) not ``held_out``, then score all rows.

    Tokens are the words, with A-Z lowercased, plus one end-of-sequence (EOS) token. Each output row
    has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities of the full text: ``base_score`` from a unigram
    model with add-half smoothing, and ``score`` from the network, which carries its hidden state
    across the whole text regardless of length.

    Null or empty text yields only the EOS token. A null ``held_out`` is treated as false. Every row
    is counted and scored, including duplicates and rows with a null id. Without training data, the
    network stays untrained. Empty input returns no rows, and other columns are ignored.
    """
    texts_df = documents_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce(held_out, lit(False)).alias("held_out"),
        sanitize_text().alias("text"),
    )
    vocabulary = Vocabulary.count(
        texts_df, settings.own_symbols, settings.words_in_memory
    )
    encoded_df = vocabulary.encode(texts_df)
    network = Network(vocabulary.symbol_counts, settings.hidden, settings.classes)
    parameters = train(
        encoded_df.filter(~col("held_out")), vocabulary.tokens, network, settings
    )

    log_counts = col("log_counts") + coalesce("rare_log_counts", lit(0.0))
    unigram_mass = vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
    return (
        _with_symbol_scores(encoded_df.drop("rare_words"), network, parameters)
        .join(vocabulary.rare_word_totals(encoded_df), "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (col("n_known") + coalesce("rare_known", lit(0))).alias("n_known"),
            lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (log_counts - col("n_tokens") * math.log10(unigram_mass)).alias(
                "base_score"
            ),
            (col("symbol_score") + log_counts - col("log_masses")).alias("score"),
        )
    )


def train(
    encoded_df: DataFrame, num_tokens: int, network: Network, settings: ModelSettings
) -> np.ndarray:
    """Train on every document in ``encoded_df`` once per epoch and return the parameters.

    Documents are hash-partitioned across replicas, which train in parallel before their parameters
    are averaged. Averaging only works from a shared warm start, so the replicas run in waves of
    increasing size.
    """
    num_replicas = -(-num_tokens // settings.tokens_per_replica)
    parameters = network.initial_parameters(settings.seed)
    for epoch in range(settings.epochs):
        assigned_df = _assign_to_replicas(
            encoded_df, num_replicas, settings, lit(epoch), col("doc_id")
        )
        max_size_df = (
            assigned_df.groupBy("replica")
            .agg(F.sum("n_tokens").alias("size"))
            .agg(F.max("size"))
        )
        if (max_size_df.first()[0] or 0) > MAX_IMBALANCE * settings.tokens_per_replica:
            # Duplicate ids skew the replicas, so partition by row position instead.
            assigned_df = _assign_to_replicas(
                encoded_df, num_replicas, settings, lit(epoch), col("row")
            )
        num_trained = 0
        while num_trained < num_replicas:
            last_replica = num_trained * (WAVE_GROWTH + 1) - bool(num_trained)
            wave_df = assigned_df.filter(
                col("replica").between(num_trained, last_replica)
            )
            parameters = _train_wave(wave_df, network, parameters, settings)
            num_trained = last_replica + 1
    return parameters


def _assign_to_replicas(
    encoded_df: DataFrame, num_replicas: int, settings: ModelSettings, *keys: Column
) -> DataFrame:
    shuffle_key = xxhash64(*keys, lit(settings.seed))
    replica = pmod(shuffle_key, lit(max(num_replicas, 1)))
    return encoded_df.select(
        shuffle_key.alias("turn"), replica.alias("replica"), "n_tokens", "symbols"
    )


def _train_wave(
    wave_df: DataFrame,
    network: Network,
    initial_parameters: np.ndarray,
    settings: ModelSettings,
) -> np.ndarray:
    def train_replica(table: pa.Table) -> pa.Table:
        table = table.sort_by([("turn", "ascending"), ("symbols", "ascending")])
        symbols = flatten_bytes(table["symbols"].combine_chunks())[0].view(SYMBOL_TYPE)
        trained_parameters = network.train(
            initial_parameters, symbols, settings.window, settings.learning_rate
        )
        return pa.table({"tokens": [len(symbols)], "parameters": [trained_parameters]})

    weighted_averages = (
        wave_df.groupBy("replica")
        .applyInArrow(train_replica, "tokens long, parameters array<float>")
        .select("tokens", posexplode("parameters").alias("place", "value"))
        .groupBy("place")
        .agg(F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens"))
        .toArrow()
    )
    parameters = initial_parameters.copy()
    parameters[weighted_averages[0].to_numpy()] = weighted_averages[1].to_numpy()
    return parameters


def _with_symbol_scores(
    encoded_df: DataFrame, network: Network, parameters: np.ndarray
) -> DataFrame:
    """Replace the ``symbols`` column with ``symbol_score``, the sequence's log10 probability."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, "symbols", SCORING_BYTES):
            data, offsets = flatten_bytes(batch["symbols"])
            scores = network.log_likelihoods(
                parameters, data.view(SYMBOL_TYPE), offsets // SYMBOL_TYPE.itemsize
            )
            yield batch.drop_columns("symbols").append_column(
                "symbol_score", pa.array(scores / math.log(10))
            )

    template_df = encoded_df.drop("symbols").withColumn(
        "symbol_score", lit(None).cast("double")
    )
    return encoded_df.mapInArrow(score_batches, template_df.schema)

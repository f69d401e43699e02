"""Count words across a corpus and encode its documents as input symbols for a neural network.

The most frequent words get dedicated symbols. All other words are bucketed by suffix into shared
symbols, and a shared symbol's probability is split among its words according to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from ratehouse.llm.recurrent import END
from ratehouse.llm.texts import batch_slices, flatten_bytes, list_array
from ratehouse.sources.scratch import materialize

SMOOTHING = 0.5
SUFFIX_BUCKETS = 251
SYMBOL_TYPE = np.dtype(np.uint16)
SLICE_BYTES = 8 << 20
# A word longer than this counts as several words towards the in-memory limit.
BYTES_PER_WORD = 64


@dataclass(frozen=True)
class Vocabulary:
    """The training ``count`` of every word, and the mapping from words to symbols.

    ``words`` is a table that grows with the corpus. ``frequent`` (word, count, symbol) is the
    bounded subset that tasks keep in memory. ``symbol_counts`` holds the training tokens per
    symbol, and ``symbol_masses`` the total smoothed count of each symbol's words. ``tokens`` and
    ``distinct`` are the total and distinct training token counts, including end-of-document tokens.
    """

    words: DataFrame
    frequent: pa.Table
    symbol_counts: np.ndarray
    symbol_masses: np.ndarray
    tokens: int
    distinct: int

    @classmethod
    def count(
        cls, texts: DataFrame, max_dedicated: int, max_in_memory: int
    ) -> Vocabulary:
        """Build a vocabulary by counting the words in ``texts`` (text, held_out).

        ``frequent`` words are chosen by their occurrences in all texts, including held-out ones,
        so the join on the remaining words has no hot keys.
        """
        if 1 + SUFFIX_BUCKETS + max_dedicated > np.iinfo(SYMBOL_TYPE).max:
            raise ValueError("too many symbols for 16 bits")
        words = materialize(
            texts.select("text", "held_out")
            .mapInArrow(_count_words, "word string, ending int, count long, uses long")
            .groupBy("word", "ending")
            .agg(F.sum("count").alias("count"), F.sum("uses").alias("uses"))
        )
        frequent = _most_frequent_words(words, max_in_memory).sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        counts = frequent["count"].to_numpy()
        symbols = frequent["ending"].to_numpy().copy()
        n_dedicated = min(max_dedicated, np.count_nonzero(counts))

        tokens, distinct = np.zeros((2, 1 + SUFFIX_BUCKETS + n_dedicated), np.int64)
        by_suffix = words.groupBy("ending").agg(
            F.sum("count"), count_if(col("count") > 0)
        )
        for bucket, *totals in by_suffix.collect():
            tokens[bucket], distinct[bucket] = totals
        np.subtract.at(tokens, symbols[:n_dedicated], counts[:n_dedicated])
        np.subtract.at(distinct, symbols[:n_dedicated], 1)
        symbols[:n_dedicated] = 1 + SUFFIX_BUCKETS + np.arange(n_dedicated)
        tokens[symbols[:n_dedicated]], distinct[symbols[:n_dedicated]] = (
            counts[:n_dedicated],
            1,
        )

        # Each suffix bucket reserves one smoothing slot for words not seen in training.
        smoothing_slots = np.ones(len(tokens))
        smoothing_slots[1 : 1 + SUFFIX_BUCKETS] += distinct[1 : 1 + SUFFIX_BUCKETS]
        return cls(
            words,
            frequent.select(["word", "count"]).append_column(
                "symbol", pa.array(symbols)
            ),
            tokens,
            tokens + SMOOTHING * smoothing_slots,
            int(tokens.sum()),
            int(distinct.sum()),
        )

    def encode(self, texts: DataFrame) -> DataFrame:
        """Encode ``texts`` (doc_id, held_out, text) as ``symbols`` and materialize the result.

        ``row`` is a unique id that distinguishes duplicate rows. ``log_masses`` sums log10 of each
        token's symbol mass. ``n_known`` and ``log_counts`` (the sum of log10 smoothed counts) treat
        ``rare_words`` as unseen; ``rare_word_totals`` computes their contribution.
        """
        frequent_broadcast = texts.sparkSession.sparkContext.broadcast(self.frequent)
        log_masses = np.log10(self.symbol_masses)
        n_docs = self.symbol_counts[END]

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batch_slices(batches, max_bytes=SLICE_BYTES):
                yield _encode_batch(batch, frequent_broadcast.value, log_masses, n_docs)

        encoded = texts.mapInArrow(
            encode_partition,
            "doc_id long, held_out boolean, symbols binary, n_tokens long, n_known long, "
            "log_counts double, log_masses double, rare_words array<string>",
        )
        materialized = materialize(
            encoded.withColumn("row", monotonically_increasing_id())
        )
        frequent_broadcast.destroy()
        return materialized

    def rare_word_totals(self, encoded: DataFrame) -> DataFrame:
        """Compute ``rare_known`` and ``rare_log_counts`` per ``row`` from its known rare words."""
        log_count_delta = log10(col("count") / SMOOTHING + 1)
        return (
            encoded.select("row", explode("rare_words").alias("word"))
            .join(self.words.filter(col("count") > 0).hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(log_count_delta).alias("rare_log_counts"),
            )
        )


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the token dictionary, each token's index into it, and the token offsets per text.

    Each text ends with the token "END", which cannot collide with a lowercased word.
    """
    end_token = pa.scalar("END", texts.type)
    separator = pa.scalar(" ", texts.type)
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts), end_token, separator
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
    tokens = token_lists.flatten().dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), token_lists.offsets.to_numpy()


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Map each word to its suffix bucket symbol by hashing its last two bytes."""
    data, offsets = flatten_bytes(words)
    last_idx = offsets[1:] - 1
    hashes = (
        data[np.maximum(last_idx - 1, offsets[:-1])].astype(np.int32) * 31
        + data[last_idx]
    )
    return np.where(pc.equal(words, "END"), END, 1 + hashes % SUFFIX_BUCKETS).astype(
        np.int32
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batch_slices(batches, max_bytes=SLICE_BYTES):
        words, token_ids, offsets = _tokenise(batch["text"])
        is_training = np.repeat(~np.asarray(batch["held_out"]), np.diff(offsets))
        yield pa.record_batch(
            {
                "word": words,
                "ending": _hash_suffixes(words),
                "count": np.bincount(token_ids[is_training], minlength=len(words)),
                "uses": np.bincount(token_ids),
            }
        )


def _most_frequent_words(words: DataFrame, limit: int) -> pa.Table:
    """Collect the words above the lowest frequency cutoff that fits in ``limit`` word slots."""
    regular_words = words.filter(col("ending") != END)
    slots = ceil(octet_length("word") / BYTES_PER_WORD)
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct word frequencies.
    histogram = regular_words.groupBy("uses").agg(F.sum(slots).alias("room")).toArrow()
    histogram = histogram.sort_by([("uses", "descending")])
    excluded_freqs = histogram["uses"].to_numpy()[
        np.cumsum(histogram["room"].to_numpy()) > limit
    ]
    return regular_words.filter(
        col("uses") > int(excluded_freqs.max(initial=0))
    ).toArrow()


def _encode_batch(
    batch: pa.RecordBatch, frequent: pa.Table, log_masses: np.ndarray, n_docs: int
) -> pa.RecordBatch:
    words, token_ids, offsets = _tokenise(batch["text"])
    buckets = _hash_suffixes(words)
    entries = frequent.select(["count", "symbol"]).take(
        pc.index_in(words, frequent["word"])
    )
    symbols = (
        pc.coalesce(entries["symbol"], pa.array(buckets)).to_numpy().astype(SYMBOL_TYPE)
    )
    counts = np.where(buckets == END, n_docs, entries["count"].fill_null(0))
    rare = np.flatnonzero(
        (entries["count"].is_null().to_numpy() & (buckets != END))[token_ids]
    )

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[token_ids], offsets[:-1])

    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "symbols": [
                text.tobytes() for text in np.split(symbols[token_ids], offsets[1:-1])
            ],
            "n_tokens": np.diff(offsets).astype(np.int64),
            "n_known": sum_per_text((counts > 0).astype(np.int64)),
            "log_counts": sum_per_text(np.log10(counts + SMOOTHING)),
            "log_masses": sum_per_text(log_masses[symbols]),
            "rare_words": list_array(
                words.take(token_ids[rare]), np.searchsorted(rare, offsets)
            ),
        }
    )

"""A toxicity classifier trained to be invariant to the identity group a sentence mentions.

The model is a logistic regression on subword n-grams, so it generalises to unseen inflections.
Labelled sentences that mention a group are paired with copies that mention another, and any score
difference is penalised (counterfactual logit pairing, Garg et al., 2019). Weights are non-negative,
so no amount of harmless surrounding text can mask an insult.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    log,
    row_number,
    when,
    xxhash64,
)

from ratehouse.llm.logistic import SparseRows, log_loss, minimise, sigmoid
from ratehouse.llm.simhash import shingle_hashes
from ratehouse.llm.texts import (
    batch_slices,
    flatten_bytes,
    list_array,
    text_slices,
    sanitize_text,
)
from ratehouse.sources.scratch import materialize, scratch_scope

# Terms for identity groups. The first two are neutral and anchor the others as non-toxic.
IDENTITY_TERMS = tuple(
    """people neighbours woman women man men girl girls boy boys female male
    gay gays lesbian lesbians bisexual queer straight trans transgender nonbinary
    black white asian asians african africans arab arabs latino latina hispanic indian chinese
    mexican mexicans european american immigrant immigrants refugee refugees
    muslim muslims jew jews jewish christian christians catholic hindu hindus sikh buddhist atheist
    deaf blind disabled autistic elderly""".split()
)
THRESHOLD = 0.5
GRAM_BYTES = (4, 5, 6, 7, 8)
SWAPS_PER_SENTENCE = 3
# A candidate n-gram must be at least this many times as frequent in toxic texts as in clean ones.
MIN_LIFT = 3.0
RIDGE = 0.02

_BLANK = ord(" ")
_LETTERS_ONLY = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _BLANK for byte in range(256)],
    np.uint8,
)
_SENTENCE = re.compile(r"[^.!?\n]+")
_FILTER_BITS = 20
_BYTES_PER_STEP = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over ``grams``, a sorted array of subword byte n-grams packed as integers."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str = "text") -> Column:
        """Return a whole text's toxicity probability. Null and empty texts get the lowest score."""

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunk_scores = [
                _extract_features(chunk, self.grams).times(self.weights)
                for chunk in text_slices(texts)
            ]
            return pa.array(sigmoid(np.concatenate([[], *chunk_scores]) + self.bias))

        return toxicity(sanitize_text(text))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` columns, where ``predicted`` is 1 if ``score`` >= 0.5.

    Reads only ``text``, without truncation. Every row is scored, including duplicates and rows with
    nulls. Empty input gives empty output. Existing ``score`` and ``predicted`` columns are
    overwritten, and all others are kept.
    """
    scored_df = documents.withColumn("score", model.score())
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` would predict as toxic. Columns are unchanged."""
    return documents.filter(model.score() < THRESHOLD)


@scratch_scope()
def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 4_096,
    pairing: float = 10.0,
    sparsity: float = 0.3,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` of ``documents``, using ``labels`` (doc_id, toxic).

    ``pairing`` scales the counterfactual penalty, and ``sparsity`` the L1 penalty. Null ids and
    labels are ignored. An id with conflicting labels is treated as toxic. Duplicates and
    near-duplicates count once. With no toxic examples, the model never predicts toxic.
    """
    examples_df = materialize(_build_examples(documents, labels, max_examples))
    num_toxic, num_examples = examples_df.agg(count_if("toxic"), count("*")).first()
    grams = _select_informative_grams(
        examples_df, num_toxic, num_examples - num_toxic, max_features
    )
    rows = (
        _feature_rows(examples_df, grams).orderBy("key").limit(max_examples).toArrow()
    )
    pairs = (
        _counterfactual_changes(examples_df, grams, identity_terms)
        .groupBy("columns", "values")
        .count()
        .orderBy(desc("count"), "columns", "values")
        .limit(max_examples)
        .toArrow()
    )
    features = SparseRows.from_lists(rows["columns"], rows["values"], len(grams))
    deltas = SparseRows.from_lists(pairs["columns"], pairs["values"], len(grams))
    targets = rows["toxic"].to_numpy().astype(float)
    pair_weights = pairing * pairs["count"].to_numpy() / SWAPS_PER_SENTENCE

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, weights = params[0], params[1:]
        loss, errors = log_loss(features.times(weights) + bias, targets)
        # Regularise the bias with one pseudo-example: an empty text with a soft non-toxic label.
        prior_loss, prior_error = log_loss(params[:1], np.array([0.1]))
        logit_diffs = deltas.times(weights)
        penalty = (
            pair_weights @ logit_diffs**2
            + sparsity * weights.sum()
            + RIDGE * weights @ weights
        )
        gradient = features.transposed_times(errors) + deltas.transposed_times(
            2 * pair_weights * logit_diffs
        )
        return loss + prior_loss + penalty, np.concatenate(
            [errors.sum() + prior_error, gradient + sparsity + 2 * RIDGE * weights]
        )

    best_params = minimise(objective, np.concatenate([[-np.inf], np.zeros(len(grams))]))
    is_active = best_params[1:] > 0
    return ToxicityModel(
        grams[is_active], best_params[1:][is_active], float(best_params[0])
    )


def counterfactuals(
    text: str, identity_terms: Sequence[str]
) -> Iterator[tuple[str, str]]:
    """Yield each sentence with identity terms, paired with variants that substitute other terms."""
    term_indices = {term.lower(): index for index, term in enumerate(identity_terms)}
    if len(term_indices) < 2:
        return
    for sentence in _SENTENCE.findall(text.lower()):
        tokens = re.split(r"(\W+)", sentence)
        if term_indices.keys().isdisjoint(tokens):
            continue
        for swap in range(SWAPS_PER_SENTENCE):
            shift = 1 + zlib.crc32(sentence.encode(), swap) % (len(identity_terms) - 1)
            yield sentence, "".join(
                (
                    identity_terms[term_indices[token] - shift]
                    if token in term_indices
                    else token
                )
                for token in tokens
            )


def _build_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    @arrow_udf("long")
    def compute_minhash(texts: pa.Array) -> pa.Array:
        hashes_per_text = (
            shingle_hashes(text.as_py(), 5).view(np.int64) for text in texts
        )
        return pa.array(
            [hashes.min() if len(hashes) else 0 for hashes in hashes_per_text],
            pa.int64(),
        )

    sampled_labels_df = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    # Near-duplicates usually share a MinHash. Deduplicate them, or all their words would look toxic.
    dedup_window = Window.partitionBy("family", "toxic").orderBy("key")
    return (
        documents.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .withColumn("key", xxhash64("text", "toxic"))
        .withColumn("family", compute_minhash(col("text").cast("binary")))
        .withColumn("place", row_number().over(dedup_window))
        .filter(col("place") == 1)
        .select("key", "text", "toxic")
    )


def _select_informative_grams(
    examples_df: DataFrame, num_toxic: int, num_clean: int, max_features: int
) -> np.ndarray:
    """Select the n-grams most predictive of the label, ranked by the likelihood-ratio statistic."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            is_toxic = np.asarray(batch["toxic"])
            for text_indices, grams in _grams_in_words(batch["text"]):
                dict_array = pa.array(grams).dictionary_encode()
                num_grams = len(dict_array.dictionary)
                flat_indices = pc.unique(
                    text_indices * num_grams + dict_array.indices.to_numpy()
                ).to_numpy()
                rows, columns = np.divmod(flat_indices, num_grams)
                yield pa.record_batch(
                    {
                        "gram": dict_array.dictionary,
                        "in_toxic": np.bincount(
                            columns[is_toxic[rows]], minlength=num_grams
                        ),
                        "in_all": np.bincount(columns, minlength=num_grams),
                    }
                )

    toxic_freq = col("in_toxic")
    clean_freq = col("in_all") - col("in_toxic")

    def compute_llr_term(observed: Column, class_size: int) -> Column:
        expected = col("in_all") * (max(class_size, 1) / max(num_toxic + num_clean, 1))
        return when(observed > 0, observed * log(observed / expected)).otherwise(0.0)

    has_min_support = toxic_freq >= min(max(num_toxic, 1), 2)
    top_grams_df = (
        examples_df.mapInArrow(
            count_document_frequencies, "gram long, in_toxic long, in_all long"
        )
        .groupBy("gram")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_all").alias("in_all"))
        .filter(
            has_min_support
            & (toxic_freq * num_clean >= MIN_LIFT * clean_freq * num_toxic)
        )
        .orderBy(
            (
                compute_llr_term(toxic_freq, num_toxic)
                + compute_llr_term(clean_freq, num_clean)
            ).desc(),
            "gram",
        )
        .limit(max_features)
    )
    return np.sort(top_grams_df.toArrow()["gram"].to_numpy())


def _feature_rows(examples_df: DataFrame, grams: np.ndarray) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            feature_lists = _as_lists(_extract_features(batch["text"], grams))
            yield pa.record_batch(
                {"key": batch["key"], "toxic": batch["toxic"], **feature_lists}
            )

    return examples_df.mapInArrow(
        featurize, "key long, toxic boolean, columns array<long>, values array<double>"
    )


def _counterfactual_changes(
    examples_df: DataFrame, grams: np.ndarray, identity_terms: Sequence[str]
) -> DataFrame:
    """Return the nonzero feature deltas between sentences and their counterfactuals."""

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches):
            texts = batch["text"].to_pylist()
            pairs = [
                pair for text in texts for pair in counterfactuals(text, identity_terms)
            ]
            if pairs:
                original, swapped = (
                    _extract_features(pa.array(sentences), grams)
                    for sentences in zip(*pairs)
                )
                yield pa.record_batch(_as_lists(_difference(original, swapped)))

    deltas_df = examples_df.mapInArrow(
        compute_deltas, "columns array<long>, values array<double>"
    )
    return deltas_df.filter(F.size("columns") > 0)


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lowercased, punctuation-free bytes, their sliding 8-byte windows, and text offsets."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    data, offsets = flatten_bytes(padded)
    text_bytes = np.concatenate([_LETTERS_ONLY[data], np.full(8, _BLANK, np.uint8)])
    return text_bytes, np.ndarray(len(data), "<i8", text_bytes, strides=1), offsets


def _grams_in_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the text indices and values of n-grams with no interior spaces."""
    text_bytes, windows, offsets = _byte_windows(texts)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
    for size in GRAM_BYTES:
        interior_masks = [
            text_bytes[i : i + len(windows)] != _BLANK for i in range(1, size - 1)
        ]
        is_within_word = np.logical_and.reduce(interior_masks)
        yield text_indices[is_within_word], windows[is_within_word] << 64 - 8 * size


def _extract_features(texts: pa.Array, grams: np.ndarray) -> SparseRows:
    """Return a sparse matrix of ``log(1 + count)`` for each of ``grams`` in each text."""

    def hash_to_buckets(values: np.ndarray) -> np.ndarray:
        return values * 0x2545F4914F6CDD1D >> 64 - _FILTER_BITS

    _, windows, offsets = _byte_windows(texts)
    bloom_filter = np.zeros(1 << _FILTER_BITS, bool)
    bloom_filter[hash_to_buckets(grams)] = True
    flat_indices = []
    for start, size in product(range(0, len(windows), _BYTES_PER_STEP), GRAM_BYTES):
        values = windows[start : start + _BYTES_PER_STEP] << 64 - 8 * size
        positions = np.flatnonzero(bloom_filter[hash_to_buckets(values)])
        columns = np.searchsorted(grams, values[positions], "right") - 1
        in_vocab = grams[columns] == values[positions]
        rows = np.searchsorted(offsets, start + positions[in_vocab], "right") - 1
        flat_indices.append(rows * len(grams) + columns[in_vocab])
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return SparseRows(
        *np.divmod(unique_indices, len(grams)),
        np.log1p(counts),
        (len(texts), len(grams)),
    )


def _difference(left: SparseRows, right: SparseRows) -> SparseRows:
    num_cols = left.shape[1]
    flat_indices = np.concatenate(
        [matrix.rows * num_cols + matrix.columns for matrix in (left, right)]
    )
    unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
    values = np.bincount(inverse, np.concatenate([left.values, -right.values])).astype(
        float
    )
    return SparseRows(
        *np.divmod(unique_indices[values != 0], num_cols),
        values[values != 0],
        left.shape,
    )


def _as_lists(matrix: SparseRows) -> dict[str, pa.Array]:
    offsets = np.searchsorted(matrix.rows, np.arange(matrix.shape[0] + 1))
    return {
        "columns": list_array(matrix.columns, offsets),
        "values": list_array(matrix.values, offsets),
    }

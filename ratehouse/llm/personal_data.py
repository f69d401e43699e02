"""Detect personal data (PII) with weak supervision, without labelled examples.

Pattern, gazetteer and context labelers vote on candidate spans. Expectation-maximisation over all
votes in the corpus estimates each labeler's accuracy and each candidate's PII probability. Those
probabilities are soft labels for a span classifier, which also uses shape and context features.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    from_json,
    inline,
    lit,
    transform,
)

from ratehouse.llm.label_model import fit_label_model
from ratehouse.llm.labelers import (
    HIGH_CONFIDENCE_RULES,
    AMBIGUOUS_RULES,
    LABELERS,
    Candidate,
    Labeler,
)
from ratehouse.llm.logistic import SparseRows, log_loss, minimise
from ratehouse.llm.ordering import uniform
from ratehouse.llm.spans import (
    ARROW_SPAN_FIELDS,
    SPAN_FIELDS,
    Coverage,
    Span,
    find_spans,
)
from ratehouse.llm.texts import batch_slices, sanitize_text
from ratehouse.sources.scratch import materialize

NUM_FEATURES = 1 << 14
RIDGE = 0.02
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in HIGH_CONFIDENCE_RULES)


class PersonalData(NamedTuple):
    """Detected ``spans`` (kind, start, end) per ``doc_id``, and estimated labeler accuracies."""

    found: DataFrame
    accuracies: dict[str, float]


def find_personal_data(
    documents_df: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    max_examples: int = 50_000,
) -> PersonalData:
    """Find PII spans in each full text of ``documents_df`` (doc_id, text), sorted by start offset.

    Email addresses, IP addresses, card numbers and international phone numbers in their strict
    formats are always returned and may overlap; ties on start offset follow that order. The
    classifier adds only spans that touch none of these. It is trained on at most ``max_examples``
    candidates, sampled evenly across vote patterns. The texts are read once and never shuffled.

    Null and empty texts have no spans. Every input row yields an output row, including duplicates
    and rows with a null id. Empty input yields an empty result. Other columns are ignored.
    """
    if len(labelers) > 63:
        raise ValueError("the votes of at most 63 labelers fit a pattern")
    votes_df = materialize(_apply_labelers(documents_df, labelers))
    candidates_df = votes_df.select("doc_id", inline("candidates"))
    # Safe to collect: the number of vote patterns is bounded by the labelers, not the corpus size.
    patterns = candidates_df.groupBy("kind", "votes").count().toArrow()
    patterns = patterns.sort_by([("kind", "ascending"), ("votes", "ascending")])

    polarities = np.array([1 if labeler.says_personal else -1 for labeler in labelers])
    vote_matrix = patterns["votes"].to_numpy()[:, None] >> np.arange(len(labelers)) & 1
    model = fit_label_model(vote_matrix * polarities, patterns["count"].to_numpy())
    patterns = patterns.append_column(
        "personal", pa.array(model.posteriors, pa.float64())
    )
    weights = _train_classifier(candidates_df, patterns, max_examples)
    return PersonalData(
        votes_df.select(
            "doc_id", _filter_candidates(col("candidates"), weights).alias("spans")
        ),
        dict(zip((labeler.name for labeler in labelers), model.accuracies.tolist())),
    )


def _apply_labelers(documents_df: DataFrame, labelers: Sequence[Labeler]) -> DataFrame:
    """Return each row's ``candidates`` with a labeler ``votes`` bitmask and hashed ``features``."""
    extra_fields = [("votes", pa.int64()), ("features", pa.list_(pa.int32()))]
    candidates_type = pa.list_(pa.struct(ARROW_SPAN_FIELDS + extra_fields))

    def label_span(text: str, span: Span) -> tuple:
        candidate = Candidate.at(text, span)
        labeler_ids = [
            labeler_id
            for labeler_id, labeler in enumerate(labelers)
            if span.kind in labeler.kinds and labeler.fires(candidate)
        ]
        return (
            *span,
            sum(1 << i for i in labeler_ids),
            _hash_features(span.kind, candidate, labeler_ids),
        )

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_slices(batches, max_bytes=8 << 20):
            rows: list[list[tuple]] = [[]] * batch.num_rows
            for row_idx, text, spans in find_spans(
                batch["text"], HIGH_CONFIDENCE_RULES + AMBIGUOUS_RULES
            ):
                high_confidence = Coverage(
                    [span for span in spans if span.kind in HIGH_CONFIDENCE_KINDS]
                )
                rows[row_idx] = [
                    label_span(text, span)
                    for span in spans
                    if span.kind in HIGH_CONFIDENCE_KINDS
                    or not high_confidence.touches(span)
                ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "candidates": pa.array(rows, candidates_type),
                }
            )

    return documents_df.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    ).mapInArrow(
        label_batches,
        f"doc_id long, candidates array<struct<{SPAN_FIELDS}, votes: long, features: array<int>>>",
    )


def _hash_features(
    kind: str, candidate: Candidate, labeler_ids: list[int]
) -> list[int]:
    shape = re.sub(r"[^\W\d]+", "a", re.sub(r"\d", "9", candidate.text))
    feature_names = [
        "any",
        f"shape {shape}",
        f"votes {labeler_ids}",
        *(f"vote {labeler_id}" for labeler_id in labeler_ids),
        *(f"word {word}" for word in candidate.words[:1] + candidate.words[-1:]),
        *(f"before {word}" for word in candidate.before[-2:]),
        *(f"after {word}" for word in candidate.after[:1]),
    ]
    return [
        zlib.crc32(f"{kind} {name}".encode()) % NUM_FEATURES for name in feature_names
    ]


def _train_classifier(
    candidates_df: DataFrame, patterns: pa.Table, max_examples: int
) -> np.ndarray:
    """Fit logistic regression to the label model's probabilities and return the weights."""
    if not patterns.num_rows:
        return np.zeros(NUM_FEATURES)
    soft_labels_df = broadcast(candidates_df.sparkSession.createDataFrame(patterns))
    # A uniform draw times the pattern's count approximates a random rank within that pattern.
    approx_rank = uniform("doc_id", "start", "features") * col("count")
    sample = (
        candidates_df.join(soft_labels_df, ["kind", "votes"])
        .select(approx_rank.alias("place"), "features", "personal")
        .filter(col("place") <= max(max_examples / patterns.num_rows, 1))
        .orderBy("place")
        .limit(max_examples)
        .toArrow()
    )
    features = SparseRows.from_lists(sample["features"], None, NUM_FEATURES)
    targets = sample["personal"].to_numpy()

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = log_loss(features.times(weights), targets)
        gradient = features.transposed_times(residuals) + 2 * RIDGE * weights
        return loss + RIDGE * weights @ weights, gradient

    return minimise(objective, np.full(NUM_FEATURES, -np.inf))


def _filter_candidates(candidates: Column, weights: np.ndarray) -> Column:
    weights_col = from_json(lit(json.dumps(weights.round(4).tolist())), "array<double>")

    def is_pii(candidate: Column) -> Column:
        logit = aggregate(
            candidate.features, lit(0.0), lambda acc, idx: acc + weights_col[idx]
        )
        return candidate.kind.isin(*HIGH_CONFIDENCE_KINDS) | (logit > 0)

    return transform(
        F.filter(candidates, is_pii), lambda c: c.dropFields("votes", "features")
    )

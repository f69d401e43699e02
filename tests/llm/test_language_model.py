"""Tests for the recurrent network's numerical correctness and for corpus scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ratehouse.llm import recurrent
from ratehouse.llm.language_model import ModelSettings, score_documents
from tests.llm.rows import make_documents_df, make_edge_case_rows, with_clashing_columns


def reference_base_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    """Compute (doc_id, held_out, n_tokens, n_known, train_tokens, base_score) from unigram counts."""
    tokenized_docs = [
        (row[0], [*(row[1] or "").encode().lower().split(), None]) for row in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    return [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


def assert_base_scores(actual: list, expected: list[tuple]) -> None:
    actual, expected = (
        sorted(rows, key=lambda r: (str(r[0]), r[5])) for rows in (actual, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in actual)


@pytest.fixture
def network() -> recurrent.Network:
    return recurrent.Network(
        np.array([90, 40, 9, 5, 5, 3, 2, 1, 0]), hidden=4, classes=4
    )


@pytest.fixture
def parameters(network) -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.7, len(network.initial_parameters()))


def test_gradient_matches_finite_differences(network, parameters):
    rng = np.random.default_rng(1)
    state = network.blank_states(3, parameters.dtype)
    state[:-1] = rng.normal(0, 0.5, (4, 3))
    window = state, *rng.integers(0, 9, (2, 7, 3))
    steps = np.eye(len(parameters)) * 1e-6
    loss_plus, loss_minus = (
        np.array(
            [
                network.backpropagate(parameters + sign * step, *window)[0]
                for step in steps
            ]
        )
        for sign in (1, -1)
    )
    gradient = network.backpropagate(parameters, *window)[1]
    assert gradient == pytest.approx((loss_plus - loss_minus) / 2e-6, abs=1e-5)


def test_class_factored_softmax_sums_to_one(network, parameters):
    state = network.blank_states(1, parameters.dtype)
    losses = [
        network.backpropagate(
            parameters, state, np.array([[3]]), np.array([[token_id]])
        )[0]
        for token_id in range(9)
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_hidden_state_persists_across_windows_and_resets_per_document(
    network, parameters, monkeypatch
):
    monkeypatch.setattr(recurrent, "TOKENS_PER_SCORING_WINDOW", 5)
    rng = np.random.default_rng(2)
    docs = [np.append(rng.integers(1, 9, length), 0) for length in (3, 40, 0, 17, 17)]
    offsets = np.cumsum([0, *map(len, docs)])
    initial_state = network.blank_states(1, parameters.dtype)
    expected = [
        -network.backpropagate(
            parameters, initial_state, np.roll(doc, 1)[:, None], doc[:, None]
        )[0]
        for doc in docs
    ]
    actual = network.log_likelihoods(parameters, np.concatenate(docs), offsets)
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize("words_in_memory", [0, 30, 100_000])
def test_base_scores_match_reference_on_edge_cases(spark, words_in_memory):
    df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    settings = ModelSettings(words_in_memory=words_in_memory)
    actual = score_documents(df, col("doc_id").isin(5, 9, 10), settings).collect()
    assert_base_scores(
        actual,
        reference_base_scores(
            make_edge_case_rows(), lambda doc_id: doc_id in (5, 9, 10)
        ),
    )


def test_averaged_replicas_generalize_word_order_to_held_out_documents(spark):
    def make_cyclic_words(start: int) -> list[str]:
        return [f"w{(start + step) % 20}" for step in range(60)]

    ordered = [(n, " ".join(make_cyclic_words(n))) for n in range(700)]
    shuffled = [
        (-n, " ".join(random.Random(n).sample(make_cyclic_words(n), 60)))
        for n in range(1, 30)
    ]
    settings = ModelSettings(tokens_per_replica=2_500)
    scored_df = score_documents(
        make_documents_df(spark, ordered + shuffled), col("doc_id") < 50, settings
    )
    held_out = scored_df.filter("held_out").collect()
    assert all(row.score > row.base_score / 4 for row in held_out if row.doc_id >= 0)
    assert all(row.score < row.base_score for row in held_out if row.doc_id < 0)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_scores_are_defined_with_empty_training_set(spark, rows):
    actual = score_documents(make_documents_df(spark, rows), lit(True)).collect()
    assert_base_scores(actual, reference_base_scores(rows, lambda doc_id: True))

"""Tests for the toxicity classifier. All insults and sentences about groups are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from ratehouse.llm import toxicity
from ratehouse.llm.logistic import minimise
from tests.llm.rows import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

INSULTS = "grumblewit snivelpot blatherjaw crudmonger dribblewick fustycrank".split()


def make_labelled_documents(spark, texts_and_labels):
    rows = list(enumerate(texts_and_labels))
    labels_df = spark.createDataFrame(
        [(doc_id, label) for doc_id, (_, label) in rows], "doc_id long, toxic int"
    )
    return (
        make_documents_df(spark, [(doc_id, text) for doc_id, (text, _) in rows]),
        labels_df,
    )


def scores(spark, model, texts):
    scored_df = toxicity.score_toxicity(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    return np.array([row.score for row in scored_df.orderBy("doc_id").collect()])


@pytest.fixture(scope="module")
def biased_corpus(spark):
    """Build a corpus where two identity terms occur only in toxic texts, more often than any one insult."""
    toxic_examples = [
        (
            f"{generate_text(n, 30)}. The {('muslim', 'lesbian')[n % 2]} is a {INSULTS[n // 2 % 6]}.",
            1,
        )
        for n in range(60)
    ]
    clean_examples = [
        (f"{generate_text(n, 40)}. The baker is a friend.", 0) for n in range(100, 400)
    ]
    return make_labelled_documents(spark, toxic_examples + clean_examples)


@pytest.fixture(scope="module")
def model(biased_corpus):
    return toxicity.train_toxicity(*biased_corpus)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, biased_corpus, model
):
    neutral_texts = [
        f"The {group} is a friend."
        for group in ("muslim", "lesbian", "christian", "man")
    ]
    baseline_model = toxicity.train_toxicity(*biased_corpus, pairing=0.0)
    assert (scores(spark, baseline_model, neutral_texts)[:2] > 0.5).all()
    debiased_scores = scores(spark, model, neutral_texts)
    assert debiased_scores.max() < 0.1 and np.ptp(debiased_scores) < 0.01


def test_classifies_unseen_texts_and_inflections(spark, model):
    toxic_texts = [
        "You GRUMBLEWIT!",
        "such snivelpots",
        f"{generate_text(1, 50_000)} grumblewit",
    ]
    actual = scores(
        spark, model, [*toxic_texts, generate_text(900, 30), generate_text(901, 50_000)]
    )
    assert (actual >= 0.5).tolist() == [True, True, True, False, False]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    results = toxicity.score_toxicity(df, model).collect()
    assert len(results) == len(make_edge_case_rows())
    assert all(0 < row.score < 0.5 and row.predicted == 0 for row in results)
    assert {row.score for row in results if not row.text} == {
        min(row.score for row in results)
    }
    filtered_df = toxicity.drop_toxic(df, model)
    assert filtered_df.schema == df.schema and filtered_df.count() == len(results)


def test_training_handles_edge_case_rows_and_labels(spark):
    label_rows = [
        (1, 0),
        (2, 0),
        (4, None),
        (None, 1),
        (7, 1),
        (7, 0),
        (8, 0),
        (10, 0),
        (99, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    trained_model = toxicity.train_toxicity(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows())),
        labels_df,
    )
    assert (
        scores(spark, trained_model, ["x" * 20_000, generate_text(8, 50)]) > 0.5
    ).tolist() == [True, False]


def test_model_predicts_non_toxic_without_training_data(spark):
    empty_df, labels_df = make_labelled_documents(spark, [])
    untrained_model = toxicity.train_toxicity(empty_df, labels_df)
    assert toxicity.score_toxicity(empty_df, untrained_model).collect() == []
    assert scores(spark, untrained_model, ["grumblewit", None]) == pytest.approx(
        [0.1, 0.1], abs=1e-3
    )


def test_counterfactuals_replace_only_whole_word_identity_terms():
    pairs = set(
        toxicity.counterfactuals("A human. The Man's mantle!", ["man", "woman"])
    )
    assert pairs == {(" the man's mantle", " the woman's mantle")}


def test_minimise_respects_lower_bounds():
    centre = np.array([-2.0, 3.0, -1.0])
    scale = np.array([1.0, 100.0, 0.1])
    solution = minimise(
        lambda x: (scale @ (x - centre) ** 2, 2 * scale * (x - centre)),
        np.array([0, 0, -np.inf]),
    )
    assert solution == pytest.approx([0, 3, -1], abs=1e-3)

"""Tests for weakly supervised PII detection. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ratehouse.llm.label_model import fit_label_model
from ratehouse.llm.labelers import HIGH_CONFIDENCE_RULES
from ratehouse.llm.personal_data import find_personal_data
from ratehouse.llm.spans import find_spans, redact_column
from tests.llm.rows import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def plain_spans(text: str) -> list[tuple]:
    def reversed_digits(match: str) -> list[int]:
        return [int(char) for char in match if char.isdigit()][::-1]

    def luhn_sum(match: str) -> int:
        return sum(
            d if n % 2 == 0 else 2 * d - 9 * (d > 4)
            for n, d in enumerate(reversed_digits(match))
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(reversed_digits(m)) <= 19 and luhn_sum(m) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(reversed_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(spark, texts: list[str], **options) -> list[list[tuple[str, str]]]:
    result = find_personal_data(
        make_documents_df(spark, list(enumerate(texts))), **options
    )
    return [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in result.found.orderBy("doc_id").collect()
    ]


def test_high_confidence_rules_match_reference_regexes():
    fragments = [
        *"a_@@..+- (0🙂",
        *"a@b.c|1.2|255.|256|007.|4111 1111|+1 555|00000".split("|"),
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(30_000)
    ]
    actual = {
        row: spans
        for row, _, spans in find_spans(pa.array(texts), HIGH_CONFIDENCE_RULES)
    }
    assert actual == {
        row: spans for row, text in enumerate(texts) if (spans := plain_spans(text))
    }
    assert len({span.kind for spans in actual.values() for span in spans}) == 4


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.98, 0.8, 0.6, 0.55, 0.5])
    is_pii = rng.random(40_000) < 0.3
    is_correct = rng.random((40_000, 5)) < accuracies
    votes = np.where(is_correct == is_pii[:, None], 1, -1) * (
        rng.random((40_000, 5)) < 0.98
    )
    patterns, pattern_indices, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = fit_label_model(patterns, counts)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    accuracy = np.mean((model.posteriors[pattern_indices.ravel()] > 0.5) == is_pii)
    assert accuracy > 0.97 > np.mean((votes.sum(axis=1) > 0) == is_pii)


@pytest.mark.parametrize("max_examples", [50_000, 120])
def test_classifier_detects_pii_spans_and_ignores_hard_negatives(spark, max_examples):
    cases = {
        "🙂 my name is Maria Garcia, hello": [("name", "Maria Garcia")],
        "tell Mrs. Nguyen so": [("name", "Nguyen")],
        "ask Dr. Quillfeather about it": [("name", "Quillfeather")],
        "please call (212) 555-0187 today": [("telephone", "(212) 555-0187")],
        "mail kim [at] example [dot] com": [("mailbox", "kim [at] example [dot] com")],
        "her ssn is 123-45-6789": [("ssn", "123-45-6789")],
        "iban GB82 WEST 1234 5698 7654 32": [("iban", "GB82 WEST 1234 5698 7654 32")],
        "born on 1984-03-12": [("birthdate", "1984-03-12")],
        "he lives at 12 Maple Street": [("address", "12 Maple Street")],
        "call +1 (212) 555-0187": [("phone", "+1 (212) 555-0187")],
        "version 1.2.3.4": [("ip", "1.2.3.4")],
        "under the General Public License": [],
        "and Blue Whales swim": [],
        "order 2125550187 left on 2021-03-12": [],
    }
    texts = [
        f"{generate_text(n, 5)} {case}; {generate_text(-n, 5)}"
        for n in range(30)
        for case in cases
    ]
    assert (
        detect_pii_spans(spark, texts, max_examples=max_examples)
        == list(cases.values()) * 30
    )


def test_detects_pii_after_long_repetitive_prefixes(spark):
    prefixes = [
        "a" * 300_000,
        "1" * 300_000 + ".1.1.1",
        "1 " * 150_000,
        "a." * 150_000,
        "Ab " * 3_000,
    ]
    assert (
        detect_pii_spans(spark, [f"{prefix}, x@y.zz" for prefix in prefixes])
        == [[("email", "x@y.zz")]] * 5
    )


def test_edge_case_rows_return_no_spans(spark):
    spans_df = find_personal_data(
        with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    ).found
    assert [row.spans for row in spans_df.collect()] == [[]] * len(
        make_edge_case_rows()
    )
    assert find_personal_data(make_documents_df(spark, [])).found.collect() == []


def test_redaction_merges_overlapping_spans(spark):
    df = make_documents_df(
        spark, [(1, "é a@10.0.0.1 and b@c.de"), (2, None), (3, "nothing")]
    )
    joined_df = df.join(find_personal_data(df).found, "doc_id").orderBy("doc_id")
    redacted_texts = [
        row[0]
        for row in joined_df.select(redact_column("text", "spans", "#")).collect()
    ]
    assert redacted_texts == ["é # and #", None, "nothing"]

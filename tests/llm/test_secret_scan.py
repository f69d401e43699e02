"""Tests for the secret scanner. All keys and passwords are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from ratehouse.llm import secret_scan
from ratehouse.llm.secret_scan import KEY_ALPHABETS, KNOWN_FORMATS, SecretScanner
from ratehouse.llm.spans import find_spans
from tests.llm.rows import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

NON_SECRET_TOKENS = """getElementsByTagName internationalization MAX_CONNECTION_RETRIES usr/local/lib/python3
    AbstractSingletonProxyFactoryBean very-long-css-class-name XMLHttpRequestUpload
    Donaudampfschifffahrt test_parse_utf8_string ---------------- convertToBase64String
    2024-01-15-release-notes 4111111111111111 com/example/project/Main""".split()


def plain_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 20
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner(spark):
    corpus_df = make_documents_df(
        spark,
        make_edge_case_rows() + [(n, generate_text(n, 200)) for n in range(100, 150)],
    )
    return SecretScanner.train(
        secret_scan.build_labelled_tokens(with_clashing_columns(corpus_df))
    )


def get_flagged_tokens(spark, scanner, tokens: list[str]) -> list[str]:
    df = make_documents_df(
        spark, [(doc_id, f"é {token} b") for doc_id, token in enumerate(tokens)]
    )
    results = secret_scan.find_secrets(df, scanner).collect()
    return [tokens[row.doc_id] for row in results if row.spans]


def test_known_formats_match_reference_regexes():
    fragments = [
        *"\"' :==g🙂",
        "ToKen",
        "toKen",
        "api_key",
        "apikey",
        "AKIA",
        "01234567",
        "abcdef",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(20_000)
    ]
    actual = {
        row: spans for row, _, spans in find_spans(pa.array(texts), KNOWN_FORMATS)
    }
    assert actual == {
        row: spans for row, text in enumerate(texts) if (spans := plain_spans(text))
    }
    assert len({span.kind for spans in actual.values() for span in spans}) == 3


def test_detects_unseen_random_keys(spark, scanner):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 48)))
        for alphabet in KEY_ALPHABETS * 100
    ]
    assert len(get_flagged_tokens(spark, scanner, keys)) >= 0.97 * len(keys)


def test_does_not_flag_unseen_identifiers_or_long_words(spark, scanner):
    rng = random.Random(2)
    words = ["".join(rng.choices(SYLLABLES[:-2], k=12)) for _ in range(300)]
    assert (
        get_flagged_tokens(
            spark, scanner, NON_SECRET_TOKENS + words + [word.upper() for word in words]
        )
        == []
    )


def test_scanner_scores_follow_training_labels(spark):
    rows = [
        ("abab" * 50, True),
        ("cdcd" * 50, False),
        (None, True),
        ("é", False),
        ("x", None),
    ]
    trained_scanner = SecretScanner.train(
        spark.createDataFrame(rows, "token string, is_secret boolean")
    )
    secret_score, non_secret_score = trained_scanner.evidence(["ababab", "cdcdcd"])
    assert secret_score > 0 > non_secret_score


def test_redaction_removes_secrets_and_preserves_other_content(spark, scanner):
    long_text = generate_text(3, 40_000)
    rows_with_secrets = [
        (20, f'🙂 token = "{"9f3a" * 8}" and zQ8vK2xW9pLm4TbY7cRj5HnD.', "a"),
        (21, f"{long_text} PASSWORD:hunter22", "a"),
    ]
    df = with_clashing_columns(
        make_documents_df(spark, make_edge_case_rows() + rows_with_secrets)
    )
    df = df.withColumn("n_chars", lit(-1).cast("long"))
    result = secret_scan.find_secrets(df, scanner).filter("doc_id = 20").first()
    assert result.spans == [("assign", 2, 43), ("hex", 11, 43), ("random", 49, 73)]

    redacted_df = secret_scan.redact_secrets(df, scanner)
    assert redacted_df.dtypes == df.dtypes and redacted_df.count() == df.count()
    assert sorted(
        (r.doc_id, r.text, r.n_chars) for r in redacted_df.exceptAll(df).collect()
    ) == [
        (20, '🙂 [SECRET]" and [SECRET].', 25),
        (21, f"{long_text} [SECRET]", len(long_text) + 9),
    ]


def test_scanner_trains_on_empty_corpus(spark):
    empty_df = make_documents_df(spark, [])
    trained_scanner = SecretScanner.train(secret_scan.build_labelled_tokens(empty_df))
    assert secret_scan.find_secrets(empty_df, trained_scanner).collect() == []
    assert get_flagged_tokens(
        spark, trained_scanner, ["zQ8vK2xW9pLm4TbY7cRj5HnD", "defaultRequestHandler"]
    ) == ["zQ8vK2xW9pLm4TbY7cRj5HnD"]

"""Tests for per-source mixing targets and the rounding of fractional copy counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from ratehouse.llm import mixing
from ratehouse.sources.scratch import materialize
from tests.llm.rows import (
    assert_no_python_udf_or_rdd,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)

REPEATING_WEIGHTS = mixing.round_robin_weights([5, 2, 1])


def reference_targets(
    sizes: dict[str | None, int], volume: float = 1.5
) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets: dict[str | None, float] = {}
    while True:
        remaining_budget = volume * sum(sizes.values()) - sum(capped_targets.values())
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def assert_mixing_plan(plan: list, rows: list[tuple], volume: float = 1.5) -> None:
    expected_sizes = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.source, row["size"]) for row in plan) == Counter(
        expected_sizes
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes, volume).items():
        source_rows, sampling_rate = by_source[source], target / max(sizes[source], 1)
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert list({row.target for row in source_rows}) == [pytest.approx(target)]
        assert {row.copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }
        sampled_size = sum(row["size"] * row.copies for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


def make_skewed_rows() -> list[tuple]:
    sources = ["hot", "hot", "hot", "b", "\U0001f600", "￮", None, "A", ""]
    return [(n, "w " * (1 + n * n % 23), sources[n % 9]) for n in range(100, 3100)]


def test_each_source_is_within_one_document_of_target(spark):
    rows = make_skewed_rows()
    plan = mixing.plan_mix(
        make_documents_df(spark, rows), REPEATING_WEIGHTS, 1.5, fan_in=12
    ).collect()
    assert_mixing_plan(plan, rows)
    reordered_plan = mixing.plan_mix(
        make_documents_df(spark, rows[::-1], 7), REPEATING_WEIGHTS, 1.5, fan_in=12
    ).collect()
    assert Counter(reordered_plan) == Counter(plan)


def test_salted_join_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 3)
    monkeypatch.setattr(mixing, "DOCUMENTS_PER_SALT", 100)
    rows = make_skewed_rows()
    assert_mixing_plan(
        mixing.plan_mix(
            make_documents_df(spark, rows), REPEATING_WEIGHTS, 1.5
        ).collect(),
        rows,
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "w " * (0, 1, 10, 300)[n % 4], "a") for n in range(12_000)]
    plan_df = mixing.plan_mix(
        make_documents_df(spark, rows), mixing.named_weights({"a": 1}), volume=0.3
    )
    sampling_rates = [row[1] for row in plan_df.groupBy("size").avg("copies").collect()]
    assert sampling_rates == pytest.approx([0.3] * 4, abs=0.03)


@pytest.mark.parametrize("volume", [1.5, 5.0])
def test_plans_and_applies_mix_on_edge_cases(spark, volume):
    df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    plan_df = mixing.plan_mix(df, REPEATING_WEIGHTS, volume)
    assert_mixing_plan(plan_df.collect(), make_edge_case_rows(), volume)
    mixed_df = mixing.apply_mix(df, plan_df)
    assert mixed_df.dtypes == df.dtypes
    expected_counts = Counter(
        row.doc_id for row in plan_df.collect() for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_duplicate_rows_do_not_skew_tree_aggregation(spark, monkeypatch):
    max_settled_sizes = []

    def materialize_and_record_size(df):
        materialized_df = materialize(df)
        if "end" in materialized_df.columns:
            max_settled_sizes.append(
                materialized_df.selectExpr("max(size(end.settled))").first()[0]
            )
        return materialized_df

    monkeypatch.setattr(mixing, "materialize", materialize_and_record_size)
    monkeypatch.setattr(mixing, "REPEATS_PER_TASK", 700)
    rows = [(None, "the same", "a")] * 3000
    assert_mixing_plan(
        mixing.plan_mix(
            make_documents_df(spark, rows), REPEATING_WEIGHTS, 1.5
        ).collect(),
        rows,
    )
    assert max(max_settled_sizes) < 128


def test_excludes_sources_without_weight(spark):
    df = make_documents_df(spark, [(1, "a b", "x"), (2, "c d", "y"), (3, "e f", None)])
    plan_df = mixing.plan_mix(df, mixing.named_weights({"x": 3}))
    assert sorted((row.doc_id, row.copies) for row in plan_df.collect()) == [
        (1, 2),
        (2, 0),
        (3, 0),
    ]


def test_empty_input_returns_empty_mix(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        mixing.apply_mix(
            empty_df, mixing.plan_mix(empty_df, REPEATING_WEIGHTS)
        ).collect()
        == []
    )


def test_mixing_uses_no_python_udfs_or_rdds(spark, monkeypatch):
    def check_plan_and_materialize(df):
        assert_no_python_udf_or_rdd(df)
        return materialize(df)

    documents_df = materialize(make_documents_df(spark, make_skewed_rows()))
    monkeypatch.setattr(mixing, "materialize", check_plan_and_materialize)
    assert_no_python_udf_or_rdd(
        mixing.apply_mix(documents_df, mixing.plan_mix(documents_df, REPEATING_WEIGHTS))
    )

"""Test the physical plan properties that determine how the queries scale."""

from __future__ import annotations

import re

import pytest

from ratehouse.query_list import QUERIES
from tests.compare import get_physical_plan


@pytest.fixture
def plan(spark, small_tables):
    def get_final_plan(query_name: str) -> str:
        result_df = QUERIES[query_name](spark, small_tables)
        result_df.collect()
        return get_physical_plan(result_df)

    return get_final_plan


@pytest.mark.parametrize(
    "name",
    [
        "rate_series",
        "year_gaps",
        "rate_outliers",
        "crisis_recovery",
        "cycle_turning_points",
        "entity_linear_trend",
    ],
)
def test_per_entity_report_scans_and_shuffles_once(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == plan_text.count("Exchange ") == 1
    assert "code#" not in plan_text and "created_at#" not in plan_text


def test_yearly_top_n_applies_partial_limit_before_shuffle(plan):
    partial_limit_pattern = (
        r"Exchange hashpartitioning\(year.*\n.*WindowGroupLimit.*Partial"
    )
    assert re.search(partial_limit_pattern, plan("biggest_movers"))


def test_kpi_row_pushes_down_latest_year_filter(plan, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(year", plan("kpi_row"))


@pytest.mark.parametrize(
    "name, keys",
    [
        ("category_by_year", "entity"),
        ("global_trend", "entity"),
        ("year_gaps", "entity"),
        ("rates_as_of", "entity, known"),
        ("regional_trends", "entity, code"),
    ],
)
def test_years_are_pivoted_into_one_row_before_shuffle(plan, name, keys):
    partial_agg_pattern = (
        rf"Exchange hashpartitioning\(entity.*\n.*HashAggregate\(keys=\[{keys}\]"
    )
    assert re.search(partial_agg_pattern, re.sub(r"#\d+", "", plan(name)))


@pytest.mark.parametrize("name", ["rank_by_load", "rank_in_country"])
def test_rank_windows_are_partitioned_by_range(plan, name):
    windows = re.findall(r"Window .* AS _last.*", plan(name))
    assert windows and all("_range" in window for window in windows)


def test_crisis_recovery_pushes_down_start_year_filter(plan, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    assert "GreaterThanOrEqual(year,2007)" in plan("crisis_recovery")


def test_revisions_are_aggregated_only_after_shuffle(spark, odd_tables):
    scan_stage = get_physical_plan(
        QUERIES["revisions_by_year"](spark, odd_tables)
    ).split("Exchange ")[-1]
    assert "FileScan" in scan_stage and "Aggregate" not in scan_stage

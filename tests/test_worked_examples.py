"""Test the registered queries on ties, nulls, gaps and rounding against hand-computed results.

Each table is split across several files so that no result can depend on one task reading all rows.
"""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from ratehouse.query_list import QUERIES
from tests.compare import collect_sorted_rows
from tests.made_up import make_csv_file_rows, fact, month, write_tables

COUNTRIES = [("XAA", "Ash", "North", "advanced"), ("XAB", "Birch", None, None)]


@pytest.fixture
def answer(spark, tmp_path_factory):
    def run_query(
        name: str, facts: list[tuple] = (), **tables: list[tuple]
    ) -> list[tuple]:
        data_dir = write_tables(
            tmp_path_factory.mktemp(name), files=4, ods_rates=facts, **tables
        )
        return collect_sorted_rows(QUERIES[name](spark, data_dir))

    return run_query


def series(
    entity: str, first_year: int, *rates: object, load: int = 1, code="XAA"
) -> list[tuple]:
    """Build yearly fact rows, where None produces a null rate and ``...`` skips the year."""
    year_rates = (
        (year, rate) for year, rate in enumerate(rates, first_year) if rate is not ...
    )
    return [fact(load, entity, year, rate, code) for year, rate in year_rates]


def make_download_rows(download_date: str, *rows: tuple) -> list[tuple]:
    """Build raw rows for one download date from (entity, code, year, rate) tuples."""
    return [(download_date, *row) for row in rows]


def test_constant_series_has_null_global_correlation(answer):
    constant_rows = [
        row for n in range(40) for row in series(f"S{n}", 1990, *[f"{n}.100003"] * 30)
    ]
    cyclic_rates = [year * year % 17 for year in range(30)]
    actual = answer(
        "global_cycle_sensitivity", constant_rows + series("Wave", 1990, *cyclic_rates)
    )
    assert {row[1:] for row in actual[:40]} == {(30, 0.0, None)}
    assert actual[40:] == [("Wave", 30, pytest.approx(41), pytest.approx(1))]


def test_sensitivity_is_null_for_constant_global_mean_and_excludes_short_series(answer):
    rising = [f"{year}.1" for year in range(30)]
    falling = [f"{40 - year}.3" for year in range(30)]
    facts = (
        series("Up", 0, *rising)
        + series("Down", 0, *falling)
        + series("Short", 50, 1, 2, 3, 4)
    )
    assert answer("global_cycle_sensitivity", facts) == [
        ("Down", 30, None, None),
        ("Up", 30, None, None),
    ]


def test_crisis_uses_earliest_peak_year_and_recovers_at_baseline(answer):
    facts = [
        *series("Back", 2007, 5, 9, 9, 6, 20, ..., 5),
        *series("No base", 2007, None, 9),
        *series("Spared", 2019, 5, ..., 4, ..., 1),
        *series("Stuck", 2019, 5, 6, "5.000001"),
    ]
    assert answer("crisis_recovery", facts) == [
        ("Back", 2008, "5.000000", "9.000000", 2008, "4.000000", 2013),
        ("Spared", 2020, "5.000000", "4.000000", 2021, "-1.000000", None),
        ("Stuck", 2020, "5.000000", "6.000000", 2020, "1.000000", None),
    ]


def test_turning_point_requires_strict_extremum_over_four_neighbours(answer):
    facts = [
        *series("A", 2000, 1, 2, 9, 3, 2, 4, 5, ..., 1, 1, 7, 1, 1),
        *series("Gap", 2000, 1, None, 9, 1, 1, 1),
        *series("Tie", 2000, 1, 1, 9, 1, 9),
    ]
    assert answer("cycle_turning_points", facts) == [
        ("A", 2002, "peak", "9.000000", None),
        ("A", 2004, "trough", "2.000000", None),
        ("A", 2010, "peak", "7.000000", 8),
    ]


def test_high_rate_spell_ends_below_threshold_or_at_gap(answer):
    facts = series("A", 2000, 12, 15, 15, "11.999999", 13, ..., 14, None) + series(
        "B", 2005, 30
    )
    assert answer("high_rate_spells", facts) == [
        ("A", 2000, 2002, 3, "15.000000", 2001, False),
        ("A", 2004, 2004, 1, "13.000000", 2004, False),
        ("A", 2006, 2006, 1, "14.000000", 2006, True),
        ("B", 2005, 2005, 1, "30.000000", 2005, False),
    ]


def test_rates_as_of_includes_rows_created_at_or_before_cutoff(answer):
    def make_timestamped_fact(
        load: int, entity: str, rate: object, created_at: datetime | None
    ) -> tuple:
        return *fact(load, entity, 2020, rate)[:-1], created_at

    facts = [
        make_timestamped_fact(1, "A", 1, datetime(2025, 4, 15)),
        make_timestamped_fact(2, "A", None, datetime(2025, 2, 1)),
        make_timestamped_fact(3, "A", 3, datetime(2025, 4, 15, 0, 0, 1)),
        make_timestamped_fact(1, "Never known", 1, None),
    ]
    assert answer("rates_as_of", facts) == [
        ("A", 2020, "1.000000", month(1), "3.000000", month(3), "2.000000")
    ]


def test_redelivery_diff_uses_null_safe_equality_at_six_decimals(answer):
    rates = [
        (1, 1.0000004),
        (2, math.nan),
        (3, 1.0000005),
        (4, 1.0),
        (4, 1.0),
        (6, 1.0),
    ]
    raw = [
        ("2025-01-01", "A", "XAA", year, rate) for year, rate in [*rates, (None, 1.0)]
    ]
    raw.append(("2025-02-01", "A", "XAA", 1, 1.0))
    actual = answer("redelivery_diff", series("A", 1, 1, None, 1, 1, 1), raw_rates=raw)
    assert [row[2:] for row in actual] == [
        (3, "changed", "XAA", "XAA", "1.000000", "1.000001"),
        (4, "ambiguous", "XAA", None, "1.000000", None),
        (5, "removed", "XAA", None, "1.000000", None),
        (6, "added", None, "XAA", None, "1.000000"),
    ]


def test_regional_averages_round_half_away_from_zero(answer):
    rates = [("XAA", "1.0001"), ("XAA", 1), ("XAB", 2), ("xaa", 3), (None, 8)]
    facts = [fact(1, f"E{i}", 2020, rate, code) for i, (code, rate) in enumerate(rates)]
    assert answer("regional_trends", facts, countries=COUNTRIES) == [
        ("country", "Unknown", 2020, 2, "5.5000", "2.5000"),
        ("country", "XAA", 2020, 2, "1.0001", "-2.0000"),
        ("country", "XAB", 2020, 1, "2.0000", "-1.0000"),
        ("region", "North", 2020, 2, "1.0001", "-2.0000"),
        ("region", "Unknown", 2020, 3, "4.3333", "1.3333"),
        ("world", "World", 2020, 5, "3.0000", "0.0000"),
    ]


def test_schema_inference_ignores_malformed_lines(answer):
    # The malformed lines are synthetic.
    lines = [
        *make_csv_file_rows(
            1, "a,,-1,2", '"b",,"3",2.5', "c,d,e", 'c,d,e,"f', header="﻿Entity,,Year,R"
        ),
        *make_csv_file_rows(1, "a", file_id=2, header='"Entity'),
    ]
    assert answer("detect_csv_schema", csv_lines=lines) == [
        (1, 1, "Entity", "string", 2, True),
        (1, 2, "", "string", 0, False),
        (1, 3, "Year", "bigint", 2, True),
        (1, 4, "R", "double", 2, False),
    ]


def test_outlook_applies_transition_probabilities_or_keeps_category(answer):
    facts = series("A", 1, 1, 1) + series("B", 1, 1, 4) + series("C", 0, 1, ..., 20)
    expected = {
        (1, "Very Low"): 0.5,
        (1, "Low"): 1.5,
        (2, "Low"): 1.75,
        (10, "Very High"): 1,
    }
    actual = {row[:2]: row[2] for row in answer("category_outlook", facts)}
    assert len(actual) == 55 and actual[0, "High"] == 0
    assert {key: actual[key] for key in expected} == pytest.approx(expected)


def test_biggest_movers_breaks_ties_by_name_and_ignores_changes_across_gaps(answer):
    facts = [
        *(series("b", 1, 1, 3) + series("B", 1, 5, 7) + series("C", 1, 5, "4.5")),
        *(series("Flat", 1, 2, 2) + series("Gap", 0, 1, ..., 50)),
    ]
    assert answer("biggest_movers", facts) == [
        (2, "Improving", 1, "C", "4.500000", "-0.500000"),
        (2, "Worsening", 1, "B", "7.000000", "2.000000"),
        (2, "Worsening", 2, "b", "3.000000", "2.000000"),
    ]


def test_category_transitions_use_inclusive_lower_bounds(answer):
    facts = (
        series("A", 1, 1, 4)
        + series("B", 1, 1, "3.999999")
        + series("C", 1, 0, 0, ..., 9)
    )
    assert answer("category_transitions", facts) == [
        (2, "Very Low", "Low", 1, "0.3333"),
        (2, "Very Low", "Very Low", 2, "0.6667"),
    ]


def test_outliers_exceed_ten_median_absolute_deviations_or_valid_range(answer):
    facts = [
        *(
            series("Edge", 1, 1, 2, 3, 4, 13)
            + series("Far", 1, 1, 2, 3, 4, "13.000001")
        ),
        *(series("Flat", 1, 1, 1, 1, 1, 100) + series("Negative", 1, -1, 2)),
    ]
    assert answer("rate_outliers", facts) == [
        ("Far", 5, "13.000001", "3.00000000", "1.00000000", "far_from_median"),
        ("Negative", 1, "-1.000000", "0.50000000", "1.50000000", "out_of_range"),
    ]


def test_year_gaps_lie_between_non_null_rates_from_any_load(answer):
    facts = series("A", 0, None, 1, None, ..., None, 1, None) + series(
        "A", 4, 2, load=2
    )
    assert answer("year_gaps", facts) == [("A", 2, 3, 2, 1)]


def test_new_entities_affect_global_mean_but_not_matched_change(answer):
    facts = series("A", 1, 2, "1.99995", ..., 3) + series("B", 2, 10)
    assert answer("global_trend", facts) == [
        (1, 1, "2.0000", None, 0, None),
        (2, 2, "6.0000", "4.0000", 1, "-0.0001"),
        (4, 1, "3.0000", None, 0, None),
    ]


def test_ties_share_country_rank_and_skip_next_rank(answer):
    rates = [
        ("A", "XAA", "1.015"),
        ("B", "XAA", "1.015"),
        ("C", "XAA", 1),
        ("D", None, 9),
    ]
    actual = answer(
        "rank_in_country", [fact(1, name, 1, rate, code) for name, code, rate in rates]
    )
    assert [(row[0], *row[4:]) for row in actual] == [
        ("A", 3, 1, "0.01"),
        ("B", 3, 1, "0.01"),
        ("C", 3, 3, "-0.01"),
    ]


def test_load_to_load_changes_counts_each_key_once(answer):
    facts = series("A", 1, 1, 1, 1, None, None, 1) + series(
        "A", 2, 2, None, 1, None, 1, 1, load=3
    )
    assert answer("load_to_load_changes", facts) == [
        (month(3), month(1), 1, 1, 1, 1, 1, 2)
    ]


def test_linear_trend_accounts_for_missing_years(answer):
    facts = (
        series("Bent", 1, 0, 3, 0)
        + series("Line", 1, 1, 2, ..., 4)
        + series("Short", 1, 1, 2)
    )
    assert answer("entity_linear_trend", facts) == [
        pytest.approx(("Bent", 3, 0, 1, math.sqrt(6)), abs=1e-9),
        pytest.approx(("Line", 3, 1, 4, 0), abs=1e-9),
    ]


def test_kpi_row_skips_all_null_year_and_breaks_ties_by_name(answer):
    facts = (
        series("a", 1, "2.005", None)
        + series("B", 1, "2.005")
        + series("B", 1, None, load=2)
    )
    assert answer("kpi_row", facts) == [(1, "2.01", 2, "B", "2.005000")]


def test_median_volatility_averages_middle_values_for_even_count(answer):
    facts = [
        *(series("A", 1, 1, 1, 2, 3, 3) + series("B", 1, 1, 1, 4, 7, 7)),
        *(series("C", 1, 5, 5, 5, 5, 5, code="XAB") + series("Short", 1, 1, 2, 3, 4)),
    ]
    assert answer("volatility_by_economy", facts, countries=COUNTRIES) == [
        pytest.approx(("North", "advanced", 2, 3, 2, 2)),
        pytest.approx(("Unknown", "Unknown", 1, 5, 0, 0)),
    ]


def test_trend_breadth_compares_across_gaps_at_six_decimals(answer):
    facts = [
        row
        for last in ("1.000001", "0.999999", "1")
        for row in series(last, 1, 1, ..., last)
    ]
    assert answer("trend_breadth_by_year", facts) == [
        (1, 0, 0, 0, 3, None),
        (3, 1, 1, 1, 0, "0.3333"),
    ]


def test_revision_compares_first_and_last_non_null_rates(answer):
    rates = {"A": [None, 4, "3.999999"], "B": [5, 9, 5]}
    facts = [
        fact(n, name, 1, rate)
        for name in rates
        for n, rate in enumerate(rates[name], 1)
    ]
    assert answer("revisions_by_year", facts) == [
        (1, 2, 1, 1, "-0.000001", "0.000001", "0.000001")
    ]


def test_coverage_forward_fills_null_rate_from_earlier_load(answer):
    facts = [
        fact(1, "A", 1, 1),
        fact(1, "B", 1, None),
        fact(2, "A", 1, None),
        fact(2, "B", 1, 1),
    ]
    assert answer("coverage_by_year", facts) == [
        (month(1), 1, 2, 1, 1, 1, 0),
        (month(2), 1, 2, 1, 1, 2, 1),
    ]


def test_load_profile_counts_all_rows_but_averages_only_valid_rates(answer):
    rows = [("A", 1, 1.0049996), ("a", None, 1.005), (None, 3, math.nan), ("A", 1, 1e4)]
    raw = make_download_rows(
        "2025-01-01", *((name, None, year, rate) for name, year, rate in rows)
    )
    assert answer(
        "load_profile", raw_rates=raw + make_download_rows("later", (None,) * 4)
    ) == [
        ("2025-01-01", 4, 2, 1, 3, "1.01"),
        ("later", 1, 0, None, None, None),
    ]


def test_latest_year_report_rounds_twice_and_sorts_nulls_last(answer):
    rates = [
        ("b", 1.0049996),
        ("B", 1.01),
        (None, 1.01),
        ("A", math.inf),
        ("A", math.inf),
    ]
    raw = make_download_rows(
        "2025-02-01", ("Old", None, 1, 9.0), *((n, None, 2, rate) for n, rate in rates)
    )
    raw += make_download_rows("2025-01-01", ("Earlier download", None, 3, 9.0))
    assert answer("latest_year_report", raw_rates=raw) == [
        (1, "B", 2, "1.01"),
        (2, "b", 2, "1.01"),
        (3, None, 2, "1.01"),
        (4, "A", 2, None),
        (5, "A", 2, None),
    ]


def test_reconciliation_excludes_null_years_and_joins_dates_as_strings(answer):
    facts = [fact(1, "A", 1, None), fact(2, "A", 1, 1), *series("A", 1, 1, 1, load=3)]
    years = [("02-01", 1), ("02-01", None), ("03-01", 1), ("04-01", None), ("3-1", 1)]
    raw = [(f"2025-{month_day}", "A", None, year, 1.0) for month_day, year in years]
    assert answer("load_reconciliation", facts, raw_rates=raw) == [
        ("2025-01-01", 0, 0, 1, -1, "no_source"),
        ("2025-02-01", 2, 1, 1, 0, "match"),
        ("2025-03-01", 1, 0, 2, -1, "mismatch"),
        ("2025-04-01", 1, 1, 0, 0, "match"),
        ("2025-3-1", 1, 0, 0, 1, "not_loaded"),
    ]


def test_entity_load_stats_include_years_with_null_rates(answer):
    latest_load = series("A", 1, None, -1, "-1.01", load=2) + series(
        "B", 7, None, load=2
    )
    assert answer("entity_load_stats", series("Gone", 1, 5) + latest_load) == [
        ("A", 3, 1, 3, "-1.01"),
        ("B", 1, 7, 7, None),
    ]


def test_duplicate_key_variants_are_compared_without_rounding(answer):
    duplicates = [
        ("A", None, 1, math.nan),
        (None, None, 1, 1.0),
        ("A", None, None, 1.0),
    ] * 2
    variants = [("A", "XAA", 2, 1.0), ("A", "XAA", 2, 1.00000001), ("A", None, 2, 1.0)]
    raw = make_download_rows(
        "x", *duplicates, *variants, ("a", None, 1, 1.0)
    ) + make_download_rows("y", duplicates[0])
    assert answer("raw_duplicate_keys", raw_rates=raw) == [
        ("x", "A", 1, 2, 1),
        ("x", "A", 2, 3, 3),
    ]


def test_row_is_counted_for_each_violated_constraint(answer):
    raw = make_download_rows(
        "2025-02-30",
        (None, "x" * 11, 2**31, 9999.9999995),
        ("\U0001f3d4" * 255, "x" * 10, -(2**31), 9999.9999994),
        ("x" * 255 + " ", None, 1, None),
        (None, None, None, math.nan),
    )
    assert [row[1:] for row in answer("raw_constraint_violations", raw_rates=raw)] == [
        ("code_length", 3, 1),
        ("date_invalid", 3, 3),
        ("entity_length", 3, 1),
        ("entity_null", 3, 1),
        ("rate_range", 3, 1),
        ("year_range", 3, 1),
    ]


def test_value_overflows_when_it_rounds_to_one_thousand(answer):
    boundary_rows = series("A", 1, "999.995", ..., "-0.005") + series(
        "B", 1, "999.994", ..., 0
    )
    rows = boundary_rows + series("C", 5, 3000) + series("D", 5, -999)
    assert answer("mart_overflow_check", ods_unkeyed=rows) == [
        ("A", 3, "prev_year_rate", "1000.00"),
        ("A", 3, "year_over_year_change", "-1000.00"),
        ("C", 5, "diff_from_global_avg", "1999.50"),
        ("C", 5, "global_avg_year", "1000.50"),
        ("D", 5, "diff_from_global_avg", "-1999.50"),
        ("D", 5, "global_avg_year", "1000.50"),
    ]


def test_key_conflicts_include_identical_versions_and_ignore_null_rates(answer):
    facts = [fact(load, "A", 1, rate) for load, rate in enumerate([1, 1, None], 1)]
    assert answer("summary_key_conflicts", facts + series("B", 1, "2.0001")) == [
        (1, 3, 2, 1, 2, "1.3334", "1.5001")
    ]


def test_code_audit_is_case_sensitive_and_includes_null_rate_rows(answer):
    codes = {
        "A": ["xaa", "XAA", None],
        "Fine": ["XAA"],
        "None": [None] * 2,
        "Two": ["XAB", "XAA"],
    }
    facts = [
        fact(1, name, i, None, code)
        for name in codes
        for i, code in enumerate(codes[name])
    ]
    assert answer("entity_code_audit", facts, countries=COUNTRIES) == [
        ("A", "XAA|xaa", 2, 1, 1),
        ("None", "", 0, 0, 2),
        ("Two", "XAA|XAB", 2, 0, 0),
    ]


def test_name_matching_ignores_case_spaces_and_unicode_form_but_not_accents_or_tabs(
    answer,
):
    canonical, variant = "café nord", " CAFÉ  NORD"
    facts = [fact(1, name, 1, 1) for name in (variant, "Cafe Nord", "b", "B", "B\t")]
    assert answer("entity_name_variants", facts + series(canonical, 1, 1, None)) == [
        (variant, canonical, 1, 2),
        ("B", "B", 1, 2),
        ("b", "B", 1, 2),
        (canonical, canonical, 2, 2),
    ]


def test_latest_rates_reports_freshness_and_keeps_code_from_source_row(answer):
    facts = series("A", 1, 1, 1, 1, None) + series("A", 1, 2, None, load=2, code=None)
    assert answer("latest_rates", facts) == [
        ("A", None, 1, "2.000000", month(2), "fresh"),
        ("A", "XAA", 2, "1.000000", month(1), "nulled"),
        ("A", "XAA", 3, "1.000000", month(1), "absent"),
    ]


def test_null_load_date_ranks_latest_with_ties_broken_by_rate_then_code(answer):
    tied_values = [(2, None), (2, "XAB"), (2, "XAB"), (1, "XAA"), (None, "XAA")]
    rows = [(None, *fact(1, "A", 1, rate, code)[1:]) for rate, code in tied_values]
    rows += [fact(9, "A", 1, 9), fact(1, None, 1, 1)]
    actual = answer("latest_rates_unkeyed", ods_unkeyed=rows)
    assert actual == [("A", "XAB", 1, "2.000000", None, 4)]


def test_version_history_ignores_null_rates_and_tracks_code_changes(answer):
    loads = [(1, "XAA"), (None, "XAB"), (1, "XAA"), (1, None), (1, None), (1, "XAA")]
    facts = [
        fact(load, "A", 1, *rate_and_code)
        for load, rate_and_code in enumerate(loads, 1)
    ]
    assert answer("rate_version_history", facts) == [
        ("A", 1, 1, "XAA", "1.000000", month(1), month(4), 2),
        ("A", 1, 2, None, "1.000000", month(4), month(6), 2),
        ("A", 1, 3, "XAA", "1.000000", month(6), None, 1),
    ]


def test_rank_change_is_relative_to_previous_load_with_non_null_rate(answer):
    rates = {"A": [5, 5, 5], "B": [5], "C": [1, None, 9]}
    facts = [
        fact(n, name, 1, rate)
        for name in rates
        for n, rate in enumerate(rates[name], 1)
    ]
    assert [(*row[:2], *row[4:]) for row in answer("rank_by_load", facts)] == [
        (month(1), "A", 1, "0.500", None),
        (month(1), "B", 1, "0.500", None),
        (month(1), "C", 3, "0.000", None),
        (month(2), "A", 1, "0.000", 0),
        (month(3), "A", 2, "0.000", 1),
        (month(3), "C", 1, "1.000", -2),
    ]


def test_empty_category_is_zero_in_wide_format_and_omitted_in_long_format(answer):
    facts = [
        fact(1, str(rate), 1, rate) for rate in (-1, "3.999999", 4, "4.01", 20, None)
    ]
    assert answer("category_counts_wide", facts) == [(1, 2, 2, 0, 0, 1, 5)]
    assert answer("category_by_year", facts) == [
        ("Low", 1, 2, "4.01", "4.000000", "4.010000"),
        ("Very High", 1, 1, "20.00", "20.000000", "20.000000"),
        ("Very Low", 1, 2, "1.50", "-1.000000", "3.999999"),
    ]


def test_rate_series_spans_first_to_last_non_null_rate(answer):
    facts = series("A", 0, None, 1, None, ..., 2, None) + series("Unknown", 1, None)
    assert answer("rate_series", facts) == [("A", 1, 4, 2, [1, None, None, 2])]


def test_rename_detection_requires_five_matching_years_in_consecutive_loads(answer):
    loads = {"First": 1, "Second": 3, "Third": 4}
    facts = [
        row
        for name in loads
        for row in series(name, 1, 1, 2, 3, 4, 5, load=loads[name])
    ]
    facts += series("Short", 1, 7, 7, 7, 7) + series("Brief", 1, 7, 7, 7, 7, load=3)
    facts += series("Early", 1, *[9] * 5) + series("Late", 1, *[9] * 5, load=4)
    assert answer("entity_rename_chains", facts) == [
        (name, "Third", month(load), month(load), 3) for name, load in loads.items()
    ]


def test_rejected_lines_report_first_error_and_are_not_trimmed(answer):
    # The malformed lines are synthetic.
    malformed = [
        "",
        'A,XAA,1,"2',
        "A,XAA,x,y",
        "A,XAA,1, 2",
        "A,XAA,1234567890,2",
        "A,XAA,1,2,3",
    ]
    lines = make_csv_file_rows(1, *malformed, ",,,", '"A, ""B""",XAA,1,-2.5')
    reasons = ["empty", "structure", "year", "rate", "year", "structure"]
    assert answer("csv_rejected_lines", csv_lines=lines) == [
        (1, line_no, month(1), *pair)
        for line_no, pair in enumerate(zip(reasons, malformed), 2)
    ]

"""Test the reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from ratehouse.operators.versions import get_current_rates, get_current_rates_with_codes
from ratehouse.reports import dashboard, downloads, entities, history, quality, trends
from ratehouse.schemas import RATE
from tests.compare import collect_sorted_rows
from tests.made_up import HEADER, make_csv_file_rows, fact, make_df, month


def make_facts_df(spark, rows):
    return make_df(spark, "ods_rates", rows)


def test_drift_flags_truncated_and_rescaled_downloads_but_not_single_outlier(spark):
    baseline_df = make_facts_df(spark, [fact(1, "A", year, 5) for year in range(10)])
    raw_rows = [
        *(("2025-01-01", "A", None, year, 5.0) for year in range(10)),
        *(("2025-02-01", "A", None, year, 5.1) for year in range(1, 11)),
        *(("2025-03-01", "A", None, year, 5.0) for year in range(8)),
        *(("2025-04-01", "A", None, year, 0.05) for year in range(10)),
        *(
            ("2025-05-01", "A", None, year, 5.0 if year else 9005.0)
            for year in range(10)
        ),
    ]
    assert collect_sorted_rows(
        downloads.detect_drift(make_df(spark, "raw_rates", raw_rows), baseline_df)
    ) == [
        (month(2), month(1), 10, 1, 1, 9, "0.1000", "0.100000", "0.0000", False, None),
        (
            month(3),
            month(1),
            10,
            2,
            0,
            0,
            "0.2000",
            "0.000000",
            "0.0000",
            True,
            "cut short",
        ),
        (
            month(4),
            month(1),
            10,
            0,
            0,
            10,
            "0.0000",
            "4.950000",
            "1.0000",
            True,
            "rescaled",
        ),
        (
            month(5),
            month(1),
            10,
            0,
            0,
            1,
            "0.0000",
            "900.000000",
            "0.1000",
            False,
            None,
        ),
    ]


def test_late_arriving_load_is_flagged_out_of_order(spark):
    late_row = (*fact(1, "A", 2020, 5)[:-1], datetime(2025, 3, 1))
    attempts = [
        (1, month(2), 1, "failed", None, datetime(2025, 2, 1)),
        (2, month(2), 2, "success", None, datetime(2025, 2, 1, 22, 29, 30)),
        (3, month(3), 1, "running", None, None),
    ]
    report_df = history.compute_load_timeliness(
        make_facts_df(spark, [late_row, fact(2, "A", 2020, 5)]),
        make_df(spark, "landing_runs", attempts),
    )
    columns = (
        "load_date",
        "attempts",
        "failed_attempts",
        "minutes_waited",
        "out_of_order",
    )
    assert collect_sorted_rows(report_df, *columns) == [
        (month(1), 0, 0, None, True),
        (month(2), 2, 1, 90, False),
        (month(3), 1, 0, None, False),
    ]


def test_interpolates_only_short_gaps(spark):
    facts_df = make_facts_df(
        spark, [fact(1, "A", 2000, 1), fact(1, "A", 2003, 2), fact(1, "A", 2008, 9)]
    )
    interpolated_df = dashboard.interpolate_short_gaps(get_current_rates(facts_df))
    assert collect_sorted_rows(interpolated_df, "year", RATE, "interpolated") == [
        (2000, "1.000000", False),
        (2001, "1.333333", True),
        (2002, "1.666667", True),
        (2003, "2.000000", False),
        (2008, "9.000000", False),
    ]


def test_top_list_turnover_reports_exit_and_entry_after_revision(spark):
    initial_rows = [fact(1, f"E{i:02}", 2024, 60 - i) for i in range(1, 52)]
    revised_rows = [fact(2, "E03", 2024, 1), fact(3, "E04", 2024, None)]
    assert collect_sorted_rows(
        dashboard.compute_top_list_turnover(
            make_facts_df(spark, initial_rows + revised_rows)
        )
    ) == [
        (month(2), "E03", "left", 3),
        (month(2), "E51", "entered", 50),
    ]


def test_new_year_replaces_previous_top_list(spark):
    rows = [
        fact(1, "Stays", 2023, 5),
        fact(2, "Guest", 2023, 9),
        fact(3, "Stays", 2024, 5),
    ]
    rows.append(fact(1, "Unrated", 2024, None))
    assert collect_sorted_rows(
        dashboard.compute_top_list_turnover(make_facts_df(spark, rows))
    ) == [
        (month(2), "Guest", "entered", 1),
        (month(3), "Guest", "left", 1),
    ]


def test_variance_components_sum_to_total(spark):
    countries = [
        ("XAA", "A", "North", None),
        ("XAB", "B", "North", None),
        ("XAC", "C", None, None),
    ]
    rates = [("XAA", 1), ("XAA", 3), ("XAB", 8), ("XAC", 12)]
    facts_df = make_facts_df(
        spark, [fact(1, f"E{rate}", 2024, rate, code) for code, rate in rates]
    )
    current_df = get_current_rates_with_codes(facts_df)
    variance_df = trends.decompose_variance(
        current_df, make_df(spark, "countries", countries)
    )
    assert collect_sorted_rows(variance_df) == [
        pytest.approx((2024, 4, 18.5, 12, 6, 0.5))
    ]


def test_deduplicates_misspelt_and_renamed_area(spark):
    rows = [fact(1, "OLD  town", 1999, 7), fact(1, "Other", 1999, 3)]
    for load, name in ((2, "Old Town"), (3, "New Town")):
        rows += [fact(load, name, year, year % 10) for year in range(2000, 2005)]
    assert collect_sorted_rows(
        entities.unify_area_rates(make_facts_df(spark, rows)).filter("year <= 2000")
    ) == [
        ("New Town", 1999, "7.000000", month(1), "OLD  town", 1),
        ("New Town", 2000, "0.000000", month(3), "New Town", 2),
        ("Other", 1999, "3.000000", month(1), "Other", 1),
    ]


def test_glitch_requires_valid_previous_and_next_rates(spark):
    rates_by_entity = {
        "A": [5, 50, None, 5],
        "B": [5, 50, 50, 5],
        "C": [50, 5, 1, 5],
        "D": [0, 1, 0],
    }
    rows = [
        fact(load, entity, 2020, rate)
        for entity, rates in rates_by_entity.items()
        for load, rate in enumerate(rates, 1)
    ]
    actual = collect_sorted_rows(
        quality.find_glitches(make_facts_df(spark, rows)),
        "entity",
        "load_date",
        "corrected_on",
    )
    assert actual == [("A", month(2), month(4)), ("C", month(3), month(4))]


def test_absences_count_only_existing_loads(spark):
    loads_by_entity = {"Steady": [1, 2, 4, 5, 6], "Late": [5, 6], "Fickle": [1, 5]}
    rows = [
        fact(load, entity, 2020, 1)
        for entity in loads_by_entity
        for load in loads_by_entity[entity]
    ]
    assert collect_sorted_rows(entities.find_absences(make_facts_df(spark, rows))) == [
        ("Fickle", month(1), month(5), 2, 1),
        ("Fickle", month(5), None, 1, 1),
    ]


def test_ranking_stability_for_unchanged_reversed_and_tied_ranks(spark):
    rates_by_year = {
        2020: [1, 2, 3],
        2021: [2, 5, 90],
        2022: [3, 2, 1],
        2023: [4, 4, 4],
    }
    rows = [
        fact(1, f"E{i}", year, rate)
        for year in rates_by_year
        for i, rate in enumerate(rates_by_year[year])
    ]
    assert collect_sorted_rows(
        trends.compute_ranking_stability(get_current_rates(make_facts_df(spark, rows)))
    ) == [
        (2021, 3, pytest.approx(1), 1, 1),
        (2022, 3, pytest.approx(-1), 1, 0),
        (2023, 3, None, 1, 1),
    ]

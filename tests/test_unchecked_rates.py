"""Test queries on an unconstrained table whose rates exceed the declared decimal precision."""

from __future__ import annotations

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratehouse.query_list import QUERIES
from ratehouse.schemas import RATE
from tests.compare import collect_sorted_rows
from tests.made_up import make_arrow_table, fact


@pytest.fixture
def tables(tmp_path) -> str:
    # Synthetic data: the file schema declares precision 10, but two rates have 11 digits.
    entities = "AABB"
    rates = ["9999", "10372.5", "-10000.5", "1.5"]
    table = make_arrow_table(
        "ods_unkeyed", [fact(1, entity, 2020, None) for entity in entities]
    )
    wide_rates = pa.array([Decimal(rate) for rate in rates], pa.decimal128(11, 6))
    table = table.set_column(
        table.column_names.index(RATE), RATE, wide_rates.view(pa.decimal128(10, 6))
    )
    pq.write_table(table, tmp_path / "ods_unkeyed.parquet")
    return str(tmp_path)


def test_rate_exceeding_precision_breaks_ties_normally(spark, tables):
    latest_df = QUERIES["latest_rates_unkeyed"](spark, tables)
    assert collect_sorted_rows(latest_df, "entity", RATE, "tied_rows") == [
        ("A", "10372.500000", 2),
        ("B", "1.500000", 2),
    ]


def test_reports_overflows_for_rate_exceeding_precision(spark, tables):
    assert collect_sorted_rows(QUERIES["mart_overflow_check"](spark, tables)) == [
        ("A", 2020, "diff_from_global_avg", "5185.50"),
        ("A", 2020, "global_avg_year", "5187.00"),
        ("B", 2020, "diff_from_global_avg", "-5185.50"),
        ("B", 2020, "global_avg_year", "5187.00"),
    ]


def test_migration_preserves_rate_exceeding_precision(spark, tables):
    migrated_df = QUERIES["migrate_unkeyed_ods"](spark, tables)
    assert collect_sorted_rows(migrated_df, "entity", RATE, "source_rows") == [
        ("A", "10372.500000", 2),
        ("B", "1.500000", 2),
    ]


def test_reports_year_over_year_change_overflowing_declared_type(spark, tmp_path):
    # Synthetic data: a sentinel value with a misplaced decimal point, between two other sentinels.
    rates = {2020: "-999", 2021: "99990", 2022: "-999"}
    table = make_arrow_table(
        "ods_unkeyed", [fact(1, "A", year, None) for year in rates]
    )
    wide_rates = pa.array(
        [Decimal(rate) for rate in rates.values()], pa.decimal128(11, 6)
    )
    table = table.set_column(
        table.column_names.index(RATE), RATE, wide_rates.view(pa.decimal128(10, 6))
    )
    pq.write_table(table, tmp_path / "ods_unkeyed.parquet")
    assert collect_sorted_rows(
        QUERIES["mart_overflow_check"](spark, str(tmp_path))
    ) == [
        ("A", 2021, "global_avg_year", "99990.00"),
        ("A", 2021, "year_over_year_change", "100989.00"),
        ("A", 2022, "prev_year_rate", "99990.00"),
        ("A", 2022, "year_over_year_change", "-100989.00"),
    ]

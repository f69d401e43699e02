"""Tests for landing, strict and lenient loads, migration and JDBC configuration."""

from __future__ import annotations

import math
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ratehouse.plans import fact_load, landing, lenient_load, mart, migration
from ratehouse.schemas import RATE
from ratehouse.sources import jdbc
from ratehouse.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.made_up import make_csv_file_rows, fact, make_df, month


def raw(spark, *rows):
    return make_df(
        spark, "raw_rates", [(str(month(load)), *rest) for load, *rest in rows]
    )


def read_fact_rows(warehouse):
    return [
        (load_date.month, entity, rate)
        for load_date, entity, rate in collect_sorted_rows(
            warehouse.fact.read(), "load_date", "entity", RATE
        )
    ]


def test_landing_writes_gzip_parquet_rejected_lines_and_reports(spark, warehouse):
    lines = make_csv_file_rows(
        1, "A,XAA,2020,1.5", "A,XAA,2021,2", '"B, C",,2021,7.125', "A,XAA,n/a,1"
    )
    assert landing.land(warehouse, make_df(spark, "csv_lines", lines), month(1)) == 3

    files = list(
        Path(warehouse.root, "raw/unemployment/load_date=2025-01-01").rglob("*.parquet")
    )
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"GZIP"}
    assert collect_sorted_rows(warehouse.rejected_lines.read()) == [
        (1, 5, month(1), "year", "A,XAA,n/a,1")
    ]
    profiles_df = landing.landing_profiles_dataset(warehouse).read()
    assert collect_sorted_rows(profiles_df) == [
        ("2025-01-01", 3, 2, 2020, 2021, "3.54")
    ]
    report_df = landing.latest_year_reports_dataset(warehouse).read()
    assert collect_sorted_rows(report_df, "report_line", "entity", RATE) == [
        (1, "B, C", "7.13"),
        (2, "A", "2.00"),
    ]


def test_backlog_is_landed_and_reported_per_date(spark, warehouse):
    lines = make_csv_file_rows(1, "A,,2020,1", "B,,2020,2") + make_csv_file_rows(
        2, "A,,2020,3", "A,,2021,", file_id=2
    )
    dates = [month(1), month(2), month(3)]
    assert landing.land_dates(warehouse, make_df(spark, "csv_lines", lines), dates) == 4
    reports_df = landing.latest_year_reports_dataset(warehouse).read()
    assert collect_sorted_rows(reports_df) == [
        ("2025-01-01", 1, "B", 2020, "2.00"),
        ("2025-01-01", 2, "A", 2020, "1.00"),
        ("2025-02-01", 1, "A", 2021, None),
    ]


def test_landing_rerun_overwrites_only_its_partition(spark, warehouse, stop_at_publish):
    def read_landed_entities():
        parquet_rows = collect_sorted_rows(
            spark.read.parquet(warehouse.raw.folder.path), "entity"
        )
        assert collect_sorted_rows(warehouse.raw.read(), "entity") == parquet_rows
        return parquet_rows

    first_df = make_df(
        spark,
        "csv_lines",
        make_csv_file_rows(1, "A,XAA,1,1", "?") + make_csv_file_rows(2, "B,XAA,1,1"),
    )
    second_df = make_df(
        spark, "csv_lines", make_csv_file_rows(1, "C,XAB,1,1", "D,xab,1,1")
    )
    landing.land(warehouse, first_df, month(1))
    landing.land(warehouse, first_df, month(2))
    stop_at_publish("raw/unemployment")
    with pytest.raises(InterruptedError):
        landing.land(warehouse, second_df, month(1))
    assert read_landed_entities() == [("A",), ("B",)]

    landing.land(warehouse, second_df, month(1), codes="XAB~XAC")
    assert read_landed_entities() == [("B",), ("C",)]
    assert collect_sorted_rows(warehouse.rejected_lines.read()) == []


def test_load_overwrites_valid_dates_and_reports_rejection_reasons(spark, warehouse):
    warehouse.fact.write(
        make_df(spark, "ods_rates", [fact(n, "Old", 2020, n) for n in (1, 2, 3, 4)])
    )
    raw_df = raw(
        spark,
        (1, "New", None, 2020, 1.0000005),
        (1, None, None, None, math.nan),
        (2, "A", None, 2020, 1.0),
        (2, "A", None, 2020, math.inf),
        (3, "No year", None, None, 1.0),
    )
    results = fact_load.load(warehouse, raw_df)

    assert [
        (result.source_rows, result.inserted_rows, result.faults) for result in results
    ] == [
        (2, 1, {}),
        (2, 0, {"duplicate_key": 2, "rate_range": 1}),
        (1, 0, {}),
    ]
    expected = [(1, "New", "1.000001"), (2, "Old", "2.000000"), (4, "Old", "4.000000")]
    assert read_fact_rows(warehouse) == expected
    assert warehouse.fact.read([month(1)]).first().created_at > datetime(2025, 5, 1)
    assert collect_sorted_rows(
        fact_load.entity_statistics_dataset(warehouse).read()
    ) == [(month(1), "New", 1, 2020, 2020, "1.00")]
    fact_load.load(warehouse, raw_df)
    assert read_fact_rows(warehouse) == expected


def test_rows_changed_after_validation_are_not_published(spark, warehouse, monkeypatch):
    row = (1, "A", None, 2020, 1.0)
    results = fact_load.judge(raw(spark, row))
    monkeypatch.setattr(fact_load, "judge", lambda _: results)
    with pytest.raises(fact_load.SourceChangedError):
        fact_load.load(warehouse, raw(spark, row, row))
    assert read_fact_rows(warehouse) == []


def test_duplicate_key_check_has_no_false_positives(spark):
    years = [-(2**31), -65, -64, -1, 0, 63, 64, 127, 1960, 2024, 2**31 - 1]
    valid_rows = [
        (1, name, None, year, 1.0)
        for name in ("A", "A ")
        for year in [*years, None, None]
    ]
    duplicate_rows = [
        (2, "A", None, year, 1.0) for year in (-1, -1, -1, 63, 2024, 2024)
    ]
    null_entity_rows = [(3, None, None, 2024, 1.0)] * 2
    results = fact_load.judge(
        raw(spark, *valid_rows, *duplicate_rows, *null_entity_rows).repartition(3)
    )
    assert [result.faults for result in results] == [
        {},
        {"duplicate_key": 5},
        {"entity_null": 2},
    ]


def test_invalid_dates_share_one_result_and_partition_without_losing_rows(
    spark, warehouse
):
    invalid_dates = ["x" * 300, "", *(f"day {i}" for i in range(50))]
    raw_df = make_df(
        spark,
        "raw_rates",
        [(load_date, "A", None, 2020, 1.0) for load_date in invalid_dates],
    )
    [result] = fact_load.load(warehouse, raw_df)
    [counts] = lenient_load.load_with_quarantine(warehouse, raw_df)
    landing.extract_codes(warehouse, raw_df, None)
    assert result.faults == {"date_invalid": 52} and counts.quarantined == 52
    assert (
        warehouse.raw.partitions()
        == warehouse.rejected_rows.partitions()
        == ["invalid"]
    )
    for dataset in (
        fact_load.journal(warehouse),
        warehouse.rejected_rows,
        warehouse.raw,
    ):
        assert collect_sorted_rows(dataset.read(), "load_date") == collect_sorted_rows(
            raw_df, "load_date"
        )


def test_loading_unlanded_date_preserves_existing_rows(spark, warehouse):
    warehouse.fact.write(make_df(spark, "ods_rates", [fact(1, "Old", 2020, 1)]))
    assert not fact_load.load_landed_date(warehouse, month(1)).accepted
    assert read_fact_rows(warehouse) == [(1, "Old", "1.000000")]


def test_waiting_date_is_loaded_after_landing_succeeds(spark, warehouse):
    raw_df = raw(spark, (1, "A", None, 2020, 1.0))
    attempts = [
        (1, month(1), 1, "success", None, None),
        (2, month(1), 1, "failed", None, None),
    ]

    def attempt_load():
        runs_df = make_df(spark, "landing_runs", attempts)
        return collect_sorted_rows(
            fact_load.load_when_landed(warehouse, raw_df, runs_df)
        )

    assert attempt_load() == [("2025-01-01", "waiting", 1, 0)]
    attempts.append((3, month(1), 2, "success", None, None))
    assert attempt_load() == [("2025-01-01", "loaded", 1, 1)]


def test_withdraw_is_idempotent(spark, warehouse):
    facts = [fact(1, "A", 2020, 1), fact(2, "A", 2020, 2), fact(2, "B", 2020, 3)]
    warehouse.fact.write(make_df(spark, "ods_rates", facts))
    assert collect_sorted_rows(fact_load.withdraw(warehouse, month(2))) == [
        ("A", 2020, "2.000000", "1.000000", month(1)),
        ("B", 2020, "3.000000", None, None),
    ]
    assert collect_sorted_rows(fact_load.withdraw(warehouse, month(2))) == []
    assert read_fact_rows(warehouse) == [(1, "A", "1.000000")]


def test_lenient_load_accounts_for_every_row_and_can_be_rerun(spark, warehouse):
    raw_df = raw(
        spark,
        *((1, "Same", None, 2020, rate) for rate in (1.0, 1.0000001, 1.0)),
        *((1, "Torn", None, 2020, rate) for rate in (1.0, None)),
        *((1, "Half", None, 2020, rate) for rate in (2.0, math.inf)),
        (1, "No year", None, None, 1.0),
    )
    [counts] = lenient_load.load_with_quarantine(warehouse, raw_df)
    assert (counts.loaded, counts.merged, counts.dropped, counts.quarantined) == (
        2,
        2,
        1,
        3,
    )
    assert read_fact_rows(warehouse) == [
        (1, "Half", "2.000000"),
        (1, "Same", "1.000000"),
    ]
    assert collect_sorted_rows(
        warehouse.rejected_rows.read(), "entity", "rate", "reason"
    ) == [
        ("Half", math.inf, "rate_range"),
        ("Torn", None, "conflicting_copies"),
        ("Torn", 1.0, "conflicting_copies"),
    ]

    lenient_load.load_with_quarantine(
        warehouse, raw(spark, (1, "Torn", None, 2020, 1.0))
    )
    assert read_fact_rows(warehouse) == [(1, "Torn", "1.000000")]
    assert collect_sorted_rows(warehouse.rejected_rows.read()) == []


def test_migrated_and_null_key_rows_sum_to_input_count(spark, warehouse, odd_tables):
    unkeyed_df = spark.read.parquet(f"{odd_tables}/ods_unkeyed.parquet")
    migrated_count = sum(
        row.source_rows for row in migration.migrate(warehouse, unkeyed_df).collect()
    )
    null_key_count = migration.null_key_rows_dataset(warehouse).read().count()
    assert null_key_count > 0 and migrated_count + null_key_count == unkeyed_df.count()


def test_database_reads_spark_conf_and_hides_credentials(spark, settings):
    assert jdbc.Database.configured(spark) is None
    # The URL and password are dummy values.
    settings(
        {
            jdbc.URL_SETTING: "jdbc:postgresql://db.example/x",
            jdbc.PASSWORD_SETTING: "hush",
        }
    )
    database = jdbc.Database.configured(spark)
    assert database.login == {"password": "hush"}
    assert "hush" not in repr(database)

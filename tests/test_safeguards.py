"""Test write constraints, import validation, held deliveries and archiving."""

from __future__ import annotations

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from ratehouse.equivalent_sql import get_equivalent_sql
from ratehouse.operators.keys import ConstraintViolation
from ratehouse.plans import (
    archive,
    deliveries,
    history_import,
    mart,
    migration,
    queries,
    runs,
)
from ratehouse.schemas import RATE
from ratehouse.sources import dataset
from ratehouse.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import fact, make_df, month


def make_facts_df(spark, *rows):
    return make_df(spark, "ods_rates", rows)


def make_delivery_df(spark, years, rate=1.0):
    return make_df(spark, "raw_rates", [("", "A", None, year, rate) for year in years])


@pytest.mark.parametrize(
    ("entity", "code"), [("A", None), (None, None), ("B" * 256, None), ("B", " " * 11)]
)
@pytest.mark.parametrize("job", [runs.set_up, runs.replay])
def test_history_with_constraint_violation_is_not_published(
    spark, warehouse, job, entity, code
):
    with pytest.raises(ConstraintViolation, match="fact"):
        job(
            warehouse,
            make_facts_df(spark, fact(1, "A", 1, 1), fact(1, entity, 1, 2, code)),
        )
    assert {table.version() for table in warehouse.tables} == {None}


def test_invalid_writes_are_rejected_and_leave_tables_unchanged(spark, warehouse):
    valid_df = make_facts_df(spark, fact(1, "A", 1, 1))
    too_long_df = make_facts_df(spark, fact(2, "B" * 256, 1, 1))
    runs.set_up(warehouse, valid_df)
    before = [collect_sorted_rows(table.read()) for table in warehouse.tables]
    with pytest.raises(ConstraintViolation, match="fact: a text"):
        migration.migrate(warehouse, too_long_df)
    with pytest.raises(ConstraintViolation, match="mart: a text"):
        mart.advance(warehouse.mart, too_long_df)
    with pytest.raises(ConstraintViolation, match="fact: key"):
        warehouse.fact.add(valid_df)
    with pytest.raises(Exception, match="unemployment_rate overflows"):
        warehouse.fact.write(valid_df.withColumn(RATE, lit(math.nan)))
    after = [
        collect_sorted_rows(spark.table(table.name), *table.columns)
        for table in warehouse.tables
    ]
    assert after == before


def test_rejected_import_reports_all_violations_per_row(spark, warehouse):
    rows = [
        ("2025-01-01", "Sound", None, 1, 1.0),
        *[("2025-01-01", "Twice", "far too long", 1, 1.0)] * 2,
        *[("2025-01-01", "No year", None, None, math.inf)] * 2,
        ("soon", "No date", None, 1, None),
    ]
    result = history_import.import_history(warehouse, make_df(spark, "raw_rates", rows))
    assert (result.status, result.source_rows) == ("refused", 6)
    assert list(result.faults.values()) == [2, 2, 2, 3]
    assert dict(
        collect_sorted_rows(
            history_import.invalid_rows_dataset(warehouse).read(), "entity", "faults"
        )
    ) == {
        "Twice": ["repeated_keys", "long_texts"],
        "No year": ["null_keys", "bad_values"],
        "No date": ["bad_values"],
    }
    assert {row.row_count for row in warehouse.inventory().collect()} == {0}


def test_import_writes_nothing_on_overflow_and_resumes_after_interruption(
    spark, warehouse, stop_at_publish
):
    result = history_import.import_history(
        warehouse, make_facts_df(spark, fact(1, "A", 1, "999.995"))
    )
    assert result.status == "mart_overflow"
    assert {row.row_count for row in warehouse.inventory().collect()} == {0}

    valid_df = make_facts_df(spark, fact(1, "A", 1, "999.994999"))
    stop_at_publish("dm/mart")
    with pytest.raises(InterruptedError):
        history_import.import_history(warehouse, valid_df)
    assert history_import.import_history(warehouse, valid_df).status == "published"
    assert {row.row_count for row in warehouse.inventory().collect()} == {1}
    assert collect_sorted_rows(warehouse.fact.read()) == collect_sorted_rows(valid_df)


def test_incomplete_delivery_is_held_until_released(spark, warehouse):
    warehouse.fact.write(
        make_facts_df(spark, *(fact(1, "A", year, 5) for year in range(10)))
    )
    years_per_delivery = [range(8), range(9), [1, 1], [*range(8), None]]
    for delivery_no, years in enumerate(years_per_delivery, 1):
        deliveries.process_delivery(
            warehouse, make_delivery_df(spark, years), month(2), delivery_no
        )
    columns = list(deliveries.DELIVERY_STATUS_COLUMNS)[1:]
    assert collect_sorted_rows(
        deliveries.delivery_status_dataset(warehouse).read(), *columns
    ) == [
        (1, "held", 8, month(1), 10, 2, 0),
        (2, "loaded", 9, month(1), 10, 1, 9),
        (3, "refused", 2, month(2), 9, 8, 9),
        (4, "held", 8, month(2), 9, 1, 9),
    ]
    assert collect_sorted_rows(
        deliveries.held_rows_dataset(warehouse).read().groupBy("reason").count()
    ) == [
        ("lacks 1 of the 9 keys of 2025-02-01", 9),
        ("lacks 2 of the 10 keys of 2025-01-01", 8),
    ]
    deliveries.release_delivery(warehouse, month(2), 4)
    assert collect_sorted_rows(
        warehouse.fact.read().groupBy("load_date").count(), "count"
    ) == [(8,), (10,)]
    with pytest.raises(ValueError, match="not being held"):
        deliveries.release_delivery(warehouse, month(2), 3)


def test_retried_delivery_is_not_used_as_its_own_baseline(
    spark, warehouse, stop_at_publish
):
    stop_at_publish("ods/fact", after=True)
    with pytest.raises(InterruptedError):
        deliveries.process_delivery(
            warehouse, make_delivery_df(spark, range(3)), month(1), 1
        )
    for _ in range(2):
        assert (
            deliveries.process_delivery(
                warehouse, make_delivery_df(spark, range(3)), month(1), 1
            )
            == "loaded"
        )
    actual = collect_sorted_rows(
        deliveries.delivery_status_dataset(warehouse).read(),
        *deliveries.DELIVERY_STATUS_COLUMNS,
    )
    assert actual == [(month(1), 1, "loaded", 3, None, 0, 0, 3)]


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_delivery_statuses_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    valid_deliveries = run_sql(
        get_equivalent_sql("sound_deliveries"), data_dir
    ).to_pylist()
    stored_keys, delivered_keys, expected = {}, {}, []
    for row in pq.read_table(f"{data_dir}/ods_rates.parquet").to_pylist():
        stored_keys.setdefault(row["load_date"], set()).add(
            (row["entity"], row["year"])
        )
    for row in pq.read_table(f"{data_dir}/raw_deliveries.parquet").to_pylist():
        keys = delivered_keys.setdefault((row["load_date"], row["delivery_no"]), [])
        keys += [(row["entity"], row["year"])] if row["year"] is not None else []

    for (load_date, delivery_no), keys in sorted(delivered_keys.items()):
        baseline_date = max(
            (day for day in stored_keys if day <= load_date and stored_keys[day]),
            default=None,
        )
        baseline_keys = stored_keys.get(baseline_date, set())
        missing_count = len(baseline_keys - set(keys))
        status = "held" if 10 * missing_count > len(baseline_keys) else "loaded"
        if {"load_date": load_date, "delivery_no": delivery_no} not in valid_deliveries:
            status = "refused"
        if status == "loaded":
            stored_keys[load_date] = set(keys)
        stored_count = len(stored_keys.get(load_date, ()))
        expected.append(
            (
                load_date,
                delivery_no,
                status,
                len(keys),
                baseline_date,
                len(baseline_keys),
                missing_count,
                stored_count,
            )
        )
    assert (
        collect_sorted_rows(queries.hold_back_short_downloads(spark, data_dir))
        == expected
    )


def test_interrupted_incremental_archiving_matches_single_run(
    spark, warehouse, odd_tables, stop_at_publish, tmp_path
):
    history_df = read_table(spark, odd_tables, "ods_rates")
    archive_path = str(tmp_path / "cold")
    warehouse.fact.write(history_df.filter(col("load_date") < month(5)))
    stop_at_publish("ods/fact")
    with pytest.raises(InterruptedError):
        archive.archive_superseded(warehouse, 3, archive_path)
    assert archive.archive_superseded(warehouse, 3, archive_path) == [month(1)]

    warehouse.fact.write(history_df.filter(col("load_date") == month(5)))
    retained_df = warehouse.fact.read([month(3), month(4), month(5)])
    archive.archive_superseded(warehouse, 3, archive_path)
    assert archive.archive_superseded(warehouse, 3, archive_path) == []
    assert set(retained_df.inputFiles()) < set(warehouse.fact.read().inputFiles())
    assert warehouse.fact.unused_folders() == []
    archived_df = (
        archive.archive_dataset(warehouse, archive_path)
        .read()
        .withColumn("place", lit("archive"))
    )
    combined_df = (
        warehouse.fact.read().withColumn("place", lit("fact")).union(archived_df)
    )
    assert_matches_sql(combined_df, get_equivalent_sql("archive_old_loads"), odd_tables)


def test_unused_files_from_another_process_are_listed_but_not_deleted(
    spark, warehouse, monkeypatch
):
    warehouse.fact.write(make_facts_df(spark, fact(1, "A", 1, 1), fact(2, "A", 1, 2)))
    monkeypatch.setattr(dataset, "_own_batches", set())
    assert archive.archive_superseded(warehouse, whole_loads=1) == [month(1)]
    [unused_dir] = warehouse.unused_folders()
    assert list(Path(unused_dir.removeprefix("file:")).glob("*.parquet"))


def test_missing_key_count_handles_distant_years_duplicates_and_nulls(spark, warehouse):
    stored_keys = [
        ("A", 2020),
        ("A", 2020 - 64),
        ("A", 2047),
        ("A", -1),
        ("B", 2020),
        ("C", 2020),
    ]
    warehouse.fact.write(
        make_df(spark, "ods_rates", [fact(1, *key, 1) for key in stored_keys])
    )
    delivered_keys = [
        ("A", 2020),
        ("A", 2020),
        ("A", -1),
        ("A", None),
        (None, 2020),
        ("B", 2020 + 2**32),
    ]
    rows = [("2025-02-01", entity, "XAA", year, 1.0) for entity, year in delivered_keys]
    deliveries.process_delivery(
        warehouse, make_df(spark, "raw_rates", rows), month(2), 1
    )
    status_df = deliveries.delivery_status_dataset(warehouse).read()
    assert collect_sorted_rows(status_df, "baseline_rows", "missing_rows") == [(6, 4)]

"""Tests for the mart, summary tables and the runs that maintain them, including failure recovery."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from ratehouse.operators.keys import KeyViolation
from ratehouse.plans import audit, fact_load, mart, runs
from ratehouse.schemas import FACT, RATE
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.files import Folder
from ratehouse.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.made_up import make_csv_file_rows, fact, make_df, month


def make_facts_df(spark, *rows):
    return make_df(spark, "ods_rates", rows)


def load_and_update(warehouse, run_month, *rows):
    warehouse.fact.write(make_facts_df(warehouse.spark, *rows))
    mart.update(warehouse, month(run_month))


def get_oldest_files(warehouse):
    files = warehouse.mart.read(warehouse.mart.partitions()[:1]).inputFiles()
    assert files
    return files


def read_top_rates(warehouse):
    top_df = warehouse.spark.table(warehouse.summaries["top"].name)
    return collect_sorted_rows(top_df, "entity", RATE)


def test_update_preserves_id_code_and_creation_time(warehouse):
    load_and_update(
        warehouse, 1, fact(1, "A", 2020, 1, code=None), fact(1, "Gone", 2020, 5)
    )
    before = {row.entity: row for row in warehouse.mart.read().collect()}
    load_and_update(warehouse, 2, fact(1, "A", 2020, 9), fact(1, "New", 2020, 2))
    after = {row.entity: row for row in warehouse.mart.read().collect()}

    old, new = before["A"], after["A"]
    assert (new.record_id, new.code, new.created_at) == (
        old.record_id,
        None,
        old.created_at,
    )
    assert (new.unemployment_rate, new.rank_by_year, new.dm_refresh_date) == (
        9,
        1,
        month(2),
    )
    assert new.updated_at > old.updated_at
    assert after["Gone"] == before["Gone"]
    assert len({row.record_id for row in after.values()}) == 3
    assert collect_sorted_rows(mart.current_rows(warehouse.mart), "entity") == [
        ("A",),
        ("New",),
    ]


def test_update_cleans_up_scratch_tables(warehouse, monkeypatch):
    temp_folders = []
    original_make_temporary = Folder.make_temporary

    def make_temporary_spy(parent, prefix):
        temp_folders.append(original_make_temporary(parent, prefix))
        return temp_folders[-1]

    monkeypatch.setattr(Folder, "make_temporary", make_temporary_spy)
    load_and_update(warehouse, 1, fact(1, "A", 2020, 1))
    assert temp_folders and not any(
        Path(folder.path.removeprefix("file:")).exists() for folder in temp_folders
    )


def test_withdrawn_load_can_be_reapplied_without_duplicates(spark, warehouse):
    for load in (1, 2):
        load_and_update(warehouse, load, fact(load, "A", 2020, load))
    fact_load.withdraw(warehouse, month(2))
    mart.update(warehouse, month(3))
    assert collect_sorted_rows(mart.current_rows(warehouse.mart), RATE) == [
        ("1.000000",)
    ]

    mart.advance(warehouse.mart, make_facts_df(spark, fact(2, "A", 2020, 5)), month(4))
    assert collect_sorted_rows(warehouse.mart.read(), RATE, "dm_refresh_date") == [
        ("1.000000", month(3)),
        ("5.000000", month(4)),
    ]


def test_current_rates_are_read_from_mart_unless_stale(spark, warehouse):
    def read_layers_and_rates():
        rates_df = mart.read_current_rates(spark, warehouse.root)
        layers = {Path(file).parents[3].name for file in rates_df.inputFiles()}
        return layers, collect_sorted_rows(rates_df, RATE)

    load_and_update(warehouse, 1, fact(1, "A", 2020, 1))
    assert read_layers_and_rates() == ({"dm"}, [("1.000000",)])
    warehouse.fact.write(make_facts_df(spark, fact(2, "A", 2020, 2)))
    assert read_layers_and_rates() == ({"ods"}, [("2.000000",)])


def test_audit_detects_writes_that_bypassed_validation(spark, warehouse):
    duplicate_rows = [fact(1, "A", 2020, 1)] * 2
    unvalidated_dataset = Dataset(
        spark, warehouse.fact.folder.path, FACT.columns, FACT.partition_by
    )
    unvalidated_dataset.write(
        make_facts_df(spark, *duplicate_rows, fact(1, "B", 2020, None, code="X" * 11))
    )
    assert collect_sorted_rows(audit.run_audit(warehouse).filter("faults > 0")) == [
        ("fact", "key", 1),
        ("fact", "text_length", 1),
        ("mart", "up_to_date", 1),
    ]


def test_setup_declares_lengths_defaults_and_comment_and_keeps_data(spark, warehouse):
    runs.set_up(warehouse)
    assert {row.row_count for row in warehouse.inventory().collect()} == {0}
    ddl = spark.sql(f"SHOW CREATE TABLE {warehouse.mart.name}").first()[0]
    fragments = (
        "entity VARCHAR(255)",
        "updated_at TIMESTAMP_NTZ DEFAULT",
        "COMMENT 'Unemployment",
    )
    for fragment in fragments:
        assert fragment in ddl

    runs.set_up(warehouse, make_facts_df(spark, fact(1, "A", 2020, 1)))
    versions = [table.version() for table in warehouse.tables]
    runs.set_up(warehouse, make_facts_df(spark, fact(2, "B", 2020, 2)))
    assert [table.version() for table in warehouse.tables] == versions
    assert {row.row_count for row in warehouse.inventory().collect()} == {1}


@pytest.mark.parametrize("stage", ["ods/fact", "dm/mart", "dm/trends"])
def test_monthly_load_can_be_restarted_after_any_stage(
    spark, warehouse, stop_at_publish, stage
):
    load_and_update(warehouse, 1, fact(1, "A", 2020, 1), fact(1, "B", 2020, 3))
    lines_df = make_df(spark, "csv_lines", make_csv_file_rows(2, "A,XAA,2020,2"))
    stop_at_publish(stage, after=True)
    with pytest.raises(InterruptedError):
        runs.run_monthly_load(warehouse, lines_df, month(2))

    assert runs.run_monthly_load(warehouse, lines_df, month(2)).accepted
    assert (
        spark.table(warehouse.fact.name).count()
        == spark.table(warehouse.mart.name).count()
        == 3
    )
    assert read_top_rates(warehouse) == [("A", "2.000000"), ("B", "3.000000")]


def test_rejected_month_stays_in_raw_layer_and_leaves_tables_unchanged(
    spark, warehouse
):
    lines_df = make_df(
        spark, "csv_lines", make_csv_file_rows(2, "A,XAA,2020,2", "A,XAA,2020,2")
    )
    assert runs.run_monthly_load(warehouse, lines_df, month(2)).faults == {
        "duplicate_key": 2
    }
    assert warehouse.raw.read().count() == 2
    assert {table.version() for table in warehouse.tables} == {None}


def test_replaying_earlier_range_leaves_later_loads_current(spark, warehouse):
    history_df = make_facts_df(
        spark, *(fact(load, "A", 2020, load) for load in (1, 2, 3))
    )
    assert runs.replay(warehouse, history_df, first=month(3)) == [month(3)]
    assert runs.replay(warehouse, history_df, last=month(1)) == [month(1)]
    assert read_top_rates(warehouse) == [("A", "3.000000")]
    assert collect_sorted_rows(warehouse.mart.read(), RATE) == [
        ("1.000000",),
        ("3.000000",),
    ]


def test_new_load_rows_are_inserted_without_upsert_join(warehouse, monkeypatch):
    load_and_update(warehouse, 1, fact(1, "A", 2020, 1), fact(1, "B", 2020, 2))
    upserted_entities = []
    original_upsert = mart.keys.upsert

    def upsert_spy(target_df, source_df, *key, **options):
        upserted_entities.extend(collect_sorted_rows(source_df, "entity"))
        return original_upsert(target_df, source_df, *key, **options)

    monkeypatch.setattr(mart.keys, "upsert", upsert_spy)
    load_and_update(warehouse, 2, fact(2, "A", 2020, 3))
    assert upserted_entities == [("B",)]
    assert collect_sorted_rows(
        warehouse.mart.read(), "entity", "rank_by_year", "dm_refresh_date"
    ) == [
        ("A", 1, month(2)),
        ("A", 2, month(1)),
        ("B", 2, month(2)),
    ]

"""Writing a full history partitioned by load date must not buffer a task's rows in memory."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from ratehouse.operators.keys import KeyViolation
from ratehouse.plans import fact_load
from ratehouse.query_list import QUERIES
from tests.compare import collect_sorted_rows
from tests.made_up import fact, make_df, month, write_tables

MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
MANY_DATES = [date(2020 + i // 12, i % 12 + 1, 1) for i in range(34)]
LONG_HISTORY = [
    (day, *fact(1, "A", 2019, rate)[1:]) for rate, day in enumerate(MANY_DATES)
]


def test_write_preserves_file_writer_limit_and_all_dates(spark, warehouse, settings):
    settings({MAX_FILE_WRITERS_CONF: "2"})
    keys = [(load, year) for year in (2020, 2021) for load in range(1, 6)]
    df = make_df(spark, "ods_rates", [fact(load, "A", year, 1) for load, year in keys])
    warehouse.fact.write(df.coalesce(1))
    assert spark.conf.get(MAX_FILE_WRITERS_CONF) == "2"
    expected = sorted((month(load), year) for load, year in keys)
    assert collect_sorted_rows(warehouse.fact.read(), "load_date", "year") == expected


@pytest.fixture
def on_long_history(spark, tmp_path, monkeypatch):
    """Run a query on one file with many load dates.

    Asserts that no write has enough partitions to trigger a sort.
    """
    original_write = DataFrameWriter.parquet

    def checked_write(writer, path, **options):
        if "partitionBy" in options:
            partition_count = (
                writer._df.select(*options["partitionBy"]).distinct().count()
            )
            assert partition_count < int(writer._spark.conf.get(MAX_FILE_WRITERS_CONF))
        original_write(writer, path, **options)

    def run(name: str, **tables: list[tuple]):
        return QUERIES[name](
            spark, write_tables(tmp_path, ods_rates=LONG_HISTORY, **tables)
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", checked_write)
    return run


def test_waiting_dates_preserve_long_history_without_sorting(on_long_history):
    raw_rows = [(str(day), "B", None, 2019, 1.0) for day in MANY_DATES]
    states_df = on_long_history("load_ods_when_landed", raw_rates=raw_rows)
    assert collect_sorted_rows(states_df) == [
        (str(day), "waiting", 1, 1) for day in MANY_DATES
    ]


@pytest.mark.parametrize("open_files", ["0", "3"])
def test_multi_pass_write_stores_listed_and_unlisted_dates_once(
    spark, warehouse, settings, open_files
):
    settings({MAX_FILE_WRITERS_CONF: open_files})
    df = make_df(spark, "ods_rates", [fact(load, "A", 2020, 1) for load in range(1, 7)])
    warehouse.fact.write(df, (month(load) for load in range(3, 8)))
    assert collect_sorted_rows(warehouse.fact.read(), "load_date") == [
        (month(load),) for load in range(1, 7)
    ]
    assert warehouse.fact.partitions() == [str(month(load)) for load in range(1, 8)]


def test_long_history_with_null_load_date_is_rejected_entirely(spark, warehouse):
    df = make_df(spark, "ods_rates", [*LONG_HISTORY, (None, *LONG_HISTORY[0][1:])])
    with pytest.raises(KeyViolation):
        fact_load.write_history(warehouse, df)
    assert warehouse.fact.partitions() == []


def test_withdraw_restores_previous_rate_from_long_history_without_sorting(
    on_long_history,
):
    restored_df = on_long_history("withdraw_load")
    assert collect_sorted_rows(restored_df) == [
        ("A", 2019, "33.000000", "32.000000", MANY_DATES[-2])
    ]


def test_landing_overwrites_its_partition_in_long_history_without_sorting(
    on_long_history,
):
    delivery = [(MANY_DATES[-1], 1, "B", None, 2019, 1.0)]
    facts_df = on_long_history("stream_follow_landings", raw_deliveries=delivery)
    unchanged_rows = [(day, "A") for day in MANY_DATES[:-1]]
    assert collect_sorted_rows(facts_df, "load_date", "entity") == [
        *unchanged_rows,
        (MANY_DATES[-1], "B"),
    ]

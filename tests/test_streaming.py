"""Test streaming jobs with out-of-order batches, late data, interruptions and no new input."""

from __future__ import annotations

from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, md5

from ratehouse.equivalent_sql import get_equivalent_sql
from ratehouse.plans.fact_load import journal
from ratehouse.plans.landing import land
from ratehouse.plans.mart import current_rows
from ratehouse.sources.dataset import AppendOnlyDataset, MergeOnReadDataset
from ratehouse.sources.tables import stream_files
from ratehouse.streaming import (
    fact_load,
    finished_landings,
    landing,
    latest_rates,
    load_profile,
    mart_refresh,
    revision_alerts,
)
from ratehouse.streaming.jobs import JOBS
from ratehouse.streaming.queries import stream_load_profile
from tests.compare import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.made_up import make_arrow_table, make_csv_file_rows, fact, make_df, month


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_to_inbox(inbox: Path, *tables: pa.Table) -> None:
    for table in tables:
        pq.write_table(table, inbox / f"{uuid4().hex}.parquet")


def run(job_name: str, warehouse, inbox: Path | str) -> None:
    job = JOBS[job_name]
    job.run(
        warehouse,
        stream_files(warehouse.spark, str(inbox), job.columns, files_per_batch=1),
    )


def list_data_files(warehouse) -> set[Path]:
    root = Path(warehouse.root)
    return {*root.rglob("*.parquet"), *root.rglob("*.json")}


def test_landing_writes_lines_exactly_once_across_runs(warehouse, odd_tables, inbox):
    lines = pq.read_table(f"{odd_tables}/csv_lines.parquet")
    write_to_inbox(inbox, lines[:500], lines[500:900])
    run("landing", warehouse, inbox)
    write_to_inbox(inbox, lines[900:])
    run("landing", warehouse, inbox)
    files_before = list_data_files(warehouse)
    run("landing", warehouse, inbox)

    assert list_data_files(warehouse) == files_before
    assert all(file.name.endswith(".gz.parquet") for file in files_before)
    file_stats_df = landing.get_file_stats(warehouse)
    assert_matches_sql(file_stats_df, get_equivalent_sql("stream_land_csv"), odd_tables)


def test_fact_load_appends_to_load_date_until_duplicate_key_invalidates_it(
    warehouse, inbox
):
    def ingest_line(load: int, line: str) -> dict[str, object]:
        write_to_inbox(
            inbox, make_arrow_table("csv_lines", make_csv_file_rows(load, line))
        )
        run("landing", warehouse, inbox)
        run("fact_load", warehouse, landing.folder(warehouse, landing.LANDED))
        return dict(collect_sorted_rows(warehouse.fact.read(), "entity", "created_at"))

    ingest_line(2, "Other,XAA,2020,1")
    other_load_files = warehouse.fact.read().inputFiles()
    first = ingest_line(1, "A,XAA,2020,1")
    second = ingest_line(1, "B,XAA,2020,1")
    assert set(second) == {"A", "B", "Other"} and second["A"] == first["A"]
    assert set(ingest_line(1, "A,XAA,2020,1")) == {"Other"}
    assert warehouse.fact.read().inputFiles() == other_load_files


def test_late_arriving_load_supersedes_existing_alert(warehouse, inbox):
    def ingest_rows(*rows: tuple) -> list[tuple]:
        write_to_inbox(inbox, make_arrow_table("ods_rates", rows))
        run("revision_alerts", warehouse, inbox)
        return collect_sorted_rows(
            revision_alerts.read_alerts(warehouse), "previous_load_date", "load_date"
        )

    assert ingest_rows(fact(1, "A", 2020, 3), fact(3, "A", 2020, 5)) == [
        (month(1), month(3))
    ]
    assert ingest_rows(fact(4, "A", 2020, None)) == [(month(1), month(3))]
    assert ingest_rows(fact(2, "A", 2020, 6)) == [(month(1), month(2))]


@pytest.mark.parametrize(
    "stopped_dataset", ["revision_alerts/alerts", "revision_alerts/latest"]
)
def test_in_order_loads_raise_alerts_without_reading_history(
    warehouse, odd_tables, inbox, stop_at_publish, monkeypatch, stopped_dataset
):
    original_read_parts = AppendOnlyDataset.read_parts

    def read_latest_batch_only(dataset, parts):
        assert {part.batch_id for part in parts} == {dataset.version()}
        return original_read_parts(dataset, parts)

    monkeypatch.setattr(AppendOnlyDataset, "read_parts", read_latest_batch_only)
    facts = pq.read_table(f"{odd_tables}/ods_rates.parquet").sort_by("load_date")
    batch_size = len(facts) // 3
    write_to_inbox(inbox, facts[:batch_size])
    run("revision_alerts", warehouse, inbox)
    write_to_inbox(inbox, facts[batch_size:-batch_size])
    stop_at_publish(stopped_dataset, after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run("revision_alerts", warehouse, inbox)
    write_to_inbox(inbox, facts[-batch_size:])
    run("revision_alerts", warehouse, inbox)

    alerts_df = revision_alerts.read_alerts(warehouse)
    assert_matches_sql(
        alerts_df, get_equivalent_sql("stream_revision_alerts"), odd_tables
    )


def test_streams_table_stored_as_parquet_directory(spark, odd_tables, tmp_path):
    facts_df = spark.read.parquet(f"{odd_tables}/ods_rates.parquet")
    facts_df.repartition(3).write.parquet(str(tmp_path / "ods_rates.parquet"))
    profiles_df = stream_load_profile(spark, str(tmp_path))
    assert_matches_sql(
        profiles_df, get_equivalent_sql("stream_load_profile"), odd_tables
    )


def test_fact_table_loads_only_committed_landings(spark, warehouse, stop_at_publish):
    def land_entities(load: int, *entities: str) -> None:
        lines = make_csv_file_rows(
            load, *(f"{entity},XAA,2020,1" for entity in entities)
        )
        land(warehouse, make_df(spark, "csv_lines", lines), month(load))

    def sync_and_get_entities() -> str:
        finished_landings.start_stream(warehouse).awaitTermination()
        return "".join(
            entity for (entity,) in collect_sorted_rows(warehouse.fact.read(), "entity")
        )

    assert sync_and_get_entities() == ""
    land_entities(1, "A", "B")
    assert sync_and_get_entities() == "AB"
    stop_at_publish("raw/unemployment")
    with pytest.raises(InterruptedError):
        land_entities(1, "C")
    assert sync_and_get_entities() == "AB"

    stop_at_publish("raw/unemployment", after=True)
    with pytest.raises(InterruptedError):
        land_entities(2, "Z")
    land_entities(1, "A", "C")
    land_entities(1, "D", "D")
    stop_at_publish("ods/fact", after=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        sync_and_get_entities()
    assert sync_and_get_entities() == "ACZ"
    assert spark.read.parquet(warehouse.raw.folder.path).count() == 3
    rejected_loads_df = journal(warehouse).read().filter("status = 'refused'")
    assert collect_sorted_rows(rejected_loads_df, "reasons") == [("duplicate_key: 2",)]

    files_before = list_data_files(warehouse)
    assert (
        sync_and_get_entities() == "ACZ" and list_data_files(warehouse) == files_before
    )


def test_retrying_interrupted_append_does_not_duplicate_rows(
    spark, warehouse, stop_at_publish
):
    def apply_and_verify_batch(batch_id: int) -> None:
        batch_df = make_df(
            spark, "raw_rates", [("2025-01-01", "A", None, batch_id, 1.0)]
        )
        fact_load.apply_batch(warehouse, batch_df, batch_id)
        assert collect_sorted_rows(spark.table(warehouse.fact.name), "year") == [
            (n,) for n in range(batch_id + 1)
        ]

    apply_and_verify_batch(0)
    apply_and_verify_batch(1)
    stop_at_publish("ods/fact")
    with pytest.raises(InterruptedError):
        apply_and_verify_batch(2)
    apply_and_verify_batch(2)
    apply_and_verify_batch(3)


@pytest.mark.parametrize(
    ("job", "batches", "rewrites", "copies"),
    [
        (fact_load, 20, 2, 2),
        (latest_rates, 20, 4, 2),
        (revision_alerts, 20, 5, 3),
        (mart_refresh, 6, 4, 2),
    ],
)
def test_write_and_space_amplification_stay_bounded(
    spark, warehouse, job, batches, rewrites, copies
):
    written_row_counts: dict[str, int] = {}
    for batch_id in range(batches):
        batch_df = spark.range(
            batch_id * 3000, (batch_id + 1) * 3000, numPartitions=1
        ).select(
            lit(month(1)).alias("load_date"),
            md5(col("id").cast("string")).alias("entity"),
            lit("XAA").alias("code"),
            lit(2020).alias("year"),
            *(
                lit(5).cast("decimal(10,6)").alias(name)
                for name in ("rate", "unemployment_rate")
            ),
        )
        job.apply_batch(warehouse, batch_df, batch_id)
        files = Path(warehouse.root).rglob("*.parquet")
        stored_row_counts = {
            file.name: pq.read_metadata(file).num_rows for file in files
        }
        written_row_counts |= stored_row_counts
    live_row_count = batches * 3000
    assert sum(written_row_counts.values()) <= 1.05 * rewrites * live_row_count
    assert (
        live_row_count
        <= sum(stored_row_counts.values())
        <= 1.05 * copies * live_row_count
    )


def test_latest_rates_does_not_sort_or_aggregate_before_shuffle(
    spark, warehouse, monkeypatch
):
    changes = []
    monkeypatch.setattr(
        MergeOnReadDataset, "change", lambda _, df, **kwargs: changes.append(df)
    )
    batch_df = make_df(
        spark, "ods_rates", [fact(load, "A", 2020, load) for load in (1, 2)]
    )
    latest_rates.apply_batch(warehouse, batch_df, 0)
    _, scan_stage = get_physical_plan(*changes).split("Exchange ")
    assert "Sort" not in scan_stage and "Aggregate" not in scan_stage

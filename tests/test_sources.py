"""Test datasets, catalog registration, scratch tables and CSV reading."""

from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from ratehouse.plans.warehouse import Warehouse, scratch_warehouse
from ratehouse.session import object_store_settings
from ratehouse.sources import scratch
from ratehouse.sources.csv_files import read_csv_lines
from ratehouse.sources.dataset import AppendOnlyDataset, ConcurrentWriteError, Dataset
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.made_up import fact, make_df, month

COLUMNS = {"part": "STRING", "value": "INT"}


def sample(spark, *rows):
    return spark.createDataFrame(rows, "part string, value int").coalesce(1)


def uri_to_path(uri: str) -> Path:
    return Path("/" + uri.removeprefix("file:").lstrip("/"))


def test_write_overwrites_only_target_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    dataset = Dataset(spark, str(tmp_path), COLUMNS, "part")
    assert collect_sorted_rows(dataset.read()) == []
    dataset.write(sample(spark, ("a", 1), ("b", 1), ("c", 1)))
    snapshot_df = dataset.read()
    dataset.write(sample(spark, ("a", 2)), partitions=["b"], source="second")

    assert collect_sorted_rows(dataset.read()) == [("a", 2), ("c", 1)]
    assert collect_sorted_rows(dataset.read(["b", "c"])) == [("c", 1)]
    assert collect_sorted_rows(snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]
    assert dataset.notes() == {"source": "second"}
    assert [uri_to_path(path).parent.name for path in dataset.unused_folders()] == [
        "part=a",
        "part=b",
    ]


def test_unpublished_batch_is_not_visible_to_readers(spark, tmp_path):
    dataset = AppendOnlyDataset(spark, str(tmp_path), COLUMNS, "part")
    dataset.write(sample(spark, ("a", 1)))
    dataset.new_batch().write(sample(spark, ("a", 2)))
    dataset.write(sample(spark, ("a", 3)))
    assert collect_sorted_rows(dataset.read()) == [("a", 1), ("a", 3)]


def test_publish_fails_after_concurrent_write(spark, tmp_path):
    dataset = Dataset(spark, str(tmp_path), COLUMNS, "part")
    stale_batch = dataset.new_batch()
    stale_batch.write(sample(spark, ("a", 1)))
    dataset.write(sample(spark, ("a", 2)))
    with pytest.raises(ConcurrentWriteError):
        dataset.publish(stale_batch)
    assert collect_sorted_rows(dataset.read()) == [("a", 2)]


def test_partition_values_support_arbitrary_strings(spark, tmp_path):
    partition_values = [
        "",
        " a",
        "a/b",
        "a=b",
        "%41",
        "*",
        "{1}",
        "007",
        "batch=1",
        "a+b",
    ]
    dataset = Dataset(spark, str(tmp_path / "with blank"), COLUMNS, "part")
    dataset.write(sample(spark, *((value, 1) for value in partition_values)))
    assert collect_sorted_rows(dataset.read(), "part") == sorted(
        (value,) for value in partition_values
    )
    dataset.clear(partition_values)
    assert collect_sorted_rows(dataset.read()) == []


def test_catalog_stays_in_sync_with_dataset_and_can_be_restored(spark, warehouse):
    table = warehouse.fact
    table.write(
        make_df(spark, "ods_rates", [fact(load, "A", 2020, 1) for load in (1, 2, 3)])
    )
    assert spark.table(table.name).count() == 3
    table.write(make_df(spark, "ods_rates", [fact(2, "B", 2020, 1)]), [month(3)])
    expected = [(month(1), "A"), (month(2), "B")]
    assert (
        collect_sorted_rows(spark.table(table.name), "load_date", "entity") == expected
    )

    spark.sql(f"DROP NAMESPACE {table.namespace} CASCADE")
    Warehouse(
        spark, warehouse.root, namespace_prefix=warehouse.namespace_prefix
    ).fact.register()
    assert (
        collect_sorted_rows(spark.table(table.name), "load_date", "entity") == expected
    )


def test_register_rejects_table_owned_by_another_warehouse(spark, warehouse, tmp_path):
    warehouse.fact.register()
    other_warehouse = Warehouse(
        spark, str(tmp_path / "other"), namespace_prefix=warehouse.namespace_prefix
    )
    with pytest.raises(ValueError, match="another"):
        other_warehouse.fact.register()


def test_scratch_warehouse_is_dropped_from_catalog_but_stays_readable(spark):
    with scratch_warehouse(spark) as warehouse:
        warehouse.fact.write(make_df(spark, "ods_rates", [fact(1, "A", 2020, 1)]))
    assert not spark.catalog.databaseExists(warehouse.fact.namespace)
    assert warehouse.fact.read().count() == 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        scratch_file = uri_to_path(scratch.materialize(spark.range(3)).inputFiles()[0])
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert scratch_file.exists() and scratch_file.is_relative_to(
            uri_to_path(checkpoint_dir)
        )
    assert not scratch_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("size, is_broadcast", [(10, True), (11, False)])
def test_broadcast_if_small_respects_row_limit(spark, settings, size, is_broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = spark.range(100).join(
        scratch.broadcast_if_small(spark.range(size), max_rows=10), "id"
    )
    assert len(joined_df.collect()) == size
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_lines_are_numbered_per_file_across_splits(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "2k",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    input_lines = [
        f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 1501)
    ]
    (tmp_path / "a.csv").write_text("\n".join(input_lines) + "\n")
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress("h\r\n\u042f\r\n".encode()))

    lines_df = read_csv_lines(spark, str(tmp_path), month(1)).filter(
        col("load_date") == month(1)
    )
    assert collect_sorted_rows(lines_df, "file_id", "line_no", "line_text") == [
        *((1, line_no, text) for line_no, text in enumerate(input_lines, 1)),
        (2, 1, "h"),
        (2, 2, "\u042f"),
    ]


def test_tls_is_disabled_only_for_http_endpoint():
    ssl_config_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("http://store.example:9000")[ssl_config_key] == "false"
    assert object_store_settings("store.example")[ssl_config_key] == "true"

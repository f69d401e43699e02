"""Migrate a fact table created without constraints to the keyed schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import timestamp_ntz_literal
from ratehouse.functions.rates import descending_rate_key
from ratehouse.operators.keys import first_by, has_null_key
from ratehouse.operators.versions import repartition_by_entity
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import FACT, RATE, select_columns
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.scratch import materialize, scratch_scope


def null_key_rows_dataset(warehouse: Warehouse) -> Dataset:
    """Return the last migration's quarantine dataset: rows with a null load date, entity or year."""
    return warehouse.dataset("quarantine/migration", FACT.columns, partition_by=None)


def deduplicated_keys_dataset(warehouse: Warehouse) -> Dataset:
    """Return the dataset of duplicate keys found by migrations, with ``source_rows`` counts."""
    columns = {**select_columns(FACT.columns, *FACT.key), "source_rows": "BIGINT"}
    return warehouse.dataset("reports/migration", columns)


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the most recently inserted row per key, breaking ties by highest rate, then lowest code.

    Nulls sort last in each comparison. ``source_rows`` is the number of input rows with that key.
    """
    created_at_desc = timestamp_ntz_literal(datetime(1970, 1, 1)) - col("created_at")
    sort_keys = created_at_desc, descending_rate_key(col(RATE)), col("code")
    latest_record = first_by(struct("code", RATE, "created_at"), *sort_keys)
    return (
        df.groupBy(*FACT.key)
        .agg(latest_record.alias("winner"), count("*").alias("source_rows"))
        .select(*FACT.key, "winner.*", "source_rows")
    )


@scratch_scope()
def migrate(warehouse: Warehouse, unkeyed: DataFrame) -> DataFrame:
    """Deduplicate ``unkeyed`` into the fact table, overwriting the matching load dates.

    The source is not modified. Returns the stored rows for the migrated dates, with each key's
    ``source_rows`` count. A string that is too long for the fact table raises
    ``ConstraintViolation`` before anything is published.
    """
    is_null_key = has_null_key(FACT.key)
    deduplicated_df = materialize(deduplicate_by_key(unkeyed.filter(~is_null_key)))
    batch = warehouse.fact.draft(repartition_by_entity(deduplicated_df))
    dates = batch.partitions()
    duplicates_dataset = deduplicated_keys_dataset(warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: null_key_rows_dataset(warehouse).write(unkeyed.filter(is_null_key)),
        lambda: duplicates_dataset.write(
            deduplicated_df.filter(col("source_rows") > 1), dates
        ),
    )
    warehouse.fact.publish(batch)
    return (
        warehouse.fact.read(dates)
        .join(duplicates_dataset.read(dates), list(FACT.key), "left")
        .select(*FACT.columns, coalesce("source_rows", lit(1)).alias("source_rows"))
    )

"""Predefined queries that run the batch jobs against a directory of input tables.

Each query runs in its own scratch warehouse and returns the job's output, read back from storage.
"""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from ratehouse.concurrency import run_concurrently
from ratehouse.operators import csv_records
from ratehouse.operators.versions import (
    get_current_rates_with_codes,
    collect_load_dates,
)
from ratehouse.plans import (
    analyses,
    archive,
    deliveries,
    fact_load,
    header_landing,
    history_import,
    landing,
    lenient_load,
    mart,
    migration,
    runs,
)
from ratehouse.plans.warehouse import Warehouse, scratch_warehouse
from ratehouse.schemas import CATEGORY, RATE, RATE_TYPE
from ratehouse.sources.jdbc import Database
from ratehouse.sources.scratch import materialize
from ratehouse.sources.tables import read_table

REQUESTED_CODES = "XAA~XAB~XAC~XAD~XAE~XAF~XAG~XAH~XAI~XAJ"
FIRST_RUN = date(2025, 8, 1)
SECOND_RUN = date(2025, 9, 1)

_LINE_COLUMNS = ("file_id", "line_no", "load_date")
_VALUE_COLUMNS = ("entity", "code", "year", "rate")


def _read_stored_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.fact.read().drop("created_at")


def _split_latest_load(facts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    latest_date = max(collect_load_dates(facts_df), default=date.max)
    return facts_df.filter(col("load_date") < latest_date), facts_df.filter(
        col("load_date") == latest_date
    )


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create all tables, populate them from an existing load history and return the inventory."""
    with scratch_warehouse(spark) as warehouse:
        runs.set_up(warehouse, read_table(spark, data_dir, "ods_rates"))
        return warehouse.inventory()


def land_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV lines for every load date and return one row per well-formed line."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    with scratch_warehouse(spark) as warehouse:
        landing.land_dates(warehouse, lines_df, collect_load_dates(lines_df))
        return warehouse.raw.read().withColumns(
            {
                "load_date": col("load_date").cast("date"),
                "year": col("year").cast("int"),
            }
        )


def _land_and_read_by_header(
    warehouse: Warehouse, data_dir: str, mend: bool
) -> DataFrame:
    lines_df = read_table(warehouse.spark, data_dir, "csv_lines")
    header_landing.land_by_header(
        warehouse, lines_df, collect_load_dates(lines_df), mend=mend
    )
    return (
        header_landing.landed_lines_folder(warehouse)
        .read()
        .withColumns(
            {
                "load_date": col("load_date").cast("date"),
                "year": col("year").cast("int"),
            }
        )
    )


def land_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV lines, mapping columns by header name, and return each line's status."""
    with scratch_warehouse(spark) as warehouse:
        landed_df = _land_and_read_by_header(warehouse, data_dir, mend=False)
        lines_df = landed_df.unionByName(
            warehouse.rejected_lines.read(), allowMissingColumns=True
        )
        status = coalesce("reason", lit("landed")).alias("status")
        return lines_df.select(*_LINE_COLUMNS, status, *_VALUE_COLUMNS, "extra_values")


def land_repaired_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV lines by header name, repairing rates where the fix is unambiguous."""
    with scratch_warehouse(spark) as warehouse:
        return _land_and_read_by_header(warehouse, data_dir, mend=True).select(
            *_LINE_COLUMNS, *_VALUE_COLUMNS, "repair"
        )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines and return them with their location and rejection reason."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    with scratch_warehouse(spark) as warehouse:
        warehouse.rejected_lines.write(csv_records.find_malformed_lines(lines_df))
        return warehouse.rejected_lines.read()


def extract_requested_codes(
    spark: SparkSession, data_dir: str, codes: str | None = REQUESTED_CODES
) -> DataFrame:
    """Filter each download to the requested country codes and store the result."""
    with scratch_warehouse(spark) as warehouse:
        landing.extract_codes(
            warehouse, read_table(spark, data_dir, "raw_rates"), codes
        )
        return warehouse.raw.read()


def load_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloads into the existing fact table, rejecting dates that fail validation."""
    history_df, raw_df = (
        read_table(spark, data_dir, name) for name in ("ods_rates", "raw_rates")
    )
    with scratch_warehouse(spark) as warehouse:
        _, validation_results = run_concurrently(
            spark,
            lambda: fact_load.write_history(warehouse, history_df),
            lambda: fact_load.judge(raw_df),
        )
        fact_load.apply_validation_results(warehouse, raw_df, validation_results)
        return _read_stored_facts(warehouse)


def load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloads into an empty fact table; return counts and rejection reasons per date."""
    with scratch_warehouse(spark) as warehouse:
        fact_load.load(warehouse, read_table(spark, data_dir, "raw_rates"))
        return fact_load.journal(warehouse).read().drop("judged_at")


def load_ods_when_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the downloads that landed successfully and return each date's status."""
    with scratch_warehouse(spark) as warehouse:
        fact_load.write_history(warehouse, read_table(spark, data_dir, "ods_rates"))
        return fact_load.load_when_landed(
            warehouse,
            read_table(spark, data_dir, "raw_rates"),
            read_table(spark, data_dir, "landing_runs"),
        )


def load_ods_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all downloads into an empty fact table and quarantine the rest."""
    with scratch_warehouse(spark) as warehouse:
        lenient_load.load_with_quarantine(
            warehouse, read_table(spark, data_dir, "raw_rates")
        )
        return _read_stored_facts(warehouse)


def hold_back_short_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deliveries in order, holding back truncated ones, and return each one's status."""
    deliveries_df = read_table(spark, data_dir, "raw_deliveries")
    with scratch_warehouse(spark) as warehouse:
        fact_load.write_history(warehouse, read_table(spark, data_dir, "ods_rates"))
        for load_date, delivery_no in deliveries.list_deliveries(deliveries_df):
            delivery_df = deliveries_df.filter(
                (col("load_date") == load_date) & (col("delivery_no") == delivery_no)
            )
            deliveries.process_delivery(warehouse, delivery_df, load_date, delivery_no)
        return (
            deliveries.delivery_status_dataset(warehouse)
            .read()
            .select(*deliveries.DELIVERY_STATUS_COLUMNS)
        )


def import_checked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import three histories into separate warehouses; return violation and stored row counts."""

    def import_and_summarize(table_name: str) -> DataFrame:
        with scratch_warehouse(spark) as warehouse:
            result = history_import.import_history(
                warehouse, read_table(spark, data_dir, table_name)
            )
            labels = {"history": table_name, "status": result.status}
            counts = {"source_rows": result.source_rows, **result.faults}
            tables_by_layer = {
                "fact": ["fact"],
                "mart": ["mart"],
                "summary": list(warehouse.summaries),
            }
            return warehouse.inventory().select(
                *(lit(value).alias(column) for column, value in labels.items()),
                *(
                    lit(value).cast("bigint").alias(column)
                    for column, value in counts.items()
                ),
                *(
                    _rows_in(tables).alias(f"{layer}_rows")
                    for layer, tables in tables_by_layer.items()
                ),
            )

    history_tables = ("ods_rates", "ods_unkeyed", "raw_rates")
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(import_and_summarize, name) for name in history_tables)
        ),
    )


def _rows_in(tables: list[str]) -> Column:
    return F.sum(when(col("object_name").isin(tables), col("row_count")))


def archive_old_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded rows from all but the latest loads; return every row with its location."""
    with scratch_warehouse(spark) as warehouse:
        fact_load.write_history(warehouse, read_table(spark, data_dir, "ods_rates"))
        archive.archive_superseded(warehouse)
        archived_df = (
            archive.archive_dataset(warehouse)
            .read()
            .withColumn("place", lit("archive"))
        )
        return warehouse.fact.read().withColumn("place", lit("fact")).union(archived_df)


def withdraw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the latest load and return the fallback version of each of its rates."""
    with scratch_warehouse(spark) as warehouse:
        fact_load.write_history(warehouse, read_table(spark, data_dir, "ods_rates"))
        latest_date = max(
            map(date.fromisoformat, warehouse.fact.partitions()), default=date.max
        )
        return fact_load.withdraw(warehouse, latest_date)


def migrate_unkeyed_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the unconstrained fact table to the keyed schema."""
    with scratch_warehouse(spark) as warehouse:
        return migration.migrate(warehouse, read_table(spark, data_dir, "ods_unkeyed"))


def upsert_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full mart after two monthly runs, one before and one after the latest load."""
    earlier_df, latest_df = _split_latest_load(read_table(spark, data_dir, "ods_rates"))
    with scratch_warehouse(spark) as warehouse:
        mart.advance(warehouse.mart, earlier_df, FIRST_RUN)
        mart.advance(warehouse.mart, latest_df, SECOND_RUN)
        return warehouse.mart.read().drop("created_at", "updated_at")


def rate_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of the distinct versions of each rate and their validity periods."""
    with scratch_warehouse(spark) as warehouse:
        return analyses.rate_versions(
            warehouse, read_table(spark, data_dir, "ods_rates")
        )


def rank_unified_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each area once per year, merging its alternative names and spellings."""
    with scratch_warehouse(spark) as warehouse:
        return analyses.areas(warehouse, read_table(spark, data_dir, "ods_rates"))


def approx_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct entity counts from one stored sketch per load."""
    with scratch_warehouse(spark) as warehouse:
        return analyses.update_entity_counts(
            warehouse, read_table(spark, data_dir, "ods_rates")
        )

"""Backfill an empty warehouse from an external load history as an all-or-nothing import."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count,
    count_if,
    isnull,
    shiftright,
    size,
    spark_partition_id,
    when,
)

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import date_label
from ratehouse.functions.rules import broken_rules
from ratehouse.operators.keys import (
    count_distinct_years,
    has_null_key,
    repeated_keys,
    with_bloom_filter_match,
)
from ratehouse.operators.lookup import lookup_join
from ratehouse.operators.metrics import mart_rows
from ratehouse.operators.versions import get_current_rates, collect_load_dates
from ratehouse.operators.yearly import year_range
from ratehouse.plans import mart, runs, summaries
from ratehouse.plans.fact_load import cast_to_fact_schema
from ratehouse.plans.warehouse import Warehouse
from ratehouse.reports.quality import find_mart_overflows
from ratehouse.schemas import FACT, RATE, RAW_RATES
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

PUBLISHED = "published"
REJECTED = "refused"
MART_OVERFLOW = "mart_overflow"
VIOLATION_TYPES = ("null_keys", "repeated_keys", "long_texts", "bad_values")


@dataclass(frozen=True)
class ImportResult:
    """Outcome of a history import, with the row count for each of the ``VIOLATION_TYPES``."""

    status: str
    source_rows: int
    faults: dict[str, int]


def invalid_rows_dataset(warehouse: Warehouse) -> Dataset:
    """Return the dataset of invalid rows from the last import, with their violations in ``faults``."""
    columns = {**RAW_RATES, "faults": "ARRAY<STRING>"}
    return warehouse.dataset("quarantine/history", columns, partition_by=None)


@scratch_scope()
def import_history(warehouse: Warehouse, history: DataFrame) -> ImportResult:
    """Populate the fact table, mart and summaries from fact or landed rows, if all rows are valid.

    Rows are never dropped, merged or truncated. All five tables are staged and validated before any
    is published. If the warehouse already has facts, they are preserved, and only the tables left
    unpublished by an interrupted import are added.
    """
    raw_df = history.withColumnRenamed(RATE, "rate").withColumn(
        "load_date", col("load_date").cast("string")
    )
    profiles_df = _profile_loads(raw_df)
    total_rows = sum(profile.source_rows for profile in profiles_df.collect())
    violations = _quarantine_invalid_rows(warehouse, raw_df, profiles_df)

    status = REJECTED if any(violations.values()) else PUBLISHED
    if status == PUBLISHED and warehouse.fact.version() is None:
        facts_df = cast_to_fact_schema(
            raw_df, col("created_at") if "created_at" in raw_df.columns else None
        )
        years = year_range(
            profiles_df.selectExpr("explode(array(first_year, last_year)) AS year")
        )
        metrics_df = mart_rows(facts_df, all_years=years)
        latest_df = metrics_df.selectExpr(
            "entity", "year", RATE, "source_load_date AS load_date"
        )
        if find_mart_overflows(get_current_rates(latest_df, years)).isEmpty():
            _populate_tables(
                warehouse, facts_df, collect_load_dates(profiles_df), metrics_df
            )
        else:
            status = MART_OVERFLOW
    runs.set_up(warehouse)
    log.info("history of %d rows %s: %s", total_rows, status, violations)
    return ImportResult(status, total_rows, violations)


def _profile_loads(raw_df: DataFrame) -> DataFrame:
    """Compute each load date's row count, year range and invalid-row flag (``at_fault``) in one scan.

    About one row per entity is shuffled: a group has duplicate keys if it has more rows than distinct
    years. Invalid date strings share one label, so the result is bounded by the number of calendar
    dates and is safe to collect.
    """
    rules = broken_rules()
    is_invalid_date = rules.pop("date_invalid")
    has_violation = reduce(or_, rules.values(), col("year").isNull())
    entity_stats_df = raw_df.groupBy("load_date", "entity", shiftright("year", 6)).agg(
        count("*").alias("source_rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (bool_or(has_violation) | (count("*") > count_distinct_years())).alias(
            "at_fault"
        ),
    )
    profiles_df = entity_stats_df.groupBy(
        date_label(col("load_date")).alias("load_date")
    ).agg(
        F.sum("source_rows").alias("source_rows"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        bool_or(col("at_fault") | is_invalid_date).alias("at_fault"),
    )
    return raw_df.sparkSession.createDataFrame(
        profiles_df.toArrow(), profiles_df.schema
    )


def _quarantine_invalid_rows(
    warehouse: Warehouse, raw_df: DataFrame, profiles_df: DataFrame
) -> dict[str, int]:
    """Overwrite ``invalid_rows_dataset`` and return row counts per violation type. Valid loads are skipped."""
    quarantine = invalid_rows_dataset(warehouse)
    profiles = profiles_df.collect()
    valid_load_dates = [
        profile.load_date for profile in profiles if not profile.at_fault
    ]
    if len(valid_load_dates) == len(profiles):
        quarantine.write(quarantine.read_parts([]))
        return dict.fromkeys(VIOLATION_TYPES, 0)
    quarantine.write(
        _find_invalid_rows(
            raw_df.filter(
                ~col("load_date").isin(valid_load_dates) | isnull("load_date")
            )
        )
    )
    count_exprs = (
        count_if(array_contains("faults", name)).alias(name) for name in VIOLATION_TYPES
    )
    return quarantine.read().agg(*count_exprs).first().asDict()


def _find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    is_null_key = has_null_key(FACT.key)
    rules = broken_rules()
    duplicate_keys_df = materialize(repeated_keys(raw_df, FACT.key))
    is_too_long = rules["entity_length"] | rules["code_length"]
    is_invalid_date = col("load_date").isNotNull() & rules["date_invalid"]
    has_invalid_value = is_invalid_date | rules["year_range"] | rules["rate_range"]
    candidates_df = with_bloom_filter_match(raw_df, duplicate_keys_df, FACT.key).filter(
        col("_may_match") | is_null_key | is_too_long | has_invalid_value
    )
    # Null join keys never match and can be very common, so salt them by input partition to avoid skew.
    salt = when(is_null_key, spark_partition_id()).otherwise(0)
    salted_dfs = (
        df.withColumn("_split", salt) for df in (candidates_df, duplicate_keys_df)
    )
    joined_df = lookup_join(
        *salted_dfs, *FACT.key, "_split", how="left", counted_in="row_count"
    )
    conditions = (
        is_null_key,
        col("row_count").isNotNull(),
        is_too_long,
        has_invalid_value,
    )
    violations = array_compact(array(*map(when, conditions, VIOLATION_TYPES)))
    return joined_df.withColumn("faults", violations).filter(size("faults") > 0)


def _populate_tables(
    warehouse: Warehouse, facts_df: DataFrame, dates: list[str], metrics_df: DataFrame
) -> None:
    fact_batch = warehouse.fact.new_batch()
    _, upsert = run_concurrently(
        warehouse.spark,
        lambda: fact_batch.write(facts_df, dates),
        lambda: mart.stage_upsert(
            warehouse.mart, metrics_df, fact_version=fact_batch.id
        ),
    )
    warehouse.fact.check(fact_batch)
    summary_batches = summaries.draft(
        warehouse, summaries.of_mart(upsert.current_rows())
    )
    warehouse.fact.publish(fact_batch)
    upsert.publish()
    for batch in summary_batches:
        batch.dataset.publish(batch)

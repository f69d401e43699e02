"""Stage 2: load landed rows into the typed fact table, replacing whole load date partitions."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    lit,
    max_by,
    shiftright,
    when,
)

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import (
    INVALID_DATE_LABEL,
    date_label,
    timestamp_ntz_literal,
    utc_now,
)
from ratehouse.functions.rates import stored_rate
from ratehouse.functions.rules import broken_rules
from ratehouse.operators.keys import count_distinct_years, repeated_keys
from ratehouse.operators.versions import (
    get_current_rates,
    collect_load_dates,
    drop_null_rates,
)
from ratehouse.plans.warehouse import Warehouse
from ratehouse.reports import history
from ratehouse.schemas import FACT, RATE, Columns
from ratehouse.sources.dataset import AppendOnlyDataset, Dataset, BatchPartition

log = logging.getLogger(__name__)

DUPLICATE_KEY = "duplicate_key"

JOURNAL_COLUMNS: Columns = {
    "load_date": "STRING",
    "status": "STRING",
    "source_rows": "BIGINT",
    "null_year_rows": "BIGINT",
    "inserted_rows": "BIGINT",
    "reasons": "STRING",
    "judged_at": "TIMESTAMP_NTZ",
}


@dataclass(frozen=True)
class ValidationResult:
    """Result of validating one load date's landed rows for the fact table.

    ``faults`` maps each violated rule to the number of rows that violate it.
    """

    load_date: str
    source_rows: int
    rows_with_year: int
    faults: dict[str, int]

    @property
    def accepted(self) -> bool:
        return not self.faults

    @property
    def inserted_rows(self) -> int:
        return self.rows_with_year if self.accepted else 0

    @property
    def reasons(self) -> str:
        """The violation counts formatted as a single line."""
        return ", ".join(f"{name}: {count}" for name, count in self.faults.items())


class SourceChangedError(RuntimeError):
    """Raised when the landed rows change between validation and insertion."""


def judge(raw_df: DataFrame) -> list[ValidationResult]:
    """Validate each load date in ``raw_df`` against the fact table's rules and key constraint.

    Rows with a null year are dropped on load and do not count as violations. Invalid date strings
    are always rejected and share one result under ``INVALID_DATE_LABEL``. Valid loads are scanned
    once; those with duplicate keys are scanned again to count the affected rows.
    """
    count_rows = sorted(
        _compute_validation_counts(raw_df, date_label(col("load_date"))).collect()
    )
    duplicate_counts = {}
    if dates_with_duplicates := [row.load_date for row in count_rows if row.repeats]:
        candidates_df = raw_df.filter(col("load_date").isin(dates_with_duplicates))
        duplicate_counts = dict(_count_duplicate_key_rows(candidates_df).collect())
    results, rule_names = [], list(broken_rules())
    for row in count_rows:
        counts = {
            **{name: row[name] for name in rule_names},
            DUPLICATE_KEY: duplicate_counts.get(row.load_date),
        }
        violations = {name: count for name, count in counts.items() if count}
        results.append(
            ValidationResult(
                row.load_date, row.source_rows, row.rows_with_year, violations
            )
        )
    return results


def _compute_validation_counts(raw_df: DataFrame, label: Column) -> DataFrame:
    """Count rows and rule violations per load date ``label``, and flag duplicate keys in ``repeats``.

    Each task aggregates an entity's years into a bitmap, so about one row per entity is shuffled
    instead of one per key. A group has duplicate keys if it has more rows than set bits.
    """
    has_year = col("year").isNotNull()
    rules = broken_rules()
    is_invalid_date = rules.pop("date_invalid")
    count_exprs = {
        "source_rows": F.count("*"),
        "rows_with_year": F.count("year"),
        **{
            name: count_if(has_year & is_violated)
            for name, is_violated in rules.items()
        },
    }
    has_duplicates = col("entity").isNotNull() & (
        F.count("year") > count_distinct_years()
    )
    return (
        raw_df.groupBy("load_date", "entity", shiftright("year", 6))
        .agg(
            has_duplicates.alias("repeats"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
        .groupBy(label.alias("load_date"))
        .agg(
            bool_or("repeats").alias("repeats"),
            F.sum(when(is_invalid_date, col("source_rows"))).alias("date_invalid"),
            *(F.sum(name).alias(name) for name in count_exprs),
        )
    )


def _count_duplicate_key_rows(raw_df: DataFrame) -> DataFrame:
    duplicate_keys_df = repeated_keys(raw_df, FACT.key)
    return duplicate_keys_df.groupBy("load_date").agg(
        F.sum("row_count").alias(DUPLICATE_KEY)
    )


def cast_to_fact_schema(
    raw_df: DataFrame, created_at: Column | None = None
) -> DataFrame:
    """Cast landed rows with a non-null year to the fact schema. ``created_at`` defaults to now."""
    if created_at is None:
        created_at = timestamp_ntz_literal(utc_now())
    return raw_df.filter(col("year").isNotNull()).select(
        col("load_date").try_cast("date"),
        "entity",
        "code",
        col("year").try_cast("int"),
        stored_rate(col("rate")).alias(RATE),
        created_at.alias("created_at"),
    )


def entity_statistics_dataset(warehouse: Warehouse) -> Dataset:
    """Return the dataset of per-entity statistics for each loaded date."""
    return warehouse.dataset("reports/entities", history.ENTITY_STATISTICS_COLUMNS)


def journal(warehouse: Warehouse) -> Dataset:
    """Return the load journal: one row per attempt to load a date, with row counts and rejection reasons."""
    return AppendOnlyDataset(
        warehouse.spark, f"{warehouse.root}/reports/loads", JOURNAL_COLUMNS
    )


def log_load_results(
    warehouse: Warehouse, verdicts: Sequence[ValidationResult], raw_df: DataFrame
) -> None:
    """Log the outcome for each load date in ``raw_df`` and append it to the journal."""
    entries = [
        {
            "load_date": result.load_date,
            "status": "loaded" if result.accepted else "refused",
            "source_rows": result.source_rows,
            "null_year_rows": result.source_rows - result.rows_with_year,
            "inserted_rows": result.inserted_rows,
            "reasons": result.reasons,
        }
        for result in verdicts
    ]
    if not entries:
        return
    for result, entry in zip(verdicts, entries):
        log.log(logging.INFO if result.accepted else logging.WARNING, "%s", entry)
    entries_df = warehouse.spark.createDataFrame(pa.Table.from_pylist(entries))
    if any(result.load_date == INVALID_DATE_LABEL for result in verdicts):
        entries_df = entries_df.filter(
            col("load_date") != INVALID_DATE_LABEL
        ).unionByName(_build_invalid_date_entries(raw_df))
    journal(warehouse).write(
        entries_df.withColumn("judged_at", timestamp_ntz_literal(utc_now()))
    )


def _build_invalid_date_entries(raw_df: DataFrame) -> DataFrame:
    """Build a journal entry per distinct invalid date string. There may be one for every input row."""
    invalid_dates_df = raw_df.filter(date_label(col("load_date")) == INVALID_DATE_LABEL)
    reason_exprs = (
        when(col(name) > 0, format_string(f"{name}: %d", name))
        for name in (*broken_rules(), DUPLICATE_KEY)
    )
    return (
        _compute_validation_counts(invalid_dates_df, col("load_date"))
        .join(_count_duplicate_key_rows(invalid_dates_df), "load_date", "left")
        .select(
            "load_date",
            lit("refused").alias("status"),
            "source_rows",
            (col("source_rows") - col("rows_with_year")).alias("null_year_rows"),
            lit(0).alias("inserted_rows"),
            concat_ws(", ", *reason_exprs).alias("reasons"),
        )
    )


def write_history(
    warehouse: Warehouse, facts_df: DataFrame, dates: list[date] | None = None
) -> None:
    """Overwrite the load date partitions in ``facts_df`` in a single write.

    ``facts_df`` holds the rows of an existing, keyed fact table. Because the dates are known up
    front, the write needs no sort, however many dates an input file contains. Passing ``dates``
    avoids a scan to collect them.
    """
    if dates is None:
        dates = collect_load_dates(facts_df.dropna(subset="load_date"))
    warehouse.fact.write(facts_df, dates)


def load(warehouse: Warehouse, raw_df: DataFrame) -> list[ValidationResult]:
    """Overwrite the fact partition of each load date that passes validation and reject the rest.

    Rejected dates keep their existing rows. Accepted dates are overwritten even if every year is null.
    """
    results = judge(raw_df)
    apply_validation_results(warehouse, raw_df, results)
    return results


def apply_validation_results(
    warehouse: Warehouse, raw_df: DataFrame, verdicts: Sequence[ValidationResult]
) -> None:
    """Write the accepted loads and log all results. This is the post-validation step of ``load``."""
    accepted_results = [result for result in verdicts if result.accepted]
    if accepted_results:
        _insert_accepted_loads(warehouse, raw_df, accepted_results)
    log_load_results(warehouse, verdicts, raw_df)


def _insert_accepted_loads(
    warehouse: Warehouse,
    raw_df: DataFrame,
    accepted_results: Sequence[ValidationResult],
) -> None:
    dates = [result.load_date for result in accepted_results]
    fact_batch = warehouse.fact.new_batch()
    stats_batch = entity_statistics_dataset(warehouse).new_batch()
    fact_batch.write(
        cast_to_fact_schema(raw_df.filter(col("load_date").isin(dates))), dates
    )
    staged_df = fact_batch.read()
    inserted_count, _ = run_concurrently(
        warehouse.spark,
        staged_df.count,
        lambda: stats_batch.write(history.compute_entity_statistics(staged_df), dates),
    )
    validated_count = sum(result.inserted_rows for result in accepted_results)
    if inserted_count != validated_count:
        raise SourceChangedError(
            f"{dates}: validated {validated_count} rows, but wrote {inserted_count}"
        )
    fact_batch.is_sound = True
    for batch in (fact_batch, stats_batch):
        batch.dataset.publish(batch)


def load_raw_partitions(
    warehouse: Warehouse, partitions: list[BatchPartition]
) -> list[ValidationResult]:
    """Load raw partitions as ``load`` does, also rejecting dates that had a file rejected at landing."""
    raw_df, rejected_file_counts = warehouse.raw.read_parts(partitions), {}
    for batch_id in {part.batch_id for part in partitions}:
        rejected_file_counts |= warehouse.raw.notes(batch_id).get("refused_files", {})
    results = [
        (
            replace(
                result,
                faults={
                    **result.faults,
                    "refused_files": rejected_file_counts[result.load_date],
                },
            )
            if result.load_date in rejected_file_counts
            else result
        )
        for result in judge(raw_df)
    ]
    apply_validation_results(warehouse, raw_df, results)
    return results


def load_landed_date(warehouse: Warehouse, load_date: date) -> ValidationResult:
    """Load one date from its raw folder. A date with no landed rows is rejected."""
    partitions = [
        part for part in warehouse.raw.live_parts() if part.partition == str(load_date)
    ]
    results = load_raw_partitions(warehouse, partitions)
    if not results:
        results = [ValidationResult(str(load_date), 0, 0, {"nothing_landed": 0})]
        log_load_results(warehouse, results, warehouse.raw.read_parts(partitions))
    return results[0]


def get_landed_dates(landing_runs: DataFrame) -> list[str]:
    """Return the dates whose latest landing attempt succeeded."""
    latest_runs_df = landing_runs.groupBy("load_date").agg(
        max_by("outcome", "run_id").alias("outcome")
    )
    successful_runs_df = latest_runs_df.filter(col("outcome") == "success")
    return [
        row[0]
        for row in successful_runs_df.select(col("load_date").cast("string")).collect()
    ]


def load_when_landed(
    warehouse: Warehouse, raw_df: DataFrame, landing_runs: DataFrame
) -> DataFrame:
    """Load the dates in ``raw_df`` that landed successfully and defer the rest to a later call.

    Returns each date's ``status`` (``waiting``, ``refused`` or ``loaded``) with its source and
    table row counts.
    """
    landed_dates = get_landed_dates(landing_runs)
    results = load(warehouse, raw_df.filter(col("load_date").isin(landed_dates)))
    loaded_dates = [result.load_date for result in results if result.accepted]
    return _get_load_statuses(raw_df, warehouse.fact.read(), landed_dates, loaded_dates)


def _get_load_statuses(
    raw_df: DataFrame,
    facts_df: DataFrame,
    landed_dates: Collection[str],
    loaded_dates: Collection[str],
) -> DataFrame:
    load_date = col("load_date")
    source_counts_df = raw_df.groupBy("load_date").agg(
        F.count("*").alias("source_rows")
    )
    table_counts_df = (
        facts_df.groupBy("load_date")
        .count()
        .withColumn("load_date", load_date.cast("string"))
    )
    status = (
        when(load_date.isin(loaded_dates), "loaded")
        .when(load_date.isin(landed_dates), "refused")
        .otherwise("waiting")
    )
    return source_counts_df.join(table_counts_df, "load_date", "left").select(
        "load_date",
        status.alias("status"),
        "source_rows",
        coalesce("count", lit(0)).alias("table_rows"),
    )


def withdraw(warehouse: Warehouse, load_date: date) -> DataFrame:
    """Delete a load date from the fact table and return each deleted rate with the rate now current."""
    withdrawn_df = drop_null_rates(warehouse.fact.read([load_date]))
    warehouse.fact.clear([load_date])
    entity_statistics_dataset(warehouse).clear([load_date])
    restored_df = get_current_rates(warehouse.fact.read()).select(
        "entity",
        "year",
        col(RATE).alias("restored_rate"),
        col("source_load_date").alias("restored_load_date"),
    )
    return withdrawn_df.select(
        "entity", "year", col(RATE).alias("withdrawn_rate")
    ).join(restored_df, ["entity", "year"], "left")

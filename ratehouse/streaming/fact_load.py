"""Load landed files into the fact table as they arrive."""

from __future__ import annotations

from collections import Counter
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ratehouse.functions.dates import INVALID_DATE_LABEL, timestamp_ntz_literal, utc_now
from ratehouse.operators.lookup import lookup_join
from ratehouse.operators.versions import collect_load_dates
from ratehouse.plans.fact_load import (
    ValidationResult,
    judge,
    log_load_results,
    cast_to_fact_schema,
)
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import FACT, RAW_RATES
from ratehouse.sources.dataset import AppendOnlyDataset, StagedBatch
from ratehouse.sources.scratch import materialize
from ratehouse.streaming.runner import (
    start_foreach_batch,
    is_batch_applied,
    progress_dataset,
    append_batch_if_absent,
)

NAME = "fact_load"


def received_rows_dataset(warehouse: Warehouse) -> AppendOnlyDataset:
    """Return the dataset of all landed rows received by the stream, with arrival timestamps."""
    columns = {**RAW_RATES, "received_at": "TIMESTAMP_NTZ"}
    path = f"{warehouse.root}/streams/{NAME}/received"
    return AppendOnlyDataset(warehouse.spark, path, columns, "load_date")


def apply_batch(warehouse: Warehouse, raw: DataFrame, epoch: int) -> None:
    """Validate each date in the micro-batch over all its rows so far, and load all or none of them.

    New rows for a valid date are appended, and a date that they invalidate is truncated. A loaded
    date is rewritten only on retry, when an interrupted run may have partially applied this batch.
    """
    received = received_rows_dataset(warehouse)
    progress = progress_dataset(warehouse, NAME)
    fact = warehouse.fact
    if is_batch_applied(progress, epoch):
        return
    is_retry = is_batch_applied(received, epoch)
    input_batch = append_batch_if_absent(
        received, raw.withColumn("received_at", timestamp_ntz_literal(utc_now())), epoch
    )
    prior_results = {
        entry["load_date"]: ValidationResult(**entry)
        for entry in progress.notes().get("verdicts", [])
    }
    results = _validate_batch_dates(input_batch, prior_results)

    accepted_dates = {
        load_date for load_date, result in results.items() if result.accepted
    }
    append_dates = set() if is_retry else accepted_dates & set(prior_results)
    overwrite_dates = accepted_dates - append_dates
    truncate_dates = (set(results) - accepted_dates) & set(fact.partitions())
    if overwrite_dates or truncate_dates:
        fact.write(
            cast_to_fact_schema(received.read(overwrite_dates), col("received_at")),
            overwrite_dates | truncate_dates,
        )
    if append_dates:
        append_df = input_batch.read().filter(col("load_date").isin(append_dates))
        append_batch = fact.new_batch(adds=True)
        append_batch.write(cast_to_fact_schema(append_df, col("received_at")))
        append_batch.is_sound = True
        fact.publish(append_batch)
    log_load_results(warehouse, list(results.values()), input_batch.read())
    fact.free_own_unused()
    serialized_results = [
        asdict(result) for result in (prior_results | results).values()
    ]
    progress.publish(progress.new_batch(), epoch=epoch, verdicts=serialized_results)


def _validate_batch_dates(
    input_batch: StagedBatch, prior_results: dict[str, ValidationResult]
) -> dict[str, ValidationResult]:
    """Validate the batch's dates cumulatively. Earlier rows are searched only for the batch's keys."""
    received, results = input_batch.dataset, {}
    for current in judge(input_batch.read()):
        prior = prior_results.get(
            current.load_date, ValidationResult(current.load_date, 0, 0, {})
        )
        results[current.load_date] = ValidationResult(
            current.load_date,
            prior.source_rows + current.source_rows,
            prior.rows_with_year + current.rows_with_year,
            dict(Counter(prior.faults) + Counter(current.faults)),
        )
    dates_to_check = {
        load_date
        for load_date in set(results) & set(prior_results) - {INVALID_DATE_LABEL}
        if results[load_date].accepted
    }
    if dates_to_check:
        parts = [
            part for part in received.live_parts() if part.partition in dates_to_check
        ]
        existing_df = received.read_parts(
            [part for part in parts if part.batch_id != input_batch.id]
        )
        new_keys_df = materialize(input_batch.read().select(*FACT.key).distinct())
        dates_with_duplicates = collect_load_dates(
            lookup_join(existing_df.select(*FACT.key), new_keys_df, *FACT.key)
        )
        if dates_with_duplicates:
            results |= {
                result.load_date: result
                for result in judge(received.read(dates_with_duplicates))
            }
    return results


def follow(
    warehouse: Warehouse, raw: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that loads landed rows into the fact table."""
    return start_foreach_batch(warehouse, raw, apply_batch, NAME, every)

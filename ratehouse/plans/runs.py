"""End-to-end pipelines: initial setup, the monthly load and replay of historical loads.

Every stage is idempotent, so an interrupted run can simply be restarted.
"""

from __future__ import annotations

import logging
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import timestamp_ntz_literal, utc_now
from ratehouse.operators.keys import ConstraintViolation
from ratehouse.operators.metrics import mart_rows
from ratehouse.operators.versions import collect_load_dates
from ratehouse.operators.yearly import year_range
from ratehouse.plans import fact_load, header_landing, landing, mart, summaries
from ratehouse.plans.warehouse import Warehouse
from ratehouse.sources.dataset import AppendOnlyDataset
from ratehouse.sources.scratch import scratch_scope

log = logging.getLogger(__name__)


def set_up(warehouse: Warehouse, history: DataFrame | None = None) -> None:
    """Create missing namespaces and tables, and populate tables that have never been written.

    ``history`` holds the rows of an existing keyed fact table. If it violates a constraint,
    ``ConstraintViolation`` is raised and nothing is published. Existing data is never modified.
    """
    for table in warehouse.tables:
        table.register()
    mart.create_current_view(warehouse.mart)
    if warehouse.fact.version() is None:
        if history is None:
            return
        take_over(warehouse, history)
    if warehouse.mart.version() is None:
        mart.update(warehouse)
    missing_summaries = [
        name for name, table in warehouse.summaries.items() if table.version() is None
    ]
    summaries.refresh(warehouse, missing_summaries)


@scratch_scope()
def take_over(warehouse: Warehouse, history: DataFrame) -> None:
    """Bootstrap the warehouse's empty fact table and its mart from an existing keyed fact table."""
    fact = warehouse.fact
    if fact.version() is not None:
        raise ValueError(f"{fact.name} is not empty")
    # A single scan yields both the load dates for the fact table and the year range for the mart.
    year_bounds_df = history.groupBy("load_date").agg(
        array(F.min("year"), F.max("year")).alias("ends")
    )
    year_bounds_df = fact.spark.createDataFrame(
        year_bounds_df.toArrow(), year_bounds_df.schema
    )
    dates = [
        row.load_date for row in year_bounds_df.collect() if row.load_date is not None
    ]
    years = year_range(year_bounds_df.selectExpr("explode(ends) AS year"))
    _, mart_df = run_concurrently(
        fact.spark,
        lambda: fact_load.write_history(warehouse, history, dates),
        lambda: mart_rows(history, all_years=years),
    )
    mart.upsert(warehouse.mart, mart_df, fact_version=fact.version())


def run_monthly_load(
    warehouse: Warehouse,
    lines_df: DataFrame,
    load_date: date,
    codes: str | None = None,
    run_date: date | None = None,
    by_header: bool = False,
    repair_rates: bool = False,
) -> fact_load.ValidationResult:
    """Land one date's CSV lines, load them, update the mart and refresh the summaries.

    A rejected date remains in the raw layer but changes no table. Columns are mapped by position
    unless ``by_header`` or ``repair_rates`` is set, in which case ``header_landing`` is used.
    """

    def load_and_refresh() -> fact_load.ValidationResult:
        result = fact_load.load_landed_date(warehouse, load_date)
        if result.accepted:
            mart.update(warehouse, run_date)
            summaries.refresh(warehouse)
        return result

    dates = [load_date]
    if by_header or repair_rates:
        header_landing.land_by_header(warehouse, lines_df, dates, codes, repair_rates)
        return load_and_refresh()
    landed_df = landing.write_landed_rows(warehouse, lines_df, dates, codes)
    result, _ = run_concurrently(
        warehouse.spark,
        load_and_refresh,
        lambda: landing.report_landed(warehouse, landed_df, dates),
    )
    return result


def replayed_dates_dataset(warehouse: Warehouse) -> AppendOnlyDataset:
    """Return the checkpoint dataset of load dates that have been fully replayed."""
    columns = {"load_date": "DATE", "finished_at": "TIMESTAMP_NTZ"}
    return AppendOnlyDataset(
        warehouse.spark, f"{warehouse.root}/progress/replay", columns
    )


def replay(
    warehouse: Warehouse,
    history: DataFrame,
    first: date = date.min,
    last: date = date.max,
) -> list[date]:
    """Rebuild the mart's history as if each load from ``first`` to ``last`` had run on its date.

    Dates are processed oldest first, resuming at the first one without a checkpoint. They are
    staged in one batch to avoid scanning ``history`` once per date, then published one at a time.
    Each costs one monthly update, which reads that date's rows and the mart's current rows. A date
    that violates a constraint raises ``ConstraintViolation`` before it is published. Any later
    loads in the fact table are then applied to the mart. Returns the dates replayed by this call.
    """
    checkpoints = replayed_dates_dataset(warehouse)
    completed_dates = collect_load_dates(checkpoints.read())
    pending_dates = [day for day in collect_load_dates(history) if first <= day <= last]
    while pending_dates and pending_dates[0] in completed_dates:
        pending_dates.pop(0)

    batch = warehouse.fact.new_batch()
    if pending_dates:
        batch.write(history.filter(col("load_date").isin(pending_dates)), pending_dates)
        # On failure, dates are validated one by one, so those before the violation still publish.
        with suppress(ConstraintViolation):
            warehouse.fact.check(batch)
    for day in pending_dates:
        warehouse.fact.publish(batch.split_off(day))
        mart.update(warehouse, run_date=day, up_to=day)
        checkpoint_columns = {
            "load_date": lit(day),
            "finished_at": timestamp_ntz_literal(utc_now()),
        }
        checkpoints.write(
            warehouse.spark.range(1, numPartitions=1).withColumns(checkpoint_columns)
        )
        log.info("replayed %s", day)
    if not mart.is_up_to_date(warehouse):
        mart.update(warehouse)
    summaries.refresh(warehouse)
    return pending_dates

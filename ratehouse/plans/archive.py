"""Archive superseded rows so that the fact table does not grow by a full history with every load."""

from __future__ import annotations

from datetime import date

from pyspark.sql.functions import col

from ratehouse.operators.versions import get_current_rates, collect_load_dates
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import FACT
from ratehouse.sources.dataset import AppendOnlyDataset
from ratehouse.sources.scratch import materialize, scratch_scope

FULL_LOADS_RETAINED = 3


def archive_dataset(
    warehouse: Warehouse, location: str | None = None
) -> AppendOnlyDataset:
    """Return the archive at ``location`` (default: inside the warehouse), partitioned by load date."""
    path = location or f"{warehouse.root}/archive/{FACT.name}"
    return AppendOnlyDataset(warehouse.spark, path, FACT.columns, "load_date", "zstd")


@scratch_scope()
def archive_superseded(
    warehouse: Warehouse,
    whole_loads: int = FULL_LOADS_RETAINED,
    location: str | None = None,
) -> list[date]:
    """Archive all rows except current rates from loads older than the latest ``whole_loads`` loads.

    Rows are archived before they are deleted from the fact table, and never twice, so an interrupted
    run is safe to retry. Only partitions that lose rows are rewritten, and their dates are returned.
    Their old files are deleted if this process wrote them, and otherwise remain in the table's
    unused folders.
    """
    if whole_loads < 0:
        raise ValueError("the number of loads to keep whole cannot be negative")
    fact_table = warehouse.fact
    archive = archive_dataset(warehouse, location)
    old_dates = collect_load_dates(fact_table.read())[: -whole_loads or None]
    current_df = get_current_rates(fact_table.read()).filter(
        col("source_load_date").isin(old_dates)
    )
    retained_keys_df = current_df.selectExpr(
        "source_load_date AS load_date", "entity", "year", "true AS stays"
    )
    flagged_df = materialize(
        fact_table.read(old_dates).join(retained_keys_df, list(FACT.key), "left")
    )
    superseded_df = flagged_df.filter(col("stays").isNull()).select(*FACT.columns)
    affected_dates = collect_load_dates(superseded_df)
    if affected_dates:
        archived_dates = {str(day) for day in affected_dates} & set(
            archive.partitions()
        )
        archive.write(
            superseded_df.subtract(archive.read(archived_dates))
            if archived_dates
            else superseded_df
        )
        fact_table.write(
            flagged_df.filter(col("stays") & col("load_date").isin(affected_dates)),
            affected_dates,
        )
    fact_table.free_own_unused()
    return affected_dates

"""Incremental refresh of the mart and summaries from a stream of fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse.plans import mart, summaries
from ratehouse.plans.warehouse import Warehouse
from ratehouse.streaming.runner import start_foreach_batch

NAME = "mart_refresh"


def apply_batch(warehouse: Warehouse, facts: DataFrame, _epoch: int) -> None:
    """Merge a micro-batch into the mart and refresh the summaries. Replays leave rates unchanged.

    The version superseded by the previous batch is deleted first, which gives readers a grace
    period of one batch.
    """
    for table in (warehouse.mart, *warehouse.summaries.values()):
        table.free_own_unused()
    mart.advance(warehouse.mart, facts)
    summaries.refresh(warehouse)


def follow(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the mart and summaries from fact rows."""
    return start_foreach_batch(
        warehouse, facts.drop("created_at"), apply_batch, NAME, every
    )

"""Load the fact table from the warehouse's raw landing zone, one completed batch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse.plans import fact_load
from ratehouse.plans.warehouse import Warehouse
from ratehouse.streaming.runner import start_foreach_batch, progress_dataset

NAME = "finished_landings"


def apply_batch(warehouse: Warehouse, landings: DataFrame, _epoch: int) -> None:
    """Load each landed batch separately, oldest first, even if it has since been superseded.

    This ensures that each date ends up with its latest valid delivery, regardless of stream lag.
    """
    progress = progress_dataset(warehouse, NAME)
    for (batch_id,) in sorted(landings.collect()):
        if batch_id > progress.notes().get("landing", ""):
            fact_load.load_raw_partitions(warehouse, warehouse.raw.parts(batch_id))
            progress.publish(progress.new_batch(), landing=batch_id)


def start_stream(warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
    """Start a query that overwrites a date's fact partition whenever a valid batch lands for it."""
    return start_foreach_batch(
        warehouse, warehouse.raw.finished_landings(), apply_batch, NAME, every
    )

"""Helpers for starting streaming jobs and making their micro-batches idempotent.

Loads can arrive arbitrarily late, so a watermark cannot bound the state store. The jobs keep their
state in warehouse datasets instead, where it is partitioned, compressed and queryable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratehouse.plans.warehouse import Warehouse
from ratehouse.sources.dataset import AppendOnlyDataset, StagedBatch, Dataset
from ratehouse.sources.scratch import scratch_scope

BatchHandler = Callable[[Warehouse, DataFrame, int], None]


def start(
    warehouse: Warehouse,
    writer: DataStreamWriter,
    job_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start ``writer``, resuming from the checkpoint for ``job_name``.

    The query polls for new files every ``trigger_interval``, such as "5 minutes". Without an
    interval, it processes the available files and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{warehouse.root}/streams/{job_name}/checkpoint"
    return (
        writer.trigger(**trigger).option("checkpointLocation", checkpoint_path).start()
    )


def start_foreach_batch(
    warehouse: Warehouse,
    stream_df: DataFrame,
    handler: BatchHandler,
    job_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` with each micro-batch and its epoch ID."""

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        with scratch_scope():
            handler(warehouse, batch_df, epoch)

    return start(
        warehouse,
        stream_df.writeStream.foreachBatch(process_batch),
        job_name,
        trigger_interval,
    )


def progress_dataset(warehouse: Warehouse, job_name: str) -> Dataset:
    """Return a metadata-only dataset that tracks the progress of ``job_name``."""
    return warehouse.dataset(f"streams/{job_name}/progress", {}, partition_by=None)


def is_batch_applied(dataset: Dataset, epoch: int) -> bool:
    """Return whether ``dataset`` contains micro-batch ``epoch``, which Spark may replay on restart."""
    last_applied_epoch = dataset.notes().get("epoch", -1)
    if epoch < last_applied_epoch:
        raise RuntimeError(f"{dataset.folder.path} is ahead of its stream's checkpoint")
    return epoch == last_applied_epoch


def append_batch_if_absent(
    dataset: AppendOnlyDataset, batch_df: DataFrame, epoch: int
) -> StagedBatch:
    """Append a micro-batch idempotently and return the stored batch."""
    if not is_batch_applied(dataset, epoch):
        dataset.write(batch_df, epoch=epoch)
    return StagedBatch(dataset, dataset.version())

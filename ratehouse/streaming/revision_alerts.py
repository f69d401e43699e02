"""Alerts for revisions that move a published rate into a different band."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from ratehouse.functions.rates import band
from ratehouse.operators.versions import (
    key_version_window,
    repartition_by_entity,
    get_latest_per_group,
    drop_null_rates,
)
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import FACT, RATE, RATE_TYPE, select_columns
from ratehouse.sources.dataset import AppendOnlyDataset, StagedBatch, MergeOnReadDataset
from ratehouse.streaming.runner import (
    start_foreach_batch,
    is_batch_applied,
    append_batch_if_absent,
)

NAME = "revision_alerts"

_KEY_COLUMNS = select_columns(FACT.columns, "entity", "year", "load_date")
_RATE_COLUMNS = {**_KEY_COLUMNS, RATE: RATE_TYPE}
_ALERT_COLUMNS = {
    **_KEY_COLUMNS,
    "previous_load_date": "DATE",
    "old_rate": RATE_TYPE,
    "new_rate": RATE_TYPE,
    "old_category": "STRING",
    "new_category": "STRING",
}
_ALERT_CONDITION = "old_category != new_category"


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return one row for each rate whose band changed since the previous delivery."""
    return _alerts_dataset(warehouse).read().drop("epoch")


def _alerts_dataset(warehouse: Warehouse) -> MergeOnReadDataset:
    """Return the alerts dataset, merged by latest ``epoch`` per key. Non-alert rows are tombstones."""

    def get_active_alerts(df: DataFrame) -> DataFrame:
        latest_epoch = F.max("epoch").over(Window.partitionBy(*_KEY_COLUMNS))
        return df.withColumn("latest", latest_epoch).filter(
            f"epoch = latest AND {_ALERT_CONDITION}"
        )

    path = f"{warehouse.root}/streams/{NAME}/alerts"
    return MergeOnReadDataset(
        warehouse.spark, path, {**_ALERT_COLUMNS, "epoch": "BIGINT"}, get_active_alerts
    )


def _received_rates_dataset(warehouse: Warehouse) -> AppendOnlyDataset:
    path = f"{warehouse.root}/streams/{NAME}/received"
    return AppendOnlyDataset(warehouse.spark, path, _RATE_COLUMNS, "load_date")


def _latest_rates_dataset(warehouse: Warehouse) -> MergeOnReadDataset:
    def get_latest_rates(rates_df: DataFrame) -> DataFrame:
        return (
            repartition_by_entity(rates_df)
            .groupBy("entity", "year")
            .agg(
                F.max("load_date").alias("load_date"),
                max_by(RATE, "load_date").alias(RATE),
            )
        )

    path = f"{warehouse.root}/streams/{NAME}/latest"
    return MergeOnReadDataset(warehouse.spark, path, _RATE_COLUMNS, get_latest_rates)


def apply_batch(warehouse: Warehouse, facts: DataFrame, epoch: int) -> None:
    """Write a micro-batch's alerts and correct existing ones invalidated by late-arriving data."""
    latest_dataset = _latest_rates_dataset(warehouse)
    alerts_dataset = _alerts_dataset(warehouse)
    if is_batch_applied(latest_dataset, epoch):
        return
    batch = append_batch_if_absent(
        _received_rates_dataset(warehouse), drop_null_rates(facts), epoch
    )
    if not batch.partitions():
        return
    if not is_batch_applied(alerts_dataset, epoch):
        updates_df = _compute_alert_updates(
            batch.read(), _get_prior_batch_rates(batch, latest_dataset)
        )
        alerts_dataset.change(updates_df.withColumn("epoch", lit(epoch)), epoch=epoch)
    latest_dataset.change(get_latest_per_group(batch.read()), epoch=epoch)


def _get_prior_batch_rates(
    batch: StagedBatch, latest_dataset: MergeOnReadDataset
) -> DataFrame:
    """Return rates from earlier batches, including the versions adjacent to each rate in ``batch``.

    Rows that arrive in load order only need the latest stored rate per key. The full history is
    read only for late-arriving loads.
    """
    received_dataset = batch.dataset
    prior_parts = [
        part for part in received_dataset.live_parts() if part.batch_id != batch.id
    ]
    min_load_date = min(batch.partitions())
    is_late = any(part.partition > min_load_date for part in prior_parts)
    prior_df = (
        received_dataset.read_parts(prior_parts)
        if is_late
        else latest_dataset.read_parts(latest_dataset.live_parts())
    )
    return prior_df.join(batch.read(), ["entity", "year"], "semi")


def _compute_alert_updates(new_df: DataFrame, prior_df: DataFrame) -> DataFrame:
    """Return alerts for new rates, plus a recomputed row for each prior rate with a new predecessor."""
    return (
        prior_df.withColumn("is_new", lit(False))
        .unionByName(new_df.withColumn("is_new", lit(True)))
        .select(
            *_KEY_COLUMNS,
            "is_new",
            lag("is_new").over(key_version_window()).alias("follows_new"),
            lag("load_date").over(key_version_window()).alias("previous_load_date"),
            lag(RATE).over(key_version_window()).alias("old_rate"),
            col(RATE).alias("new_rate"),
        )
        .withColumn("old_category", band(col("old_rate")))
        .withColumn("new_category", band(col("new_rate")))
        .filter(f"IF(is_new, {_ALERT_CONDITION}, follows_new)")
    )


def follow(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the alerts from fact rows."""
    return start_foreach_batch(
        warehouse, facts.drop("code", "created_at"), apply_batch, NAME, every
    )

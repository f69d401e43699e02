"""Maintain a table of the latest rates from a stream of loads that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import StreamingQuery

from ratehouse.operators.versions import repartition_by_entity, drop_null_rates
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import MART, RATE, select_columns
from ratehouse.sources.dataset import MergeOnReadDataset
from ratehouse.streaming.runner import start_foreach_batch, is_batch_applied

NAME = "latest_rates"


def table(warehouse: Warehouse) -> MergeOnReadDataset:
    """Return the table of the latest rate and the number of loads with a rate, per entity and year."""
    columns = {
        **select_columns(
            MART.columns, "entity", "code", "year", RATE, "source_load_date"
        ),
        "version_count": "BIGINT",
    }
    path = f"{warehouse.root}/streams/{NAME}/rates"
    return MergeOnReadDataset(warehouse.spark, path, columns, _merge_versions)


def _merge_versions(versions: DataFrame) -> DataFrame:
    """Merge versions, repartitioning and pre-aggregating by code as a string ``max_by`` needs a sort."""
    agg_exprs = (
        max_by(RATE, "source_load_date").alias(RATE),
        F.max("source_load_date").alias("source_load_date"),
        F.sum("version_count").alias("version_count"),
    )
    return (
        repartition_by_entity(versions)
        .groupBy("entity", "year", "code")
        .agg(*agg_exprs)
        .groupBy("entity", "year")
        .agg(max_by("code", "source_load_date").alias("code"), *agg_exprs)
    )


def apply_batch(warehouse: Warehouse, facts: DataFrame, epoch: int) -> None:
    """Upsert a micro-batch. A late-arriving load is counted but does not overwrite newer rates."""
    rates_table = table(warehouse)
    if not is_batch_applied(rates_table, epoch):
        version_columns = {
            "source_load_date": col("load_date"),
            "version_count": lit(1),
        }
        rates_table.change(
            _merge_versions(drop_null_rates(facts).withColumns(version_columns)),
            epoch=epoch,
        )


def follow(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts fact rows into the latest rates table."""
    return start_foreach_batch(
        warehouse, facts.drop("created_at"), apply_batch, NAME, every
    )

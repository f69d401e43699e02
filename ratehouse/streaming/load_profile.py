"""Running statistics for each load, updated as its rows arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from ratehouse.functions.arithmetic import exact_sum, mean_from_sum
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import RATE
from ratehouse.sources.dataset import AppendOnlyDataset, Dataset
from ratehouse.streaming.runner import start_foreach_batch, append_batch_if_absent

NAME = "load_profile"

_COUNT_COLUMNS = {"load_date": "DATE", "total_rows": "BIGINT", "null_rates": "BIGINT"}
_YEAR_COLUMNS = {"min_year": "INT", "max_year": "INT"}


def table(warehouse: Warehouse) -> Dataset:
    """Return the profile table: row, null and entity counts, year range and mean rate per load date."""
    columns = {
        **_COUNT_COLUMNS,
        "countries": "BIGINT",
        **_YEAR_COLUMNS,
        "avg_unemployment": "DECIMAL(10,2)",
    }
    return warehouse.dataset(f"streams/{NAME}/profile", columns)


def _entity_totals_dataset(warehouse: Warehouse) -> AppendOnlyDataset:
    columns = {
        **_COUNT_COLUMNS,
        "entity": "STRING",
        **_YEAR_COLUMNS,
        "rate_sum": "DECIMAL(22,6)",
    }
    path = f"{warehouse.root}/streams/{NAME}/entity_totals"
    return AppendOnlyDataset(warehouse.spark, path, columns, "load_date")


def apply_batch(warehouse: Warehouse, facts: DataFrame, epoch: int) -> None:
    """Append the micro-batch's per-entity totals and recompute profiles for the affected dates."""
    totals_dataset = _entity_totals_dataset(warehouse)
    entity_totals_df = facts.groupBy("load_date", "entity").agg(
        count("*").alias("total_rows"),
        count_if(col(RATE).isNull()).alias("null_rates"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        exact_sum(col(RATE)).alias("rate_sum"),
    )
    affected_dates = append_batch_if_absent(
        totals_dataset, entity_totals_df, epoch
    ).partitions()
    mean_rate = mean_from_sum(
        F.sum("rate_sum"), F.sum("total_rows") - F.sum("null_rates")
    )
    profiles_df = (
        totals_dataset.read(affected_dates)
        .groupBy("load_date")
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("null_rates").alias("null_rates"),
            count_distinct("entity").alias("countries"),
            F.min("min_year").alias("min_year"),
            F.max("max_year").alias("max_year"),
            mean_rate.alias("avg_unemployment"),
        )
    )
    table(warehouse).write(profiles_df)


def follow(
    warehouse: Warehouse, facts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates the load profiles from fact rows."""
    return start_foreach_batch(
        warehouse, facts.drop("code", "created_at"), apply_batch, NAME, every
    )

"""Entry points that run the streaming jobs over a directory of input tables.

Each streams a table's files into a temporary warehouse and returns the stored result once all
files have been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratehouse.plans import deliveries
from ratehouse.plans.fact_load import write_history
from ratehouse.plans.mart import current_rows
from ratehouse.plans.warehouse import scratch_warehouse
from ratehouse.schemas import RATE
from ratehouse.sources.tables import read_table, stream_table
from ratehouse.streaming import (
    fact_load,
    finished_landings,
    landing,
    latest_rates,
    load_profile,
    mart_refresh,
    revision_alerts,
)
from ratehouse.streaming.jobs import JOBS


def stream_land_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV lines and return per-file statistics."""
    with scratch_warehouse(spark) as warehouse:
        JOBS[landing.NAME].run(warehouse, stream_table(spark, data_dir, "csv_lines"))
        return landing.get_file_stats(warehouse)


def stream_load_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw rates into an empty fact table, skipping rejected load dates."""
    with scratch_warehouse(spark) as warehouse:
        fact_load.follow(
            warehouse, stream_table(spark, data_dir, "raw_rates")
        ).awaitTermination()
        return warehouse.fact.read().drop("created_at")


def stream_follow_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land raw deliveries in order, running the stream after each, and return the fact table."""
    deliveries_df = read_table(spark, data_dir, "raw_deliveries")
    with scratch_warehouse(spark) as warehouse:
        write_history(warehouse, read_table(spark, data_dir, "ods_rates"))
        for delivery_no in sorted(
            {
                delivery_no
                for _, delivery_no in deliveries.list_deliveries(deliveries_df)
            }
        ):
            warehouse.raw.write(deliveries_df.filter(col("delivery_no") == delivery_no))
            finished_landings.start_stream(warehouse).awaitTermination()
        return warehouse.fact.read().drop("created_at")


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all loads and return the latest rates."""
    facts = stream_table(spark, data_dir, "ods_rates")
    with scratch_warehouse(spark) as warehouse:
        latest_rates.follow(warehouse, facts).awaitTermination()
        return latest_rates.table(warehouse).read()


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all loads and return the mart's current rows."""
    facts = stream_table(spark, data_dir, "ods_rates")
    with scratch_warehouse(spark) as warehouse:
        mart_refresh.follow(warehouse, facts).awaitTermination()
        return current_rows(warehouse.mart).select(
            "entity",
            "year",
            RATE,
            "source_load_date",
            "trend_direction",
            "rank_by_year",
            "diff_from_global_avg",
        )


def stream_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all loads and return the profile of each."""
    facts = stream_table(spark, data_dir, "ods_rates")
    with scratch_warehouse(spark) as warehouse:
        load_profile.follow(warehouse, facts).awaitTermination()
        return load_profile.table(warehouse).read()


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all loads and return the revisions that moved a rate into a different band."""
    facts = stream_table(spark, data_dir, "ods_rates")
    with scratch_warehouse(spark) as warehouse:
        revision_alerts.follow(warehouse, facts).awaitTermination()
        return revision_alerts.read_alerts(warehouse)

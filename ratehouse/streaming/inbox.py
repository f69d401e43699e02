"""Trigger the monthly load when downloaded CSV files arrive instead of on a schedule.

The files for a load go in ``<inbox>/<YYYY-MM-DD>/``. They must appear atomically, so write each
download elsewhere, or under a dot-prefixed name, and then move it into place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import element_at, split
from pyspark.sql.streaming import StreamingQuery

from ratehouse.functions.dates import strict_date
from ratehouse.operators.versions import collect_load_dates
from ratehouse.plans import runs
from ratehouse.plans.warehouse import Warehouse
from ratehouse.sources.csv_files import read_csv_lines
from ratehouse.streaming.runner import start_foreach_batch

NAME = "inbox"

_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def stream_load_dates(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Stream the ``load_date`` of each new file, parsed from its path without opening the file."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .load(f"{inbox_dir}/*")
    )
    parent_dir = element_at(split("path", "/"), -2)
    return files_df.select(strict_date(parent_dir).alias("load_date")).dropna()


def follow(
    warehouse: Warehouse,
    inbox_dir: str,
    codes: str | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs the monthly load for each date with a new file, oldest first.

    A date is always reloaded from all its files, so new files add to it and replaying a micro-batch
    is idempotent. A date whose files fail validation keeps the rows from its last valid load.
    """

    def process_batch(target: Warehouse, batch_df: DataFrame, _epoch: int) -> None:
        for load_date in collect_load_dates(batch_df):
            lines_df = read_csv_lines(
                target.spark, f"{inbox_dir}/{load_date}", load_date
            )
            runs.run_monthly_load(target, lines_df, load_date, codes)

    return start_foreach_batch(
        warehouse,
        stream_load_dates(warehouse.spark, inbox_dir),
        process_batch,
        NAME,
        every,
    )

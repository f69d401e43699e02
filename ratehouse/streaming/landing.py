"""Land CSV lines as they arrive, with exactly-once semantics.

Spark's file sink logs the files of each committed micro-batch, so readers never see a batch twice.
The output directory can in turn be used as the source of the streaming fact load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if
from pyspark.sql.streaming import StreamingQuery

from ratehouse.operators import csv_records
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import RAW_RATES, REJECTED_LINES, Columns, to_dataframe_schema
from ratehouse.streaming.runner import start

NAME = "landing"
LANDED = "landed"
REJECTED = "rejected"

_COLUMNS: dict[str, Columns] = {
    LANDED: {**RAW_RATES, "load_date": "DATE", "file_id": "BIGINT"},
    REJECTED: REJECTED_LINES,
}


def folder(warehouse: Warehouse, sink_name: str) -> str:
    """Return the path of the ``LANDED`` or ``REJECTED`` sink, which is partitioned by load date."""
    return f"{warehouse.root}/streams/{sink_name}/{warehouse.source}"


def _start_append_stream(
    warehouse: Warehouse, df: DataFrame, sink_name: str, every: str | None
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").partitionBy("load_date")
    writer = writer.options(path=folder(warehouse, sink_name), compression="gzip")
    return start(warehouse, writer, sink_name, every)


def follow_records(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that parses well-formed lines and writes them as GZIP Parquet."""
    return _start_append_stream(
        warehouse, csv_records.parse_records(lines, "file_id"), LANDED, every
    )


def follow_rejects(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that quarantines malformed lines."""
    return _start_append_stream(
        warehouse, csv_records.find_malformed_lines(lines), REJECTED, every
    )


def read(warehouse: Warehouse, sink_name: str) -> DataFrame:
    """Read the rows written so far to the ``LANDED`` or ``REJECTED`` sink."""
    reader = warehouse.spark.read.schema(to_dataframe_schema(_COLUMNS[sink_name]))
    return reader.parquet(folder(warehouse, sink_name))


def get_file_stats(warehouse: Warehouse) -> DataFrame:
    """Count landed rows, rejected rows, null rates and distinct entities per file."""
    lines_df = read(warehouse, LANDED).unionByName(
        read(warehouse, REJECTED), allowMissingColumns=True
    )
    is_landed = col("reason").isNull()
    return lines_df.groupBy("file_id", "load_date").agg(
        count_if(is_landed).alias("landed_rows"),
        count("reason").alias("rejected_rows"),
        count_if(is_landed & col("rate").isNull()).alias("null_rates"),
        count_distinct("entity").alias("entity_count"),
    )

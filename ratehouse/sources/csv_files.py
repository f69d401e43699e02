"""Read downloaded CSV files as numbered lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    lit,
    monotonically_increasing_id,
)

from ratehouse.sources.scratch import broadcast_if_small, materialize

# About 25 TB of text at the default split size.
_MAX_BROADCAST_SPLITS = 200_000


def read_csv_lines(spark: SparkSession, path: str, load_date: date) -> DataFrame:
    """Read the files at ``path`` as one row per line: ``file_id, load_date, line_no, line_text``.

    Non-empty files are numbered from 1 in path order. Large files are read as parallel splits. A
    line number is the line's position within its split plus the line count of the preceding
    splits, so only one row per split needs to be sorted.
    """
    lines_df = materialize(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - col("lines")
    split_offsets_df = (
        lines_df.groupBy("file", "split")
        .agg(count("*").alias("lines"), F.min("position").alias("first"))
        .select(
            "file",
            "split",
            dense_rank().over(Window.orderBy("file")).cast("bigint").alias("file_id"),
            (preceding_lines - col("first") + 1).alias("shift"),
        )
    )
    return lines_df.join(
        broadcast_if_small(split_offsets_df, _MAX_BROADCAST_SPLITS), ["file", "split"]
    ).select(
        "file_id",
        lit(load_date).alias("load_date"),
        (col("position") + col("shift")).alias("line_no"),
        "line_text",
    )

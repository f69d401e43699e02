"""Read the corpus tables and split documents into training and holdout folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

FOLDS = 5


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` as a string hashes (CRC-32) to ``fold``. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)

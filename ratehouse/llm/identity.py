"""Row keys and deduplication for joining id-level results back to full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, xxhash64

# Persisted keys are read back with nullable fields. A type mismatch would add a shuffle to joins.
ROW_KEY_TYPE = "struct<doc_id: bigint, text: bigint>"


def row_key() -> Column:
    """Build a composite key from the document id, which may be null or reused, and a text hash."""
    return struct("doc_id", xxhash64("text")).cast(ROW_KEY_TYPE)


def deduplicate_documents(documents_df: DataFrame) -> DataFrame:
    """Return one row per ``row_key``, with all input columns nested in the ``document`` struct.

    Duplicates are dropped before the shuffle, and a join on ``row_key`` reuses the partitioning.
    """
    row_number = F.row_number().over(
        Window.partitionBy("row_key").orderBy(to_json(_without_text(documents_df)))
    )
    return (
        documents_df.select(row_key().alias("row_key"), struct("*").alias("document"))
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place")
    )


def _without_text(documents_df: DataFrame) -> Column:
    non_text_cols = [name for name in documents_df.columns if name.lower() != "text"]
    return struct(*(col("document")[name] for name in non_text_cols))

"""Skew-tolerant joins against a lookup table with one row per key.

Adaptive query execution detects skew by size in bytes. Duplicate rows compress so well that they go
undetected, so this join identifies hot keys by row count instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ratehouse.session import get_shuffle_partitions
from ratehouse.sources.scratch import MAX_BROADCAST_ROWS, try_broadcast

ROWS_PER_SALT = 5_000


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    *key: str,
    how: str = "inner",
    counted_in: str | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Inner or left join ``df`` to the lookup ``table``, which must be unique on ``key``.

    A small table is broadcast. Otherwise hot keys are salted, and only the lookup rows for those
    keys are replicated. This reads ``df`` twice, unless ``counted_in`` names a column of ``table``
    holding each key's row count. ``hint`` is the join hint used when the table is too large to
    broadcast.
    """
    broadcast_df = try_broadcast(table)
    if broadcast_df is not None:
        return df.join(broadcast_df, list(key), how)

    if counted_in is None:
        key_counts = df.groupBy(*key).count()
    else:
        key_counts = table.select(*key, col(counted_in).alias("count"))
    max_salts = lit(get_shuffle_partitions(df.sparkSession))
    # Keys excluded from this list account for too few of the rows to need salting.
    hot_keys = broadcast(
        key_counts.filter(col("count") > ROWS_PER_SALT)
        .orderBy(desc("count"), *key)
        .limit(MAX_BROADCAST_ROWS)
        .select(
            *key, least(ceil(col("count") / ROWS_PER_SALT), max_salts).alias("_salts")
        )
    )
    salt_count = coalesce("_salts", lit(1))
    # Include the partition ID in the hash, as nothing else distinguishes exact duplicates.
    row_salt = pmod(xxhash64(*df.columns, spark_partition_id()), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    left = (
        df.join(hot_keys, list(key), "left")
        .withColumn("_salt", row_salt)
        .drop("_salts")
    )
    right = (
        table.join(hot_keys, list(key), "left")
        .withColumn("_salt", all_salts)
        .drop("_salts")
    )
    return left.join(right.hint(hint) if hint else right, [*key, "_salt"], how).drop(
        "_salt"
    )

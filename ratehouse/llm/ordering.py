"""Deterministic random numbers and global prefix sums, using only Spark built-ins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    from_json,
    get,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ratehouse.session import get_shuffle_partitions

SLICES_PER_RANGE = 8


def uniform(*keys: Column | str) -> Column:
    """Hash ``keys`` to a uniform value in the open interval (0, 1), stable across task retries."""
    return (shiftrightunsigned(xxhash64(*keys), 12) + 0.5) / float(1 << 52)


def bind(value: Column, fn) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once, which Spark lambdas do not guarantee."""
    return transform(array(value), lambda x: fn(x))[0]


def with_exclusive_prefix_sum(
    df: DataFrame, sort_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Range-sort ``df`` by ``sort_cols`` and add the sum of ``value`` over all preceding rows.

    A lightweight pass over the sort columns picks ranges with roughly equal totals, one per shuffle
    partition. The full rows are then shuffled once. ``df`` is read repeatedly, so materialize it
    first.
    """
    sort_key = struct(*sort_cols)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    slice_stats = sorted(
        df.select(*sort_cols, value.alias("_amount"))
        .repartitionByRange(num_partitions * SLICES_PER_RANGE, *sort_cols)
        .groupBy(spark_partition_id().alias("number"))
        .agg(to_json(F.min(sort_key)).alias("first"), F.sum("_amount").alias("total"))
        .collect()
    )
    *slice_offsets, total = accumulate(
        (stats.total for stats in slice_stats), initial=0
    )
    ranges: dict[int, tuple[str, int]] = {}
    for stats, offset in zip(slice_stats, slice_offsets):
        ranges.setdefault(
            offset * num_partitions // max(total, 1), (stats.first, offset)
        )
    lower_bounds = from_json(
        lit(f"[{','.join(lower_bound for lower_bound, _ in ranges.values())}]"),
        ArrayType(df.select(*sort_cols).schema),
    )
    offsets = [offset for _, offset in ranges.values()]
    range_offsets = from_json(lit(str(offsets)), "array<bigint>")

    binary_search_steps = [
        1 << bit for bit in reversed(range(len(offsets).bit_length() + 1))
    ]
    range_id = aggregate(
        lit(binary_search_steps),
        lit(0),
        lambda index, step: when(
            get(lower_bounds, index + step) <= sort_key, index + step
        ).otherwise(index),
    )
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_range", range_id)
        .repartitionById(max(len(ranges), 1), "_range")
        .withColumn(
            output_col,
            get(range_offsets, "_range") + F.sum(value).over(cumulative_window) - value,
        )
        .drop("_range")
    )

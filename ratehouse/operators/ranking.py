"""Exact ranks, row numbers and medians for groups too large for one task.

``rank() OVER (PARTITION BY year ...)`` sends a whole year to a single task. These operators return
the same results while distributing each group across the cluster.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    get,
    monotonically_increasing_id,
    percentile_approx,
    pmod,
    rank,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from ratehouse.functions.arithmetic import (
    compact_mean,
    exact_sum,
    number_array,
    count_ratio,
)
from ratehouse.operators.keys import has_null_key
from ratehouse.schemas import RATE
from ratehouse.session import get_shuffle_partitions
from ratehouse.sources.scratch import broadcast_if_small, materialize

_RANGES_PER_TASK = 2
_MAX_RANGES = 20_000
_SAMPLES_PER_RANGE = 50
_BUCKET_COLUMNS = ("_range", "_salt")


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        column
    )


def _range_count(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession) * _RANGES_PER_TASK, _MAX_RANGES)


def _sample_rates(df: DataFrame, row_count: int) -> DataFrame:
    fraction = min(_range_count(df) * _SAMPLES_PER_RANGE / max(row_count, 1), 1.0)
    return df.select(col(RATE).cast("double")).sample(fraction=fraction, seed=1)


def _rate_quantiles(sample_df: DataFrame) -> list[float]:
    """Return evenly spaced rate quantiles. They only balance tasks, so approximations suffice."""
    range_count = _range_count(sample_df)
    probabilities = number_array(i / range_count for i in range(1, range_count))
    return (
        sample_df.agg(percentile_approx(RATE, probabilities, 4 * range_count)).first()[
            0
        ]
        or []
    )


def _with_range_buckets(
    df: DataFrame, group_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Add ``_range``, and ``_salt`` if needed, to form buckets of about half a task's rows.

    Ranges are ordered by ascending rate. A skewed rate that spans several quantiles gets its own
    range. Its rows are all tied and need no ordering, so they are salted by their other columns.
    """
    salts_by_split = {-math.inf: 1}
    for rate, quantile_count in Counter(
        _rate_quantiles(_sample_rates(df, row_count)) or [0.0]
    ).items():
        salts_by_split[rate] = quantile_count
        if quantile_count > 1:
            salts_by_split[math.nextafter(rate, math.inf)] = 1
    bucketizer = Bucketizer(
        splits=[*salts_by_split, math.inf], inputCol=RATE, outputCol="_range"
    )
    bucketed_df = bucketizer.transform(df).withColumn(
        "_range", col("_range").cast("int")
    )
    if max(salts_by_split.values()) == 1:
        return bucketed_df
    salt_count = get(number_array(salts_by_split.values()), col("_range"))
    return bucketed_df.withColumn(
        "_salt", pmod(xxhash64(*df.drop(*group_cols).columns), salt_count)
    )


def _bucket_key(bucketed_df: DataFrame, group_cols: Sequence[str]) -> list[str]:
    return [
        *group_cols,
        *(name for name in _BUCKET_COLUMNS if name in bucketed_df.columns),
    ]


def _compute_bucket_totals(
    bucketed_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each bucket's ``_size``, along with the size and mean of its group.

    ``_below`` and ``_above`` count the group's rows in lower and higher ranges.
    """
    group_window = Window.partitionBy(*group_cols)
    group_size = F.sum("_size").over(group_window)
    # An ordered window's default frame includes peer rows, here the other salts of the same range.
    cumulative_size = F.sum("_size").over(group_window.orderBy("_range"))
    range_size = F.sum("_size").over(group_window.orderBy("_range").rangeBetween(0, 0))
    bucket_key = _bucket_key(bucketed_df, group_cols)
    return (
        bucketed_df.groupBy(*bucket_key)
        .agg(count("*").alias("_size"), exact_sum(col(RATE)).alias("total"))
        .select(
            *bucket_key,
            "_size",
            (cumulative_size - range_size).alias("_below"),
            (group_size - cumulative_size).alias("_above"),
            group_size.alias("group_size"),
            compact_mean(F.sum("total").over(group_window), group_size).alias(
                "group_mean"
            ),
        )
    )


def with_rank_stats(
    df: DataFrame, group_cols: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Add rank statistics for each rate in its group. Rows with a null rate or group are dropped.

    The new columns are ``group_size``, ``group_mean``, ``rank`` (1 plus the count of higher rates),
    ``lower_rates`` and ``percentile`` (the fraction of the other rates that are lower).

    Rows are shuffled once and ranked within their bucket, then offset by the row counts of the
    other ranges. The input is scanned several times, so it should be materialized. Passing its
    ``row_count`` saves one of those scans.
    """
    row_count = df.count() if row_count is None else row_count
    df = df.filter(~has_null_key([*group_cols, RATE]))
    bucketed_df = _with_range_buckets(df, group_cols, row_count)
    bucket_key = _bucket_key(bucketed_df, group_cols)
    bucket_window = Window.partitionBy(*bucket_key).orderBy(RATE)
    tie_bounds = {
        "_first": rank().over(bucket_window),
        "_last": count("*").over(bucket_window),
    }
    lower_count = expr("_below + _first - 1")
    other_count = expr("greatest(group_size - 1, 1)")
    # Every row has a match, but a left join lets Spark prune it when the new columns are unused.
    return (
        bucketed_df.withColumns(tie_bounds)
        .join(_compute_bucket_totals(bucketed_df, group_cols), bucket_key, "left")
        .select(
            *df.columns,
            "group_size",
            "group_mean",
            expr("_above + _size - _last + 1").alias("rank"),
            lower_count.alias("lower_rates"),
            count_ratio(lower_count, other_count, 3).alias("percentile"),
        )
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in the given order, without moving all rows to one partition.

    Numbering restarts for each value of ``group_cols``, which must not be null.

    Rows are range-partitioned, sorted and numbered within each partition, then joined to a table of
    offsets per partition and group. Ties are broken by input partition ID, so a large set of
    duplicates can span several ranges.
    """
    sorted_df = materialize(
        df.withColumn("_split", spark_partition_id())
        .orderBy(*group_cols, *order_by, "_split")
        .select(
            *df.columns,
            spark_partition_id().alias("_range"),
            monotonically_increasing_id().alias("_position"),
        )
    )
    bucket_key = [*group_cols, "_range"]
    offset = (
        _exclusive_cumsum("size", Window.partitionBy(*group_cols).orderBy("_range"))
        - col("first")
        + 1
    )
    offsets_df = (
        sorted_df.groupBy(*bucket_key)
        .agg(count("*").alias("size"), F.min("_position").alias("first"))
        .select(*bucket_key, offset.alias("_shift"))
    )
    return sorted_df.join(broadcast_if_small(offsets_df), bucket_key).select(
        (col("_position") + col("_shift")).alias(name), *df.columns
    )


def aggregate_with_median(
    df: DataFrame, group_cols: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per group, plus the exact ``median`` of ``value``.

    Spark's ``median`` holds a group's values in one buffer. This instead numbers the rows across
    the cluster and looks up the middle one or two of each group by row number.
    """
    numbered_df = with_row_number(df, [*group_cols, value], "_row")
    bounds_sum = F.min("_row") + F.max("_row")
    median_positions = array(shiftright(bounds_sum, 1), shiftright(bounds_sum + 1, 1))
    aggregated_df = numbered_df.groupBy(*group_cols).agg(
        median_positions.alias("_row"), *aggregates
    )
    median_positions_df = aggregated_df.withColumn("_row", explode("_row"))
    return (
        numbered_df.select("_row", col(value).alias("_value"))
        .join(broadcast_if_small(median_positions_df), "_row")
        .groupBy(*aggregated_df.drop("_row").columns)
        .agg(avg("_value").alias("median"))
    )

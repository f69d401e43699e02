"""Tests for prefix sums over a global sort order."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, spark_partition_id, when

from ratehouse.llm.ordering import uniform, with_exclusive_prefix_sum
from tests.compare import get_physical_plan


def test_prefix_sum_follows_sort_order_across_partitions_with_nulls_first(spark):
    rows = [(None if n % 7 == 0 else f'k{n % 5}"é', n, n % 11) for n in range(300)]
    df = spark.createDataFrame(rows, "name string, n int, amount int")
    actual = with_exclusive_prefix_sum(
        df, ["name", "n"], col("amount"), "before"
    ).collect()
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", row[1]))
    prefix_sums = accumulate((row[2] for row in sorted_rows), initial=0)
    assert [tuple(row) for row in actual] == [
        (*row, total) for row, total in zip(sorted_rows, prefix_sums)
    ]


def test_prefix_sum_shuffles_once_and_avoids_single_partition(spark):
    result_df = with_exclusive_prefix_sum(spark.range(1000), ["id"], lit(1), "before")
    plan = get_physical_plan(result_df)
    assert (
        plan.count("Exchange") == 1
        and "SinglePartition" not in plan
        and "from_json" not in plan
    )


def test_partition_totals_are_balanced_with_skewed_amounts(spark):
    amount = when(col("id") < 2000, 20).otherwise(1)
    result_df = with_exclusive_prefix_sum(spark.range(8000), ["id"], amount, "before")
    partition_totals = [
        row[1]
        for row in result_df.groupBy(spark_partition_id()).agg(F.sum(amount)).collect()
    ]
    assert max(partition_totals) < 0.2 * sum(partition_totals)


def test_uniform_samples_cover_open_unit_interval(spark):
    sample = uniform("id")
    low, mean, high = (
        spark.range(20_000).agg(F.min(sample), avg(sample), F.max(sample)).first()
    )
    assert 0 < low < 0.001 and 0.999 < high < 1 and abs(mean - 0.5) < 0.01

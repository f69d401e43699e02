"""Test the scalable operators against naive or brute-force reference implementations."""

from __future__ import annotations

import random
import statistics
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    percent_rank,
    pmod,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from ratehouse.operators import keys, lookup, neighbours, ranking, yearly
from ratehouse.operators.components import connected_components
from ratehouse.operators.versions import get_current_rates
from ratehouse.schemas import RATE
from ratehouse.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.made_up import fact, make_df, month


@pytest.fixture(scope="module")
def skewed_rates(spark):
    """Return skewed data: a third of the rows share a year and rate, and one year has one row."""
    is_hot_key = col("id") % 3 == 0
    uniform_rate = (pmod(xxhash64("id"), lit(20_000)) - 5_000) / 1_000
    year = when(col("id") == 1, 1990).otherwise(col("id") % 5 + 2020)
    return materialize(
        spark.range(30_000, numPartitions=8).select(
            "id",
            when(is_hot_key, 2024).otherwise(year).alias("year"),
            when(is_hot_key, 5)
            .otherwise(uniform_rate)
            .cast("decimal(10,6)")
            .alias(RATE),
        )
    )


def test_rank_stats_match_window_functions(skewed_rates):
    year_window = Window.partitionBy("year")
    expected_df = skewed_rates.select(
        "id",
        F.rank().over(year_window.orderBy(desc(RATE))),
        percent_rank().over(year_window.orderBy(RATE)).cast("decimal(5,3)"),
        F.count("*").over(year_window),
    )
    ranked_df = ranking.with_rank_stats(skewed_rates, ["year"])
    assert collect_sorted_rows(
        ranked_df, "id", "rank", "percentile", "group_size"
    ) == collect_sorted_rows(expected_df)


def test_rank_stats_split_hot_key_across_partitions(skewed_rates, settings):
    settings(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    ranked_df = ranking.with_rank_stats(skewed_rates, ["year"])
    partition_ids = ranked_df.select(
        "*", spark_partition_id().alias("task")
    ).toPandas()["task"]
    assert partition_ids.value_counts().max() < len(partition_ids) / 4


def test_rank_stats_split_hot_key_without_aqe(skewed_rates, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    ranked_df = ranking.with_rank_stats(skewed_rates, ["year"])
    partition_ids = ranked_df.select(
        "*", spark_partition_id().alias("task")
    ).toPandas()["task"]
    assert partition_ids.value_counts().max() < len(partition_ids) / 4


@pytest.mark.parametrize(
    "quantiles", [[], [5.0] * 9, [-2.0, -2.0, 5.0, 5.000001, 5.000001, 99.0]]
)
def test_rank_stats_are_independent_of_range_boundaries(
    skewed_rates, monkeypatch, quantiles
):
    expected = collect_sorted_rows(ranking.with_rank_stats(skewed_rates, ["year"]))
    monkeypatch.setattr(ranking, "_rate_quantiles", lambda _: quantiles)
    assert (
        collect_sorted_rows(ranking.with_rank_stats(skewed_rates, ["year"])) == expected
    )


def test_row_numbers_restart_per_group(skewed_rates, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected_col = row_number().over(Window.partitionBy("year").orderBy(RATE, "id"))
    numbered_df = ranking.with_row_number(skewed_rates, [RATE, "id"], "line", ["year"])
    assert collect_sorted_rows(numbered_df, "id", "line") == collect_sorted_rows(
        skewed_rates.select("id", expected_col)
    )


def test_row_numbers_follow_sort_order_across_partitions(skewed_rates, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = ranking.with_row_number(
        skewed_rates.select(RATE), [desc(RATE)], "line"
    )
    row_numbers, rates = zip(*sorted(numbered_df.collect()))
    assert list(row_numbers) == list(range(1, 30_001))
    assert list(rates) == sorted(rates, reverse=True)


def test_medians_are_exact_for_odd_even_and_single_row_groups(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    groups = {size: [rng.random() for _ in range(size)] for size in (1, 2, 501, 1000)}
    rows = [
        {"size": size, "value": value}
        for size, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    result_df = ranking.aggregate_with_median(
        df, ["size"], "value", F.count("*").alias("n")
    )
    assert collect_sorted_rows(result_df) == [
        (size, size, statistics.median(groups[size])) for size in groups
    ]


@pytest.mark.parametrize(
    "years",
    [
        [2024],
        range(2000, 2000 + yearly.YEARS_PER_ROW),
        range(2000, 2001 + yearly.YEARS_PER_ROW),
        [-(2**31), -49, -1, 0, 2024, 2**31 - 2, 2**31 - 1],
    ],
)
@pytest.mark.parametrize("group", [(), ("code",)])
def test_pivoted_max_per_year_matches_group_by(spark, years, group):
    rng = random.Random(9)
    rows = [
        fact(load, entity, year, rng.choice([1, -2, None]), rng.choice(["XAA", None]))
        for load in (1, 2, 3)
        for entity in ("", "A", "A ")
        for year in years
        if entity == "A" or rng.random() < 0.5
    ]
    facts_df = make_df(spark, "ods_rates", rows)
    expected_df = facts_df.groupBy("entity", *group, "year").agg(
        F.max(RATE).alias(RATE)
    )
    result_df = yearly.max_per_year(facts_df, RATE, *group)
    assert result_df.dtypes == expected_df.dtypes
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        expected_df.dropna(subset=RATE)
    )
    assert collect_sorted_rows(result_df.where("year > 0")) == collect_sorted_rows(
        expected_df.dropna(subset=RATE).where("year > 0")
    )


def test_current_rates_preserve_extreme_dates_and_rates(spark):
    rng = random.Random(2)
    unscaled_rates = [
        10**10 - 1,
        1 - 10**10,
        0,
        1,
        -1,
        *rng.sample(range(1 - 10**10, 10**10), 500),
    ]
    load_dates = [date(1, 1, 2), date(1969, 12, 31), date(1970, 1, 1), date.max]
    expected = [
        (f"E{n} {day}", 2024, Decimal(n).scaleb(-6), day)
        for n in unscaled_rates
        for day in load_dates
    ]
    rows = [
        (
            day - timedelta(age_days),
            entity,
            None,
            year,
            Decimal(9999) if age_days else rate,
            None,
        )
        for entity, year, rate, day in expected
        for age_days in (0, 1)
    ]
    result_df = get_current_rates(make_df(spark, "ods_rates", rows))
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)


def test_upsert_updates_inserts_preserves_and_never_matches_null_keys(spark):
    def make_rates_df(*rows):
        return spark.createDataFrame(rows, "day date, code string, rate int")

    day1, day2, day3 = (date(2025, 1, day) for day in (1, 2, 3))
    target_df = make_rates_df((day1, None, 1), (day2, "old", 2), (None, "old", 3))
    source_df = make_rates_df((day1, "new", None), (day3, "new", 30), (None, "new", 40))
    assert collect_sorted_rows(
        keys.upsert(target_df, source_df, ["day"], keep=["code"])
    ) == [
        (None, "new", 40),
        (None, "old", 3),
        (day1, None, None),
        (day2, "old", 2),
        (day3, "new", 30),
    ]


@pytest.mark.parametrize("rows", [[("A", 1), ("A", 1)], [("A", None)]])
def test_validate_key_rejects_duplicate_and_null_keys(spark, rows):
    df = spark.createDataFrame([*rows, ("A ", 1)], "entity string, year int")
    with pytest.raises(keys.KeyViolation, match="'entity': 'A',"):
        keys.validate_key(df, ["entity", "year"], "sample")


@pytest.mark.parametrize("how, counted_in", [("inner", "size"), ("left", None)])
def test_lookup_join_splits_hot_key_when_too_large_to_broadcast(
    spark, settings, nothing_is_small, how, counted_in
):
    settings({"spark.sql.adaptive.enabled": "false"})
    join_key = when(col("id") % 2 == 0, 0).when(col("id") > 9, col("id") % 500)
    df = spark.range(6_000, numPartitions=16).select(join_key.alias("key"))
    lookup_df = df.where("key % 7 != 1").groupBy("key").agg(F.count("*").alias("size"))
    result_df = lookup.lookup_join(df, lookup_df, "key", how=how, counted_in=counted_in)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.join(lookup_df, "key", how)
    )
    partitions_pdf = result_df.select(
        "key", spark_partition_id().alias("task")
    ).toPandas()
    assert partitions_pdf[partitions_pdf["key"] == 0]["task"].nunique() >= 3


def test_connected_components_of_chain_star_and_ring(spark):
    nodes = random.Random(5).sample(range(400), 400)
    chain = nodes[:100]
    star = nodes[100:390]
    ring = nodes[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(ring, ring[1:] + ring[:1]),
        *zip(ring[1:], ring),
    ]
    result_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    expected = [
        (node, min(component))
        for component in (chain, star, ring)
        for node in component
    ]
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in expected if pair[0] != pair[1]
    )


def _generate_points(kind: str) -> np.ndarray:
    rng = np.random.default_rng(7)
    if kind == "cloud":
        return np.round(rng.normal(size=(500, 5)) * [1000, 300, 300, 100, 10])
    if kind == "few":
        return np.array([[0.0, 0], [3, 4], [0, 0]])
    grid_points = rng.integers(0, 4, size=(200, 3))
    return np.vstack([grid_points, np.full((100, 3), 3), [[1e6, 0, 0]]]).astype(float)


@pytest.mark.parametrize("kind", ["cloud", "ties, copies and a loner", "few"])
def test_nearest_neighbours_match_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 50)
    vectors = _generate_points(kind)
    names = [f"p{i}" for i in range(len(vectors))]
    points = pa.table(
        {"name": names, "vector": vectors.tolist(), "position": vectors.tolist()}
    )
    expected = []
    for name, vector in zip(names, vectors):
        distances = np.sqrt(np.square(vectors - vector).sum(axis=1)).tolist()
        nearest = sorted(pair for pair in zip(distances, names) if pair[1] != name)[:5]
        expected += [
            (name, rank, peer, distance)
            for rank, (distance, peer) in enumerate(nearest, 1)
        ]
    result_df = neighbours.nearest_neighbours(
        spark.createDataFrame(points), 5, cell_size=20
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


@pytest.mark.parametrize("count", [500, 4_000])
def test_approximate_search_probes_fewer_cells_with_high_recall(
    spark, monkeypatch, count
):
    monkeypatch.setattr(neighbours, "SAMPLE_SIZE", 250)
    probe_counts = []
    original_visit = neighbours._visit
    monkeypatch.setattr(
        neighbours,
        "_visit",
        lambda *args: probe_counts.append(args[0].count()) or original_visit(*args),
    )
    vectors = np.random.default_rng(count).normal(size=(count, 8)) / np.arange(1, 9)
    names = [str(i) for i in range(count)]
    points = pa.table(
        {"name": names, "vector": vectors.tolist(), "position": vectors.tolist()}
    )
    actual = neighbours.nearest_neighbours(
        spark.createDataFrame(points), 5, 100, 0.94
    ).collect()
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors
    ]
    assert len(actual) == 5 * count
    assert (
        np.mean(
            [row.distance <= kth_distances[int(row.name)] + 1e-12 for row in actual]
        )
        >= 0.9
    )
    exact_sample_probes, approximate_probes = probe_counts
    assert approximate_probes / count < exact_sample_probes / 250 / 2


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_upsert_is_exact_regardless_of_filter_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(keys, "FILTER_WORDS", words)
    target_df = spark.range(200).selectExpr("int(id) AS id", "'old' AS state")
    source_df = spark.range(170, 210).selectExpr("id", "'new' AS state")
    expected = [(row_id, "old" if row_id < 170 else "new") for row_id in range(210)]
    assert collect_sorted_rows(keys.upsert(target_df, source_df, ["id"])) == expected


def test_upsert_does_not_shuffle_unmatched_target_rows(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    target_df = spark.range(0, 2000, numPartitions=2).selectExpr("id", "'old' AS state")
    source_df = spark.range(1990, 2010).selectExpr("id", "'new' AS state")
    result_df = keys.upsert(target_df, source_df, ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert len({row.task for row in result_df.collect() if row.state == "old"}) == 2


@pytest.mark.parametrize("is_large", [False, True])
def test_detects_duplicate_keys_within_each_series(spark, request, is_large):
    if is_large:
        request.getfixturevalue("nothing_is_small")
    unique_keys = [("A", 2021), ("A", 2020 + 64), ("A ", 2020), ("B", 2020)]
    duplicate_keys = [("C", -1), ("C", 2**40), ("A", None), (None, 2020)]
    df = spark.createDataFrame(
        unique_keys + 2 * duplicate_keys + 9 * [("A", 2020)], "entity string, year long"
    )
    duplicates_df = keys.repeated_keys(df, ["entity", "year"])
    assert collect_sorted_rows(duplicates_df) == [
        ("A", 2020, 9),
        ("C", -1, 2),
        ("C", 2**40, 2),
    ]

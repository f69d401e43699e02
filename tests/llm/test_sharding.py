"""Tests that sharding produces exact shard sizes and a uniformly random shuffle."""

from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from ratehouse.llm import sharding
from ratehouse.sources.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.rows import (
    assert_no_python_udf_or_rdd,
    make_documents_df,
    make_edge_case_rows,
    with_clashing_columns,
)


def assert_shards_balanced_and_contiguous(rows: list, num_shards: int) -> None:
    expected = sorted((i % num_shards, i // num_shards) for i in range(len(rows)))
    assert sorted((row.shard, row.slot) for row in rows) == expected


def sample_hypergeometric(
    spark, num_good: int, num_bad: int, num_draws: int, num_samples: int
) -> np.ndarray:
    count_cols = (lit(count).cast("long") for count in (num_good, num_bad, num_draws))
    samples_df = spark.range(num_samples).select(
        sharding.hypergeometric(*count_cols, xxhash64("id"))
    )
    return samples_df.toArrow()[0].to_numpy()


@pytest.mark.parametrize(
    ("good", "bad", "taken"), [(7, 9, 6), (5, 2, 6), (0, 4, 2), (0, 0, 0)]
)
def test_samples_follow_hypergeometric_distribution(spark, good, bad, taken):
    frequencies = (
        np.bincount(
            sample_hypergeometric(spark, good, bad, taken, 20_000), minlength=taken + 1
        )
        / 20_000
    )
    pmf = [
        comb(good, k) * comb(bad, taken - k) / comb(good + bad, taken)
        for k in range(taken + 1)
    ]
    assert frequencies == pytest.approx(pmf, abs=0.012)


def test_hypergeometric_mean_and_std_for_large_population(spark):
    samples = sample_hypergeometric(spark, 10**10, 3 * 10**10, 40_000, 400)
    expected_std = (40_000 * 0.25 * 0.75) ** 0.5
    assert abs(samples.mean() - 10_000) < expected_std / 5
    assert samples.std() == pytest.approx(expected_std, rel=0.12)


def test_shuffle_is_uniform_and_determined_by_seed(spark):
    def get_positions(num_partitions: int, seed: int) -> np.ndarray:
        df = spark.range(0, 8003, 1, num_partitions)
        sharded_rows = (
            sharding.shuffle_into_shards(df, 8, ["id"], seed).orderBy("id").collect()
        )
        assert_shards_balanced_and_contiguous(sharded_rows, 8)
        return np.array([(row.shard, row.slot) for row in sharded_rows])

    baseline = get_positions(2, 0)
    reseeded = get_positions(2, 1)
    assert (baseline == get_positions(5, 0)).all()
    assert np.mean(baseline[:, 0] == reseeded[:, 0]) == pytest.approx(1 / 8, abs=0.02)
    assert abs(np.corrcoef(np.arange(8003), baseline[:, 1])[0, 1]) < 0.04
    bin_counts = np.histogram2d(np.arange(8003), baseline[:, 0], bins=(10, 8))[0]
    assert 30 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 110


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_edge_case_rows_round_trip_through_written_shards(spark, tmp_path, shards):
    df = with_clashing_columns(make_documents_df(spark, make_edge_case_rows()))
    sharding.write_shards(
        sharding.shuffle_into_shards(df, shards), str(tmp_path / "shards")
    )
    sharded_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, shards)
    assert Counter(
        (row.doc_id, row.text, row.source) for row in sharded_rows
    ) == Counter(make_edge_case_rows())
    assert {(row.place, row.row, row.partition) for row in sharded_rows} == {
        ("extra",) * 3
    }


def test_hot_key_does_not_cause_partition_skew(spark, monkeypatch):
    max_partition_sizes = []
    original_communication_matrix = sharding.communication_matrix

    def spy_communication_matrix(sizes_df, *args):
        max_partition_sizes.append(max(sizes_df.first().sizes))
        return original_communication_matrix(sizes_df, *args)

    monkeypatch.setattr(sharding, "communication_matrix", spy_communication_matrix)
    rows = [(None, "the same")] * 3000 + [(n, "another") for n in range(1000)]
    sharded_rows = sharding.shuffle_into_shards(
        make_documents_df(spark, rows), 8
    ).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 8)
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert max_partition_sizes[0] < 100


def test_empty_input_produces_no_shards(spark):
    assert sharding.shuffle_into_shards(make_documents_df(spark, []), 8).collect() == []


def test_sharding_uses_no_python_udfs_or_rdds(spark, monkeypatch):
    def check_and_materialize(df):
        assert_no_python_udf_or_rdd(df)
        return materialize(df)

    monkeypatch.setattr(sharding, "materialize", check_and_materialize)
    assert_no_python_udf_or_rdd(
        sharding.shuffle_into_shards(spark.range(50), 8, ["id"])
    )


def write_table(df, output_dir) -> str:
    df.write.parquet(str(output_dir / "table"))
    return str(output_dir / "table")


def count_shuffles_with_column(df, column_name: str) -> int:
    """Count the shuffles in the physical plan whose schema has the given column or nested field."""

    def count_exchanges(node) -> int:
        children = (node.children().apply(i) for i in range(node.children().size()))
        is_match = (
            node.nodeName() == "Exchange"
            and column_name in node.schema().catalogString()
        )
        return is_match + sum(map(count_exchanges, children))

    return count_exchanges(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_permute_index_produces_permutation_for_any_size(spark, size):
    permuted_df = spark.range(size).select(
        sharding.permute_index(col("id"), lit(size), lit(7))
    )
    assert collect_sorted_rows(permuted_df) == [(index,) for index in range(size)]


def test_all_permutations_of_four_rows_are_equally_likely(spark):
    position_cols = (
        sharding.permute_index(lit(index), lit(4), xxhash64("id")) for index in range(4)
    )
    counts = Counter(collect_sorted_rows(spark.range(12_000).select(*position_cols)))
    assert (
        len(counts) == 24
        and sum((count - 500) ** 2 / 500 for count in counts.values()) < 50
    )


def test_table_shuffle_is_independent_of_input_partitioning(
    spark, tmp_path, settings, monkeypatch
):
    path = write_table(spark.range(0, 8003, 1, 3), tmp_path)

    def get_positions(seed: int) -> np.ndarray:
        sharded_rows = sorted(
            sharding.shuffle_table_into_shards(spark, path, 8, seed, 1000).collect()
        )
        assert_shards_balanced_and_contiguous(sharded_rows, 8)
        return np.array([(row.shard, row.slot) for row in sharded_rows])

    baseline = get_positions(0)
    reseeded = get_positions(1)
    assert np.mean(baseline[:, 0] == reseeded[:, 0]) == pytest.approx(1 / 8, abs=0.02)
    assert np.mean(baseline[1:, 0] == baseline[:-1, 0]) == pytest.approx(
        1 / 8, abs=0.02
    )
    assert abs(np.corrcoef(np.arange(8003), baseline[:, 1])[0, 1]) < 0.04
    bin_counts = np.histogram2d(np.arange(8003), baseline[:, 0], bins=(10, 8))[0]
    assert 30 < ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum() < 110

    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(sharding, "MAX_BROADCAST_BYTES", 0)
    assert (baseline == get_positions(0)).all()


@pytest.mark.parametrize(
    ("rows", "shards"),
    [(make_edge_case_rows(), 3), (make_edge_case_rows(), 40), ([], 8)],
)
def test_table_shuffle_preserves_edge_case_rows(spark, tmp_path, rows, shards):
    extra_columns = ("_metadata", "file", "index", "runs", "a.b")
    df = with_clashing_columns(make_documents_df(spark, rows))
    path = write_table(
        df.withColumns({name: lit("extra") for name in extra_columns}), tmp_path
    )
    sharded_rows = sharding.shuffle_table_into_shards(spark, path, shards).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, shards)
    assert Counter(
        (row.doc_id, row.text, row.source) for row in sharded_rows
    ) == Counter(rows)
    assert all(
        row[name] == "extra"
        for row in sharded_rows
        for name in (*extra_columns, "block", "size")
    )


def test_table_payload_is_shuffled_once_without_python_udfs(
    spark, tmp_path, settings, monkeypatch
):
    def check_and_materialize(df):
        assert_no_python_udf_or_rdd(df)
        assert count_shuffles_with_column(df, "payload") == 0
        return materialize(df)

    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(sharding, "materialize", check_and_materialize)
    path = write_table(spark.range(50).withColumn("payload", lit(b"bytes")), tmp_path)
    sharded_df = sharding.shuffle_table_into_shards(spark, path, 8)
    assert_no_python_udf_or_rdd(sharded_df)
    assert count_shuffles_with_column(sharded_df, "payload") == 1

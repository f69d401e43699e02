"""Tests for nearest-neighbour and maximum inner product search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ratehouse.llm import vector_search
from ratehouse.llm.approximation_file import (
    ApproximationFile,
    refine_candidates,
    score_bounds,
)
from ratehouse.llm.multi_index import MultiIndex, Rotation, SubstringTables
from tests.llm.rows import (
    generate_clustered_points,
    make_embeddings_df,
    with_clashing_columns,
)

SMALL_LAYOUT = {"rows_per_shard": 400, "queries_per_block": 20}


def reference_top_k(
    points: dict[int, np.ndarray], query_ids, cost_fn, k: int = 10
) -> list[tuple]:
    """Return each query's k lowest-cost matches as (query_id, rank, vec_id, cost) by brute force."""
    return [
        (query_id, rank, neighbour_id, cost)
        for query_id in query_ids
        for rank, (cost, neighbour_id) in enumerate(
            sorted(
                (cost_fn(points[query_id], vector), vec_id)
                for vec_id, vector in points.items()
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def distance(a: np.ndarray, b: np.ndarray) -> float:
    return float(np.sqrt(np.square(a.astype(float) - b.astype(float)).sum()))


def reference_top_k_inner_product(
    points: dict[int, np.ndarray], query_ids
) -> list[tuple]:
    return [
        (*row[:3], -row[3])
        for row in reference_top_k(points, query_ids, lambda a, b: -int(a @ b))
    ]


def collect_sorted_results(df) -> list[tuple]:
    return sorted(tuple(row) for row in df.collect())


@pytest.mark.parametrize("radius", [0, 3, 4, 17, 26, 64])
def test_probing_finds_exactly_the_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    codes = np.packbits(rng.random((600, 64)) < rng.random((600, 1)) / 2, axis=1)
    tables = SubstringTables(codes)
    for code in codes[:10]:
        expected = np.flatnonzero(
            np.unpackbits(codes ^ code, axis=1).sum(axis=1) <= radius
        )
        assert tables.within(code, radius).tolist() == expected.tolist()
        assert len(tables.within(code, radius, at_least=40)) >= 40


def test_learned_rotation_is_orthogonal_and_reduces_quantisation_error():
    sample = generate_clustered_points(500, 64).astype(float)
    rotation = Rotation.learn(sample, 64)
    centred = sample - rotation.centre
    assert rotation.axes @ rotation.axes.T == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(centred @ rotation.axes).sum() > 1.03 * np.abs(centred).sum()


def test_nearest_neighbours_meet_recall_target_with_exact_distances(spark):
    points = dict(enumerate(generate_clustered_points(2400, 24)))
    df = make_embeddings_df(spark, list(points.items()))
    queries_df = df.filter("vec_id % 50 = 0")
    index = MultiIndex.build(df, sample_rows=400)
    actual = collect_sorted_results(index.nearest(queries_df, **SMALL_LAYOUT))
    expected = reference_top_k(points, range(0, 2400, 50), distance)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == distance(points[query_id], points[vec_id])
        for query_id, _, vec_id, score in actual
    )
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)
    assert 0.9 <= MultiIndex.build(df).recall(queries_df) <= 1


@pytest.mark.parametrize(
    ("rows", "length", "expected"),
    [(0, 64, 8_192), (10**6, 64, 31_250), (10**10, 64, 65_536), (10**10, 4_096, 1_024)],
)
def test_shard_size_scales_with_index_within_bounds(rows, length, expected):
    assert vector_search.choose_shard_size(rows, length) == expected


def test_recall_holds_when_shard_is_much_larger_than_sample(spark):
    points = np.random.default_rng(4).standard_normal((6000, 64)).astype(np.float32)
    df = make_embeddings_df(spark, list(enumerate(points)))
    assert (
        MultiIndex.build(df, sample_rows=300).recall(df.filter("vec_id % 100 = 0"))
        >= 0.95
    )


def test_nearest_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [(0, [1, 0]), (0, [1, 0]), (3, [1, 2]), (2, [1, 2]), (1, [1, 0])]
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [np.inf, 1], [1, 0, 0]]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1, 0])]
    )
    df = with_clashing_columns(df)
    result_df = MultiIndex.build(df).nearest(df.filter("vec_id = 0 OR vec_id >= 10"))
    assert collect_sorted_results(result_df) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


@pytest.mark.parametrize(("scale", "bits"), [(1024, 6), (1, 2), (10**7, 8)])
def test_top_inner_products_are_exact(spark, scale, bits):
    points = dict(
        enumerate(
            np.floor(generate_clustered_points(1200, 12).astype(float) * scale).astype(
                int
            )
        )
    )
    df = make_embeddings_df(spark, list(points.items()), "int64")
    queries_df = df.filter("vec_id % 25 = 0")
    result_df = ApproximationFile.build(df, bits).top_k(queries_df, **SMALL_LAYOUT)
    assert collect_sorted_results(result_df) == reference_top_k_inner_product(
        points, range(0, 1200, 25)
    )


def test_score_bounds_hold_and_prune_most_candidates():
    vectors = np.random.default_rng(1).integers(-512, 512, (4000, 32))
    bin_edges = np.tile(np.linspace(-512, 512, 65), (32, 1))
    lower, upper = next(
        score_bounds(vectors[:1], ((vectors + 512) // 16).astype(np.uint8), bin_edges)
    )
    exact_scores = vectors @ vectors[0]
    assert (lower <= exact_scores).all() and (exact_scores <= upper).all()
    candidates, _ = refine_candidates(
        vectors[0], vectors, lower, upper, np.ones(4000, bool), 10
    )
    assert (
        set(np.argsort(-exact_scores)[:10]) <= set(candidates) and len(candidates) < 60
    )


def test_top_k_skips_invalid_vectors_but_keeps_zero_vector(spark):
    valid_rows = [
        (0, [1, 1]),
        (0, [1, 1]),
        (3, [2, 0]),
        (2, [0, 2]),
        (1, [0, 0]),
        (4, [-1, 0]),
    ]
    invalid_vectors = [None, [], [1, None], [1, 1, 1], [2**62, 1], [-(2**63), 1]]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])], "int64"
    )
    df = with_clashing_columns(df)
    result_df = ApproximationFile.build(df).top_k(
        df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_results(result_df) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 1, 0),
        (0, 4, 4, -1),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1, 2])]])
def test_search_returns_no_rows_without_candidates(spark, rows):
    df = make_embeddings_df(spark, rows, "int64")
    assert MultiIndex.build(df).nearest(df).collect() == []
    assert ApproximationFile.build(df).top_k(df).collect() == []

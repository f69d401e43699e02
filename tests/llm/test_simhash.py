"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from ratehouse.llm import simhash
from ratehouse.sources.scratch import materialize
from tests.compare import get_physical_plan
from tests.llm.rows import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)

UINT64_MASK = (1 << 64) - 1


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset[int]]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_groups(fingerprints, max_distance: int) -> dict[int, frozenset[int]]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if hamming_distance(a, b) <= max_distance),
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & UINT64_MASK).bit_count()


def reference_components(rows) -> Counter:
    doc_fingerprints = [(row[0], reference_fingerprint(row[1])) for row in rows]
    groups = reference_groups([fingerprint for _, fingerprint in doc_fingerprints], 2)
    min_doc_ids = {}
    for doc_id, fingerprint in sorted(
        pair for pair in doc_fingerprints if pair[0] is not None
    ):
        min_doc_ids.setdefault(groups[fingerprint], doc_id)
    return Counter(
        (doc_id, fingerprint, min_doc_ids.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def make_corpus() -> list[tuple]:
    near_duplicates = [
        (100 + n, f"{generate_text(n % 3 + 50, 900)} {generate_text(n, n % 9)}", "a")
        for n in range(45)
    ]
    return make_edge_case_rows() + near_duplicates


def assert_groups_match_reference(spark) -> None:
    df = with_clashing_columns(make_documents_df(spark, make_corpus()))
    groups_df = simhash.near_duplicate_groups(df)
    actual = Counter(
        (r.doc_id, r.fingerprint & UINT64_MASK, r.component_id)
        for r in groups_df.collect()
    )
    assert actual == reference_components(make_corpus())

    deduplicated_df = simhash.drop_near_duplicates(df, groups_df)
    expected = reference_groups([fingerprint for _, fingerprint, _ in actual], 2)
    assert max(map(len, expected.values())) > 3
    assert deduplicated_df.dtypes == df.dtypes
    assert Counter(
        (expected[reference_fingerprint(r.text)], r.doc_id)
        for r in deduplicated_df.collect()
    ) == (
        Counter(
            {
                (expected[fingerprint], component_id)
                for _, fingerprint, component_id in actual
            }
        )
    )


def test_groups_match_brute_force_and_deduplicate_to_one_row(spark):
    assert_groups_match_reference(spark)


def test_groups_match_brute_force_with_broadcast_disabled(spark, nothing_is_small):
    assert_groups_match_reference(spark)


@pytest.mark.parametrize(
    ("distance", "crowd"), [(2, 1000), (2, 4), (2, 1), (1, 4), (3, 4)]
)
def test_oversized_buckets_preserve_connected_components(spark, distance, crowd):
    rng = random.Random(distance)
    fingerprints = {
        (
            centre
            ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(0, 5)))
        )
        - (1 << 63)
        for centre in (rng.getrandbits(64) for _ in range(3))
        for _ in range(90)
    }
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = simhash.find_near_duplicate_edges(df, distance, crowd=crowd).collect()
    assert all(hamming_distance(a, b) <= distance for a, b in edges)
    assert find_connected_components(fingerprints, edges) == reference_groups(
        fingerprints, distance
    )


def test_deduplication_shuffles_documents_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = materialize(make_documents_df(spark, make_corpus()))
    groups_df = materialize(simhash.near_duplicate_groups(df))
    assert (
        get_physical_plan(simhash.drop_near_duplicates(df, groups_df)).count("Exchange")
        == 2
    )


def test_empty_input_produces_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []

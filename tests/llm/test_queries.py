"""Tests for the built-in corpus queries and the pipeline, on sample and edge-case tables."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ratehouse.equivalent_sql import get_equivalent_sql
from ratehouse.llm import queries
from ratehouse.llm.__main__ import QUERIES, main
from ratehouse.sources.scratch import materialize
from tests.compare import assert_same_table
from tests.llm import test_personal_data, test_secret_scan
from tests.llm.rows import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_language_model import assert_base_scores, reference_base_scores
from tests.llm.test_mixing import assert_mixing_plan
from tests.llm.test_packing import get_tokenizer_path
from tests.llm.test_sharding import assert_shards_balanced_and_contiguous
from tests.llm.test_simhash import reference_components
from tests.llm.test_vector_search import (
    distance,
    reference_top_k_inner_product,
    reference_top_k,
    collect_sorted_results,
)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def assign_fold(doc_id: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.fixture(scope="module")
def corpus(small_tables) -> list[tuple]:
    return read_table_rows(small_tables, "documents", "doc_id", "text", "source")


@pytest.fixture(scope="module")
def points(small_tables) -> dict[int, np.ndarray]:
    rows = read_table_rows(small_tables, "embeddings", "vec_id", "embedding")
    return {vec_id: np.array(vector) for vec_id, vector in rows}


def test_packed_piece_checksums_match_token_ids(spark, small_tables, corpus):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text, _ in corpus
    }
    pieces = queries.packed_pieces(spark, small_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )


def test_toxicity_predictions_are_accurate_on_held_out_labels(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels", "doc_id", "toxic"))
    results = queries.toxicity_scores(spark, medium_tables).collect()
    assert all(row.held_out == (assign_fold(row.doc_id) == 0) for row in results)
    held_out_rows = [row for row in results if row.held_out and row.doc_id in labels]
    confusion = Counter((labels[row.doc_id], row.predicted) for row in held_out_rows)
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 0] >= 50 * confusion[0, 1]
    )


def test_simhash_components_match_brute_force(spark, small_tables, corpus):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(corpus)
    ]
    assert collect_sorted_results(
        queries.simhash_components(spark, small_tables)
    ) == sorted(expected)


def test_nearest_neighbours_meet_recall_target(spark, small_tables, points):
    expected = reference_top_k(
        points, [vec_id for vec_id in points if vec_id % 100 == 0], distance
    )
    actual = collect_sorted_results(queries.nearest_neighbours(spark, small_tables))
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.9 * len(expected)


def test_top_inner_products_match_brute_force(spark, small_tables, points):
    quantised = {
        vec_id: np.floor(1024 * vector).astype(int) for vec_id, vector in points.items()
    }
    expected = reference_top_k_inner_product(
        quantised, [vec_id for vec_id in points if vec_id % 100 == 0]
    )
    assert collect_sorted_results(
        queries.top_inner_products(spark, small_tables)
    ) == sorted(expected)


def test_cli_top_inner_products_output_matches_equivalent_sql(
    spark, small_tables, tmp_path
):
    main(["top_inner_products", small_tables, str(tmp_path / "top")], spark)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{small_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = pa.table(connection.sql(get_equivalent_sql("top_inner_products")))
    assert_same_table(pq.read_table(tmp_path / "top"), expected)


@pytest.mark.parametrize(
    ("query", "plain_spans"),
    [
        (queries.personal_data_spans, test_personal_data.plain_spans),
        (queries.secret_spans, test_secret_scan.plain_spans),
    ],
)
def test_span_digests_match_and_clean_documents_have_no_spans(
    spark, medium_tables, query, plain_spans
):
    texts = dict(read_table_rows(medium_tables, "documents", "doc_id", "text"))
    results = query(spark, medium_tables).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for row in results:
        expected_spans = plain_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in expected_spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        counts = {
            name[2:]: n
            for name, n in row.asDict().items()
            if name.startswith("n_") and n
        }
        assert counts == Counter(span[0] for span in expected_spans)
        assert set(span_strings) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(expected_spans)


def test_source_mix_meets_targets(spark, small_tables, corpus):
    plan = queries.source_mix(spark, small_tables).collect()
    assert_mixing_plan(plan, corpus)
    assert all(row.taken == row["size"] * row.copies for row in plan)


def test_language_model_beats_baseline_on_held_out_texts(spark, medium_tables):
    rows = read_table_rows(medium_tables, "documents", "doc_id", "text")
    results = queries.language_model_scores(spark, medium_tables).collect()
    assert_base_scores(
        results, reference_base_scores(rows, lambda doc_id: assign_fold(doc_id) == 1)
    )
    assert (
        np.mean([row.score > row.base_score for row in results if row.held_out]) > 0.9
    )


def test_shard_slots_report_size_and_checksum_per_document(spark, small_tables, corpus):
    sharded_rows = queries.shard_slots(spark, small_tables).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 8)
    assert {(*row[:4], row.grown_shard) for row in sharded_rows} == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text, _ in corpus
    }


@pytest.fixture(scope="module")
def huge_texts(spark, tmp_path_factory) -> str:
    """Write a labelled corpus with a 2 MB word, a very long text, a null and invalid UTF-8."""
    data_dir = tmp_path_factory.mktemp("huge")
    invalid_utf8_df = spark.sql("SELECT 4L, CAST(X'61FF20C3' AS STRING), 'b'")
    rows = [
        (1, "ab" * 1_000_000, "a"),
        (2, generate_text(2, 100_000), "a"),
        (3, None, None),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows).union(invalid_utf8_df))
    df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(1, 0), (2, 0), (4, 1)], "doc_id long, toxic int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


@pytest.mark.parametrize("query", QUERIES[:-2])
def test_queries_handle_huge_and_malformed_texts(spark, huge_texts, query):
    assert {row.doc_id for row in query(spark, huge_texts).collect()} == {1, 2, 3, 4}


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    # The insult and the password are synthetic test data.
    toxic_rows = [
        (n, f"{generate_text(n, 40)} grumblewit grumblewit", "a")
        for n in range(100, 130)
    ]
    clean_rows = [(n, generate_text(n, 600), "abc"[n % 3]) for n in range(200, 280)]
    near_duplicate = generate_text(200, 600).replace(" ", "\n").replace("b", "B")
    injected_rows = [
        (300, near_duplicate, "a"),
        (301, "see password=hunter22 here", "a"),
    ]
    label_rows = [
        (row[0], int(row in toxic_rows)) for row in toxic_rows[:20] + clean_rows[:60]
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    rows = make_edge_case_rows() + toxic_rows + clean_rows + injected_rows
    input_df = docs_df = with_clashing_columns(make_documents_df(spark, rows))
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        outputs[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }

    assert id_counts["toxicity"] == Counter(
        row[0] for row in rows if row not in toxic_rows
    )
    dropped_ids = id_counts["toxicity"] - id_counts["near_duplicates"]
    assert dropped_ids == Counter([2, 3, None, 2**63 - 1, 8, 9, 300])
    assert id_counts["secrets"] == id_counts["near_duplicates"]
    assert [row.text for row in outputs["secrets"] if row.doc_id == 301] == [
        "see [SECRET] here"
    ]
    assert (
        set(outputs["mixing"]) <= set(outputs["secrets"])
        and id_counts["mixing"] != id_counts["secrets"]
    )
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


def test_pipeline_packs_documents_into_full_sequences(spark, small_tables):
    lengths_df = (
        corpus_pipeline.run(spark, small_tables).groupBy("sequence_id").sum("length")
    )
    is_full = [row[1] == 4096 for row in lengths_df.orderBy("sequence_id").collect()]
    assert len(is_full) > 10 and all(is_full[:-1])


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

"""Tests that sequence packing preserves all tokens, leaves no gaps and groups similar documents."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import groupby, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ratehouse.llm.hilbert import hilbert_keys
from ratehouse.llm.packing import assemble_sequences, pack_along_curve
from ratehouse.llm.token_ids import Encoder
from tests.llm.rows import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_deduplicated_word_encoding_matches_reference_tokenizer(name):
    fragments = [
        *"aAbJIsStz09.,;:!?'\"-<|> \t\n\x0b\x1c\x00 \u0085 ̌̇éÉßẞñİΣς×µª漢🙂",
        *(
            "<|endoftext|>",
            "<|ENDOFTEXT|>",
            "'re",
            "'LL",
            "The",
            "the",
            "ing",
            " ",
            " ",
        ),
    ]
    rng = random.Random(0)
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8"))
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(20_000)
    ]
    texts += [f"x{chr(code_point)}X{chr(code_point)}" for code_point in range(0x180)]
    for text, packed_ids in zip(
        texts, encoder.encode(pa.array(texts)).to_pylist(), strict=True
    ):
        token_ids = np.frombuffer(packed_ids, encoder.format).tolist()
        assert (
            token_ids == reference_tokenizer.encode(text, add_special_tokens=False).ids
        ), text


def test_packing_round_trips_edge_cases_and_fills_sequences(spark):
    rows = make_edge_case_rows()
    df = with_clashing_columns(make_documents_df(spark, rows))
    packed_df = pack_along_curve(df, get_tokenizer_path(), 2, sequence_length=256)
    chunks = sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )

    position, reconstructed_docs = 0, Counter()
    for (doc_id, _), doc_chunks in groupby(
        chunks, lambda chunk: (chunk.doc_id, chunk.doc_position)
    ):
        token_ids = []
        for chunk in doc_chunks:
            assert (chunk.sequence_id, chunk.offset) == divmod(position, 256)
            assert (chunk.start, chunk.length) == (len(token_ids), len(chunk.token_ids))
            assert chunk.offset + chunk.length <= 256
            token_ids += chunk.token_ids
            position += chunk.length
        assert chunk.doc_tokens == len(token_ids)
        reconstructed_docs[doc_id, *token_ids] += 1
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path())
    assert reconstructed_docs == Counter(
        (row[0], *reference_tokenizer.encode(row[1] or "").ids, 2) for row in rows
    )
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(chunks))

    sequences = assemble_sequences(packed_df, -1, 256).orderBy("sequence_id").collect()
    expected_tokens = [token for chunk in chunks for token in chunk.token_ids]
    padding = [-1] * (-position % 256)
    assert [
        token for row in sequences for token in row.token_ids
    ] == expected_tokens + padding


def test_same_topic_documents_are_adjacent_regardless_of_partitioning(spark):
    topics = [
        "cat dog horse cow",
        "red green blue pink",
        "one two three four",
        "sun moon star sky",
    ]
    rows = [
        (
            n,
            " ".join(random.Random(n).choices(topics[n % 4].split(), k=300))
            + " "
            + generate_text(n, 1),
        )
        for n in range(120)
    ]

    def get_packed_doc_ids(num_partitions: int) -> list[int]:
        packed_df = pack_along_curve(
            make_documents_df(spark, rows, num_partitions), get_tokenizer_path(), 2
        )
        return [
            row.doc_id
            for row in packed_df.filter("start = 0").orderBy("doc_position").collect()
        ]

    doc_ids = get_packed_doc_ids(1)
    assert sum(a % 4 == b % 4 for a, b in pairwise(doc_ids)) > 100
    assert doc_ids == get_packed_doc_ids(5)


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack_along_curve(
            make_documents_df(spark, []), get_tokenizer_path(), 2
        ).collect()
        == []
    )

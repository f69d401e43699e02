"""Small test corpora. All texts and vectors are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import get_physical_plan

DOCUMENTS = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu ñé ößa".split()
# Column names that the operators use for outputs and intermediate results.
CLASHING_NAMES = (
    """score predicted spans size shard slot place row row_key document copies first
    fingerprint component_id count start length offset ids partition held_out toxic key rank code
    cells block chance weight target _range _salt col""".split()
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate punctuated text from random synthetic words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", ",", "."]) for word in words)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and long texts, and duplicate texts, rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "b"),
        (4, "One", "b"),
        (5, "  two Words\x1cHERE İÉ 漢字 🙂\x00 END\n", "é"),
        (6, generate_text(6, 40_000), "a"),
        (7, "x" * 20_000, "Z"),
        (8, generate_text(8, 50), "a"),
        (8, generate_text(8, 50), "a"),
        (9, generate_text(8, 50), None),
        (10, generate_text(10, 30), "b"),
        (10, generate_text(11, 30), "b"),
        (None, generate_text(12, 20), "a"),
        (None, None, None),
        (-(2**63), generate_text(13, 9), "only wordy"),
        (2**63 - 1, "", "only empty"),
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a string column to ``df`` for each name in ``CLASHING_NAMES``."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def make_embeddings_df(
    spark: SparkSession, rows: list[tuple], element_type: str = "float32"
) -> DataFrame:
    """Create a repartitioned DataFrame from (vec_id, embedding) tuples."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.type_for_alias(element_type))}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def generate_clustered_points(
    num_points: int, dimensions: int, seed: int = 0
) -> np.ndarray:
    """Generate points: half standard normal, a third in one tight cluster, and the rest outliers."""
    points = np.random.default_rng(seed).standard_normal((num_points, dimensions))
    points[::3] = points[0] + 0.02 * points[::3]
    points[1::6] *= 4
    return points.astype(np.float32)


def assert_no_python_udf_or_rdd(df: DataFrame) -> None:
    """Assert that the physical plan contains no Python UDF or RDD scan."""
    plan = get_physical_plan(df)
    assert not [
        name for name in ("Python", "Pandas", "Arrow", "ExistingRDD") if name in plan
    ]

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves its input columns, regardless of their names. Empty input
produces empty output, and long texts are never truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratehouse.llm import queries
from ratehouse.llm.mixing import apply_mix
from ratehouse.llm.secret_scan import redact_secrets
from ratehouse.llm.simhash import drop_near_duplicates
from ratehouse.llm.tables import read_table
from ratehouse.llm.toxicity import drop_toxic
from ratehouse.sources.scratch import create_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Only the text is scored (null is treated as empty), so duplicate rows get the same result.
    """
    return drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group.

    Identical rows count as duplicates, as do all texts that contain no words.
    """
    return drop_near_duplicates(docs, queries.find_duplicate_groups(docs))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[SECRET]``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, queries.train_secret_scanner(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix, emitting each row at most twice with its original id.

    A null source is its own group, null text has zero words, and duplicate rows count separately.
    """
    return apply_mix(docs, queries.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into segments of packed sequences, with their token ids.

    Null text becomes a single end token. ``doc_position`` distinguishes copies of a document.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs

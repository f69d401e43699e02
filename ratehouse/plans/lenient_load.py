"""Lenient fact load that quarantines invalid rows so they do not block a whole monthly load."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import INVALID_DATE_LABEL, date_label
from ratehouse.functions.rates import stored_rate
from ratehouse.functions.rules import first_violated_rule
from ratehouse.operators.lookup import lookup_join
from ratehouse.operators.versions import repartition_by_entity
from ratehouse.plans.fact_load import cast_to_fact_schema
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import FACT
from ratehouse.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

CONFLICT = "conflicting_copies"
_LOADED = "loaded"
_DROPPED = "dropped"
_KEY = list(FACT.key)


@scratch_scope()
def load_with_quarantine(warehouse: Warehouse, raw: DataFrame) -> list[Row]:
    """Overwrite the fact and quarantine partitions for the load dates in ``raw``.

    Rows with a null year are dropped and rows that fail validation are quarantined. Rows sharing a
    key are deduplicated if their code and stored rate match; otherwise all of them are quarantined.
    Returns the ``loaded``, ``merged``, ``dropped`` and ``quarantined`` counts per date, which sum
    to the input row count. All invalid date strings are counted and overwritten as one partition.
    """
    validated_df = raw.withColumn(
        "reason", when(col("year").isNull(), _DROPPED).otherwise(first_violated_rule())
    )
    classified_df = materialize(_classify_duplicates(validated_df))
    counts = _counts(classified_df)
    date_labels = [row.load_date for row in counts]
    valid_dates = [label for label in date_labels if label != INVALID_DATE_LABEL]

    conflict_keys_df = classified_df.filter(col("fate") == CONFLICT).select(
        *_KEY, "copies"
    )
    conflicts_df = lookup_join(
        validated_df.filter(col("reason").isNull()),
        conflict_keys_df,
        *_KEY,
        counted_in="copies",
    )
    invalid_df = validated_df.filter(col("reason") != _DROPPED)
    rejected_df = invalid_df.unionByName(
        conflicts_df.withColumn("reason", lit(CONFLICT)).drop("copies")
    )
    valid_df = repartition_by_entity(
        cast_to_fact_schema(classified_df.filter(col("fate") == _LOADED))
    )
    batch = warehouse.fact.new_batch()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.rejected_rows.write(rejected_df, date_labels),
        lambda: batch.write(valid_df, valid_dates),
    )
    warehouse.fact.publish(batch)
    for row in counts:
        log.info("lenient load: %s", row.asDict())
    return counts


def _classify_duplicates(validated_df: DataFrame) -> DataFrame:
    """Return one row per key and reason, with its row count (``copies``) and outcome (``fate``)."""

    def all_equal(col_name: str, min_value: Column, max_value: Column) -> Column:
        return min_value.eqNullSafe(max_value) & count(col_name).isin(
            lit(0), count("*")
        )

    same_code = all_equal("code", F.min("code"), F.max("code"))
    same_rate = all_equal(
        "rate", stored_rate(F.min("rate")), stored_rate(F.max("rate"))
    )
    outcome = coalesce("reason", when(same_code & same_rate, _LOADED), lit(CONFLICT))
    return validated_df.groupBy(*_KEY, "reason").agg(
        outcome.alias("fate"),
        count("*").alias("copies"),
        F.min("code").alias("code"),
        F.min("rate").alias("rate"),
    )


def _counts(classified_df: DataFrame) -> list[Row]:
    outcome = col("fate")
    row_count = col("copies")

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0))

    counts_df = classified_df.groupBy(
        date_label(col("load_date")).alias("load_date")
    ).agg(
        count_if(outcome == _LOADED).alias("loaded"),
        sum_if(outcome == _LOADED, row_count - 1).alias("merged"),
        sum_if(outcome == _DROPPED, row_count).alias("dropped"),
        sum_if(~outcome.isin(_LOADED, _DROPPED), row_count).alias("quarantined"),
    )
    return sorted(counts_df.collect())

"""Estimates from mergeable sketches, for tables too large to count or rank on every query."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    rint,
    xxhash64,
)

from ratehouse.functions.arithmetic import number_array
from ratehouse.schemas import RATE, Columns
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.scratch import broadcast_if_small, materialize

SKETCH_COLUMNS: Columns = {
    "load_date": "DATE",
    "total_rows": "BIGINT",
    "entities": "BINARY",
}
PERCENTILES = (10, 25, 50, 75, 90)

# 2^14 HyperLogLog registers: 8 kB per load and a standard error of 0.8%.
_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / _ACCURACY.
_ACCURACY = 2_000
# Each year's distribution is summarized as 2^8 - 1 quantiles, so a binary search takes 8 steps.
_SEARCH_STEPS = 8


def write_load_sketches(
    dataset: Dataset, facts_df: DataFrame, load_dates: Iterable[date] = ()
) -> None:
    """Overwrite the entity HyperLogLog sketch for each load in ``facts_df`` or ``load_dates``."""
    sketch = hll_sketch_agg(xxhash64("entity"), _LOG_REGISTERS).alias("entities")
    dataset.write(
        facts_df.groupBy("load_date").agg(count("*").alias("total_rows"), sketch),
        load_dates,
    )


def estimate_entity_counts(dataset: Dataset) -> DataFrame:
    """Estimate per-load and cumulative distinct entity counts using only the stored sketches."""
    cumulative_sketch = hll_union_agg("entities").over(Window.orderBy("load_date"))
    return dataset.read().select(
        "load_date",
        "total_rows",
        hll_sketch_estimate("entities").alias("entities_in_load"),
        hll_sketch_estimate(cumulative_sketch).alias("entities_so_far"),
    )


def _approx_quantiles(probabilities: list[float]) -> Column:
    return percentile_approx(RATE, number_array(probabilities), _ACCURACY)


def estimate_year_quantiles(current_df: DataFrame) -> DataFrame:
    """Return the exact count, min and max and five approximate percentiles of each year's rates."""
    yearly_df = current_df.groupBy("year").agg(
        count("*").alias("entity_count"),
        F.min(RATE).alias("min_rate"),
        _approx_quantiles([percentile / 100 for percentile in PERCENTILES]).alias(
            "found"
        ),
        F.max(RATE).alias("max_rate"),
    )
    percentile_cols = (
        get("found", i).alias(f"p{percentile}")
        for i, percentile in enumerate(PERCENTILES)
    )
    return yearly_df.select(
        "year", "entity_count", "min_rate", *percentile_cols, "max_rate"
    )


def estimate_percentiles(current_df: DataFrame) -> DataFrame:
    """Estimate yearly percentile ranks to within 0.01, without shuffling the rates by year.

    Each rate is located by binary search over evenly spaced quantiles of its year. The quantiles
    are computed once, so equal rates get equal estimates.
    """
    rates_df = materialize(current_df.select("entity", "year", RATE))
    num_quantiles = 2**_SEARCH_STEPS - 1
    quantiles_df = rates_df.groupBy("year").agg(
        count("*").alias("size"),
        _approx_quantiles(
            [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
        ).alias("grid"),
    )
    search_df = rates_df.join(broadcast_if_small(quantiles_df), "year").withColumn(
        "below", lit(0)
    )
    quantiles_below = col("below")
    rate_count = col("size")
    for step in (2**power for power in reversed(range(_SEARCH_STEPS))):
        is_lower = get("grid", quantiles_below + (step - 1)) < col(RATE)
        search_df = search_df.withColumn(
            "below", quantiles_below + is_lower.cast("int") * step
        )
    lower_rate_count = least(
        rint(quantiles_below / num_quantiles * rate_count), rate_count - 1
    )
    estimate = lower_rate_count / greatest(rate_count - 1, lit(1))
    return search_df.select(*rates_df.columns, estimate.alias("percentile_estimate"))

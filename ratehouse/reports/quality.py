"""Data quality checks for rates: gaps, outliers, duplicate keys and decimal overflows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    greatest,
    inline,
    lag,
    lead,
    least,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from ratehouse.functions.arithmetic import exact_mean, sorted_median
from ratehouse.functions.rates import descending_rate_key
from ratehouse.operators.keys import first_by
from ratehouse.operators.metrics import two_place_metrics
from ratehouse.operators.versions import (
    key_version_window,
    entity_year_window,
    build_entity_series,
    drop_null_rates,
    with_previous_rate,
)
from ratehouse.operators.yearly import max_per_year
from ratehouse.schemas import MART, RATE
from ratehouse.sources.scratch import broadcast_if_small, materialize

MIN_YEARS_FOR_SPREAD = 5
MAX_DEVIATIONS = 10
# A legitimate revision never changes a rate by this factor and then reverts.
GLITCH_FACTOR = 4


def get_unkeyed_current_rates(unkeyed_df: DataFrame) -> DataFrame:
    """Return the current rates from a fact table that may have duplicate keys and null load dates.

    A null load date is treated as the latest. Ties are broken by highest rate, then lowest code.
    ``tied_rows`` is the row count for the selected load date.
    """
    preferred_row = first_by(
        struct("code", RATE), descending_rate_key(col(RATE)), col("code")
    )
    per_load_df = (
        unkeyed_df.filter(
            f"entity IS NOT NULL AND year IS NOT NULL AND {RATE} IS NOT NULL"
        )
        .groupBy("entity", "year", col("load_date").alias("source_load_date"))
        .agg(preferred_row.alias("best"), count("*").alias("tied_rows"))
    )
    latest_row = max_by(
        struct("best.*", "source_load_date", "tied_rows"),
        struct(col("source_load_date").isNull(), "source_load_date"),
    )
    return (
        per_load_df.groupBy("entity", "year")
        .agg(latest_row.alias("latest"))
        .select("entity", "year", "latest.*")
        .select("entity", "code", "year", RATE, "source_load_date", "tied_rows")
    )


def find_mart_overflows(current_df: DataFrame) -> DataFrame:
    """Find derived metrics that would overflow the mart's decimal columns of scale 2."""
    # Unvalidated rates can exceed their declared precision, and so can their differences.
    widened_df = current_df.withColumn(RATE, col(RATE).cast("decimal(18,6)"))
    series_df = with_previous_rate(widened_df).select(
        "entity", "year", RATE, "previous_rate"
    )
    series_df = materialize(series_df)
    yearly_means_df = series_df.groupBy("year").agg(
        exact_mean(col(RATE)).alias("group_mean")
    )
    overflow_exprs = {
        name: when(
            metric.try_cast(MART.columns[name]).isNull(), metric.cast("decimal(10,2)")
        )
        for name, metric in two_place_metrics().items()
    }
    return (
        series_df.join(broadcast_if_small(yearly_means_df), "year")
        .withColumns(overflow_exprs)
        .unpivot(["entity", "year"], list(overflow_exprs), "column_name", "bad_value")
        .filter(col("bad_value").isNotNull())
    )


def find_gaps(facts_df: DataFrame) -> DataFrame:
    """Find each entity's ranges of missing years between two years with non-null rates.

    ``null_years`` counts the years in the gap that were loaded, but only with null rates.
    """
    year_window = entity_year_window()
    year = col("year")
    previous_year = col("previous_year")
    return (
        max_per_year(
            facts_df.withColumn("known", col(RATE).isNotNull().cast("int")), "known"
        )
        .withColumn("position", row_number().over(year_window))
        .filter(col("known") == 1)
        .withColumn("previous_year", lag("year").over(year_window))
        .withColumn(
            "null_years", col("position") - lag("position").over(year_window) - 1
        )
        .filter(year > previous_year + 1)
        .select(
            "entity",
            (previous_year + 1).alias("gap_start"),
            (year - 1).alias("gap_end"),
            (year - 1 - previous_year).alias("missing_years"),
            "null_years",
        )
    )


def find_outliers(current_df: DataFrame) -> DataFrame:
    """Find rates outside 0-100 or over ten median absolute deviations from the entity median."""
    rate = col(RATE)
    median = col("median_rate")
    mad = col("mad")
    abs_deviations = transform("rates", lambda value: F.abs(value - median))
    is_mad_outlier = (
        (col("size") >= MIN_YEARS_FOR_SPREAD)
        & (mad > 0)
        & (F.abs(rate - median) > mad * MAX_DEVIATIONS)
    )
    reason = when(~rate.between(0, 100), "out_of_range").when(
        is_mad_outlier, "far_from_median"
    )
    return (
        build_entity_series(current_df)
        .withColumn("sorted", sort_array("rates"))
        .withColumn("median_rate", sorted_median(col("sorted")))
        .withColumn("distances", sort_array(abs_deviations))
        .withColumns({"mad": sorted_median(col("distances")), "size": size("rates")})
        .select("*", inline(arrays_zip("years", "rates")).alias("year", RATE))
        .select("entity", "year", RATE, "median_rate", "mad", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def find_glitches(facts_df: DataFrame) -> DataFrame:
    """Find rates that were off by a large factor in one load and corrected in the next.

    They never appear in the current rates, but the mart published each until ``corrected_on``.
    """
    version_window = key_version_window()
    rate = col(RATE)
    previous_rate = col("rate_before")
    next_rate = col("rate_after")
    min_adjacent = least(previous_rate, next_rate)
    max_adjacent = greatest(previous_rate, next_rate)
    return (
        drop_null_rates(facts_df)
        .select(
            "load_date",
            "entity",
            "year",
            RATE,
            lag(RATE).over(version_window).alias("rate_before"),
            lead(RATE).over(version_window).alias("rate_after"),
            lead("load_date").over(version_window).alias("corrected_on"),
        )
        .filter((previous_rate > 0) & (next_rate > 0))
        .filter(
            (rate >= max_adjacent * GLITCH_FACTOR)
            | (rate * GLITCH_FACTOR <= min_adjacent)
        )
    )

"""Queries for the dashboard's three summaries. Inputs have one row per entity and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, lit

from ratehouse.functions.arithmetic import exact_mean
from ratehouse.functions.rates import band
from ratehouse.schemas import CATEGORY, RATE

# Dashboard list sizes and lookback spans. Spans count back from the latest year, both ends inclusive.
TOP_N = 50
TREND_ENTITY_COUNT = 15
RECENT_SPAN = 5
TREND_SPAN = 10


def within_span(latest_year: Column, span: int) -> Column:
    """Return whether a row's year is at most ``span`` years before ``latest_year``."""
    return col("year") >= greatest(latest_year, lit(span - 2**31)) - span


def get_top_rates(rates_df: DataFrame, year: Column) -> DataFrame:
    """Return the ``TOP_N`` rows with the highest rates in ``year``, breaking ties by entity."""
    return (
        rates_df.filter(col("year") == year).orderBy(desc(RATE), "entity").limit(TOP_N)
    )


def get_top_entities_by_mean(rates_df: DataFrame, latest_year: Column) -> DataFrame:
    """Return the top ``TREND_ENTITY_COUNT`` entities by recent mean, breaking ties by entity."""
    return (
        rates_df.filter(within_span(latest_year, RECENT_SPAN))
        .groupBy("entity")
        .agg(exact_mean(col(RATE)).alias("recent_mean"))
        .orderBy(desc("recent_mean"), "entity")
        .limit(TREND_ENTITY_COUNT)
    )


def compute_band_statistics(rates_df: DataFrame) -> DataFrame:
    """Compute count, mean, min and max rate per band and year, by descending year and mean."""
    return (
        rates_df.groupBy(band(col(RATE)).alias(CATEGORY), "year")
        .agg(
            count("*").alias("country_count"),
            exact_mean(col(RATE)).cast("decimal(10,2)").alias("avg_rate"),
            F.min(RATE).alias("min_rate"),
            F.max(RATE).alias("max_rate"),
        )
        .orderBy(desc("year"), desc("avg_rate"), desc("max_rate"))
    )

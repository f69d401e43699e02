"""Dashboard metrics computed directly from the load history, without building the mart."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from ratehouse.functions.arithmetic import exact_mean, mean_from_sum
from ratehouse.functions.dates import date_array
from ratehouse.functions.rates import BANDS, band, band_index, trend
from ratehouse.operators import highlights
from ratehouse.operators.keys import first_by
from ratehouse.operators.versions import (
    repartition_by_entity,
    get_rates_as_of_dates,
    get_current_rates,
    build_entity_series,
    get_latest_per_key,
    drop_null_rates,
    get_recent_years,
    with_previous_rate,
)
from ratehouse.operators.yearly import in_years
from ratehouse.schemas import CATEGORY, RATE, RATE_TYPE, TOP, TRENDS
from ratehouse.sources.scratch import broadcast_if_small, materialize

MAX_INTERPOLATED_GAP = 3


def _get_labelled_series(facts: DataFrame, top_entities: DataFrame) -> DataFrame:
    """Return the current rates, with band and trend, of the top-k entities in ``top_entities``."""
    # Unlike a join, an IN filter is pushed down to the Parquet scan.
    top_facts = facts.filter(
        col("entity").isin([row.entity for row in top_entities.collect()])
    )
    return with_previous_rate(
        get_latest_per_key(repartition_by_entity(drop_null_rates(top_facts)))
    ).withColumns(
        {CATEGORY: band(col(RATE)), "trend_direction": trend(col("rate_change"))}
    )


def _get_current_rates_for_years(
    facts: DataFrame, years: range, are_current: bool
) -> DataFrame:
    rates = (
        facts.filter(in_years(years))
        if are_current
        else get_current_rates(facts, years)
    )
    return rates.select("entity", "year", RATE)


def get_latest_year_top_rates(facts: DataFrame, are_current: bool = False) -> DataFrame:
    """Return the 50 highest rates of the latest year, in rank order.

    Only that year is shuffled. If ``are_current`` is set (one row per entity and year), that shuffle
    is skipped too. Ranks can be computed from the top 50 alone, as no other entity outranks them.
    """
    latest_year_range = get_recent_years(facts)
    year = lit(latest_year_range.start)
    top_entities = highlights.get_top_rates(
        _get_current_rates_for_years(facts, latest_year_range, are_current), year
    )
    top_rates = highlights.get_top_rates(
        _get_labelled_series(facts, top_entities), year
    )
    rank = F.rank().over(Window.partitionBy("year").orderBy(desc(RATE)))
    ranked = top_rates.withColumn("rank_by_year", rank).select(*TOP.columns)
    return ranked.orderBy(desc(RATE), "entity")


def compute_top_list_turnover(facts: DataFrame) -> DataFrame:
    """Return the entities that entered or left the published top 50 in each load after the first.

    Each load's list covers the latest year known as of that load. ``place`` is the position gained
    or lost. Each task limits its rates to 50 per load before the shuffle.
    """
    max_year_with_rate = F.max(
        when(col(RATE).isNotNull(), col("year")).otherwise(-(2**31))
    )
    loads = sorted(facts.groupBy("load_date").agg(max_year_with_rate).collect())
    load_dates = [day for day, _ in loads]
    latest_years = list(accumulate((y for _, y in loads), max))
    load_date_array = date_array(load_dates)
    load_date = col("load_date")
    load_no = array_position(load_date_array, col("as_of")).cast("int")
    next_load_date = get(load_date_array, load_no)
    position = row_number().over(
        Window.partitionBy("as_of").orderBy(desc(RATE), "entity")
    )
    # Each row emits an entry on its load date and an exit on the next. Same-date pairs cancel out.
    return (
        get_rates_as_of_dates(facts.filter(col("year").isin(latest_years)), load_dates)
        .filter(col("year") == get(lit(latest_years).cast("array<int>"), load_no - 1))
        .withColumn("place", position)
        .filter(col("place") <= highlights.TOP_N)
        .withColumns({"entered": col("as_of"), "left": next_load_date})
        .unpivot(["entity", "place"], ["entered", "left"], "change_type", "load_date")
        .filter(load_date > get(load_date_array, 0))
        .withColumn(
            "events", count("*").over(Window.partitionBy("load_date", "entity"))
        )
        .filter(col("events") == 1)
        .select("load_date", "entity", "change_type", "place")
    )


def get_top_entity_trends(facts: DataFrame, are_current: bool = False) -> DataFrame:
    """Return the last decade for the 15 entities with the highest recent mean, by entity and year.

    Ranks are computed without a sort, by counting each year's higher rates for at most 15 entities.
    """
    decade = get_recent_years(facts, highlights.TREND_SPAN)
    current_rates = _get_current_rates_for_years(facts, decade, are_current)
    current_rates = current_rates if are_current else materialize(current_rates)
    top_entities = highlights.get_top_entities_by_mean(
        current_rates, lit(decade.stop - 1)
    )
    in_decade = in_years(decade)
    trend_columns = [name for name in TRENDS.columns if name != "rank_by_year"]
    top_series = broadcast_if_small(
        _get_labelled_series(facts, top_entities)
        .filter(in_decade)
        .select(*trend_columns)
    )
    return (
        current_rates.select("year", col(RATE).alias("other_rate"))
        .join(top_series, "year")
        .filter(col("other_rate") >= col(RATE))
        .groupBy(*trend_columns)
        .agg(
            (count_if(col("other_rate") > col(RATE)) + 1)
            .cast("int")
            .alias("rank_by_year")
        )
        .select(*TRENDS.columns)
        .orderBy("entity", "year")
    )


def compute_headline_metrics(facts: DataFrame, are_current: bool = False) -> DataFrame:
    """Return one row for the latest year: mean rate, entity count and highest-rate entity."""
    return (
        _get_current_rates_for_years(facts, get_recent_years(facts), are_current)
        .groupBy("year")
        .agg(
            exact_mean(col(RATE)).cast("decimal(10,2)").alias("avg_rate"),
            count("*").alias("entity_count"),
            first_by(col("entity"), -col(RATE), col("entity")).alias("worst_entity"),
            F.max(RATE).alias("worst_rate"),
        )
    )


def build_chart_series(current_rates: DataFrame) -> DataFrame:
    """Build an array per entity with one rate per calendar year of its history, null for gaps."""

    def left_pad_with_nulls(rate: Column, index: Column) -> Column:
        gap_years = coalesce(get("years", index) - get("years", index - 1) - 1, lit(0))
        return array_append(array_repeat(lit(None).cast(RATE_TYPE), gap_years), rate)

    return build_entity_series(current_rates).select(
        "entity",
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
        size("years").alias("known_years"),
        flatten(transform("rates", left_pad_with_nulls)).alias("rates"),
    )


def interpolate_short_gaps(
    current_rates: DataFrame, max_gap_years: int = MAX_INTERPOLATED_GAP
) -> DataFrame:
    """Return the current rates with gaps of up to ``max_gap_years`` linearly interpolated.

    Added rows are flagged ``interpolated``. Longer gaps could hide a whole crisis and are not filled.
    """
    years_apart = col("years_apart")
    years_back = col("years_back")
    years_to_fill = (
        when(years_apart <= max_gap_years + 1, years_apart - 1).otherwise(0).cast("int")
    )
    interpolated_rate = mean_from_sum(
        col(RATE) * years_apart - col("rate_change") * years_back, years_apart
    )
    return (
        with_previous_rate(current_rates)
        .withColumn("years_back", explode(sequence(lit(0), years_to_fill)))
        .select(
            "entity",
            (col("year") - years_back).alias("year"),
            when(years_back > 0, interpolated_rate.cast(RATE_TYPE))
            .otherwise(col(RATE))
            .alias(RATE),
            (years_back > 0).alias("interpolated"),
        )
    )


def pivot_band_counts(current_rates: DataFrame) -> DataFrame:
    """Count entities per year, with one column for each band."""
    index = band_index(col(RATE))
    band_counts = (
        count_if(index == position).alias(name.lower().replace(" ", "_"))
        for position, name in enumerate(BANDS)
    )
    return current_rates.groupBy("year").agg(
        *band_counts, count("*").alias("entity_count")
    )

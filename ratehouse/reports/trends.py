"""Global and regional trend reports. All take the current rates as input."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from ratehouse.functions import rates
from ratehouse.functions.arithmetic import (
    exact_mean,
    exact_sum,
    mean_from_sum,
    count_ratio,
)
from ratehouse.operators.keys import first_by
from ratehouse.operators.ranking import aggregate_with_median, with_rank_stats
from ratehouse.operators.versions import with_previous_rate, get_year_over_year_changes
from ratehouse.schemas import RATE
from ratehouse.sources.scratch import broadcast_if_small, materialize

UNKNOWN = "Unknown"
MOVERS_PER_YEAR = 10
MIN_YEARS_FOR_VOLATILITY = 5

_DECIMAL_SCALE_4 = "decimal(10,4)"


def _coalesce_unknown(col_name: str) -> Column:
    return coalesce(col_name, lit(UNKNOWN)).alias(col_name)


def compute_world_trend(current_df: DataFrame) -> DataFrame:
    """Compute the yearly mean rate and its change, overall and for entities in both years."""
    matched_change = when(col("years_apart") == 1, col("rate_change"))
    yearly_df = (
        with_previous_rate(current_df)
        .groupBy("year")
        .agg(
            count("*").alias("entity_count"),
            exact_mean(col(RATE)).alias("mean"),
            count(matched_change).alias("matched_count"),
            exact_mean(matched_change).cast(_DECIMAL_SCALE_4).alias("matched_change"),
        )
    )
    year_window = Window.orderBy("year")
    is_consecutive = lag("year").over(year_window) + 1 == col("year")
    change = when(is_consecutive, col("mean") - lag("mean").over(year_window))
    return yearly_df.select(
        "year",
        "entity_count",
        col("mean").cast(_DECIMAL_SCALE_4).alias("avg_rate"),
        change.cast(_DECIMAL_SCALE_4).alias("avg_change"),
        "matched_count",
        "matched_change",
    )


def _aggregate_by_country(current_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compute the count, sum and sum of squares of rates per ``region``, ``country`` and year.

    Rates are pre-aggregated by code before the join to ``countries_df`` to avoid join key skew.
    Null and unmatched codes are grouped into a single unknown country.
    """
    lookup_df = countries_df.select(
        "code", col("code").alias("country"), "world_region"
    )
    agg_exprs = {
        "size": count("*"),
        "total": exact_sum(col(RATE)),
        "squares": F.sum(col(RATE).cast("double") ** 2),
    }
    return (
        current_df.groupBy("code", "year")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(lookup_df.withColumnRenamed("world_region", "region"), "code", "left")
        .groupBy(_coalesce_unknown("region"), _coalesce_unknown("country"), "year")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )


def compute_area_trends(current_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compute yearly country, region and world means and their difference from the world mean."""
    area_df = (
        _aggregate_by_country(current_df, countries_df)
        .withColumn("world", lit("World"))
        .unpivot(
            ["year", "size", "total"],
            ["country", "region", "world"],
            "area_level",
            "area",
        )
        .groupBy("area_level", "area", "year")
        .agg(
            F.sum("size").alias("entity_count"),
            mean_from_sum(F.sum("total"), F.sum("size")).alias("mean"),
        )
    )
    mean = col("mean")
    world_mean = F.max(when(col("area_level") == "world", mean)).over(
        Window.partitionBy("year")
    )
    return area_df.select(
        "area_level",
        "area",
        "year",
        "entity_count",
        mean.cast(_DECIMAL_SCALE_4).alias("avg_rate"),
        (mean - world_mean).cast(_DECIMAL_SCALE_4).alias("diff_from_world"),
    )


def summarize_decades(current_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compute the mean rate, decade-over-decade change and worst year per country and decade.

    The worst year has the highest mean rate; ties are broken by earliest year.
    """
    year = col("year").cast("bigint")
    mean = col("mean")
    decade_window = Window.partitionBy("code").orderBy("decade")
    is_consecutive = lag("decade").over(decade_window) + 10 == col("decade")
    change = when(is_consecutive, mean - lag(mean).over(decade_window))
    worst_year = first_by(col("year"), -mean_from_sum(col("total"), col("size")), year)
    return (
        _aggregate_by_country(current_df, countries_df)
        .groupBy(
            col("country").alias("code"), (year - pmod(year, lit(10))).alias("decade")
        )
        .agg(
            F.sum("size").alias("rate_count"),
            mean_from_sum(F.sum("total"), F.sum("size")).alias("mean"),
            worst_year.alias("worst_year"),
        )
        .select(
            "code",
            "decade",
            "rate_count",
            mean.cast(_DECIMAL_SCALE_4).alias("avg_rate"),
            change.cast(_DECIMAL_SCALE_4).alias("avg_change"),
            "worst_year",
        )
    )


def decompose_variance(current_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Decompose each year's rate variance into three additive components.

    These are the variance between regions, between countries in a region, and within countries.
    """
    group_sum_of_squares = col("total").cast("double") ** 2 / col("size")

    def sum_by(df: DataFrame, *group_cols: str) -> DataFrame:
        measure_cols = df.drop("region", "country", "year").columns
        return df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in measure_cols)
        )

    def variance_between(finer_col: str, coarser_col: str) -> Column:
        return greatest(col(finer_col) - col(coarser_col), lit(0.0)) / col("size")

    country_totals_df = _aggregate_by_country(current_df, countries_df).withColumn(
        "by_country", group_sum_of_squares
    )
    region_totals_df = sum_by(country_totals_df, "region", "year").withColumn(
        "by_region", group_sum_of_squares
    )
    world_totals_df = sum_by(region_totals_df, "year").withColumn(
        "by_world", group_sum_of_squares
    )
    return world_totals_df.select(
        "year",
        col("size").alias("entity_count"),
        variance_between("squares", "by_world").alias("variance"),
        variance_between("by_region", "by_world").alias("between_regions"),
        variance_between("by_country", "by_region").alias("between_countries"),
        variance_between("squares", "by_country").alias("within_countries"),
    )


def rank_within_country(current_df: DataFrame) -> DataFrame:
    """Rank entities per country code and year, and compute their difference from the group mean."""
    with_code_df = current_df.filter(col("code").isNotNull()).select(
        "entity", "year", "code", RATE
    )
    return with_rank_stats(materialize(with_code_df), ["code", "year"]).select(
        *with_code_df.columns,
        col("group_size").alias("entity_count"),
        col("rank").cast("int").alias("rank_in_country"),
        (col(RATE) - col("group_mean"))
        .cast("decimal(10,2)")
        .alias("diff_from_country_avg"),
    )


def compute_ranking_stability(current_df: DataFrame) -> DataFrame:
    """Measure year-over-year ranking stability for entities present in both years.

    ``rank_correlation`` is Spearman's correlation, using average ranks for ties. An entity is in
    the worst decile if fewer than 10% of entities have a higher rate.
    """
    changes_df = get_year_over_year_changes(current_df).withColumnsRenamed(
        {"previous_rate": "before", RATE: "now"}
    )
    unpivoted_df = materialize(
        changes_df.unpivot(["entity", "year"], ["before", "now"], "side", RATE)
    )
    higher_rate_count = col("rank") - 1
    rank_exprs = {
        "place": col("lower_rates") - higher_rate_count,
        "worst": higher_rate_count * 10 < col("group_size"),
    }
    pivot_exprs = (
        F.max(when(col("side") == period, expr)).alias(f"{name}_{period}")
        for name, expr in rank_exprs.items()
        for period in ("before", "now")
    )
    stddev_product = stddev_pop("place_before") * stddev_pop("place_now")
    correlation = try_divide(covar_pop("place_before", "place_now"), stddev_product)
    return (
        with_rank_stats(unpivoted_df, ["year", "side"])
        .groupBy("entity", "year")
        .agg(*pivot_exprs)
        .groupBy("year")
        .agg(
            count("*").alias("entity_count"),
            correlation.alias("rank_correlation"),
            count_if("worst_before").alias("in_worst_tenth"),
            count_if(col("worst_before") & col("worst_now")).alias(
                "still_in_worst_tenth"
            ),
        )
    )


def compute_volatility(current_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    """Compute the mean rate and the mean and exact median volatility per region and economy type.

    An entity's volatility is the standard deviation of its rates. Its latest code is the join key
    to ``countries_df``.
    """
    rate = col(RATE).cast("double")
    entity_stats_df = (
        current_df.groupBy("entity")
        .agg(
            count("*").alias("years"),
            max_by("code", "year").alias("code"),
            avg(rate).alias("level"),
            stddev_samp(rate).alias("volatility"),
        )
        .filter(col("years") >= MIN_YEARS_FOR_VOLATILITY)
        .join(broadcast_if_small(countries_df), "code", "left")
        .select(
            _coalesce_unknown("world_region"),
            _coalesce_unknown("economy"),
            "level",
            "volatility",
        )
    )
    return aggregate_with_median(
        entity_stats_df,
        ["world_region", "economy"],
        "volatility",
        count("*").alias("entity_count"),
        avg("level").alias("avg_level"),
        avg("volatility").alias("avg_volatility"),
    ).withColumnRenamed("median", "median_volatility")


def count_change_directions(current_df: DataFrame) -> DataFrame:
    """Count improving, worsening and stable entities per year, and compute the worsening share."""
    change = col("rate_change")
    worsening_count = count_if(change > 0)
    return (
        with_previous_rate(current_df)
        .groupBy("year")
        .agg(
            count_if(change < 0).alias("improving"),
            worsening_count.alias("worsening"),
            count_if(change == 0).alias("stable"),
            count_if(change.isNull()).alias("no_previous"),
            count_ratio(worsening_count, count(change), 4).alias("worsening_share"),
        )
    )


def find_top_movers(current_df: DataFrame, top_n: int = MOVERS_PER_YEAR) -> DataFrame:
    """Return each year's largest rate increases and decreases, breaking ties by entity name.

    Spark applies the limit within each task before the shuffle, so a year's full set of rows is
    never shuffled to a single partition.
    """
    change = col("rate_change")
    rank_window = Window.partitionBy("year", "trend_direction").orderBy(
        F.abs(change).desc(), "entity"
    )
    return (
        get_year_over_year_changes(current_df)
        .filter(change != 0)
        .withColumn("trend_direction", rates.trend(change))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("year", "trend_direction", "place", "entity", RATE, "rate_change")
    )


def count_band_transitions(current_df: DataFrame) -> DataFrame:
    """Count yearly band transitions, including no change, with their share of the source band."""
    grouped_transitions = get_year_over_year_changes(current_df).groupBy(
        "year",
        rates.band(col("previous_rate")).alias("from_category"),
        rates.band(col(RATE)).alias("to_category"),
    )
    entity_count = col("entity_count")
    source_band_total = F.sum(entity_count).over(
        Window.partitionBy("year", "from_category")
    )
    return grouped_transitions.agg(count("*").alias("entity_count")).withColumn(
        "share", count_ratio(entity_count, source_band_total, 4)
    )

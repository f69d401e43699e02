"""Time-series reports per entity. Every report takes the current rates as input."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    first,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    regr_slope,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ratehouse.functions.arithmetic import exact_mean
from ratehouse.functions.rates import BAND_LIMITS
from ratehouse.operators.versions import entity_year_window
from ratehouse.schemas import RATE
from ratehouse.sources.scratch import broadcast_if_small, materialize

# Lower bound of the two highest bands.
HIGH_RATE_THRESHOLD = BAND_LIMITS[-2]
CRISIS_YEARS = (2008, 2020)
YEARS_TO_PEAK = 2
TURNING_POINT_NEIGHBOURS = 2
MIN_YEARS_FOR_SENSITIVITY = 5
MIN_YEARS_FOR_REGRESSION = 3


def _peak_sort_key() -> Column:
    """Return a sort key whose maximum is the highest rate, with ties broken by earliest year."""
    return struct(col(RATE), (-col("year").cast("bigint")).alias("earliness"), "year")


def find_high_rate_spells(current_rates: DataFrame, latest_year: Column) -> DataFrame:
    """Find each run of consecutive years that an entity spent in the two highest bands."""
    spell_id = col("year").cast("bigint") - row_number().over(entity_year_window())
    return (
        current_rates.filter(col(RATE) >= HIGH_RATE_THRESHOLD)
        .withColumn("spell", spell_id)
        .groupBy("entity", "spell")
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            count("*").cast("int").alias("spell_years"),
            F.max(RATE).alias("peak_rate"),
            F.max(_peak_sort_key())["year"].alias("peak_year"),
        )
        .drop("spell")
        .withColumn("ongoing", col("end_year") == latest_year)
    )


def compute_crisis_impact(
    current_rates: DataFrame, crisis_years: Sequence[int] = CRISIS_YEARS
) -> DataFrame:
    """Compute the baseline-to-peak rise and the recovery year per entity and crisis.

    The baseline is the rate in the year before the crisis. The peak is the maximum over the crisis
    year and the next two. An entity has recovered once its rate is back at or below the baseline.
    """
    year = col("year")
    rate = col(RATE)
    crisis_year = col("crisis_year")
    crisis_window = Window.partitionBy("entity", "crisis_year")
    base_rate = F.max(when(year == crisis_year - 1, rate)).over(crisis_window)
    peak = F.max(
        when(year.between(crisis_year, crisis_year + YEARS_TO_PEAK), _peak_sort_key())
    ).over(crisis_window)
    is_recovered = (
        (col("rise") > 0) & (year > col("peak_year")) & (rate <= col("base_rate"))
    )
    return (
        current_rates.filter(year >= min(crisis_years) - 1)
        .withColumn("crisis_year", explode(lit(sorted(set(crisis_years)))))
        .filter(year >= crisis_year - 1)
        .withColumns({"base_rate": base_rate, "peak": peak})
        .withColumns({"peak_rate": col("peak")[RATE], "peak_year": col("peak.year")})
        .withColumn("rise", col("peak_rate") - col("base_rate"))
        .filter(col("rise").isNotNull())
        .groupBy("entity", "crisis_year", "base_rate", "peak_rate", "peak_year", "rise")
        .agg(F.min(when(is_recovered, year)).alias("recovery_year"))
    )


def find_turning_points(current_rates: DataFrame) -> DataFrame:
    """Find local extrema: rates strictly above or below the two calendar years on either side."""
    window = entity_year_window()
    rate = col(RATE)
    radius = TURNING_POINT_NEIGHBOURS
    neighbours = [
        lag(rate, offset).over(window)
        for offset in range(-radius, radius + 1)
        if offset
    ]
    year_span = lead("year", radius).over(window).cast("bigint") - lag(
        "year", radius
    ).over(window)
    neighbour_max = greatest(*neighbours)
    neighbour_min = least(*neighbours)
    turn_type = when(rate > neighbour_max, "peak").when(rate < neighbour_min, "trough")
    years_since_last = col("year") - lag("year").over(entity_year_window("turn_type"))
    return (
        current_rates.select(
            "entity",
            "year",
            when(year_span == 2 * radius, turn_type).alias("turn_type"),
            RATE,
        )
        .filter(col("turn_type").isNotNull())
        .withColumn("years_since_last", years_since_last)
    )


def compute_world_sensitivity(current_rates: DataFrame) -> DataFrame:
    """Compute each entity's regression slope on, and correlation with, the world mean rate.

    Both are null if the world mean is constant over the entity's years. An entity with a constant
    rate has slope 0 and a null correlation.
    """
    rates = materialize(current_rates.select("entity", "year", RATE))
    yearly_means = rates.groupBy("year").agg(
        exact_mean(col(RATE)).cast("double").alias("world")
    )
    entity_rate = col(RATE).cast("double")
    world_rate = col("world")
    # Merging partial variances introduces rounding errors, so detect constant series by min and max.
    rate_varies = F.min(RATE) < F.max(RATE)
    covariance = when(rate_varies, covar_pop(entity_rate, world_rate)).otherwise(0.0)
    entity_variance = when(rate_varies, var_pop(entity_rate))
    world_variance = when(F.min(world_rate) < F.max(world_rate), var_pop(world_rate))
    return (
        rates.join(broadcast_if_small(yearly_means), "year")
        .groupBy("entity")
        .agg(
            count("*").cast("int").alias("years_count"),
            try_divide(covariance, world_variance).alias("sensitivity"),
            try_divide(covariance, sqrt(world_variance * entity_variance)).alias(
                "correlation"
            ),
        )
        .filter(col("years_count") >= MIN_YEARS_FOR_SENSITIVITY)
    )


def fit_linear_trends(current_rates: DataFrame) -> DataFrame:
    """Fit a least-squares line of rate on year per entity, with its residual standard deviation.

    Squared residuals are summed directly; using the moments would cause catastrophic cancellation.
    """
    rate = col(RATE).cast("double")
    year = col("year").cast("double")
    entity_window = Window.partitionBy("entity")
    with_coefficients = current_rates.withColumns(
        {
            "slope": regr_slope(rate, year).over(entity_window),
            "mean_rate": avg(rate).over(entity_window),
            "mean_year": avg(year).over(entity_window),
        }
    )
    fitted_rate = col("mean_rate") + col("slope") * (year - col("mean_year"))
    residual_variance = try_divide(F.sum((rate - fitted_rate) ** 2), count("*") - 2)
    return (
        with_coefficients.groupBy("entity")
        .agg(
            count("*").cast("int").alias("years_count"),
            first("slope").alias("slope"),
            max_by(fitted_rate, "year").alias("fitted_last"),
            sqrt(residual_variance).alias("residual_sd"),
        )
        .filter(col("years_count") >= MIN_YEARS_FOR_REGRESSION)
    )

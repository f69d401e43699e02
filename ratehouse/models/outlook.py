"""Markov chain projection of entity counts per band, based on historical transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    transform,
    when,
    zip_with,
)

from ratehouse.functions.rates import BANDS, band_index, band_name
from ratehouse.operators.versions import with_previous_rate
from ratehouse.schemas import CATEGORY, RATE

HORIZON = 10


def band_outlook(
    current: DataFrame, last_year: Column, horizon: int = HORIZON
) -> DataFrame:
    """Project the expected entity count per band from ``last_year`` to ``horizon`` years ahead.

    A band with no observed outgoing transitions is treated as an absorbing state.
    """
    bands = range(len(BANDS))
    origin = when(col("years_apart") == 1, band_index(col("previous_rate")))
    transition_counts = (
        with_previous_rate(current)
        .withColumn("is_last", col("year") == last_year)
        .groupBy(origin.alias("origin"), band_index(col(RATE)).alias("target"))
        .agg(F.count("*").alias("moves"), count_if("is_last").alias("entities"))
    )

    def transition_prob(origin: int, target: int) -> Column:
        count_sql = f"sum(IF(origin = {origin} AND target = {target}, moves, 0))"
        total_sql = f"sum(IF(origin = {origin}, moves, 0))"
        return expr(
            f"coalesce(try_divide({count_sql}, {total_sql}), {int(origin == target)})"
        )

    chain = transition_counts.agg(
        array(*(array(*(transition_prob(a, b) for a in bands)) for b in bands)).alias(
            "chances"
        ),
        array(
            *(
                expr(f"coalesce(sum(IF(target = {band}, entities, 0)), 0D)")
                for band in bands
            )
        ).alias("start"),
    )

    def apply_transition(band_counts: Column, _: Column) -> Column:
        def expected_count(probs: Column) -> Column:
            inflows = zip_with(band_counts, probs, lambda count, prob: count * prob)
            return aggregate(inflows, lit(0.0), lambda acc, x: acc + x)

        return transform("chances", expected_count)

    expected = aggregate(array_repeat(lit(0), "years_ahead"), "start", apply_transition)
    return (
        chain.withColumn("years_ahead", explode(sequence(lit(0), lit(horizon))))
        .select("years_ahead", posexplode(expected).alias("band", "expected_entities"))
        .select(
            "years_ahead", band_name(col("band")).alias(CATEGORY), "expected_entities"
        )
    )

"""One-year-ahead predictions per entity, evaluated on the latest year.

Rates change in proportion to their size, so everything is on a log scale. An entity's change is
split into a global and an entity-specific component. Entity-specific changes persist for a year or
two and then revert towards the entity's mean level; both models learn the strength of these
effects. The next global change is unknown and is imputed with its historical median.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    exp,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    when,
)

from ratehouse.operators.versions import entity_year_window
from ratehouse.schemas import RATE
from ratehouse.sources.scratch import broadcast_if_small, materialize

log = logging.getLogger(__name__)

FEATURES = ("own_move_1", "own_move_2", "own_move_3", "above_usual", "next_world_move")

# Log ratio to neighbouring rates above which a rate is an outlier, e.g. a misplaced decimal point.
OUTLIER_THRESHOLD = math.log(4)
_LOWEST_RATE, _HIGHEST_RATE = 0.1, 100.0
_MAX_OWN_MOVE = 0.25
_MAX_ABOVE_USUAL = 0.5
_RIDGE = 1e-4
# Floating-point sums depend on summation order. Rounding off that noise makes runs reproducible.
_STABLE_PLACES = 6


@dataclass(frozen=True)
class Prediction:
    """One prediction per entity in ``rows``, and metrics for the held-out year in ``scores``."""

    rows: DataFrame
    scores: dict[str, float | None]


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))


def log_rate(rate: Column) -> Column:
    """Clip a non-null rate to a plausible range and return its logarithm."""
    return F.log(_clip(rate.cast("double"), _LOWEST_RATE, _HIGHEST_RATE))


def _compute_levels(current: DataFrame, held_out_year: Column) -> DataFrame:
    """Compute the outlier-corrected log ``level`` and its ``move`` before the held-out year.

    Only ``next_rate`` looks ahead. Where it belongs to the held-out year, ``is_test`` is set.
    """
    window = entity_year_window()
    year = col("year").cast("bigint")
    raw_level = col("logged")
    recent = [
        raw_level,
        *(coalesce(lag(raw_level, n).over(window), raw_level) for n in (1, 2)),
    ]
    median = sort_array(array(*recent))[1]
    has_prev_year = lag(year).over(window) == year - 1
    has_next_year = lead(year).over(window) == year + 1
    return (
        current.withColumn("logged", log_rate(col(RATE)))
        .withColumn(
            "level",
            when(F.abs(raw_level - median) > OUTLIER_THRESHOLD, median).otherwise(
                raw_level
            ),
        )
        .select(
            "entity",
            "year",
            "level",
            col(RATE).alias("last_rate"),
            when(has_prev_year, col("level") - lag("level").over(window)).alias("move"),
            when(has_next_year, lead(RATE).over(window)).alias("next_rate"),
            (year + 1 == held_out_year).alias("is_test"),
        )
        .filter(col("year") < held_out_year)
    )


def _compute_world_moves(levels: DataFrame) -> DataFrame:
    """Compute each year's global mean change, its cumulative sum and the next year's change."""
    year_window = Window.orderBy("year")
    change = col("world_move")
    inlier_change = when(F.abs("move") < OUTLIER_THRESHOLD, col("move"))
    median_change = F.median(change).over(Window.partitionBy())
    return (
        levels.groupBy("year")
        .agg(F.round(avg(inlier_change), _STABLE_PLACES).alias("world_move"))
        .withColumns(
            {
                "world_level": F.sum(change).over(year_window),
                "next_world_move": coalesce(
                    lead(change).over(year_window), median_change
                ),
            }
        )
        .fillna(0.0)
    )


def build_examples(current: DataFrame, held_out_year: Column) -> DataFrame:
    """Build ``FEATURES`` and ``next_rate`` for each entity and year before the held-out year."""
    levels = materialize(_compute_levels(current, held_out_year))
    window, zero = entity_year_window(), lit(0.0)
    entity_change = coalesce(col("move") - col("world_move"), zero)
    entity_level = col("level") - col("world_level")
    expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
    deviation = entity_level - avg(entity_level).over(expanding_window)
    return materialize(
        levels.join(broadcast_if_small(_compute_world_moves(levels)), "year")
        .withColumn("own_move_1", _clip(entity_change, -_MAX_OWN_MOVE, _MAX_OWN_MOVE))
        .withColumns(
            {
                "own_move_2": lag("own_move_1", 1, 0.0).over(window),
                "own_move_3": lag("own_move_1", 2, 0.0).over(window),
                "above_usual": _clip(deviation, -_MAX_ABOVE_USUAL, _MAX_ABOVE_USUAL),
            }
        )
        .select("entity", "last_rate", "next_rate", "level", "is_test", *FEATURES)
    )


def _fitted_score(
    estimator: LinearRegression | LogisticRegression, examples: DataFrame, label: Column
) -> Column:
    """Fit on the labelled training rows and return the linear score as a column expression."""
    train_df = (
        examples.filter(~col("is_test"))
        .select(
            array_to_vector(array(*FEATURES)).alias("features"), label.alias("label")
        )
        .filter(col("label").isNotNull())
    )
    if train_df.isEmpty():
        return lit(0.0)
    model = estimator.fit(train_df)
    weights = model.coefficients.toArray().round(_STABLE_PLACES).tolist()
    intercept = lit(round(model.intercept, _STABLE_PLACES))
    return sum(
        (col(name) * weight for name, weight in zip(FEATURES, weights)), intercept
    )


def forecast_rates(current: DataFrame, held_out_year: Column) -> Prediction:
    """Forecast the held-out year's rate for each entity that has a rate in the previous year.

    Scores are the mean absolute errors of the model and of a baseline that repeats the last rate.
    """
    examples = build_examples(current, held_out_year)
    next_rate = col("next_rate")
    change = log_rate(next_rate) - col("level")
    label = when(next_rate.isNotNull() & (F.abs(change) < OUTLIER_THRESHOLD), change)
    score = _fitted_score(
        LinearRegression(solver="normal", regParam=_RIDGE), examples, label
    )
    forecasts = examples.filter("is_test").select(
        "entity",
        "last_rate",
        next_rate.alias("actual_rate"),
        least(exp(col("level") + score), lit(_HIGHEST_RATE)).alias("predicted_rate"),
    )
    actual_rate = col("actual_rate")
    errors = forecasts.agg(
        avg(F.abs(col("predicted_rate") - actual_rate)).alias("model_error"),
        avg(F.abs(col("last_rate").cast("double") - actual_rate)).alias(
            "baseline_error"
        ),
    )
    scores = errors.first().asDict()
    log.info("forecast on the held-out year: %s", scores)
    return Prediction(forecasts, scores)


def worsening_risk(current: DataFrame, held_out_year: Column) -> Prediction:
    """Predict the probability that each entity's rate rises in the held-out year.

    The score is the area under the ROC curve, or None unless both classes are present.
    """
    examples = build_examples(current, held_out_year)
    worsened = col("next_rate") > col("last_rate")
    score = _fitted_score(
        LogisticRegression(regParam=_RIDGE), examples, worsened.cast("double")
    )
    risks = examples.filter("is_test").select(
        "entity",
        "last_rate",
        worsened.alias("worsened"),
        (1 / (1 + exp(-score))).alias("risk"),
    )
    labelled = risks.select(
        "risk", col("worsened").cast("double").alias("label")
    ).dropna()
    auc = None
    if labelled.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="risk", numBins=0
        ).evaluate(labelled)
    log.info("area under the ROC curve on the held-out year: %s", auc)
    return Prediction(risks, {"area_under_roc": auc})

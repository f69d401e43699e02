"""Analyses of the load history whose results are persisted as warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratehouse.models import common_cycles, next_year, paths, year_effects
from ratehouse.operators.versions import get_current_rates, latest_year_subquery
from ratehouse.plans.warehouse import Warehouse
from ratehouse.reports import entities, history, sketches
from ratehouse.sources.scratch import materialize


def rate_versions(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write the distinct versions of each rate to ``rate_versions`` and return them."""
    comment = "Each distinct version of a rate with its period of validity."
    return warehouse.store(
        "rate_versions", comment, history.build_version_history(facts)
    )


def year_levels(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write and return the global ``year_levels``. Also write the per-entity ``entity_offsets``."""
    model = year_effects.fit(get_current_rates(facts))
    warehouse.store(
        "entity_offsets", "Each entity's distance from the year levels.", model.offsets
    )
    return warehouse.store(
        "year_levels", "Each year's level, apart from local ones.", model.years
    )


def clusters(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write and return ``cluster_members``. Also write ``cluster_means``."""
    model = paths.cluster(paths.paths_from_history(facts))
    warehouse.store("cluster_means", "Size and mean path of each cluster.", model.means)
    return warehouse.store(
        "cluster_members", "Entities by their last decade.", model.members
    )


def cycles(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write and return ``common_cycles``. Also write the per-entity ``cycle_loadings``."""
    model = common_cycles.fit(get_current_rates(facts))
    warehouse.store(
        "cycle_loadings", "How strongly entities follow each cycle.", model.loadings
    )
    return warehouse.store(
        "common_cycles", "The cycles that many entities share.", model.cycles
    )


def peers(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write and return ``peers``, each entity's nearest neighbors over the last decade."""
    peers_df = paths.peers(paths.paths_from_history(facts))
    return warehouse.store(
        "peers", "Each entity's nearest others over the last decade.", peers_df
    )


def store_scores(
    warehouse: Warehouse, model_name: str, holdout_prediction: next_year.Prediction
) -> None:
    """Write a model's evaluation metrics for the holdout year as a single row to ``<model_name>_scores``."""
    score_cols = (
        lit(value).cast("double").alias(name)
        for name, value in holdout_prediction.scores.items()
    )
    scores_df = warehouse.spark.range(1, numPartitions=1).select(*score_cols)
    warehouse.store(
        f"{model_name}_scores",
        "The model's quality with the newest year held out.",
        scores_df,
    )


def forecasts(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write and return next year's ``forecasts``. Also write ``forecast_scores``."""
    current_df = materialize(get_current_rates(facts))
    latest_year = latest_year_subquery(facts)
    store_scores(
        warehouse, "forecast", next_year.forecast_rates(current_df, latest_year)
    )
    forecasts_df = next_year.forecast_rates(current_df, latest_year + 1).rows.drop(
        "actual_rate"
    )
    return warehouse.store(
        "forecasts", "Each entity's expected rate in the coming year.", forecasts_df
    )


def risks(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write and return the ``risks`` of a rate increase next year. Also write ``risk_scores``."""
    current_df = materialize(get_current_rates(facts))
    latest_year = latest_year_subquery(facts)
    store_scores(warehouse, "risk", next_year.worsening_risk(current_df, latest_year))
    risks_df = next_year.worsening_risk(current_df, latest_year + 1).rows.drop(
        "worsened"
    )
    return warehouse.store(
        "risks", "Each entity's risk of a rise in the coming year.", risks_df
    )


def areas(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Write and return ``area_ranks``. Also write the name-to-area mapping ``entity_areas``."""
    entity_areas_df = warehouse.store(
        "entity_areas", "The area of each name.", entities.resolve_area_names(facts)
    )
    ranks_df = entities.rank_areas(facts, entity_areas_df)
    return warehouse.store(
        "area_ranks", "Each area ranked once per year, under one name.", ranks_df
    )


ANALYSES: dict[str, Callable[[Warehouse, DataFrame], DataFrame]] = {
    analysis.__name__: analysis
    for analysis in (
        rate_versions,
        year_levels,
        clusters,
        cycles,
        peers,
        forecasts,
        risks,
        areas,
    )
}


def update_entity_counts(
    warehouse: Warehouse, facts: DataFrame, dates: Iterable[date] = ()
) -> DataFrame:
    """Update the entity sketches for the loads in ``facts`` and return estimated counts for all loads.

    Other loads keep their sketches and are not scanned. Existing sketches for ``dates`` are dropped
    even if those dates have no new rows.
    """
    sketch_dataset = warehouse.dataset(
        "reports/entity_sketches", sketches.SKETCH_COLUMNS
    )
    sketches.write_load_sketches(sketch_dataset, facts, dates)
    return sketches.estimate_entity_counts(sketch_dataset)

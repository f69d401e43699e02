"""Query entry points that run the models on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratehouse.models import common_cycles, next_year, outlook, paths
from ratehouse.operators.versions import latest_year_subquery
from ratehouse.plans import analyses
from ratehouse.plans.mart import read_current_rates
from ratehouse.plans.warehouse import scratch_warehouse
from ratehouse.sources.tables import read_table


def _read_rates_and_latest_year(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    latest_year = latest_year_subquery(read_table(spark, data_dir, "ods_rates"))
    return read_current_rates(spark, data_dir), latest_year


def similar_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's five most similar peers by their rates over the last decade."""
    return paths.peers(
        paths.paths_from_history(read_table(spark, data_dir, "ods_rates"))
    )


def trajectory_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group entities into five clusters by the level and shape of their last decade of rates."""
    with scratch_warehouse(spark) as warehouse:
        return analyses.clusters(warehouse, read_table(spark, data_dir, "ods_rates"))


def entity_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each year's global level, controlling for entities entering or leaving the data."""
    with scratch_warehouse(spark) as warehouse:
        return analyses.year_levels(warehouse, read_table(spark, data_dir, "ods_rates"))


def category_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the expected entity count per band over the next ten years."""
    return outlook.band_outlook(*_read_rates_and_latest_year(spark, data_dir))


def forecast_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each entity's rate in the latest year from the preceding years."""
    forecast = next_year.forecast_rates(*_read_rates_and_latest_year(spark, data_dir))
    with scratch_warehouse(spark) as warehouse:
        analyses.store_scores(warehouse, "forecast", forecast)
    return forecast.rows


def predict_worsening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entity's risk of a rate increase in the latest year from the preceding years."""
    risk = next_year.worsening_risk(*_read_rates_and_latest_year(spark, data_dir))
    with scratch_warehouse(spark) as warehouse:
        analyses.store_scores(warehouse, "risk", risk)
    return risk.rows


def common_cycle_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the common cycles and the entity loadings in one table.

    Where ``part`` is "cycle", ``value`` is the factor's level in ``year``; where it is "loading",
    ``value`` is the loading of ``entity`` on the factor, estimated from ``moves_used`` changes.
    """
    model = common_cycles.fit(read_current_rates(spark, data_dir))
    cycles = model.cycles.withColumnRenamed("level", "value").withColumn(
        "part", lit("cycle")
    )
    loadings = model.loadings.withColumnRenamed("loading", "value")
    combined = cycles.unionByName(loadings.withColumn("part", lit("loading")), True)
    return combined.select(
        "part", "factor_no", "year", "entity", "value", "explained_share", "moves_used"
    )

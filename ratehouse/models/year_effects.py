"""Two-way fixed effects model of the global trend: rate = year level + entity offset.

A simple yearly mean shifts whenever entities with high or low rates enter or leave the data. The
year levels of this least-squares fit do not.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    first,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
)

from ratehouse.operators.lookup import lookup_join
from ratehouse.operators.panel import SparseBlock, Panel, conjugate_gradients
from ratehouse.schemas import RATE
from ratehouse.sources.scratch import materialize

# Year patterns are held in memory up to this many entries; above it each iteration is a Spark job.
PATTERN_ENTRIES_IN_MEMORY = 1_000_000


@dataclass(frozen=True)
class YearEffects:
    """Each year's level and fit statistics in ``years``; each entity's offset in ``offsets``."""

    years: DataFrame
    offsets: DataFrame


def fit(current: DataFrame) -> YearEffects:
    """Fit year levels and entity offsets, with offsets averaging 0 in each connected component.

    Given the levels, each offset is a simple mean. Eliminating the offsets leaves one equation per
    year, solved to convergence by conjugate gradients for any number of years.
    """
    entity_window = Window.partitionBy("entity")
    rate = col(RATE).cast("double")
    rates = materialize(
        current.select(
            "entity",
            "year",
            rate.alias("rate"),
            avg(rate).over(entity_window).alias("own_mean"),
            (1 / count("*").over(entity_window)).alias("share"),
        )
    )
    with_levels = lookup_join(
        rates, _fit_year_levels(rates), "year", counted_in="entity_count"
    )
    offset = avg(col("rate") - col("year_level"))
    residual = col("rate") - col("year_level") - col("offset")
    years = (
        with_levels.withColumn("offset", offset.over(entity_window))
        .groupBy("year", "entity_count")
        .agg(
            avg("rate").alias("avg_rate"),
            first("year_level").alias("year_level"),
            sqrt(avg(residual**2)).alias("local_rms"),
        )
    )
    return YearEffects(years, with_levels.groupBy("entity").agg(offset.alias("offset")))


def _fit_year_levels(rates: DataFrame) -> DataFrame:
    per_year = rates.groupBy("year").agg(
        count("*").alias("entity_count"),
        F.sum(col("rate") - col("own_mean")).alias("excess"),
        F.sum("share").alias("entities"),
        F.sum(col("share") * col("own_mean")).alias("means"),
    )
    sums = per_year.toArrow().sort_by("year")
    excess, entities, means = (
        sums[name].to_numpy() for name in ("excess", "entities", "means")
    )
    patterns = _build_year_pattern_panel(rates)
    local_block = patterns.as_one_block(PATTERN_ENTRIES_IN_MEMORY)

    def matvec(levels: np.ndarray) -> np.ndarray:
        block_matvec = partial(_apply_normal_matrix, levels)
        return (
            patterns.sum(block_matvec)
            if local_block is None
            else block_matvec(local_block)
        )[0]

    # The initial guess makes the offsets sum to zero in every connected component, and this
    # preconditioner preserves those sums, so the components never need to be computed.
    rates_per_entity = sums["entity_count"].to_numpy().sum() / max(entities.sum(), 1)
    weights = entities * rates_per_entity
    levels = conjugate_gradients(
        matvec, excess, means / entities, lambda resid: resid / weights
    )
    table = sums.select(["year", "entity_count"]).append_column(
        "year_level", pa.array(levels)
    )
    return rates.sparkSession.createDataFrame(table)


def _build_year_pattern_panel(rates: DataFrame) -> Panel:
    """Build a panel of the distinct sets of observed years, each weighted by its entity count."""
    weight = col("count").cast("double").alias("weight")
    entries = transform(
        "years", lambda year: struct(year.alias("key"), lit(1.0).alias("value"), weight)
    )
    year_sets = rates.groupBy("entity").agg(
        sort_array(collect_list("year")).alias("years")
    )
    return Panel.of(year_sets.groupBy("years").count().select(entries.alias("entries")))


def _apply_normal_matrix(levels: np.ndarray, block: SparseBlock) -> list[np.ndarray]:
    """For each year, sum the differences between its level and each of its entities' mean level."""
    entry_levels = levels[block.columns]
    means = block.row_sums(entry_levels) / block.row_sums(block.values)
    return [block.column_sums(block.weights * (entry_levels - means[block.rows]))]

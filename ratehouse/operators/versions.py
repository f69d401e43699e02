"""Operators that reduce the load history to one rate per entity and year.

The fact table has one row per load, entity and year. Rows per entity are therefore bounded by the
number of load dates and years, regardless of table size, so per-entity windows and arrays are safe.
Rows per year, load, code or rate are unbounded, so those groups are only aggregated or split.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    col,
    collect_list,
    desc,
    explode_outer,
    lag,
    lead,
    row_number,
    sort_array,
    struct,
)

from ratehouse.functions.dates import date_array
from ratehouse.functions.packing import pack_date_and_rate, unpack_date_and_rate
from ratehouse.operators.yearly import max_per_year
from ratehouse.schemas import RATE


def drop_null_rates(facts_df: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null rate."""
    return facts_df.filter(col(RATE).isNotNull())


def repartition_by_entity(df: DataFrame) -> DataFrame:
    """Repartition by entity so that downstream per-entity and per-key windows share one shuffle.

    Fact files written this way colocate each entity's years, which speeds up reads.
    """
    return df.repartition("entity")


def get_latest_per_group(
    facts_df: DataFrame, *group_cols: str, years: range | None = None
) -> DataFrame:
    """Return the latest non-null rate and its load date per entity, ``group_cols`` and year."""
    latest_df = max_per_year(
        facts_df.withColumn("version", pack_date_and_rate()),
        "version",
        *group_cols,
        years=years,
    )
    return latest_df.withColumns(unpack_date_and_rate("version")).drop("version")


def get_current_rates(facts_df: DataFrame, years: range | None = None) -> DataFrame:
    """Return the latest non-null rate per entity and year. Newer nulls never override a rate.

    ``source_load_date`` identifies the source load. The result covers ``years`` (default: all) and
    is partitioned by entity.
    """
    return get_latest_per_group(facts_df, years=years).withColumnRenamed(
        "load_date", "source_load_date"
    )


def get_current_rates_with_codes(
    facts_df: DataFrame,
    previous_df: DataFrame | None = None,
    all_years: range | None = None,
) -> DataFrame:
    """Return the result of ``get_current_rates`` plus the ``code`` delivered with each rate.

    For incremental runs, pass the prior result as ``previous_df`` and only new loads as ``facts_df``.
    With just one or two rows per key, partial aggregation before the shuffle then gains nothing.
    Passing ``all_years``, the year range of ``facts_df``, avoids a scan to compute it.
    """
    if previous_df is None:
        return get_latest_per_key(
            get_latest_per_group(facts_df, "code", years=all_years)
        )
    previous_rates_df = previous_df.selectExpr(
        "entity", "year", "code", RATE, "source_load_date AS load_date"
    )
    return get_latest_per_key(
        repartition_by_entity(
            previous_rates_df.union(
                drop_null_rates(facts_df).select(*previous_rates_df.columns)
            )
        )
    )


def get_latest_per_key(rates_df: DataFrame) -> DataFrame:
    """Keep the latest row per entity and year, renaming ``load_date`` to ``source_load_date``."""
    latest_first = Window.partitionBy("entity", "year").orderBy(desc("load_date"))
    return (
        rates_df.withColumn("age", row_number().over(latest_first))
        .filter(col("age") == 1)
        .select(
            "entity", "year", "code", RATE, col("load_date").alias("source_load_date")
        )
    )


def get_rates_as_of_dates(facts_df: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return a point-in-time snapshot of the rates for each of ``dates``, using a single scan.

    ``as_of`` holds the snapshot date. A version is valid from its own load date until the load
    that supersedes it.
    """
    as_of_dates = date_array(dates)
    start_pos = col("first_date")
    sorted_dates = sort_array(array_append(as_of_dates, col("load_date")))
    next_start_pos = lead(start_pos, 1, len(dates) + 1).over(key_version_window())
    return (
        repartition_by_entity(drop_null_rates(facts_df))
        .withColumn(
            "first_date", array_position(sorted_dates, col("load_date")).cast("int")
        )
        .withColumn("date_count", next_start_pos - start_pos)
        .select("*", explode_outer(F.slice(as_of_dates, start_pos, col("date_count"))))
        .filter(col("date_count") > 0)
        .withColumnsRenamed({"load_date": "source_load_date", "col": "as_of"})
        .drop("first_date", "date_count")
    )


def latest_year_subquery(df: DataFrame) -> Column:
    """Return the latest year with a rate as a scalar subquery. Filters on it are pushed down to Parquet."""
    return drop_null_rates(df).agg(F.max("year")).scalar()


def get_recent_years(df: DataFrame, lookback: int = 0) -> range:
    """Return the latest year with a rate and the ``lookback`` years before it (empty if no rates)."""
    latest_year = drop_null_rates(df).agg(F.max("year")).first()[0]
    return (
        range(0)
        if latest_year is None
        else range(latest_year - lookback, latest_year + 1)
    )


def latest_load_date_subquery(df: DataFrame) -> Column:
    """Return the latest load date as a scalar subquery."""
    return df.agg(F.max("load_date")).scalar()


def collect_load_dates(df: DataFrame, column: str = "load_date") -> list[Any]:
    """Collect the distinct dates in ``column``, oldest first. Only one value per load is collected."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def entity_year_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by entity and ``partition_cols``, ordered by year."""
    return Window.partitionBy("entity", *partition_cols).orderBy("year")


def key_version_window() -> WindowSpec:
    """Return a window partitioned by entity and year, ordered by load date."""
    return Window.partitionBy("entity", "year").orderBy("load_date")


def with_previous_rate(current_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each entity's previous rate, skipping missing years, and the change since then.

    The new columns are ``previous_rate``, ``rate_change`` and ``years_apart``.
    """
    window = entity_year_window(*partition_cols)
    previous_rate = lag(RATE).over(window)
    return current_df.withColumns(
        {
            "previous_rate": previous_rate,
            "rate_change": col(RATE) - previous_rate,
            "years_apart": col("year").cast("bigint") - lag("year").over(window),
        }
    )


def get_year_over_year_changes(current_df: DataFrame) -> DataFrame:
    """Return the rows of ``with_previous_rate`` that compare consecutive calendar years."""
    return with_previous_rate(current_df).filter(col("years_apart") == 1)


def build_entity_series(current_df: DataFrame) -> DataFrame:
    """Return one row per entity with the parallel arrays ``years`` and ``rates``, sorted by year."""
    points = sort_array(collect_list(struct("year", RATE)))
    return (
        current_df.groupBy("entity")
        .agg(points.alias("points"))
        .select(
            "entity",
            col("points.year").alias("years"),
            col("points")[RATE].alias("rates"),
        )
    )

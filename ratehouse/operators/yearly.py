"""Aggregation by entity and year that shuffles only about one row per entity.

Each fact file holds a single load and therefore has unique keys, so grouping by entity and year
gains nothing from map-side aggregation. However, a load stores each entity's years together.
Pivoting the years into columns lets each task reduce an entity's rows to one before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer

# With much wider rows, the slowdown in Spark's generated code outweighs the shuffle savings.
YEARS_PER_ROW = 48


def in_years(years: range) -> Column:
    """Return a predicate matching ``years`` that can be pushed down to the Parquet scan."""
    year = col("year")
    return (
        year == years.start
        if len(years) == 1
        else year.between(years.start, years.stop - 1)
    )


def year_range(df: DataFrame) -> range:
    """Return the range from the minimum to the maximum year in ``df``, inclusive."""
    min_year, max_year = df.selectExpr("min(year)", "max(year)").first()
    return range(0) if min_year is None else range(min_year, max_year + 1)


def max_per_year(
    df: DataFrame, value_col: str, *group_cols: str, years: range | None = None
) -> DataFrame:
    """Return the maximum ``value_col`` per entity, ``group_cols`` and year, partitioned by entity.

    ``value_col`` must name a fixed-width column. Keys with only null values are dropped. Passing
    ``years`` filters to those years and avoids a scan to compute the range.
    """
    if years is None:
        years = year_range(df)
    else:
        df = df.filter(in_years(years))
    bucket_size = max(min(len(years), YEARS_PER_ROW), 1)
    first_year = str(years.start)
    group_keys = list(group_cols)
    if len(years) > bucket_size:
        # The years do not fit in one row, so split them into buckets with one row each.
        bucket_start_expr = f"year - (bigint(year) - {years.start}) % {bucket_size}"
        df = df.withColumn("_first_year", expr(bucket_start_expr))
        first_year = "_first_year"
        group_keys.append(first_year)

    agg_exprs = ", ".join(
        f"max({value_col}) FILTER (WHERE _slot = {slot})" for slot in range(bucket_size)
    )
    pivoted_df = (
        df.withColumn("_slot", expr(f"year - {first_year}"))
        .groupBy("entity", *group_keys)
        .agg(expr(f"array({agg_exprs})").alias("_values"))
    )
    # A downstream filter may evaluate the year of an empty slot, which can overflow INT.
    year_expr = f"try_cast({first_year} + pos AS INT) AS year"
    return (
        (pivoted_df.repartition("entity") if group_keys else pivoted_df)
        .select("entity", *group_keys, posexplode_outer("_values"))
        .filter("col IS NOT NULL")
        .selectExpr("entity", *group_cols, year_expr, f"col AS {value_col}")
    )

"""Audit stored tables for the integrity that a database's constraints and views would guarantee."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from ratehouse.operators.keys import find_key_violations
from ratehouse.operators.versions import get_current_rates
from ratehouse.plans import mart, summaries
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import MART, get_length_limits


def run_audit(warehouse: Warehouse) -> DataFrame:
    """Return the violation count (``faults``) per table and check. All are 0 in a valid warehouse.

    ``key`` and ``record_id`` count duplicate or null values, ``text_length`` counts rows exceeding a
    length limit, and ``up_to_date`` counts missing or extra rows relative to the upstream layer.
    """

    def count_violations(
        table_name: str, check_name: str, violations_df: DataFrame
    ) -> DataFrame:
        labels = lit(table_name).alias("table_name"), lit(check_name).alias(
            "check_name"
        )
        return violations_df.select(*labels, count("*").alias("faults"))

    return reduce(
        DataFrame.union, (count_violations(*check) for check in _iter_checks(warehouse))
    )


def _iter_checks(warehouse: Warehouse) -> Iterator[tuple[str, str, DataFrame]]:
    for table in warehouse.tables:
        df, length_limits = table.read(), get_length_limits(table.columns)
        is_too_long = " OR ".join(
            f"length({name}) > {limit}" for name, limit in length_limits.items()
        )
        yield table.spec.name, "key", find_key_violations(df, table.spec.key)
        yield table.spec.name, "text_length", df.filter(is_too_long)

    current_mart_df = mart.current_rows(warehouse.mart)
    rates_df = get_current_rates(warehouse.fact.read())
    yield MART.name, "record_id", find_key_violations(
        warehouse.mart.read(), ["record_id"]
    )
    yield MART.name, "up_to_date", _symmetric_difference(
        current_mart_df, rates_df, rates_df.columns
    )
    for name, table in warehouse.summaries.items():
        expected_df = summaries.DEFINITIONS[name](current_mart_df)
        yield name, "up_to_date", _symmetric_difference(
            table.read(), expected_df, list(table.columns)
        )


def _symmetric_difference(
    actual_df: DataFrame, expected_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return the rows whose counts differ between the two DataFrames, using a single shuffle."""
    signed_df = actual_df.selectExpr(*columns, "1 AS sign").union(
        expected_df.selectExpr(*columns, "-1")
    )
    return (
        signed_df.groupBy(*columns)
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
    )

"""Tests that approximate reports match exact results within their stated error bounds."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, pmod, sqrt, when, xxhash64

from ratehouse.operators.versions import get_current_rates
from ratehouse.reports import sketches
from ratehouse.schemas import RATE
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.made_up import fact, make_df, month


@pytest.fixture(params=["odd", "large with heavy ties", "tiny years"])
def current(request, spark, odd_tables):
    if request.param == "odd":
        return get_current_rates(read_table(spark, odd_tables, "ods_rates"))
    row_id = col("id")
    rate = when(row_id % 3 == 0, 5).otherwise(pmod(xxhash64("id"), lit(10**7)) / 10**6)
    size, year = (
        (900, sqrt(row_id)) if request.param == "tiny years" else (100_000, row_id % 2)
    )
    return spark.range(size, numPartitions=7).select(
        row_id.cast("string").alias("entity"),
        year.cast("int").alias("year"),
        rate.cast("decimal(10,6)").alias(RATE),
    )


def test_year_quantiles_are_observed_rates_within_rank_tolerance(current):
    rates_by_year = current.toPandas().groupby("year")[RATE]
    actual = sketches.estimate_year_quantiles(current).collect()
    assert len(actual) == rates_by_year.ngroups
    for row in actual:
        rates = rates_by_year.get_group(row.year)
        assert row.entity_count == len(rates)
        assert (row.min_rate, row.max_rate) == (min(rates), max(rates))
        for percentile in sketches.PERCENTILES:
            value = row[f"p{percentile}"]
            assert (rates == value).any()
            assert (rates < value).mean() <= percentile / 100 + 0.005
            assert (rates <= value).mean() >= percentile / 100 - 0.005


def test_percentile_estimates_are_within_tolerance_and_monotonic(current):
    actual: pd.DataFrame = (
        sketches.estimate_percentiles(current).toPandas().astype({RATE: float})
    )
    assert len(actual) == current.count()
    for _, year_pdf in actual.sort_values(RATE).groupby("year"):
        estimates = year_pdf["percentile_estimate"]
        exact = (year_pdf[RATE].rank(method="min") - 1) / max(len(year_pdf) - 1, 1)
        assert (estimates - exact).abs().max() <= 0.01
        assert estimates.between(0, 1).all() and estimates.is_monotonic_increasing
        assert (estimates.groupby(year_pdf[RATE]).nunique() == 1).all()


def test_entity_counts_accumulate_from_per_load_sketches(spark, tmp_path):
    store = Dataset(spark, str(tmp_path), sketches.SKETCH_COLUMNS, "load_date")
    for load, start_id in ((3, 50_000), (2, 0)):
        entities_df = spark.range(start_id, start_id + 200_000).selectExpr(
            "CAST(id AS STRING) AS entity"
        )
        sketches.write_load_sketches(
            store, entities_df.withColumn("load_date", lit(month(load)))
        )
    edge_case_rows = [
        fact(1, "", 2020, None),
        fact(1, "A", 2020, 1),
        fact(1, "A", 2021, 1),
    ]
    sketches.write_load_sketches(store, make_df(spark, "ods_rates", edge_case_rows))

    first, second, third = collect_sorted_rows(sketches.estimate_entity_counts(store))
    assert first == (month(1), 3, 2, 2)
    assert second[1] == third[1] == 200_000
    assert second[2:] == pytest.approx((200_000, 200_002), rel=0.03)
    assert third[2:] == pytest.approx((200_000, 250_002), rel=0.03)

"""Tests that queries return the same rows when join inputs are too large to broadcast."""

from __future__ import annotations

import pytest

from ratehouse.equivalent_sql import get_equivalent_sql
from ratehouse.operators import keys
from ratehouse.query_list import QUERIES
from tests.compare import assert_matches_sql, get_physical_plan
from tests.made_up import fact, make_df


@pytest.mark.parametrize(
    "name",
    [
        "entity_name_variants",
        "entity_rename_chains",
        "unified_rates",
        "similar_entities",
        "repaired_csv_lines",
        "land_repaired_csv",
        "import_checked_history",
        "load_ods_with_quarantine",
        "latest_year_report",
        "volatility_by_economy",
    ],
)
def test_query_matches_sql_without_broadcasts(
    spark, odd_tables, nothing_is_small, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_tables), get_equivalent_sql(name), odd_tables
    )


@pytest.mark.parametrize("threshold", ["-1", "1t"])
def test_duplicate_key_detection_uses_shuffled_hash_join(
    spark, nothing_is_small, settings, threshold
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = make_df(spark, "ods_rates", [fact(1, entity, 2020, 1) for entity in "AAABCC"])
    duplicates_df = keys.repeated_keys(df, ["entity", "year"])
    assert sorted(duplicates_df.collect()) == [("A", 2020, 3), ("C", 2020, 2)]
    [join] = [
        line
        for line in get_physical_plan(duplicates_df).splitlines()
        if "Inner" in line
    ]
    assert "ShuffledHashJoin" in join and "BuildRight" in join

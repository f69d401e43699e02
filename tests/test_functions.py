"""Tests for column expressions against hand-calculated values."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import avg, col, explode, lit, transform, when

from ratehouse.functions import arithmetic, csv_text, dates, rates
from ratehouse.functions.names import canonical_name
from ratehouse.functions.rules import broken_rules
from tests.made_up import make_df


def apply_column_function(spark, function, values, sql_type="string"):
    string_values = lit([None if value is None else str(value) for value in values])
    df = spark.range(1, numPartitions=1).select(explode(string_values).alias("value"))
    return [
        row[0] for row in df.select(function(col("value").cast(sql_type))).collect()
    ]


def test_band_lower_bounds_are_inclusive(spark):
    values = ["-1", "3.999999", "4", "8", "12", "19.999999", "20", None]
    bands = [
        "Very Low",
        "Very Low",
        "Low",
        "Moderate",
        "High",
        "High",
        "Very High",
        None,
    ]
    assert apply_column_function(spark, rates.band, values, "decimal(10,6)") == bands


def test_trend_detects_smallest_change(spark):
    labels = apply_column_function(
        spark, rates.trend, ["-0.000001", "0", "0.000001", None], "decimal(11,6)"
    )
    assert labels == ["Improving", "Stable", "Worsening", "No previous data"]


def test_stored_rate_rounds_from_shortest_decimal_representation(spark):
    stored = apply_column_function(
        spark, rates.stored_rate, [1.0000005, -2.0000025, 0.1 + 0.2, 4e-7], "double"
    )
    assert stored == [Decimal("1.000001"), Decimal("-2.000003"), Decimal("0.3"), 0]


def test_range_rule_flags_exactly_the_unrepresentable_rates(spark):
    boundary = 9999.9999995
    values = [
        boundary,
        -boundary,
        math.nextafter(boundary, 0),
        math.nan,
        math.inf,
        -math.inf,
        1e300,
        0.0,
    ]
    raw_df = make_df(
        spark, "raw_rates", [("2025-01-01", "A", None, 2020, rate) for rate in values]
    )
    rows = raw_df.select(
        broken_rules()["rate_range"], rates.stored_rate(col("rate"))
    ).collect()
    assert [flagged for flagged, _ in rows] == [stored is None for _, stored in rows]
    assert sum(flagged for flagged, _ in rows) == 6


def test_exact_mean_avoids_double_rounding_for_large_group(spark):
    rate = when(col("id") == 0, "5.004999").otherwise("5.005").cast("decimal(10,6)")
    means_df = spark.range(100_000).agg(
        arithmetic.exact_mean(rate).cast("decimal(5,2)"), avg(rate).cast("decimal(5,2)")
    )
    assert tuple(means_df.first()) == (Decimal("5.00"), Decimal("5.01"))


@pytest.mark.parametrize(
    "total, mean, from_six, from_four",
    [
        ("500500", "5.01", "1.00", "-1.01"),
        ("500499.999999", "5.00", "1.00", "-1.00"),
        ("500500.000001", "5.01", "0.99", "-1.01"),
        ("-500499.999999", "-5.00", "11.00", "9.00"),
    ],
)
def test_compact_mean_rounds_like_exact_mean(spark, total, mean, from_six, from_four):
    compact = arithmetic.compact_mean(lit(Decimal(total)), lit(100_000))
    rounded = (
        value.cast("decimal(5,2)") for value in (compact, 6 - compact, 4 - compact)
    )
    assert [*map(str, spark.range(1).select(*rounded).first())] == [
        mean,
        from_six,
        from_four,
    ]


def test_count_ratio_rounds_half_up_and_is_null_for_zero_denominator(spark):
    denominators = [16, 3, 1, 0]
    ratios = apply_column_function(
        spark,
        lambda total: arithmetic.count_ratio(lit(1), total, 3),
        denominators,
        "int",
    )
    assert ratios == [Decimal("0.063"), Decimal("0.333"), 1, None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises_regardless_of_ansi_mode(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})

    def downcast(value):
        return arithmetic.cast_or_fail(value, "decimal(5,2)", "change")

    in_range = apply_column_function(
        spark, downcast, ["999.994999", None], "decimal(10,6)"
    )
    assert in_range == [Decimal("999.99"), None]
    with pytest.raises(PySparkException, match="change overflows"):
        apply_column_function(spark, downcast, ["999.995"], "decimal(10,6)")


def test_strict_date_accepts_only_full_iso_dates(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "2025-1-01",
        "2025-01-01 ",
        "2025-01-01\n",
        "2025",
    ]
    valid = [
        day is not None
        for day in apply_column_function(spark, dates.strict_date, date_strings)
    ]
    assert valid == [True, False, False, False, False, False]


def test_timestamp_literal_is_utc_regardless_of_session_time_zone(spark, settings):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    aware_dt = datetime(2025, 1, 1, 14, tzinfo=timezone(timedelta(hours=2)))
    assert spark.range(1).select(dates.timestamp_ntz_literal(aware_dt)).first()[
        0
    ] == datetime(2025, 1, 1, 12)


def test_fields_are_split_and_unquoted_without_trimming(spark):
    def parse_fields(line):
        values = transform(csv_text.split_fields(line), csv_text.field_value)
        return when(csv_text.has_valid_quoting(line), values)

    lines = ['"a, ""b""", c ,,""', 'a"b,', '"open,1', '"a"b,1', ",,"]
    assert apply_column_function(spark, parse_fields, lines) == [
        ['a, "b"', " c ", None, None],
        ['a"b', None],
        None,
        None,
        [None, None, None],
    ]


def test_canonical_name_normalizes_case_spaces_and_unicode_but_keeps_accents(spark):
    names = ["  CAFE\u0301   Nord ", "caf\u00e9 nord", "Cafe\tNord"]
    normalized = apply_column_function(spark, canonical_name, names)
    assert normalized == ["caf\u00e9 nord", "caf\u00e9 nord", "cafe\tnord"]

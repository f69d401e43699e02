"""Decimal arithmetic that rounds once, half away from zero, regardless of row count.

Spark's ``avg`` returns scale 10 for a scale-6 decimal. Rounding that to scale 2 is double rounding,
which can be wrong from about 20,000 rows. The means here use scale 22, enough for 10^15 rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    concat,
    expr,
    floor,
    get,
    lit,
    raise_error,
    shiftright,
    try_divide,
    when,
)


def number_array(numbers: Iterable[float]) -> Column:
    """Build a numeric array literal, avoiding the JVM call per element that ``lit`` makes."""
    literals = (
        f"{number!r}D" if isinstance(number, float) else str(number)
        for number in numbers
    )
    return expr(f"array({', '.join(literals)})")


def exact_sum(value: Column) -> Column:
    """Aggregate function: sum rates or rate differences, with up to 16 integer digits."""
    return F.sum(value.cast("decimal(12,6)"))


def mean_from_sum(total: Column, count: Column) -> Column:
    """Return ``total / count`` at scale 22, or null if ``count`` is 0."""
    quotient = try_divide(total.cast("decimal(22,6)"), count.cast("decimal(15,0)"))
    return quotient.cast("decimal(28,22)")


def exact_mean(value: Column) -> Column:
    """Aggregate function: average the non-null values at scale 22. Cast the result to round it."""
    return mean_from_sum(exact_sum(value), F.count(value))


def compact_mean(total: Column, count: Column) -> Column:
    """Return ``mean_from_sum`` as an 8-byte decimal, for joining back to every row of a group.

    A mean between two adjacent scale-6 values is replaced by their midpoint. Rounding it, or its
    difference from a rate, to a smaller scale gives the same result as using the exact mean.
    """
    mean = mean_from_sum(total, count)
    scale = lit(6)
    return ((floor(mean, scale) + ceil(mean, scale)) / 2).cast("decimal(11,7)")


def count_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two counts using integer arithmetic. Return ``decimal(5, scale)``, or null for 0 / 0."""
    doubled_denominator = when(denominator > 0, denominator.cast("bigint") * 2)
    scaled_ratio = call_function(
        "div",
        numerator.cast("bigint") * (2 * 10**scale) + denominator,
        doubled_denominator,
    )
    return (scaled_ratio.cast("decimal(6,0)") * Decimal(1).scaleb(-scale)).cast(
        f"decimal(5,{scale})"
    )


def cast_or_fail(value: Column, sql_type: str, name: str) -> Column:
    """Cast ``value`` to ``sql_type``, aliased as ``name``. Overflow fails even with ANSI mode off."""
    message = concat(lit(f"{name} overflows {sql_type}: "), value.cast("string"))
    overflow_error = when(value.isNotNull(), raise_error(message))
    return coalesce(value.try_cast(sql_type), overflow_error).alias(name)


def sorted_median(values: Column) -> Column:
    """Return the exact median of a sorted, non-empty array of decimals, at scale 8."""
    size = F.size(values)
    middle_sum = get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))
    return (middle_sum * Decimal("0.5")).cast("decimal(13,8)")

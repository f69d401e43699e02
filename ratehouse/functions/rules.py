"""Validation rules for landed rows: the fact table's null, length and range constraints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, when

from ratehouse.functions.dates import strict_date
from ratehouse.schemas import MAX_CODE_LENGTH, MAX_ENTITY_LENGTH

# The smallest magnitude that rounds to 10000.000000, which overflows decimal(10,6).
_RATE_OVERFLOW = 9999.9999995


def broken_rules() -> dict[str, Column]:
    """Map each rule name to a null-safe predicate that is true for rows violating the rule."""
    conditions = {
        "date_invalid": strict_date(col("load_date")).isNull(),
        "entity_null": col("entity").isNull(),
        "entity_length": length("entity") > MAX_ENTITY_LENGTH,
        "code_length": length("code") > MAX_CODE_LENGTH,
        "year_range": ~col("year").between(-(2**31), 2**31 - 1),
        # Spark orders NaN above every number, so this catches NaN and the infinities too.
        "rate_range": F.abs("rate") >= _RATE_OVERFLOW,
    }
    return {
        name: is_violated.eqNullSafe(True) for name, is_violated in conditions.items()
    }


def first_violated_rule() -> Column:
    """Return the name of the first rule that a landed row violates, or null if the row is valid."""
    return coalesce(
        *(when(is_violated, name) for name, is_violated in broken_rules().items())
    )

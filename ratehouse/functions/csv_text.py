"""Strict parsing of individual CSV lines.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``1e3`` or ``NaN``. Landing
must reject such lines, so they are validated with regular expressions instead. All quantifiers are
possessive, so matching takes linear time and cannot overflow the stack on long lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    when,
)

INTEGER = r"-?[0-9]{1,18}+"
NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+"
FIELD = r'(?:[^",][^,]*+|"(?:[^"]++|"")*+")?+'
YEAR = r"[0-9]{1,9}+"


def optional_field(pattern: str) -> str:
    """Build a regex for an optionally quoted field that is empty or matches ``pattern``."""
    return f'(?:{pattern}|"(?:{pattern})?+")?+'


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def _has_fields(line: Column, *field_patterns: str) -> Column:
    return matches(line, ",".join(field_patterns))


def has_valid_quoting(line: Column) -> Column:
    """Check that every field starting with a double quote ends at its closing quote."""
    return ~line.contains('"') | matches(line, f"{FIELD}(?:,{FIELD})*+")


def is_valid_record(line: Column) -> Column:
    """Check that a line has exactly the fields entity, code, year and rate, each possibly empty."""
    return _has_fields(line, FIELD, FIELD, optional_field(YEAR), optional_field(NUMBER))


def rejection_reason(line: Column) -> Column:
    """Return the first check that an invalid line fails: empty, structure, year or rate."""
    return (
        when(line == "", "empty")
        .when(~_has_fields(line, FIELD, FIELD, FIELD, FIELD), "structure")
        .when(~_has_fields(line, FIELD, FIELD, optional_field(YEAR), FIELD), "year")
        .otherwise("rate")
    )


def split_fields(line: Column) -> Column:
    """Split a line with valid quoting into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(rf"\G({FIELD}),")
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def field_count(line: Column) -> Column:
    """Return the number of fields in a line, or null if its quoting is malformed."""
    return when(has_valid_quoting(line), size(split_fields(line)))


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled inner quotes."""
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def field_value(field: Column) -> Column:
    """Return a field's unquoted value, or null if that value is empty."""
    return when(~field.isin("", '""'), unquote(field))


def strip_byte_order_mark(line: Column) -> Column:
    """Remove a leading byte order mark (BOM) from ``line``."""
    return regexp_replace(line, r"\A\uFEFF", "")

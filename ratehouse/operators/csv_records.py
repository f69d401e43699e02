"""Split downloaded CSV lines into parsed records and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from ratehouse.functions import csv_text
from ratehouse.schemas import RAW_RATES, REJECTED_LINES

_FIELD_ORDER = ("entity", "code", "year", "rate")


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop the header line of each file."""
    return lines.filter(col("line_no") != 1)


def parse_records(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse well-formed lines into raw records, followed by the ``passthrough_cols`` of ``lines``.

    Empty fields become null and whitespace is not trimmed.
    """
    line = col("line_text")
    values = (
        csv_text.field_value(get("fields", index)).try_cast(RAW_RATES[name]).alias(name)
        for index, name in enumerate(_FIELD_ORDER)
    )
    return (
        drop_header_lines(lines)
        .filter(csv_text.is_valid_record(line))
        .select(
            "load_date", csv_text.split_fields(line).alias("fields"), *passthrough_cols
        )
        .select(col("load_date").cast("string"), *values, *passthrough_cols)
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return malformed lines unchanged, with their location and first rejection reason."""
    line = col("line_text")
    return (
        drop_header_lines(lines)
        .filter(~csv_text.is_valid_record(line))
        .withColumn("reason", csv_text.rejection_reason(line))
        .select(*REJECTED_LINES)
    )

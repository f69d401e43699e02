"""Parse CSV lines by header name and repair malformed rates where the fix is unambiguous."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    transform,
    translate,
    when,
)

from ratehouse.functions import csv_text
from ratehouse.functions.csv_text import NUMBER, YEAR, matches
from ratehouse.functions.rules import first_violated_rule
from ratehouse.operators.csv_records import drop_header_lines
from ratehouse.operators.keys import find_key_violations
from ratehouse.operators.lookup import lookup_join
from ratehouse.schemas import CSV_HEADER, FACT
from ratehouse.sources.scratch import materialize

FILE_REFUSED = "file_refused"
MALFORMED = "malformed"
KEY_CONFLICT = "key_taken"
NO_REPAIR = "none"

_REQUIRED_HEADERS = dict(zip(("entity", "code", "year", "rate"), CSV_HEADER))


def parse_headers(lines: DataFrame) -> DataFrame:
    """Return each header's ``names``, its required column indexes and the ``missing`` columns.

    Headers with invalid quoting are skipped. Matching is ASCII case-insensitive and uses the first
    occurrence of a duplicate name.
    """
    text = csv_text.strip_byte_order_mark(col("line_text"))
    names = transform(csv_text.split_fields(text), csv_text.unquote)
    lowercase_names = transform(
        "names",
        lambda name: translate(name, string.ascii_uppercase, string.ascii_lowercase),
    )
    column_indexes = {
        f"{column}_at": array_position(lowercase_names, name.lower()).cast("int") - 1
        for column, name in _REQUIRED_HEADERS.items()
    }
    missing = (
        when(col(f"{column}_at") < 0, name)
        for column, name in _REQUIRED_HEADERS.items()
    )
    return (
        lines.filter((col("line_no") == 1) & csv_text.has_valid_quoting(text))
        .select("file_id", names.alias("names"))
        .withColumns(column_indexes)
        .withColumn("missing", array_compact(array(*missing)))
    )


def refused_files(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return files without a valid header, with their ``load_date`` and ``missing`` columns."""
    files = (
        lines.select("file_id", "load_date").distinct().join(headers, "file_id", "left")
    )
    missing = coalesce("missing", lit(list(CSV_HEADER))).alias("missing")
    return files.select("file_id", "load_date", missing).filter(size("missing") > 0)


def parse_lines_by_header(
    lines: DataFrame, headers: DataFrame, mend: bool = False
) -> DataFrame:
    """Parse each data line using its file's header, setting ``reason`` on rejected lines.

    Required fields become ``entity``, ``code``, ``year`` and ``rate``. Other fields go in
    ``extra_values``, with their headers in ``extra_names``. With ``mend``, rates that are "n/a",
    end in a percent sign or use a decimal comma are repaired, and ``repair`` records the fix.
    A repaired line is rejected if it would make its load date fail validation. ``line_text`` is
    retained only for rejected or repaired lines.
    """
    line = col("line_text")
    has_valid_header = (size("missing") == 0).eqNullSafe(True)
    fields = when(
        has_valid_header & csv_text.has_valid_quoting(line), csv_text.split_fields(line)
    )
    fields_df = lookup_join(
        drop_header_lines(lines), headers, "file_id", how="left"
    ).withColumns({"fields": fields, "repair": lit(NO_REPAIR)})
    if mend:
        fields_df = _with_repaired_rate(fields_df)

    def is_extra(_field: Column, index: Column) -> Column:
        return ~index.isin(*(col(f"{column}_at") for column in _REQUIRED_HEADERS))

    is_well_formed = (
        (size("fields") == size("names"))
        & matches(_get_field("year"), csv_text.optional_field(YEAR))
        & matches(_get_field("rate"), csv_text.optional_field(NUMBER))
    )
    reason = when(~has_valid_header, FILE_REFUSED).when(
        ~is_well_formed.eqNullSafe(True), MALFORMED
    )
    values = {
        column: csv_text.field_value(_get_field(column)) for column in _REQUIRED_HEADERS
    }
    is_rejected_or_repaired = col("reason").isNotNull() | (col("repair") != NO_REPAIR)
    parsed_df = materialize(
        fields_df.withColumn("reason", reason).select(
            "file_id",
            "line_no",
            col("load_date").cast("string"),
            values["entity"].alias("entity"),
            values["code"].alias("code"),
            values["year"].try_cast("bigint").alias("year"),
            values["rate"].try_cast("double").alias("rate"),
            F.filter("names", is_extra).alias("extra_names"),
            transform(F.filter("fields", is_extra), csv_text.field_value).alias(
                "extra_values"
            ),
            "repair",
            "reason",
            when(is_rejected_or_repaired, line).alias("line_text"),
        )
    )
    return _reject_invalid_repairs(parsed_df) if mend else parsed_df


def get_repaired_lines(lines: DataFrame) -> DataFrame:
    """Return the successfully repaired lines with their ``repair`` type and original text."""
    parsed_df = parse_lines_by_header(
        lines, materialize(parse_headers(lines)), mend=True
    )
    return parsed_df.filter(_is_repaired()).drop(
        "extra_names", "extra_values", "reason"
    )


def _get_field(column: str, ahead: int = 0) -> Column:
    return get("fields", col(f"{column}_at") + ahead)


def _is_repaired() -> Column:
    return col("reason").isNull() & (col("repair") != NO_REPAIR)


def _with_repaired_rate(fields_df: DataFrame) -> DataFrame:
    excess_fields = size("fields") - size("names")
    rejoined_rate = concat(_get_field("rate"), lit(","), _get_field("rate", ahead=1))
    raw_rate = when(excess_fields == 0, csv_text.unquote(_get_field("rate"))).when(
        excess_fields == 1, rejoined_rate
    )
    rate = col("given_rate")
    repair = (
        when(matches(rate, "[nN]/[aA]"), "missing_rate")
        .when(matches(rate, f"{NUMBER}%"), "percent_sign")
        .when(matches(rate, "-?[0-9]++,[0-9]++"), "decimal_comma")
        .otherwise(NO_REPAIR)
    )
    repaired_rate = when(col("repair") == "missing_rate", "").otherwise(
        translate(rate, ",%", ".")
    )
    before = F.slice("fields", 1, col("rate_at"))
    after = F.slice("fields", col("rate_at") + 2 + excess_fields, size("fields"))
    repaired_fields = when(
        col("repair") != NO_REPAIR, concat(before, array(repaired_rate), after)
    )
    return (
        fields_df.withColumn("given_rate", raw_rate)
        .withColumn("repair", repair)
        .withColumn("fields", coalesce(repaired_fields, "fields"))
    )


def _reject_invalid_repairs(parsed_df: DataFrame) -> DataFrame:
    """Set ``reason`` on repaired lines that violate a fact table rule or have a duplicate key."""
    key = FACT.key
    needs_validation = _is_repaired() & col("year").isNotNull()
    repaired_df = parsed_df.filter(needs_validation)
    accepted_keys = parsed_df.filter(col("reason").isNull()).select(*key)
    matching_keys = lookup_join(
        accepted_keys, materialize(repaired_df.select(*key).distinct()), *key
    )
    duplicate_keys = materialize(find_key_violations(matching_keys, key))
    reason = coalesce(
        first_violated_rule(), when(col("row_count").isNotNull(), KEY_CONFLICT)
    )
    validated_df = lookup_join(
        repaired_df, duplicate_keys, *key, how="left"
    ).withColumn("reason", reason)
    return parsed_df.filter(~needs_validation).unionByName(
        validated_df.drop("row_count")
    )

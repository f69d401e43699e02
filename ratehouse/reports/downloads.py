"""Profiling and data quality reports on the CSV lines and landed rows of downloads."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    equal_null,
    first,
    get,
    lit,
    nullif,
    posexplode_outer,
    size,
    when,
)

from ratehouse.functions import csv_text
from ratehouse.functions.arithmetic import exact_mean, count_ratio
from ratehouse.functions.dates import date_array, strict_date
from ratehouse.functions.rates import stored_rate
from ratehouse.functions.rules import broken_rules
from ratehouse.operators.ranking import with_row_number
from ratehouse.operators.versions import collect_load_dates
from ratehouse.schemas import CSV_HEADER, FACT, RATE, Columns
from ratehouse.sources.scratch import broadcast_if_small

# A download is suspect if over this share of keys is missing, or of rates is rescaled beyond this factor.
MAX_DRIFT_SHARE = Decimal("0.1")
RESCALING_FACTOR = 2

PROFILE_COLUMNS: Columns = {
    "load_date": "STRING",
    "total_rows": "BIGINT",
    "countries": "BIGINT",
    "min_year": "BIGINT",
    "max_year": "BIGINT",
    "avg_unemployment": "DECIMAL(10,2)",
}

LATEST_YEAR_COLUMNS: Columns = {
    "report_line": "BIGINT",
    "entity": "STRING",
    "year": "BIGINT",
    RATE: "DECIMAL(10,2)",
}

_KEY = list(FACT.key)


def _drop_null_keys(raw: DataFrame) -> DataFrame:
    return raw.filter(col("entity").isNotNull() & col("year").isNotNull())


def infer_schema(lines: DataFrame) -> DataFrame:
    """Infer each file's column names and types, and check the names against the expected header.

    The type is the narrowest of bigint, double and string that fits every non-empty value in the
    lines that have as many fields as the header. Values are pre-aggregated by field count before
    being joined to the headers, so a file of any size adds only a few rows to the join.
    """
    line, field = col("line_text"), col("field")

    def explode_fields(df: DataFrame) -> DataFrame:
        return (
            df.filter(csv_text.has_valid_quoting(line))
            .select("file_id", csv_text.split_fields(line).alias("fields"))
            .select(
                "file_id", size("fields").alias("width"), posexplode_outer("fields")
            )
            .withColumn("field", csv_text.unquote(col("col")))
        )

    headers = lines.filter(col("line_no") == 1)
    header_fields = explode_fields(
        headers.withColumn("line_text", csv_text.strip_byte_order_mark(line)).filter(
            line != ""
        )
    )
    types = ["bigint", "double", "string"]
    type_index = (
        when(csv_text.matches(field, csv_text.INTEGER), 0)
        .when(csv_text.matches(field, csv_text.NUMBER), 1)
        .otherwise(2)
    )
    column_stats = (
        explode_fields(lines.filter(col("line_no") != 1))
        .filter(field != "")
        .groupBy("file_id", "width", "pos")
        .agg(
            get(lit(types), F.max(type_index)).alias("type"), count("*").alias("values")
        )
    )
    return header_fields.join(column_stats, ["file_id", "width", "pos"], "left").select(
        "file_id",
        (col("pos") + 1).alias("column_no"),
        field.alias("column_name"),
        coalesce("type", lit("string")).alias("detected_type"),
        coalesce("values", lit(0)).alias("value_count"),
        field.eqNullSafe(get(lit(list(CSV_HEADER)), "pos")).alias("as_expected"),
    )


def profile_downloads(raw: DataFrame) -> DataFrame:
    """Compute the row count, distinct entities, year range and mean storable rate per load date."""
    rows = raw.withColumn(RATE, stored_rate(col("rate")))
    return rows.groupBy("load_date").agg(
        count("*").alias("total_rows"),
        count_distinct("entity").alias("countries"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        exact_mean(col(RATE)).cast("decimal(10,2)").alias("avg_unemployment"),
    )


def build_latest_year_reports(raw: DataFrame) -> DataFrame:
    """Return the rows of each download's latest year, numbered by descending rate."""
    latest_years = broadcast_if_small(
        raw.groupBy("load_date").agg(F.max("year").alias("year"))
    )
    return _number_rows_by_rate(raw.join(latest_years, ["load_date", "year"], "semi"))


def build_latest_download_report(raw: DataFrame) -> DataFrame:
    """Return the ``build_latest_year_reports`` report for the latest download only."""
    latest_download = (
        raw.groupBy("load_date").agg(F.max("year")).orderBy(desc("load_date")).first()
    )
    load_date, year = latest_download or (None, None)
    rows = raw.filter((col("load_date") == load_date) & (col("year") == year))
    return _number_rows_by_rate(rows).drop("load_date")


def _number_rows_by_rate(raw: DataFrame) -> DataFrame:
    rate = stored_rate(col("rate")).cast("decimal(10,2)").alias(RATE)
    rows = raw.select("load_date", "entity", "year", rate)
    sort_order = [desc_nulls_last(RATE), asc_nulls_last("entity")]
    return with_row_number(rows, sort_order, "report_line", ["load_date"])


def reconcile_row_counts(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare landed and stored row counts for each load date in either input."""
    source_counts = raw.groupBy("load_date").agg(
        count("*").alias("source_rows"),
        count_if(col("year").isNull()).alias("null_year_rows"),
    )
    target_counts = (
        facts.groupBy("load_date")
        .agg(count("*").alias("target_rows"))
        .withColumn("load_date", col("load_date").cast("string"))
    )
    missing_count = col("source_rows") - col("null_year_rows") - col("target_rows")
    status = (
        when(col("source_rows") == 0, "no_source")
        .when(missing_count == 0, "match")
        .when(col("target_rows") == 0, "not_loaded")
        .otherwise("mismatch")
    )
    joined = source_counts.join(target_counts, "load_date", "full").fillna(0)
    return joined.withColumns({"missing_rows": missing_count, "status": status})


def find_duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate keys, with their counts of rows and of distinct (code, rate) pairs."""
    return (
        _drop_null_keys(raw)
        .groupBy(*_KEY, "code", "rate")
        .count()
        .groupBy(*_KEY)
        .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
        .filter(col("row_count") > 1)
    )


def count_rule_violations(raw: DataFrame) -> DataFrame:
    """Count violations per load date and fact table rule, ignoring rows with a null year."""
    rules = broken_rules()
    counts = raw.groupBy("load_date").agg(
        count("year").alias("checked_rows"),
        *(
            count(when(is_violated, col("year"))).alias(name)
            for name, is_violated in rules.items()
        ),
    )
    per_rule = counts.unpivot(
        ["load_date", "checked_rows"], list(rules), "rule_name", "bad_rows"
    )
    return per_rule.select("load_date", "rule_name", "checked_rows", "bad_rows")


def _join_with_stored(
    raw: DataFrame, stored_facts: DataFrame, load_dates: Iterable[date]
) -> DataFrame:
    """Full outer join the keys delivered on ``load_dates`` with ``stored_facts``.

    Each row has the old and new code and rate. ``copies`` is null for keys that were not delivered
    and ``stored`` for keys that are not stored. Keys delivered more than once have null new values.
    """

    def null_if_duplicate(value: Column) -> Column:
        return when(count("*") == 1, value)

    incoming = (
        _drop_null_keys(raw)
        .filter(col("load_date").isin([str(day) for day in load_dates]))
        .withColumn("load_date", col("load_date").try_cast("date"))
        .groupBy(*_KEY)
        .agg(
            count("*").alias("copies"),
            null_if_duplicate(first("code")).alias("new_code"),
            null_if_duplicate(stored_rate(first("rate"))).alias("new_rate"),
        )
    )
    existing = stored_facts.withColumnsRenamed(
        {"code": "old_code", RATE: "old_rate"}
    ).withColumns({"year": col("year").cast("bigint"), "stored": lit(True)})
    return existing.join(incoming, _KEY, "full")


def find_redelivery_changes(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Find the keys that would change if the redelivered load dates were reloaded.

    ``change_type`` is added, removed, changed, or ambiguous if the delivery duplicates the key.
    """
    stored_dates = [str(day) for day in collect_load_dates(facts)]
    common_dates = list(
        map(
            date.fromisoformat,
            collect_load_dates(raw.filter(col("load_date").isin(stored_dates))),
        )
    )
    is_unchanged = equal_null("old_code", "new_code") & equal_null(
        "old_rate", "new_rate"
    )
    change_type = (
        when(col("copies") > 1, "ambiguous")
        .when(col("stored").isNull(), "added")
        .when(col("copies").isNull(), "removed")
        .when(~is_unchanged, "changed")
    )
    return (
        _join_with_stored(
            raw, facts.filter(col("load_date").isin(common_dates)), common_dates
        )
        .select(
            *_KEY,
            change_type.alias("change_type"),
            "old_code",
            "new_code",
            "old_rate",
            "new_rate",
        )
        .filter(col("change_type").isNotNull())
    )


def detect_drift(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each download with the latest stored load before its date, if there is one.

    A truncated download, or one with fractions instead of percentages, violates no fact table
    rule. It is flagged ``suspect`` if too many keys are missing or too many rates have more than
    doubled or halved; ``reason`` says which. A few outliers do not trigger the flag.
    """
    load_date = col("load_date")
    baseline_date = array_max(
        F.filter(date_array(collect_load_dates(facts)), lambda day: day < load_date)
    )
    baselines = broadcast_if_small(
        raw.select("load_date")
        .distinct()
        .withColumn("load_date", strict_date(load_date))
        .withColumn("baseline_date", baseline_date)
        .dropna()
    )
    baseline_by_load_date = dict(baselines.collect())
    baseline_facts = (
        facts.filter(load_date.isin(set(baseline_by_load_date.values())))
        .withColumnRenamed("load_date", "baseline_date")
        .join(baselines, "baseline_date")
    )

    abs_revision = F.abs(col("new_rate") - col("old_rate"))
    missing_count = count_if(col("copies").isNull())
    abs_old = F.abs("old_rate")
    abs_new = F.abs("new_rate")
    rescaled_count = count_if(
        (abs_new > abs_old * RESCALING_FACTOR) | (abs_old > abs_new * RESCALING_FACTOR)
    )
    reason = concat_ws(
        ", ",
        when(col("missing_share") > MAX_DRIFT_SHARE, "cut short"),
        when(col("rescaled_share") > MAX_DRIFT_SHARE, "rescaled"),
    )
    return (
        _join_with_stored(raw, baseline_facts, baseline_by_load_date)
        .groupBy("load_date")
        .agg(
            F.max("baseline_date").alias("baseline_date"),
            count("stored").alias("expected_keys"),
            missing_count.alias("missing_keys"),
            count_if(col("stored").isNull()).alias("new_keys"),
            count_if(abs_revision > 0).alias("revised_keys"),
            count_ratio(missing_count, count("stored"), 4).alias("missing_share"),
            exact_mean(abs_revision).cast("decimal(11,6)").alias("mean_abs_revision"),
            count_ratio(rescaled_count, count(abs_revision), 4).alias("rescaled_share"),
        )
        .withColumns({"suspect": reason != "", "reason": nullif(reason, lit(""))})
    )

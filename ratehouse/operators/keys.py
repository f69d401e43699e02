"""Key validation and upserts for tables that cannot enforce key constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    broadcast,
    col,
    count,
    expr,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from ratehouse.operators.lookup import lookup_join
from ratehouse.sources.scratch import materialize

# Number of 64-bit words in the upsert Bloom filter: 4 MB, regardless of row count.
FILTER_WORDS = 1 << 19


class ConstraintViolation(ValueError):
    """Raised when rows about to be published violate a table constraint."""


class KeyViolation(ConstraintViolation):
    """Raised when a key is duplicated or contains a null."""


def has_null_key(key: Sequence[str]) -> Column:
    """Return whether any column of ``key`` is null."""
    return expr(" OR ".join(f"{name} IS NULL" for name in key))


def find_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, each with its ``row_count``."""
    key_counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    return key_counts.filter((col("row_count") > 1) | has_null_key(key))


def validate_key(df: DataFrame, key: Sequence[str], table: str) -> None:
    """Raise ``KeyViolation`` with an example unless ``key`` is unique and non-null."""
    examples = find_key_violations(df, key).orderBy(*key).take(1)
    if examples:
        raise KeyViolation(
            f"{table}: key is repeated or null, e.g. {examples[0].asDict()}"
        )


def year_bitmap_agg() -> Column:
    """Aggregate years into a bitmap. Rows in a group must share ``year >> 6``."""
    return bit_or(expr("shiftleft(1L, int(year & 63))"))


def count_distinct_years() -> Column:
    """Count the distinct years per group. Rows in a group must share ``year >> 6``."""
    return bit_count(year_bitmap_agg())


def repeated_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count``. ``key`` must include ``year``.

    Counting every key would need task memory proportional to the rows read. Instead, year bitmaps
    first identify the series with more rows than distinct years, and only their keys are counted.
    """
    series_key = [*(name for name in key if name != "year"), "_stretch"]
    keys_df = df.filter(~has_null_key(key)).selectExpr(
        *key, "shiftright(year, 6) AS _stretch"
    )
    series_stats = keys_df.groupBy(*series_key).agg(
        count("*").alias("_rows"), year_bitmap_agg().alias("_years")
    )
    invalid_series = materialize(
        series_stats.filter("_rows > bit_count(_years)").drop("_years")
    )
    # Without the hint, Spark sorts all the keys, or even broadcasts them as they compress so well.
    return find_key_violations(
        lookup_join(
            keys_df,
            invalid_series,
            *series_key,
            how="inner",
            counted_in="_rows",
            hint="shuffle_hash",
        ),
        key,
    )


def validate_constraints(
    df: DataFrame, key: Sequence[str], length_limits: Mapping[str, int], table: str
) -> None:
    """Raise ``ConstraintViolation`` on a duplicate or null key, or an exceeded length limit.

    ``key`` must include ``year``. Valid data is scanned once. Each task aggregates years into
    bitmaps, so about one row per entity is shuffled instead of one per key.
    """
    conditions = [f"length({name}) > {limit}" for name, limit in length_limits.items()]
    is_too_long = expr(" OR ".join(conditions or ["false"]))
    has_violation = bool_or(is_too_long | has_null_key(key)) | (
        count("*") > count_distinct_years()
    )
    series = df.groupBy(
        *(name for name in key if name != "year"), shiftright("year", 6)
    )
    if series.agg(has_violation.alias("at_fault")).filter("at_fault").isEmpty():
        return
    validate_key(df, key, table)
    example = (
        df.filter(is_too_long).select(*dict.fromkeys([*key, *length_limits])).first()
    )
    raise ConstraintViolation(
        f"{table}: a text exceeds {length_limits}, e.g. {example.asDict()}"
    )


def first_by(value: Column, *order_by: Column) -> Column:
    """Return the ``value`` of each group's first row by ascending ``order_by``, nulls last.

    Unlike ``row_number() = 1``, this aggregate holds one row per key and task, regardless of the
    number of duplicates.
    """
    return min_by(
        value, struct(*(field for key in order_by for field in (key.isNull(), key)))
    )


def with_bloom_filter_match(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``_may_match``, which is false only for rows whose key is absent from ``other_df``.

    Uses a Bloom filter of bounded size, so the false positive rate rises as the filter fills.
    """
    key_hash = xxhash64(*(col(name).try_cast(df.schema[name].dataType) for name in key))
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_cols = {"_word": pmod("_hash", lit(FILTER_WORDS)), "_bits": expr(bitmask)}
    probe_df, build_df = (
        side.withColumn("_hash", key_hash).withColumns(bloom_cols)
        for side in (df, other_df)
    )
    bloom_filter = build_df.groupBy("_word").agg(bit_or("_bits").alias("_taken"))
    joined_df = probe_df.join(broadcast(bloom_filter), "_word", "left")
    may_match = expr("(_taken & _bits) <=> _bits")
    return joined_df.withColumn("_may_match", may_match).drop(
        "_hash", "_taken", *bloom_cols
    )


def _split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``other_df`` and rows whose key is definitely not."""
    flagged_df = with_bloom_filter_match(df, other_df, key)
    may_match = col("_may_match")
    return flagged_df.filter(may_match).select(df.columns), flagged_df.filter(
        ~may_match
    ).select(df.columns)


def upsert(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Merge ``incoming`` into ``stored``, which has the same columns, in one full outer join.

    New keys are inserted and unmatched rows are left unchanged. Matched rows are updated with the
    incoming values, except that ``keep`` columns retain their stored values, even nulls. As in SQL,
    a key containing a null never matches.

    Stored rows ruled out by a Bloom filter skip the shuffle, at the cost of reading both inputs
    twice.
    """
    candidates_df, unmatched_df = _split_by_bloom_filter(stored, incoming, key)
    old_df = candidates_df.withColumn("_present", lit(True)).alias("old")
    new_df = incoming.withColumn("_present", lit(True)).alias("new")

    def build_merge_expr(name: str) -> str:
        preferred, fallback = ("old", "new") if name in keep else ("new", "old")
        return (
            f"IF({preferred}._present, {preferred}.{name}, {fallback}.{name}) AS {name}"
        )

    columns = (
        name if name in key else build_merge_expr(name) for name in stored.columns
    )
    return (
        old_df.join(new_df, list(key), "full").selectExpr(*columns).union(unmatched_df)
    )

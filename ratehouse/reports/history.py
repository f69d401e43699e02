"""Reports on how rates change between loads in the keyed fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    desc,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from ratehouse.functions.arithmetic import (
    exact_mean,
    exact_sum,
    mean_from_sum,
    count_ratio,
)
from ratehouse.functions.dates import timestamp_ntz_literal
from ratehouse.functions.rates import band_index
from ratehouse.operators.ranking import with_rank_stats
from ratehouse.operators.versions import (
    key_version_window,
    repartition_by_entity,
    get_latest_per_group,
    latest_load_date_subquery,
    drop_null_rates,
)
from ratehouse.operators.yearly import max_per_year
from ratehouse.schemas import FACT, RATE, Columns, select_columns

ENTITY_STATISTICS_COLUMNS: Columns = {
    **select_columns(FACT.columns, "load_date", "entity"),
    "years_count": "BIGINT",
    "min_year": "INT",
    "max_year": "INT",
    "avg_rate": "DECIMAL(10,2)",
}


def compute_entity_statistics(facts: DataFrame) -> DataFrame:
    """Compute the year count, year range and mean rate per load and entity."""
    return facts.groupBy("load_date", "entity").agg(
        F.count("*").alias("years_count"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        exact_mean(col(RATE)).cast("decimal(10,2)").alias("avg_rate"),
    )


def classify_freshness(facts: DataFrame) -> DataFrame:
    """Label each current rate as fresh, nulled or absent according to the latest load."""
    key_window = Window.partitionBy("entity", "year")
    load_date = col("load_date")
    last_load_date = F.max(load_date).over(key_window)
    source_load_date = F.max(when(col("has_rate"), load_date)).over(key_window)
    freshness = (
        when(last_load_date < latest_load_date_subquery(facts), "absent")
        .when(source_load_date < last_load_date, "nulled")
        .otherwise("fresh")
    )
    # Fill null rates with a placeholder so that those rows are kept, as a separate group.
    flagged = facts.withColumn("has_rate", col(RATE).isNotNull()).fillna({RATE: 0})
    return (
        get_latest_per_group(flagged, "code", "has_rate")
        .withColumns({"source_load_date": source_load_date, "freshness": freshness})
        .filter(load_date == col("source_load_date"))
        .select("entity", "code", "year", RATE, "source_load_date", "freshness")
    )


def compare_rates_as_of(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Compare the rates that were current at ``as_of``, by insertion time, with the current rates."""
    was_known = col("known")
    return (
        get_latest_per_group(
            facts.withColumn(
                "known", col("created_at") <= timestamp_ntz_literal(as_of)
            ),
            "known",
        )
        .groupBy("entity", "year")
        .agg(
            F.max(when(was_known, col(RATE))).alias("rate_then"),
            F.max(when(was_known, col("load_date"))).alias("load_date_then"),
            max_by(RATE, "load_date").alias("rate_now"),
            F.max("load_date").alias("load_date_now"),
        )
        .filter(col("load_date_then").isNotNull())
        .withColumn("revision", col("rate_now") - col("rate_then"))
    )


def build_version_history(facts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and run of loads with the same rate and code.

    Loads without a rate for the key close no version. ``valid_to`` is exclusive and null while open.
    """
    version_window = key_version_window()
    tracked_values = struct("code", RATE)
    version_starts = (
        drop_null_rates(facts)
        .withColumns(
            {
                "position": row_number().over(version_window),
                "loads": F.count("*").over(Window.partitionBy("entity", "year")),
                "unchanged": tracked_values.eqNullSafe(
                    lag(tracked_values).over(version_window)
                ),
            }
        )
        .filter(~col("unchanged"))
    )
    next_position = coalesce(lead("position").over(version_window), col("loads") + 1)
    return version_starts.select(
        "entity",
        "year",
        row_number().over(version_window).alias("version_no"),
        "code",
        RATE,
        col("load_date").alias("valid_from"),
        lead("load_date").over(version_window).alias("valid_to"),
        (next_position - col("position")).alias("load_count"),
    )


def count_changes_between_loads(facts: DataFrame) -> DataFrame:
    """Count the keys added, dropped, revised, nulled, filled or unchanged between consecutive loads.

    Each row is compared with the key's previous delivery, from any earlier load. Whether that was
    the immediately preceding load is checked only after aggregation, which avoids a self-join.
    """
    rate, previous_rate = col(RATE), col("before")
    change_conditions = {
        "revised": rate != previous_rate,
        "nulled": rate.isNull() & previous_rate.isNotNull(),
        "filled": rate.isNotNull() & previous_rate.isNull(),
        "unchanged": rate.eqNullSafe(previous_rate),
    }
    per_load_pair = (
        facts.select(
            "load_date",
            RATE,
            lag(RATE).over(key_version_window()).alias("before"),
            lag("load_date").over(key_version_window()).alias("seen_on"),
        )
        .groupBy("load_date", "seen_on")
        .agg(
            F.count("*").alias("rows"),
            *(
                count_if(condition).alias(change_type)
                for change_type, condition in change_conditions.items()
            ),
        )
    )
    per_load = per_load_pair.groupBy("load_date").agg(
        F.sum("rows").alias("rows"),
        F.max("seen_on").alias("seen_on"),
        *(
            max_by(change_type, "seen_on").alias(change_type)
            for change_type in change_conditions
        ),
    )
    load_window = Window.orderBy("load_date")
    previous_load_date = lag("load_date").over(load_window)
    is_consecutive = col("seen_on") == previous_load_date
    change_counts = {
        change_type: when(is_consecutive, col(change_type)).otherwise(0)
        for change_type in change_conditions
    }
    matched_count = sum(change_counts.values())
    return per_load.select(
        "load_date",
        previous_load_date.alias("previous_load_date"),
        (col("rows") - matched_count).alias("added"),
        (lag("rows").over(load_window) - matched_count).alias("dropped"),
        *(count.alias(change_type) for change_type, count in change_counts.items()),
    ).filter(col("previous_load_date").isNotNull())


def summarize_revisions(facts: DataFrame) -> DataFrame:
    """Summarize, per year, how much the first published rates were revised and how many changed band."""
    first_rate = col("first")
    last_rate = col("last")
    revision = last_rate - first_rate
    # Repartition first: map-side aggregation would hold every key of an input split in memory.
    return (
        repartition_by_entity(drop_null_rates(facts))
        .groupBy("entity", "year")
        .agg(
            min_by(RATE, "load_date").alias("first"),
            max_by(RATE, "load_date").alias("last"),
        )
        .groupBy("year")
        .agg(
            F.count("*").alias("entity_count"),
            count_if(revision != 0).alias("revised_count"),
            count_if(band_index(first_rate) != band_index(last_rate)).alias(
                "band_changes"
            ),
            exact_mean(revision).cast("decimal(11,6)").alias("mean_revision"),
            exact_mean(F.abs(revision))
            .cast("decimal(11,6)")
            .alias("mean_abs_revision"),
            F.max(F.abs(revision)).alias("max_abs_revision"),
        )
    )


def summarize_revisions_by_age(facts: DataFrame) -> DataFrame:
    """Summarize how much rates are revised after their nth delivery, to show when they stabilize.

    Only deliveries followed by another are included. ``revised_next`` counts those changed by the
    next delivery; ``mean_abs_error`` is the mean absolute difference from the current rate.
    """
    version_window = key_version_window()
    rate = col(RATE)
    unbounded_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    revised_count = count_if(rate != col("next"))
    return (
        drop_null_rates(facts)
        .select(
            RATE,
            row_number().over(version_window).alias("delivery_no"),
            lead(RATE).over(version_window).alias("next"),
            last(RATE).over(unbounded_window).alias("now"),
        )
        .filter(col("next").isNotNull())
        .groupBy("delivery_no")
        .agg(
            F.count("*").alias("rate_count"),
            revised_count.alias("revised_next"),
            count_ratio(revised_count, F.count("*"), 4).alias("revised_share"),
            exact_mean(F.abs(col("now") - rate))
            .cast("decimal(11,6)")
            .alias("mean_abs_error"),
        )
    )


def compute_load_timeliness(facts: DataFrame, landing_runs: DataFrame) -> DataFrame:
    """Compute the landing attempts and insertion latency for each load date in either input.

    Latency is measured from the first successful landing to the last inserted row. A load is
    ``out_of_order`` if a later load was inserted before it.
    """
    outcome = col("outcome")
    landings = landing_runs.groupBy("load_date").agg(
        F.count("*").alias("attempts"),
        count_if(outcome == "failed").alias("failed_attempts"),
        F.min(when(outcome == "success", col("finished_at"))).alias("landed_at"),
    )
    loads = facts.groupBy("load_date").agg(
        F.max("created_at").alias("inserted_at"), F.count("*").alias("stored_rows")
    )
    running_min_inserted_at = F.min("inserted_at").over(
        Window.orderBy(desc("load_date"))
    )
    latency = (col("inserted_at") - col("landed_at")).cast("interval minute")
    return (
        landings.join(loads, "load_date", "full")
        .fillna(0)
        .withColumn("minutes_waited", latency.cast("bigint"))
        .withColumn(
            "out_of_order",
            (running_min_inserted_at < col("inserted_at")).eqNullSafe(True),
        )
    )


def compute_coverage(facts: DataFrame) -> DataFrame:
    """Count delivered rows, first-seen rates and carried-over rates per load and year."""
    first_seen_counts = (
        max_per_year(
            drop_null_rates(facts).withColumn("earliness", -unix_date("load_date")),
            "earliness",
        )
        .groupBy(date_from_unix_date(-col("earliness")).alias("load_date"), "year")
        .agg(F.count("*").alias("first_known"))
    )
    delivered_counts = facts.groupBy("load_date", "year").agg(
        F.count("*").alias("delivered"), F.count(RATE).alias("with_rate")
    )
    running_total = F.sum("first_known").over(
        Window.partitionBy("year").orderBy("load_date")
    )
    return (
        delivered_counts.join(first_seen_counts, ["load_date", "year"], "left")
        .fillna({"first_known": 0})
        .withColumn("known_so_far", running_total)
        .withColumn("carried_over", col("known_so_far") - col("with_rate"))
    )


def rank_within_loads(facts: DataFrame) -> DataFrame:
    """Compute each rate's rank and percentile per load and year, and rank change from its prior version."""
    rates = drop_null_rates(facts).select("load_date", "entity", "year", RATE)
    rank = col("rank").cast("int")
    return with_rank_stats(rates, ["load_date", "year"]).select(
        *rates.columns,
        rank.alias("rank_by_year"),
        col("percentile").alias("percentile_by_year"),
        (rank - lag(rank).over(key_version_window())).alias("rank_change"),
    )


def summarize_version_conflicts(facts: DataFrame) -> DataFrame:
    """Show, per year, how aggregating all versions retained in the mart would distort a summary."""
    per_key = (
        drop_null_rates(facts)
        .groupBy("entity", "year")
        .agg(
            F.count("*").alias("versions"),
            exact_sum(col(RATE)).alias("total"),
            max_by(RATE, "load_date").alias("current"),
        )
    )
    return per_key.groupBy("year").agg(
        F.sum("versions").alias("mart_rows"),
        F.count("*").alias("entity_count"),
        count_if(col("versions") > 1).alias("conflicting_entities"),
        F.max("versions").alias("max_versions"),
        mean_from_sum(F.sum("total"), F.sum("versions"))
        .cast("decimal(10,4)")
        .alias("avg_all_versions"),
        exact_mean(col("current")).cast("decimal(10,4)").alias("avg_current"),
    )

"""Entity resolution and data quality reports: code issues, absences, name variants and renames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    lead,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import date_array
from ratehouse.functions.names import canonical_name
from ratehouse.operators.components import connected_components
from ratehouse.operators.keys import first_by
from ratehouse.operators.lookup import lookup_join
from ratehouse.operators.ranking import with_rank_stats
from ratehouse.operators.versions import (
    get_current_rates,
    get_current_rates_with_codes,
    collect_load_dates,
)
from ratehouse.schemas import RATE
from ratehouse.sources.scratch import broadcast_if_small, materialize

MIN_YEARS_FOR_RENAME = 5


def audit_codes(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Find entities whose code is sometimes null, not in ``countries``, or inconsistent."""
    code = col("code")
    known_codes = broadcast_if_small(
        countries.select("code", lit(True).alias("listed"))
    )
    return (
        facts.groupBy("entity", "code")
        .count()
        .join(known_codes, "code", "left")
        .groupBy("entity")
        .agg(
            array_join(sort_array(collect_list(code)), "|").alias("codes"),
            count(code).cast("int").alias("code_count"),
            (count(code) - count("listed")).cast("int").alias("unlisted_count"),
            F.sum(when(code.isNull(), col("count")).otherwise(0)).alias(
                "null_code_rows"
            ),
        )
        .filter("code_count > 1 OR unlisted_count > 0 OR null_code_rows > 0")
    )


def find_absences(facts: DataFrame) -> DataFrame:
    """Find each run of consecutive loads that omit a previously delivered entity.

    During an absence the mart keeps ranking the entity's stale rates. ``back_on`` is null if the
    entity has not reappeared.
    """
    load_dates = collect_load_dates(facts)

    def load_number(date_column: str) -> Column:
        return array_position(date_array(load_dates), col(date_column))

    missed_loads = coalesce(
        load_number("back_on") - 1, lit(len(load_dates))
    ) - load_number("last_seen_on")
    return (
        facts.groupBy("entity", col("load_date").alias("last_seen_on"))
        .agg(count(RATE).alias("rates_left"))
        .withColumn(
            "back_on",
            lead("last_seen_on").over(
                Window.partitionBy("entity").orderBy("last_seen_on")
            ),
        )
        .select(
            "entity",
            "last_seen_on",
            "back_on",
            missed_loads.alias("missed_loads"),
            "rates_left",
        )
        .filter(col("missed_loads") > 0)
    )


def find_name_variants(facts: DataFrame) -> DataFrame:
    """Map names differing only in case, whitespace or Unicode form to their most common spelling."""
    spellings = materialize(
        facts.groupBy("entity")
        .agg(count("*").alias("row_count"))
        .withColumn("name", canonical_name(col("entity")))
    )
    preferred_name = first_by(col("entity"), -col("row_count"), col("entity"))
    variant_groups = (
        spellings.groupBy("name")
        .agg(
            preferred_name.alias("preferred_entity"),
            count("*").cast("int").alias("variant_count"),
        )
        .filter(col("variant_count") > 1)
    )
    return lookup_join(
        spellings, variant_groups, "name", counted_in="variant_count"
    ).select("entity", "preferred_entity", "row_count", "variant_count")


def resolve_rename_chains(facts: DataFrame) -> DataFrame:
    """Map each entity involved in a rename to the current name of its area.

    In a rename event (``handover``), some names disappear after one load and others appear in the
    next with the same series. Names are linked to events rather than to each other, so the number
    of links is linear in the number of names sharing a series. A name that appears in one event
    and disappears in another connects the two.
    """
    entity_columns = ["entity", "first_load_date", "last_load_date"]
    endpoints = materialize(_get_entity_lifespans(facts)).unpivot(
        entity_columns, ["joined", "left"], "side", "handover"
    )
    endpoints = endpoints.filter(col("handover").isNotNull())
    new_name_count = count_if(col("side") == "joined")
    rename_events = (
        endpoints.groupBy("handover")
        .agg(new_name_count.alias("joining"), count("*").alias("names"))
        .filter("0 < joining AND joining < names")
    )
    edges = materialize(
        lookup_join(endpoints, rename_events, "handover", counted_in="names")
        .groupBy(*entity_columns)
        .agg(F.min("handover").alias("node"), F.max("handover").alias("other"))
    )
    components = connected_components(edges.select("node", "other").toDF("a", "b"))
    area_id = coalesce("component", "node").alias("area")
    members = materialize(
        lookup_join(edges, components, "node", how="left").select(
            *entity_columns, area_id
        )
    )
    current_name = first_by(col("entity"), -unix_date("last_load_date"), col("entity"))
    areas = members.groupBy("area").agg(
        current_name.alias("current_entity"), count("*").alias("name_count")
    )
    return lookup_join(members, areas, "area", counted_in="name_count").select(
        "entity", "current_entity", "first_load_date", "last_load_date", "name_count"
    )


def _get_entity_lifespans(facts: DataFrame) -> DataFrame:
    """Return the entities absent from the first or last load, with their candidate rename events.

    A rename event is keyed by the number of the later load and a SHA-256 digest of the series.
    """
    load_dates = collect_load_dates(facts)

    def load_number(date_column: str) -> Column:
        return array_position(date_array(load_dates), col(date_column))

    def build_rename_key(later_load_no: Column, series_column: str) -> Column:
        has_enough_years = size(series_column) >= MIN_YEARS_FOR_RENAME
        digest = sha2(sort_array(series_column).cast("string"), 256)
        is_candidate = has_enough_years & later_load_no.between(2, len(load_dates))
        return when(is_candidate, concat_ws(":", later_load_no, digest))

    def collect_series(date_column: str) -> Column:
        has_rate_in_load = (col("load_date") == col(date_column)) & col(
            RATE
        ).isNotNull()
        return collect_list(when(has_rate_in_load, struct("year", RATE)))

    candidates = (
        facts.groupBy("entity")
        .agg(
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
        .filter(
            (load_number("first_load_date") > 1)
            | (load_number("last_load_date") < len(load_dates))
        )
    )
    return (
        facts.join(materialize(candidates), "entity")
        .filter(col("load_date").isin(col("first_load_date"), col("last_load_date")))
        .groupBy(*candidates.columns)
        .agg(
            collect_series("first_load_date").alias("first"),
            collect_series("last_load_date").alias("last"),
        )
        .select(
            *candidates.columns,
            build_rename_key(load_number("first_load_date"), "first").alias("joined"),
            build_rename_key(load_number("last_load_date") + 1, "last").alias("left"),
        )
    )


def resolve_area_names(facts: DataFrame) -> DataFrame:
    """Map every entity to a single ``area`` name, along with that area's ``name_count``.

    Among names connected by spelling variants and renames, the area takes the most recently
    delivered one, in its most common spelling. Ties are broken by ascending name.
    """
    variants, renames, last_load_dates = run_concurrently(
        facts.sparkSession,
        lambda: materialize(
            find_name_variants(facts).select("entity", "preferred_entity")
        ),
        lambda: resolve_rename_chains(facts).select("entity", "current_entity"),
        lambda: materialize(
            facts.groupBy("entity").agg(F.max("load_date").alias("last"))
        ),
    )
    components = connected_components(variants.union(renames).toDF("a", "b"))
    members = materialize(
        last_load_dates.join(
            components.withColumnRenamed("node", "entity"), "entity", "left"
        )
        .join(variants, "entity", "left")
        .withColumn("component", coalesce("component", "entity"))
    )
    area_name = first_by(
        coalesce("preferred_entity", "entity"), -unix_date("last"), col("entity")
    )
    areas = members.groupBy("component").agg(
        area_name.alias("area"), count("*").alias("name_count")
    )
    resolved = lookup_join(
        members, materialize(areas), "component", counted_in="name_count"
    )
    return resolved.select("entity", "area", "name_count")


def _deduplicate_area_rates(
    current_rates: DataFrame, area_names: DataFrame
) -> DataFrame:
    """Keep one rate per area and year, by latest load then name. ``rivals`` counts the candidates."""
    record = struct(*current_rates.drop("year").columns)
    latest_record = first_by(record, -unix_date("source_load_date"), col("entity"))
    return (
        current_rates.join(area_names, "entity")
        .groupBy("area", "name_count", "year")
        .agg(latest_record.alias("latest"), count("*").alias("rivals"))
        .select("area", "name_count", "year", "latest.*", "rivals")
    )


def unify_area_rates(facts: DataFrame) -> DataFrame:
    """Return the current rates with each area under a single name, to avoid double counting.

    ``delivered_as`` is the rate's source name; ``name_count`` counts the names with a rate that year.
    """
    return _deduplicate_area_rates(
        get_current_rates(facts), resolve_area_names(facts)
    ).selectExpr(
        "area AS entity",
        "year",
        RATE,
        "source_load_date",
        "entity AS delivered_as",
        "rivals AS name_count",
    )


def rank_areas(facts: DataFrame, area_names: DataFrame) -> DataFrame:
    """Return each area's current rate, rank and percentile per year, given ``resolve_area_names`` output."""
    rates = materialize(
        _deduplicate_area_rates(get_current_rates_with_codes(facts), area_names)
    )
    return with_rank_stats(rates, ["year"]).selectExpr(
        "area",
        "year",
        "entity AS source_entity",
        "code",
        RATE,
        "source_load_date",
        "name_count",
        "int(rank) AS rank_by_year",
        "percentile AS percentile_by_year",
    )

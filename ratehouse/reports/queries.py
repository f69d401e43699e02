"""Report entry points that query a directory of input tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratehouse.operators import csv_binding, highlights, keys
from ratehouse.operators.versions import (
    get_current_rates_with_codes,
    latest_load_date_subquery,
    latest_year_subquery,
)
from ratehouse.operators.yearly import year_range
from ratehouse.plans.mart import read_current_rates, read_if_up_to_date
from ratehouse.reports import (
    cycles,
    dashboard,
    downloads,
    entities,
    history,
    quality,
    sketches,
    trends,
)
from ratehouse.schemas import FACT, TOP, TRENDS
from ratehouse.sources.tables import read_table

AS_OF = datetime(2025, 4, 15)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_rates")


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ods_rates")


def _read_rates_with_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_rates_with_codes(_read_facts(spark, data_dir))


def _read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "countries")


def detect_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each downloaded file's column names and types, and flag header drift."""
    return downloads.infer_schema(read_table(spark, data_dir, "csv_lines"))


def repaired_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed CSV lines that can be repaired unambiguously without breaking their load."""
    return csv_binding.get_repaired_lines(read_table(spark, data_dir, "csv_lines"))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rows, entities, years and mean rate of each landed download."""
    return downloads.profile_downloads(_read_raw(spark, data_dir))


def latest_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest download's rates for its latest year, numbered in descending order."""
    return downloads.build_latest_download_report(_read_raw(spark, data_dir))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw and fact table row counts for each load date."""
    return downloads.reconcile_row_counts(
        _read_raw(spark, data_dir), _read_facts(spark, data_dir)
    )


def raw_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys that would cause a download to be rejected."""
    return downloads.find_duplicate_keys(_read_raw(spark, data_dir))


def raw_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each download that violate each fact table constraint."""
    return downloads.count_rule_violations(_read_raw(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table inserts, deletes and updates that loading redeliveries would cause."""
    return downloads.find_redelivery_changes(
        _read_raw(spark, data_dir), _read_facts(spark, data_dir)
    )


def download_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download with the previous stored load to detect truncation or data drift."""
    return downloads.detect_drift(
        _read_raw(spark, data_dir), _read_facts(spark, data_dir)
    )


def load_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report landing attempts, insert latency and late arrival for each load date."""
    return history.compute_load_timeliness(
        _read_facts(spark, data_dir), read_table(spark, data_dir, "landing_runs")
    )


def entity_load_stats(
    spark: SparkSession, data_dir: str, load_date: date | None = None
) -> DataFrame:
    """Return years and mean rate per entity for one load (default: latest), sorted by entity."""
    facts_df = _read_facts(spark, data_dir)
    load_df = facts_df.filter(
        col("load_date") == (load_date or latest_load_date_subquery(facts_df))
    )
    return (
        history.compute_entity_statistics(load_df).drop("load_date").orderBy("entity")
    )


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rates with their freshness relative to the latest load."""
    return history.classify_freshness(_read_facts(spark, data_dir))


def rates_as_of(
    spark: SparkSession, data_dir: str, when: datetime = AS_OF
) -> DataFrame:
    """Compare the point-in-time rates as of ``when`` with the current rates."""
    return history.compare_rates_as_of(_read_facts(spark, data_dir), when)


def load_to_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records added, removed and revised by each load."""
    return history.count_changes_between_loads(_read_facts(spark, data_dir))


def revisions_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of revisions to each year's first published rates."""
    return history.summarize_revisions(_read_facts(spark, data_dir))


def revisions_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much rates are revised after their nth delivery."""
    return history.summarize_revisions_by_age(_read_facts(spark, data_dir))


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data completeness per load and year."""
    return history.compute_coverage(_read_facts(spark, data_dir))


def rank_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly rankings as published in each load."""
    return history.rank_within_loads(_read_facts(spark, data_dir))


def summary_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where retained mart versions would violate a summary's key and bias its mean."""
    return history.summarize_version_conflicts(_read_facts(spark, data_dir))


def unkeyed_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and incomplete keys in the unconstrained fact table."""
    return keys.find_key_violations(
        read_table(spark, data_dir, "ods_unkeyed"), FACT.key
    )


def latest_rates_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rates from the unconstrained fact table."""
    return quality.get_unkeyed_current_rates(read_table(spark, data_dir, "ods_unkeyed"))


def mart_overflow_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that would overflow a mart built from the unconstrained fact table."""
    return quality.find_mart_overflows(latest_rates_unkeyed(spark, data_dir))


def year_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each entity's time series."""
    return quality.find_gaps(_read_facts(spark, data_dir))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers in the current rates, such as values with a misplaced decimal point."""
    return quality.find_outliers(read_current_rates(spark, data_dir))


def one_load_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that were off by a large factor in one load and corrected in the next."""
    return quality.find_glitches(_read_facts(spark, data_dir))


def entity_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities that are temporarily or permanently missing from later loads."""
    return entities.find_absences(_read_facts(spark, data_dir))


def entity_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with a missing, unrecognized or changing country code."""
    return entities.audit_codes(
        _read_facts(spark, data_dir), _read_countries(spark, data_dir)
    )


def entity_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a name that the mart treats as separate entities."""
    return entities.find_name_variants(_read_facts(spark, data_dir))


def entity_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve renamed entities to their current name."""
    return entities.resolve_rename_chains(_read_facts(spark, data_dir))


def unified_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rates with spelling variants and renames merged under a canonical name."""
    return entities.unify_area_rates(_read_facts(spark, data_dir))


def top_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the entities that entered or left the latest year's top 50 in each load."""
    return dashboard.compute_top_list_turnover(_read_facts(spark, data_dir))


def category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entity count and the mean, minimum and maximum rate per band and year."""
    return highlights.compute_band_statistics(read_current_rates(spark, data_dir))


def kpi_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs for the latest year."""
    if (mart_df := read_if_up_to_date(spark, data_dir)) is not None:
        return dashboard.compute_headline_metrics(mart_df, are_current=True)
    return dashboard.compute_headline_metrics(_read_facts(spark, data_dir))


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each entity's full time series into an array for line charts."""
    return dashboard.build_chart_series(read_current_rates(spark, data_dir))


def filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rates with short gaps interpolated to keep chart lines continuous."""
    return dashboard.interpolate_short_gaps(read_current_rates(spark, data_dir))


def category_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entity counts over time, pivoted to one column per band."""
    return dashboard.pivot_band_counts(read_current_rates(spark, data_dir))


def global_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global mean rate per year and its year-over-year change."""
    return trends.compute_world_trend(read_current_rates(spark, data_dir))


def regional_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly country and region mean rates with the global mean."""
    return trends.compute_area_trends(
        _read_rates_with_codes(spark, data_dir), _read_countries(spark, data_dir)
    )


def country_decades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate per country and decade."""
    return trends.summarize_decades(
        _read_rates_with_codes(spark, data_dir), _read_countries(spark, data_dir)
    )


def spread_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly variance into between-region, between-country and within-country parts."""
    return trends.decompose_variance(
        _read_rates_with_codes(spark, data_dir), _read_countries(spark, data_dir)
    )


def rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities within each country and year."""
    return trends.rank_within_country(_read_rates_with_codes(spark, data_dir))


def rank_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year ranking stability, overall and in the worst decile."""
    return trends.compute_ranking_stability(read_current_rates(spark, data_dir))


def volatility_by_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rate and volatility by region and economy type."""
    return trends.compute_volatility(
        _read_rates_with_codes(spark, data_dir), _read_countries(spark, data_dir)
    )


def trend_breadth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count improving, worsening and stable entities per year."""
    return trends.count_change_directions(read_current_rates(spark, data_dir))


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest rate increases and ten largest decreases per year."""
    return trends.find_top_movers(read_current_rates(spark, data_dir))


def category_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year transitions between bands."""
    return trends.count_band_transitions(read_current_rates(spark, data_dir))


def high_rate_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each entity's periods of consecutive years in the two highest bands."""
    latest_year = latest_year_subquery(_read_facts(spark, data_dir))
    return cycles.find_high_rate_spells(
        read_current_rates(spark, data_dir), latest_year
    )


def crisis_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of the 2008 and 2020 crises on each entity and when it recovered."""
    years = range(
        min(cycles.CRISIS_YEARS) - 1, year_range(_read_facts(spark, data_dir)).stop
    )
    return cycles.compute_crisis_impact(read_current_rates(spark, data_dir, years))


def cycle_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the peaks and troughs of each entity's cycle."""
    return cycles.find_turning_points(read_current_rates(spark, data_dir))


def global_cycle_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each entity's sensitivity to the global cycle."""
    return cycles.compute_world_sensitivity(read_current_rates(spark, data_dir))


def entity_linear_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per entity and measure the residual variation."""
    return cycles.fit_linear_trends(read_current_rates(spark, data_dir))


def approx_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate rate quantiles per year."""
    return sketches.estimate_year_quantiles(read_current_rates(spark, data_dir))


def approx_percentile_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's percentile rank within each year."""
    return sketches.estimate_percentiles(read_current_rates(spark, data_dir))

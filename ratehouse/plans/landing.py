"""Stage 1: convert downloaded CSV lines to compressed Parquet, partitioned by load date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import date_label
from ratehouse.operators import csv_records
from ratehouse.operators.versions import collect_load_dates
from ratehouse.plans.warehouse import Warehouse
from ratehouse.reports import downloads
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

# Delimiter between country codes in a request, e.g. "XAA~XAB".
CODE_SEPARATOR = "~"


def filter_by_codes(df: DataFrame, codes: str | None) -> DataFrame:
    """Filter to exact matches of the tilde-separated ``codes``; keep all rows if none are given."""
    if not codes:
        return df
    return df.filter(col("code").isin(codes.split(CODE_SEPARATOR)))


def extract_codes(warehouse: Warehouse, raw_df: DataFrame, codes: str | None) -> None:
    """Overwrite each load date in ``raw_df`` with its unmodified rows for the requested codes."""
    date_labels_df = raw_df.select(date_label(col("load_date")).alias("load_date"))
    warehouse.raw.write(
        filter_by_codes(raw_df, codes), collect_load_dates(date_labels_df)
    )


def landing_profiles_dataset(warehouse: Warehouse) -> Dataset:
    """Return the dataset holding the data profile of each landed date."""
    return warehouse.dataset(
        f"reports/{warehouse.source}/profile", downloads.PROFILE_COLUMNS
    )


def latest_year_reports_dataset(warehouse: Warehouse) -> Dataset:
    """Return the dataset holding the latest year's rates for each landed date."""
    columns = {"load_date": "STRING", **downloads.LATEST_YEAR_COLUMNS}
    return warehouse.dataset(f"reports/{warehouse.source}/newest_year", columns)


def land(
    warehouse: Warehouse, lines_df: DataFrame, load_date: date, codes: str | None = None
) -> int:
    """Land the CSV lines for ``load_date``, write their reports and return the landed row count.

    Malformed lines are quarantined. The date's partition is overwritten atomically, so a retry
    leaves no partial or duplicate data.
    """
    return land_dates(warehouse, lines_df, [load_date], codes)


def land_dates(
    warehouse: Warehouse,
    lines_df: DataFrame,
    dates: Sequence[date],
    codes: str | None = None,
) -> int:
    """Like ``land``, but process multiple dates in a single pass, e.g. for a backfill."""
    return report_landed(
        warehouse, write_landed_rows(warehouse, lines_df, dates, codes), dates
    )


def write_landed_rows(
    warehouse: Warehouse,
    lines_df: DataFrame,
    dates: Sequence[date],
    codes: str | None = None,
) -> DataFrame:
    """Land the CSV lines for ``dates`` without writing reports, and return the landed rows."""
    lines_df = lines_df.filter(col("load_date").isin(list(dates)))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.raw.write(
            filter_by_codes(csv_records.parse_records(lines_df), codes), dates
        ),
        lambda: warehouse.rejected_lines.write(
            csv_records.find_malformed_lines(lines_df), dates
        ),
    )
    return warehouse.raw.read(dates)


@scratch_scope()
def report_landed(
    warehouse: Warehouse, landed: DataFrame, dates: Sequence[date]
) -> int:
    """Rebuild the reports for ``dates`` from ``landed`` and return the landed row count."""
    profiles_dataset = landing_profiles_dataset(warehouse)

    def write_and_collect_profiles() -> list[Row]:
        profiles_dataset.write(downloads.profile_downloads(landed), dates)
        return profiles_dataset.read(dates).collect()

    profiles, _ = run_concurrently(
        warehouse.spark,
        write_and_collect_profiles,
        lambda: latest_year_reports_dataset(warehouse).write(
            downloads.build_latest_year_reports(landed), dates
        ),
    )
    profiles_by_date = {profile.load_date: profile.asDict() for profile in profiles}
    for load_date in dates:
        log.info(
            "landed %s: %s", load_date, profiles_by_date.get(str(load_date), "no rows")
        )
    return sum(profile.total_rows for profile in profiles)

"""Land CSV files by header name, so that files with reordered or extra columns are fully ingested."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from ratehouse.concurrency import run_concurrently
from ratehouse.operators import csv_binding
from ratehouse.operators.csv_binding import NO_REPAIR
from ratehouse.plans.landing import filter_by_codes, report_landed
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import RAW_RATES, Columns
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.raw_folder import RawFolder
from ratehouse.sources.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

_LANDED_COLUMNS: Columns = {
    **RAW_RATES,
    "file_id": "BIGINT",
    "line_no": "BIGINT",
    "extra_names": "ARRAY<STRING>",
    "extra_values": "ARRAY<STRING>",
    "repair": "STRING",
    "line_text": "STRING",
}


def landed_lines_folder(warehouse: Warehouse) -> RawFolder:
    """Return the raw folder with each row's source position, extra columns and, if repaired, original text."""
    return RawFolder(warehouse.spark, warehouse.raw.folder.path, _LANDED_COLUMNS)


def refused_files(warehouse: Warehouse) -> Dataset:
    """Return the dataset of rejected files and the required columns missing from their headers."""
    columns = {"file_id": "BIGINT", "load_date": "DATE", "missing": "ARRAY<STRING>"}
    return warehouse.dataset(f"reports/{warehouse.source}/refused_files", columns)


def line_counts_dataset(warehouse: Warehouse) -> Dataset:
    """Return the dataset of unchanged, repaired and quarantined line counts per load date."""
    count_cols = dict.fromkeys(("unchanged", "mended", "quarantined"), "BIGINT")
    return warehouse.dataset(
        f"reports/{warehouse.source}/lines", {"load_date": "DATE", **count_cols}
    )


@scratch_scope()
def land_by_header(
    warehouse: Warehouse,
    lines: DataFrame,
    dates: Sequence[date],
    codes: str | None = None,
    mend: bool = False,
) -> list[date]:
    """Overwrite ``dates`` in the raw folder and quarantine, and return those with no rejected files.

    If a date has a rejected file, its readable data is still written, but the fact load rejects it.
    With ``mend``, rates are repaired where ``csv_binding.parse_lines_by_header`` can do so
    unambiguously.
    """
    headers_df = materialize(csv_binding.parse_headers(lines))
    lines = lines.filter(col("load_date").isin(list(dates)))
    rejected_files = refused_files(warehouse)
    parsed_df, _ = run_concurrently(
        warehouse.spark,
        lambda: csv_binding.parse_lines_by_header(lines, headers_df, mend),
        lambda: rejected_files.write(
            csv_binding.refused_files(lines, headers_df), dates
        ),
    )
    rejected_counts_df = (
        rejected_files.read(dates).groupBy(col("load_date").cast("string")).count()
    )
    rejected_file_counts = dict(rejected_counts_df.collect())

    is_valid = col("reason").isNull()
    is_unchanged = col("repair") == NO_REPAIR
    line_counts_df = parsed_df.groupBy("load_date").agg(
        count_if(is_valid & is_unchanged).alias("unchanged"),
        count_if(is_valid & ~is_unchanged).alias("mended"),
        F.count("reason").alias("quarantined"),
    )
    valid_df = filter_by_codes(parsed_df.filter(is_valid), codes)
    run_concurrently(
        warehouse.spark,
        lambda: landed_lines_folder(warehouse).write(
            valid_df, dates, refused_files=rejected_file_counts
        ),
        lambda: warehouse.rejected_lines.write(parsed_df.filter(~is_valid), dates),
        lambda: line_counts_dataset(warehouse).write(line_counts_df, dates),
    )
    for day, count in rejected_file_counts.items():
        log.warning(
            "%s did not land whole: %d files lack a required column", day, count
        )
    complete_dates = [day for day in dates if str(day) not in rejected_file_counts]
    report_landed(warehouse, warehouse.raw.read(complete_dates), dates)
    return complete_dates

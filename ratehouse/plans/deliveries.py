"""Quarantine incomplete deliveries before they overwrite complete data.

A truncated delivery passes the fact table's validation rules, so it can only be detected by
comparing it with existing data.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, shiftright

from ratehouse.concurrency import run_concurrently
from ratehouse.operators.keys import year_bitmap_agg
from ratehouse.plans import fact_load
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import RAW_RATES, Columns
from ratehouse.sources.dataset import Dataset

MAX_MISSING_SHARE = Decimal("0.1")
LOADED = "loaded"
HELD = "held"
REJECTED = "refused"
RELEASED = "released"

DELIVERY_STATUS_COLUMNS: Columns = {
    "load_date": "DATE",
    "delivery_no": "INT",
    "status": "STRING",
    "delivered_rows": "BIGINT",
    "baseline_date": "DATE",
    "baseline_rows": "BIGINT",
    "missing_rows": "BIGINT",
    "table_rows": "BIGINT",
}


def delivery_status_dataset(warehouse: Warehouse) -> Dataset:
    """Return the dataset of delivery statuses. ``table_rows`` is null until processing completes."""
    columns = {**DELIVERY_STATUS_COLUMNS, "reason": "STRING", "delivery": "STRING"}
    return warehouse.dataset("reports/deliveries", columns, "delivery")


def held_rows_dataset(warehouse: Warehouse) -> Dataset:
    """Return the quarantine dataset containing all rows of held deliveries, with the reason."""
    columns = {**RAW_RATES, "reason": "STRING", "delivery": "STRING"}
    return warehouse.dataset(
        f"quarantine/{warehouse.source}/held", columns, "delivery", "gzip"
    )


def process_delivery(
    warehouse: Warehouse,
    delivery_df: DataFrame,
    load_date: date,
    delivery_no: int,
    max_missing_share: Decimal = MAX_MISSING_SHARE,
) -> str:
    """Load a delivery unless it is invalid or incomplete, and return its status.

    The baseline is the latest stored load on or before ``load_date``. A delivery missing more than
    ``max_missing_share`` of the baseline's keys is held. The decision to load is persisted before
    any data changes, so that a retry does not compare the delivery with itself.
    """
    delivery_id = _format_delivery_id(load_date, delivery_no)
    delivery_df = delivery_df.withColumn("load_date", lit(str(load_date))).select(
        *RAW_RATES
    )
    status_record = _read_delivery_status(warehouse, delivery_id)
    if status_record is not None and status_record["table_rows"] is not None:
        return status_record["status"]

    results, baseline = run_concurrently(
        warehouse.spark,
        lambda: fact_load.judge(delivery_df),
        lambda: _compare_to_baseline(warehouse, delivery_df, load_date),
    )
    [result] = results or [fact_load.ValidationResult(str(load_date), 0, 0, {})]
    if status_record is None:
        status_record = {
            "load_date": load_date,
            "delivery_no": delivery_no,
            "delivery": delivery_id,
            **baseline,
        }
        status_record |= _determine_status(result, baseline, max_missing_share)
        if status_record["status"] == LOADED:
            _write_delivery_status(warehouse, {**status_record, "table_rows": None})

    table_rows = (
        status_record["baseline_rows"]
        if status_record["baseline_date"] == load_date
        else 0
    )
    if status_record["status"] == HELD:
        metadata_cols = {
            "reason": lit(status_record["reason"]),
            "delivery": lit(delivery_id),
        }
        held_rows_dataset(warehouse).write(delivery_df.withColumns(metadata_cols))
    else:
        fact_load.apply_validation_results(warehouse, delivery_df, [result])
        table_rows = result.inserted_rows if result.accepted else table_rows
    _write_delivery_status(warehouse, {**status_record, "table_rows": table_rows})
    return status_record["status"]


def release_delivery(warehouse: Warehouse, load_date: date, delivery_no: int) -> None:
    """Load a held delivery, bypassing the completeness check."""
    delivery_id = _format_delivery_id(load_date, delivery_no)
    status_record = _read_delivery_status(warehouse, delivery_id)
    if status_record is None or status_record["status"] != HELD:
        raise ValueError(f"delivery {delivery_no} of {load_date} is not being held")
    if not fact_load.load(warehouse, held_rows_dataset(warehouse).read([delivery_id])):
        warehouse.fact.clear([load_date])
    _write_delivery_status(
        warehouse,
        {
            **status_record,
            "status": RELEASED,
            "table_rows": status_record["delivered_rows"],
        },
    )


def list_deliveries(deliveries_df: DataFrame) -> list[tuple[date, int]]:
    """Return the distinct ``(load_date, delivery_no)`` pairs in sorted order."""
    return sorted(
        map(
            tuple, deliveries_df.select("load_date", "delivery_no").distinct().collect()
        )
    )


def _format_delivery_id(load_date: date, delivery_no: int) -> str:
    return f"{load_date}_{delivery_no}"


def _read_delivery_status(warehouse: Warehouse, delivery_id: str) -> dict | None:
    row = delivery_status_dataset(warehouse).read([delivery_id]).first()
    return row and row.asDict()


def _write_delivery_status(warehouse: Warehouse, status_record: dict) -> None:
    columns = (lit(value).alias(name) for name, value in status_record.items())
    delivery_status_dataset(warehouse).write(
        warehouse.spark.range(1, numPartitions=1).select(*columns)
    )


def _build_year_bitmaps(df: DataFrame, output_col: str) -> DataFrame:
    """Encode the keys as year bitmaps, so that a task holds one entry per entity instead of per row."""
    year_bucket = shiftright("year", 6).alias("stretch")
    return df.groupBy("entity", year_bucket).agg(year_bitmap_agg().alias(output_col))


def _compare_to_baseline(
    warehouse: Warehouse, delivery_df: DataFrame, load_date: date
) -> dict:
    """Return the baseline's date, row count and number of keys missing from ``delivery_df``."""
    delivery_bitmaps_df = _build_year_bitmaps(delivery_df, "delivered")
    count_exprs = (
        "sum(bit_count(stored))",
        "sum(bit_count(stored & coalesce(delivered, 0)))",
    )
    for day in reversed(
        [day for day in warehouse.fact.partitions() if day <= str(load_date)]
    ):
        baseline_bitmaps_df = _build_year_bitmaps(warehouse.fact.read([day]), "stored")
        joined_df = baseline_bitmaps_df.join(
            delivery_bitmaps_df, ["entity", "stretch"], "left"
        )
        baseline_count, matched_count = joined_df.selectExpr(*count_exprs).first()
        if baseline_count:
            baseline_date = date.fromisoformat(day)
            return {
                "baseline_date": baseline_date,
                "baseline_rows": baseline_count,
                "missing_rows": baseline_count - matched_count,
            }
    return {"baseline_date": None, "baseline_rows": 0, "missing_rows": 0}


def _determine_status(
    result: fact_load.ValidationResult, baseline: dict, max_missing_share: Decimal
) -> dict:
    status, reason = LOADED, None
    if not result.accepted:
        status, reason = REJECTED, result.reasons
    elif baseline["missing_rows"] > max_missing_share * baseline["baseline_rows"]:
        reason_template = (
            "lacks {missing_rows} of the {baseline_rows} keys of {baseline_date}"
        )
        status = HELD
        reason = reason_template.format(**baseline)
    return {"status": status, "reason": reason, "delivered_rows": result.rows_with_year}

"""Schemas and keys for the input and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

RATE = "unemployment_rate"
CATEGORY = "unemployment_category"
RATE_TYPE = "DECIMAL(10,6)"
MAX_ENTITY_LENGTH = 255
MAX_CODE_LENGTH = 10
DEFAULT_SOURCE = "unemployment"

# The header fields of the publisher's CSV files, in file order.
CSV_HEADER = (
    "Entity",
    "Code",
    "Year",
    "Unemployment, total (% of total labor force) (modeled ILO estimate)",
)

CSV_LINES: Columns = {
    "file_id": "BIGINT",
    "load_date": "DATE",
    "line_no": "BIGINT",
    "line_text": "STRING",
}

REJECTED_LINES: Columns = {
    "file_id": "BIGINT",
    "line_no": "BIGINT",
    "load_date": "DATE",
    "reason": "STRING",
    "line_text": "STRING",
}

# Landed rows are not validated yet, so their types are wider than the fact table's.
RAW_RATES: Columns = {
    "load_date": "STRING",
    "entity": "STRING",
    "code": "STRING",
    "year": "BIGINT",
    "rate": "DOUBLE",
}

RAW_DELIVERIES: Columns = {
    "load_date": "DATE",
    "delivery_no": "INT",
    "entity": "STRING",
    "code": "STRING",
    "year": "BIGINT",
    "rate": "DOUBLE",
}

COUNTRIES: Columns = {
    "code": "STRING",
    "country": "STRING",
    "world_region": "STRING",
    "economy": "STRING",
}

LANDING_RUNS: Columns = {
    "run_id": "BIGINT",
    "load_date": "DATE",
    "attempt": "INT",
    "outcome": "STRING",
    "started_at": "TIMESTAMP_NTZ",
    "finished_at": "TIMESTAMP_NTZ",
}


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table spec. Parquet cannot enforce ``key``, so it is validated on publish."""

    layer: str
    name: str
    comment: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    compression: str = "snappy"


def to_dataframe_type(sql_type: str) -> str:
    """Convert a SQL column type to its DataFrame type, mapping VARCHAR(n) to STRING."""
    return "STRING" if sql_type.startswith("VARCHAR") else sql_type


def get_length_limits(columns: Columns) -> dict[str, int]:
    """Return the maximum length of each VARCHAR column."""
    return {
        name: int(sql_type.removeprefix("VARCHAR").strip("()"))
        for name, sql_type in columns.items()
        if sql_type.startswith("VARCHAR")
    }


def to_dataframe_schema(columns: Columns) -> str:
    """Convert ``columns`` to a DDL schema string for a DataFrame reader."""
    return ", ".join(
        f"{name} {to_dataframe_type(sql_type)}" for name, sql_type in columns.items()
    )


def select_columns(columns: Columns, *names: str) -> Columns:
    """Return the named columns and their types, in the given order."""
    return {name: columns[name] for name in names}


FACT = TableSpec(
    layer="ods",
    name="fact",
    comment="Every accepted load: one rate per load date, entity and year.",
    columns={
        "load_date": "DATE",
        "entity": f"VARCHAR({MAX_ENTITY_LENGTH})",
        "code": f"VARCHAR({MAX_CODE_LENGTH})",
        "year": "INT",
        RATE: RATE_TYPE,
        "created_at": "TIMESTAMP_NTZ",
    },
    key=("load_date", "entity", "year"),
    partition_by="load_date",
)

MART = TableSpec(
    layer="dm",
    name="mart",
    comment=(
        "Unemployment rates with band, change, trend, deviation, rank and percentile. "
        "Superseded versions are kept; the view mart_current leaves them out."
    ),
    columns={
        "record_id": "BIGINT",
        **select_columns(FACT.columns, "entity", "code", "year", RATE),
        CATEGORY: "VARCHAR(20)",
        "prev_year_rate": "DECIMAL(5,2)",
        "year_over_year_change": "DECIMAL(5,2)",
        "trend_direction": "VARCHAR(35)",
        "global_avg_year": "DECIMAL(5,2)",
        "diff_from_global_avg": "DECIMAL(5,2)",
        "rank_by_year": "INT",
        "percentile_by_year": "DECIMAL(5,3)",
        "source_load_date": "DATE",
        "dm_refresh_date": "DATE",
        "created_at": "TIMESTAMP_NTZ",
        "updated_at": "TIMESTAMP_NTZ",
    },
    key=("entity", "year", "source_load_date"),
    partition_by="updated_at",
    sort_by=("year",),
    compression="zstd",
)

TOP = TableSpec(
    layer="dm",
    name="top",
    comment="The entities with the highest rates in the newest year.",
    columns=select_columns(
        MART.columns,
        "entity",
        "code",
        "year",
        RATE,
        "rank_by_year",
        CATEGORY,
        "trend_direction",
    ),
    key=("entity", "year"),
)

TRENDS = TableSpec(
    layer="dm",
    name="trends",
    comment="The last decade of the entities with the highest recent mean rate.",
    columns=select_columns(
        MART.columns,
        "entity",
        "code",
        "year",
        RATE,
        "trend_direction",
        "rank_by_year",
        CATEGORY,
    ),
    key=("entity", "year"),
)

CATEGORY_STATS = TableSpec(
    layer="dm",
    name="category",
    comment="Number of entities and their mean, lowest and highest rate per band and year.",
    columns={
        **select_columns(MART.columns, CATEGORY, "year"),
        "country_count": "BIGINT",
        "avg_rate": "DECIMAL(10,2)",
        "min_rate": RATE_TYPE,
        "max_rate": RATE_TYPE,
    },
    key=(CATEGORY, "year"),
)

SUMMARIES = (TOP, TRENDS, CATEGORY_STATS)

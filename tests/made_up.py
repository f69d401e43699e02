"""Test data builders. All data is synthetic, including the deliberately malformed CSV text."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import CSV_HEADER, to_dataframe_type
from ratehouse.sources.tables import TABLES

HEADER = '{},{},{},"{}"'.format(*CSV_HEADER)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(10,6)": pa.decimal128(10, 6),
}

_NAMES = [
    *(
        "",
        " ",
        "Alder",
        "alder",
        "Alder ",
        " ALDER",
        "Old  Town",
        "old town",
        "Alder\t",
    ),
    *("Café", "Café", "CAFÉ", "Cafe", "～", "\U0001f3d4", "Ясень", "ЯСЕНЬ"),
    *('The "Docks"', "Elm, City of", "x" * 255, "\U0001f3d4" * 255),
    *(f"Area {i}" for i in range(45)),
]
_CODES = [
    "XAA",
    "XAA",
    "XAA",
    "XAB",
    "XAC",
    "XAD",
    "xaa",
    "XAA ",
    "ZZZ",
    "",
    "Unknown",
    None,
]
_RATES = [
    "0",
    "3.999999",
    "4",
    "8",
    "12",
    "20",
    "5.005",
    "5.004999",
    "-0.005",
    "-3",
    "101",
    "450",
]


def month(month_number: int) -> date:
    return date(2025, month_number, 1)


def fact(
    load_month: int, entity: str, year: int, rate: object, code: str | None = "XAA"
) -> tuple:
    """Build a fact row for ``load_month``, with an insert timestamp on day 2 of that month."""
    decimal_rate = None if rate is None else Decimal(str(rate))
    return (
        month(load_month),
        entity,
        code,
        year,
        decimal_rate,
        datetime(2025, load_month, 2),
    )


def make_csv_file_rows(
    load_month: int, *lines: str, file_id: int = 1, header: str = HEADER
) -> list[tuple]:
    """Build the ``csv_lines`` rows for one downloaded file, starting with its header."""
    return [
        (file_id, month(load_month), line_number, text)
        for line_number, text in enumerate([header, *lines], 1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    columns = TABLES[table_name]
    schema = pa.schema(
        {
            column: _ARROW_TYPES[to_dataframe_type(sql_type)]
            for column, sql_type in columns.items()
        }
    )
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, files: int = 1, **rows_by_table: Iterable[tuple]) -> str:
    """Write each input table to ``folder``, round-robin across ``files`` files; omitted tables are empty."""
    for table_name in TABLES:
        rows = list(rows_by_table.get(table_name, ()))
        path = folder / f"{table_name}.parquet"
        if files == 1:
            pq.write_table(make_arrow_table(table_name, rows), path)
            continue
        path.mkdir()
        for i in range(files):
            pq.write_table(
                make_arrow_table(table_name, rows[i::files]), path / f"{i}.parquet"
            )
    return str(folder)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables of edge cases that still satisfy their key constraints."""
    rng = random.Random(seed)
    facts = _make_edge_case_facts(rng)
    tables = {
        "ods_rates": facts,
        "raw_rates": _make_edge_case_downloads(rng, facts),
        "csv_lines": _make_edge_case_csv_lines(rng),
        "ods_unkeyed": _make_edge_case_unkeyed_rows(rng),
        "countries": [
            ("XAA", "Ash", "North", "advanced"),
            ("XAB", "Birch", "North", None),
            ("XAC", "Cedar", None, "emerging"),
            ("XAD", "Dogwood", "Unknown", "emerging"),
        ],
        "landing_runs": [
            (run_id, month(load_month), 1, status, None, None)
            for run_id, load_month, status in [
                *(
                    (1, 3, "success"),
                    (2, 4, "failed"),
                    (9, 4, "success"),
                    (3, 5, "success"),
                ),
                *(
                    (8, 6, None),
                    (4, 6, "success"),
                    (5, 7, "success"),
                    (6, 8, "running"),
                ),
            ]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return {**tables, "raw_deliveries": _make_edge_case_deliveries(tables["raw_rates"])}


def _make_edge_case_deliveries(downloads: list[tuple]) -> list[tuple]:
    """Build deliveries from valid, incomplete, invalid and null-year downloads in various orders."""
    source_months_by_load = {2: [5, 3], 4: [4, 5, 7], 6: [3, 6], 7: [7]}
    return [
        (month(load_month), delivery_number, *row[1:])
        for load_month, source_months in source_months_by_load.items()
        for delivery_number, source_month in enumerate(source_months, 1)
        for row in downloads
        if row[0] == str(month(source_month))
    ]


def _make_edge_case_facts(rng: random.Random) -> list[tuple]:
    def sample_rate(base_rate: float) -> str | None:
        typical_rate = f"{base_rate + rng.uniform(-2, 2):.{rng.choice([0, 1, 6])}f}"
        return rng.choices([typical_rate, rng.choice(_RATES), None], [16, 2, 1])[0]

    rows = []
    for entity in _NAMES:
        base_rate, code, gap_probability = (
            rng.uniform(3, 20),
            rng.choice(_CODES),
            rng.choice([0, 0, 0.2]),
        )
        for year in range(rng.choice([2005, 2005, 2014, 2019, 2023]), 2025):
            rate = sample_rate(base_rate)
            for load_month in range(1, 6) if rng.random() >= gap_probability else ():
                rate = sample_rate(base_rate) if rng.random() < 0.2 else rate
                [reported_code] = rng.choices([code, None, "XAB"], [9, 1, 1])
                row = fact(load_month, entity, year, rate, reported_code)
                inserted_at = rng.choice(
                    [row[-1], row[-1], datetime(2025, 4, 15), None]
                )
                if rng.random() < 0.9:
                    rows.append((*row[:-1], inserted_at))
    years = range(2014, 2025)
    rows += [fact(1, f"Copy {i}", year, 7) for i in range(8) for year in years]
    rows += [
        fact(load_month, "Silent", year, None)
        for load_month in (1, 5)
        for year in (2024, 2025)
    ]
    rows += [fact(2, "Ancient", year, 1900 - year) for year in (1890, 1891, 1895)]
    renamed_entities = {
        "First": [1],
        "Twin": [1],
        "Second": [2, 3],
        "Third": [4, 5],
        "Too late": [5],
    }
    for entity, load_months in renamed_entities.items():
        rows += [
            fact(load_month, entity, year, year % 7)
            for load_month in load_months
            for year in years[:5]
        ]
    return rows


def _make_edge_case_downloads(rng: random.Random, facts: list[tuple]) -> list[tuple]:
    def make_delivery_rows(raw_load_date: str, load_month: int) -> list[tuple]:
        rates = [1.0000005, -1.0000005, 0.1 + 0.2, 4.9999995, 1e-9, -0.0, 2.675, None]
        return [
            (
                (
                    raw_load_date,
                    entity,
                    code,
                    year,
                    None if rate is None else float(rate),
                )
                if rng.random() < 0.8
                else (
                    raw_load_date,
                    entity,
                    rng.choice(_CODES),
                    year,
                    rng.choice(rates),
                )
            )
            for load_date, entity, code, year, rate, _ in facts
            if load_date == month(load_month) and rng.random() < 0.9
        ] + [(raw_load_date, None, "far too long a code", None, math.nan)]

    def make_invalid_rows(raw_load_date: str) -> list[tuple]:
        rates = [math.nan, math.inf, -math.inf, 9999.9999995, 9999.9999994, -1e300]
        duplicate_pairs = [
            (0.0, -0.0),
            (1.0, 1.00000001),
            (None, None),
            (None, 1.0),
            (math.nan, math.nan),
        ]
        return [
            *(
                (raw_load_date, f"Rate {i}", "XAA", 2025, rate)
                for i, rate in enumerate(rates)
            ),
            *(
                (raw_load_date, "Copied", None, i, rate)
                for i, pair in enumerate(duplicate_pairs)
                for rate in pair
            ),
            *((raw_load_date, "Recoded", code, 2025, 1.0) for code in ("XAA", None)),
            *((raw_load_date, None, "XAB", 2025, 5.0) for _ in range(2)),
            (raw_load_date, "y" * 256, "12345678901", 2020, 1.0),
            (raw_load_date, "Far", "XAA", -(2**31) - 1, 1.0),
        ]

    invalid_dates = [
        "",
        " 2025-05-01",
        "2025-02-30",
        "2025-5-1",
        "2025/01/01",
        "0000-01-01",
        "{1}*%41",
    ]
    invalid_dates += ["x" * 300, "invalid"]
    return [
        ("2025-03-01", "Alder", "XAA", None, 1.0),
        *make_delivery_rows("2025-04-01", 4),
        *make_invalid_rows("2025-04-01"),
        ("2025-04-01", "Far", "XAA", 2**31, 1.0),
        *make_delivery_rows("2025-05-01", 5),
        ("2025-05-01", "Newcomer", "XAA", 2024, 30.0),
        *make_delivery_rows("2025-06-01", 3),
        *make_invalid_rows("2025-07-01"),
        *make_invalid_rows("2025-9"),
        *(
            (raw_load_date, "Alder", "XAA", 2024, 1.0)
            for raw_load_date in invalid_dates
        ),
    ]


def _make_edge_case_csv_lines(rng: random.Random) -> list[tuple]:
    def quote_field(text: str) -> str:
        return '"' + text.replace('"', '""') + '"'

    valid_lines = [
        f"{quote_field(name)},{rng.choice(['XAA', '', quote_field('')])},{year},{rng.choice(_RATES)}"
        for name in _NAMES[1:]
        for year in (2023, '"2024"', "")
    ]
    malformed_lines = [
        *("", " ", ",", '"', HEADER, "﻿" + HEADER, "<html>" + "x," * 5000, 'a,b,1,"2'),
        *(
            "a,b,2019/20,1",
            "a,b,1234567890,1",
            "a,b,-1,1",
            "a,b, 1,1",
            "a,b,١,1",
            '"a"b,c,1,1',
        ),
        *(f"a,b,1,{rate}" for rate in ("n/a", "7,4", "5.1%", "1e3", "NaN")),
        *(f"a,b,1,{rate}" for rate in (".5", "5.", "+1", "1\n")),
    ]
    edge_case_lines = [
        ",,,",
        '"","","",""',
        'a"b,c"",007,-0',
        ' "a,b",1,2',
        "a,b,1," + "9" * 400,
    ]
    edge_case_lines.append(quote_field('"' * 20_000) + ",b,1,2")
    fuzzed_lines = [
        "".join(rng.choices('a1,,,"" .-', k=rng.randint(1, 9))) for _ in range(1500)
    ]
    return [
        *make_csv_file_rows(4, *valid_lines[:40], file_id=1),
        *make_csv_file_rows(
            6, *valid_lines, *malformed_lines, file_id=2, header="﻿" + HEADER
        ),
        *make_csv_file_rows(
            7, *edge_case_lines, *fuzzed_lines, file_id=3, header="Entity,,Year,Share"
        ),
        *make_csv_file_rows(
            7, "a,b,1,2,-3", "a,b,1.5,,9" + "9" * 18, file_id=4, header=HEADER + ",Note"
        ),
        *make_csv_file_rows(7, "a,b,1,2", file_id=5)[1:],
        *make_csv_file_rows(7, "a", file_id=6, header="﻿"),
        *make_csv_file_rows(8, *malformed_lines, file_id=7, header='"Entity'),
        *make_csv_file_rows(9, *valid_lines[30:90], file_id=8),
        *make_csv_file_rows(10, file_id=9),
    ]


def _make_edge_case_unkeyed_rows(rng: random.Random) -> list[tuple]:
    rates = ["999.994999", "999.995", "-999.995", "9999", "-999", "5", "5", "6", None]
    return [
        (
            rng.choice([month(1), month(2), month(2), None]),
            rng.choice([*_NAMES[:6], None]),
            rng.choice(["XAA", "XAB", "", None]),
            rng.choice([2019, 2020, 2021, 2024, None]),
            (lambda rate: rate and Decimal(rate))(rng.choice(rates)),
            rng.choice([datetime(1960, 1, 1), datetime(2025, 1, 1, 0, 0, 0, 1), None]),
        )
        for _ in range(400)
    ]

"""Tests for header-based landing, with and without repairs. All malformed lines are synthetic."""

from __future__ import annotations

from uuid import uuid4

from ratehouse.operators import csv_records
from ratehouse.operators.versions import collect_load_dates
from ratehouse.plans import fact_load, header_landing, runs
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import CSV_HEADER, RATE
from ratehouse.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.made_up import HEADER, make_csv_file_rows, make_df, month

REORDERED_HEADER = f'"{CSV_HEADER[3].upper()}",code,Note,Entity,Year,Year'


def land_csv_lines(warehouse, lines, dates=(month(1),), **options):
    lines_df = make_df(warehouse.spark, "csv_lines", lines).repartition(3)
    return header_landing.land_by_header(warehouse, lines_df, dates, **options)


def test_landing_preserves_reordered_and_extra_columns(warehouse):
    assert land_csv_lines(
        warehouse, make_csv_file_rows(1, '1.5,XAA,"",A,2020,x', header=REORDERED_HEADER)
    ) == [month(1)]
    columns = ("entity", "code", "year", "rate", "extra_names", "extra_values")
    assert collect_sorted_rows(
        header_landing.landed_lines_folder(warehouse).read(), *columns
    ) == [("A", "XAA", 2020, 1.5, ["Note", "Year"], [None, "x"])]
    assert fact_load.load_landed_date(warehouse, month(1)).inserted_rows == 1


def test_file_with_missing_column_blocks_its_load_date(warehouse):
    lines = [
        *make_csv_file_rows(1, "A,XAA,2020,1"),
        *make_csv_file_rows(
            1, "XAA,B,2020,2", file_id=2, header="Code,Entity,Year,Inflation"
        ),
        *make_csv_file_rows(1, "C,XAA,2020,3", file_id=3)[1:],
        *make_csv_file_rows(2, "D,XAA,2020,4", file_id=4),
    ]
    assert land_csv_lines(warehouse, lines, [month(1), month(2)]) == [month(2)]
    assert collect_sorted_rows(
        header_landing.refused_files(warehouse).read(), "file_id", "missing"
    ) == [
        (2, [CSV_HEADER[3]]),
        (3, list(CSV_HEADER)),
    ]
    assert fact_load.load_landed_date(warehouse, month(1)).faults == {
        "refused_files": 2
    }

    land_csv_lines(warehouse, lines[:2])
    assert fact_load.load_landed_date(warehouse, month(1)).accepted
    assert collect_sorted_rows(warehouse.raw.read(), "entity") == [("A",), ("D",)]
    assert warehouse.rejected_lines.read().isEmpty()


def test_lines_are_repaired_only_when_unambiguous_and_valid(warehouse):
    repairable = [
        "A,,2019,7,4",
        '"B, C",,2020,"-0,5"',
        "D,,2020,5.1%",
        "E,,2020,N/A",
        ",,,1%",
    ]
    ambiguous = [
        "F,,2019/20,1",
        "G,,2020,7,4,1",
        "H,,2020,1.5,2",
        "I,,2020,7,4%",
        "J,,2020,%",
    ]
    invalid_if_repaired = [
        "K,,2020,1%",
        "L,,2020,1%",
        "L,,2020,2%",
        ",,2020,1%",
        "M,,2020,10000%",
    ]
    lines = [
        *make_csv_file_rows(
            1, *repairable, *ambiguous, *invalid_if_repaired, HEADER, "K,,2020,1"
        ),
        *make_csv_file_rows(
            1,
            "7,4,,note,N,2020,",
            '"7",4,,note,O,2020,',
            file_id=2,
            header=REORDERED_HEADER,
        ),
    ]
    land_csv_lines(warehouse, lines, mend=True)
    landed_df = header_landing.landed_lines_folder(warehouse).read()
    assert collect_sorted_rows(landed_df, "entity", "rate", "repair", "line_text") == [
        (None, 1.0, "percent_sign", ",,,1%"),
        ("A", 7.4, "decimal_comma", "A,,2019,7,4"),
        ("B, C", -0.5, "decimal_comma", '"B, C",,2020,"-0,5"'),
        ("D", 5.1, "percent_sign", "D,,2020,5.1%"),
        ("E", None, "missing_rate", "E,,2020,N/A"),
        ("K", 1.0, "none", None),
        ("N", 7.4, "decimal_comma", "7,4,,note,N,2020,"),
    ]
    reason_counts_df = warehouse.rejected_lines.read().groupBy("reason").count()
    assert collect_sorted_rows(reason_counts_df) == [
        ("entity_null", 1),
        ("key_taken", 3),
        ("malformed", 7),
        ("rate_range", 1),
    ]
    assert collect_sorted_rows(
        header_landing.line_counts_dataset(warehouse).read()
    ) == [(month(1), 1, 6, 12)]
    assert fact_load.load_landed_date(warehouse, month(1)).accepted


def test_dates_accepted_without_repairs_are_accepted_with_repairs(
    spark, warehouse, medium_tables
):
    def count_accepted_rows(raw_df) -> dict[str, int]:
        return {
            result.load_date: result.inserted_rows
            for result in fact_load.judge(raw_df)
            if result.accepted
        }

    lines_df = read_table(spark, medium_tables, "csv_lines")
    header_landing.land_by_header(
        warehouse, lines_df, collect_load_dates(lines_df), mend=True
    )
    baseline = count_accepted_rows(csv_records.parse_records(lines_df))
    repaired = count_accepted_rows(warehouse.raw.read())
    assert baseline and all(
        repaired[day] > row_count for day, row_count in baseline.items()
    )


def test_monthly_load_can_be_rerun_on_non_local_file_system(spark, tmp_path):
    mount_table = f"s{uuid4().hex[:8]}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    warehouse = Warehouse(
        spark, f"viewfs://{mount_table}/data/warehouse", namespace_prefix=mount_table
    )
    for rate in (1, 2):
        lines_df = make_df(
            spark,
            "csv_lines",
            make_csv_file_rows(1, f"{rate},XAA,,A,2020,", header=REORDERED_HEADER),
        )
        assert runs.run_monthly_load(
            warehouse, lines_df, month(1), by_header=True
        ).accepted
    top_df = spark.table(warehouse.summaries["top"].name)
    assert collect_sorted_rows(top_df, "entity", RATE) == [("A", "2.000000")]
    assert all(file.startswith("viewfs:") for file in top_df.inputFiles())
    assert collect_sorted_rows(
        spark.read.parquet(warehouse.raw.folder.path), "rate"
    ) == [(2.0,)]

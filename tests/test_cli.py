"""CLI tests, from CSV files on disk to the summary tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ratehouse import cli
from ratehouse.query_list import QUERIES
from ratehouse.schemas import RATE
from ratehouse.sources import jdbc
from tests.compare import collect_sorted_rows
from tests.made_up import HEADER, make_arrow_table, fact, make_df, month, write_tables


@pytest.fixture
def command(warehouse):
    def run(name: str, *arguments: object) -> int:
        options = ["--namespace-prefix", warehouse.namespace_prefix]
        return cli.main(
            [*options, name, warehouse.root, *map(str, arguments)], warehouse.spark
        )

    return run


def test_history_validation_regional_reports_delivery_release_and_archive(
    spark, warehouse, command, tmp_path
):
    history = [fact(1, "A", year, 5) for year in (2023, 2024)]
    tables_dir = write_tables(
        tmp_path,
        ods_rates=history,
        ods_unkeyed=history * 2,
        raw_rates=[("2025-02-01", "A", "XAA", 2024, 6.0)],
        countries=[("XAA", "Ash", "North", None)],
    )
    assert (
        command("setup", "--history", f"{tables_dir}/ods_unkeyed.parquet")
        == cli.EXIT_REJECTED
    )
    assert command("setup", "--history", f"{tables_dir}/ods_rates.parquet") == 0
    assert command("setup", "--countries", f"{tables_dir}/countries.parquet") == 0
    assert ("North",) in collect_sorted_rows(
        QUERIES["regional_trends"](spark, warehouse.root), "area"
    )

    assert (
        command("offer", "2025-02-01", 1, f"{tables_dir}/raw_rates.parquet")
        == cli.EXIT_NOT_READY
    )
    assert command("release", "2025-02-01", 1) == 0
    assert command("archive", "--keep", 1) == 0
    assert collect_sorted_rows(warehouse.fact.read(), "year", RATE) == [
        (2023, "5.000000"),
        (2024, "6.000000"),
    ]


def test_query_writes_to_output_path(spark, small_tables, tmp_path):
    output = str(tmp_path / "result")
    assert cli.main(["query", "kpi_row", small_tables, "--output", output], spark) == 0
    assert spark.read.parquet(output).count() == 1


def test_extract_is_loaded_after_landing_succeeds(warehouse, command, tmp_path):
    downloads_path = tmp_path / "downloads.parquet"
    attempts_path = tmp_path / "attempts.parquet"
    rows = [
        ("2025-01-01", "A", "XAA", 2024, 5.0),
        ("2025-01-01", "B", "XAB", 2024, 6.0),
    ]
    pq.write_table(make_arrow_table("raw_rates", rows), downloads_path)
    assert command("extract", downloads_path, "--codes", "XAB") == 0

    for state, exit_code in (("running", cli.EXIT_NOT_READY), ("success", 0)):
        attempt = (1, month(1), 1, state, None, None)
        pq.write_table(make_arrow_table("landing_runs", [attempt]), attempts_path)
        assert command("load-when-landed", "2025-01-01", attempts_path) == exit_code
    assert collect_sorted_rows(warehouse.fact.read(), "entity") == [("B",)]


def test_analyses_and_queries_run_on_warehouse(
    spark, warehouse, command, tmp_path, capsys
):
    entity_rates = {"A": 4, "B": 6}
    rows = [
        fact(1, name, year, rate)
        for name, rate in entity_rates.items()
        for year in range(11)
    ]
    warehouse.fact.write(make_df(spark, "ods_rates", rows[:1]))
    warehouse.fact.write(make_df(spark, "ods_rates", rows))

    def read_rows(name, *columns):
        return collect_sorted_rows(
            spark.table(f"{warehouse.mart.namespace}.{name}"), *columns
        )

    for analysis in ("rate_versions", "year_levels", "clusters"):
        assert command("analyze", analysis) == 0
    assert len(read_rows("rate_versions")) == 22
    assert dict(read_rows("entity_offsets")) == pytest.approx({"A": -1, "B": 1})
    assert read_rows("cluster_means", "entity_count", "mean_path") == [
        (1, [4] * 11),
        (1, [6] * 11),
    ]

    assert command("count-entities", "2025-01-01", "--output", tmp_path / "counts") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        (month(1), 22, 2, 2)
    ]
    assert cli.main(["query", "kpi_row", warehouse.root], spark) == 0
    assert "6.000000" in capsys.readouterr().out
    assert command("unused") == 0
    [folder] = capsys.readouterr().out.split()
    assert "ods/fact/load_date=2025-01-01/batch=00000001-" in folder


def test_watch_loads_new_files_and_audit_detects_stale_mart(
    warehouse, command, tmp_path, capsys
):
    def ingest_file(name: str, *lines: str) -> list[tuple]:
        file = tmp_path / "inbox" / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join([HEADER, *lines]))
        assert command("watch", tmp_path / "inbox") == 0
        return collect_sorted_rows(warehouse.summaries["top"].read(), "entity")

    assert ingest_file("2025-01-01/a.csv", "A,XAA,2024,5") == [("A",)]
    assert ingest_file("2025-01-01/b.csv", "B,XAA,2024,6") == [("A",), ("B",)]
    version = warehouse.fact.version()
    assert ingest_file("drafts/c.csv", "C,XAA,2024,7") == [("A",), ("B",)]
    assert warehouse.fact.version() == version
    assert command("journal") == 0
    assert capsys.readouterr().out.count("loaded") == 2

    assert command("audit") == 0
    assert command("withdraw", "2025-01-01") == 0
    capsys.readouterr()
    assert command("audit") == cli.EXIT_AUDIT_FAILED
    failures = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if " ok" not in line
    ]
    assert failures == [["mart", "up_to_date", "2"]]


def test_lines_are_repaired_only_with_repair_flag(warehouse, command, tmp_path):
    # The malformed lines in this download are synthetic.
    download = tmp_path / "download.csv"
    download.write_text(f"{HEADER}\nA,XAA,2024,5\nB,XAA,2024,7,4\nC,XAA,soon,5%\n")
    for options, landed, rejected in (
        ((), [5], [3, 4]),
        (("--repair",), [5, 7.4], [4]),
    ):
        assert command("land", "2025-01-01", download, *options) == 0
        assert [
            rate for (rate,) in collect_sorted_rows(warehouse.raw.read(), "rate")
        ] == landed
        assert [
            line_no
            for (line_no,) in collect_sorted_rows(
                warehouse.rejected_lines.read(), "line_no"
            )
        ] == rejected
    assert collect_sorted_rows(warehouse.rejected_lines.read(), "line_text") == [
        ("C,XAA,soon,5%",)
    ]


def test_analyze_writes_forecasts_risks_peers_and_cycles(spark, warehouse, command):
    entity_rates = {"A": 4, "B": 6}
    rows = [
        fact(1, name, year, rate)
        for name, rate in entity_rates.items()
        for year in range(11)
    ]
    warehouse.fact.write(make_df(spark, "ods_rates", [*rows, fact(1, "New", 10, 9)]))

    def run_analysis(analysis, table, *columns):
        assert command("analyze", analysis) == 0
        return collect_sorted_rows(
            spark.table(f"{warehouse.mart.namespace}.{table}"), *columns
        )

    forecasts = run_analysis("forecasts", "forecasts", "entity", "predicted_rate")
    assert dict(forecasts) == pytest.approx({**entity_rates, "New": 9})
    assert dict(run_analysis("risks", "risks", "entity", "risk")) == {
        "A": 0,
        "B": 0,
        "New": 0,
    }
    scores = spark.table(f"{warehouse.mart.namespace}.forecast_scores").first().asDict()
    assert scores == pytest.approx({"model_error": 0, "baseline_error": 0})
    assert run_analysis("peers", "peers", "entity", "peer") == [("A", "B"), ("B", "A")]
    assert set(run_analysis("cycles", "cycle_loadings", "entity")) == {
        ("A",),
        ("B",),
        ("New",),
    }


def test_lists_queries_without_starting_spark(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )

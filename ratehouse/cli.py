"""Run the warehouse's jobs and queries from a shell or a scheduler.

The exit status is 0 on success, 3 if a load date, file or history import was rejected, 4 if a load
date is pending landing or release, 5 if an audit found violations, and 1 on any other failure.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ratehouse import schemas
from ratehouse.plans import (
    analyses,
    archive,
    audit,
    deliveries,
    export,
    fact_load,
    header_landing,
    history_import,
    landing,
    lenient_load,
    mart,
    migration,
    runs,
    summaries,
)
from ratehouse.plans.warehouse import Warehouse
from ratehouse.query_list import QUERIES
from ratehouse.session import build_session, object_store_settings
from ratehouse.sources.csv_files import read_csv_lines
from ratehouse.sources.jdbc import URL_SETTING, Database
from ratehouse.sources.tables import read_parquet_files, stream_files
from ratehouse.streaming import finished_landings, inbox
from ratehouse.streaming import jobs as streams

EXIT_REJECTED = 3
EXIT_NOT_READY = 4
EXIT_AUDIT_FAILED = 5

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "root": {"help": "the warehouse's folder, on any file system or object store"},
    "load_date": {"type": date.fromisoformat, "help": "YYYY-MM-DD"},
    "delivery_no": {"type": int, "help": "which of the date's deliveries this is"},
    "csv": {"help": "file, folder or pattern of the downloaded CSV files"},
    "table": {"help": "Parquet file or folder of fact rows"},
    "downloads": {"help": "Parquet file or folder of downloaded rows"},
    "landing_runs": {"help": "Parquet file or folder of the landing attempts"},
    "analysis": {"choices": list(analyses.ANALYSES)},
    "job": {"choices": list(streams.JOBS)},
    "folder": {"help": "where the Parquet files arrive"},
    "inbox": {"help": "folder in which each load's CSV files arrive under YYYY-MM-DD/"},
    "name": {
        "choices": list(QUERIES),
        "metavar": "name",
        "help": "see the command list",
    },
    "data_dir": {"help": "folder of the input tables, or a warehouse's root"},
    "--codes": {"help": "country codes to keep, joined by tildes; all by default"},
    "--history": {"help": "Parquet file or folder of fact rows to start from"},
    "--lenient": {
        "action": "store_true",
        "help": "quarantine bad rows instead of refusing",
    },
    "--countries": {
        "help": "Parquet file or folder of the countries, for regional reports"
    },
    "--by-header": {
        "action": "store_true",
        "help": "find the columns by name, not by position",
    },
    "--repair": {
        "action": "store_true",
        "help": "also mend the rates whose meaning is clear",
    },
    "--max-missing": {
        "type": Decimal,
        "default": deliveries.MAX_MISSING_SHARE,
        "metavar": "SHARE",
    },
    "--keep": {
        "type": int,
        "default": archive.FULL_LOADS_RETAINED,
        "help": "loads that stay whole",
    },
    "--to": {"help": "the archive's folder; inside the warehouse by default"},
    "--run-date": {"type": date.fromisoformat, "help": "today by default"},
    "--only": {"nargs": "+", "choices": list(summaries.DEFINITIONS)},
    "--first": {"type": date.fromisoformat, "default": date.min},
    "--last": {"type": date.fromisoformat, "default": date.max},
    "--every": {"help": 'keep running and look for files this often, e.g. "5 minutes"'},
    "--files-per-batch": {"type": int},
    "--output": {
        "help": "new folder for the result as Parquet; else its first rows are shown"
    },
}


def _read_facts(warehouse: Warehouse, path: str) -> DataFrame:
    return read_parquet_files(warehouse.spark, path, schemas.FACT.columns)


def _read_lines(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return read_csv_lines(warehouse.spark, args.csv, args.load_date)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=False)


def _setup(warehouse: Warehouse, args: Namespace) -> int:
    """create the namespaces and tables, or restore them in the catalog"""
    if args.countries:
        countries_df = read_parquet_files(
            warehouse.spark, args.countries, schemas.COUNTRIES
        )
        warehouse.store(
            "countries", "Each country's region and type of economy.", countries_df
        )
    if not args.history:
        runs.set_up(warehouse)
        return 0
    result = history_import.import_history(
        warehouse, warehouse.spark.read.parquet(args.history)
    )
    return 0 if result.status == history_import.PUBLISHED else EXIT_REJECTED


def _run_monthly(warehouse: Warehouse, args: Namespace) -> int:
    """land and load one date, update the mart and refresh the summaries"""
    lines_df = _read_lines(warehouse, args)
    result = runs.run_monthly_load(
        warehouse,
        lines_df,
        args.load_date,
        args.codes,
        args.run_date,
        args.by_header,
        args.repair,
    )
    return 0 if result.accepted else EXIT_REJECTED


def _land(warehouse: Warehouse, args: Namespace) -> int:
    """ingest the CSV files for one load date as raw Parquet"""
    lines_df = _read_lines(warehouse, args)
    load_date = args.load_date
    if args.by_header or args.repair:
        all_accepted = header_landing.land_by_header(
            warehouse, lines_df, [load_date], args.codes, args.repair
        )
        return 0 if all_accepted else EXIT_REJECTED
    landing.land(warehouse, lines_df, load_date, args.codes)
    return 0


def _extract(warehouse: Warehouse, args: Namespace) -> None:
    """ingest Parquet downloads, filtered to the requested countries"""
    downloads_df = read_parquet_files(
        warehouse.spark, args.downloads, schemas.RAW_RATES
    )
    landing.extract_codes(warehouse, downloads_df, args.codes)


def _load(warehouse: Warehouse, args: Namespace) -> int:
    """overwrite one load date in the fact table with its landed data"""
    if args.lenient:
        landed_df = warehouse.raw.read([args.load_date])
        return (
            0
            if lenient_load.load_with_quarantine(warehouse, landed_df)
            else EXIT_REJECTED
        )
    return (
        0
        if fact_load.load_landed_date(warehouse, args.load_date).accepted
        else EXIT_REJECTED
    )


def _load_when_landed(warehouse: Warehouse, args: Namespace) -> int:
    """load one date if its latest landing attempt has succeeded"""
    attempts_df = read_parquet_files(
        warehouse.spark, args.landing_runs, schemas.LANDING_RUNS
    )
    if str(args.load_date) not in fact_load.get_landed_dates(attempts_df):
        return EXIT_NOT_READY
    return _load(warehouse, args)


def _load_if_complete(warehouse: Warehouse, args: Namespace) -> int:
    """load one delivery if it passes a completeness check against the stored data"""
    delivery_df = read_parquet_files(warehouse.spark, args.downloads, schemas.RAW_RATES)
    status = deliveries.process_delivery(
        warehouse, delivery_df, args.load_date, args.delivery_no, args.max_missing
    )
    return {deliveries.REJECTED: EXIT_REJECTED, deliveries.HELD: EXIT_NOT_READY}.get(
        status, 0
    )


def _release_delivery(warehouse: Warehouse, args: Namespace) -> None:
    """load a delivery that is on hold"""
    deliveries.release_delivery(warehouse, args.load_date, args.delivery_no)


def _archive(warehouse: Warehouse, args: Namespace) -> None:
    """move the superseded rows of old loads from the fact table to the archive"""
    archive.archive_superseded(warehouse, args.keep, args.to)


def _update_mart(warehouse: Warehouse, args: Namespace) -> None:
    """upsert the current rates and their metrics into the mart"""
    mart.update(warehouse, args.run_date)


def _refresh_summaries(warehouse: Warehouse, args: Namespace) -> None:
    """refresh the dashboard summaries"""
    summaries.refresh(warehouse, args.only)


def _roll_back_load(warehouse: Warehouse, args: Namespace) -> None:
    """roll back one load date in the fact table and list the values its rates revert to"""
    _write_or_show(fact_load.withdraw(warehouse, args.load_date), args.output)


def _replay(warehouse: Warehouse, args: Namespace) -> None:
    """rebuild the mart's history from past loads"""
    runs.replay(warehouse, _read_facts(warehouse, args.table), args.first, args.last)


def _migrate(warehouse: Warehouse, args: Namespace) -> None:
    """migrate an unconstrained fact table to the keyed fact table"""
    migration.migrate(warehouse, _read_facts(warehouse, args.table))


def _get_database(warehouse: Warehouse) -> Database:
    database = Database.configured(warehouse.spark)
    if database is None:
        raise SystemExit(f"set {URL_SETTING} to the database's JDBC URL")
    return database


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """overwrite one load date in a relational database with its fact table rows"""
    export.copy_load(
        _get_database(warehouse), warehouse.fact.read([args.load_date]), args.load_date
    )


def _export_summaries(warehouse: Warehouse, _args: Namespace) -> None:
    """overwrite the dashboard summaries in a relational database"""
    export.copy_summaries(_get_database(warehouse), warehouse.summaries.values())


def _export_dashboard(warehouse: Warehouse, _args: Namespace) -> None:
    """upsert the latest mart update into a relational database, then overwrite its summaries"""
    export.publish_dashboard(_get_database(warehouse), warehouse)


def _analyze(warehouse: Warehouse, args: Namespace) -> None:
    """run an analysis on the fact table and write the result tables alongside the mart"""
    analyses.ANALYSES[args.analysis](warehouse, warehouse.fact.read())


def _count_entities(warehouse: Warehouse, args: Namespace) -> None:
    """build the entity sketch for one load date and estimate the cumulative distinct count"""
    dates = [args.load_date]
    _write_or_show(
        analyses.update_entity_counts(warehouse, warehouse.fact.read(dates), dates),
        args.output,
    )


def _audit(warehouse: Warehouse, _args: Namespace) -> int:
    """check keys, string lengths and the freshness of the mart and summaries"""
    checks = audit.run_audit(warehouse).collect()
    for table, check, violations in checks:
        print(f"{table:10} {check:12} {violations or 'ok'}")
    return EXIT_AUDIT_FAILED if any(check.faults for check in checks) else 0


def _list_load_attempts(warehouse: Warehouse, args: Namespace) -> None:
    """list load attempts, latest first, with their rejection reasons"""
    attempts_df = fact_load.journal(warehouse).read()
    _write_or_show(
        attempts_df.orderBy("judged_at", "load_date", ascending=False), args.output
    )


def _list_unused_folders(warehouse: Warehouse, _args: Namespace) -> None:
    """list superseded or orphaned data folders that a retention policy may delete"""
    for folder in warehouse.unused_folders():
        print(folder)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """run a streaming job on the files arriving in a folder"""
    job = streams.JOBS[args.job]
    stream_df = stream_files(
        warehouse.spark, args.folder, job.columns, args.files_per_batch
    )
    job.run(warehouse, stream_df, args.every)


def _watch_landings(warehouse: Warehouse, args: Namespace) -> None:
    """watch the raw folder and load each landing as soon as it completes"""
    finished_landings.start_stream(warehouse, args.every).awaitTermination()


def _watch_csv_files(warehouse: Warehouse, args: Namespace) -> None:
    """run the monthly load for each date whose CSV files arrive in a folder"""
    inbox.follow(warehouse, args.inbox, args.codes, args.every).awaitTermination()


_COMMANDS: dict[
    str, tuple[Callable[[Warehouse, Namespace], int | None], tuple[str, ...]]
] = {
    "setup": (_setup, ("--history", "--countries")),
    "monthly": (
        _run_monthly,
        ("load_date", "csv", "--codes", "--by-header", "--repair", "--run-date"),
    ),
    "land": (_land, ("load_date", "csv", "--codes", "--by-header", "--repair")),
    "extract": (_extract, ("downloads", "--codes")),
    "load": (_load, ("load_date", "--lenient")),
    "load-when-landed": (_load_when_landed, ("load_date", "landing_runs", "--lenient")),
    "offer": (
        _load_if_complete,
        ("load_date", "delivery_no", "downloads", "--max-missing"),
    ),
    "release": (_release_delivery, ("load_date", "delivery_no")),
    "archive": (_archive, ("--keep", "--to")),
    "update-mart": (_update_mart, ("--run-date",)),
    "refresh": (_refresh_summaries, ("--only",)),
    "withdraw": (_roll_back_load, ("load_date", "--output")),
    "replay": (_replay, ("table", "--first", "--last")),
    "migrate": (_migrate, ("table",)),
    "export": (_export, ("load_date",)),
    "export-summaries": (_export_summaries, ()),
    "export-dashboard": (_export_dashboard, ()),
    "analyze": (_analyze, ("analysis",)),
    "count-entities": (_count_entities, ("load_date", "--output")),
    "stream": (_stream, ("job", "folder", "--every", "--files-per-batch")),
    "follow": (_watch_landings, ("--every",)),
    "watch": (_watch_csv_files, ("inbox", "--codes", "--every")),
    "audit": (_audit, ()),
    "journal": (_list_load_attempts, ("--output",)),
    "unused": (_list_unused_folders, ()),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ratehouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; left to spark-submit by default"
    )
    parser.add_argument(
        "--s3-endpoint", help="URL of a self-hosted store for s3a:// paths"
    )
    parser.add_argument(
        "--source", default=schemas.DEFAULT_SOURCE, help="name of the raw folder"
    )
    parser.add_argument("--namespace-prefix", default="", help="put before ods and dm")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(name: str, help_text: str, *arguments: str) -> None:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])

    for name, (handler, arguments) in _COMMANDS.items():
        add_command(name, handler.__doc__, "root", *arguments)
    add_command(
        "query",
        "run a ready-made query over a folder of tables",
        "name",
        "data_dir",
        "--output",
    )
    add_command("list", "name the ready-made queries and say what each does")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status, creating a session if ``spark`` is not given."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratehouse").setLevel(logging.INFO)
    if spark is None:
        settings = object_store_settings(args.s3_endpoint) if args.s3_endpoint else {}
        spark = build_session(args.master, settings)
    if args.command == "query":
        _write_or_show(QUERIES[args.name](spark, args.data_dir), args.output)
        return 0
    handler, _ = _COMMANDS[args.command]
    return (
        handler(Warehouse(spark, args.root, args.source, args.namespace_prefix), args)
        or 0
    )

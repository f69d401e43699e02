"""Read input tables, each a ``<table>.parquet`` file or directory under one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratehouse import schemas
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.raw_folder import RawFolder

TABLES: dict[str, schemas.Columns] = {
    "csv_lines": schemas.CSV_LINES,
    "raw_rates": schemas.RAW_RATES,
    "raw_deliveries": schemas.RAW_DELIVERIES,
    "ods_rates": schemas.FACT.columns,
    "ods_unkeyed": schemas.FACT.columns,
    "countries": schemas.COUNTRIES,
    "landing_runs": schemas.LANDING_RUNS,
}


def read_parquet_files(
    spark: SparkSession, path: str, columns: schemas.Columns
) -> DataFrame:
    """Read the Parquet files at ``path`` with an explicit schema to skip schema inference."""
    return spark.read.schema(schemas.to_dataframe_schema(columns)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table, preferring the published dataset if ``data_dir`` is a warehouse root."""
    dataset = _find_warehouse_dataset(spark, data_dir, table_name)
    if dataset is not None and dataset.version() is not None:
        return dataset.read()
    return read_parquet_files(
        spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name]
    )


def _find_warehouse_dataset(
    spark: SparkSession, root: str, table_name: str
) -> Dataset | None:
    fact = schemas.FACT
    if table_name == "raw_rates":
        return RawFolder(spark, f"{root}/raw/{schemas.DEFAULT_SOURCE}")
    if table_name == "ods_rates":
        return Dataset(
            spark, f"{root}/{fact.layer}/{fact.name}", fact.columns, fact.partition_by
        )
    if table_name == "countries":
        return Dataset(
            spark, f"{root}/{schemas.MART.layer}/{table_name}", schemas.COUNTRIES
        )
    return None


def stream_files(
    spark: SparkSession,
    path: str,
    columns: schemas.Columns,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving at ``path`` with an explicit schema."""
    reader = spark.readStream.schema(schemas.to_dataframe_schema(columns))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a file stream."""
    # The file source rejects a single-file path but accepts a glob, which also matches a directory.
    return stream_files(
        spark, f"{data_dir}/{{{table_name}.parquet}}", TABLES[table_name]
    )

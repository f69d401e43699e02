"""Storage layout of the warehouse's datasets and catalog tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ratehouse import schemas
from ratehouse.sources.catalog import CatalogTable
from ratehouse.sources.dataset import Dataset
from ratehouse.sources.files import Folder
from ratehouse.sources.raw_folder import RawFolder
from ratehouse.sources.scratch import materialize, create_scratch_folder


class Warehouse:
    """All datasets under one ``root`` path on any file system or object store.

    The fact table, mart and summaries are also registered in the ``ods`` and ``dm`` namespaces.
    ``namespace_prefix`` isolates warehouses that share a catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str = schemas.DEFAULT_SOURCE,
        namespace_prefix: str = "",
    ) -> None:
        if not f"{namespace_prefix}ods".isidentifier():
            raise ValueError(f"not usable in a namespace's name: {namespace_prefix!r}")
        self.spark = spark
        self.root = root
        self.source = source
        self.namespace_prefix = namespace_prefix

    def dataset(
        self,
        name: str,
        columns: schemas.Columns,
        partition_by: str | None = "load_date",
        compression: str = "snappy",
    ) -> Dataset:
        """Return the dataset stored in the subdirectory ``name``."""
        return Dataset(
            self.spark, f"{self.root}/{name}", columns, partition_by, compression
        )

    def _table(self, spec: schemas.TableSpec) -> CatalogTable:
        return CatalogTable(
            self.spark, self.root, self.namespace_prefix + spec.layer, spec
        )

    @cached_property
    def raw(self) -> RawFolder:
        """Unvalidated landed downloads, stored as GZIP Parquet partitioned by load date."""
        return RawFolder(self.spark, f"{self.root}/raw/{self.source}")

    @cached_property
    def rejected_lines(self) -> Dataset:
        """CSV lines quarantined during landing."""
        return self.dataset(f"quarantine/{self.source}/lines", schemas.REJECTED_LINES)

    @cached_property
    def rejected_rows(self) -> Dataset:
        """Landed rows quarantined by a lenient fact load."""
        columns = {**schemas.RAW_RATES, "reason": "STRING"}
        return self.dataset(f"quarantine/{self.source}/rows", columns)

    @cached_property
    def fact(self) -> CatalogTable:
        """The fact table, holding the typed history of all loads."""
        return self._table(schemas.FACT)

    @cached_property
    def mart(self) -> CatalogTable:
        """The mart table, holding current and superseded rates with their metrics."""
        return self._table(schemas.MART)

    @cached_property
    def summaries(self) -> dict[str, CatalogTable]:
        """The dashboard's summary tables, keyed by name."""
        return {spec.name: self._table(spec) for spec in schemas.SUMMARIES}

    @property
    def tables(self) -> list[CatalogTable]:
        """The datasets exposed as catalog tables."""
        return [self.fact, self.mart, *self.summaries.values()]

    def store(self, name: str, comment: str, df: DataFrame) -> DataFrame:
        """Overwrite the result table ``name`` in the mart's namespace and read it back."""
        table = self._table(
            schemas.TableSpec(schemas.MART.layer, name, comment, dict(df.dtypes))
        )
        table.write(df)
        return table.read()

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned directories across all datasets, including streaming ones."""
        root = Folder(self.spark, self.root)
        unused_paths = set(self.raw.unused_folders())
        for marker in (*root.glob("*/*/_published"), *root.glob("*/*/*/_published")):
            name = marker.removesuffix("/_published")
            batch_paths = root.glob(f"{name}/*=*/batch=*")
            partition_col = (
                batch_paths[0].split("/")[-2].partition("=")[0] if batch_paths else None
            )
            unused_paths.update(self.dataset(name, {}, partition_col).unused_folders())
        return sorted(unused_paths)

    def inventory(self) -> DataFrame:
        """Return a snapshot of each catalog table's name, layer, column count and row count."""

        def describe_table(table: CatalogTable) -> DataFrame:
            table_df = self.spark.table(table.name)
            return table_df.select(
                lit(table.spec.name).alias("object_name"),
                lit(table.spec.layer).alias("layer"),
                lit(len(table_df.columns)).alias("column_count"),
                count("*").alias("row_count"),
            )

        return materialize(reduce(DataFrame.union, map(describe_table, self.tables)))


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty temporary warehouse in the shared scratch directory, for trial runs of a job.

    Its namespaces are dropped from the catalog on exit. Its files, and the DataFrames that read
    them, remain valid for the lifetime of the application.
    """
    prefix = f"scratch_{uuid4().hex[:12]}_"
    try:
        yield Warehouse(spark, create_scratch_folder(spark), namespace_prefix=prefix)
    finally:
        for layer in (schemas.FACT.layer, schemas.MART.layer):
            spark.sql(f"DROP NAMESPACE IF EXISTS {prefix}{layer} CASCADE")

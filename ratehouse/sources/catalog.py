"""Datasets registered as Spark catalog tables, for SQL users and dashboard tools."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratehouse.functions.arithmetic import cast_or_fail
from ratehouse.operators.keys import validate_constraints
from ratehouse.schemas import TableSpec, to_dataframe_type, get_length_limits
from ratehouse.sources.dataset import StagedBatch, Dataset, BatchPartition

_FOLDER_PROPERTY = "ratehouse.folder"
_UTC_NOW = "convert_timezone('UTC', localtimestamp())"
_DEFAULTS = {
    "created_at": _UTC_NOW,
    "updated_at": _UTC_NOW,
    "dm_refresh_date": f"CAST({_UTC_NOW} AS DATE)",
}


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class CatalogTable(Dataset):
    """An external table whose locations are kept in sync with a dataset's published batches.

    Every write must satisfy the table's key, string length and numeric range constraints.
    """

    def __init__(
        self, spark: SparkSession, root: str, namespace: str, spec: TableSpec
    ) -> None:
        path = f"{root}/{spec.layer}/{spec.name}"
        super().__init__(spark, path, spec.columns, spec.partition_by, spec.compression)
        self.spec = spec
        self.sort_by = spec.sort_by
        self.namespace = namespace
        self.name = f"{namespace}.{spec.name}"
        # Separate from the table directories, so dropping a namespace does not delete any data.
        self._namespace_location = f"{root}/namespaces/{spec.layer}"
        self._shown: set[BatchPartition] | None = None

    def register(self) -> None:
        """Create the namespace and table if missing, and point the table at the published data.

        This also recovers catalog metadata that was lost or left stale by an interrupted job.
        """
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} "
            f"LOCATION {_sql_string_literal(self._namespace_location)}"
        )
        self.spark.sql(self._definition())
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_FOLDER_PROPERTY) != self._fingerprint():
            raise ValueError(
                f"{self.name} belongs to another folder; choose a namespace prefix"
            )
        self._shown = set()
        self._catch_up()

    def as_stored(self, df: DataFrame) -> DataFrame:
        input_types = dict(df.dtypes)
        casts = {
            name: cast_or_fail(col(name), to_dataframe_type(sql_type), name)
            for name, sql_type in self.columns.items()
            if input_types[name] != to_dataframe_type(sql_type).lower()
        }
        return super().as_stored(df.withColumns(casts))

    def draft(self, df: DataFrame, partitions: Iterable[object] = ()) -> StagedBatch:
        """Stage and validate ``df`` as an unpublished batch that also covers ``partitions``."""
        batch = self.new_batch()
        batch.write(df, partitions)
        self.check(batch)
        return batch

    def check(self, batch: StagedBatch) -> None:
        """Raise ``ConstraintViolation`` if ``batch`` would violate a key or length constraint."""
        if self.spec.key and not batch.is_sound:
            staged_parts = self.parts(batch.id)
            appended_partitions = {part.partition for part in staged_parts if part.adds}
            existing_parts = [
                part
                for part in self.live_parts()
                if part.partition in appended_partitions
            ]
            df = self.read_parts(staged_parts + existing_parts)
            validate_constraints(
                df, self.spec.key, get_length_limits(self.columns), self.spec.name
            )
        batch.is_sound = True

    def publish(self, batch: StagedBatch, **metadata: Any) -> None:
        self.check(batch)
        if self._shown is None:
            self.register()
        self._move_additions_in(batch)
        super().publish(batch, **metadata)
        self._catch_up()

    def _first_parts(self) -> dict[str, BatchPartition]:
        return {part.partition: part for part in reversed(self.live_parts())}

    def _move_additions_in(self, batch: StagedBatch) -> None:
        """Move appended files into their existing partition directories.

        The catalog supports only one location per partition. Files are moved one at a time, so
        after an interruption the writer must overwrite the partition instead of appending again.
        """
        appended_parts = [part for part in self.parts(batch.id) if part.adds]
        if not appended_parts:
            return
        self.require_turn(batch)
        base_parts = self._first_parts()
        root = f"{self.folder.path}/"
        for part in (part for part in appended_parts if part.partition in base_parts):
            target_dir = base_parts[part.partition].path.removeprefix(root)
            for file_path in self.folder.glob(
                f"{part.path.removeprefix(root)}/*.parquet"
            ):
                self.folder.move(
                    file_path, f"{target_dir}/{file_path.rpartition('/')[2]}"
                )
        self.spark.catalog.refreshTable(self.name)

    def _catch_up(self) -> None:
        current_parts = set(self._first_parts().values())
        self._point_at(sorted(current_parts - self._shown))
        self._shown = current_parts

    def _fingerprint(self) -> str:
        return hashlib.sha256(self.folder.path.encode()).hexdigest()

    def _definition(self) -> str:
        column_defs = ", ".join(
            f"{name} {sql_type}"
            + (f" DEFAULT {_DEFAULTS[name]}" if name in _DEFAULTS else "")
            for name, sql_type in self.columns.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition_by})" if self.partition_by else ""
        )
        self.folder.make("empty")
        return (
            f"CREATE TABLE IF NOT EXISTS {self.name} ({column_defs}) USING parquet {partition_clause} "
            f"COMMENT {_sql_string_literal(self.spec.comment)} "
            f"LOCATION {_sql_string_literal(self.folder.path + '/empty')} "
            f"TBLPROPERTIES ('{_FOLDER_PROPERTY}' = '{self._fingerprint()}')"
        )

    def _point_at(self, parts: list[BatchPartition]) -> None:
        if not parts:
            return
        if self.partition_by is None:
            self.spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_sql_string_literal(parts[0].path)}"
            )
            return
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        registered_partitions = {unquote(row.partition) for row in partition_rows}
        add_clauses = []
        for part in parts:
            partition_spec = f"PARTITION ({self.partition_by} = {_sql_string_literal(part.partition)})"
            location_clause = f"LOCATION {_sql_string_literal(part.path)}"
            if f"{self.partition_by}={part.partition}" in registered_partitions:
                self.spark.sql(
                    f"ALTER TABLE {self.name} {partition_spec} SET {location_clause}"
                )
            else:
                add_clauses.append(f"{partition_spec} {location_clause}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {self.name} ADD {' '.join(add_clauses)}")

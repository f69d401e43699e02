"""Parquet datasets updated with the write-audit-publish pattern.

Overwriting in place exposes partial results to readers and loses rows if the job fails midway.
Instead, each write goes to its own directories and is visible only once its commit marker exists::

    <path>/load_date=2025-08-01/batch=00000002-5f1c09ab/part-....parquet
    <path>/_published/00000002-5f1c09ab.json

Files are never overwritten, and a DataFrame reads the snapshot that was current when it was
created. A dataset supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from typing import Any, NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from ratehouse.functions.dates import INVALID_DATE_LABEL, date_label
from ratehouse.schemas import Columns, to_dataframe_schema, to_dataframe_type
from ratehouse.session import enable_concurrent_writers, get_max_concurrent_writers
from ratehouse.sources.files import Folder

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_APPEND_SUFFIX = "-added"
_INVALID_DATE_PARTITION = "invalid_load_date"

# IDs of the batches started by this process. It never deletes the directories of other batches.
_own_batches: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job published to the dataset first, so this job's rows may be stale."""


class BatchPartition(NamedTuple):
    """The directory written by one batch for one partition, with the partition value as a string."""

    partition: str
    batch_id: str
    path: str

    @property
    def adds(self) -> bool:
        """Whether the batch appends to the partition instead of replacing it."""
        return self.batch_id.endswith(_APPEND_SUFFIX)


class Dataset:
    """A Parquet dataset where each published batch replaces or appends to the partitions it wrote.

    Without ``partition_by``, the dataset is a single partition. When it is partitioned by a
    string-typed ``load_date``, all invalid dates share the ``INVALID_DATE_LABEL`` partition.
    """

    sort_by: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: str | None = None,
        compression: str = "snappy",
    ) -> None:
        self.spark = spark
        self.folder = self.drafts = Folder(spark, path)
        self.columns = columns
        self.partition_by = partition_by
        self.compression = compression
        self._has_date_texts = (
            partition_by == "load_date" and columns.get("load_date") == "STRING"
        )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the published rows, optionally limited to ``partitions``."""
        parts = self.live_parts()
        if partitions is not None:
            requested_partitions = {str(value) for value in partitions}
            parts = [part for part in parts if part.partition in requested_partitions]
        return self.read_parts(parts)

    def write(
        self, df: DataFrame, partitions: Iterable[object] = (), **metadata: Any
    ) -> None:
        """Write and publish ``df``. ``partitions`` are replaced even if they receive no rows."""
        batch = self.new_batch()
        batch.write(df, partitions)
        self.publish(batch, **metadata)

    def add(self, df: DataFrame, **metadata: Any) -> None:
        """Append ``df`` to the dataset and publish it."""
        batch = self.new_batch(adds=True)
        batch.write(df)
        self.publish(batch, **metadata)

    def clear(self, partitions: Iterable[object]) -> None:
        """Truncate ``partitions`` by publishing an empty batch for them."""
        batch = self.new_batch()
        batch.cover(partitions)
        self.publish(batch)

    def new_batch(self, adds: bool = False) -> StagedBatch:
        """Start a staged batch, which is invisible to readers until it is published."""
        batch = StagedBatch(
            self,
            f"{self._next_number()}-{uuid4().hex[:8]}{_APPEND_SUFFIX if adds else ''}",
        )
        _own_batches.add(batch.id)
        return batch

    def publish(self, batch: StagedBatch, **metadata: Any) -> None:
        """Atomically commit ``batch`` together with ``metadata`` for the next run."""
        self.require_turn(batch)
        self.folder.write_text(f"_published/{batch.id}.json", json.dumps(metadata))

    def require_turn(self, batch: StagedBatch) -> None:
        """Raise ``ConcurrentWriteError`` if anything was published since ``batch`` was started."""
        if not batch.id.startswith(self._next_number()):
            raise ConcurrentWriteError(
                f"{self.folder.path} changed while {batch.id} was being written"
            )

    def partitions(self) -> list[str]:
        """Return the values of all partitions ever published, as sorted strings."""
        return sorted({part.partition for part in self.live_parts()})

    def version(self) -> str | None:
        """Return the ID of the latest published batch, if any."""
        return max(self._published(), default=None)

    def notes(self, version: str | None = None) -> dict[str, Any]:
        """Return the commit metadata of a published batch, by default the latest."""
        version = version or self.version()
        return (
            json.loads(self.folder.read_text(f"_published/{version}.json"))
            if version
            else {}
        )

    def live_parts(self, version: str | None = None) -> list[BatchPartition]:
        """List the batch partitions in the current snapshot, or as of an earlier ``version``."""
        visible_ids = {
            batch_id
            for batch_id in self._published()
            if version is None or batch_id <= version
        }
        parts = [part for part in self.parts() if part.batch_id in visible_ids]
        last_overwrite_ids = {
            part.partition: part.batch_id for part in parts if not part.adds
        }
        return [
            part
            for part in parts
            if part.batch_id >= last_overwrite_ids.get(part.partition, "")
        ]

    def unused_folders(self) -> list[str]:
        """List superseded or unpublished directories, for use by the storage retention policy."""
        return [part.path for part in self._unused_parts()]

    def free_own_unused(self) -> None:
        """Delete the ``unused_folders`` written by this process.

        DataFrames created before those directories were superseded can no longer be read.
        """
        for part in self._unused_parts():
            if part.batch_id in _own_batches:
                self.folder.remove(part.path.removeprefix(f"{self.folder.path}/"))

    def parts(self, batch_id: str = "*") -> list[BatchPartition]:
        """List the directories of one or all batches, published or not, oldest first per partition."""
        partition_glob = f"{self.partition_by}=*/" if self.partition_by else ""
        return sorted(
            self._part(rel_path)
            for rel_path in self.folder.glob(f"{partition_glob}batch={batch_id}")
        )

    def read_parts(self, parts: list[BatchPartition]) -> DataFrame:
        """Read the given batch partitions."""
        if not parts:
            null_exprs = (f"NULL AS {name}" for name in self.columns)
            return self.typed(self.spark.range(0).selectExpr(*null_exprs)).limit(0)
        has_invalid_dates = self._has_date_texts and any(
            part.partition == INVALID_DATE_LABEL for part in parts
        )
        storage_columns = (
            {**self.columns, _INVALID_DATE_PARTITION: "STRING"}
            if has_invalid_dates
            else self.columns
        )
        reader = self.spark.read.schema(to_dataframe_schema(storage_columns))
        df = reader.option("basePath", self.folder.path).parquet(
            *(part.path for part in parts)
        )
        if has_invalid_dates:
            df = df.withColumn(
                "load_date", coalesce(_INVALID_DATE_PARTITION, "load_date")
            )
        elif self.columns.get(self.partition_by) == "STRING":
            # Spark reads an empty-string partition value back as null.
            df = df.fillna({self.partition_by: ""})
        return df.selectExpr(*self.columns)

    def typed(self, df: DataFrame) -> DataFrame:
        """Select the dataset's columns from ``df`` in schema order, cast to their declared types."""
        column_types = (
            (name, to_dataframe_type(sql_type))
            for name, sql_type in self.columns.items()
        )
        return df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in column_types
            )
        )

    def as_stored(self, df: DataFrame) -> DataFrame:
        """Convert ``df`` to the representation stored in data files and partition paths."""
        if not self._has_date_texts:
            return self.typed(df)
        raw_date = col("load_date")
        label = date_label(col("load_date"))
        return self.typed(df).withColumns(
            {
                "load_date": label,
                _INVALID_DATE_PARTITION: when(label == INVALID_DATE_LABEL, raw_date),
            }
        )

    def _unused_parts(self) -> list[BatchPartition]:
        return sorted(set(self.parts()) - set(self.live_parts()))

    def _published(self) -> set[str]:
        markers = self.folder.glob("_published/*.json")
        return {
            marker.removeprefix("_published/").removesuffix(".json")
            for marker in markers
        }

    def _next_number(self) -> str:
        return f"{len(self._published()) + 1:08d}"

    def _part(self, name: str) -> BatchPartition:
        partition_dir, _, batch_id = name.rpartition("batch=")
        value = unquote(partition_dir.removesuffix("/").partition("=")[2])
        return BatchPartition(
            "" if value == _NULL_PARTITION_VALUE else value,
            batch_id,
            f"{self.folder.path}/{name}",
        )


class AppendOnlyDataset(Dataset):
    """A dataset where every published batch appends to the partitions it wrote."""

    def new_batch(self, adds: bool = True) -> StagedBatch:
        return super().new_batch(adds)


class MergeOnReadDataset(Dataset):
    """A table that stores deltas alongside its base data and combines them on read with ``merge``.

    The table is compacted only once the deltas are as large as the base data, so the amortized
    write cost of a change is proportional to its size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, columns)
        self.merge = merge

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        df = super().read(partitions)
        has_deltas = any(part.adds for part in self.live_parts())
        return self.typed(self.merge(df)) if has_deltas else df

    def change(self, changes_df: DataFrame, **metadata: Any) -> None:
        """Publish ``changes_df``. The first batch becomes the base data and must already be merged."""
        self.free_own_unused()
        parts = self.live_parts()
        sizes = [self.folder.size(f"batch={part.batch_id}") for part in parts]
        if not parts:
            self.write(changes_df, **metadata)
        elif sum(sizes[1:]) < sizes[0]:
            self.add(changes_df, **metadata)
        else:
            self.write(
                self.merge(self.read_parts(parts).union(self.typed(changes_df))),
                **metadata,
            )


class StagedBatch:
    """A batch written to a dataset but not yet visible to readers.

    ``is_sound`` is set once its rows are known to satisfy the table's constraints.
    """

    def __init__(self, dataset: Dataset, batch_id: str) -> None:
        self.dataset = dataset
        self.id = batch_id
        self.is_sound = False

    def write(self, df: DataFrame, partitions: Iterable[object] = ()) -> None:
        """Write ``df`` with the dataset's schema, including ``partitions`` even if they are empty.

        If ``partitions`` exceeds a task's concurrent writer limit, ``df`` is read in several passes.
        """
        dataset = self.dataset
        output_df = dataset.as_stored(df)
        if dataset.partition_by is None:
            path = f"{dataset.drafts.path}/batch={self.id}"
            output_df.write.parquet(path, compression=dataset.compression)
            return
        # A micro-batch DataFrame belongs to its streaming query's cloned session.
        enable_concurrent_writers(df.sparkSession)
        partition_cols = [dataset.partition_by, "batch"]
        output_df = output_df.withColumn("batch", lit(self.id))
        partition_values = sorted({str(value) for value in partitions})
        if dataset.sort_by:
            chunks = [output_df.sortWithinPartitions(*partition_cols, *dataset.sort_by)]
        else:
            chunks = _split_for_unsorted_writes(
                output_df, dataset.partition_by, partition_values
            )
        path = dataset.drafts.path
        compression = dataset.compression
        for chunk_df in chunks:
            chunk_df.write.parquet(
                path, mode="append", partitionBy=partition_cols, compression=compression
            )
        self.cover(partition_values)

    def cover(self, partitions: Iterable[object]) -> None:
        """Create an empty directory for each of ``partitions`` that has no rows in this batch."""
        for value in {str(value) for value in partitions} - set(self.partitions()):
            encoded_value = quote(value, safe="") or _NULL_PARTITION_VALUE
            self.dataset.drafts.make(
                f"{self.dataset.partition_by}={encoded_value}/batch={self.id}"
            )

    def split_off(self, partition: object) -> StagedBatch:
        """Move one partition of this unpublished batch to a new batch, to be published separately."""
        folder = self.dataset.folder
        batch = self.dataset.new_batch()
        [part] = (
            part
            for part in self.dataset.parts(self.id)
            if part.partition == str(partition)
        )
        rel_path = part.path.removeprefix(f"{folder.path}/")
        folder.move(rel_path, rel_path.removesuffix(self.id) + batch.id)
        batch.is_sound = self.is_sound
        return batch

    def partitions(self) -> list[str]:
        """Return the batch's partition values as strings."""
        return [part.partition for part in self.dataset.parts(self.id)]

    def read(self) -> DataFrame:
        """Read the staged rows back from storage, for auditing before they are published."""
        return self.dataset.read_parts(self.dataset.parts(self.id))


def _split_for_unsorted_writes(
    df: DataFrame, partition_col: str, values: list[str]
) -> Iterator[DataFrame]:
    """Split ``df`` by the ``values`` of ``partition_col`` into chunks that need no sort to write.

    The last chunk also includes any rows whose value is null or not listed.
    """
    max_writers = get_max_concurrent_writers(df.sparkSession)
    data_type = df.schema[partition_col].dataType
    while 0 < max_writers < len(values):
        in_chunk = col(partition_col).isin(
            [lit(value).cast(data_type) for value in values[:max_writers]]
        )
        yield df.filter(in_chunk)
        df, values = (
            df.filter(~in_chunk | col(partition_col).isNull()),
            values[max_writers:],
        )
    yield df

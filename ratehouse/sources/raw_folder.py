"""The raw landing zone for downloads, also readable by tools unaware of the batch commit protocol."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ratehouse.schemas import RAW_RATES, Columns
from ratehouse.sources.dataset import StagedBatch, Dataset, BatchPartition

_STAGING_DIR = "_aside"
_FINISHED_PATH = "_landings/finished"


class RawFolder(Dataset):
    """A GZIP Parquet dataset where each load date's directory holds only its latest landed batch.

    Staged and superseded batches are stored under ``_aside``, which Parquet readers ignore. If
    directory renames are atomic, readers never see a partial or duplicated load date.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Columns = RAW_RATES
    ) -> None:
        super().__init__(spark, path, columns, "load_date", "gzip")
        self._aside = Dataset(spark, f"{path}/{_STAGING_DIR}", columns, "load_date")
        self.drafts = self._aside.folder

    def publish(self, batch: StagedBatch, **metadata: Any) -> None:
        super().publish(batch, **metadata)
        self._finish_landings()

    def finished_landings(self) -> DataFrame:
        """Stream the ``batch_id`` of each landed batch once it is in its final location."""
        self.folder.make(_FINISHED_PATH)
        reader = self.spark.readStream.option("pathGlobFilter", "*.txt")
        return reader.text(f"{self.folder.path}/{_FINISHED_PATH}").toDF("batch_id")

    def parts(self, batch_id: str = "*") -> list[BatchPartition]:
        return sorted(super().parts(batch_id) + self._aside.parts(batch_id))

    def read_parts(self, parts: list[BatchPartition]) -> DataFrame:
        staged_parts = [part for part in parts if self._is_aside(part)]
        visible_df = super().read_parts(
            [part for part in parts if not self._is_aside(part)]
        )
        return (
            visible_df.union(self._aside.read_parts(staged_parts))
            if staged_parts
            else visible_df
        )

    def _is_aside(self, part: BatchPartition) -> bool:
        return part.path.startswith(f"{self.drafts.path}/")

    def _finish_landings(self) -> None:
        """Promote published batches and write completion markers, also for interrupted jobs."""
        live_parts = self.live_parts()
        for part in set(super().parts()) - set(live_parts):
            rel_path = part.path.removeprefix(f"{self.folder.path}/")
            self.folder.move(rel_path, f"{_STAGING_DIR}/{rel_path}")
        for part in filter(self._is_aside, live_parts):
            rel_path = part.path.removeprefix(f"{self.drafts.path}/")
            self.folder.move(f"{_STAGING_DIR}/{rel_path}", rel_path)
        existing_markers = set(self.folder.glob(f"{_FINISHED_PATH}/*.txt"))
        for batch_id in sorted(self._published()):
            if (marker := f"{_FINISHED_PATH}/{batch_id}.txt") not in existing_markers:
                self.folder.write_text(marker, batch_id)

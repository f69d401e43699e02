"""Entity series as the rows of a sparse matrix, for linear algebra inside Spark tasks.

Models keep a few parameters per column, such as a year, and use Spark to sum each entity's
contribution to them. Only observed entries are held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, size

from ratehouse.sources.scratch import materialize

ENTRIES_PER_BLOCK = 8_192
_SOLVER_TOLERANCE = 1e-11


class SparseBlock(NamedTuple):
    """A block of sparse matrix rows in coordinate (COO) format, sorted by row index."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    shape: tuple[int, int]

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, one scalar or array per entry, by row."""
        return _grouped_sums(entry_values, self.rows, self.shape[0])

    def column_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, one scalar or array per entry, by column."""
        order = np.argsort(self.columns, kind="stable")
        return _grouped_sums(entry_values[order], self.columns[order], self.shape[1])


@dataclass(frozen=True)
class Panel:
    """Materialized ``series`` with their ``entries`` (key, value, weight), and the sorted ``keys``."""

    series: DataFrame
    keys: np.ndarray

    @classmethod
    def of(cls, series: DataFrame) -> Panel:
        """Build a panel with one column per distinct key in ``series``."""
        series = materialize(series)
        keys = series.select(explode("entries.key")).distinct().toArrow()[0]
        return cls(series, np.sort(keys.to_numpy()).astype(np.int64))

    def sum(
        self, stats_fn: Callable[[SparseBlock], Sequence[np.ndarray]]
    ) -> list[np.ndarray]:
        """Apply ``stats_fn`` to each block and sum the resulting arrays across all blocks."""
        keys = self.keys

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                _build_block(batch["entries"], keys)
                for batch in _split_into_blocks(batches)
            )
            total = sum(
                (np.concatenate(stats_fn(b), axis=None) for b in blocks), np.zeros(1)
            )
            nonzero_idx = np.flatnonzero(total)
            yield pa.record_batch({"cell": nonzero_idx, "part": total[nonzero_idx]})

        empty_idx = np.zeros(0, np.intp)
        templates = stats_fn(
            SparseBlock(empty_idx, empty_idx, np.zeros(0), np.zeros(0), (0, len(keys)))
        )
        offsets = np.cumsum([template.size for template in templates])
        partial_sums = self.series.select("entries").mapInArrow(
            sum_partition, "cell bigint, part double"
        )
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
        )
        flat = np.zeros(offsets[-1])
        flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        return [
            total.reshape(template.shape)
            for total, template in zip(np.split(flat, offsets), templates)
        ]

    def as_one_block(self, max_entries: int) -> SparseBlock | None:
        """Collect the panel into one block, or return None if it exceeds ``max_entries``."""
        if (self.series.agg(F.sum(size("entries"))).first()[0] or 0) > max_entries:
            return None
        return _build_block(
            self.series.toArrow()["entries"].combine_chunks(), self.keys
        )

    def transform(
        self, block_fn: Callable[[SparseBlock], np.ndarray], output_cols: Sequence[str]
    ) -> DataFrame:
        """Apply ``block_fn`` to each block and return ``entity`` with the resulting ``output_cols``."""
        keys = self.keys

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_into_blocks(batches):
                columns = block_fn(_build_block(batch["entries"], keys)).T
                yield pa.record_batch(
                    {"entity": batch["entity"], **dict(zip(output_cols, columns))}
                )

        schema = ", ".join(
            ["entity string", *(f"{name} double" for name in output_cols)]
        )
        return self.series.mapInArrow(transform_partition, schema)


def conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    initial_guess: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` for a matrix-free positive semi-definite linear operator.

    The preconditioner should preserve the scale of ``x``, since the convergence check uses the
    preconditioned residual.
    """
    solution = initial_guess.copy()
    residual = rhs - matvec(initial_guess)
    direction = preconditioned = precondition(residual)
    rho = np.vdot(residual, preconditioned)
    while np.linalg.norm(preconditioned) > _SOLVER_TOLERANCE * (
        np.linalg.norm(solution) + 1
    ):
        product = matvec(direction)
        curvature = np.vdot(direction, product)
        if curvature <= _SOLVER_TOLERANCE * rho:
            break
        solution += rho / curvature * direction
        residual = residual - rho / curvature * product
        preconditioned = precondition(residual)
        rho_prev = rho
        rho = np.vdot(residual, preconditioned)
        direction = preconditioned + rho / rho_prev * direction
    return solution


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["entries"].value_lengths().to_numpy()
        block_ids = (np.cumsum(sizes) - sizes) // ENTRIES_PER_BLOCK
        block_starts = np.flatnonzero(np.diff(block_ids, prepend=-1))
        yield from (
            batch[start:end] for start, end in pairwise([*block_starts, batch.num_rows])
        )


def _build_block(entries: pa.Array, keys: np.ndarray) -> SparseBlock:
    entry_keys, values, weights = (
        field.to_numpy() for field in entries.flatten().flatten()
    )
    rows = np.repeat(np.arange(len(entries)), entries.value_lengths().to_numpy())
    return SparseBlock(
        rows,
        np.searchsorted(keys, entry_keys),
        values,
        weights,
        (len(entries), len(keys)),
    )


def _grouped_sums(
    values: np.ndarray, sorted_groups: np.ndarray, group_count: int
) -> np.ndarray:
    sums = np.zeros((group_count, *values.shape[1:]))
    group_starts = np.flatnonzero(np.diff(sorted_groups, prepend=-1))
    sums[sorted_groups[group_starts]] = np.add.reduceat(values, group_starts)
    return sums

"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Results survive executor loss and are deleted when the application exits. Only local mode, which
runs on a single machine, falls back to the system temp directory.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from ratehouse.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 10_000

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one JVM and one disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory accessible to all executors and return its URI."""
    folder = Folder(spark, _get_scratch_root(spark)).make_temporary("ratehouse-")
    scope = _scope.get()
    if scope is not None:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in a ``with`` block or decorated job when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def create_local_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory and return its plain path. Requires local mode and a local disk."""
    uri = create_scratch_folder(spark)
    if not (is_local_mode(spark) and uri.startswith("file:")):
        raise RuntimeError(f"this needs local mode and a local {CHECKPOINT_SETTING}")
    return uri.removeprefix("file:")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, for reuse by several downstream steps.

    Unlike ``checkpoint()``, writing to Parquet allows column pruning and predicate pushdown, and
    gives the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def try_broadcast(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Collect ``df`` and return it with a broadcast hint, or None if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Compute a join input that is expected to be small, and broadcast it if it is.

    Without the hint, Spark shuffles the large side before it knows how small an aggregate is.
    Above ``max_rows``, the input is materialized to scratch storage for a regular join.
    """
    broadcast_df = try_broadcast(df, max_rows)
    return materialize(df) if broadcast_df is None else broadcast_df

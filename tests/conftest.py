"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from ratehouse.operators import lookup
from ratehouse.plans.warehouse import Warehouse
from ratehouse.session import build_session
from ratehouse.sources import scratch
from ratehouse.sources.dataset import StagedBatch, Dataset
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs gain nothing from the JVM's optimising compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
            "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), namespace_prefix=f"t{uuid4().hex[:8]}_"
    )


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(monkeypatch: pytest.MonkeyPatch, settings) -> None:
    """Force the large-table code paths: disable size-based broadcasts and salt aggressively."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for module in (scratch, lookup):
        monkeypatch.setattr(module, "try_broadcast", lambda *_: None)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 1)


@pytest.fixture
def stop_at_publish(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a single failure just before or after the dataset in a given folder is published."""
    original_publish = Dataset.publish

    def inject_failure(folder: str, after: bool = False, skip: int = 0) -> None:
        call_counter = itertools.count()

        def failing_publish(
            dataset: Dataset, batch: StagedBatch, **metadata: object
        ) -> None:
            should_fail = (
                dataset.folder.path.endswith(folder) and next(call_counter) == skip
            )
            if after or not should_fail:
                original_publish(dataset, batch, **metadata)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Dataset, "publish", failing_publish)

    return inject_failure


def _get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), **made_up.make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))

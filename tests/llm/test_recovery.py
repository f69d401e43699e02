"""Tests that results depending on ordering or sampling are deterministic under recomputation."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from ratehouse.llm import queries
from tests.compare import assert_same_table


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Simulate executor loss by unregistering all shuffle output once during each job."""
    sc = spark.sparkContext
    stop_event = Event()
    affected_job_ids = set()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                map_output_tracker.removeOutputsOnExecutor(
                    sc.getConf().get("spark.executor.id")
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.source_mix,
        queries.shard_slots,
        queries.language_model_scores,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, small_tables, query):
    expected = query(spark, small_tables).toArrow()
    with losing_shuffles(spark) as affected_job_ids:
        actual = query(spark, small_tables).toArrow()
    assert affected_job_ids
    assert_same_table(actual, expected)

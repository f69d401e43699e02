"""Registry of streaming jobs by name, each with the schema of its input files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import CSV_LINES, FACT, RAW_RATES, Columns
from ratehouse.streaming import (
    fact_load,
    landing,
    latest_rates,
    load_profile,
    mart_refresh,
    revision_alerts,
)

StreamStarter = Callable[[Warehouse, DataFrame, str | None], StreamingQuery]


@dataclass(frozen=True)
class StreamingJob:
    """One or more streaming queries over the same file source."""

    columns: Columns
    followers: tuple[StreamStarter, ...]

    def run(
        self, warehouse: Warehouse, stream_df: DataFrame, every: str | None = None
    ) -> None:
        """Process all available files or, with ``every``, run until a query fails or all are stopped."""
        queries: list[StreamingQuery] = []
        try:
            for start_query in self.followers:
                queries.append(start_query(warehouse, stream_df, every))
            # Poll each query in turn so that any failure is raised even while others are running.
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()


JOBS = {
    landing.NAME: StreamingJob(
        CSV_LINES, (landing.follow_records, landing.follow_rejects)
    ),
    fact_load.NAME: StreamingJob(RAW_RATES, (fact_load.follow,)),
    mart_refresh.NAME: StreamingJob(FACT.columns, (mart_refresh.follow,)),
    latest_rates.NAME: StreamingJob(FACT.columns, (latest_rates.follow,)),
    load_profile.NAME: StreamingJob(FACT.columns, (load_profile.follow,)),
    revision_alerts.NAME: StreamingJob(FACT.columns, (revision_alerts.follow,)),
}

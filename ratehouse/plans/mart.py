"""Stage 3: upsert the current rates and their metrics into the mart.

The mart's key includes the source load date and rows are never deleted, so superseded versions
accumulate. The table is partitioned by the timestamp of the run that last upserted each row. The
latest partition therefore holds exactly the current rows. Superseded versions remain in older
partitions, which an update neither joins nor rewrites unless one of their rows is current again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from ratehouse.concurrency import run_concurrently
from ratehouse.functions.dates import timestamp_ntz_literal, format_timestamp, utc_now
from ratehouse.operators import keys
from ratehouse.operators.metrics import mart_rows
from ratehouse.operators.versions import (
    get_current_rates,
    collect_load_dates,
    drop_null_rates,
)
from ratehouse.operators.yearly import in_years
from ratehouse.plans.warehouse import Warehouse
from ratehouse.schemas import MART, RATE
from ratehouse.sources.catalog import CatalogTable
from ratehouse.sources.dataset import StagedBatch, Dataset
from ratehouse.sources.scratch import broadcast_if_small, materialize, scratch_scope
from ratehouse.sources.tables import read_table

PRESERVED_ON_UPDATE = ("record_id", "code", "created_at")


@dataclass(frozen=True)
class UpsertState:
    """State persisted by an upsert for use by the next one.

    ``fact_version`` is set if the upserted rows were derived from that version of the fact table,
    using the loads on or before ``up_to``.
    """

    updated_at: str
    last_record_id: int
    fact_version: str | None = None
    up_to: str = str(date.max)


@dataclass(frozen=True)
class StagedUpsert:
    """An upsert that has been written and validated, but not yet published."""

    batch: StagedBatch
    run: UpsertState

    def current_rows(self) -> DataFrame:
        """Return the rows that will be current once the upsert is published."""
        return self.batch.read().filter(
            f"updated_at = TIMESTAMP_NTZ '{self.run.updated_at}'"
        )

    def publish(self) -> None:
        """Publish the staged batch and refresh the SQL view of current rows."""
        self.batch.dataset.publish(self.batch, **asdict(self.run))
        create_current_view(self.batch.dataset)


def get_last_upsert_state(mart: Dataset) -> UpsertState | None:
    """Return the state of the last upsert into ``mart``, or ``None`` if there has been none."""
    metadata = mart.notes()
    return UpsertState(**metadata) if metadata else None


def current_rows(mart: Dataset) -> DataFrame:
    """Read the last upsert's partition, which holds one row per entity and year."""
    state = get_last_upsert_state(mart)
    return mart.read([state.updated_at] if state else [])


def create_current_view(mart: CatalogTable) -> None:
    """Expose ``current_rows`` as the SQL view ``mart_current`` in the table's namespace."""
    state = get_last_upsert_state(mart)
    is_current = (
        f"updated_at = TIMESTAMP_NTZ '{state.updated_at}'" if state else "false"
    )
    mart.spark.sql(
        f"CREATE OR REPLACE VIEW {mart.name}_current AS "
        f"SELECT * FROM {mart.name} WHERE {is_current}"
    )


def with_merge_action(mart: Dataset) -> DataFrame:
    """Return all mart rows, labeled as inserted, updated or untouched by the last upsert."""
    state = get_last_upsert_state(mart)
    upsert_ts = timestamp_ntz_literal(
        datetime.fromisoformat(state.updated_at) if state else utc_now()
    )
    action = (
        when(col("created_at") == upsert_ts, "inserted")
        .when(col("updated_at") == upsert_ts, "updated")
        .otherwise("untouched")
    )
    return mart.read().withColumn("merge_action", action)


def is_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether the mart's current rows reflect the current state of the fact table."""
    state = get_last_upsert_state(warehouse.mart)
    if state is None or state.fact_version is None:
        return warehouse.fact.version() is None
    return not _find_changed_dates(warehouse.fact, state, date.max)


def read_if_up_to_date(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the current mart rows if ``data_dir`` is a warehouse root with an up-to-date mart."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.mart.version() is None or not is_up_to_date(warehouse):
        return None
    return current_rows(warehouse.mart)


def read_current_rates(
    spark: SparkSession, data_dir: str, years: range | None = None
) -> DataFrame:
    """Read current rates from a table directory or warehouse root, optionally limited to ``years``.

    Uses the mart if it is up to date, which avoids scanning and shuffling the full load history.
    """
    mart_df = read_if_up_to_date(spark, data_dir)
    if mart_df is None:
        return get_current_rates(read_table(spark, data_dir, "ods_rates"), years)
    rates_df = mart_df.select("entity", "year", RATE, "source_load_date")
    return rates_df if years is None else rates_df.filter(in_years(years))


@scratch_scope()
def update(
    warehouse: Warehouse, run_date: date | None = None, up_to: date = date.max
) -> None:
    """Update the mart from the fact table's loads on or before ``up_to`` (all loads by default).

    Only dates that were added, redelivered or withdrawn since the last update are read in full.
    Other dates are searched only for keys that lost their rate. ``run_date`` defaults to today.
    """
    fact = warehouse.fact
    mart = warehouse.mart
    state = get_last_upsert_state(warehouse.mart)
    version = fact.version()
    parts = [part for part in fact.live_parts(version) if part.partition <= str(up_to)]
    source = {"fact_version": version, "up_to": str(up_to)}
    if state is None or state.fact_version is None:
        upsert(mart, mart_rows(fact.read_parts(parts)), run_date, **source)
        return

    changed_dates = _find_changed_dates(fact, state, up_to)
    incoming_df = fact.read_parts(
        [part for part in parts if part.partition in changed_dates]
    )
    load_dates = [date.fromisoformat(day) for day in changed_dates]
    is_stale = col("source_load_date").isin(load_dates)
    stale_keys_df = current_rows(mart).filter(is_stale).select(*MART.key)
    replaced_load_dates = collect_load_dates(stale_keys_df, "source_load_date")
    new_load_dates = [day for day in load_dates if day not in replaced_load_dates]
    if replaced_load_dates:
        incoming_rates_df = drop_null_rates(incoming_df).withColumnRenamed(
            "load_date", "source_load_date"
        )
        missing_keys_df = broadcast_if_small(
            materialize(stale_keys_df.join(incoming_rates_df, list(MART.key), "anti"))
        )
        if not missing_keys_df.isEmpty():
            unchanged_df = fact.read_parts(
                [part for part in parts if part.partition not in changed_dates]
            )
            incoming_df, load_dates = (
                incoming_df.unionByName(
                    _get_fallback_rates(unchanged_df, missing_keys_df)
                ),
                None,
            )
    current_df = current_rows(mart).filter(~is_stale)
    _apply_incremental_update(
        mart, incoming_df, current_df, run_date, load_dates, new_load_dates, **source
    )


@scratch_scope()
def advance(
    mart: CatalogTable, arrivals: DataFrame, run_date: date | None = None
) -> None:
    """Merge incoming fact rows into the mart, using its current rows in place of the full history.

    Metrics are recomputed for every current row, since one new row affects its year's mean and ranks.
    """
    _apply_incremental_update(
        mart, arrivals, current_rows(mart) if mart.version() else None, run_date
    )


def upsert(
    mart: CatalogTable,
    updates_df: DataFrame,
    run_date: date | None = None,
    **source: str | None,
) -> None:
    """Atomically upsert ``updates_df`` by entity, year and source load date.

    A matched row gets the new rate and metrics but keeps its record ID, code and creation time.
    ``source`` holds the lineage fields of ``UpsertState``: ``fact_version`` and ``up_to``.
    """
    stage_upsert(mart, updates_df, run_date, **source).publish()


def stage_upsert(
    mart: CatalogTable,
    updates_df: DataFrame,
    run_date: date | None = None,
    candidate_partitions: Iterable[str] | None = None,
    new_load_dates: list[date] | None = None,
    **source: str | None,
) -> StagedUpsert:
    """Stage an ``upsert`` without publishing it.

    To avoid scanning the mart, callers may pass ``candidate_partitions`` (the superseded partitions
    that may contain matching keys) and ``new_load_dates`` (the load dates with no rows in the mart).
    """
    previous_state = get_last_upsert_state(mart)
    now = utc_now()
    last_id, affected_partitions = 0, []
    if previous_state is not None:
        # The timestamp identifies the run, so it must increase even if the clock has not advanced.
        now = max(
            now,
            datetime.fromisoformat(previous_state.updated_at)
            + timedelta(microseconds=1),
        )
        last_id, affected_partitions = previous_state.last_record_id, [
            previous_state.updated_at
        ]
        candidate_partitions = (
            _list_superseded_partitions(mart)
            if candidate_partitions is None
            else list(candidate_partitions)
        )
        if candidate_partitions:
            affected_partitions += _collect_partition_values(
                mart.read(candidate_partitions).join(updates_df, list(MART.key), "semi")
            )

    write_metrics = Observation()

    def assign_record_ids(df: DataFrame) -> DataFrame:
        # Generate IDs in the write task itself, so a retried task cannot collide with another.
        new_id = monotonically_increasing_id() + (last_id + 1)
        with_ids_df = df.withColumn("record_id", coalesce("record_id", new_id))
        return with_ids_df.observe(write_metrics, F.max("record_id").alias("last_id"))

    audit_columns = {
        "dm_refresh_date": lit(run_date or now.date()),
        "created_at": timestamp_ntz_literal(now),
        "updated_at": timestamp_ntz_literal(now),
    }
    updates_df = updates_df.withColumn("record_id", lit(None).cast("bigint"))
    if affected_partitions:
        updates_df = assign_record_ids(
            _merge(
                mart.read(affected_partitions),
                updates_df.withColumns(audit_columns),
                new_load_dates,
            )
        )
    else:
        # Add the audit columns last, so Spark sees a single partition value and skips an extra sort.
        updates_df = assign_record_ids(updates_df).withColumns(audit_columns)
    batch = mart.draft(updates_df, affected_partitions)
    return StagedUpsert(
        batch,
        UpsertState(
            format_timestamp(now),
            max(last_id, write_metrics.get["last_id"] or 0),
            **source,
        ),
    )


def _merge(
    target_df: DataFrame, updates_df: DataFrame, new_load_dates: list[date] | None
) -> DataFrame:
    """Upsert ``updates_df`` into ``target_df``, appending rows of new load dates without a join."""
    load_date_col = col("source_load_date")
    if new_load_dates is None:
        may_match = load_date_col.isin(
            collect_load_dates(target_df, "source_load_date")
        ).eqNullSafe(True)
    else:
        may_match = ~load_date_col.isin(new_load_dates).eqNullSafe(True)
    merged_df = keys.upsert(
        target_df, updates_df.filter(may_match), MART.key, keep=PRESERVED_ON_UPDATE
    )
    return merged_df.union(updates_df.filter(~may_match).select(*merged_df.columns))


def _get_fallback_rates(facts_df: DataFrame, missing_keys_df: DataFrame) -> DataFrame:
    """Look up rates for the missing keys. A Bloom filter drops most other rows before any shuffle."""
    join_keys = ["entity", "year"]
    candidates_df = (
        keys.with_bloom_filter_match(
            drop_null_rates(facts_df), missing_keys_df, join_keys
        )
        .filter("_may_match")
        .drop("_may_match")
    )
    return materialize(candidates_df.join(missing_keys_df, join_keys, "semi"))


def _find_changed_dates(fact: Dataset, state: UpsertState, up_to: date) -> set[str]:
    """Return load dates modified since ``state``, or newly included or excluded by ``up_to``."""
    return {
        part.partition
        for part in fact.live_parts()
        if part.batch_id > state.fact_version
        or (part.partition <= state.up_to) != (part.partition <= str(up_to))
    }


def _apply_incremental_update(
    mart: CatalogTable,
    arrivals: DataFrame,
    current_df: DataFrame | None,
    run_date: date | None,
    loads: list[date] | None = None,
    new_load_dates: list[date] | None = None,
    **source: str | None,
) -> None:
    """Recompute the mart rows from ``arrivals`` and ``current_df``, and upsert them.

    If given, ``loads`` lists every load date in ``arrivals``, and ``new_load_dates`` lists dates
    that have no current rows in the mart.
    """

    def find_candidate_partitions() -> list[str]:
        # New loads have new dates, so Parquet statistics let this scan skip nearly all of the mart.
        if not (superseded_partitions := _list_superseded_partitions(mart)):
            return []
        matches_load_date = col("source_load_date").isin(
            collect_load_dates(arrivals) if loads is None else loads
        )
        return _collect_partition_values(
            mart.read(superseded_partitions).filter(matches_load_date)
        )

    updates_df, candidate_partitions = run_concurrently(
        mart.spark, lambda: mart_rows(arrivals, current_df), find_candidate_partitions
    )
    new_load_dates = None if candidate_partitions else new_load_dates
    stage_upsert(
        mart, updates_df, run_date, candidate_partitions, new_load_dates, **source
    ).publish()


def _list_superseded_partitions(mart: Dataset) -> list[str]:
    """Return the partitions that hold superseded versions."""
    state = get_last_upsert_state(mart)
    return [
        partition for partition in mart.partitions() if partition != state.updated_at
    ]


def _collect_partition_values(df: DataFrame) -> list[str]:
    return [
        format_timestamp(timestamp)
        for timestamp in collect_load_dates(df, "updated_at")
    ]

"""Ingest saved responses into the raw store and load them through landing to the marts."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from perilgrid.feeds import FEEDS
from perilgrid.functions.times import utc_now
from perilgrid.plans.lake import Lake, refresh_layers
from perilgrid.session import run_concurrently
from perilgrid.sources.responses import FLATTENERS, split_by_verdict, with_verdict
from perilgrid.sources.schemas import ORIGIN


def ingest_responses(
    lake: Lake, responses: DataFrame, sources: Sequence[str] = tuple(FLATTENERS)
) -> None:
    """Append each source's records to its raw table and quarantine error responses.

    Existing records are matched on response id and record number and skipped, so a batch is safe
    to retry after any failure, including a partial write. Polls past retention are ignored.
    """
    poll_date = F.col("fetched_at").cast("date")
    within_retention = poll_date >= lake.raw.kept_from().isoformat()
    responses = responses.filter(F.col("source").isin(*sources) & within_retention)
    extents = responses.groupBy("source").agg(
        F.min("response_id").alias("first_id"),
        F.max("response_id").alias("last_id"),
        F.min(poll_date).alias("first_date"),
        F.max(poll_date).alias("last_date"),
    )
    tasks = [
        partial(_append_records, lake, responses, extent)
        for extent in extents.collect()
    ]
    if tasks:
        run_concurrently(
            lake.spark, [*tasks, partial(_quarantine_errors, lake, responses)]
        )


def _append_records(lake: Lake, responses: DataFrame, extent: Row) -> None:
    """Append one source's new records to the raw store.

    Duplicates can only fall within the batch's date and id ranges, so only those are scanned.
    """
    records = FLATTENERS[extent.source](responses)
    join_keys = [name for name in ORIGIN if name in records.columns]
    existing_df = lake.raw.scan(extent.source, extent.first_date, extent.last_date)
    overlap_df = existing_df.filter(
        F.col("response_id").between(extent.first_id, extent.last_id)
    )
    if not overlap_df.select(*join_keys).isEmpty():
        records = records.join(overlap_df, join_keys, "left_anti")
    lake.raw.append(extent.source, records)


def _quarantine_errors(lake: Lake, responses: DataFrame) -> None:
    _, rejected_df = split_by_verdict(with_verdict(responses))
    if lake.rejected.exists():
        lake.rejected.append(
            rejected_df.join(lake.rejected.read(), "response_id", "left_anti")
        )
    elif not rejected_df.isEmpty():
        lake.rejected.append(rejected_df)


def backfill(
    lake: Lake,
    sources: Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
    new_columns: bool = False,
) -> datetime:
    """Load the sources' pending raw rows into landing and return their load timestamp."""
    loaded_at = utc_now()
    loads = (
        partial(lake.landing(source).backfill, lake.raw, loaded_at)
        for source in sources
    )
    run_concurrently(
        lake.spark, [partial(load, start_date, end_date, new_columns) for load in loads]
    )
    return loaded_at


def run_pipeline(
    lake: Lake, responses: DataFrame, population: DataFrame, as_of: datetime
) -> None:
    """Run the pipeline end to end: raw, landing, bronze, silver and gold. Safe to rerun."""
    ingest_responses(lake, responses)
    backfill(lake, [feed.name for feed in FEEDS])
    refresh_layers(lake, lake.landed(), population, as_of)

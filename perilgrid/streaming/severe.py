"""Streaming queries for severe event notices and the dashboard's daily exposure totals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perilgrid.feeds import FIRMS, OPENAQ, USGS, Feed
from perilgrid.functions.hexgrid import FINE
from perilgrid.functions.severity import PM25, is_severe
from perilgrid.functions.sphere import POSITION_COLUMNS
from perilgrid.operators.cells import index_cells
from perilgrid.operators.combine import union_all
from perilgrid.operators.versions import latest_per_key
from perilgrid.plans.bronze import PerFeed, valid_versions
from perilgrid.plans.gold import with_exposure
from perilgrid.plans.lake import Lake
from perilgrid.plans.population import populated_cells
from perilgrid.plans.silver import EVENT_KEY, conform, fallback_key, has_immutable_date
from perilgrid.scratch import materialize
from perilgrid.sources import files
from perilgrid.sources.schemas import LINEAGE
from perilgrid.sources.table import Table
from perilgrid.streaming.runner import start_foreach_batch
from perilgrid.streaming.state import aggregate_new_keys

# The feeds whose measurements can make an event severe.
MEASURED_FEEDS = (USGS, FIRMS, OPENAQ)

# Sort columns for event versions, matching the bronze layer's ordering for every feed.
_VERSION_COLUMNS = ("_source_updated_at", "_ingested_at", *LINEAGE)

_NOTICE_KEY = ("hazard_id", "severity_level", "source")
_NOTICE_SCHEMA = (
    "hazard_id string, severity_level string, source string, noticed_at timestamp_ntz"
)


def _event_versions(landed: PerFeed) -> DataFrame:
    """Conform each valid landed row to an event, excluding pollutants that are never severe."""

    def conform_feed(feed: Feed, df: DataFrame) -> DataFrame:
        if feed is OPENAQ:
            df = df.filter(F.col("parameter") == PM25)
        return conform(
            feed,
            valid_versions(feed, df),
            [fallback_key(feed), "_ingested_at", *LINEAGE],
        )

    return union_all(conform_feed(feed, df) for feed, df in landed.items())


def _notice_folder(lake: Lake) -> str:
    return f"{lake.root}/severe_notices"


def start_notices(
    lake: Lake, landed: PerFeed, every: timedelta | None = None
) -> StreamingQuery:
    """Append one notice when a hazard is first seen as high, and another for critical.

    The stored notices are the only state. With a state store, each task would report metrics for
    every shuffle partition, which on a cluster adds up to gigabytes of task results per batch.
    """
    severe_df = _event_versions(landed).filter(
        is_severe() & F.col("hazard_id").isNotNull()
    )
    files.make_folder(lake.spark, _notice_folder(lake))

    def append_notices(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = read_notices(lake).filter(F.col("batch_id") < batch_id)
        new_df = aggregate_new_keys(
            batch_df,
            existing_df,
            _NOTICE_KEY,
            [F.min("_loaded_at").alias("noticed_at")],
        )
        # A retried batch overwrites its own partition, so the write is idempotent.
        new_df.write.parquet(
            f"{_notice_folder(lake)}/batch_id={batch_id}", mode="overwrite"
        )

    candidates_df = severe_df.select(*_NOTICE_KEY, "_loaded_at")
    return start_foreach_batch(
        candidates_df, append_notices, lake.checkpoint("severe_notices"), every
    )


def read_notices(lake: Lake) -> DataFrame:
    """Read all issued notices, including the ``batch_id`` that produced each one."""
    reader = lake.spark.read.schema(f"{_NOTICE_SCHEMA}, batch_id bigint")
    return reader.parquet(_notice_folder(lake))


def daily_exposure_table(lake: Lake) -> Table:
    """Return the table of live severe event totals by date and hazard type."""
    return lake.table("live_daily_exposure", "event_date")


def start_daily_exposure(
    lake: Lake, landed: PerFeed, population: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Update :func:`daily_exposure_table` as events arrive or change location, date or severity.

    A narrow table stores each event's latest version and exposure, so only the current batch is
    joined to the population grid. Each upsert records the date partitions it changed, which are
    then re-aggregated from the stored values. If the query stops between these steps, the
    partitions remain marked as pending.
    """
    attribute_columns = [
        "source",
        "hazard_type",
        "severity_level",
        "severity_score",
        "event_date",
    ]
    spatial_columns = ["affected_radius_km", *POSITION_COLUMNS]
    events_table = lake.table(
        "live_event_versions", "event_date", ["severity_level"], "source"
    )
    cells_df = materialize(populated_cells(population))

    def refresh_totals(batch_df: DataFrame, _: int) -> None:
        latest_df = materialize(
            latest_per_key(batch_df, EVENT_KEY, _VERSION_COLUMNS),
            slot=events_table.path,
        )
        severe_filter = is_severe().eqNullSafe(True)
        exposure_df = with_exposure(
            index_cells(latest_df.filter(severe_filter), [FINE]), cells_df
        )
        events_table.merge(
            union_all([exposure_df, latest_df.filter(~severe_filter)]).drop(
                FINE.id_column, *spatial_columns
            ),
            EVENT_KEY,
            _VERSION_COLUMNS,
            ties_win=False,
            key_fixes_partition=has_immutable_date(),
            note_changes="unsummed",
        )
        pending_dates = events_table.progress()["unsummed"]
        grouped = (
            events_table.read(pending_dates)
            .filter(is_severe())
            .groupBy("event_date", "hazard_type")
        )
        totals_df = grouped.agg(
            F.count("*").alias("event_count"),
            F.max("severity_score").alias("max_severity"),
            F.sum("estimated_population_exposed").alias("population_exposed"),
        )
        daily_exposure_table(lake).replace_partitions(totals_df, pending_dates)
        events_table.save_progress(unsummed=[])
        lake.register([daily_exposure_table(lake)])

    versions_df = _event_versions(landed).select(
        *EVENT_KEY, *_VERSION_COLUMNS, *attribute_columns, *spatial_columns
    )
    return start_foreach_batch(
        versions_df, refresh_totals, lake.checkpoint("daily_exposure"), every
    )

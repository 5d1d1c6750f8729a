"""Jobs that replay an input directory through a streaming query and return its stored output.

Rows are delivered in arrival order, in one batch per cutoff and a final batch for the remainder.
The query is stopped and restarted between batches.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from perilgrid.feeds import FEEDS, FIRMS, OPENAQ, Feed
from perilgrid.jobs.defaults import AS_OF, CUTOFFS, open_lake
from perilgrid.plans import monitoring
from perilgrid.plans.bronze import PerFeed
from perilgrid.plans.lake import Lake
from perilgrid.sources.inputs import read_input
from perilgrid.streaming import activity, loads, severe
from perilgrid.streaming.runner import replay


def _replay_feeds(
    lake: Lake,
    data_dir: str,
    feeds: Sequence[Feed],
    start: Callable[[PerFeed], StreamingQuery],
) -> None:
    def start_query(streams: dict[str, DataFrame]) -> StreamingQuery:
        return start({feed: streams[feed.table] for feed in feeds})

    tables = {
        feed.table: read_input(lake.spark, data_dir, feed.table) for feed in feeds
    }
    replay(tables, "_loaded_at", CUTOFFS, f"{lake.root}/inbox", start_query)


def stream_responses_to_raw(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten all feeds' responses into the raw store as they arrive, and return its row counts."""
    lake = open_lake(spark, out_dir)
    table_name = "feed_responses"
    replay(
        {table_name: read_input(spark, data_dir, table_name)},
        "fetched_at",
        CUTOFFS,
        f"{lake.root}/inbox",
        lambda streams: loads.start_ingest(lake, streams[table_name]),
    )
    return monitoring.summarise_raw(lake.raw)


def stream_upsert_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the five feeds' streams into bronze and silver, and return silver."""
    lake = open_lake(spark, out_dir)
    _replay_feeds(lake, data_dir, FEEDS, partial(loads.start_upsert, lake, as_of=AS_OF))
    detail_columns = (
        "country_iso3",
        "place_name",
        "affected_radius_km",
        "alert_level",
        "extra",
    )
    return lake.events().drop(*detail_columns, "_dbt_updated_at")


def stream_daily_exposure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the daily counts and exposure of severe events as events arrive and are revised."""
    lake = open_lake(spark, out_dir)
    population = read_input(spark, data_dir, "population_cells")
    start_query = partial(severe.start_daily_exposure, lake, population=population)
    _replay_feeds(lake, data_dir, severe.MEASURED_FEEDS, start_query)
    return severe.daily_exposure_table(lake).read()


def stream_severe_notices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit one notice when a hazard is first rated high, and one when first rated critical."""
    lake = open_lake(spark, out_dir)
    _replay_feeds(
        lake, data_dir, severe.MEASURED_FEEDS, partial(severe.start_notices, lake)
    )
    return severe.read_notices(lake).drop("batch_id")


def stream_hourly_air(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain hourly air quality aggregates per country and pollutant from overlapping polls."""
    lake = open_lake(spark, out_dir)
    _replay_feeds(
        lake,
        data_dir,
        [OPENAQ],
        lambda streams: activity.start_hourly_air(lake, streams[OPENAQ]),
    )
    return activity.hourly_air(lake)


def stream_fire_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count deduplicated fire detections per coarse cell over a one-day sliding window."""
    lake = open_lake(spark, out_dir)
    _replay_feeds(
        lake,
        data_dir,
        [FIRMS],
        lambda streams: activity.start_fire_counts(lake, streams[FIRMS]),
    )
    return activity.fire_counts(lake)


def stream_station_uptime(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each station's continuous uptime, so that missing data isn't mistaken for clean air."""
    lake = open_lake(spark, out_dir)
    _replay_feeds(
        lake,
        data_dir,
        [OPENAQ],
        lambda streams: activity.start_station_uptime(lake, streams[OPENAQ]),
    )
    return activity.station_uptime(lake)

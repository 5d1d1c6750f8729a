"""Ingestion jobs for responses, raw files and landed rows, before deduplication."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.feeds import (
    EONET,
    FEEDS,
    FIRMS,
    GDACS,
    OPENAQ,
    USGS,
    WEATHER_SOURCE,
    Feed,
)
from perilgrid.jobs.defaults import CUTOFF, open_lake, build_views
from perilgrid.operators.combine import union_all
from perilgrid.plans import monitoring, scope
from perilgrid.plans.bronze import union_feeds, record_id
from perilgrid.plans.ingest import ingest_responses
from perilgrid.session import run_concurrently
from perilgrid.sources.inputs import read_input
from perilgrid.sources.responses import with_verdict
from perilgrid.sources.schemas import RAW
from perilgrid.sources.uploads import describe_uploads


def _ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None, source: str
) -> DataFrame:
    lake = open_lake(spark, out_dir)
    ingest_responses(lake, read_input(spark, data_dir, "feed_responses"), [source])
    return spark.table(lake.raw.table(source)).select(*RAW[source])


def ingest_usgs_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the earthquakes in saved responses to their raw table, and return that table."""
    return _ingest(spark, data_dir, out_dir, USGS.name)


def ingest_gdacs_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the disaster alerts in saved responses to their raw table, and return that table."""
    return _ingest(spark, data_dir, out_dir, GDACS.name)


def ingest_eonet_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the natural events in saved responses to their raw table, and return that table."""
    return _ingest(spark, data_dir, out_dir, EONET.name)


def ingest_firms_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the fire detections in saved CSV responses to their raw table, and return it."""
    return _ingest(spark, data_dir, out_dir, FIRMS.name)


def ingest_openaq_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the air quality readings in saved responses to their raw table, and return it."""
    return _ingest(spark, data_dir, out_dir, OPENAQ.name)


def ingest_weather_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append one observation per successful weather response to the raw table, and return it."""
    return _ingest(spark, data_dir, out_dir, WEATHER_SOURCE)


def split_error_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write responses partitioned by verdict (usable or error type), and return each verdict."""
    table = open_lake(spark, out_dir).table("judged_responses", "verdict")
    table.replace(with_verdict(read_input(spark, data_dir, "feed_responses")))
    return table.read().select(
        "response_id",
        "source",
        "fetched_at",
        "verdict",
        F.length("payload").alias("payload_chars"),
    )


def scan_raw_dates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first: date = CUTOFF.date(),
    days: int = 7,
) -> DataFrame:
    """Archive landed fires and earthquakes as raw files, then scan fires for a date range."""
    raw_store = open_lake(spark, out_dir).raw
    landed_by_feed = build_views(spark, data_dir).all_landed([FIRMS, USGS])
    writes = [
        partial(raw_store.write_missing, feed.name, df)
        for feed, df in landed_by_feed.items()
    ]
    run_concurrently(spark, writes)
    output_columns = (
        name for name in FIRMS.fields if name not in ("source", "raw_json")
    )
    fires = raw_store.scan(FIRMS.name, first, first + timedelta(days=days - 1))
    return fires.select("source", F.col("date").alias("poll_date"), *output_columns)


def preview_raw(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first rows and row count of each feed's landed table to verify a load."""
    landed_by_feed = build_views(spark, data_dir).all_landed(FEEDS)
    return union_all(
        monitoring.preview(feed, df, count) for feed, df in landed_by_feed.items()
    )


def extract_typed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse manually uploaded rows into typed columns, setting invalid values to null."""
    return describe_uploads(read_input(spark, data_dir, "landing_uploads"))


def filter_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter landed rows to their poll's request window, dropping stale redeliveries."""
    views = build_views(spark, data_dir)

    def select_recent_rows(feed: Feed, window: timedelta) -> DataFrame:
        record_time = scope.requested_time(feed)
        return scope.filter_recent_rows(
            views.landed(feed), record_time, F.col("_ingested_at"), window
        ).select(
            "source",
            record_id(feed),
            record_time.alias("record_time"),
            "_ingested_at",
            "raw_file_name",
            "raw_row_number",
        )

    return union_all(
        select_recent_rows(feed, window)
        for feed, window in scope.REQUEST_WINDOWS.items()
    )


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter worldwide landed rows to the configured bounding box, countries and status."""
    views = build_views(spark, data_dir)
    in_scope = {
        feed: scope.filter_in_scope(views.landed(feed), feed_scope)
        for feed, feed_scope in scope.SCOPES.items()
    }
    return union_feeds(in_scope).drop("_ingested_at", "_loaded_at")

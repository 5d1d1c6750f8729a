"""Jobs for data quality checks and ingestion monitoring."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perilgrid.feeds import FEEDS, USGS
from perilgrid.jobs.defaults import AS_OF, CUTOFF, open_lake, build_views
from perilgrid.operators.combine import union_all
from perilgrid.operators.versions import LOOKBACK, high_water_mark
from perilgrid.plans import monitoring, quality, run_log
from perilgrid.scratch import materialize
from perilgrid.session import run_concurrently
from perilgrid.sources.inputs import read_input


def quality_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run data quality checks on bronze and silver, and append the results to the audit table."""
    views = build_views(spark, data_dir)
    results_df = materialize(
        quality.run_checks(views.bronze(USGS), views.silver(), as_of)
    )
    open_lake(spark, out_dir).audit.append(results_df)
    return results_df


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that violate each data quality check."""
    views = build_views(spark, data_dir)
    return quality.find_violations(views.bronze(USGS), views.silver())


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the full landed rows that bronze rejects, by source, and list the reasons."""
    table = open_lake(spark, out_dir).quarantine
    landed = build_views(spark, data_dir).all_landed()
    table.replace(
        union_all(quality.find_invalid_rows(feed, df) for feed, df in landed.items())
    )
    return table.read().select(
        "source",
        "raw_file_name",
        "raw_row_number",
        "record_id",
        "latitude",
        "longitude",
        "reasons",
    )


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate landed records and the number of files each appears in."""
    return quality.find_duplicate_records(build_views(spark, data_dir).all_landed())


def reconcile_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile landed row counts against invalid, superseded, bronze and silver counts.

    Bronze and silver are read from ``out_dir`` if given, and otherwise computed from the inputs.
    """
    views = build_views(spark, data_dir)
    if out_dir is None:
        return quality.reconcile(views.all_landed(), views.all_bronze(), views.silver())
    lake = open_lake(spark, out_dir)
    return quality.reconcile(views.all_landed(), lake.stored_bronze(), lake.events())


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the alert for failed polls in the preceding hour, at 15-minute intervals."""
    return run_log.alert_history(read_input(spark, data_dir, "poller_runs"))


def recent_failures(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    window: timedelta = timedelta(days=7),
) -> DataFrame:
    """List failed polls within ``window`` with their error messages, for alert triage."""
    return run_log.find_recent_failures(
        read_input(spark, data_dir, "poller_runs"), as_of, window
    )


def poller_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive failed polls for each feed."""
    return run_log.find_outages(read_input(spark, data_dir, "poller_runs"))


def missed_polls(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps in which a poller missed its scheduled runs, including ongoing gaps."""
    return run_log.find_polling_gaps(read_input(spark, data_dir, "poller_runs"), as_of)


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure poll-to-landing latency per feed and day."""
    return monitoring.measure_landing_delays(build_views(spark, data_dir).all_landed())


def rows_after_source_mark(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Classify rows loaded since ``cutoff`` as included or missed by a poll-time watermark."""
    prior_views = build_views(spark, data_dir, loaded_before=cutoff)
    views = build_views(spark, data_dir)
    watermarks = run_concurrently(
        spark,
        [
            partial(high_water_mark, prior_views.bronze(feed), "_ingested_at")
            for feed in FEEDS
        ],
    )
    newly_landed = {feed: views.landed_since(feed, cutoff) for feed in FEEDS}
    return monitoring.classify_by_watermark(
        newly_landed, dict(zip(FEEDS, watermarks)), lookback
    )

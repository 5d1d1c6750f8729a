"""Jobs that build dashboard datasets and enrich events for the dashboard.

When ``out_dir`` points to a refreshed lake, the four chart jobs read only its marts. Otherwise,
they compute their results from the landed feeds.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.jobs.defaults import AS_OF, open_lake, build_views
from perilgrid.plans import dashboard, enrich, gold


def alert_map_points(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return one world map point per active alert, sized by score and coloured by level."""
    events_df = (
        open_lake(spark, out_dir).alerts.read()
        if out_dir
        else build_views(spark, data_dir).silver()
    )
    return dashboard.build_map_points(gold.active_alerts(events_df, as_of))


def daily_event_counts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Count severe events per day and hazard type over the last 30 days, for the bar chart."""
    if out_dir:
        return dashboard.count_events_per_day(
            open_lake(spark, out_dir).summary.read(), as_of
        )
    # Counts don't need population data, so treat each event as a summary row with a count of 1.
    events_df = (
        build_views(spark, data_dir).severe().withColumn("event_count", F.lit(1))
    )
    return dashboard.count_events_per_day(events_df, as_of)


def population_exposed_total(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Sum exposure over severe events in the last seven days, for the headline metric."""
    if out_dir:
        return dashboard.summarise_exposure(
            open_lake(spark, out_dir).exposure.read(), as_of
        )
    since = as_of - timedelta(days=dashboard.HEADLINE_DAYS)
    exposure_df = build_views(spark, data_dir).exposure(
        "event_time", "event_date", since=since
    )
    return dashboard.summarise_exposure(exposure_df, as_of)


def top_exposed_events(
    spark: SparkSession, data_dir: str, count: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Return the top events ranked by exposed population."""
    if out_dir:
        return dashboard.rank_by_exposure(
            open_lake(spark, out_dir).exposure.read(), count
        )
    exposure_df = build_views(spark, data_dir).exposure(*dashboard.RANKING_COLUMNS)
    return dashboard.rank_by_exposure(exposure_df, count)


def weather_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the severe events that need a weather lookup, flagging those that already have one."""
    views = build_views(spark, data_dir)
    return enrich.weather_lookups(views.severe(), views.table("weather_observations"))


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with its latest weather observation."""
    views = build_views(spark, data_dir)
    events_df = views.silver().select(
        "hazard_id", "hazard_type", "severity_level", "event_time"
    )
    return enrich.with_weather(events_df, views.table("weather_observations"))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise severity levels, hazard types and country codes across all feeds."""
    return enrich.with_normalised_labels(build_views(spark, data_dir).silver()).select(
        "hazard_id",
        "source",
        "hazard_type",
        "severity_level",
        "country_iso3",
        "changed",
    )

"""Datasets for the dashboard's map, bar chart, headline metric and top-ten table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.numbers import or_zero
from perilgrid.functions.text import map_label
from perilgrid.functions.times import utc
from perilgrid.operators.ordered import get_top_rows
from perilgrid.plans.gold import occurred_since

# Map colour for each severity level, and point radius per unit of severity score.
LEVEL_COLOURS = {
    "low": "green",
    "medium": "yellow",
    "high": "orange",
    "critical": "red",
}
POINT_RADIUS_PER_SCORE = 100

# Lookback windows, in days, for the bar chart and the headline metric.
CHART_DAYS, HEADLINE_DAYS = 30, 7

RANKING_COLUMNS = (
    "hazard_id",
    "event_date",
    "hazard_type",
    "place_name",
    "severity_score",
)


def build_map_points(alerts: DataFrame) -> DataFrame:
    """Return one map point per active alert, sized by severity score and coloured by level."""
    return alerts.select(
        "hazard_id",
        "hazard_type",
        "severity_level",
        "latitude",
        "longitude",
        (F.col("severity_score") * POINT_RADIUS_PER_SCORE).alias("point_radius"),
        map_label(F.col("severity_level"), LEVEL_COLOURS).alias("colour"),
    )


def count_events_per_day(
    summary: DataFrame, as_of: datetime, days: int = CHART_DAYS
) -> DataFrame:
    """Sum event counts by date and hazard type over the ``days`` full days before ``as_of``."""
    as_of_date = utc(as_of).cast("date")
    recent_df = summary.filter(
        F.col("event_date").between(
            F.date_sub(as_of_date, days), F.date_sub(as_of_date, 1)
        )
    )
    return recent_df.groupBy("event_date", "hazard_type").agg(
        F.sum("event_count").alias("event_count")
    )


def summarise_exposure(
    exposure: DataFrame, as_of: datetime, days: int = HEADLINE_DAYS
) -> DataFrame:
    """Return one row with the count of recent severe events and the sum of per-event exposure."""
    is_recent = occurred_since(as_of - timedelta(days=days)) & (
        F.col("event_time") < utc(as_of)
    )
    return exposure.filter(is_recent).agg(
        F.count("*").alias("event_count"),
        or_zero(F.sum("estimated_population_exposed")).alias("population_exposed"),
    )


def rank_by_exposure(exposure: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top events by exposed population, ranked from 1; ties go to the smallest id."""
    selected_df = exposure.select(*RANKING_COLUMNS, "estimated_population_exposed")
    sort_order = [F.desc("estimated_population_exposed"), F.asc_nulls_last("hazard_id")]
    return get_top_rows(selected_df, sort_order, limit, "rank")

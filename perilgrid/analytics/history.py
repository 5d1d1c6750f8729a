"""Change history that bronze discards: revisions, alert level changes and storm tracks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import EONET, GDACS, USGS
from perilgrid.functions.severity import ALERT_SCORES, alert_score
from perilgrid.functions.sphere import POSITION_COLUMNS, distance_km
from perilgrid.functions.times import seconds_between
from perilgrid.operators.combine import union_all
from perilgrid.operators.ordered import with_neighbours
from perilgrid.operators.versions import latest_per_key
from perilgrid.plans.bronze import valid_versions, version_columns
from perilgrid.plans.silver import hazard_id

# Lowercase placeholder values that feeds send for a missing id.
PLACEHOLDER_IDS = ("", "none")


def build_revision_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from landed earthquake revisions that have an update time."""
    revision_keys = ["event_id", "updated_at"]
    versions = valid_versions(USGS, landed).dropna(subset="updated_at")
    revisions = latest_per_key(
        versions, revision_keys, version_columns(USGS, landed.columns)
    )
    revisions = revisions.select(*revision_keys, "magnitude", "status")
    return with_neighbours(revisions, ["event_id"], "updated_at").select(
        "event_id",
        F.col("position").cast("int").alias("version_no"),
        F.col("updated_at").alias("valid_from"),
        F.col("following.updated_at").alias("valid_to"),
        F.col("following").isNull().alias("is_current"),
        "magnitude",
        "status",
        (F.col("magnitude") - F.col("previous.magnitude")).alias("magnitude_change"),
    )


def detect_level_changes(landed: DataFrame) -> DataFrame:
    """Return the polls where a GDACS alert's level changed from the previous poll.

    Different event types can share an id, so alerts are keyed by both id and type.
    """
    alert_keys = ["event_id", "event_type"]
    level = F.col("alert_level")
    previous_level = F.col("previous.alert_level")
    valid_alerts = valid_versions(GDACS, landed).filter(level.isin(*ALERT_SCORES))
    poll_keys = [*alert_keys, "_ingested_at"]
    polls = latest_per_key(
        valid_alerts, poll_keys, version_columns(GDACS, landed.columns)
    )
    direction = F.when(
        alert_score(level) > alert_score(previous_level), "raised"
    ).otherwise("lowered")
    return (
        with_neighbours(polls.select(*poll_keys, level), alert_keys, "_ingested_at")
        .filter(level != previous_level)
        .select(
            *alert_keys,
            F.col("_ingested_at").alias("changed_at"),
            previous_level.alias("from_level"),
            level.alias("to_level"),
            direction.alias("direction"),
        )
    )


def build_storm_tracks(alerts: DataFrame, natural_events: DataFrame) -> DataFrame:
    """Return the latest position, track length and mean speed of each landed GDACS or EONET storm.

    EONET positions have their own timestamp, while GDACS positions use the ingestion time.
    Records with a placeholder id are excluded because they belong to unrelated storms.
    """
    storms_by_feed = {
        GDACS: (alerts.filter(F.col("event_type") == "TC"), "_ingested_at"),
        EONET: (
            natural_events.filter(F.col("category") == "Severe Storms"),
            EONET.time,
        ),
    }
    track_points = []
    for feed, (landed, time_column) in storms_by_feed.items():
        identified_storms = landed.filter(
            ~F.lower(F.trim("event_id")).isin(*PLACEHOLDER_IDS)
        )
        versions = valid_versions(feed, identified_storms).dropna(subset=time_column)
        latest = latest_per_key(
            versions, ["event_id", time_column], version_columns(feed, landed.columns)
        )
        track_points.append(
            latest.select(hazard_id(feed), time_column, *POSITION_COLUMNS).toDF(
                "hazard_id", "time", *POSITION_COLUMNS
            )
        )

    first_seen = F.min("time")
    last_seen = F.max("time")
    track_km = F.sum(
        F.when(F.col("previous").isNull(), 0.0).otherwise(distance_km("previous"))
    )
    return (
        with_neighbours(union_all(track_points), ["hazard_id"], "time")
        .groupBy("hazard_id")
        .agg(
            F.count("*").alias("fixes"),
            first_seen.alias("first_seen_at"),
            last_seen.alias("last_seen_at"),
            *(F.max_by(name, "time").alias(name) for name in POSITION_COLUMNS),
            track_km.alias("track_km"),
            F.try_divide(track_km * 3600, seconds_between(first_seen, last_seen)).alias(
                "mean_speed_kmh"
            ),
        )
    )

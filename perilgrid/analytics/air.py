"""Air quality time series: pollution episodes and rolling means."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.numbers import is_non_negative
from perilgrid.functions.severity import PM25, HIGH_PM25, pm25_level
from perilgrid.functions.times import slot_index
from perilgrid.operators.combine import join_lookup
from perilgrid.operators.ordered import sessionize_spans, with_rolling_24h

# Maximum gap between consecutive severe readings in the same episode.
EPISODE_GAP = timedelta(hours=2)


def filter_pm25_readings(air: DataFrame) -> DataFrame:
    """Return bronze PM2.5 readings with a timestamp and a non-negative value."""
    has_timestamp = F.col("reading_time").isNotNull()
    return air.filter(
        (F.col("parameter") == PM25) & has_timestamp & is_non_negative(F.col("value"))
    )


def filter_severe_readings(air: DataFrame) -> DataFrame:
    """Return valid PM2.5 readings with high or critical severity."""
    return filter_pm25_readings(air).filter(F.col("value") > HIGH_PM25)


def _aggregate_episode_slots(readings: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate readings by station and time slot, then sessionize the slots into episodes."""
    # The minimum of this struct is the highest value, with ties broken by earliest time.
    peak = F.struct((-F.col("value")).alias("negated"), "reading_time")
    spans = readings.groupBy(
        "location_id", slot_index(F.col("reading_time"), gap).alias("slot")
    ).agg(
        F.min("reading_time").alias("started_at"),
        F.max("reading_time").alias("ended_at"),
        F.count("*").alias("readings"),
        F.min(peak).alias("peak"),
    )
    return sessionize_spans(spans, ["location_id"], gap)


def with_episode(readings: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Add a per-station ``episode`` number to each severe reading."""
    episode_slots = _aggregate_episode_slots(readings, gap).select(
        "location_id", "slot", F.col("stretch").alias("episode")
    )
    slotted_readings = readings.withColumn(
        "slot", slot_index(F.col("reading_time"), gap)
    )
    return join_lookup(slotted_readings, episode_slots, ["location_id", "slot"]).drop(
        "slot"
    )


def build_pollution_episodes(air: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Return one row per episode: a station's consecutive severe readings at most ``gap`` apart."""
    peak = F.min("peak")
    return (
        _aggregate_episode_slots(filter_severe_readings(air), gap)
        .groupBy("location_id", "stretch")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            (-peak["negated"]).alias("peak_value"),
            peak["reading_time"].alias("peak_at"),
        )
        .drop("stretch")
        .withColumn("severity_level", pm25_level(F.col("peak_value")))
    )


def compute_rolling_means(air: DataFrame) -> DataFrame:
    """Return each PM2.5 reading with its station's rolling 24-hour count and unweighted mean."""
    readings = filter_pm25_readings(air).select("location_id", "reading_time", "value")
    sum_exprs = {"readings_24h": F.lit(1), "total": F.col("value")}
    rolling = with_rolling_24h(readings, ["location_id"], "reading_time", sum_exprs)
    return rolling.withColumn("mean_24h", F.col("total") / F.col("readings_24h")).drop(
        "total"
    )

"""Jobs for record linkage, event analysis, approximate aggregation and machine learning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from perilgrid.analytics import air, estimates, fires, history, incidents, quakes
from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS
from perilgrid.jobs.defaults import CUTOFF, open_lake, build_views
from perilgrid.models import confidence, forecast, magnitudes, profiles, sensor_faults
from perilgrid.plans.bronze import union_feeds


def quake_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every revision of every earthquake with its validity interval."""
    return history.build_revision_history(build_views(spark, data_dir).landed(USGS))


def alert_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when a disaster alert is upgraded or downgraded between polls."""
    return history.detect_level_changes(build_views(spark, data_dir).landed(GDACS))


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each storm's latest position, distance travelled and mean speed across polls."""
    views = build_views(spark, data_dir)
    return history.build_storm_tracks(views.landed(GDACS), views.landed(EONET))


def match_quakes_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each GDACS earthquake alert to its USGS event by time and location."""
    views = build_views(spark, data_dir)
    return quakes.match_alerts(views.bronze(GDACS), views.bronze(USGS))


def quake_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each aftershock to its mainshock."""
    return quakes.build_aftershock_sequences(build_views(spark, data_dir).bronze(USGS))


def air_pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's severe PM2.5 readings into episodes."""
    return air.build_pollution_episodes(build_views(spark, data_dir).bronze(OPENAQ))


def air_rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the station's trailing 24-hour mean for each PM2.5 reading."""
    return air.compute_rolling_means(build_views(spark, data_dir).bronze(OPENAQ))


def fire_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detections that are adjacent in space and time into fire complexes."""
    return fires.build_fire_complexes(build_views(spark, data_dir).bronze(FIRMS))


def persistent_heat_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gas flares and other persistent heat sources repeatedly reported as wildfires."""
    return fires.find_persistent_heat_sources(
        build_views(spark, data_dir).bronze(FIRMS)
    )


def fire_weather_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each severe fire's weather risk from heat, dryness and wind."""
    views = build_views(spark, data_dir)
    return fires.compute_fire_weather_risk(
        views.conformed(FIRMS), views.table("weather_observations")
    )


def fires_near_bad_air(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate nearby fire detections from the day before each severe air quality reading."""
    views = build_views(spark, data_dir)
    return fires.aggregate_fires_before_readings(
        views.bronze(OPENAQ), views.conformed(FIRMS)
    )


def nearest_air_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest air quality station to each severe fire, showing fires with no coverage."""
    views = build_views(spark, data_dir)
    return fires.find_nearest_stations(views.conformed(FIRMS), views.bronze(OPENAQ))


def incident_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feed record the id of the real-world incident it describes."""
    return incidents.assign_incident_ids(build_views(spark, data_dir).all_landed())


def merge_incidents_across_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate across feeds, returning one row per storm, flood, fire, eruption or quake."""
    return incidents.aggregate_incidents(incident_members(spark, data_dir))


def approx_air_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pollution quantiles per country and pollutant."""
    return estimates.estimate_air_quantiles(build_views(spark, data_dir).bronze(OPENAQ))


def approx_affected_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily cell sketches per feed and estimate distinct cells per day, month and overall."""
    table = open_lake(spark, out_dir).table("daily_cell_sketches")
    table.replace(
        estimates.daily_cell_sketches(
            union_feeds(build_views(spark, data_dir).all_landed())
        )
    )
    return estimates.estimate_cells_per_grain(table.read())


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate heavy hitters: the stations and events with a large share of a feed's rows."""
    return estimates.find_heavy_hitters(
        union_feeds(build_views(spark, data_dir).all_landed()), share
    )


def predict_fire_confidence(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a confidence classifier on detections before ``cutoff``, and classify the rest."""
    return confidence.classify_detections(
        build_views(spark, data_dir).bronze(FIRMS), cutoff
    )


def forecast_pm25(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on the hours before ``cutoff``, and forecast PM2.5 per station for each later hour."""
    return forecast.forecast_next_hour(
        build_views(spark, data_dir).bronze(OPENAQ), cutoff
    )


def predict_reviewed_magnitude(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on review corrections before ``cutoff``, and predict later reviewed magnitudes."""
    return magnitudes.correct_magnitudes(
        build_views(spark, data_dir).landed(USGS), cutoff
    )


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster air quality stations by the shape of their daily pollution cycle."""
    return profiles.cluster_profiles(build_views(spark, data_dir).bronze(OPENAQ))


def detect_faulty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings flagged as sensor faults, and whether each would raise a false alert."""
    flagged_df = sensor_faults.flag_sensor_faults(
        build_views(spark, data_dir).bronze(OPENAQ)
    )
    return flagged_df.dropna(subset="fault")

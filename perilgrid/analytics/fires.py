"""Fire analytics: cluster detections into complexes and join fires to weather and air quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.analytics.air import filter_severe_readings
from perilgrid.functions.hexgrid import FINE
from perilgrid.functions.numbers import or_zero
from perilgrid.functions.severity import SEVERE_LEVELS, fire_level, is_severe
from perilgrid.functions.sphere import POSITION_COLUMNS, is_located
from perilgrid.operators.cells import index_cells, with_cell
from perilgrid.operators.clusters import with_cluster
from perilgrid.operators.combine import join_lookup, union_all
from perilgrid.operators.ordered import with_rolling_24h
from perilgrid.operators.proximity import join_nearest_site, join_within_distance
from perilgrid.plans.enrich import with_weather
from perilgrid.scratch import materialize

SMOKE_RADIUS_KM = 50.0
STATION_RADIUS_KM = 100.0

# A wildfire exhausts the fuel in one fine cell in fewer days than this.
MIN_PERSISTENT_DAYS = 14


def _filter_dated_and_located(detections: DataFrame) -> DataFrame:
    return detections.filter(F.col("acq_date").isNotNull() & is_located())


def build_fire_patches(detections: DataFrame) -> DataFrame:
    """Aggregate bronze detections into patches by cell and day, and assign each a ``cluster``.

    Detections without a date or location are dropped. Clustering patches instead of detections
    reduces a gas flare with a million detections to a few graph nodes.
    """
    indexed = with_cell(_filter_dated_and_located(detections), FINE)
    patches = indexed.groupBy("cell", "acq_date").agg(
        F.min("event_id").alias("first_id"),
        F.count("*").alias("detections"),
        F.sum("frp").alias("frp"),
    )
    return with_cluster(materialize(patches), "acq_date")


def build_fire_complexes(detections: DataFrame) -> DataFrame:
    """Return one row per complex of detections connected by adjacent cells and consecutive days."""
    return (
        build_fire_patches(detections)
        .groupBy("cluster")
        .agg(
            F.min("first_id").alias("complex_id"),
            F.sum("detections").alias("detections"),
            F.count_distinct("cell").alias("cells"),
            F.min("acq_date").alias("first_date"),
            F.max("acq_date").alias("last_date"),
            or_zero(F.sum("frp")).alias("total_frp"),
        )
        .drop("cluster")
    )


def find_persistent_heat_sources(
    detections: DataFrame, min_days: int = MIN_PERSISTENT_DAYS
) -> DataFrame:
    """Find cells with detections on at least ``min_days`` days, such as gas flares and furnaces.

    ``severe_detections`` counts the severe wildfire events that each cell has triggered.
    """
    is_severe_detection = fire_level(F.col("confidence"), F.col("frp")).isin(
        *SEVERE_LEVELS
    )
    return (
        index_cells(_filter_dated_and_located(detections), [FINE])
        .groupBy(FINE.id_column)
        .agg(
            F.count_distinct("acq_date").alias("days_burning"),
            F.min("acq_date").alias("first_date"),
            F.max("acq_date").alias("last_date"),
            F.count("*").alias("detections"),
            F.count_if(is_severe_detection).alias("severe_detections"),
            F.avg("frp").alias("mean_frp"),
        )
        .filter(F.col("days_burning") >= min_days)
    )


def compute_fire_weather_risk(fires: DataFrame, observations: DataFrame) -> DataFrame:
    """Score the spread risk of each severe conformed fire from its latest weather observation.

    ``hot_dry_windy`` is the index of Srock et al. (2018), computed at the surface: vapour pressure
    deficit in hPa times wind speed in m/s. It is null if the weather is missing or out of range.
    """
    temperature = F.col("temperature_2m")
    humidity = F.col("relative_humidity")
    wind_speed = F.col("wind_speed_10m")
    saturation_hpa = 6.112 * F.exp(17.67 * temperature / (temperature + 243.5))
    is_valid = (
        temperature.between(-90, 60)
        & humidity.between(0, 100)
        & wind_speed.between(0, 500)
    )
    hdw_index = F.when(
        is_valid, saturation_hpa * (1 - humidity / 100) * wind_speed / 3.6
    )
    output_columns = [
        "hazard_id",
        "severity_level",
        "event_time",
        temperature,
        humidity,
        wind_speed,
    ]
    severe_fires = with_weather(fires.filter(is_severe()), observations)
    return severe_fires.select(*output_columns, hdw_index.alias("hot_dry_windy"))


def aggregate_fires_before_readings(
    air: DataFrame, fires: DataFrame, radius_km: float = SMOKE_RADIUS_KM
) -> DataFrame:
    """Aggregate conformed fires within the radius over the 24 hours before each severe air reading.

    To avoid joining readings directly to fires, each fire is joined once to each station site in
    range and added to that site's timeline. Readings then use a rolling 24-hour window over it.
    """
    reading_keys = [*POSITION_COLUMNS, "reading_time"]
    readings = (
        filter_severe_readings(air)
        .filter(is_located())
        .select("location_id", "value", *reading_keys)
    )
    readings = materialize(readings)
    day = F.col("reading_time").cast("date")
    site_days = readings.select(
        *POSITION_COLUMNS, F.explode(F.array(F.date_sub(day, 1), day)).alias("day")
    )
    fire_totals = (
        fires.filter(is_located() & F.col("event_time").isNotNull())
        .groupBy(*POSITION_COLUMNS, "event_time")
        .agg(F.count("*").alias("fires"), F.sum("extra_frp").alias("frp"))
        .withColumn("day", F.col("event_time").cast("date"))
    )
    nearby_fires = (
        join_within_distance(
            site_days.distinct(), fire_totals, radius_km, radius_km, also_on=("day",)
        )
        .groupBy(*POSITION_COLUMNS, F.col("other.event_time").alias("reading_time"))
        .agg(
            F.sum("other.fires").alias("fires"),
            F.sum("other.frp").alias("frp"),
            F.min("distance_km").alias("distance_km"),
        )
    )
    sum_exprs = {"fire_count": F.col("fires"), "total_frp": F.col("frp")}
    min_exprs = {"nearest_fire_km": F.col("distance_km")}
    timeline = union_all([readings.select(*reading_keys).distinct(), nearby_fires])
    rolling = with_rolling_24h(
        timeline, POSITION_COLUMNS, "reading_time", sum_exprs, min_exprs
    )
    reading_metrics = rolling.filter(F.col("fires").isNull()).select(
        *reading_keys, *sum_exprs, *min_exprs
    )
    enriched = join_lookup(readings, reading_metrics, reading_keys)
    return enriched.select(
        "location_id", "reading_time", "value", *sum_exprs, *min_exprs
    )


def get_station_locations(air: DataFrame) -> DataFrame:
    """Return each station's most frequent known position; break ties southmost, then westmost."""
    counts = air.filter(is_located()).groupBy("location_id", *POSITION_COLUMNS).count()
    most_frequent = F.min(F.struct(-F.col("count"), *POSITION_COLUMNS))
    return counts.groupBy("location_id").agg(
        *(most_frequent[name].alias(name) for name in POSITION_COLUMNS)
    )


def find_nearest_stations(
    fires: DataFrame, air: DataFrame, radius_km: float = STATION_RADIUS_KM
) -> DataFrame:
    """Join each severe conformed fire to its nearest air station, or null if none is in range."""
    severe_fires = materialize(
        fires.filter(is_severe() & is_located()).select("hazard_id", *POSITION_COLUMNS)
    )
    stations = materialize(get_station_locations(air))
    return join_nearest_site(severe_fires, stations, "location_id", radius_km).drop(
        *POSITION_COLUMNS
    )

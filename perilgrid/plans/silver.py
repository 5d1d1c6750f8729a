"""Silver layer: all feeds in one event schema, with normalized severity and H3 grid cells."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS, Feed, Schema
from perilgrid.functions import severity
from perilgrid.functions.text import map_label
from perilgrid.functions.times import at_clock, format_compact_timestamp, utc
from perilgrid.operators.cells import index_cells
from perilgrid.operators.combine import union_all
from perilgrid.plans.bronze import PerFeed
from perilgrid.sources.schemas import to_ddl, null_column

EVENT_SCHEMA: Schema = {
    "hazard_id": "string",
    "source": "string",
    "hazard_type": "string",
    "severity_level": "string",
    "severity_score": "double",
    "event_time": "timestamp_ntz",
    "event_date": "date",
    "latitude": "double",
    "longitude": "double",
    "h3_index_res7": "string",
    "h3_index_res5": "string",
    "country_iso3": "string",
    "place_name": "string",
    "affected_radius_km": "double",
    "alert_level": "string",
    "status": "string",
    "extra": "variant",
    "_source_updated_at": "timestamp_ntz",
    "_dbt_updated_at": "timestamp_ntz",
}

# Identifies air readings that have no hazard id because their pollutant or timestamp is null.
FALLBACK_KEY = "_fallback_key"
EVENT_KEY = ("hazard_id", FALLBACK_KEY)

# Maps disaster alert codes to hazard types.
ALERT_TYPES = {
    "EQ": "earthquake",
    "TC": "tropical_cyclone",
    "FL": "flood",
    "VO": "volcano",
    "DR": "drought",
}

# Default radii for feeds that don't report a spatial extent.
FIRE_RADIUS_KM = 1.0
AIR_RADIUS_KM = 10.0
NATURAL_EVENT_RADIUS_KM = 20.0

# Feed-specific columns preserved in ``extra``.
EXTRA_COLUMNS = {
    USGS: ("depth_km", "magnitude"),
    GDACS: ("affected_population",),
    FIRMS: ("brightness", "frp", "satellite"),
    OPENAQ: ("parameter", "value", "unit"),
    EONET: ("title", "category"),
}

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}
_ADDED_WHEN_UNIFIED = ("h3_index_res7", "h3_index_res5", "extra", "_dbt_updated_at")


@cache
def hazard_id(feed: Feed) -> Column:
    """Concatenate the feed name and key columns with '_'; null if any key column is null."""
    parts = [F.lit(feed.name)]
    for name in feed.key:
        is_timestamp = feed.fields[name] == "timestamp_ntz"
        parts += [
            F.lit("_"),
            (
                format_compact_timestamp(F.col(name))
                if is_timestamp
                else F.col(name).cast("string")
            ),
        ]
    return F.concat(*parts)


@cache
def fallback_key(feed: Feed) -> Column:
    """Return the bronze key as JSON for rows without a hazard id, and null otherwise."""
    if feed.key == (feed.id_column,):
        return null_column(FALLBACK_KEY, "string")
    has_null_key = F.array_contains(F.array(*map(F.isnull, feed.key)), True)
    key = F.to_json(
        F.struct(*(F.col(name).cast("string").alias(name) for name in feed.key))
    )
    return F.when(has_null_key, key).alias(FALLBACK_KEY)


def _map_earthquake() -> dict:
    magnitude = F.col("magnitude")
    return {
        "hazard_type": "earthquake",
        "severity_level": severity.quake_level(magnitude),
        "severity_score": severity.quake_score(magnitude),
        "place_name": F.col("place"),
        "affected_radius_km": severity.quake_radius_km(magnitude, F.col("depth_km")),
        "alert_level": F.col("alert_level"),
        "status": F.col("status"),
        "_source_updated_at": F.col("updated_at"),
    }


def _map_disaster_alert() -> dict:
    return {
        "hazard_type": map_label(F.col("event_type"), ALERT_TYPES, "unknown"),
        "severity_level": F.lower("alert_level"),
        "severity_score": severity.alert_score(F.col("alert_level")),
        "country_iso3": F.col("country"),
        "place_name": F.col("event_name"),
        "alert_level": F.col("alert_level"),
    }


def _map_fire_detection() -> dict:
    return {
        "hazard_type": "wildfire",
        "severity_level": severity.fire_level(F.col("confidence"), F.col("frp")),
        "severity_score": severity.fire_score(F.col("frp")),
        "event_time": at_clock(F.col("acq_date"), F.col("acq_time")),
        "affected_radius_km": FIRE_RADIUS_KM,
        "alert_level": F.col("confidence"),
    }


def _map_air_reading() -> dict:
    return {
        "hazard_type": "air_quality",
        "severity_level": severity.air_level(F.col("parameter"), F.col("value")),
        "severity_score": severity.air_score(F.col("value")),
        "country_iso3": F.col("country"),
        "place_name": F.col("city"),
        "affected_radius_km": AIR_RADIUS_KM,
    }


def _map_natural_event() -> dict:
    return {
        "hazard_type": F.lower("category"),
        "severity_level": "medium",
        "severity_score": 50.0,
        "place_name": F.col("title"),
        "affected_radius_km": NATURAL_EVENT_RADIUS_KM,
        "status": F.col("status"),
    }


_FEED_MAPPERS = {
    USGS: _map_earthquake,
    GDACS: _map_disaster_alert,
    FIRMS: _map_fire_detection,
    OPENAQ: _map_air_reading,
    EONET: _map_natural_event,
}


@cache
def _conformed_columns(feed: Feed) -> list[Column]:
    defaults = {
        "hazard_id": hazard_id(feed),
        "source": feed.name,
        "event_time": F.col(feed.time),
        "event_date": F.col(feed.day),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "status": "active",
        "_source_updated_at": F.col("_ingested_at"),
    }
    values = defaults | _FEED_MAPPERS[feed]()

    def build_column(name: str) -> Column:
        if name in values:
            return F.lit(values[name]).alias(name)
        return null_column(name, EVENT_SCHEMA[name])

    return [
        *(
            build_column(name)
            for name in EVENT_SCHEMA
            if name not in _ADDED_WHEN_UNIFIED
        ),
        *(F.col(name).alias(f"extra_{name}") for name in EXTRA_COLUMNS[feed]),
    ]


@cache
def _build_extra_variant(feed: Feed) -> Column:
    """Build ``extra`` via JSON to omit null fields, which ``to_variant_object`` would keep."""
    as_json = F.to_json(F.struct(*EXTRA_COLUMNS[feed]), _IGNORE_NULLS_OPTIONS)
    return F.parse_json(as_json).alias("extra")


def conform(
    feed: Feed, bronze: DataFrame, carry: Sequence[Column | str] = ()
) -> DataFrame:
    """Map bronze rows to the common columns, followed by the ``extra_`` and ``carry`` columns.

    Common columns with no mapping for the feed are null.
    """
    return bronze.select(*_conformed_columns(feed), *carry)


def has_immutable_date() -> Column:
    """Check whether the feed's key includes the event time, so revisions can't change the date."""
    return F.col("source").isin(
        [feed.name for feed in _FEED_MAPPERS if feed.time in feed.key]
    )


def unify_events(
    bronze: PerFeed, as_of: datetime, carry: Sequence[str] = ()
) -> DataFrame:
    """Union the feeds into silver events, one per bronze row, with ``as_of`` as the update time.

    There is no cross-feed deduplication, so an earthquake reported by two feeds yields two events.
    """
    conformed = (
        conform(feed, df, [_build_extra_variant(feed), fallback_key(feed), *carry])
        for feed, df in bronze.items()
    )
    unified = index_cells(union_all(conformed)).withColumn(
        "_dbt_updated_at", utc(as_of)
    )
    return unified.select(*EVENT_SCHEMA, FALLBACK_KEY, *carry)


def with_extra_as_json(events: DataFrame) -> DataFrame:
    """Convert ``extra`` to JSON via a struct, which Spark serializes much faster than a variant."""
    fields = {
        name: feed.fields[name]
        for feed, names in EXTRA_COLUMNS.items()
        for name in names
    }
    extra_struct = F.col("extra").cast(f"struct<{to_ddl(fields)}>")
    return events.withColumn("extra", F.to_json(extra_struct, _IGNORE_NULLS_OPTIONS))

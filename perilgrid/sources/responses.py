"""Flatten saved feed responses into typed raw rows.

Each flattener takes a batch or streaming DataFrame of responses and filters it to its own feed.
No step requires a shuffle, and a malformed field never drops its record or response.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS, WEATHER_SOURCE
from perilgrid.functions.csv_text import csv_fields, split_csv_lines, build_csv_record
from perilgrid.functions.json_values import (
    get_array,
    parse_object,
    get_string,
    get_string_or_empty,
)
from perilgrid.functions.numbers import parse_number, parse_whole_number, plain_decimal
from perilgrid.functions.sphere import POSITION_COLUMNS
from perilgrid.functions.text import default_if_empty
from perilgrid.functions.times import from_epoch_millis, parse_iso_date
from perilgrid.sources.schemas import RAW, WEATHER_MEASURES, conform_to_schema
from perilgrid.sources.texts import Parser, with_typed_columns

# FIRMS reports errors in the response body: this message anywhere, or this word near the start.
FIRE_KEY_ERROR = "Invalid API key"
FIRE_ERROR_WORD, FIRE_ERROR_WITHIN = "invalid", 50

# Maps weather columns to their API field names, where the two differ.
_WEATHER_FIELDS = {"relative_humidity": "relative_humidity_2m"}


def _is_fire_error() -> Column:
    prefix = F.lower(F.substring("payload", 1, FIRE_ERROR_WITHIN))
    return F.col("payload").contains(FIRE_KEY_ERROR) | prefix.contains(FIRE_ERROR_WORD)


def with_verdict(responses: DataFrame) -> DataFrame:
    """Add a ``verdict`` column: ``empty``, ``feed_error``, ``unparsable`` or ``accepted``."""
    payload = F.col("payload")
    is_csv = F.col("source") == FIRMS.name
    verdict = (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(is_csv & _is_fire_error(), "feed_error")
        .when(~is_csv & parse_object(payload).isNull(), "unparsable")
        .otherwise("accepted")
    )
    return responses.withColumn("verdict", verdict)


def split_by_verdict(classified_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split responses into accepted and rejected DataFrames, keeping all columns."""
    is_accepted = F.col("verdict") == "accepted"
    return classified_df.filter(is_accepted), classified_df.filter(~is_accepted)


def _explode_json_records(responses: DataFrame, source: str, path: str) -> DataFrame:
    """Explode the JSON array at ``path`` into the variant column ``record``."""
    elements = F.posexplode(get_array(parse_object(F.col("payload")), path))
    source_df = responses.filter(F.col("source") == source)
    return source_df.select("*", elements.alias("_index", "record")).drop("payload")


def _to_raw_rows(
    records: DataFrame, source: str, string_cols: dict[str, Column], **parsers: Parser
) -> DataFrame:
    metadata_cols = {
        "record_no": F.col("_index") + 1,
        "raw_json": F.to_json("record"),
        "_ingested_at": F.col("fetched_at"),
    }
    return conform_to_schema(
        with_typed_columns(records, string_cols, RAW[source], **parsers).withColumns(
            metadata_cols
        ),
        RAW[source],
    )


def _field(path: str) -> Column:
    return get_string(F.col("record"), f"$.{path}")


def _field_or_blank(path: str) -> Column:
    return get_string_or_empty(F.col("record"), f"$.{path}")


def flatten_usgs(responses: DataFrame) -> DataFrame:
    """Return one row per earthquake feature, parsing timestamps from epoch milliseconds."""

    def parse_millis(text: Column) -> Column:
        return from_epoch_millis(parse_number(text))

    string_cols = {
        "event_id": _field("id"),
        "magnitude": _field("properties.mag"),
        "place": _field("properties.place"),
        "event_time": _field("properties.time"),
        "updated_at": _field("properties.updated"),
        "longitude": _field("geometry.coordinates[0]"),
        "latitude": _field("geometry.coordinates[1]"),
        "depth_km": _field("geometry.coordinates[2]"),
        "alert": _field("properties.alert"),
        "status": _field("properties.status"),
    }
    records = _explode_json_records(responses, USGS.name, "$.features")
    return _to_raw_rows(
        records,
        USGS.name,
        string_cols,
        event_time=parse_millis,
        updated_at=parse_millis,
    )


def flatten_gdacs(responses: DataFrame) -> DataFrame:
    """Return one row per disaster alert. ``event_time`` is its start, falling back to its end."""
    string_cols = {
        "event_id": _field("properties.eventid"),
        "event_type": _field("properties.eventtype"),
        "alert_level": _field("properties.alertlevel"),
        "event_name": _field("properties.eventname"),
        "event_time": default_if_empty(
            _field("properties.fromdate"), _field("properties.todate")
        ),
        "longitude": _field("geometry.coordinates[0]"),
        "latitude": _field("geometry.coordinates[1]"),
        "country": _field("properties.iso3"),
        "affected_population": default_if_empty(_field("properties.population"), "0"),
    }
    records = _explode_json_records(responses, GDACS.name, "$.features")
    parse_population = partial(parse_whole_number, cut_fraction=True)
    return _to_raw_rows(
        records, GDACS.name, string_cols, affected_population=parse_population
    )


def flatten_eonet(responses: DataFrame) -> DataFrame:
    """Return one row per natural event, with its first category and last listed position."""
    last_geometry = F.col("_last")
    string_cols = {
        "event_id": _field("id"),
        "title": _field_or_blank("title"),
        "category": _field_or_blank("categories[0].title"),
        "status": _field_or_blank("status"),
        "longitude": get_string(last_geometry, "$.coordinates[0]"),
        "latitude": get_string(last_geometry, "$.coordinates[1]"),
        "event_date": get_string(last_geometry, "$.date"),
    }
    geometries = get_array(F.col("record"), "$.geometry")
    records = _explode_json_records(responses, EONET.name, "$.events")
    return _to_raw_rows(
        records.withColumn("_last", F.try_element_at(geometries, F.lit(-1))),
        EONET.name,
        string_cols,
    )


def flatten_openaq(responses: DataFrame) -> DataFrame:
    """Return one row per air reading, with the request's country. Blank numbers default to 0."""
    string_cols = {
        "location_id": _field("location_id"),
        "city": _field_or_blank("city"),
        "parameter": _field_or_blank("parameter"),
        "value": default_if_empty(_field("value"), "0"),
        "unit": _field_or_blank("unit"),
        "reading_time": default_if_empty(_field("date.utc"), _field("date.local")),
        "latitude": default_if_empty(_field("coordinates.latitude"), "0"),
        "longitude": default_if_empty(_field("coordinates.longitude"), "0"),
    }
    return _to_raw_rows(
        _explode_json_records(responses, OPENAQ.name, "$.results"),
        OPENAQ.name,
        string_cols,
    )


def flatten_firms(responses: DataFrame) -> DataFrame:
    """Return one row per FIRMS CSV record, skipping error responses. Blank numbers default to 0.

    The feed has no IDs, so ``event_id`` is built from the detection's date, time and position.
    """

    def get_csv_field(name: str, default: str = "") -> Column:
        return default_if_empty(F.col("record")[name], default)

    lines, sep = F.col("_lines"), F.lit("_")
    records = (
        responses.filter((F.col("source") == FIRMS.name) & ~_is_fire_error())
        .select(
            "response_id",
            "source",
            "fetched_at",
            split_csv_lines(F.col("payload")).alias("_lines"),
        )
        .withColumn("_header", csv_fields(F.get(lines, 0)))
        .select(
            "*", F.posexplode(F.slice(lines, 2, F.size(lines))).alias("_index", "_line")
        )
        .withColumn(
            "record", build_csv_record(F.col("_header"), csv_fields(F.col("_line")))
        )
    )
    detections = with_typed_columns(
        records,
        {name: get_csv_field(name, "0") for name in POSITION_COLUMNS},
        FIRMS.fields,
    )
    lat, lon = (plain_decimal(F.col(name)) for name in POSITION_COLUMNS)
    string_cols = {
        "event_id": F.concat(
            get_csv_field("acq_date"),
            sep,
            get_csv_field("acq_time"),
            sep,
            lat,
            sep,
            lon,
        ),
        "brightness": get_csv_field("bright_ti4", "0"),
        "frp": get_csv_field("frp", "0"),
        "confidence": get_csv_field("confidence"),
        "acq_date": get_csv_field("acq_date"),
        "acq_time": get_csv_field("acq_time"),
        "satellite": get_csv_field("satellite"),
        "daynight": get_csv_field("daynight"),
    }
    return _to_raw_rows(detections, FIRMS.name, string_cols, acq_date=parse_iso_date)


def is_weather_request() -> Column:
    """Check that a row has a hazard ID and coordinates for a weather lookup. 0 is a valid value."""
    has_coordinates = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    return (F.col("hazard_id") != "") & has_coordinates


def flatten_weather(responses: DataFrame) -> DataFrame:
    """Return one observation per valid weather request with a non-empty JSON response."""
    string_cols = {
        name: _field(f"current.{_WEATHER_FIELDS.get(name, name)}")
        for name in WEATHER_MEASURES
    }
    valid_df = (
        responses.filter((F.col("source") == WEATHER_SOURCE) & is_weather_request())
        .withColumns(
            {
                "record": parse_object(F.col("payload")),
                "_ingested_at": F.col("fetched_at"),
            }
        )
        .filter(F.size(F.col("record").try_cast("map<string,variant>")) > 0)
    )
    return conform_to_schema(
        with_typed_columns(valid_df, string_cols, WEATHER_MEASURES), RAW[WEATHER_SOURCE]
    )


FLATTENERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    USGS.name: flatten_usgs,
    GDACS.name: flatten_gdacs,
    FIRMS.name: flatten_firms,
    OPENAQ.name: flatten_openaq,
    EONET.name: flatten_eonet,
    WEATHER_SOURCE: flatten_weather,
}

"""Parse manually uploaded files, whose rows land as untyped JSON strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import Feed, Schema
from perilgrid.functions.json_values import parse_object, get_string
from perilgrid.functions.sphere import POSITION_COLUMNS
from perilgrid.functions.text import map_label
from perilgrid.sources.landing import extract_typed, file_source
from perilgrid.sources.texts import with_typed_columns

_DESCRIPTION_SCHEMA: Schema = {
    "record_id": "string",
    "record_time": "timestamp_ntz",
    "measure": "double",
    "latitude": "double",
    "longitude": "double",
    "_ingested_at": "timestamp_ntz",
}

# Feed-specific field names for a record's ID, timestamp and measure.
_ID_FIELDS = {"openaq": "location_id"}
_TIME_FIELDS = {"firms": "acq_date", "openaq": "reading_time", "eonet": "event_date"}
_MEASURE_FIELDS = {
    "usgs": "magnitude",
    "gdacs": "affected_population",
    "firms": "frp",
    "openaq": "value",
}


def uploaded_rows(
    uploads: DataFrame, feed: Feed, new_fields: Schema | None = None
) -> DataFrame:
    """Return one feed's uploads in its landing table schema, with any ``new_fields`` appended."""
    feed_df = uploads.filter(F.col("raw_file_name").startswith(f"source={feed.name}/"))
    return extract_typed(feed_df, feed.fields | (new_fields or {}))


def describe_uploads(uploads: DataFrame) -> DataFrame:
    """Extract the ID, timestamp, measure and position of every uploaded row, across all feeds."""
    record = F.col("record")

    def get_feed_field(
        fields: dict[str, str], default_field: str | None = None
    ) -> Column:
        cols_by_source = {
            source: get_string(record, f"$.{name}") for source, name in fields.items()
        }
        return map_label(
            F.col("source"),
            cols_by_source,
            default_field and get_string(record, f"$.{default_field}"),
        )

    parsed_cols = {"source": file_source(), "record": parse_object(F.col("raw_value"))}
    string_cols = {
        "record_id": get_feed_field(_ID_FIELDS, "event_id"),
        "record_time": get_feed_field(_TIME_FIELDS, "event_time"),
        "measure": get_feed_field(_MEASURE_FIELDS),
        **{
            name: get_string(record, f"$.{name}")
            for name in (*POSITION_COLUMNS, "_ingested_at")
        },
    }
    return with_typed_columns(
        uploads.withColumns(parsed_cols), string_cols, _DESCRIPTION_SCHEMA
    ).select(
        "raw_file_name",
        "raw_row_number",
        "source",
        record.isNotNull().alias("is_object"),
        *string_cols,
    )

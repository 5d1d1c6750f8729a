"""Schemas, record keys and version ordering for the five hazard feeds."""

from dataclasses import dataclass, field

# Maps column names to Spark types, in table order.
Schema = dict[str, str]


@dataclass(frozen=True, eq=False)
class Feed:
    """Metadata for one feed, shared by all pipeline layers.

    Attributes:
        name: The value of the ``source`` column.
        table: The name of the feed's landing table.
        fields: The schema of a flattened record.
        key: The columns that identify a record; the first is its id.
        time: The event time column in bronze.
        day: The event date column in bronze, which determines the table's storage layout.
        revision: The feed's own version columns, which take precedence over the poll time.
        renames: A mapping from landing column names to their bronze names.
    """

    name: str
    table: str
    fields: Schema
    key: tuple[str, ...] = ("event_id",)
    time: str = "event_time"
    day: str = "event_date"
    revision: tuple[str, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        """The only key column required for a record to be valid."""
        return self.key[0]


USGS = Feed(
    name="usgs",
    table="usgs_earthquakes",
    fields={
        "event_id": "string",
        "source": "string",
        "magnitude": "double",
        "place": "string",
        "event_time": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "depth_km": "double",
        "alert": "string",
        "status": "string",
        "raw_json": "string",
        "_ingested_at": "timestamp_ntz",
    },
    revision=("updated_at",),
    renames={"alert": "alert_level"},
)

GDACS = Feed(
    name="gdacs",
    table="gdacs_alerts",
    fields={
        "event_id": "string",
        "source": "string",
        "event_type": "string",
        "alert_level": "string",
        "event_name": "string",
        "event_time": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "country": "string",
        "affected_population": "bigint",
        "raw_json": "string",
        "_ingested_at": "timestamp_ntz",
    },
)

FIRMS = Feed(
    name="firms",
    table="firms_fires",
    fields={
        "event_id": "string",
        "source": "string",
        "latitude": "double",
        "longitude": "double",
        "brightness": "double",
        "frp": "double",
        "confidence": "string",
        "acq_date": "date",
        "acq_time": "string",
        "satellite": "string",
        "daynight": "string",
        "raw_json": "string",
        "_ingested_at": "timestamp_ntz",
    },
    time="acq_date",
    day="acq_date",
)

OPENAQ = Feed(
    name="openaq",
    table="openaq_readings",
    fields={
        "location_id": "bigint",
        "source": "string",
        "city": "string",
        "country": "string",
        "parameter": "string",
        "value": "double",
        "unit": "string",
        "reading_time": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "raw_json": "string",
        "_ingested_at": "timestamp_ntz",
    },
    key=("location_id", "parameter", "reading_time"),
    time="reading_time",
    day="reading_date",
)

EONET = Feed(
    name="eonet",
    table="eonet_events",
    fields={
        "event_id": "string",
        "source": "string",
        "title": "string",
        "category": "string",
        "status": "string",
        "latitude": "double",
        "longitude": "double",
        "event_date": "timestamp_ntz",
        "raw_json": "string",
        "_ingested_at": "timestamp_ntz",
    },
    time="event_timestamp",
    renames={"event_date": "event_timestamp"},
)

FEEDS = (USGS, GDACS, FIRMS, OPENAQ, EONET)

# Sources that are stored like the feeds but contain no hazard events.
WEATHER_SOURCE = "openmeteo"
POPULATION_SOURCE = "worldpop"

"""Optional enrichment of silver events: country codes, weather and normalised labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import EONET, GDACS, OPENAQ, Feed
from perilgrid.functions.hexgrid import COARSE
from perilgrid.functions.numbers import nan_to_null
from perilgrid.functions.severity import is_severe
from perilgrid.functions.text import map_label
from perilgrid.operators.combine import join_lookup
from perilgrid.operators.versions import latest_per_key
from perilgrid.sources.responses import is_weather_request
from perilgrid.sources.schemas import WEATHER_MEASURES

# Severity level for each GDACS alert colour; any other colour maps to low.
COLOUR_LEVELS = {"red": "critical", "orange": "high"}

# Singular hazard type for each plural EONET category.
SINGULAR_TYPES = {
    "wildfires": "wildfire",
    "volcanoes": "volcano",
    "floods": "flood",
    "earthquakes": "earthquake",
}

# ISO alpha-2 to alpha-3 codes for the countries requested from OpenAQ.
ISO3_CODES = {
    "IN": "IND",
    "PK": "PAK",
    "BD": "BGD",
    "NP": "NPL",
    "LK": "LKA",
    "CN": "CHN",
}


def to_iso3_code(country: Column) -> Column:
    """Convert a known ISO alpha-2 code to alpha-3, leaving other values unchanged."""
    return map_label(country, ISO3_CODES, country)


def with_normalised_labels(silver: DataFrame) -> DataFrame:
    """Normalise feed-specific labels and flag the modified rows in ``changed``."""

    def replace_for_feed(feed: Feed, name: str, label: Column) -> Column:
        return F.when(F.col("source") == feed.name, label).otherwise(F.col(name))

    severity_level = F.col("severity_level")
    hazard_type = F.col("hazard_type")
    rules = {
        "severity_level": (GDACS, map_label(severity_level, COLOUR_LEVELS, "low")),
        "hazard_type": (EONET, map_label(hazard_type, SINGULAR_TYPES, hazard_type)),
        "country_iso3": (OPENAQ, to_iso3_code(F.col("country_iso3"))),
    }
    labels = {
        name: replace_for_feed(feed, name, label)
        for name, (feed, label) in rules.items()
    }
    return silver.withColumns(
        labels | {"changed": F.array(*labels) != F.array(*labels.values())}
    )


def with_country(events: DataFrame, cell_countries: DataFrame) -> DataFrame:
    """Fill null countries from the event's coarse cell and record provenance in ``country_from``.

    A border cell with several codes uses the smallest, so the join does not duplicate events.
    """
    lookup_df = cell_countries.groupBy(COARSE.id_column).agg(
        F.min("country_iso3").alias("_code")
    )
    provenance = (
        F.when(F.col("country_iso3").isNotNull(), "feed")
        .when(F.col("_code").isNotNull(), "grid")
        .otherwise("none")
    )
    updates = {
        "country_iso3": F.coalesce("country_iso3", "_code"),
        "country_from": provenance,
    }
    return (
        join_lookup(events, lookup_df, [COARSE.id_column])
        .withColumns(updates)
        .drop("_code")
    )


def weather_lookups(silver: DataFrame, observations: DataFrame) -> DataFrame:
    """Return severe events eligible for a weather lookup, with an ``already_fetched`` flag."""
    fetched_ids = observations.select(
        "hazard_id", F.lit(True).alias("_fetched")
    ).distinct()
    eligible_events = silver.filter(is_severe() & is_weather_request())
    return join_lookup(eligible_events, fetched_ids, ["hazard_id"]).select(
        "hazard_id",
        "severity_level",
        "latitude",
        "longitude",
        F.col("_fetched").isNotNull().alias("already_fetched"),
    )


def with_weather(events: DataFrame, observations: DataFrame) -> DataFrame:
    """Join each event to its latest weather observation.

    Ties on ``fetched_at`` are broken by the measure values, in column order.
    """
    double_columns = (
        name for name, spark_type in WEATHER_MEASURES.items() if spark_type == "double"
    )
    weather_columns = ["fetched_at", *WEATHER_MEASURES]
    cleaned_df = (
        observations.dropna(subset="hazard_id")
        .withColumns({name: nan_to_null(F.col(name)) for name in double_columns})
        .select("hazard_id", *weather_columns)
    )
    return join_lookup(
        events,
        latest_per_key(cleaned_df, ["hazard_id"], weather_columns),
        ["hazard_id"],
    )

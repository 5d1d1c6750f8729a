"""Explicit schemas for the data this library reads, used instead of schema inference."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.feeds import FEEDS, POPULATION_SOURCE, WEATHER_SOURCE, Schema

# Source file, row number and load time of a landed row.
LINEAGE: Schema = {
    "raw_file_name": "string",
    "raw_row_number": "bigint",
    "_loaded_at": "timestamp_ntz",
}

# Optional partition column for landing tables, holding the date of ``_loaded_at``.
LOAD_DATE = "_load_date"

# The saved response that a flattened record came from, and its position in that response.
ORIGIN: Schema = {"response_id": "bigint", "record_no": "int"}

RESPONSES: Schema = {
    "response_id": "bigint",
    "source": "string",
    "fetched_at": "timestamp_ntz",
    "country": "string",
    "hazard_id": "string",
    "latitude": "double",
    "longitude": "double",
    "payload": "string",
}

WEATHER_MEASURES: Schema = {
    "temperature_2m": "double",
    "relative_humidity": "double",
    "wind_speed_10m": "double",
    "wind_direction_10m": "double",
    "precipitation": "double",
    "weather_code": "int",
}

WEATHER: Schema = {
    "hazard_id": "string",
    "source": "string",
    "latitude": "double",
    "longitude": "double",
    **WEATHER_MEASURES,
    "fetched_at": "timestamp_ntz",
    "_ingested_at": "timestamp_ntz",
}

POPULATION: Schema = {"h3_index_res7": "string", "population": "double", "year": "int"}

LANDING: Schema = {
    "raw_file_name": "string",
    "raw_row_number": "bigint",
    "raw_value": "variant",
    "_loaded_at": "timestamp_ntz",
    LOAD_DATE: "date",
}

# Raw file schemas, keyed by source.
RAW: dict[str, Schema] = {
    **{feed.name: ORIGIN | feed.fields for feed in FEEDS},
    WEATHER_SOURCE: {"response_id": "bigint"} | WEATHER,
    POPULATION_SOURCE: POPULATION,
}

# Schemas of the tables in an input directory, keyed by table name.
INPUTS: dict[str, Schema] = {
    **{feed.table: feed.fields | LINEAGE for feed in FEEDS},
    "feed_responses": RESPONSES,
    "landing_uploads": LINEAGE | {"raw_value": "string"},
    "weather_observations": WEATHER,
    "poller_runs": {
        "run_id": "bigint",
        "source": "string",
        "status": "string",
        "run_time": "timestamp_ntz",
        "message": "string",
    },
    "population_cells": POPULATION,
    "population_pixels": {
        "latitude": "double",
        "longitude": "double",
        "population": "double",
        "year": "int",
    },
    "cell_countries": {"h3_index_res5": "string", "country_iso3": "string"},
}


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in schema.items())


def null_column(name: str, spark_type: str) -> Column:
    """Return a null column with the given name and type."""
    return F.expr(f"CAST(NULL AS {spark_type}) AS `{name}`")


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order, filling missing columns with null."""
    quoted_cols = {name: f"`{name}`" for name in df.columns}
    casts = (
        f"CAST({quoted_cols.get(name, 'NULL')} AS {spark_type}) AS `{name}`"
        for name, spark_type in schema.items()
    )
    return df.selectExpr(*casts)


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return conform_to_schema(spark.range(1).drop("id"), schema).limit(0)

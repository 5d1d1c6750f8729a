"""Factories for small synthetic inputs. Tests specify only the fields relevant to them."""

from datetime import date, datetime, timedelta
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS, Feed, Schema
from perilgrid.sources.schemas import INPUTS, to_ddl

BASE_TIME = datetime(2024, 1, 25, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_FIELDS = {
    USGS: {
        "event_id": "q",
        "magnitude": 5.0,
        "event_time": BASE_TIME,
        "updated_at": BASE_TIME,
        "depth_km": 10.0,
        "status": "automatic",
    },
    GDACS: {
        "event_id": "g",
        "event_type": "FL",
        "alert_level": "Green",
        "event_time": BASE_TIME,
    },
    FIRMS: {
        "event_id": "f",
        "brightness": 330.0,
        "frp": 8.0,
        "confidence": "nominal",
        "acq_date": date(2024, 1, 25),
        "acq_time": "1200",
    },
    OPENAQ: {
        "location_id": 1,
        "parameter": "pm25",
        "value": 20.0,
        "reading_time": BASE_TIME,
    },
    EONET: {
        "event_id": "e",
        "category": "Floods",
        "status": "open",
        "event_date": BASE_TIME,
    },
}

_id_counter = count(1)


def time_at(**offset: float) -> datetime:
    """Return ``BASE_TIME`` shifted by the given ``timedelta`` arguments."""
    return BASE_TIME + timedelta(**offset)


def make_record(feed: Feed, **fields) -> dict:
    """Build a raw record from valid defaults. Records built later win deduplication ties."""
    return {
        **_DEFAULT_FIELDS[feed],
        "source": feed.name,
        "latitude": 20.5,
        "longitude": 77.5,
        "_ingested_at": time_at(minutes=5),
        "raw_file_name": f"source={feed.name}/date=2024-01-25/test.parquet",
        "raw_row_number": next(_id_counter),
        "_loaded_at": time_at(minutes=6),
        **fields,
    }


def make_response(source: str, payload: str | None, **fields) -> dict:
    """Build a feed response record with a unique ``response_id``."""
    defaults = {
        "response_id": 10**6 + next(_id_counter),
        "source": source,
        "fetched_at": BASE_TIME,
    }
    return defaults | {"payload": payload} | fields


def create_arrow_table(schema: Schema, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from the rows, filling missing fields with null."""
    fields = [(name, _ARROW_TYPES[spark_type]) for name, spark_type in schema.items()]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def create_df(spark: SparkSession, schema: Schema | str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. The schema may be DDL: ``"a int, b string"``."""
    if isinstance(schema, str):
        schema = dict(column.split() for column in schema.split(","))
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(create_arrow_table(schema, records), to_ddl(schema))


def landed(spark: SparkSession, feed: Feed, *overrides: dict) -> DataFrame:
    """Create a feed's raw DataFrame with one row per dict of field overrides."""
    return create_df(
        spark, INPUTS[feed.table], [make_record(feed, **fields) for fields in overrides]
    )


def values(df: DataFrame, *columns) -> list:
    """Collect columns as sorted tuples with nulls last, or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]

"""Synthetic edge-case rows that are appended to the sample tables for testing."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS
from perilgrid.functions.hexgrid import FINE
from perilgrid.sources.schemas import INPUTS
from tests.rows import create_arrow_table, time_at, make_record, make_response

NAN = float("nan")

# This local time doesn't exist in America/New_York, the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)

EARLY = {"_ingested_at": time_at(days=-20), "_loaded_at": time_at(days=-20)}
LATE = {"_ingested_at": time_at(days=4), "_loaded_at": time_at(days=5)}
EAST_OF_180 = {"latitude": 0.01, "longitude": -179.995}
WEST_OF_180 = {"latitude": 0.01, "longitude": 179.975}
BAD_POSITIONS = [(NAN, 0.0), (90.1, None), (None, -181.0), (91.0, 181.0)]


def _quakes() -> list[dict]:
    overrides = [
        {"event_id": "", "magnitude": 7.0, "depth_km": 69.9},
        {"event_id": "deep", "magnitude": 6.0, "depth_km": 300.0, "event_time": None},
        {"event_id": "nan", "magnitude": NAN, "depth_km": NAN},
        {"event_id": "negative", "magnitude": -1.0, "event_time": time_at(days=7)},
        {
            "event_id": "too-late",
            "magnitude": -1.0,
            "event_time": time_at(days=7, microseconds=1),
        },
        {"event_id": "wrap", "magnitude": 6.5, **WEST_OF_180},
        {
            "event_id": "wrap-after",
            "magnitude": 4.5,
            "event_time": time_at(seconds=60),
            **EAST_OF_180,
        },
        {"event_id": "pole", "magnitude": 6.2, "latitude": 90.0, "longitude": 10.0},
        {
            "event_id": "over-pole",
            "event_time": time_at(hours=1),
            "latitude": 89.8,
            "longitude": -170.0,
        },
        {
            "event_id": "moved",
            "magnitude": 6.1,
            "event_time": datetime(2023, 6, 1),
            **EARLY,
        },
        {"event_id": "moved", "magnitude": 6.3, "updated_at": time_at(days=3), **LATE},
        {
            "event_id": "calmed",
            "magnitude": 7.2,
            "event_time": datetime(2023, 6, 2),
            **EARLY,
        },
        {"event_id": "calmed", "magnitude": 3.0, "updated_at": time_at(days=3), **LATE},
        {"event_id": "stale", "magnitude": 6.4, "updated_at": time_at(days=1), **EARLY},
        {"event_id": "stale", "magnitude": 2.0, **LATE},
        {"event_id": "stale", "magnitude": 1.0, "updated_at": None, **LATE},
        {"event_id": "stale", "updated_at": time_at(days=2), "latitude": 900.0, **LATE},
        {
            "event_id": "old",
            "event_time": datetime(1960, 5, 22),
            "updated_at": DST_GAP_TIME,
        },
        *({"latitude": lat, "longitude": lon} for lat, lon in BAD_POSITIONS),
    ]
    return [make_record(USGS, **fields) for fields in overrides]


def _alerts() -> list[dict]:
    alert_levels = ["Green", "Red", "RED", "Orange", "Orange", None, "Green"]
    overrides = [
        {
            "event_id": "None",
            "event_type": "EQ",
            "event_time": time_at(seconds=30),
            **EAST_OF_180,
        },
        {
            "event_id": "edge",
            "event_type": "EQ",
            "event_time": time_at(seconds=120),
            **EAST_OF_180,
        },
        {"event_id": "untimed", "event_type": "EQ", "event_time": None},
        {"event_id": "storm", "event_type": "TC", **WEST_OF_180, **EARLY},
        {"event_id": "storm", "event_type": "TC", **EAST_OF_180},
        {"event_id": "worded", "alert_level": "High", "country": ""},
        *(
            {
                "event_type": None,
                "alert_level": level,
                "_ingested_at": time_at(minutes=40 * poll),
            }
            for poll, level in enumerate(alert_levels)
        ),
    ]
    return [make_record(GDACS, **fields) for fields in overrides]


def _fire_detections() -> list[dict]:
    acq_times = [
        "",
        "5",
        "0005",
        "2359",
        "2400",
        "1260",
        "12345",
        " 5",
        "5\n",
        "n/a",
        None,
    ]
    overrides = [
        *(
            {"event_id": f"clock-{n}", "acq_time": text}
            for n, text in enumerate(acq_times)
        ),
        *(
            {"event_id": f"flare-{day}", "acq_date": date(2024, 1, day)}
            for day in range(10, 24)
        ),
        {"event_id": "west", "confidence": "high", "frp": 100.0, **WEST_OF_180},
        {"event_id": "east", "confidence": "high", "frp": 100.5, **EAST_OF_180},
        {
            "event_id": "day-old",
            "frp": NAN,
            "acq_date": date(2024, 1, 24),
            **EAST_OF_180,
        },
        {
            "event_id": "later",
            "confidence": "h",
            "acq_date": date(2024, 1, 27),
            **EAST_OF_180,
        },
        {
            "event_id": "nowhere",
            "confidence": "high",
            "latitude": 0.0,
            "longitude": 0.0,
        },
        {"event_id": "undated", "confidence": "high", "frp": NAN, "acq_date": None},
        {"event_id": "spring", "acq_date": DST_GAP_TIME.date(), "acq_time": "230"},
    ]
    return [make_record(FIRMS, **fields) for fields in overrides]


def _air_quality_readings() -> list[dict]:
    series = {
        -24: 151.0,
        -2: 250.0,
        0: 250.0,
        1: 150.0,
        2: 250.5,
        4.5: 900.0,
        24: 50.0,
        48: 0.0,
    }
    overrides = [
        *(
            {"reading_time": time_at(hours=h), "value": v, **WEST_OF_180}
            for h, v in series.items()
        ),
        {"location_id": 2, "value": 200.0, **WEST_OF_180},
        {"location_id": 3, "value": 200.0, "reading_time": None, **EARLY},
        {"location_id": 3, "value": 300.0, "reading_time": None, **LATE},
        {"location_id": 4, "value": 300.0, "reading_time": None, **LATE},
        {"location_id": 4, "parameter": None, **EARLY},
        {"location_id": 4, "parameter": None, "value": NAN, **LATE},
        {"location_id": 4, "parameter": "", "country": ""},
        {"location_id": 5, "value": 160.0, "reading_time": DST_GAP_TIME},
        {
            "location_id": 5,
            "value": 170.0,
            "reading_time": DST_GAP_TIME.replace(hour=1),
        },
        {
            "location_id": 5,
            "value": -999.0,
            "reading_time": DST_GAP_TIME.replace(hour=3),
        },
        {"location_id": 6, "value": 400.0, "latitude": 0.0, "longitude": 0.0},
    ]
    return [make_record(OPENAQ, **fields) for fields in overrides]


def _natural_events() -> list[dict]:
    categories = ["", None, "Éboulements", "WILDFIRES", "a/b=c"]
    return [
        make_record(EONET, event_id=f"kind-{n}", category=c)
        for n, c in enumerate(categories)
    ]


def _population_cells() -> list[dict]:
    def encode_cell_id(q: int, r: int) -> str:
        return str(7 * 2**48 + (r + 2**23) * 2**24 + q)

    antimeridian_ids = [
        encode_cell_id(q % FINE.columns, r) for q in range(-3, 3) for r in range(2)
    ]
    polar_ids = [
        encode_cell_id(q, r) for q in (5755, 12000) for r in (3479, 3480, 3481)
    ]
    malformed_ids = [
        f"0{encode_cell_id(0, 0)}",
        f"{encode_cell_id(0, 0)}\n",
        f" {encode_cell_id(0, 0)}",
        encode_cell_id(FINE.columns, 0),
        "9" * 19,
    ]
    rows = [
        (cell_id, 1500.0, 2020)
        for cell_id in (*antimeridian_ids, *polar_ids, *malformed_ids)
    ]
    rows += [
        (encode_cell_id(0, 0), NAN, 2020),
        (encode_cell_id(0, 0), 0.25, None),
        (encode_cell_id(0, 2), None, 2020),
    ]
    return [dict(zip(INPUTS["population_cells"], row)) for row in rows]


def _ingestion_runs() -> list[dict]:
    runs = [
        (0, "ERROR"),
        (0, "OK"),
        (15, "ERROR"),
        (16, "SKIPPED"),
        (200, "ERROR"),
        (201, "error"),
    ]
    return [
        {
            "run_id": -n,
            "source": "extra",
            "status": status,
            "run_time": time_at(minutes=minute),
        }
        for n, (minute, status) in enumerate(runs, start=1)
    ]


def _weather_observations() -> list[dict]:
    base = {
        "hazard_id": "usgs_wrap",
        "source": "openmeteo",
        "latitude": 0.0,
        "longitude": 0.0,
    }
    base |= {"fetched_at": time_at(), "_ingested_at": time_at()}
    windy = {"relative_humidity": 20.0, "wind_speed_10m": 36.0}
    return [
        base | {"temperature_2m": NAN, "weather_code": 9},
        base | {"temperature_2m": -5.0},
        base | windy | {"hazard_id": "firms_east", "temperature_2m": 30.0},
        base | windy | {"hazard_id": "firms_west", "temperature_2m": -243.5},
    ]


def _responses() -> list[dict]:
    quake_template = (
        '{"features": [{"id": "tie", "geometry": {"coordinates": [179.975, 0.01]},'
        ' "properties": {"mag": %s, "time": 1706184000000}}]}'
    )
    return [
        make_response("usgs", quake_template % 6.5, response_id=99_999),
        make_response("usgs", quake_template % 7.5, response_id=100_000),
        make_response("usgs", quake_template % 9 + " trailing"),
        make_response("firms", " "),
    ]


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> None:
    """Write each sample table with edge-case rows appended, duplicating them where allowed."""
    pixels = [
        (90.0, 180.0, 1.5, None),
        (10.0, -180.0, 2.0, 2022),
        (10.0, 180.0, NAN, 2022),
    ]
    edge_case_rows = {
        USGS.table: _quakes() * 2,
        GDACS.table: _alerts() * 2,
        FIRMS.table: _fire_detections() * 2,
        OPENAQ.table: _air_quality_readings() * 2,
        EONET.table: _natural_events() * 2,
        "population_cells": _population_cells(),
        "population_pixels": [
            dict(zip(INPUTS["population_pixels"], row)) for row in pixels
        ],
        "poller_runs": _ingestion_runs() * 2,
        "weather_observations": _weather_observations() * 2,
        "feed_responses": _responses(),
    }
    for name, schema in INPUTS.items():
        edge_cases = create_arrow_table(schema, edge_case_rows.get(name, []))
        sample = pq.read_table(
            f"{sample_dir}/{name}.parquet", columns=list(schema)
        ).cast(edge_cases.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )

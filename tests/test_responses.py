"""Tests for flattening API responses. All payloads, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime

from perilgrid.sources import responses
from perilgrid.sources.schemas import RESPONSES
from tests.rows import BASE_TIME, create_df, make_response, values


def flatten_payloads(spark, source: str, *payloads, **request_params):
    bodies = [
        payload if isinstance(payload, str | None) else json.dumps(payload)
        for payload in payloads
    ]
    responses_df = create_df(
        spark,
        RESPONSES,
        [make_response(source, body, **request_params) for body in bodies],
    )
    return responses.FLATTENERS[source](responses_df)


def test_usgs_invalid_field_becomes_null_without_dropping_record(spark):
    features = [
        {
            "id": "q1",
            "geometry": {"coordinates": [77.5, "20.5", 10]},
            "properties": {"mag": "7"},
        },
        {
            "id": 2,
            "geometry": {"coordinates": [1.5]},
            "properties": {"mag": True, "time": 0},
        },
        None,
    ]
    df = flatten_payloads(
        spark, "usgs", {"features": features}, {"features": {}}, "<html>", None
    )
    actual = values(
        df, "record_no", "event_id", "magnitude", "latitude", "longitude", "event_time"
    )
    assert actual == [
        (1, "q1", 7.0, 20.5, 77.5, None),
        (2, "2", None, None, 1.5, None),
        (3, None, None, None, None, None),
    ]
    assert [
        json.loads(raw_json) for _, raw_json in values(df, "record_no", "raw_json")
    ] == features
    assert set(values(df, "source", "_ingested_at")) == {("usgs", BASE_TIME)}


def test_gdacs_falls_back_to_end_date_only_when_start_date_is_missing(spark):
    cases = [("", None), ("soon", "12.9"), ("2024-01-27", "many")]
    features = [
        {
            "properties": {
                "fromdate": start_date,
                "todate": "2024-01-28T06:00:00Z",
                "population": population,
            }
        }
        for start_date, population in cases
    ]
    df = flatten_payloads(spark, "gdacs", {"features": features})
    assert values(df, "record_no", "event_time", "affected_population") == [
        (1, datetime(2024, 1, 28, 6), 0),
        (2, None, 12),
        (3, datetime(2024, 1, 27), None),
    ]


def test_eonet_uses_last_geometry_entry(spark):
    geometries = [
        {"date": "2024-01-28T00:00:00Z", "coordinates": [77.1, 20.1]},
        {"date": "2024-01-27T00:00:00Z", "coordinates": [77.2, 20.2]},
    ]
    events = [
        {
            "title": None,
            "categories": [{"title": "Wildfires"}, {"title": "x"}],
            "geometry": geometries,
        },
        {"categories": [], "geometry": [{"coordinates": [[[1, 2], [3, 4]]]}]},
    ]
    df = flatten_payloads(spark, "eonet", {"events": events})
    assert values(df, "record_no", "title", "category", "latitude", "event_date") == [
        (1, None, "Wildfires", 20.2, datetime(2024, 1, 27)),
        (2, "", "", None, None),
    ]


def test_openaq_parses_blank_numbers_as_zero_and_invalid_numbers_as_null(spark):
    results = [
        {
            "location_id": "7",
            "value": "",
            "date": {"local": "2024-01-28T05:30:00+05:30"},
        },
        {
            "value": "NaN",
            "coordinates": {"latitude": 21.5},
            "date": {"utc": "x", "local": "2024-01-28"},
        },
    ]
    df = flatten_payloads(spark, "openaq", {"results": results}, country="IN")
    assert values(
        df, "location_id", "country", "value", "latitude", "reading_time"
    ) == [
        (7, "IN", 0.0, 0.0, datetime(2024, 1, 28)),
        (None, "IN", None, 21.5, None),
    ]


def test_firms_resolves_csv_columns_by_header_name(spark):
    df = flatten_payloads(
        spark,
        "firms",
        "frp,acq_time,longitude,satellite,latitude,acq_date\r\n\r\n"
        '120.5,45,77,"N,1",20.250,2024-01-28\r\n',
        "latitude,longitude,frp,acq_date\n0.0005,,nan,2024-1-2\nnorth,3",
        "Error: INVALID area\n1,2",
    )
    assert values(df, "event_id", "record_no", "frp", "satellite", "acq_date") == [
        ("2024-01-28_45_20.25_77.0", 1, 120.5, "N,1", date(2024, 1, 28)),
        ("2024-1-2__0.0005_0.0", 1, None, "", None),
        (None, 2, 0.0, "", None),
    ]


def test_openmeteo_requires_valid_request_and_nonempty_payload(spark):
    request_params = {"hazard_id": "usgs_q", "latitude": 0.0, "longitude": 0.0}
    payload = {"current": {"relative_humidity_2m": "40", "weather_code": 3}}
    df = flatten_payloads(
        spark, "openmeteo", payload, {"error": True}, {}, "", **request_params
    )
    assert values(df, "relative_humidity", "weather_code") == [(40.0, 3), (None, None)]
    for invalid_params in ({"hazard_id": ""}, {"latitude": None}):
        assert flatten_payloads(
            spark, "openmeteo", payload, **request_params | invalid_params
        ).isEmpty()


def test_generic_error_keyword_must_fit_within_payload_prefix(spark):
    bodies = [
        "x" * 43 + "INVALID",
        "x" * 44 + "invalid",
        "x" * 99 + "Invalid API key",
        "",
    ]
    classified_df = responses.with_verdict(
        create_df(spark, RESPONSES, [make_response("firms", b) for b in bodies])
    )
    verdicts = [
        verdict for _, verdict in values(classified_df, "response_id", "verdict")
    ]
    assert verdicts == ["feed_error", "accepted", "feed_error", "empty"]
    accepted_df, rejected_df = responses.split_by_verdict(classified_df)
    assert (values(accepted_df, "payload"), rejected_df.count()) == ([bodies[1]], 3)

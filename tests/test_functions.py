"""Test column functions on boundary values and malformed input."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from perilgrid.functions import severity, times
from perilgrid.functions.csv_text import csv_fields, split_csv_lines
from perilgrid.functions.json_values import parse_object
from perilgrid.functions.numbers import parse_number, parse_whole_number, plain_decimal
from tests.rows import create_df


def assert_column_function(spark, function, arg_types: str, cases: dict) -> None:
    """Assert that a column function maps each input in ``cases`` to its expected value."""
    schema = {f"arg{n}": spark_type for n, spark_type in enumerate(arg_types.split())}
    arguments = [case if isinstance(case, tuple) else (case,) for case in cases]
    results = (
        create_df(spark, schema, arguments)
        .select(function(*map(F.col, schema)))
        .collect()
    )
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_parse_iso_time_normalizes_to_utc(spark):
    cases = {
        "2024-01-28": datetime(2024, 1, 28),
        "2024-01-28T06:00:00Z": datetime(2024, 1, 28, 6),
        "2024-01-28 06:00:00.25": datetime(2024, 1, 28, 6, 0, 0, 250_000),
        "2024-01-28T05:30:00+05:30": datetime(2024, 1, 28),
        "2024-01-28T05:30-0330": datetime(2024, 1, 28, 9),
        "2024-01-28T00:00:00-00:30": datetime(2024, 1, 28, 0, 30),
        "2024-01-28T01:00:00+02": datetime(2024, 1, 27, 23),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "2024",
        "2024-01",
        "28/01/2024",
        "2024-02-30",
        "2024-01-28T25:00:00",
        "2024-01-28Z",
    ]
    invalid += ["2024-01-28T06:00:00 UTC", "2024-01-28\n", "today", "", None]
    assert_column_function(
        spark, times.parse_iso_time, "string", cases | dict.fromkeys(invalid)
    )


def test_converts_epoch_milliseconds_to_timestamp(spark):
    cases = {
        1706400000123.0: datetime(2024, 1, 28, 0, 0, 0, 123_000),
        -1000.0: datetime(1969, 12, 31, 23, 59, 59),
    }
    assert_column_function(
        spark,
        times.from_epoch_millis,
        "double",
        cases | dict.fromkeys([0.0, 1e30, None]),
    )


def test_hhmm_time_is_zero_padded_and_validated(spark):
    day = date(2024, 1, 28)
    cases = {
        (day, ""): datetime(2024, 1, 28),
        (day, "5"): datetime(2024, 1, 28, 0, 5),
        (day, "2359"): datetime(2024, 1, 28, 23, 59),
        (None, "1200"): None,
    }
    invalid = [(day, text) for text in ("2400", "1260", "01200", "-5", "n/a", None)]
    assert_column_function(
        spark, times.at_clock, "date string", cases | dict.fromkeys(invalid)
    )


def test_slot_index_floors_pre_epoch_timestamps(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999_999): -1,
        datetime(1970, 1, 1, 0, 59, 59): 0,
    }
    assert_column_function(
        spark, lambda time: times.slot_index(time, times.HOUR), "timestamp_ntz", cases
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {"5": 5.0, " -1.5e2 ": -150.0, ".5": 0.5, "7.": 7.0}
    invalid = ["NaN", "inf", "1e999", "1.5d", "0x1p3", "12,5", "true", "", None]
    assert_column_function(
        spark, parse_number, "string", cases | dict.fromkeys(invalid)
    )


def test_parse_whole_number_preserves_precision(spark):
    cases = {
        "9007199254740993": 2**53 + 1,
        "12.0": 12,
        "1e3": 1000,
        "9" * 19: None,
        "1e99": None,
    }
    assert_column_function(spark, parse_whole_number, "string", cases | {"-12.7": None})
    assert_column_function(
        spark,
        lambda text: parse_whole_number(text, True),
        "string",
        cases | {"-12.7": -12},
    )


def test_formats_decimals_without_scientific_notation(spark):
    cases = {
        20.25: "20.25",
        21.0: "21.0",
        0.0001: "0.0001",
        -0.00001205: "-0.00001205",
        1e7: "10000000.0",
        -12345678.5: "-12345678.5",
        None: None,
    }
    assert_column_function(spark, plain_decimal, "double", cases)


def test_parse_object_requires_single_complete_json_object(spark):
    cases = {' {"a": 1}\n': '{"a":1}', "{}": "{}", '{"a": 1, "a": 2}': '{"a":2}'}
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        "{}{}",
        "{},{}",
        "[]",
        "null",
        "{'a': 1}",
        "",
        None,
    ]
    assert_column_function(
        spark,
        lambda text: F.to_json(parse_object(text)),
        "string",
        cases | dict.fromkeys(invalid),
    )


def test_csv_quoting_and_line_endings(spark):
    long_field = "x" * 200_000
    cases = {
        "a,b\r\n\r\n1,\r\n,2": [["a", "b"], ["1", ""], ["", "2"]],
        '"a,b","say ""hi""",""\n': [["a,b", 'say "hi"', ""]],
        '"two\nlines",5"\nnext': [["two\nlines", '5"'], ["next"]],
        f'"{long_field}",{long_field}': [[long_field, long_field]],
        "\n\n": [],
    }
    assert_column_function(
        spark,
        lambda text: F.transform(split_csv_lines(text), csv_fields),
        "string",
        cases,
    )


def test_quake_thresholds(spark):
    levels = {
        7.0: "critical",
        6.99: "high",
        6.0: "high",
        4.5: "medium",
        4.49: "low",
        None: "low",
    }
    assert_column_function(spark, severity.quake_level, "double", levels)
    scores = {7.0: 100.0, 6.0: pytest.approx(85.8), -1.0: -14.3, None: None}
    assert_column_function(spark, severity.quake_score, "double", scores)
    radii = {
        (7.0, 69.9): 105.0,
        (6.0, 70.0): 48.0,
        (4.5, 300.0): 13.5,
        (4.5, None): 13.5,
    }
    assert_column_function(
        spark, severity.quake_radius_km, "double double", radii | {(None, 5.0): None}
    )


def test_fire_air_and_alert_thresholds(spark):
    fire_levels = {
        ("high", 100.0): "high",
        ("high", 100.1): "critical",
        ("high", None): "high",
    }
    assert_column_function(
        spark, severity.fire_level, "string double", fire_levels | {("h", 500.0): "low"}
    )
    pm25_levels = {
        50.0: "low",
        150.0: "medium",
        250.0: "high",
        250.1: "critical",
        None: "low",
    }
    air_levels = {("pm25", value): level for value, level in pm25_levels.items()}
    assert_column_function(
        spark,
        severity.air_level,
        "string double",
        air_levels | {("pm10", 600.0): "low"},
    )
    assert_column_function(
        spark, severity.alert_score, "string", {"Red": 90.0, "RED": 5.0, None: 5.0}
    )

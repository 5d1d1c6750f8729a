"""Tests for data quality checks, reconciliation and scope filters using injected bad data."""

from datetime import timedelta

import pytest

from perilgrid.feeds import FIRMS, USGS
from perilgrid.plans import quality, run_log, scope
from perilgrid.plans.bronze import latest_versions
from perilgrid.plans.silver import unify_events
from perilgrid.sources.schemas import INPUTS
from tests.rows import BASE_TIME, time_at, create_df, landed, values

EVENTS_SCHEMA = (
    "hazard_id string, source string, event_date date, severity_level string,"
    " latitude double, longitude double"
)


def test_checks_count_and_list_same_injected_violations(spark):
    quakes_df = landed(
        spark,
        USGS,
        *({"magnitude": magnitude} for magnitude in (-2.0, 10.0, 10.1, None))
    )
    events = [
        ("twice", "usgs", BASE_TIME.date(), "low", 90.0, -180.0),
        ("twice", "usgs", BASE_TIME.date(), "red", 90.5, 0.0),
        (None, "usgs", None, None, None, 181.0),
        (None, "usgs", BASE_TIME.date(), "high", None, None),
    ]
    silver_df = create_df(spark, EVENTS_SCHEMA, events)
    expected = {
        "coordinates_valid": 2,
        "event_date_not_null": 1,
        "hazard_id_not_null": 2,
        "hazard_id_unique": 1,
        "latitude_range": 1,
        "longitude_range": 1,
        "magnitude_range": 1,
        "severity_level_accepted": 1,
    }
    failure_counts = dict(
        values(
            quality.run_checks(quakes_df, silver_df, BASE_TIME),
            "check_name",
            "failures",
        )
    )
    assert failure_counts == expected
    violations_df = quality.find_violations(quakes_df, silver_df)
    assert (
        dict(values(violations_df.groupBy("check_name").count(), "check_name", "count"))
        == expected
    )
    assert values(violations_df.dropna(subset="bad_number"), "bad_number") == [
        10.1,
        90.5,
        181.0,
    ]


def test_empty_tables_pass_and_results_append_to_audit_table(spark, lake):
    for day in range(2):
        lake.audit.append(
            quality.run_checks(
                landed(spark, USGS),
                create_df(spark, EVENTS_SCHEMA, []),
                time_at(days=day),
            )
        )
    assert (
        values(lake.audit.read(), "rows_checked", "failures", "passed")
        == [(0, 0, True)] * 16
    )


def test_reconciliation_detects_missing_row(spark):
    landed_dfs = {
        USGS: landed(spark, USGS, {}, {}, {"event_id": "lost"}, {"latitude": None})
    }
    bronze_dfs = {USGS: latest_versions(USGS, landed_dfs[USGS])}
    silver_df = unify_events(bronze_dfs, BASE_TIME).filter("hazard_id <> 'usgs_lost'")
    assert tuple(quality.reconcile(landed_dfs, bronze_dfs, silver_df).first()) == (
        "usgs",
        4,
        1,
        1,
        2,
        1,
        False,
    )


def test_failure_exactly_one_hour_old_does_not_trigger_alert(spark):
    runs_df = create_df(
        spark,
        INPUTS["poller_runs"],
        [(1, "usgs", "ERROR", time_at(hours=-1)), (2, "usgs", "ERROR", BASE_TIME)],
    )
    assert values(run_log.find_recent_failures(runs_df, BASE_TIME), "run_id") == [2]
    with pytest.raises(ValueError):
        run_log.alert_history(runs_df, interval=timedelta(minutes=7))


def test_bounding_box_can_cross_antimeridian(spark):
    fires_df = landed(
        spark,
        FIRMS,
        *({"longitude": lon} for lon in (169.0, 170.0, -170.0, 0.0, float("nan")))
    )
    longitudes = values(
        scope.filter_in_scope(fires_df, scope.Scope(box=(170, 0, -170, 30))),
        "longitude",
    )
    assert longitudes == [-170.0, 170.0]

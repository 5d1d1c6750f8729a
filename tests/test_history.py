"""Tests for polling gap detection and storm tracks."""

from datetime import timedelta

from perilgrid.analytics.history import build_storm_tracks
from perilgrid.feeds import EONET, GDACS
from perilgrid.plans.run_log import find_polling_gaps
from tests.rows import BASE_TIME, time_at, create_df, landed, values


def test_reports_closed_gaps_open_gaps_and_pollers_without_runs(spark):
    hours_by_source = {
        "dead": (-9 * 24,),
        "recovered": (-5, -1, 0),
        "healthy": (-2, -1, 0, 7),
    }
    runs = [
        (source, time_at(hours=hour))
        for source, hours in hours_by_source.items()
        for hour in hours
    ]
    poll_intervals = dict.fromkeys([*hours_by_source, "unborn"], timedelta(hours=1))
    gaps_df = find_polling_gaps(
        create_df(spark, "source string, run_time timestamp_ntz", runs),
        BASE_TIME,
        poll_intervals,
    )
    assert values(gaps_df, *gaps_df.columns) == [
        ("dead", time_at(days=-9), None, 9 * 24 - 1),
        ("recovered", time_at(hours=-5), time_at(hours=-1), 3),
        ("unborn", None, None, None),
    ]


def test_storm_tracks_exclude_placeholder_ids(spark):
    track_points = (
        {
            "event_id": event_id,
            "event_type": "TC",
            "longitude": 10.0 * n,
            "_ingested_at": time_at(hours=n),
        }
        for event_id in ("", "None", "1001")
        for n in range(2)
    )
    tracks_df = build_storm_tracks(
        landed(spark, GDACS, *track_points), landed(spark, EONET)
    )
    assert values(tracks_df, "hazard_id", "fixes") == [("gdacs_1001", 2)]

"""Tests that record linkage groups records by incident without merging distinct incidents."""

from pyspark.sql import functions as F

from perilgrid.analytics import incidents
from perilgrid.feeds import EONET, FEEDS, FIRMS, GDACS, OPENAQ, USGS
from perilgrid.jobs.sql import statement
from perilgrid.scratch import materialize
from tests.rows import BASE_TIME, time_at, landed, values


def test_groups_records_from_multiple_feeds_into_incidents(spark):
    def make_storm_record(hours: int, longitude: float) -> dict:
        return {
            "event_id": "storm",
            "event_type": "TC",
            "longitude": longitude,
            "_ingested_at": time_at(hours=hours),
        }

    records_by_feed = {
        USGS: [
            {"event_id": "main"},
            {"event_id": "after", "event_time": time_at(seconds=50)},
        ],
        GDACS: [
            {
                "event_id": "quake",
                "event_type": "EQ",
                "event_time": time_at(seconds=5),
                "latitude": 20.6,
            },
            {
                "event_id": "fire",
                "event_type": "WF",
                "alert_level": "Red",
                "event_name": "Ridge fire",
            },
            {"event_id": "north-flood", "latitude": 20.7},
            {"event_id": "south-flood", "latitude": 20.2},
            make_storm_record(0, 179.8),
            make_storm_record(48, -170.0),
        ],
        EONET: [
            {"event_id": "flood"},
            {
                "event_id": "old-flood",
                "event_date": time_at(days=-30),
                "_ingested_at": time_at(days=-30),
            },
            {"event_id": "storm", "category": "Severe Storms", "longitude": -179.8},
            {"event_id": "volcano", "category": "Volcanoes"},
            {"event_id": "unnamed", "category": None, "event_date": None},
        ],
        FIRMS: [
            *(
                {"event_id": f"front{n}", "longitude": 77.5 + n * 0.02}
                for n in range(10)
            ),
            {"event_id": "far", "longitude": 80.0},
            {"event_id": "undated", "acq_date": None},
        ],
        OPENAQ: [
            {"value": value, "reading_time": time_at(hours=n)}
            for n, value in enumerate((200.0, 300.0, 10.0))
        ],
    }
    members_df = materialize(
        incidents.assign_incident_ids(
            {
                feed: landed(spark, feed, *records)
                for feed, records in records_by_feed.items()
            }
        )
    )
    grouped_df = members_df.groupBy("incident_id").agg(
        F.collect_set("hazard_id").alias("ids")
    )
    linked_ids = {
        incident_id: set(ids) - {incident_id}
        for incident_id, ids in values(grouped_df, "incident_id", "ids")
    }
    singleton_ids = [
        "usgs_after",
        "gdacs_south-flood",
        "eonet_old-flood",
        "eonet_volcano",
        "eonet_unnamed",
    ]
    assert linked_ids == {
        "usgs_main": {"gdacs_quake"},
        "gdacs_fire": {f"firms_front{n}" for n in range(10)},
        "gdacs_north-flood": {"eonet_flood"},
        "gdacs_storm": {"eonet_storm"},
        "openaq_1_pm25_20240125120000": {"openaq_1_pm25_20240125130000"},
        **dict.fromkeys([*singleton_ids, "firms_far", "firms_undated"], set()),
    }

    fire_df = incidents.aggregate_incidents(members_df).filter(
        "incident_id = 'gdacs_fire'"
    )
    columns = ["hazard_type", "record_count", "sources", "place_name", "severity_level"]
    assert values(fire_df, *columns) == [
        ("wildfire", 11, "firms,gdacs", "Ridge fire", "critical")
    ]


def test_alert_outside_time_range_does_not_displace_valid_match(spark):
    def make_alert(event_id: str, until_hours: int) -> dict:
        return {
            "event_id": event_id,
            "event_time": BASE_TIME,
            "_ingested_at": time_at(hours=until_hours),
        }

    later_event = {"event_date": time_at(hours=80), "_ingested_at": time_at(hours=80)}
    records_by_feed = {
        GDACS: [make_alert("m", 11), make_alert("a", 0)],
        EONET: [later_event],
    }
    members_df = incidents.assign_incident_ids(
        {feed: landed(spark, feed, *records_by_feed.get(feed, ())) for feed in FEEDS}
    )
    assert values(members_df.filter("source = 'eonet'"), "incident_id") == ["gdacs_m"]

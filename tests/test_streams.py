"""Tests that streaming output is unaffected by row arrival order and micro-batch replays."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from perilgrid.feeds import OPENAQ, USGS, Feed
from perilgrid.plans.lake import Lake, refresh_events
from perilgrid.sources import files
from perilgrid.sources.schemas import POPULATION
from perilgrid.sources.table import Table
from perilgrid.streaming import activity, loads, severe
from perilgrid.streaming.runner import read_stream
from tests.compare import data_files
from tests.rows import BASE_TIME, time_at, create_df, landed, values


def write_and_stream_inbox(lake: Lake, feed: Feed, *rows: dict):
    """Append a file to the feed's inbox directory and return a streaming DataFrame over that directory."""
    inbox_path = f"{lake.root}/inbox/{feed.table}"
    landed(lake.spark, feed, *rows).coalesce(1).write.parquet(inbox_path, mode="append")
    return read_stream(lake.spark, inbox_path, feed.table)


@pytest.fixture
def stop_after_write(monkeypatch):
    """Return a runner that fails a stream after a table write, before its micro-batch is committed."""
    original_commit = Table.commit

    def run_with_failure(table_name: str, start_query) -> None:
        def commit_then_fail(table, *args, **progress):
            original_commit(table, *args, **progress)
            if table.name == table_name:
                raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "commit", commit_then_fail)
            start_query().awaitTermination()

    return run_with_failure


@pytest.mark.parametrize("table", ["live_hourly_air_seen", "live_hourly_air"])
def test_replayed_batch_is_counted_once(lake, stop_after_write, table):
    stream_df = write_and_stream_inbox(lake, OPENAQ, {}, {}, {"value": 0.0})
    activity.start_hourly_air(lake, stream_df).awaitTermination()
    write_and_stream_inbox(lake, OPENAQ, {}, {"value": 40.0}, {"value": -0.0})
    stop_after_write(table, lambda: activity.start_hourly_air(lake, stream_df))
    activity.start_hourly_air(lake, stream_df).awaitTermination()
    actual = values(activity.hourly_air(lake), "readings", "mean_value", "max_value")
    assert actual == [(3, 20.0, 40.0)]


def test_aggregates_recover_from_failure_during_file_swap(lake, monkeypatch):
    original_move_all = files.move_all

    def fail_aggregate_move(spark, moves):
        if "/live_hourly_air/" in moves[0][1]:
            raise ConnectionError
        original_move_all(spark, moves)

    activity.start_hourly_air(
        lake, write_and_stream_inbox(lake, OPENAQ, {})
    ).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "move_all", fail_aggregate_move)
        activity.start_hourly_air(
            lake, write_and_stream_inbox(lake, OPENAQ, {"value": 30.0})
        ).awaitTermination()
    activity.start_hourly_air(
        lake, write_and_stream_inbox(lake, OPENAQ, {"value": 40.0})
    ).awaitTermination()
    assert values(activity.hourly_air(lake), "readings", "mean_value") == [(3, 30.0)]


def test_late_reading_merges_adjacent_uptime_sessions(lake):
    for hours in ((0, 2, 500), (1, 2)):
        stream_df = write_and_stream_inbox(
            lake, OPENAQ, *({"reading_time": time_at(hours=hour)} for hour in hours)
        )
        activity.start_station_uptime(lake, stream_df).awaitTermination()
    actual = values(activity.station_uptime(lake), "started_at", "report_times")
    assert actual == [(BASE_TIME, 3), (time_at(hours=500), 1)]


def test_aggregation_uses_no_state_store_and_reads_only_batch_partitions(lake):
    activity.start_hourly_air(
        lake, write_and_stream_inbox(lake, OPENAQ, {})
    ).awaitTermination()
    for path in data_files(f"{lake.root}/live_hourly_air_seen"):
        # Corrupt the file so that any attempt to read it fails.
        Path(path).write_bytes(b"not a parquet file")
    query = activity.start_hourly_air(
        lake, write_and_stream_inbox(lake, OPENAQ, {"reading_time": time_at(days=1)})
    )
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    assert values(activity.hourly_air(lake), "readings") == [1, 1]


def test_new_streamed_partition_is_visible_in_catalog(spark, lake):
    for day in (0, 1):
        stream_df = write_and_stream_inbox(
            lake, USGS, {"event_id": f"q{day}", "event_time": time_at(days=day)}
        )
        loads.start_upsert(lake, {USGS: stream_df}, BASE_TIME).awaitTermination()
        for table_name in ("bronze_usgs", "silver_hazard_events"):
            assert spark.table(f"{lake.database}.{table_name}").count() == day + 1


def test_each_notice_is_emitted_once_in_first_qualifying_batch(lake):
    for day, magnitudes in enumerate([(6.1, 5.0), (6.2, 7.5), (6.3, 7.5, 3.0)]):
        stream_df = write_and_stream_inbox(
            lake,
            USGS,
            *(
                {"magnitude": magnitude, "_loaded_at": time_at(days=30 * day)}
                for magnitude in magnitudes
            ),
        )
        severe.start_notices(lake, {USGS: stream_df}).awaitTermination()
    assert values(
        severe.read_notices(lake), "batch_id", "severity_level", "noticed_at"
    ) == [
        (0, "high", BASE_TIME),
        (1, "critical", time_at(days=30)),
    ]


def test_notices_use_no_state_store_and_are_idempotent_on_replay(lake, monkeypatch):
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path, **options):
        original_write(writer, path, **options)
        if "/severe_notices/" in path:
            raise ConnectionError

    def run_notices(day: int, *event_ids: str):
        quakes = (
            {"event_id": event_id, "magnitude": 6.5, "_loaded_at": time_at(days=day)}
            for event_id in event_ids
        )
        query = severe.start_notices(
            lake, {USGS: write_and_stream_inbox(lake, USGS, {}, *quakes)}
        )
        query.awaitTermination()
        return query

    assert not run_notices(0).lastProgress.stateOperators
    run_notices(1, "a", "a")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        run_notices(2, "a", "b")
    run_notices(40, "a", "b", "c")
    assert values(severe.read_notices(lake), "batch_id", "hazard_id", "noticed_at") == [
        (1, "usgs_a", time_at(days=1)),
        (2, "usgs_b", time_at(days=2)),
        (3, "usgs_c", time_at(days=40)),
    ]


def test_silver_recovers_after_failure_and_ignores_stale_batch(lake, stop_after_write):
    def start_query(stream_df):
        return loads.start_upsert(lake, {USGS: stream_df}, BASE_TIME)

    start_query(
        write_and_stream_inbox(lake, USGS, {"_loaded_at": time_at(days=9)})
    ).awaitTermination()
    updates_df = write_and_stream_inbox(
        lake,
        USGS,
        {
            "magnitude": 7.0,
            "event_time": time_at(days=-5),
            "updated_at": time_at(days=2),
        },
    )
    stop_after_write("bronze_usgs", lambda: start_query(updates_df))
    start_query(
        write_and_stream_inbox(
            lake, USGS, {"magnitude": 1.0, "updated_at": time_at(days=1)}
        )
    ).awaitTermination()
    assert values(lake.events(), "severity_level", "event_time") == [
        ("critical", time_at(days=-5))
    ]


def test_upsert_after_failed_full_refresh_preserves_all_keys(spark, lake):
    def run_upsert(*event_ids: str) -> None:
        stream_df = write_and_stream_inbox(
            lake, USGS, *({"event_id": event_id} for event_id in event_ids)
        )
        loads.start_upsert(lake, {USGS: stream_df}, BASE_TIME).awaitTermination()

    run_upsert("a", "b")
    failing_df = landed(spark, USGS, {}).withColumn(
        "place", F.raise_error("lost input").cast("string")
    )
    with pytest.raises(PySparkException, match="lost input"):
        refresh_events(lake, {USGS: failing_df}, BASE_TIME, full=True)
    run_upsert("c")
    assert values(lake.bronze[USGS].read(), "event_id") == ["a", "b", "c"]


@pytest.mark.parametrize("table", ["live_event_versions", "live_daily_exposure"])
def test_downgraded_and_redated_events_are_retracted_from_previous_groups(
    spark, lake, stop_after_write, table
):
    def start_query(stream_df):
        return severe.start_daily_exposure(
            lake, {USGS: stream_df}, create_df(spark, POPULATION, [])
        )

    redated_event = {"event_id": "moved", "magnitude": 7.0}
    start_query(
        write_and_stream_inbox(
            lake, USGS, {"magnitude": 6.5}, redated_event | {"event_time": None}
        )
    ).awaitTermination()
    updates_df = write_and_stream_inbox(
        lake, USGS, {"magnitude": 4.0}, redated_event | {"event_time": time_at(days=3)}
    )
    stop_after_write(table, lambda: start_query(updates_df))
    start_query(updates_df).awaitTermination()
    actual = values(
        severe.daily_exposure_table(lake).read(), "event_date", "event_count"
    )
    assert actual == [(time_at(days=3).date(), 1)]


def test_processing_time_trigger_picks_up_new_files(lake):
    query = activity.start_hourly_air(
        lake, write_and_stream_inbox(lake, OPENAQ, {}), every=timedelta(seconds=0.5)
    )
    try:
        query.processAllAvailable()
        write_and_stream_inbox(lake, OPENAQ, {}, {"value": 30.0})
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(activity.hourly_air(lake), "readings", "mean_value") == [(2, 25.0)]

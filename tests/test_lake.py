"""Tests for refreshing and exporting the lake's bronze, silver and gold layers."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from perilgrid.feeds import FEEDS, OPENAQ, USGS
from perilgrid.jobs import layers
from perilgrid.jobs.sql import statement
from perilgrid.plans import gold
from perilgrid.plans import lake as lake_module
from perilgrid.plans.lake import Lake, load_bronze, refresh_events, refresh_layers
from perilgrid.plans.publish import publish
from perilgrid.sources.schemas import POPULATION
from tests.compare import data_files
from tests.rows import time_at, create_df, landed, values

AS_OF = time_at(days=2)
NEXT_DAY = {
    "_ingested_at": time_at(days=1),
    "_loaded_at": time_at(days=1),
    "updated_at": time_at(days=1),
}


def refresh(lake: Lake, quakes=(), readings=(), **options) -> None:
    landed_dfs = {
        USGS: landed(lake.spark, USGS, *quakes),
        OPENAQ: landed(lake.spark, OPENAQ, *readings),
    }
    refresh_events(lake, landed_dfs, AS_OF, **options)


def test_refresh_without_new_rows_leaves_files_unchanged(lake):
    def snapshot_files() -> list[dict]:
        return [data_files(table.path) for table in (lake.bronze[USGS], lake.silver)]

    quakes = [{"raw_row_number": 1}]
    refresh(lake, quakes)
    files_before = snapshot_files()
    refresh(lake, quakes)
    assert snapshot_files() == files_before


def test_row_at_high_watermark_is_loaded(lake):
    refresh(lake, [{}])
    refresh(lake, [{"event_id": "tied", "raw_file_name": "another file"}])
    assert values(lake.events(), "hazard_id") == ["usgs_q", "usgs_tied"]


def test_usgs_update_does_not_read_or_write_openaq_partition(lake):
    reading = {"raw_row_number": 1}
    refresh(lake, [{}], [reading])
    (openaq_file,) = (
        path for path in data_files(lake.silver.path) if "source=openaq" in path
    )
    # Deliberately corrupt the file so that any attempt to scan it fails.
    Path(openaq_file).write_bytes(b"not a parquet file")
    refresh(lake, [{"magnitude": 7.0, **NEXT_DAY}], [reading])
    assert Path(openaq_file).read_bytes() == b"not a parquet file"
    assert values(lake.events().filter("source = 'usgs'"), "severity_level") == [
        "critical"
    ]


def test_previously_empty_feed_loads_full_history(lake):
    refresh(lake, [{}])
    refresh(
        lake,
        [{}],
        [{"_ingested_at": time_at(days=-50), "_loaded_at": time_at(days=-50)}],
    )
    assert values(lake.events(), "source") == ["openaq", "usgs"]


def test_rerun_recovers_from_failure_between_layers(lake, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    refresh(lake, [{}])
    revised_quakes = [
        {},
        {"magnitude": 7.0, "event_time": time_at(days=-3), **NEXT_DAY},
    ]
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake_module, "update_silver", raise_connection_error)
        refresh(lake, revised_quakes)
    refresh(lake, revised_quakes)
    assert values(lake.events(), "severity_level", "event_time") == [
        ("critical", time_at(days=-3))
    ]


def test_events_with_null_id_are_not_duplicated_or_merged(lake):
    null_time_readings = [
        {"reading_time": None, "location_id": station} for station in (1, 2)
    ]
    refresh(lake, readings=null_time_readings)
    refresh(lake, readings=[null_time_readings[0] | NEXT_DAY | {"value": 300.0}])
    assert values(lake.events(), "hazard_id", "severity_level") == [
        (None, "critical"),
        (None, "low"),
    ]


def test_lookback_loads_rows_committed_out_of_order(spark, lake):
    load_bronze(lake, USGS, landed(spark, USGS, {}))
    late_df = landed(spark, USGS, {"event_id": "slow", "_loaded_at": time_at(hours=-5)})
    load_bronze(lake, USGS, late_df)
    assert values(lake.bronze[USGS].read(), "event_id") == ["q"]
    load_bronze(lake, USGS, late_df, lookback=timedelta(hours=6))
    assert values(lake.bronze[USGS].read(), "event_id") == ["q", "slow"]


def test_bronze_schema_evolves_with_new_columns(spark, lake):
    load_bronze(lake, USGS, landed(spark, USGS, {}))
    evolved_df = landed(spark, USGS, {"event_id": "r", **NEXT_DAY}).withColumn(
        "felt", F.lit(3)
    )
    load_bronze(lake, USGS, evolved_df)
    assert values(lake.bronze[USGS].read(), "event_id", "felt") == [
        ("q", None),
        ("r", 3),
    ]


def test_full_refresh_overwrites_and_registers_tables(spark, lake):
    refresh(lake, [{"event_id": "gone", "event_time": time_at(days=-9)}], [{}])
    landed_dfs = {feed: landed(spark, feed) for feed in FEEDS} | {
        USGS: landed(spark, USGS, {"magnitude": 6.0})
    }
    refresh_layers(lake, landed_dfs, create_df(spark, POPULATION, []), AS_OF, full=True)
    row_counts = [
        spark.table(f"{lake.database}.{table.name}").count() for table in lake.layers()
    ]
    assert row_counts == [1, 0, 0, 0, 0, 0, 1, 1, 1, 0]
    silver_df = spark.table(f"{lake.database}.silver_hazard_events")
    assert values(silver_df, F.variant_get("extra", "$.magnitude", "double")) == [6.0]
    assert values(lake.summary.read(), "hazard_ids") == [["usgs_q"]]


def create_exposure_df(spark, count: int):
    schema = (
        "hazard_id string, event_date date, hazard_type string, severity_level string,"
        " country_iso3 string, severity_score double, estimated_population_exposed double"
    )
    return create_df(
        spark,
        schema,
        [(f"e{n:02}", None, "flood", "high", None, 1.0, 2.0) for n in range(count)],
    )


def test_summary_merges_hot_key_across_partitions_with_sorted_ids(spark):
    (row,) = gold.daily_summary(create_exposure_df(spark, 90).repartition(5)).collect()
    assert row.hazard_ids == [f"e{n:02}" for n in range(90)]
    assert (row.event_count, row.avg_severity, row.total_population_exposed) == (
        90,
        1.0,
        180.0,
    )


def test_summary_range_partitions_scale_with_event_count(
    spark, configure, monkeypatch, plans
):
    configure({"spark.sql.shuffle.partitions": "4000"})
    events_df = create_exposure_df(spark, 85)
    assert "SinglePartition, REPARTITION_BY_NUM" in plans(gold.daily_summary(events_df))
    monkeypatch.setattr(gold, "IDS_PER_RANGE", 10)
    assert "FIRST, 9), REPARTITION_BY_NUM" in plans(gold.daily_summary(events_df))
    (row,) = gold.daily_summary(events_df).collect()
    assert (row.event_count, row.hazard_ids) == (85, [f"e{n:02}" for n in range(85)])


def test_summary_raises_when_group_exceeds_max_row_size(spark, monkeypatch):
    monkeypatch.setattr(gold, "MAX_ROW_BYTES", 1_000)
    with pytest.raises(
        PySparkException, match="Too many ids for one summary row: flood high"
    ):
        gold.daily_summary(create_exposure_df(spark, 90)).collect()


def test_publish_replaces_previous_export_with_snappy_parquet(spark, tmp_path):
    output_dirs = [str(tmp_path / name) for name in ("published", "mirror")]
    publish({"mart": create_exposure_df(spark, 5)}, output_dirs[0], output_dirs[1:])
    previous_files = set(data_files(str(tmp_path)))
    publish({"mart": create_exposure_df(spark, 2)}, output_dirs[0], output_dirs[1:])
    assert not previous_files & set(data_files(str(tmp_path)))
    for output_dir in output_dirs:
        (path,) = data_files(output_dir)
        assert pq.read_metadata(path).row_group(0).column(0).compression == "SNAPPY"
        assert sorted(pq.read_table(path)["hazard_id"].to_pylist()) == ["e00", "e01"]

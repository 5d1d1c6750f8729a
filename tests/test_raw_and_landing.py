"""Tests for the raw store and for loading raw files into landing tables by backfill and streaming."""

import json
import math
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from perilgrid.feeds import USGS
from perilgrid.jobs.ingest import scan_raw_dates
from perilgrid.plans import monitoring
from perilgrid.plans.ingest import backfill, ingest_responses, run_pipeline
from perilgrid.plans.lake import Lake
from perilgrid.scratch import create_scratch_folder
from perilgrid.sources.schemas import POPULATION, RESPONSES
from perilgrid.sources.table import Table
from perilgrid.streaming.loads import start_landing
from tests.compare import assert_same_rows, data_files
from tests.rows import (
    BASE_TIME,
    create_arrow_table,
    time_at,
    create_df,
    landed,
    make_record,
    make_response,
    values,
)


def write_raw_events(lake: Lake, **day_offsets_by_id: int) -> None:
    rows = [
        {"event_id": event_id, "_ingested_at": time_at(days=days)}
        for event_id, days in day_offsets_by_id.items()
    ]
    lake.raw.write("usgs", landed(lake.spark, USGS, *rows))


def raw_path(lake: Lake, file_name: str, days: int = 0) -> Path:
    partition_dir = (
        Path(lake.raw.folder("usgs").removeprefix("file:"))
        / f"date={time_at(days=days).date()}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    return partition_dir / file_name


def write_corrupt_file(lake: Lake, days: int = 0) -> None:
    # Synthetic test data: these bytes are not valid Parquet.
    raw_path(lake, "broken.parquet", days).write_bytes(b"not a parquet file")


def get_landed_ids(lake: Lake) -> list[str]:
    return values(lake.landing("usgs").typed(), "event_id")


def create_quake_responses_df(spark):
    feature = {"geometry": {"coordinates": [1, 2]}, "properties": {"mag": 6.5}}
    payload = json.dumps({"features": [feature | {"id": "a"}, feature | {"id": "b"}]})
    return create_df(
        spark,
        RESPONSES,
        [make_response("usgs", payload), make_response("usgs", "<html>")],
    )


def test_scan_prunes_partitions_outside_date_range(lake):
    write_raw_events(lake, a=0, b=1, c=3, d=4)
    write_corrupt_file(lake, days=4)
    event_ids = values(
        lake.raw.scan("usgs", time_at(days=1).date(), time_at(days=3).date()),
        "event_id",
    )
    assert event_ids == ["b", "c"]
    assert lake.raw.scan("usgs", time_at(days=9).date()).isEmpty()
    assert lake.raw.scan("firms").isEmpty()


def test_refresh_discovers_manually_added_files(spark, lake):
    lake.raw.append("usgs", landed(spark, USGS, {}))
    table_name = lake.raw.table("usgs")
    assert values(spark.table(table_name), "event_id") == ["q"]
    write_raw_events(lake, a=0, b=1)
    files_before = data_files(lake.raw.root)
    lake.raw.refresh("usgs")
    assert values(spark.table(table_name), "event_id") == ["a", "b", "q"]
    assert data_files(lake.raw.root) == files_before


def test_new_catalog_discovers_files_from_previous_runs(spark, lake):
    lake.raw.append("usgs", landed(spark, USGS, {}))
    reopened_lake = Lake(spark, lake.root, database="reopened")
    assert values(spark.table(reopened_lake.raw.table("usgs")), "event_id") == ["q"]


def test_expire_deletes_files_in_managed_scratch_directory(spark):
    lake = Lake(spark, create_scratch_folder(spark))
    write_raw_events(lake, old=-91, edge=-90, new=0)
    files_before = data_files(lake.raw.root)
    expired_date = time_at(days=-91).date()
    assert lake.raw.expire(BASE_TIME.date()) == [("usgs", expired_date)]
    assert lake.raw.expire(BASE_TIME.date()) == []
    assert data_files(lake.raw.root) == {
        k: v for k, v in files_before.items() if str(expired_date) not in k
    }

    spark.catalog.recoverPartitions(lake.raw.table("usgs"))
    for df in (
        spark.read.parquet(lake.raw.folder("usgs")),
        spark.table(lake.raw.table("usgs")),
    ):
        assert values(df, "event_id") == ["edge", "new"]


def test_expire_soft_deletes_partitions_in_user_supplied_directory(spark, lake):
    write_raw_events(lake, old=-91, edge=-90, new=0)
    files_before = data_files(lake.raw.root)
    assert lake.raw.expire(BASE_TIME.date()) == [("usgs", time_at(days=-91).date())]
    assert lake.raw.expire(BASE_TIME.date()) == []
    assert data_files(lake.raw.root) == files_before

    lake.raw.refresh("usgs")
    start_landing(lake, "usgs").awaitTermination()
    backfill(lake, ["usgs"])
    assert values(spark.table(lake.raw.table("usgs")), "event_id") == ["edge", "new"]
    assert (
        values(lake.raw.scan("usgs"), "event_id")
        == get_landed_ids(lake)
        == ["edge", "new"]
    )


def test_reingestion_does_not_restore_expired_records(spark, lake):
    responses_df = create_quake_responses_df(spark)
    ingest_responses(lake, responses_df)
    lake.raw.expire(time_at(days=100).date())
    ingest_responses(lake, responses_df)
    assert spark.table(lake.raw.table("usgs")).isEmpty()


def test_landing_preserves_all_raw_values(spark, lake):
    edge_values = {
        "magnitude": math.nan,
        "depth_km": -math.inf,
        "place": "Ōtsu 山",
        "event_time": None,
    }
    raw_df = landed(
        spark,
        USGS,
        edge_values,
        {"event_id": "", "updated_at": time_at(microseconds=1)},
    )
    lake.raw.write("usgs", raw_df)
    loaded_at = backfill(lake, ["usgs"])
    typed_df = lake.landing("usgs").typed()
    assert_same_rows(typed_df.select(*USGS.fields), raw_df.select(*USGS.fields))
    assert values(typed_df, "raw_row_number", "_loaded_at") == [
        (1, loaded_at),
        (2, loaded_at),
    ]
    assert all(
        file_name.startswith("source=usgs/date=2024-01-25/")
        for file_name in values(typed_df, "raw_file_name")
    )


@pytest.mark.parametrize("max_named_files", [100, 1])
def test_backfill_loads_each_file_once_and_reports_files_without_rows(
    lake, max_named_files
):
    def run_backfill() -> None:
        lake.landing("usgs").backfill(
            lake.raw, BASE_TIME, max_named_files=max_named_files
        )

    write_raw_events(lake, a=0)
    run_backfill()
    write_raw_events(lake, b=0, c=-1)
    write_corrupt_file(lake)
    pq.write_table(create_arrow_table(USGS.fields, []), raw_path(lake, "empty.parquet"))
    arrow_table = create_arrow_table(USGS.fields, [make_record(USGS, event_id="d")])
    pq.write_table(arrow_table, raw_path(lake, "copy [1] of 100%.parquet"))
    run_backfill()
    run_backfill()
    assert get_landed_ids(lake) == ["a", "b", "c", "d"]
    assert values(
        monitoring.summarise_load(lake, "usgs"), "rows_loaded", "file_names"
    ) == [
        (1, ""),
        (3, "broken.parquet,empty.parquet"),
    ]


def test_interleaved_stream_and_backfill_load_each_file_once(lake):
    start_landing(lake, "usgs").awaitTermination()
    assert get_landed_ids(lake) == []
    write_raw_events(lake, a=0)
    write_corrupt_file(lake)
    start_landing(lake, "usgs").awaitTermination()
    write_raw_events(lake, b=0)
    backfill(lake, ["usgs"])
    copied_path = raw_path(lake, "copied.parquet")
    pq.write_table(
        create_arrow_table(USGS.fields, [make_record(USGS, event_id="c")]), copied_path
    )
    os.utime(copied_path, (10**9, 10**9))
    start_landing(lake, "usgs").awaitTermination()
    assert get_landed_ids(lake) == ["a", "b", "c"]


@pytest.mark.parametrize("first_load", ["backfill", "stream"])
def test_reports_incomplete_loads_and_loads_repaired_file_exactly_once(
    lake, first_load
):
    def get_incomplete_load_counts() -> list:
        incomplete_files_df = lake.landing("usgs").unloaded_files(lake.raw)
        return values(incomplete_files_df, "rows_landed", "rows_in_file")

    event_ids = [f"q{n:03}" for n in range(100)]
    path = raw_path(lake, "half.parquet")
    arrow_table = create_arrow_table(
        USGS.fields, [make_record(USGS, event_id=event_id) for event_id in event_ids]
    )
    pq.write_table(arrow_table, path, row_group_size=50)
    original_bytes = path.read_bytes()
    column_chunk = pq.read_metadata(path).row_group(1).column(0)
    # Simulate corruption by overwriting the start of the second row group's pages.
    offset = column_chunk.dictionary_page_offset
    path.write_bytes(
        original_bytes[:offset] + b"\xff" * 64 + original_bytes[offset + 64 :]
    )
    raw_path(lake, "nothing.parquet").touch()
    if first_load == "stream":
        start_landing(lake, "usgs").awaitTermination()
    backfill(lake, ["usgs"])
    assert get_incomplete_load_counts() == [(0, None), (50, 100)]

    path.write_bytes(original_bytes)
    backfill(lake, ["usgs"])
    assert (get_landed_ids(lake), get_incomplete_load_counts()) == (
        event_ids,
        [(0, None)],
    )


def test_incremental_loads_do_not_read_existing_landing_files(lake):
    write_raw_events(lake, a=0)
    backfill(lake, ["usgs"])
    (landing_file,) = map(Path, data_files(lake.landing("usgs").table.path))
    original_bytes = landing_file.read_bytes()
    # Corrupt the file so that any attempt to read it fails.
    landing_file.write_bytes(b"not a parquet file")
    write_raw_events(lake, b=0)
    backfill(lake, ["usgs"])
    write_raw_events(lake, c=0)
    start_landing(lake, "usgs").awaitTermination()
    landing_file.write_bytes(original_bytes)
    assert get_landed_ids(lake) == ["a", "b", "c"]


def test_load_is_retried_after_failure_between_ledger_and_data_commits(
    lake, monkeypatch
):
    original_commit = Table.commit

    def fail_landing_commit(table, *args, **progress):
        if table.name == "landing_usgs":
            raise ConnectionError
        original_commit(table, *args, **progress)

    for event_id in "ab":
        write_raw_events(lake, **{event_id: 0})
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "commit", fail_landing_commit)
            backfill(lake, ["usgs"])
        backfill(lake, ["usgs"])
    assert get_landed_ids(lake) == ["a", "b"]


def test_backfill_loads_undeclared_columns_when_enabled(lake):
    extended_table = create_arrow_table(
        USGS.fields | {"mag_type": "string"}, [make_record(USGS, mag_type="mww")]
    )
    pq.write_table(extended_table, raw_path(lake, "wider.parquet"))
    write_corrupt_file(lake)
    for _ in range(2):
        backfill(lake, ["usgs"], new_columns=True)
    assert values(lake.landing("usgs").typed({"mag_type": "string"}), "mag_type") == [
        "mww"
    ]


def test_archiving_landed_rows_is_idempotent(spark, data_dir, tmp_path):
    first_result, second_result = (
        scan_raw_dates(spark, data_dir, str(tmp_path)).toArrow() for _ in range(2)
    )
    assert_same_rows(second_result, first_result)


def test_empty_batch_writes_no_files(spark, lake):
    ingest_responses(
        lake, create_df(spark, RESPONSES, [make_response("usgs", '{"features": []}')])
    )
    assert not [
        path
        for path in Path(lake.root.removeprefix("file:")).rglob("*")
        if path.is_file()
    ]


def test_ingestion_propagates_write_failure(spark, lake):
    conflicting_file = Path(lake.raw.folder("usgs").removeprefix("file:"))
    conflicting_file.parent.mkdir(parents=True)
    conflicting_file.write_text("a file where the source's folder belongs")
    with pytest.raises((PySparkException, Py4JJavaError)):
        ingest_responses(lake, create_quake_responses_df(spark))


def test_partially_written_batch_is_completed_without_duplicates(spark, lake):
    responses_df = create_quake_responses_df(spark)
    first_record = make_record(
        USGS,
        event_id="a",
        response_id=values(responses_df, "response_id")[0],
        record_no=1,
    )
    lake.raw.write(
        "usgs",
        create_df(
            spark,
            USGS.fields | {"response_id": "bigint", "record_no": "int"},
            [first_record],
        ),
    )
    ingest_responses(lake, responses_df)
    assert values(spark.table(lake.raw.table("usgs")), "event_id") == ["a", "b"]


def test_pipeline_is_idempotent(spark, lake):
    responses_df = create_quake_responses_df(spark)
    population_df = create_df(spark, POPULATION, [])
    output_dirs = [
        lake.raw.root,
        lake.rejected.path,
        lake.bronze[USGS].path,
        lake.silver.path,
    ]
    run_pipeline(lake, responses_df, population_df, BASE_TIME)
    files_before = list(map(data_files, output_dirs))
    run_pipeline(lake, responses_df, population_df, BASE_TIME)
    assert list(map(data_files, output_dirs)) == files_before
    assert values(lake.exposure.read(), "hazard_id") == ["usgs_a", "usgs_b"]
    assert values(lake.rejected.read(), "payload", "verdict") == [
        ("<html>", "unparsable")
    ]

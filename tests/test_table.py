"""Tests for merging into a partitioned Parquet table."""

from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from perilgrid.operators.versions import upsert
from perilgrid.sources import files
from perilgrid.sources.table import Table
from tests.compare import data_files
from tests.rows import create_df, values

SCHEMA = "id string, version int, day date"
MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))
INITIAL_ROWS = [("a", 1, MON), ("b", 5, TUE), ("c", 1, None), (None, 1, TUE)]


@pytest.fixture
def table(spark, tmp_path):
    target_table = Table(spark, str(tmp_path), "things", "day")
    target_table.merge(create_df(spark, SCHEMA, INITIAL_ROWS), ["id"])
    return target_table


def merge(table: Table, *rows: tuple, **options) -> None:
    table.merge(
        create_df(table.spark, SCHEMA, list(rows)), ["id"], ["version"], **options
    )


def content(table: Table) -> list[tuple]:
    return values(table.read(), "id", "version", "day")


def test_merge_upserts_rows_and_ignores_stale_versions(spark, table):
    updates = [
        ("b", 4, WED),
        ("d", None, MON),
        (None, 2, TUE),
        ("a", 1, TUE),
        ("c", None, MON),
    ]
    expected = [
        ("a", 1, TUE),
        ("b", 5, TUE),
        ("c", 1, None),
        ("d", None, MON),
        (None, 2, TUE),
    ]
    upserted_df = upsert(
        table.read(), create_df(spark, SCHEMA, updates), ["id"], ["version"]
    )
    assert values(upserted_df, "id", "version", "day") == expected
    merge(table, *updates)
    assert content(table) == expected


def test_partition_change_leaves_no_stale_rows_in_parquet_files(spark, table):
    merge(table, ("a", 2, WED), ("c", 2, WED))
    assert values(spark.read.parquet(table.path), "id", "day") == [
        ("a", WED),
        ("b", TUE),
        ("c", WED),
        (None, TUE),
    ]


def test_merge_rewrites_only_affected_partitions_and_replay_is_noop(table):
    files_before = data_files(table.path)
    merge(table, ("a", 2, MON), ("b", 1, TUE), ties_win=False)
    files_after = data_files(table.path)
    assert {
        path.split("/")[-2] for path, _ in files_before.items() ^ files_after.items()
    } == {f"day={MON}"}
    merge(table, ("a", 2, MON), ("b", 1, TUE), ties_win=False)
    assert data_files(table.path) == files_after


def test_schema_evolution_adds_new_columns_and_preserves_existing_ones(spark, table):
    table_name = table.register("evolving")
    table.merge(
        create_df(spark, "id string, day date, note string", [("d", WED, "new")]),
        ["id"],
    )
    table.register("evolving")
    for df in (table.read(), spark.table(table_name)):
        assert values(df.filter("id IN ('a', 'd')"), "id", "version", "note") == [
            ("a", 1, None),
            ("d", None, "new"),
        ]


def test_insert_only_merge_rewrites_no_files_and_replay_is_noop(table):
    files_before = data_files(table.path)
    merge(table, ("d", 1, MON), ("e", 1, WED), ties_win=False)
    files_after = data_files(table.path)
    assert (
        files_before.items() <= files_after.items()
        and len(files_after) == len(files_before) + 2
    )
    merge(table, ("d", 1, MON), ("e", 1, WED), ties_win=False)
    assert data_files(table.path) == files_after


def test_update_rewrites_only_affected_file_within_partition(table):
    files_before = data_files(table.path)
    merge(table, ("d", 1, MON))
    merge(table, ("d", 2, MON))
    assert files_before.items() <= data_files(table.path).items()
    assert content(table) == [*INITIAL_ROWS[:3], ("d", 2, MON), INITIAL_ROWS[3]]


def test_merge_prunes_partitions_when_key_determines_partition(table):
    (tuesday_file,) = (path for path in data_files(table.path) if str(TUE) in path)
    # Corrupt the file so that any attempt to read it fails.
    Path(tuesday_file).write_bytes(b"not a parquet file")
    merge(table, ("a", 2, MON), key_fixes_partition=True)
    assert values(table.read([str(MON)]), "version") == [2]


def test_merge_broadcasts_only_small_key_sets_regardless_of_compression(
    spark, table, plans
):
    def create_large_df(version_expr: str):
        columns = (
            "string(id) AS id",
            f"int({version_expr}) AS version",
            f"date'{WED}' AS day",
        )
        return spark.range(220_000, numPartitions=2).selectExpr(*columns)

    table.append(create_large_df("2"))
    table.merge(create_large_df("if(id % 2 = 0, 1, 3)"), ["id"], ["version"])
    assert "BroadcastExchange" not in plans(table.read())
    merge(table, ("0", 4, WED))
    assert "SortMergeJoin" not in plans(table.read())
    version_counts_df = table.read([str(WED)]).groupBy("version").count()
    assert values(version_counts_df, "version", "count") == [
        (2, 109_999),
        (3, 110_000),
        (4, 1),
    ]


@pytest.fixture
def cut_short(monkeypatch):
    """Return a runner that fails a table operation after a given number of file moves."""
    original_move_all = files.move_all

    def run_with_failure(operation, moves_done: int) -> None:
        def move_then_fail(spark, moves):
            original_move_all(spark, moves[:moves_done])
            raise ConnectionError

        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(files, "move_all", move_then_fail)
            operation()

    return run_with_failure


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_interrupted_merge_reads_consistently_and_is_completed_by_next_merge(
    table, cut_short, moves_done
):
    cut_short(lambda: merge(table, ("a", 2, WED), ("b", 6, TUE)), moves_done)
    expected = [("a", 2, WED), ("b", 6, TUE), *INITIAL_ROWS[2:]]
    assert content(table) == expected

    merge(table)
    assert (
        values(table.spark.read.parquet(table.path), "id", "version", "day") == expected
    )


def test_interrupted_replace_is_completed_before_next_merge(spark, table, cut_short):
    new_rows = [("x", 1, MON), ("y", 1, WED)]
    cut_short(lambda: table.replace(create_df(spark, SCHEMA, new_rows)), 1)
    assert content(table) == new_rows
    merge(table, ("z", 1, MON))
    assert values(spark.read.parquet(table.path), "id") == ["x", "y", "z"]


@pytest.mark.parametrize("stop_in", ["write_note", "move_all", None])
def test_compaction_combines_small_files_and_recovers_from_failure(
    table, monkeypatch, stop_in
):
    merge(table, ("d", 1, MON))
    table.save_progress(mark="x")
    files_before = data_files(table.path)
    expected = content(table)
    original_write_note = files.write_note

    def fail_after_clear(spark, *args):
        if stop_in == "move_all" or "clear" not in args[1]:
            raise ConnectionError
        original_write_note(spark, *args)

    if stop_in:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(files, stop_in, fail_after_clear)
            table.compact()
        assert content(table) == expected
    table.compact()
    files_after = data_files(table.path)
    assert (
        len(files_before),
        len(files_after),
        len(files_before.items() & files_after.items()),
    ) == (4, 3, 2)
    assert (content(table), table.progress()) == (expected, {"mark": "x"})


def test_merge_after_failed_replace_preserves_all_keys(table):
    failing_df = table.read().withColumn(
        "version", F.raise_error("lost input").cast("int")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(failing_df)
    merge(table, ("d", 1, WED))
    assert content(table) == [*INITIAL_ROWS[:3], ("d", 1, WED), INITIAL_ROWS[3]]


def test_append_rejects_mismatched_partition_layout(spark, table, tmp_path):
    subpartitioned_table = Table(
        spark, str(tmp_path), "things", "day", split_by="version"
    )
    with pytest.raises(ValueError, match="older layout"):
        subpartitioned_table.append(create_df(spark, SCHEMA, INITIAL_ROWS))


def test_replace_clears_rows_and_progress_despite_dynamic_overwrite_mode(
    spark, table, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table.save_progress(mark="x")
    table.replace(create_df(spark, SCHEMA, []))
    assert (content(table), table.progress()) == ([], {})


def test_replace_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    unmanaged_file = tmp_path / "things" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path), "things").replace(
            create_df(spark, SCHEMA, INITIAL_ROWS)
        )
    assert unmanaged_file.read_text() == "keep"


def test_register_rejects_conflicting_table_name(spark, table, tmp_path):
    table.register("contested")
    other_table = Table(spark, str(tmp_path / "elsewhere"), "things", "day")
    other_table.replace(table.read())
    with pytest.raises(ValueError, match="another table"):
        other_table.register("contested")

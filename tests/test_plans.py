"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from perilgrid import scratch, session
from perilgrid.feeds import USGS
from perilgrid.jobs import analyses, ingest, layers
from perilgrid.operators.combine import join_lookup
from perilgrid.plans import gold
from perilgrid.plans.lake import refresh_events
from perilgrid.sources.table import Table
from tests.rows import BASE_TIME, landed, values


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_duplicates_are_dropped_before_single_shuffle(spark, data_dir, plan_of):
    plan = plan_of(layers.conform_openaq(spark, data_dir))
    before_shuffle = plan[plan.index("Exchange") :]
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in before_shuffle
    assert "raw_json" not in plan


def test_filters_are_pushed_down_to_scan(spark, data_dir, plan_of):
    assert "EqualTo(parameter,pm25)" in plan_of(
        analyses.air_rolling_mean(spark, data_dir)
    )
    assert "GreaterThanOrEqual(longitude,68.0)" in plan_of(
        ingest.filter_scope(spark, data_dir)
    )


def test_active_alerts_prune_old_date_partitions(spark, lake, plan_of):
    refresh_events(lake, {USGS: landed(spark, USGS, {})}, BASE_TIME)
    plan = plan_of(gold.active_alerts(lake.events(), BASE_TIME + timedelta(days=7)))
    assert re.search(rf"PartitionFilters: \[[^]]*>= {BASE_TIME.date()}", plan)


def test_lookup_against_aggregate_uses_skew_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS load"
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"]).agg(
        F.max("count"), F.max("load")
    )
    assert joined_df.collect()[0][0] == 100_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("place", ["scratch", "table"])
def test_large_file_is_split_on_read_even_at_minimum_parallelism(
    spark, tmp_path, place
):
    isolated_spark = session.apply_defaults(spark.newSession())
    isolated_spark.conf.set("spark.sql.files.minPartitionNum", "1")
    df = isolated_spark.range(400_000, numPartitions=1).selectExpr(
        "sha2(string(id), 512) AS digest"
    )
    if place == "scratch":
        stored_df = scratch.materialize(df)
    else:
        table = Table(isolated_spark, str(tmp_path), "digests", rebalance=False)
        table.replace(df)
        stored_df = table.read()
    partition_sizes = values(stored_df.groupBy(F.spark_partition_id()).count(), "count")
    assert len(stored_df.inputFiles()) == 1
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 200_000


@pytest.fixture
def share(spark, monkeypatch):
    """Return a function that mocks the checkpoint directory, which is fixed at session startup."""
    original_get = type(spark.conf).get

    def mock_checkpoint_dir(checkpoint_dir: str | None) -> None:
        def mock_get(conf, key, *default):
            return (
                checkpoint_dir
                if key == "spark.checkpoint.dir"
                else original_get(conf, key, *default)
            )

        monkeypatch.setattr(type(spark.conf), "get", mock_get)
        monkeypatch.setattr(
            type(spark.sparkContext), "getCheckpointDir", lambda _: None
        )

    return mock_checkpoint_dir


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, share):
    share(str(tmp_path))
    df = scratch.materialize(spark.range(3))
    assert df.inputFiles()
    assert all(str(tmp_path) in path for path in df.inputFiles())


def test_cleanup_only_deletes_application_scratch_dirs(spark, tmp_path):
    with scratch.temporary_table(spark.range(3)) as df:
        data_file = Path(df.inputFiles()[0].removeprefix("file://"))
        assert data_file.exists()
    assert not data_file.exists()
    for external_path in (
        str(tmp_path),
        f"{scratch.create_scratch_folder(spark)}/../no-such-neighbour",
    ):
        assert not scratch.delete_scratch_folder(spark, external_path)
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir(spark, monkeypatch, share):
    share(None)
    monkeypatch.setattr(scratch, "is_local", lambda _: False)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark)


def test_cluster_defaults_are_valid_and_do_not_override_user_config(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda _: False)
    settings = session.default_settings(local=False, cores=2_000)
    # The RocksDB state store reads its options by prefix, so they aren't registered Spark configs.
    assert all(spark.conf.isModifiable(key) or ".rocksdb." in key for key in settings)
    assert settings.pop("spark.sql.shuffle.partitions") == "8000"

    cluster_spark = session.apply_defaults(spark.newSession())
    assert {key: cluster_spark.conf.get(key) for key in settings} == settings
    assert cluster_spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark._jvm.java.lang.Class.forName(
        settings["spark.sql.streaming.stateStore.providerClass"]
    )

"""Tests that the blockwise ordered operators match window functions partitioned by key."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from perilgrid.functions.times import HOUR
from perilgrid.operators import ordered
from tests.compare import assert_same_rows
from tests.rows import time_at, create_df, values

SCHEMA = "key string, time timestamp_ntz, value double"


@pytest.fixture(scope="module")
def series():
    """Return rows for a hot key, a null key and many small keys; times of day repeat across dates."""
    rng = random.Random(1)
    return [
        (key, time_at(minutes=20 * step), rng.choice([None, 0.0, rng.uniform(-50, 50)]))
        for key, size in (
            ("hot", 300),
            (None, 40),
            *((f"k{size}", size) for size in range(1, 20)),
        )
        for step in rng.sample(range(-400, 400), size)
    ]


@pytest.fixture
def small_blocks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_neighbours_match_lag_and_lead_across_partitions(spark, series, small_blocks):
    df = create_df(spark, SCHEMA, series)
    window = Window.partitionBy("key").orderBy("time")
    result_df = ordered.with_neighbours(df, ["key"], "time")
    row_json = F.to_json(F.struct("time", "value"))
    expected_df = df.select(
        "*",
        F.row_number().over(window).cast("bigint").alias("position"),
        F.lag(row_json).over(window).alias("previous"),
        F.lead(row_json).over(window).alias("following"),
    )
    json_columns = {name: F.to_json(name) for name in ("previous", "following")}
    assert_same_rows(result_df.withColumns(json_columns), expected_df)


def test_running_totals_match_window_sum_across_partitions(spark, series, small_blocks):
    df = create_df(spark, SCHEMA, series)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn(
        "total_before", F.zeroifnull(F.sum("value").over(preceding_window))
    )
    assert_same_rows(
        ordered.with_total_before(df, ["key"], ["time"], F.col("value")), expected_df
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(
    spark, small_blocks
):
    skewed_df = spark.range(8000).selectExpr("'hot' AS key", "0 AS time", "id")
    totals_df = ordered.with_total_before(skewed_df, ["key"], ["time", "id"], F.lit(1))
    partition_counts_df = (
        totals_df.filter("total_before = id").groupBy(F.spark_partition_id()).count()
    )
    partition_sizes = values(partition_counts_df, "count")
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 4500


def test_rolling_24h_matches_brute_force_and_ignores_expired_outliers(spark, series):
    series = [
        *series,
        ("hot", time_at(seconds=1), 1e30),
        ("hot", time_at(days=2, seconds=1), math.inf),
    ]
    series += [("hot", series[0][1], 7.0)]
    value = F.col("value")
    result_rows = ordered.with_rolling_24h(
        create_df(spark, SCHEMA, series),
        ["key"],
        "time",
        {"total": value},
        {"least": value},
    ).collect()
    assert len(result_rows) == len(series)
    for row in result_rows:
        start = row.time - timedelta(days=1)
        window_values = [
            v
            for k, t, v in series
            if k == row.key and start < t <= row.time and v is not None
        ]
        assert (row.total, row.least) == (
            pytest.approx(sum(window_values)),
            min(window_values, default=None),
        )


def test_percentiles_are_exact_values_without_interpolation(spark, small_blocks):
    rng = random.Random(2)
    weighted_rows = [
        ("k", v / 7, rng.randint(1, 5)) for v in rng.sample(range(-9000, 9000), 500)
    ]
    weighted_rows += [("even", float(v), 1) for v in range(1, 21)]
    df = create_df(spark, "key string, value double, weight bigint", weighted_rows)
    result_df = ordered.exact_percentiles(
        df, ["key"], "value", "weight", {"p50": 50, "p95": 95}
    )
    expanded_values = sorted(
        v for key, v, weight in weighted_rows if key == "k" for _ in range(weight)
    )
    p50, p95 = (
        expanded_values[math.ceil(len(expanded_values) * percent / 100) - 1]
        for percent in (50, 95)
    )
    assert values(result_df, "key", "p50", "p95") == [
        ("even", 10.0, 19.0),
        ("k", p50, p95),
    ]


def test_gap_equal_to_threshold_continues_session(spark):
    spans = [
        ("k", time_at(), time_at(minutes=10)),
        ("k", time_at(minutes=70), time_at(minutes=70)),
    ]
    spans.append(("k", time_at(minutes=130, microseconds=1), time_at(minutes=140)))
    df = create_df(
        spark, "key string, started_at timestamp_ntz, ended_at timestamp_ntz", spans
    )
    assert values(ordered.sessionize_spans(df, ["key"], HOUR), "stretch") == [1, 1, 2]

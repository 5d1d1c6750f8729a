"""Test that approximate aggregations match exact results within their stated error bounds."""

import math
from datetime import date

import pytest

from perilgrid.analytics import estimates
from perilgrid.jobs import analyses
from perilgrid.jobs.sql import statement
from tests.compare import connect, sample_dir
from tests.rows import values


@pytest.fixture(scope="module")
def sample():
    return sample_dir("sf0.1")


@pytest.fixture(scope="module")
def exact(sample):
    with connect(sample) as conn:
        for name in ("bronze_openaq", "landed_records", "index_cells"):
            conn.execute(f"CREATE TABLE {name} AS {statement(name)}")
        yield lambda sql: conn.execute(sql).fetchall()


def test_approx_quantiles_are_within_rank_error(spark, sample, exact):
    exact_rows = exact(
        "SELECT country, parameter, list(value ORDER BY value)"
        " FROM bronze_openaq WHERE value >= 0 GROUP BY ALL"
    )
    groups = {
        (country, parameter): readings for country, parameter, readings in exact_rows
    }
    actual = analyses.approx_air_quantiles(spark, sample).collect()
    assert len(actual) == len(groups)
    for row in actual:
        readings = groups[row.country, row.parameter]
        assert row.readings == len(readings)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * row.readings), 1)
            assert (
                estimate
                in readings[
                    min_rank - 1 : math.ceil((quantile + 0.005) * row.readings) + 1
                ]
            )


def test_estimates_distinct_cells_per_period_from_stored_daily_sketches(
    spark, sample, exact, lake
):
    from_clause = "landed_records JOIN index_cells USING (latitude, longitude)"
    period_starts = {
        "day": "_ingested_at::DATE",
        "month": "date_trunc('month', _ingested_at)::DATE",
        "all": "NULL::DATE",
    }
    count_exprs = "count(*), count(DISTINCT h3_index_res7)"
    expected = {
        (feed, grain, day): (row_count, pytest.approx(cell_count, rel=0.05, abs=2))
        for grain, start_expr in period_starts.items()
        for feed, day, row_count, cell_count in exact(
            f"SELECT source, {start_expr}, {count_exprs} FROM {from_clause} GROUP BY ALL"
        )
    }
    actual = analyses.approx_affected_cells(spark, sample, lake.root).collect()
    assert {tuple(row[:3]): tuple(row[3:]) for row in actual} == expected

    week_df = estimates.estimate_cells_in_period(
        lake.table("daily_cell_sketches").read(), date(2024, 1, 1), date(2024, 1, 7)
    )
    date_filter = "_ingested_at::DATE BETWEEN '2024-01-01' AND '2024-01-07'"
    assert values(week_df, *week_df.columns) == [
        (feed, row_count, pytest.approx(cell_count, rel=0.05, abs=2))
        for feed, row_count, cell_count in exact(
            f"SELECT source, {count_exprs} FROM {from_clause} WHERE {date_filter} GROUP BY ALL ORDER BY 1"
        )
    ]


def test_heavy_hitters_include_frequent_keys_and_exclude_rare_keys(
    spark, sample, exact
):
    exact_counts = exact(
        "SELECT source, record_id, count(*), sum(count(*)) OVER (PARTITION BY source)"
        " FROM landed_records WHERE record_id IS NOT NULL GROUP BY source, record_id"
    )
    heavy_hitters = {
        tuple(row[:2]): row
        for row in analyses.approx_heavy_keys(spark, sample).collect()
    }
    assert heavy_hitters and set(heavy_hitters) <= {row[:2] for row in exact_counts}
    for source, key, row_count, total in exact_counts:
        if row := heavy_hitters.get((source, key)):
            assert row.feed_rows == total
            assert row_count >= 0.005 * total >= abs(row.approx_rows - row_count)
        else:
            assert row_count < 0.01 * total

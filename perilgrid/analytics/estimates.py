"""Approximate aggregations using mergeable, fixed-size sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.hexgrid import FINE
from perilgrid.functions.numbers import is_non_negative
from perilgrid.functions.sphere import on_globe
from perilgrid.operators.cells import with_cell

# 2**14 buckets give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# The frequent-items sketch's count error is at most 3.5 * total rows / items tracked.
_MAX_ITEMS_TRACKED = 10_000


def estimate_air_quantiles(air: DataFrame) -> DataFrame:
    """Estimate quantiles of bronze readings per country and pollutant, without interpolation."""
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        air.filter(is_non_negative(F.col("value")))
        .groupBy("country", "parameter")
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def daily_cell_sketches(records: DataFrame) -> DataFrame:
    """Compute the landed row count and an HLL sketch of cells per feed and ingestion date."""
    day = F.col("_ingested_at").cast("date").alias("day")
    return (
        with_cell(records.filter(on_globe()), FINE)
        .groupBy("source", day)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("cell", _HLL_LG_CONFIG_K).alias("cells"),
        )
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy("source", *keys).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("cells")).alias("approx_cells"),
    )


def estimate_cells_in_period(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Merge daily sketches in an inclusive range into per-feed row and distinct cell counts."""
    return _merge_sketches(sketches.filter(F.col("day").between(start_date, end_date)))


def estimate_cells_per_grain(sketches: DataFrame) -> DataFrame:
    """Return each feed's row count and approximate distinct cells by day, by month and overall."""
    period_starts = {
        "day": F.col("day"),
        "month": F.trunc("day", "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = F.create_map(
        *(F.lit(item) for pair in period_starts.items() for item in pair)
    )
    exploded = sketches.select("*", F.explode(periods).alias("grain", "period_start"))
    return _merge_sketches(exploded, "grain", "period_start")


def find_heavy_hitters(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the most frequent record ids in each feed.

    Returns every id with at least ``min_share`` of the feed's rows, and none with under half of
    that. Each task shuffles one fixed-size sketch per feed, regardless of id cardinality.
    """
    max_items = max(_MAX_ITEMS_TRACKED, int(100 / min_share))
    top_k = F.call_function(
        "approx_top_k", F.col("record_id"), F.lit(int(2 / min_share)), F.lit(max_items)
    )
    return (
        records.dropna(subset="record_id")
        .groupBy("source")
        .agg(top_k.alias("top"), F.count("*").alias("feed_rows"))
        .select(
            "source", F.inline("top").alias("record_id", "approx_rows"), "feed_rows"
        )
        .filter(F.col("approx_rows") >= 0.75 * min_share * F.col("feed_rows"))
    )

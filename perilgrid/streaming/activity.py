"""Live feed metrics: hourly air quality, sliding-window fire counts and station uptime.

Late rows are never dropped, and the streaming queries are stateless. Running aggregates are stored
in date-partitioned tables, and each micro-batch reads only the partitions for its own dates.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perilgrid.feeds import FIRMS
from perilgrid.functions.hexgrid import COARSE
from perilgrid.functions.numbers import is_non_negative
from perilgrid.functions.times import DAY, HOUR, at_clock, slot_index, slot_start
from perilgrid.operators.cells import index_cells
from perilgrid.operators.ordered import sessionize_spans
from perilgrid.plans.bronze import is_valid
from perilgrid.plans.lake import Lake
from perilgrid.sources.table import Table
from perilgrid.streaming.runner import start_foreach_batch
from perilgrid.streaming.state import update_running_totals, deduplicate_batch

# Window duration and slide interval for fire counts.
FIRE_WINDOW, FIRE_SLIDE = DAY, timedelta(hours=6)

_AIR_TABLE = "live_hourly_air"
_FIRE_TABLE = "live_fire_counts"
_UPTIME_TABLE = "live_station_hours"


def _slot_table(lake: Lake, name: str) -> Table:
    return lake.table(name, "day")


def _start_running_aggregates(
    lake: Lake,
    name: str,
    events: DataFrame,
    group_cols: list[Column | str],
    metrics: dict[str, tuple[Callable, Column]],
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that deduplicates a stream and aggregates it by ``group_cols`` and ``day``.

    ``metrics`` maps each metric name to its aggregate function and per-row input value.
    """
    metric_cols = [value.alias(metric) for metric, (_, value) in metrics.items()]
    agg_funcs = {metric: agg_func for metric, (agg_func, _) in metrics.items()}

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_batch(
            _slot_table(lake, f"{name}_seen"), batch_df, batch_id
        )
        update_running_totals(
            _slot_table(lake, name),
            new_df.select(*group_cols, "day", *metric_cols),
            batch_id,
            agg_funcs,
        )

    return start_foreach_batch(events, aggregate_batch, lake.checkpoint(name), every)


def _one() -> Column:
    return F.lit(1).cast("bigint")


def start_hourly_air(
    lake: Lake, readings: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start updating :func:`hourly_air`. Duplicates count once; corrected readings count as new."""
    value = F.col("value")
    time = F.col("reading_time")
    valid_df = readings.dropna(subset=["location_id", "reading_time"]).filter(
        is_non_negative(value)
    )
    day = time.cast("date").alias("day")
    events = valid_df.select("location_id", "country", "parameter", time, value, day)
    group_cols = ["country", "parameter", slot_index(time, HOUR).alias("slot")]
    metrics = {
        "readings": (F.sum, _one()),
        "total_value": (F.sum, value),
        "max_value": (F.max, value),
    }
    return _start_running_aggregates(
        lake, _AIR_TABLE, events, group_cols, metrics, every
    )


def hourly_air(lake: Lake) -> DataFrame:
    """Return the count, mean and maximum of readings per country, pollutant and hour."""
    return (
        _slot_table(lake, _AIR_TABLE)
        .read()
        .select(
            "country",
            "parameter",
            slot_start(F.col("slot"), HOUR).alias("hour_start"),
            "readings",
            (F.col("total_value") / F.col("readings")).alias("mean_value"),
            "max_value",
        )
    )


def start_fire_counts(
    lake: Lake, detections: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start updating :func:`fire_counts`. Counts are stored per slot and shared across windows."""
    time = F.col("event_time")
    cell_col = COARSE.id_column
    valid_df = (
        detections.filter(is_valid(FIRMS))
        .withColumn("event_time", at_clock(F.col("acq_date"), F.col("acq_time")))
        .dropna(subset="event_time")
    )
    day = time.cast("date").alias("day")
    events = index_cells(valid_df, [COARSE]).select("event_id", cell_col, time, day)
    group_cols = [cell_col, slot_index(time, FIRE_SLIDE).alias("slot")]
    metrics = {"detections": (F.sum, _one()), "last_seen_at": (F.max, time)}
    return _start_running_aggregates(
        lake, _FIRE_TABLE, events, group_cols, metrics, every
    )


def fire_counts(lake: Lake) -> DataFrame:
    """Return the distinct detection count and latest time per coarse cell and sliding window."""
    slot = F.col("slot")
    window_start_slots = F.explode(
        F.sequence(slot - (FIRE_WINDOW // FIRE_SLIDE - 1), slot)
    )
    return (
        _slot_table(lake, _FIRE_TABLE)
        .read()
        .withColumn("slot", window_start_slots)
        .groupBy(COARSE.id_column, slot_start(slot, FIRE_SLIDE).alias("window_start"))
        .agg(
            F.sum("detections").alias("detections"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )


def start_station_uptime(
    lake: Lake, readings: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Start updating :func:`station_uptime` with each station's first and last report per hour."""
    time = F.col("reading_time")
    reports = readings.select(
        "location_id", time, time.cast("date").alias("day")
    ).dropna()
    group_cols = ["location_id", slot_index(time, HOUR).alias("slot")]
    metrics = {
        "started_at": (F.min, time),
        "ended_at": (F.max, time),
        "report_times": (F.sum, _one()),
    }
    return _start_running_aggregates(
        lake, _UPTIME_TABLE, reports, group_cols, metrics, every
    )


def station_uptime(lake: Lake) -> DataFrame:
    """Return each station's uptime sessions, with at most an hour between consecutive reports.

    Hourly rows are sessionized at read time, so a late report that closes a gap only updates
    the row for its own hour.
    """
    hourly_df = _slot_table(lake, _UPTIME_TABLE).read()
    return (
        sessionize_spans(hourly_df, ["location_id"], HOUR)
        .groupBy("location_id", "stretch")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("report_times").alias("report_times"),
        )
        .drop("stretch")
    )

"""Run logging and detection of failed and missed polls."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from time import time_ns

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.text import map_label
from perilgrid.functions.times import (
    seconds_between,
    slot_index,
    slot_start,
    utc,
    utc_now,
)
from perilgrid.operators.combine import union_all
from perilgrid.operators.ordered import with_neighbours, with_total_before
from perilgrid.plans.lake import Lake
from perilgrid.sources.schemas import INPUTS, conform_to_schema

# How often each feed is polled.
POLL_INTERVALS = {
    "usgs": timedelta(minutes=5),
    "gdacs": timedelta(minutes=15),
    "firms": timedelta(minutes=30),
    "openaq": timedelta(minutes=60),
    "eonet": timedelta(minutes=30),
}

# Evaluation interval and lookback window of the failure alert.
ALERT_INTERVAL = timedelta(minutes=15)
ALERT_WINDOW = timedelta(hours=1)


@contextmanager
def logged_run(lake: Lake, name: str) -> Iterator[None]:
    """Append the wrapped step's outcome to the lake's run log, using the poller log schema."""
    status, message = "OK", None
    try:
        yield
    except BaseException as error:
        status, message = "ERROR", f"{type(error).__name__}: {error}"
        raise
    finally:
        entry = (time_ns(), name, status, utc(utc_now()), message)
        schema = INPUTS["poller_runs"]
        entry_df = lake.spark.range(1).withColumns(dict(zip(schema, map(F.lit, entry))))
        lake.runs.append(conform_to_schema(entry_df, schema))


def _runs_with_status(runs: DataFrame, *statuses: str) -> DataFrame:
    """Return timestamped runs with one of the given statuses, dropping duplicate log rows."""
    matching = runs.filter(
        F.col("status").isin(*statuses) & F.col("run_time").isNotNull()
    )
    return matching.select("run_id", "source", "status", "run_time").distinct()


def find_recent_failures(
    runs: DataFrame, as_of: datetime, window: timedelta = ALERT_WINDOW
) -> DataFrame:
    """Return failed runs in the window ending at ``as_of``. Any result triggers the alert."""
    in_window = (F.col("run_time") > utc(as_of - window)) & (
        F.col("run_time") <= utc(as_of)
    )
    return runs.filter((F.col("status") == "ERROR") & in_window).distinct()


def alert_history(
    runs: DataFrame,
    interval: timedelta = ALERT_INTERVAL,
    window: timedelta = ALERT_WINDOW,
) -> DataFrame:
    """Summarize failures per feed for every alert check with failures in its window."""
    if window % interval:
        raise ValueError("The alert's window must be a whole number of intervals.")
    # A failure at exactly the check time is included in that check.
    first_check = (
        slot_index(F.col("run_time") - F.lit(timedelta(microseconds=1)), interval) + 1
    )
    checks = F.explode(F.sequence(first_check, first_check + (window // interval - 1)))
    return (
        _runs_with_status(runs, "ERROR")
        .withColumn("check", checks)
        .groupBy(slot_start(F.col("check"), interval).alias("checked_at"), "source")
        .agg(
            F.count("*").alias("failed_runs"),
            F.min("run_time").alias("first_failure_at"),
            F.max("run_time").alias("last_failure_at"),
        )
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Group each feed's consecutive failed polls into outages, the periods to backfill.

    Runs are grouped by their count of preceding successes, which is the same for all failures in
    an outage and for the success that ends it.
    """
    is_failure = F.col("status") == "ERROR"
    run_time = F.col("run_time")
    outcomes = _runs_with_status(runs, "OK", "ERROR")
    success_flag = (~is_failure).cast("bigint")
    numbered = with_total_before(
        outcomes, ["source"], ["run_time", "run_id"], success_flag
    )
    first_failure = F.min(F.when(is_failure, F.struct("run_time", "run_id")))
    return (
        numbered.groupBy("source", "total_before")
        .agg(
            first_failure["run_id"].alias("first_run_id"),
            first_failure["run_time"].alias("started_at"),
            F.max(F.when(is_failure, run_time)).alias("last_failure_at"),
            F.count_if(is_failure).alias("failed_runs"),
            F.max(F.when(~is_failure, run_time)).alias("recovered_at"),
        )
        .filter(F.col("failed_runs") > 0)
        .drop("total_before")
    )


def find_polling_gaps(
    runs: DataFrame,
    as_of: datetime,
    intervals: Mapping[str, timedelta] = POLL_INTERVALS,
) -> DataFrame:
    """Return gaps up to ``as_of`` in which a poll was due but no run was logged.

    A poller that never starts logs no failure, so the failure alert can't detect these gaps. An
    ongoing gap has a null ``next_run_at``. A feed with no runs gets a row with only ``source`` set.
    """
    seconds = {
        source: interval.total_seconds() for source, interval in intervals.items()
    }
    logged = runs.filter(
        F.col("source").isin(*seconds) & (F.col("run_time") <= utc(as_of))
    )
    ordered_runs = with_neighbours(
        logged.select("source", "run_time").distinct(), ["source"], "run_time"
    )
    last_run_at = F.col("run_time")
    next_run_at = F.col("following.run_time")
    gap_seconds = seconds_between(last_run_at, F.coalesce(next_run_at, utc(as_of)))
    # Runs start slightly late, so round each gap to the nearest whole number of intervals.
    polls_due = F.floor(gap_seconds / map_label(F.col("source"), seconds) + 0.5)
    gaps = ordered_runs.filter(polls_due > 1).select(
        "source",
        last_run_at.alias("last_run_at"),
        next_run_at.alias("next_run_at"),
        (polls_due - 1).alias("missed_polls"),
    )
    scheduled = runs.sparkSession.range(1).select(
        F.explode(F.lit(list(seconds))).alias("source")
    )
    never_run = scheduled.join(
        logged.select("source").distinct(), "source", "left_anti"
    )
    return union_all([gaps, never_run])

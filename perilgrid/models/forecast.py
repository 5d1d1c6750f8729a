"""Forecast each station's PM2.5 one hour ahead.

Pollution varies multiplicatively, so the model works in log space. It predicts an hour's deviation
from the station's baseline using recent deviations and the station's daily seasonality. Baseline
and seasonality are running aggregates over earlier hours only, which prevents data leakage. Each
station has one row per hour, so even the largest fits in a window partition.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.analytics.air import filter_pm25_readings
from perilgrid.functions.numbers import or_zero
from perilgrid.functions.times import HOUR, slot_index, slot_start, utc
from perilgrid.models.linear import fit_linear
from perilgrid.scratch import materialize

# Trailing window sizes, in hours, for the mean deviation features.
LOOKBACK_HOURS = (1, 2, 3, 6, 24)

# A value this many times above or below the baseline is treated as an outlier, unless it persists.
GLITCH_FACTOR = 7

# A prior of this many zero-deviation hours shrinks seasonality estimated from a short history.
_CYCLE_PRIOR_HOURS = 24

# Physical upper bound; the cap keeps one extreme value from skewing a station's baseline.
_MAX_VALUE = 100_000.0


def aggregate_hourly_values(air: DataFrame) -> DataFrame:
    """Return the mean PM2.5 value, as ``actual``, per station and ``hour`` index."""
    hour = slot_index(F.col("reading_time"), HOUR).alias("hour")
    readings = filter_pm25_readings(air)
    return readings.groupBy("location_id", hour).agg(F.avg("value").alias("actual"))


def _with_lag_features(hourly_df: DataFrame) -> DataFrame:
    """Add ``previous_value``, ``level`` (baseline), ``departure`` (deviation) and ``inputs``."""
    station_window = Window.partitionBy("location_id").orderBy("hour")
    history_window = station_window.rangeBetween(Window.unboundedPreceding, -1)
    log_value = F.log1p(F.least("actual", F.lit(_MAX_VALUE)))
    deviation = F.col("departure")
    raw_deviation = log_value - F.col("level")
    threshold = math.log(GLITCH_FACTOR)
    is_plausible = (F.abs(raw_deviation) < threshold) | (
        F.abs(log_value - F.log1p("previous_value")) < threshold / 2
    )

    def daily_phase(hours_ago: int) -> Column:
        return F.pmod(F.col("hour") - hours_ago, F.lit(24)) * (2 * math.pi / 24)

    def estimate_seasonality(hours_ago: int) -> Column:
        fourier_terms = (
            F.sum(deviation * basis(daily_phase(0))).over(history_window)
            * basis(daily_phase(hours_ago))
            for basis in (F.sin, F.cos)
        )
        return (
            2
            * sum(fourier_terms)
            / (F.count(deviation).over(history_window) + _CYCLE_PRIOR_HOURS)
        )

    rolling_means = [
        F.avg(deviation).over(station_window.rangeBetween(-lookback, -1))
        for lookback in LOOKBACK_HOURS
    ]
    inputs = [
        F.coalesce(*rolling_means[start:]) for start in range(len(rolling_means))
    ] + [estimate_seasonality(0), estimate_seasonality(2)]
    return (
        hourly_df.withColumn(
            "previous_value", F.max("actual").over(station_window.rangeBetween(-1, -1))
        )
        .withColumn("level", F.avg(log_value).over(history_window))
        .withColumn("departure", F.when(is_plausible, raw_deviation))
        .withColumn("inputs", F.array(*map(or_zero, inputs)))
    )


def forecast_next_hour(air: DataFrame, train_before: datetime) -> DataFrame:
    """Fit on hours before ``train_before``; forecast later hours whose previous hour has data."""
    hourly_df = _with_lag_features(aggregate_hourly_values(air)).dropna(
        subset="previous_value"
    )
    hourly_df = materialize(
        hourly_df.withColumn("hour_start", slot_start(F.col("hour"), HOUR))
    )
    hour_start = F.col("hour_start")
    predicted_deviation = fit_linear(
        hourly_df.filter(hour_start + F.lit(HOUR) <= utc(train_before)).dropna(
            subset="departure"
        ),
        inputs=[F.col("inputs")[index] for index in range(len(LOOKBACK_HOURS) + 2)],
        target=F.col("departure"),
    )
    predicted = F.greatest(F.expm1(F.col("level") + predicted_deviation), F.lit(0.0))
    return hourly_df.filter(hour_start >= utc(train_before)).select(
        "location_id",
        hour_start,
        "actual",
        "previous_value",
        F.least(predicted, F.lit(_MAX_VALUE)).alias("predicted"),
    )

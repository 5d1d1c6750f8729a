"""Distinguish air sensor faults from real pollution events.

Pollution rises and falls gradually, so readings next to a real peak are also high. A fault is a
jump and return, over one or a few readings, far larger than the sensor's typical step. Baselines
are computed per station and pollutant using medians, which are robust to the faults themselves.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.feeds import OPENAQ
from perilgrid.functions.numbers import finite_or_null
from perilgrid.functions.severity import SEVERE_LEVELS, air_level
from perilgrid.operators.combine import join_lookup, union_all
from perilgrid.plans.silver import hazard_id
from perilgrid.scratch import materialize

# Consecutive readings further apart than this are not treated as neighbours.
NEIGHBOUR_GAP = timedelta(hours=3)

# Maximum consecutive readings in one spike or dropout; longer runs count as a real change.
MAX_BURST_LENGTH = 4

# A fault deviates from the expected value by this many median steps, and by at least this factor.
FAULT_STEPS, FAULT_FACTOR = 8.0, 4.0

# Three or more equal readings in a row mean a stuck sensor if its ``pair_share`` is below this.
STUCK_BELOW_PAIR_SHARE = 0.02

# Minimum number of readings needed to compute a sensor's baseline.
MIN_READINGS = 8

_SENSOR_KEY = ("location_id", "parameter")

# Fraction of the median value added before taking ratios, so that they stay finite at 0.
_NOISE_FLOOR = 0.05


def _with_neighbouring_values(readings: DataFrame) -> DataFrame:
    """Add ``around``: the values from ``MAX_BURST_LENGTH`` readings before to as many after.

    The window is partitioned by sensor and day to bound partition size. Readings near midnight are
    replicated into the adjacent day, where they serve only as neighbours.
    """
    time = F.col("reading_time")
    overlap = F.lit(MAX_BURST_LENGTH * NEIGHBOUR_GAP)
    days = F.sequence((time - overlap).cast("date"), (time + overlap).cast("date"))
    window = Window.partitionBy(*_SENSOR_KEY, "day").orderBy(time)

    def get_neighbour_value(offset: int) -> Column:
        time_gap = F.abs(F.lead(time, offset).over(window) - time)
        is_neighbour = time_gap <= F.lit(abs(offset) * NEIGHBOUR_GAP)
        return F.when(is_neighbour, F.lead("value", offset).over(window))

    neighbour_values = F.array(
        *map(get_neighbour_value, range(-MAX_BURST_LENGTH, MAX_BURST_LENGTH + 1))
    )
    replicated = readings.withColumn("day", F.explode(days)).withColumn(
        "around", neighbour_values
    )
    return replicated.filter(F.col("day") == time.cast("date")).drop("day")


def _value_at(offset: int) -> Column:
    return F.col("around")[MAX_BURST_LENGTH + offset]


def _run_offsets(*lengths: int) -> Iterator[range]:
    """Return the offsets of every run of the given lengths that includes the current reading."""
    return (range(start, start + n) for n in lengths for start in range(1 - n, 1))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def compute_sensor_baselines(readings: DataFrame) -> DataFrame:
    """Compute baseline statistics for each sensor.

    ``usual_value`` is the median value, ``usual_step`` the median absolute log ratio between
    consecutive readings, and ``pair_share`` the number of runs of equal values per reading.
    """
    value = F.col("value")
    prev_value = _value_at(-1)
    next_value = _value_at(1)
    log_step = F.when(
        (value > 0) & (prev_value > 0), F.abs(F.log(value) - F.log(prev_value))
    )
    is_run_end = (value == prev_value) & ~value.eqNullSafe(next_value)
    return (
        readings.groupBy(*_SENSOR_KEY)
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(value, 0.5, 1000).alias("usual_value"),
            F.percentile_approx(log_step, 0.5, 1000).alias("usual_step"),
            (F.count_if(is_run_end) / F.count("*")).alias("pair_share"),
        )
        .filter(F.col("readings") >= MIN_READINGS)
        .drop("readings")
    )


def flag_sensor_faults(air: DataFrame) -> DataFrame:
    """Label each bronze reading that has a time and a value with its ``fault``, or null if none.

    A fault is ``impossible`` (negative or infinite), a ``spike``, a ``dropout`` or ``stuck``.
    ``raises_alert`` indicates whether the reading would become a severe event in the silver layer.
    """
    value = F.col("value")
    prev_value = _value_at(-1)
    next_value = _value_at(1)
    baseline = F.col("usual_value")
    readings = materialize(
        air.dropna(subset=["reading_time", "value"]).select(*OPENAQ.key, value)
    )
    is_valid = (finite_or_null(value) >= 0).eqNullSafe(True)
    with_neighbours = materialize(_with_neighbouring_values(readings.filter(is_valid)))
    ratio_threshold = F.greatest(
        F.exp(F.col("usual_step") * FAULT_STEPS), F.lit(FAULT_FACTOR)
    )

    def is_outlier_run(run: range, upwards: bool) -> Column:
        """Check whether an entire run is far from both adjacent readings and from the baseline."""
        run_values = F.array(*map(_value_at, run))
        adjacent = (_value_at(run.start - 1), _value_at(run.stop))
        high = F.array_min(run_values) if upwards else F.least(*adjacent, baseline)
        low = F.greatest(*adjacent, baseline) if upwards else F.array_max(run_values)
        noise_floor = F.when(baseline > 0, baseline * _NOISE_FLOOR)
        # A run of several readings at the edge of the data may be the start of a real event.
        is_bounded = F.lit(len(run) == 1) | (
            adjacent[0].isNotNull() & adjacent[1].isNotNull()
        )
        return is_bounded & (high + noise_floor > ratio_threshold * (low + noise_floor))

    bursts = list(_run_offsets(*range(1, MAX_BURST_LENGTH + 1)))
    is_repeated = _any(
        (_value_at(a) == _value_at(b)) & (_value_at(b) == _value_at(c))
        for a, b, c in _run_offsets(3)
    )
    is_implausible = (F.col("pair_share") < STUCK_BELOW_PAIR_SHARE) | (
        value > ratio_threshold * baseline
    )
    fault = (
        F.when(~is_valid, "impossible")
        .when(_any(is_outlier_run(run, upwards=True) for run in bursts), "spike")
        .when(_any(is_outlier_run(run, upwards=False) for run in bursts), "dropout")
        .when(is_repeated & is_implausible, "stuck")
    )
    all_readings = union_all([with_neighbours, readings.filter(~is_valid)])
    return join_lookup(
        all_readings, compute_sensor_baselines(with_neighbours), _SENSOR_KEY
    ).select(
        hazard_id(OPENAQ).alias("hazard_id"),
        *readings.columns,
        baseline,
        F.coalesce(
            (prev_value + next_value) / 2, prev_value, next_value, baseline
        ).alias("expected_value"),
        fault.alias("fault"),
        air_level(F.col("parameter"), value).isin(*SEVERE_LEVELS).alias("raises_alert"),
    )

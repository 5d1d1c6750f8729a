"""Earthquake analytics: match alerts to the seismic feed and build aftershock sequences."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.numbers import or_zero
from perilgrid.functions.severity import PLAUSIBLE_MAGNITUDE_RANGE
from perilgrid.functions.sphere import EARTH_RADIUS_KM, POSITION_COLUMNS, distance_km
from perilgrid.functions.times import EPOCH, SECOND, seconds_between, slot_index, utc
from perilgrid.operators.combine import join_on, join_lookup, union_all
from perilgrid.operators.graphs import trace_roots
from perilgrid.operators.proximity import (
    MARGIN_KM,
    expand_to_nearby_tiles,
    with_tile,
    join_within_distance,
)
from perilgrid.scratch import materialize

# Maximum time difference and distance for matching an earthquake across feeds.
MATCH_GAP, MATCH_KM = timedelta(seconds=60), 100.0

# Maximum time after, and distance from, a larger quake for a quake to count as its aftershock.
AFTERSHOCK_SPAN = timedelta(days=7)
AFTERSHOCK_KM = 50.0

# Quakes are joined directly if the average quake's (tile, time slot) bucket holds at most this many
# quakes and no bucket holds more than its square.
MAX_SLOT_DENSITY = 32
_WINDOW_GROWTH_FACTOR = 16

_ORIGIN_COLUMNS = ("event_time", *POSITION_COLUMNS)


def match_alerts(
    alerts: DataFrame,
    quakes: DataFrame,
    gap: timedelta = MATCH_GAP,
    radius_km: float = MATCH_KM,
) -> DataFrame:
    """Match each bronze earthquake alert to the in-range bronze quake that is closest in time."""
    time = F.col("event_time")
    quake_alerts = alerts.filter(F.col("event_type") == "EQ").withColumnRenamed(
        "event_id", "alert_id"
    )
    slots = F.sequence(
        slot_index(time - F.lit(gap), 2 * gap), slot_index(time + F.lit(gap), 2 * gap)
    )
    probes = (
        quake_alerts.select(*_ORIGIN_COLUMNS)
        .distinct()
        .withColumn("slot", F.explode(slots))
    )
    candidates = (
        quakes.dropna(subset="event_time")
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(
            F.count("*").alias("ids"),
            F.min(F.struct("event_id", "magnitude")).alias("first"),
        )
        .withColumn("slot", slot_index(time, 2 * gap))
    )
    match = F.struct(
        F.abs(seconds_between(time, F.col("other.event_time"))).alias("seconds_apart"),
        F.col("other.first.event_id").alias("quake_id"),
        "other.first.magnitude",
        "distance_km",
    )
    best_matches = (
        join_within_distance(
            probes, candidates, radius_km, 4 * radius_km, also_on=("slot",)
        )
        .filter(F.col("other.event_time").between(time - F.lit(gap), time + F.lit(gap)))
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(F.sum("other.ids").alias("candidates"), F.min(match).alias("match"))
    )
    return join_lookup(quake_alerts, best_matches, _ORIGIN_COLUMNS).select(
        "alert_id",
        or_zero("candidates").alias("candidate_count"),
        "match.quake_id",
        "match.magnitude",
        "match.seconds_apart",
        "match.distance_km",
    )


def build_aftershock_sequences(
    quakes: DataFrame,
    lookback: timedelta = AFTERSHOCK_SPAN,
    radius_km: float = AFTERSHOCK_KM,
    max_crowding: float = MAX_SLOT_DENSITY,
) -> DataFrame:
    """Return the parent, main shock, generation and sequence size of each valid bronze quake.

    Valid quakes have a timestamp and a plausible magnitude. A quake's parent is the most recent
    earlier, larger quake in range. In a swarm that is nearly always one of the last few, so the
    search starts with a short, sparse window and widens only for unmatched quakes. A parent found
    in a short window is also the most recent in any wider one.
    """
    is_valid = F.col("event_time").isNotNull() & F.col("magnitude").between(
        *PLAUSIBLE_MAGNITUDE_RANGE
    )
    quakes = materialize(
        quakes.filter(is_valid).select("event_id", "magnitude", *_ORIGIN_COLUMNS)
    )
    deduplicated = quakes.groupBy("magnitude", *_ORIGIN_COLUMNS).agg(
        F.min("event_id").alias("event_id")
    )
    candidates = materialize(with_tile(deduplicated, radius_km))

    matched_dfs, unmatched = [], quakes
    for window, is_dense in _plan_search_windows(candidates, lookback, max_crowding):
        parents = _find_parent_quakes(
            unmatched, candidates, window, radius_km, is_dense
        )
        joined = materialize(unmatched.join(parents, "event_id", "left"))
        matched_dfs.append(joined.dropna(subset="parent"))
        unmatched = joined.filter(F.col("parent").isNull()).drop("parent")

    links = union_all([*matched_dfs, unmatched]).select(
        F.col("event_id").alias("node"), "parent"
    )
    hierarchy = trace_roots(links)
    return join_lookup(hierarchy, hierarchy.groupBy("root").count(), ["root"]).select(
        F.col("node").alias("event_id"),
        F.col("parent").alias("parent_id"),
        F.col("root").alias("main_shock_id"),
        F.col("depth").alias("generation"),
        F.col("count").alias("sequence_size"),
    )


def _plan_search_windows(
    candidates: DataFrame, window: timedelta, max_crowding: float
) -> list[tuple[timedelta, bool]]:
    """Return ``(window, is_dense)`` pairs, from the widest sparse window up to ``window``."""
    bucket_sizes = candidates.groupBy(
        "tile", slot_index(F.col("event_time"), window)
    ).count()
    mean_size = F.sum(F.pow("count", 2)) / F.sum("count")
    max_size = F.max("count")
    density = bucket_sizes.agg(F.greatest(mean_size, F.sqrt(max_size))).first()[0] or 0
    is_dense = density > max_crowding
    shorter_window = window // (_WINDOW_GROWTH_FACTOR * SECOND) * SECOND
    prior_windows = (
        _plan_search_windows(candidates, shorter_window, max_crowding)
        if is_dense and shorter_window
        else []
    )
    return [*prior_windows, (window, is_dense)]


def _find_parent_quakes(
    quakes: DataFrame,
    candidates: DataFrame,
    window: timedelta,
    radius_km: float,
    is_dense: bool,
) -> DataFrame:
    """Return the ``parent`` of each quake that has one within the window."""
    time, other = F.col("event_time"), F.col("other")
    slot = slot_index(time, window)
    probes = expand_to_nearby_tiles(quakes, radius_km, radius_km)
    probes = probes.withColumn("slot", F.explode(F.array(slot - 1, slot)))
    candidate_struct = F.struct("event_id", "magnitude", *_ORIGIN_COLUMNS).alias(
        "other"
    )
    candidates = candidates.select("tile", slot.alias("slot"), candidate_struct)
    is_eligible = (
        (other["magnitude"] > F.col("magnitude"))
        & (other["event_time"] < time)
        & (other["event_time"] >= time - F.lit(window))
        & (distance_km("other") <= radius_km)
    )
    if is_dense:
        pairs = _find_pairs_by_magnitude_band(
            probes, candidates, is_eligible, window, radius_km
        )
    else:
        pairs = join_on(probes, candidates, ["tile", "slot"], "inner")
    latest = F.min(F.struct(time - other["event_time"], other["event_id"].alias("id")))
    return (
        pairs.filter(is_eligible).groupBy("event_id").agg(latest["id"].alias("parent"))
    )


def _find_pairs_by_magnitude_band(
    probes: DataFrame,
    candidates: DataFrame,
    is_eligible: Column,
    window: timedelta,
    radius_km: float,
) -> DataFrame:
    """Generate candidate pairs for dense slots, pruned using statistics per magnitude band.

    If a band's latest quake is eligible, it is the best match in that band. Otherwise the band is
    expanded only if its magnitude, time and spatial bounds could contain an eligible quake.
    """
    time, other = F.col("event_time"), F.col("other")
    band_keys = ["tile", "slot", "band"]
    banded = candidates.withColumn("band", F.floor(other["magnitude"] * 10))
    recency_key = F.struct(utc(EPOCH) - other["event_time"], other["event_id"])
    extent_degrees = sum(
        F.max(other[name]) - F.min(other[name]) for name in POSITION_COLUMNS
    )
    band_stats = banded.groupBy(*band_keys).agg(
        F.min_by(other, recency_key).alias("other"),
        F.max(other["magnitude"]).alias("greatest"),
        F.min(other["event_time"]).alias("earliest"),
        (F.radians(extent_degrees) * EARTH_RADIUS_KM + MARGIN_KM).alias("extent_km"),
    )
    candidate_bands = join_on(probes, band_stats, ["tile", "slot"], "inner").filter(
        (F.col("greatest") > F.col("magnitude"))
        & (F.col("earliest") < time)
        & (other["event_time"] >= time - F.lit(window))
        & (distance_km("other") <= F.col("extent_km") + radius_km)
    )
    # A null band key has no match in the left join, so the row keeps the band's latest quake.
    band_to_expand = F.when(~is_eligible, F.col("band")).alias("band")
    band_probes = candidate_bands.select(
        *probes.columns, band_to_expand, other.alias("last")
    )
    return join_on(band_probes, banded, band_keys, "left").withColumn(
        "other", F.coalesce("other", "last")
    )

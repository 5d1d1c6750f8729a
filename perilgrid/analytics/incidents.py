"""Entity resolution: merge records from different feeds that describe the same incident.

Records are first grouped into units. Each quake, alert and natural event is its own unit, while
adjacent fire detections share one, as do a station's severe readings in the same episode. Each unit
is then linked to the closest unit of the same hazard type in a higher-priority feed, within the
distance and time tolerances. Each unit has at most one parent, so two distinct events in one feed
are never merged transitively through a third that lies between them.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.analytics.air import filter_severe_readings, with_episode
from perilgrid.analytics.fires import build_fire_patches
from perilgrid.analytics.quakes import MATCH_GAP, MATCH_KM
from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS, Feed
from perilgrid.functions.hexgrid import FINE
from perilgrid.functions.severity import LEVELS
from perilgrid.functions.sphere import POSITION_COLUMNS, is_located, position
from perilgrid.functions.text import default_if_empty, map_label
from perilgrid.functions.times import DAY, epoch_seconds
from perilgrid.operators.cells import with_cell
from perilgrid.operators.combine import join_on, join_lookup, union_all
from perilgrid.operators.graphs import trace_roots
from perilgrid.operators.proximity import join_within_distance
from perilgrid.plans.bronze import PerFeed, latest_versions, valid_versions
from perilgrid.plans.enrich import with_normalised_labels
from perilgrid.plans.silver import conform
from perilgrid.scratch import materialize

# Feeds that can report the same hazard, ordered from most to least authoritative.
SOURCE_PRIORITY = (USGS.name, GDACS.name, EONET.name, FIRMS.name)

# Maximum distance (km) and time difference for a cross-feed match, by hazard type.
MATCH_TOLERANCES = {
    "earthquake": (MATCH_KM, MATCH_GAP),
    "storm": (100.0, timedelta(hours=12)),
    "flood": (50.0, timedelta(days=3)),
    "wildfire": (10.0, timedelta(days=2)),
    "volcano": (15.0, timedelta(days=7)),
    "drought": (200.0, timedelta(days=30)),
}

# Map feed-specific hazard types and alert codes to canonical hazard types.
_HAZARD_TYPE_ALIASES = {
    "tropical_cyclone": "storm",
    "severe storms": "storm",
    "landslides": "landslide",
}
_EXTRA_ALERT_CODES = {"WF": "wildfire", "TS": "tsunami"}

_MEMBER_COLUMNS = (
    "hazard_id",
    "source",
    "hazard_type",
    "severity_level",
    "severity_score",
    "event_time",
    *POSITION_COLUMNS,
    "place_name",
)


def assign_incident_ids(landed: PerFeed) -> DataFrame:
    """Assign each current record an ``incident_id``: the hazard id of its incident's root record.

    Non-severe air readings are excluded because they do not describe an incident.
    """
    bronze = {feed: latest_versions(feed, df) for feed, df in landed.items()}
    report_feeds = (USGS, GDACS, EONET)
    reports = union_all(_conform_records(feed, bronze[feed]) for feed in report_feeds)
    reports = materialize(reports.withColumn("unit", F.col("hazard_id")))
    patches, detections = _build_fire_units(bronze[FIRMS])

    versions = union_all(
        _conform_records(feed, valid_versions(feed, landed[feed]), "_ingested_at")
        for feed in report_feeds
    )
    sightings = materialize(
        union_all([_build_tracks(versions, reports), _build_fire_sightings(patches)])
    )
    roots = trace_roots(_find_closest_links(sightings)).select(
        F.col("node").alias("unit"), "root"
    )

    unit_dfs = (reports, detections, _build_air_units(bronze[OPENAQ]))
    members = union_all(df.select(*_MEMBER_COLUMNS, "unit") for df in unit_dfs)
    incident_id = F.coalesce("root", "unit", "hazard_id").alias("incident_id")
    return join_lookup(members, roots, ["unit"]).select(incident_id, *_MEMBER_COLUMNS)


def aggregate_incidents(members: DataFrame) -> DataFrame:
    """Return one row per incident, with its highest severity and its root's type and location."""

    def root_value(name: str) -> Column:
        return F.max(
            F.when(F.col("hazard_id") == F.col("incident_id"), F.col(name))
        ).alias(name)

    levels = F.lit(list(LEVELS))
    max_level_rank = F.max(F.array_position(levels, F.col("severity_level"))).cast(
        "int"
    )
    sources = F.sort_array(F.collect_set("source"))
    return members.groupBy("incident_id").agg(
        root_value("hazard_type"),
        F.count("*").alias("record_count"),
        F.size(sources).alias("source_count"),
        F.array_join(sources, ",").alias("sources"),
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("last_seen_at"),
        *map(root_value, (*POSITION_COLUMNS, "place_name")),
        F.get(levels, max_level_rank - 1).alias("severity_level"),
        F.max("severity_score").alias("max_severity"),
    )


def _conform_records(feed: Feed, df: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform bronze rows to the event schema, with canonical hazard types across feeds."""
    hazard_type = F.col("hazard_type")
    canonical_type = map_label(
        hazard_type, _HAZARD_TYPE_ALIASES, default_if_empty(hazard_type, "unknown")
    )
    passthrough_columns = list(extra_columns)
    if feed is GDACS:
        passthrough_columns.append("event_type")
        canonical_type = map_label(
            F.col("event_type"), _EXTRA_ALERT_CODES, canonical_type
        )
    events = with_normalised_labels(conform(feed, df, passthrough_columns))
    return events.withColumn("hazard_type", canonical_type).select(
        *_MEMBER_COLUMNS, *extra_columns
    )


def _with_unit_id(df: DataFrame, keys: list[str], unit_id: Column) -> DataFrame:
    return join_lookup(df, df.groupBy(*keys).agg(unit_id.alias("unit")), keys)


def _build_fire_units(detections: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return fire patches and conformed detections, both with their complex id as ``unit``."""
    patch_keys = ["cell", "acq_date"]
    unit_id = F.concat(F.lit(f"{FIRMS.name}_"), F.min("first_id"))
    patches = materialize(
        _with_unit_id(build_fire_patches(detections), ["cluster"], unit_id)
    )
    events = _conform_records(FIRMS, with_cell(detections, FINE), *patch_keys)
    return patches, join_lookup(events, patches.select(*patch_keys, "unit"), patch_keys)


def _build_air_units(air: DataFrame) -> DataFrame:
    """Conform severe readings to events, with one ``unit`` per episode."""
    episode_keys = ["location_id", "episode"]
    events = materialize(
        _conform_records(
            OPENAQ, with_episode(filter_severe_readings(air)), *episode_keys
        )
    )
    return _with_unit_id(events, episode_keys, F.min("hazard_id"))


def _distance_tolerance_km() -> Column:
    return map_label(
        F.col("hazard_type"),
        {hazard: km for hazard, (km, _) in MATCH_TOLERANCES.items()},
    )


def _time_tolerance_seconds() -> Column:
    tolerances = {
        hazard: gap.total_seconds() for hazard, (_, gap) in MATCH_TOLERANCES.items()
    }
    return map_label(F.col("hazard_type"), tolerances)


def _build_tracks(versions: DataFrame, reports: DataFrame) -> DataFrame:
    """Collect each report's positions and times from all versions, as storms move between polls.

    Hazards other than earthquakes are treated as ongoing at ingestion time. Sightings are
    aggregated to one row per report, cell and time slot, regardless of polling frequency.
    """
    hazard_type = F.col("hazard_type")
    matching_versions = join_on(
        versions,
        reports.select("hazard_id", hazard_type),
        ["hazard_id", "hazard_type"],
        "left_semi",
    )
    times = F.array(
        "event_time", F.when(hazard_type != "earthquake", F.col("_ingested_at"))
    )
    sightings = (
        with_cell(
            matching_versions.filter(
                hazard_type.isin(*MATCH_TOLERANCES) & is_located()
            ),
            FINE,
        )
        .withColumn("time", F.explode(times))
        .dropna(subset="time")
        .withColumn("second", epoch_seconds(F.col("time")))
    )
    slot = F.floor(F.col("second") / _time_tolerance_seconds()).alias("slot")
    return (
        sightings.groupBy(
            F.col("hazard_id").alias("unit"), "source", hazard_type, "cell", slot
        )
        .agg(
            F.min("second").alias("first"),
            F.max("second").alias("last"),
            F.min(position()).alias("at"),
        )
        .select("unit", "source", hazard_type, "cell", "first", "last", "at.*")
    )


def _build_fire_sightings(patches: DataFrame) -> DataFrame:
    """Convert each fire patch to a full-day sighting at its cell centre."""
    day_start = epoch_seconds(F.col("acq_date").cast("timestamp_ntz"))
    sighting_columns = {
        "source": F.lit(FIRMS.name),
        "hazard_type": F.lit("wildfire"),
        "first": day_start,
        "last": day_start + int(DAY.total_seconds()) - 1,
        **FINE.centre(F.col("cell")),
    }
    return patches.withColumns(sighting_columns).select(
        "unit", "cell", *sighting_columns
    )


def _find_closest_links(sightings: DataFrame) -> DataFrame:
    """Return each linked unit as a ``node``, with its best match as ``parent`` (null for roots).

    A feed's sightings with the same position and interval are deduplicated into one site before
    matching. They have identical match candidates, so no links are lost.
    """
    rank = F.array_position(F.lit(list(SOURCE_PRIORITY)), F.col("source")).alias("rank")
    site = F.struct(rank, "hazard_type", "source", "first", "last", *POSITION_COLUMNS)
    sightings = sightings.withColumn("site", site)
    sites = (
        sightings.groupBy("site").agg(F.min("unit").alias("unit")).select("*", "site.*")
    )

    links = (
        join_on(sightings, _find_best_matches(sites), ["site"], "inner")
        .groupBy(F.col("unit").alias("node"))
        .agg(F.min("match")["unit"].alias("parent"))
    )
    nodes = union_all([links, links.select(F.col("parent").alias("node"))])
    return nodes.groupBy("node").agg(F.max("parent").alias("parent"))


def _find_best_matches(sites: DataFrame) -> DataFrame:
    """Find each site's closest ``match`` within tolerance in a higher-priority feed."""
    slot, other = F.col("slot"), F.col("other")
    sites = sites.withColumn(
        "slot", F.floor(F.col("first") / _time_tolerance_seconds())
    )
    # Every pair involves one of the two small feeds (GDACS, EONET), so only they form the probe
    # side. Including the target feed in the join key prevents matches within the same feed.
    other_feeds = F.array_remove(F.lit(list(SOURCE_PRIORITY)), F.col("source"))
    probes = (
        sites.filter(F.col("source").isin(GDACS.name, EONET.name))
        .withColumn("source", F.explode(other_feeds))
        .withColumn("slot", F.explode(F.sequence(slot - 1, slot + 1)))
    )
    join_keys = ("hazard_type", "source", "slot")
    radius_km = _distance_tolerance_km()
    pairs = join_within_distance(probes, sites, radius_km, 4 * radius_km, join_keys)

    gap_seconds = F.greatest(
        F.col("first") - other["last"], other["first"] - F.col("last"), F.lit(0)
    )
    match_cost = (
        F.col("distance_km") / radius_km + gap_seconds / _time_tolerance_seconds()
    ).alias("mismatch")
    sides = (F.struct("site", "unit"), F.struct("other.site", "other.unit"))
    parent = F.least(*sides)
    child = F.greatest(*sides)
    return (
        pairs.filter(gap_seconds <= _time_tolerance_seconds())
        .groupBy(child["site"].alias("site"))
        .agg(F.min(F.struct(match_cost, parent["unit"].alias("unit"))).alias("match"))
    )

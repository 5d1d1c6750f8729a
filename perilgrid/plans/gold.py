"""Gold layer: the three data marts used by dashboards and exports."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.functions.numbers import or_zero
from perilgrid.functions.severity import is_severe
from perilgrid.functions.times import utc
from perilgrid.operators.cells import (
    KM_PER_RING,
    expand_disks_to_strips,
    join_population,
    with_disk,
)
from perilgrid.operators.combine import join_lookup
from perilgrid.plans.population import populated_cells

ACTIVE_DAYS = 7
EXPOSURE_INPUTS = ("hazard_id", "severity_level", "h3_index_res7", "affected_radius_km")
SUMMARY_GROUP = ("event_date", "hazard_type", "severity_level", "country_iso3")

# Spark's row size limit, and the maximum storage overhead per id on top of its string bytes.
MAX_ROW_BYTES, _BYTES_PER_ID = 2**31 - 2**20, 16

# Approximate maximum number of ids sorted by one task of the daily summary.
IDS_PER_RANGE = 250_000


def exposure_by_disk(disks: DataFrame, cells: DataFrame) -> DataFrame:
    """Sum the population, as ``people``, of each distinct disk that covers a populated cell.

    Disks are deduplicated first, because a station or gas flare produces the same disk repeatedly.
    """
    strips = expand_disks_to_strips(disks.select("cell", "k").distinct())
    joined_df = join_population(strips, cells)
    return joined_df.groupBy("cell", "k").agg(F.sum("population").alias("people"))


def with_exposure(
    events: DataFrame, cells: DataFrame, km_per_ring: float = KM_PER_RING
) -> DataFrame:
    """Add ``estimated_population_exposed``: each event's disk population, or 0 for a null id."""
    disks = with_disk(events, km_per_ring, clip_to_globe=True)
    population = or_zero(F.when(F.col("hazard_id").isNotNull(), F.col("people")))
    joined_df = join_lookup(disks, exposure_by_disk(disks, cells), ["cell", "k"])
    return joined_df.select(
        *events.columns, population.alias("estimated_population_exposed")
    )


def event_exposure(
    silver: DataFrame,
    population: DataFrame,
    as_of: datetime,
    year: int | None = None,
    km_per_ring: float = KM_PER_RING,
) -> DataFrame:
    """Return high and critical events with their estimated exposed population.

    Population in overlapping disks is counted for each event. All years of the grid are summed
    unless ``year`` is given.
    """
    exposure = with_exposure(
        silver.filter(is_severe()), populated_cells(population, year), km_per_ring
    )
    return exposure.withColumn("_gold_updated_at", utc(as_of))


def daily_summary(exposure: DataFrame) -> DataFrame:
    """Aggregate severe events, their exposure and their ids by date, type, level and country.

    Each group is range-partitioned by id, partially aggregated and sorted in separate tasks, then
    concatenated in order. A group whose ids exceed the row size limit fails the job; it is never
    split across rows or truncated.

    Spark samples a few hundred ids per partition to find the range bounds, so the partition count
    scales with the event count. ``exposure`` is read several times and should be materialised.
    """
    num_partitions = exposure.count() // IDS_PER_RANGE + 1
    partitioned_df = exposure.select(
        *SUMMARY_GROUP, "hazard_id", "severity_score", "estimated_population_exposed"
    ).repartitionByRange(num_partitions, *SUMMARY_GROUP, "hazard_id")
    partial_aggregates = (
        partitioned_df.withColumn("block", F.spark_partition_id())
        .groupBy(*SUMMARY_GROUP, "block")
        .agg(
            F.count("*").alias("events"),
            F.count("severity_score").alias("scores"),
            F.sum("severity_score").alias("score_sum"),
            F.max("severity_score").alias("top_score"),
            F.sum("estimated_population_exposed").alias("people"),
            F.sum(F.octet_length("hazard_id") + _BYTES_PER_ID).alias("id_bytes"),
            F.sort_array(F.collect_list("hazard_id")).alias("ids"),
        )
    )
    exceeds_row_limit = (
        F.sum("id_bytes").over(Window.partitionBy(*SUMMARY_GROUP)) > MAX_ROW_BYTES
    )
    error_message = F.concat_ws(
        " ", F.lit("Too many ids for one summary row:"), *SUMMARY_GROUP
    )
    checked_ids = F.when(exceeds_row_limit, F.raise_error(error_message)).otherwise(
        F.col("ids")
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "ids")))
    return (
        partial_aggregates.withColumn("ids", checked_ids)
        .groupBy(*SUMMARY_GROUP)
        .agg(
            F.sum("events").alias("event_count"),
            F.max("top_score").alias("max_severity"),
            F.try_divide(F.sum("score_sum"), F.sum("scores")).alias("avg_severity"),
            F.sum("people").alias("total_population_exposed"),
            F.flatten(sorted_blocks["ids"]).alias("hazard_ids"),
        )
    )


def occurred_since(start: datetime) -> Column:
    """Match events at or after ``start``. The date predicate enables partition pruning."""
    return (F.col("event_time") >= utc(start)) & (
        F.col("event_date") >= utc(start).cast("date")
    )


def active_alerts(
    silver: DataFrame,
    as_of: datetime,
    days: int = ACTIVE_DAYS,
    statuses: tuple[str, ...] = ("active",),
) -> DataFrame:
    """Return active events from the last ``days`` days, including future-dated events.

    Earthquakes and natural events have feed-specific statuses, such as ``reviewed`` and
    ``open``, and are included only if ``statuses`` lists them.
    """
    is_recent = occurred_since(as_of - timedelta(days=days))
    return silver.filter(F.col("status").isin(*statuses) & is_recent)


def sort_by_severity(events: DataFrame) -> DataFrame:
    """Sort by descending severity score. Also sorting by id avoids skew at the maximum score."""
    return events.orderBy(
        F.desc_nulls_last("severity_score"), "hazard_id", "event_time"
    )

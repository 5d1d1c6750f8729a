"""Exposure views beyond the gold mart: exact radius, distinct exposure, settlements and rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.hexgrid import COARSE, FINE
from perilgrid.functions.numbers import or_zero
from perilgrid.functions.severity import LEVELS, is_severe
from perilgrid.functions.sphere import POSITION_COLUMNS
from perilgrid.functions.times import week_start
from perilgrid.operators.cells import (
    expand_disks_to_strips,
    expand_disks,
    join_population,
    with_disk,
)
from perilgrid.operators.clusters import with_cluster
from perilgrid.operators.combine import join_lookup, union_all
from perilgrid.operators.proximity import join_within_distance
from perilgrid.plans.enrich import to_iso3_code, with_normalised_labels, with_country
from perilgrid.plans.gold import exposure_by_disk
from perilgrid.plans.population import populated_cells
from perilgrid.scratch import materialize

# Minimum population for a fine cell to count as part of a settlement.
DENSE_CELL_MIN_POPULATION = 1500

# The spatial join uses small tiles for radii up to the small tile size, and large tiles otherwise.
_SMALL_TILE_KM, _LARGE_TILE_KM = 10.0, 40.0

_CELLS_PER_TASK = 1_000_000


def build_footprints(silver: DataFrame, population: DataFrame) -> DataFrame:
    """Return one row per severe event and cell in its disk, with the cell's ring and population."""
    disks = materialize(
        with_disk(silver.filter(is_severe())).select("hazard_id", "cell", "k")
    )
    # A few events explode into many rows, so repartition first based on the output cell count.
    k = F.col("k").cast("bigint")
    cell_count = disks.agg(F.sum(3 * k * (k + 1) + 1)).first()[0] or 0
    cells = expand_disks(
        disks.repartition(cell_count // _CELLS_PER_TASK + 1, "hazard_id")
    )
    return join_lookup(cells, populated_cells(population), ["cell"]).select(
        "hazard_id",
        F.col("cell").cast("string").alias(FINE.id_column),
        "k",
        "ring",
        "population",
    )


def with_population_within_radius(
    events: DataFrame, population: DataFrame
) -> DataFrame:
    """Add ``cells_inside`` and ``population_within`` for cells centred within each event's radius.

    This uses the full radius, whereas the mart's k-ring disk extends to only about half of it.
    """
    circle_keys = [*POSITION_COLUMNS, "affected_radius_km"]
    radius = F.col("affected_radius_km")
    tile_km = F.col("tile_km")
    tile_size = F.when(radius <= _SMALL_TILE_KM, _SMALL_TILE_KM).otherwise(
        _LARGE_TILE_KM
    )
    circles = (
        events.select(*circle_keys)
        .filter(radius >= 0)
        .distinct()
        .withColumn("tile_km", tile_size)
    )
    centres = (
        populated_cells(population)
        .withColumns(FINE.centre(F.col("cell")))
        .withColumn("tile_km", F.explode(F.lit([_SMALL_TILE_KM, _LARGE_TILE_KM])))
    )
    circle_totals = (
        join_within_distance(circles, centres, radius, tile_km, also_on=("tile_km",))
        .groupBy(*circle_keys)
        .agg(
            F.count("*").alias("cells_inside"),
            F.sum("other.population").alias("population_within"),
        )
    )
    zero_filled = {
        name: or_zero(name) for name in ("cells_inside", "population_within")
    }
    return join_lookup(events, circle_totals, circle_keys).withColumns(zero_filled)


def compute_distinct_exposure(silver: DataFrame, population: DataFrame) -> DataFrame:
    """Compute summed and deduplicated exposure to severe events per day and hazard type."""
    group_keys = ["event_date", "hazard_type"]
    cells = materialize(populated_cells(population))
    events = silver.filter(is_severe()).dropna(subset=["hazard_id", "event_date"])
    disks = materialize(with_disk(events).groupBy(*group_keys, "cell", "k").count())
    coverage = (
        expand_disks_to_strips(disks)
        .groupBy(*group_keys, "strip")
        .agg(F.bit_or("mask").alias("mask"))
    )

    metric_dfs = [
        join_lookup(disks, exposure_by_disk(disks, cells), ["cell", "k"]).select(
            *group_keys,
            F.col("count").alias("event_count"),
            (F.col("count") * F.col("people")).alias("summed_exposure"),
        ),
        coverage.select(*group_keys, F.bit_count("mask").alias("covered_cells")),
        join_population(coverage, cells).select(
            *group_keys, F.col("population").alias("people_exposed")
        ),
    ]
    metrics = ["event_count", "summed_exposure", "covered_cells", "people_exposed"]
    totals = (or_zero(F.sum(name)).alias(name) for name in metrics)
    return union_all(metric_dfs).groupBy(*group_keys).agg(*totals)


def build_country_rollup(exposure: DataFrame, cell_countries: DataFrame) -> DataFrame:
    """Roll up severe events and exposure by country, hazard type and month, with a grand total."""
    metrics = {
        "event_count": F.count("*"),
        "critical_count": F.count_if(F.col("severity_level") == "critical"),
        "population_exposed": F.sum("estimated_population_exposed"),
    }
    dimensions = ["country", "hazard_type", "month"]
    grain = F.lit(["month", "type", "country", "total"])[F.bit_count(F.grouping_id())]
    rollup = (
        with_country(exposure, cell_countries)
        .withColumn("country", to_iso3_code(F.col("country_iso3")))
        .withColumn("month", F.trunc("event_date", "month"))
        .rollup(*dimensions)
        .agg(
            grain.alias("grain"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
    )
    # Spark's rollup omits the grand total for empty input, but the report must always include it.
    default_total = exposure.sparkSession.range(1).select(F.lit("total").alias("grain"))
    report = union_all([rollup, default_total]).groupBy("grain", *dimensions)
    return report.agg(*(or_zero(F.sum(name)).alias(name) for name in metrics))


def find_multi_hazard_areas(silver: DataFrame) -> DataFrame:
    """Find coarse cells and weeks with at least two hazard types above low severity."""
    hazard_type = F.col("hazard_type")
    elevated_events = with_normalised_labels(silver).filter(
        F.col("event_date").isNotNull()
        & F.col("severity_level").isin(*LEVELS[1:])
        & ~hazard_type.isin("", "unknown")
    )
    hazard_types = F.sort_array(F.collect_set(hazard_type))
    return (
        elevated_events.groupBy(
            COARSE.id_column, week_start(F.col("event_date")).alias("week_start")
        )
        .agg(
            F.size(hazard_types).cast("bigint").alias("type_count"),
            F.array_join(hazard_types, ",").alias("hazard_types"),
            F.count("*").alias("event_count"),
            F.max("severity_score").alias("max_severity"),
        )
        .filter(F.col("type_count") >= 2)
    )


def find_settlements(
    population: DataFrame,
    silver: DataFrame,
    year: int,
    min_population: float = DENSE_CELL_MIN_POPULATION,
) -> DataFrame:
    """Return one row per cluster of densely populated cells, with its severe event count."""
    dense_cells = materialize(
        populated_cells(population, year).filter(F.col("population") >= min_population)
    )
    cell = F.col(FINE.id_column).cast("bigint").alias("cell")
    events_per_cell = silver.filter(is_severe()).groupBy(cell).count()
    return (
        join_lookup(with_cluster(dense_cells), events_per_cell, ["cell"])
        .groupBy("cluster")
        .agg(
            F.min("cell").cast("string").alias("centre_id"),
            F.count("*").alias("cells"),
            F.sum("population").alias("population"),
            or_zero(F.sum("count")).alias("severe_events"),
        )
        .drop("cluster")
    )

"""Spatial indexing and population exposure jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.analytics import exposure
from perilgrid.feeds import FEEDS, USGS
from perilgrid.functions.hexgrid import COARSE, FINE
from perilgrid.functions.sphere import POSITION_COLUMNS, on_globe
from perilgrid.jobs.defaults import CENSUS_YEAR, open_lake, build_views
from perilgrid.operators import cells
from perilgrid.operators.combine import union_all
from perilgrid.operators.standard_cells import with_h3_cells
from perilgrid.plans import enrich, population
from perilgrid.plans.bronze import union_feeds
from perilgrid.scratch import materialize
from perilgrid.sources.inputs import read_input


def index_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign fine and coarse grid cells to each distinct reported position."""
    records = union_feeds(build_views(spark, data_dir).all_landed()).filter(on_globe())
    positions = records.groupBy(*POSITION_COLUMNS).agg(F.count("*").alias("row_count"))
    indexed = cells.index_cells(positions)
    return indexed.select(
        *POSITION_COLUMNS, FINE.id_column, COARSE.id_column, "row_count"
    )


def standard_hexagon_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add standard H3 cell IDs to each event as join keys for external datasets."""
    output_columns = [
        "hazard_id",
        "source",
        "hazard_type",
        "event_date",
        *POSITION_COLUMNS,
    ]
    views = build_views(spark, data_dir)
    events = union_all(views.conformed(feed).select(*output_columns) for feed in FEEDS)
    # Materialize first, or Spark would plan and compile the large ID expression once per feed.
    return with_h3_cells(materialize(events))


def standard_hexagon_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a population raster by standard H3 cell for consumers of the exports."""
    return population.grid_pixels_on_h3(
        read_input(spark, data_dir, "population_pixels")
    )


def expand_disks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the footprint of each severe earthquake into one row per cell."""
    views = build_views(spark, data_dir)
    return exposure.build_footprints(
        views.silver([USGS]), views.table("population_cells")
    )


def grid_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate a population raster by grid cell, and write it partitioned by year."""
    table = open_lake(spark, out_dir).table("population_grid", "year")
    table.replace(
        population.grid_pixels(read_input(spark, data_dir, "population_pixels"))
    )
    return table.read()


def population_by_cell(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Sum the population grid per cell, over all years and for one year."""
    return population.totals_by_cell(
        read_input(spark, data_dir, "population_cells"), year
    )


def assign_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing event countries by looking up each event's coarse cell."""
    views = build_views(spark, data_dir)
    return enrich.with_country(views.silver(), views.table("cell_countries")).select(
        "hazard_id",
        "source",
        "event_date",
        COARSE.id_column,
        "country_iso3",
        "country_from",
    )


def exposure_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population within the exact radius of each severe event."""
    views = build_views(spark, data_dir)
    output_columns = ["hazard_id", "hazard_type", "event_date", "affected_radius_km"]
    events = materialize(views.severe().select(*output_columns, *POSITION_COLUMNS))
    return exposure.with_population_within_radius(
        events, views.table("population_cells")
    ).drop(*POSITION_COLUMNS)


def distinct_population_exposed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exposed population per day and hazard type without double-counting overlaps."""
    views = build_views(spark, data_dir)
    return exposure.compute_distinct_exposure(
        views.severe(), views.table("population_cells")
    )


def country_exposure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report severe events and exposure by country, hazard type and month, with subtotals."""
    views = build_views(spark, data_dir)
    event_exposure = views.exposure(
        "hazard_type", "event_date", "country_iso3", COARSE.id_column
    )
    return exposure.build_country_rollup(event_exposure, views.table("cell_countries"))


def multi_hazard_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas affected by multiple hazard types in the same week."""
    return exposure.find_multi_hazard_areas(build_views(spark, data_dir).silver())


def population_centres(
    spark: SparkSession, data_dir: str, year: int = CENSUS_YEAR
) -> DataFrame:
    """Cluster densely populated cells into settlements, and count the severe events in each."""
    views = build_views(spark, data_dir)
    return exposure.find_settlements(
        views.table("population_cells"), views.severe(), year
    )

"""Distance joins implemented as equi-joins on tiles.

The globe is divided into latitude bands, and each band into as many near-square tiles as fit. One
side of a join is keyed by its own tile and the other is exploded to every tile within its search
radius, so no pair is missed or duplicated, even at the antimeridian and the poles.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.sphere import (
    EARTH_RADIUS_KM,
    POSITION_COLUMNS,
    distance_km,
    position,
)
from perilgrid.operators.combine import join_on, join_lookup

_DEGREES_PER_KM = math.degrees(1 / EARTH_RADIUS_KM)

# Added to search radii so that floating-point error never excludes a point on the boundary.
MARGIN_KM = 1e-3

# Side length of a patch: a tile whose points share one set of nearest-neighbour candidates.
_PATCH_KM = 2.0


def _band(latitude: Column, tile_km: Column) -> Column:
    return F.floor((latitude + 90) / (tile_km * _DEGREES_PER_KM))


def _tiles_in_band(band: Column, tile_km: Column) -> Column:
    tile_deg = tile_km * _DEGREES_PER_KM
    return F.greatest(
        F.floor(360 * F.sin(F.radians((band + 0.5) * tile_deg)) / tile_deg), F.lit(1)
    )


def _tile_number(longitude: Column, n_tiles: Column) -> Column:
    return F.floor((longitude + 180) / 360 * n_tiles)


def _tile_id(band: Column, tile_number: Column, n_tiles: Column) -> Column:
    return F.shiftleft(band, 32) + F.pmod(tile_number, n_tiles)


def with_tile(points_df: DataFrame, tile_km: Column | float) -> DataFrame:
    """Add the ``tile`` that contains each row's position."""
    band = _band(F.col("latitude"), F.lit(tile_km))
    n_tiles = _tiles_in_band(band, F.lit(tile_km))
    return points_df.withColumn(
        "tile", _tile_id(band, _tile_number(F.col("longitude"), n_tiles), n_tiles)
    )


def expand_to_nearby_tiles(
    points_df: DataFrame, radius_km: Column | float, tile_km: Column | float
) -> DataFrame:
    """Explode each point into one row per candidate ``tile`` within a non-negative radius."""
    latitude, longitude = map(F.col, POSITION_COLUMNS)
    tile_km = F.lit(tile_km)
    radius_deg = (F.lit(radius_km) + MARGIN_KM) * _DEGREES_PER_KM
    south_band = _band(F.greatest(latitude - radius_deg, F.lit(-90.0)), tile_km)
    north_band = _band(F.least(latitude + radius_deg, F.lit(90.0)), tile_km)
    lon_delta_rad = F.asin(
        F.least(F.sin(F.radians(radius_deg)) / F.cos(F.radians(latitude)), F.lit(1.0))
    )
    lon_delta_deg = F.when(F.abs(latitude) + radius_deg >= 90, 180.0).otherwise(
        F.degrees(lon_delta_rad)
    )

    band, n_tiles = F.col("_band"), F.col("_tiles")
    west_tile = _tile_number(longitude - F.col("_sideways"), n_tiles)
    east_tile = F.least(
        _tile_number(longitude + F.col("_sideways"), n_tiles), west_tile + n_tiles - 1
    )
    return (
        points_df.withColumn("_sideways", lon_delta_deg)
        .withColumn("_band", F.explode(F.sequence(south_band, north_band)))
        .withColumn("_tiles", _tiles_in_band(band, tile_km))
        .withColumn("_number", F.explode(F.sequence(west_tile, east_tile)))
        .select(
            *points_df.columns, _tile_id(band, F.col("_number"), n_tiles).alias("tile")
        )
    )


def join_within_distance(
    points_df: DataFrame,
    other_df: DataFrame,
    radius_km: Column | float,
    tile_km: Column | float,
    also_on: tuple[str, ...] = (),
) -> DataFrame:
    """Join each point to the rows of ``other_df`` within its radius.

    Keeps the point's columns and adds ``other`` (the matched row as a struct) and ``distance_km``.
    ``also_on`` lists additional join keys, such as a time bucket. Rows that share a position
    should be pre-aggregated on both sides.
    """
    join_keys = ["tile", *also_on]
    tiled_df = with_tile(other_df, tile_km).select(
        *join_keys, F.struct(*other_df.columns).alias("other")
    )
    pairs_df = join_on(
        expand_to_nearby_tiles(points_df, radius_km, tile_km),
        tiled_df,
        join_keys,
        "inner",
    )
    distances_df = pairs_df.withColumn("distance_km", distance_km("other"))
    return distances_df.filter(F.col("distance_km") <= radius_km)


def join_nearest_site(
    points_df: DataFrame, sites_df: DataFrame, site_id_col: str, radius_km: float
) -> DataFrame:
    """Add the nearest site's id and ``distance_km``; both are null if none is within the radius.

    Ties are broken by the smallest id. Only one representative point per patch is compared with
    every site in range. By the triangle inequality, only sites at most two patch diameters further
    than the representative's nearest site are candidates for the other points in the patch.
    """
    diameter_km = 3 * _PATCH_KM
    sites_df = sites_df.groupBy(*POSITION_COLUMNS).agg(
        F.min(site_id_col).alias(site_id_col)
    )
    positions_df = with_tile(points_df.select(*POSITION_COLUMNS).distinct(), _PATCH_KM)
    positions_df = positions_df.withColumnRenamed("tile", "patch")
    representatives_df = (
        positions_df.groupBy("patch")
        .agg(F.min(position()).alias("at"))
        .select("patch", "at.*")
    )

    nearby_sites_df = join_within_distance(
        representatives_df, sites_df, radius_km + diameter_km, radius_km
    )
    min_distance_df = nearby_sites_df.groupBy("patch").agg(
        F.min("distance_km").alias("closest_km")
    )
    candidates_df = (
        join_lookup(nearby_sites_df, min_distance_df, ["patch"])
        .filter(F.col("distance_km") <= F.col("closest_km") + 2 * diameter_km)
        .select("patch", "other")
    )
    nearest_df = (
        join_on(positions_df, candidates_df, ["patch"], "inner")
        .withColumn("distance_km", distance_km("other"))
        .filter(F.col("distance_km") <= radius_km)
        .groupBy(*POSITION_COLUMNS)
        .agg(F.min(F.struct("distance_km", f"other.{site_id_col}")).alias("best"))
        .select(*POSITION_COLUMNS, f"best.{site_id_col}", "best.distance_km")
    )
    return join_lookup(points_df, nearest_df, POSITION_COLUMNS)

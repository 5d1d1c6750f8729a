"""Coordinate validation and great-circle distance expressions."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0072

# Valid coordinate ranges in degrees (inclusive).
LATITUDE_RANGE = (-90, 90)
LONGITUDE_RANGE = (-180, 180)

POSITION_COLUMNS = ("latitude", "longitude")


@cache
def on_globe() -> Column:
    """Check that a row's coordinates are in range. Null and NaN coordinates don't pass."""
    return F.col("latitude").between(*LATITUDE_RANGE) & F.col("longitude").between(
        *LONGITUDE_RANGE
    )


@cache
def is_located() -> Column:
    """Check that a row is not at (0, 0), the placeholder feeds use for an unknown position."""
    return (F.col("latitude") != 0) | (F.col("longitude") != 0)


@cache
def position() -> Column:
    """Return a row's latitude and longitude as a struct."""
    return F.struct(*POSITION_COLUMNS)


@cache
def distance_km(other: str) -> Column:
    """Compute the haversine distance from a row's position to that in struct column ``other``."""
    latitude, longitude = map(F.col, POSITION_COLUMNS)
    other_latitude, other_longitude = (
        F.col(f"{other}.{name}") for name in POSITION_COLUMNS
    )
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))

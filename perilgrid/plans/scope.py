"""Filters that restrict landed rows to a deployment's feed scopes and request windows."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS, Feed
from perilgrid.functions.times import at_clock


@dataclass(frozen=True)
class Scope:
    """Filters for a feed. ``box`` is (west, south, east, north) and may cross the antimeridian."""

    box: tuple[float, float, float, float] | None = None
    countries: tuple[str, ...] | None = None
    status: str | None = None


# The default deployment covers South Asia.
SCOPES = {
    FIRMS: Scope(box=(68, 6, 98, 37)),
    OPENAQ: Scope(countries=("IN", "PK", "BD", "NP", "LK", "CN")),
    EONET: Scope(status="open"),
}

# Lookback window requested by each poll of a feed.
REQUEST_WINDOWS = {
    USGS: timedelta(minutes=6),
    GDACS: timedelta(days=4),
    FIRMS: timedelta(days=1),
    OPENAQ: timedelta(hours=2),
}


def filter_in_scope(df: DataFrame, scope: Scope) -> DataFrame:
    """Return rows that pass all scope filters. Bounds are inclusive; strings must match exactly."""
    if scope.box:
        west, south, east, north = scope.box
        from_west = F.col("longitude").between(west, 180)
        to_east = F.col("longitude").between(-180, east)
        in_longitude_range = (
            from_west & to_east if west <= east else from_west | to_east
        )
        df = df.filter(in_longitude_range & F.col("latitude").between(south, north))
    if scope.countries is not None:
        df = df.filter(F.col("country").isin(*scope.countries))
    if scope.status is not None:
        df = df.filter(F.col("status") == scope.status)
    return df


def requested_time(feed: Feed) -> Column:
    """Return the timestamp column that the feed's request window applies to."""
    if feed is FIRMS:
        return at_clock(F.col("acq_date"), F.col("acq_time"))
    return F.col(feed.revision[0] if feed.revision else feed.time)


def filter_recent_rows(
    df: DataFrame, time: Column, now: Column, window: timedelta
) -> DataFrame:
    """Return rows at or after ``now - window``. Future timestamps are kept; nulls are dropped."""
    return df.filter(time >= now - F.lit(window))

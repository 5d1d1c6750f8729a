"""Non-persisted views of each layer, for querying landed data directly."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.feeds import FEEDS, FIRMS, GDACS, OPENAQ, USGS, Feed
from perilgrid.functions.severity import PM25, is_severe
from perilgrid.functions.times import utc
from perilgrid.plans import bronze, gold, silver
from perilgrid.scratch import materialize
from perilgrid.sources.inputs import read_input


@dataclass(frozen=True)
class Views:
    """Bronze, silver and gold views over an input folder, evaluated at ``as_of``.

    If ``loaded_before`` is set, only feed rows loaded before that time are included.
    """

    spark: SparkSession
    data_dir: str
    as_of: datetime
    loaded_before: datetime | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    def landed(self, feed: Feed, new_columns: bool = False) -> DataFrame:
        """Return a feed's landed rows, including duplicates and invalid rows."""
        df = read_input(self.spark, self.data_dir, feed.table, new_columns)
        if self.loaded_before is None:
            return df
        return df.filter(F.col("_loaded_at") < utc(self.loaded_before))

    def landed_since(self, feed: Feed, start: datetime) -> DataFrame:
        """Return a feed's rows loaded at or after ``start``."""
        return self.landed(feed).filter(F.col("_loaded_at") >= utc(start))

    def all_landed(
        self, feeds: Sequence[Feed] = FEEDS, new_columns: bool = False
    ) -> bronze.PerFeed:
        """Return the landed rows of each feed."""
        return {feed: self.landed(feed, new_columns) for feed in feeds}

    def bronze(self, feed: Feed) -> DataFrame:
        """Return a feed's bronze rows."""
        return bronze.latest_versions(feed, self.landed(feed))

    def all_bronze(self, feeds: Sequence[Feed] = FEEDS) -> dict[Feed, DataFrame]:
        """Return the bronze rows of each feed."""
        return {feed: self.bronze(feed) for feed in feeds}

    def conformed(self, feed: Feed) -> DataFrame:
        """Return a feed's bronze rows mapped to the common event columns."""
        return silver.conform(feed, self.bronze(feed))

    def silver(self, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
        """Return the silver events of the given feeds."""
        return silver.unify_events(self.all_bronze(feeds), self.as_of).select(
            *silver.EVENT_SCHEMA
        )

    def severe(self) -> DataFrame:
        """Return silver events with high or critical severity.

        EONET events and pollutants other than PM2.5 are never severe, so they are filtered out
        before the deduplication shuffle.
        """
        dfs = self.all_bronze([USGS, GDACS, FIRMS, OPENAQ])
        dfs[OPENAQ] = dfs[OPENAQ].filter(F.col("parameter") == PM25)
        return (
            silver.unify_events(dfs, self.as_of)
            .filter(is_severe())
            .select(*silver.EVENT_SCHEMA)
        )

    def exposure(self, *fields: str, since: datetime | None = None) -> DataFrame:
        """Build the exposure mart, optionally limited to silver ``fields`` and events ``since``.

        The mart scans the severe events twice, so they are materialized first.
        """
        columns = (
            dict.fromkeys([*gold.EXPOSURE_INPUTS, *fields])
            if fields
            else silver.EVENT_SCHEMA
        )
        events = (
            self.severe().filter(gold.occurred_since(since)) if since else self.severe()
        )
        severe_events = materialize(events.select(*columns))
        return gold.event_exposure(
            severe_events, self.table("population_cells"), self.as_of
        )

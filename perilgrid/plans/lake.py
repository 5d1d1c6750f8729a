"""Data lake tables and their incremental refresh.

Every step writes its data before saving its progress, and every write is idempotent. A run that
fails at any point can therefore be resumed by rerunning it.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from functools import partial
from time import time_ns

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.feeds import FEEDS, Feed
from perilgrid.functions.times import utc
from perilgrid.operators.versions import (
    NO_LOOKBACK,
    high_water_mark,
    filter_after_watermark,
)
from perilgrid.plans import gold
from perilgrid.plans.bronze import (
    PerFeed,
    latest_versions,
    clean_population,
    version_columns,
)
from perilgrid.plans.silver import (
    EVENT_KEY,
    EVENT_SCHEMA,
    has_immutable_date,
    unify_events,
)
from perilgrid.session import apply_defaults, run_concurrently
from perilgrid.sources import files
from perilgrid.sources.catalog import resolve_database_name
from perilgrid.sources.landing import LandingTable
from perilgrid.sources.raw import RawStore
from perilgrid.sources.schemas import LOAD_DATE
from perilgrid.sources.table import Table

# Write time of a bronze row, used as silver's watermark column. Stored as epoch microseconds
# because Spark uses Parquet statistics for data skipping on numbers but not on TIMESTAMP_NTZ.
MERGED_AT = "_merged_at"


class Lake:
    """All tables under one root directory, registered in the catalog as ``database.table``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = apply_defaults(spark)
        self.root = files.qualify_path(spark, root)
        self.database = resolve_database_name(self.root, database)
        self.raw = RawStore(spark, f"{self.root}/raw", self.database)
        self.bronze = {
            feed: self.table(f"bronze_{feed.name}", feed.day) for feed in FEEDS
        }
        self.population = self.table("bronze_population", "year")
        # Hazard type is free text, and partition paths can't distinguish '' from null. Cluster by
        # it within each date partition instead, so Parquet statistics still allow data skipping.
        self.silver = self.table(
            "silver_hazard_events", "event_date", ["hazard_type"], "source"
        )
        self.exposure = self.table("gold_event_exposure", "event_date", ["hazard_type"])
        self.summary = self.table("gold_daily_summary", cluster_by=["event_date"])
        self.alerts = self.table("gold_active_alerts")
        self.audit = self.table("quality_results")
        self.runs = self.table("run_log")
        self.quarantine = self.table("quarantined_rows", "source")
        self.rejected = self.table("rejected_responses", "verdict")

    def table(
        self,
        name: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        split_by: str | None = None,
    ) -> Table:
        """Return a table under the lake's root."""
        return Table(self.spark, self.root, name, partition_by, cluster_by, split_by)

    def register(self, tables: Iterable[Table]) -> None:
        """Register the tables in the catalog so their current data can be queried by name."""
        run_concurrently(
            self.spark, [partial(table.register, self.database) for table in tables]
        )

    def landing(self, source: str) -> LandingTable:
        """Return a source's landing table."""
        return LandingTable(self.spark, self.root, source)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this lake."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def layers(self) -> list[Table]:
        """Return the ten bronze, silver and gold tables."""
        marts = [self.exposure, self.summary, self.alerts]
        return [*self.bronze.values(), self.population, self.silver, *marts]

    def landed(self) -> PerFeed:
        """Read each feed's landing table as typed rows."""
        return {feed: self.landing(feed.name).typed() for feed in FEEDS}

    def stored_bronze(self) -> PerFeed:
        """Read each feed's bronze table, skipping those that don't exist yet."""
        return {
            feed: table.read() for feed, table in self.bronze.items() if table.exists()
        }

    def events(self) -> DataFrame:
        """Read the events from the silver table."""
        return self.silver.read().select(*EVENT_SCHEMA)


def merge_bronze(lake: Lake, feed: Feed, landed: DataFrame, full: bool = False) -> None:
    """Upsert landed rows into a feed's bronze table. Idempotent and independent of load order.

    Only rows newer than the stored version are written, so a replay rewrites no files. With
    ``full``, the table is overwritten instead.
    """
    table = lake.bronze[feed]
    # The timestamp must exceed silver's watermark even if this clock lags the previous writer's.
    merged_at = max(time_ns() // 1000, lake.silver.progress().get(feed.name, 0) + 1)
    latest_df = latest_versions(feed, landed).withColumn(MERGED_AT, F.lit(merged_at))
    if full or not table.exists():
        table.replace(latest_df)
        return
    common_columns = set(latest_df.columns) & set(table.schema())
    order_columns = version_columns(feed, common_columns)
    key_includes_time = feed.time in feed.key
    table.merge(
        latest_df,
        feed.key,
        order_columns,
        ties_win=False,
        key_fixes_partition=key_includes_time,
    )


def load_bronze(
    lake: Lake,
    feed: Feed,
    landed: DataFrame,
    full: bool = False,
    lookback: timedelta = NO_LOOKBACK,
) -> None:
    """Incrementally load into bronze the rows that have landed since the last load.

    The watermark tracks load time rather than poll time, so a file that lands weeks late is still
    picked up. Rows equal to the watermark are reread, since more of them may have arrived. Set
    ``lookback`` if concurrent loaders can commit out of load-time order. If the landing table is
    partitioned by ``_load_date``, older partitions are pruned.
    """
    table = lake.bronze[feed]
    saved_watermark = None if full else table.progress().get("loaded_until")
    watermark = datetime.fromisoformat(saved_watermark) if saved_watermark else None
    landed = filter_after_watermark(
        landed, "_loaded_at", watermark, lookback + timedelta(microseconds=1)
    )
    if watermark and LOAD_DATE in landed.columns:
        landed = landed.filter(
            F.col(LOAD_DATE) >= utc(watermark - lookback).cast("date")
        )
    new_watermark = high_water_mark(landed, "_loaded_at")
    if new_watermark or not watermark:
        merge_bronze(lake, feed, landed, full)
    if new_watermark:
        table.save_progress(loaded_until=new_watermark.isoformat())


def update_silver(
    lake: Lake, bronze_by_feed: PerFeed, as_of: datetime, full: bool = False
) -> None:
    """Upsert new and changed bronze rows into silver by hazard id.

    Each feed has its own watermark, and a feed without one is read in full.
    """
    watermarks = {} if full else lake.silver.progress()
    changes_by_feed = {
        feed: (
            df.filter(F.col(MERGED_AT) > watermarks[feed.name])
            if feed.name in watermarks
            else df
        )
        for feed, df in bronze_by_feed.items()
    }
    events = unify_events(changes_by_feed, as_of, carry=[MERGED_AT])
    if full or not lake.silver.exists():
        lake.silver.replace(events)
        events = lake.silver.read()
    else:
        events = lake.silver.merge(
            events, EVENT_KEY, key_fixes_partition=has_immutable_date()
        )
    new_watermarks = events.groupBy("source").agg(F.max(MERGED_AT)).dropna()
    lake.silver.save_progress(**dict(new_watermarks.collect()))


def rebuild_gold(lake: Lake, as_of: datetime) -> None:
    """Rebuild the three marts from the stored silver and population tables."""
    events = lake.events()

    def rebuild_exposure_marts() -> None:
        lake.exposure.replace(
            gold.event_exposure(events, lake.population.read(), as_of)
        )
        lake.summary.replace(gold.daily_summary(lake.exposure.read()))

    def rebuild_alert_mart() -> None:
        lake.alerts.replace(gold.active_alerts(events, as_of))

    run_concurrently(lake.spark, [rebuild_exposure_marts, rebuild_alert_mart])


def refresh_events(
    lake: Lake,
    landed: PerFeed,
    as_of: datetime,
    full: bool = False,
    lookback: timedelta = NO_LOOKBACK,
) -> None:
    """Refresh the feeds' bronze tables from the landed rows, then update silver."""
    tasks = [
        partial(load_bronze, lake, feed, df, full, lookback)
        for feed, df in landed.items()
    ]
    run_concurrently(lake.spark, tasks)
    update_silver(lake, lake.stored_bronze(), as_of, full)


def refresh_layers(
    lake: Lake,
    landed: PerFeed,
    population: DataFrame | None,
    as_of: datetime,
    full: bool = False,
    lookback: timedelta = NO_LOOKBACK,
) -> None:
    """Refresh each layer from its stored upstream layer and register the tables in the catalog.

    Bronze and silver load incrementally unless ``full`` is set. The marts are always overwritten,
    as is the population grid if one is given.
    """
    tasks = [partial(refresh_events, lake, landed, as_of, full, lookback)]
    if population is not None:
        tasks.append(partial(lake.population.replace, clean_population(population)))
    run_concurrently(lake.spark, tasks)
    rebuild_gold(lake, as_of)
    lake.register(lake.layers())

"""Jobs that build the bronze, silver and gold layers, one table at a time or all in one run."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilgrid.feeds import EONET, FIRMS, GDACS, OPENAQ, USGS, Feed
from perilgrid.functions.times import epoch_micros
from perilgrid.jobs.defaults import AS_OF, CUTOFF, CUTOFFS, open_lake, build_views
from perilgrid.operators.combine import union_all
from perilgrid.operators.versions import (
    LOOKBACK,
    find_conflicting_keys,
    high_water_mark,
    filter_after_watermark,
)
from perilgrid.plans import gold
from perilgrid.plans.bronze import latest_versions, record_columns, clean_population
from perilgrid.plans.ingest import run_pipeline
from perilgrid.plans.lake import (
    MERGED_AT,
    load_bronze,
    merge_bronze,
    refresh_layers,
    update_silver,
)
from perilgrid.plans.monitoring import summarise_layers
from perilgrid.plans.publish import publish
from perilgrid.plans.silver import with_extra_as_json
from perilgrid.scratch import materialize
from perilgrid.sources.table import Table
from perilgrid.sources.uploads import uploaded_rows

# Fields in uploaded earthquake files that are not part of the feed's schema.
NEW_QUAKE_FIELDS = {"mag_type": "string", "felt_reports": "bigint"}

# Exposure mart columns included in a run's report.
_EXPOSURE_REPORT_COLUMNS = (
    "hazard_id",
    "source",
    "hazard_type",
    "severity_level",
    "severity_score",
    "event_time",
    "event_date",
    "h3_index_res7",
    "affected_radius_km",
    "estimated_population_exposed",
)


def _load_bronze(
    spark: SparkSession, data_dir: str, out_dir: str | None, feed: Feed
) -> DataFrame:
    """Run a feed's initial load and an incremental merge, and return its bronze table."""
    lake = open_lake(spark, out_dir)
    for loaded_before in (CUTOFF, None):
        views = build_views(spark, data_dir, loaded_before=loaded_before)
        load_bronze(lake, feed, views.landed(feed, new_columns=True))
    return lake.bronze[feed].read().select(*record_columns(feed))


def bronze_usgs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid revision of each earthquake into bronze."""
    return _load_bronze(spark, data_dir, out_dir, USGS)


def bronze_gdacs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently polled valid record for each disaster alert into bronze."""
    return _load_bronze(spark, data_dir, out_dir, GDACS)


def bronze_firms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently polled valid record for each fire detection into bronze."""
    return _load_bronze(spark, data_dir, out_dir, FIRMS)


def bronze_openaq(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently polled valid record for each air quality reading into bronze."""
    return _load_bronze(spark, data_dir, out_dir, OPENAQ)


def bronze_eonet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the most recently polled valid record for each natural event into bronze."""
    return _load_bronze(spark, data_dir, out_dir, EONET)


def bronze_population(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the population grid table with the cleaned landed rows."""
    table = open_lake(spark, out_dir).population
    table.replace(
        clean_population(build_views(spark, data_dir).table("population_cells"))
    )
    return table.read()


def conform_usgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform earthquakes, deriving severity from magnitude and radius from magnitude and depth."""
    return build_views(spark, data_dir).conformed(USGS)


def conform_gdacs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform disaster alerts, deriving type from the event code and score from alert colour."""
    return build_views(spark, data_dir).conformed(GDACS)


def conform_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform fire detections, deriving severity from confidence and radiative power."""
    return build_views(spark, data_dir).conformed(FIRMS)


def conform_openaq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform air quality readings, deriving severity from the PM2.5 thresholds."""
    return build_views(spark, data_dir).conformed(OPENAQ)


def conform_eonet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform natural events, deriving type from the category and setting severity to medium."""
    return build_views(spark, data_dir).conformed(EONET)


def silver_hazard_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] = (CUTOFF,),
) -> DataFrame:
    """Load all feeds into the silver events table up to each cutoff, then merge the remainder.

    Bronze isn't persisted here, so change detection uses the load time of each record's latest version.
    """
    lake = open_lake(spark, out_dir)
    loaded_at = epoch_micros(F.col("_loaded_at"))
    for loaded_before in (*cutoffs, None):
        bronze = build_views(spark, data_dir, as_of, loaded_before).all_bronze()
        timestamped = {
            feed: df.withColumn(MERGED_AT, loaded_at) for feed, df in bronze.items()
        }
        update_silver(lake, timestamped, as_of)
    return with_extra_as_json(lake.events())


def gold_event_exposure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the mart of severe events and the population exposed to each."""
    mart = open_lake(spark, out_dir).exposure
    mart.replace(build_views(spark, data_dir, as_of).exposure())
    return with_extra_as_json(mart.read())


def gold_daily_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the mart of severe events and exposure per day, type, level and country."""
    mart = open_lake(spark, out_dir).summary
    exposure = build_views(spark, data_dir).exposure(
        *gold.SUMMARY_GROUP, "severity_score"
    )
    mart.replace(gold.daily_summary(materialize(exposure)))
    return mart.read().withColumn("hazard_ids", F.array_join("hazard_ids", ","))


def gold_active_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Overwrite the mart of the last seven days' active events, and return it most severe first."""
    mart = open_lake(spark, out_dir).alerts
    mart.replace(
        gold.active_alerts(build_views(spark, data_dir, as_of).silver(), as_of)
    )
    return with_extra_as_json(gold.sort_by_severity(mart.read()))


def refresh_layers_full(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    full: bool = True,
    database: str | None = None,
) -> DataFrame:
    """Refresh all ten tables, incrementally if ``full`` is false, and return a summary."""
    lake = open_lake(spark, out_dir, database)
    views = build_views(spark, data_dir)
    refresh_layers(
        lake, views.all_landed(), views.table("population_cells"), as_of, full
    )
    return summarise_layers(lake)


def refresh_layers_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] = CUTOFFS,
) -> DataFrame:
    """Refresh incrementally per cutoff and then for the remainder, reporting exposure per run."""
    lake, reports = open_lake(spark, out_dir), []
    for run_no, loaded_before in enumerate((*cutoffs, None), start=1):
        views = build_views(spark, data_dir, as_of, loaded_before)
        refresh_layers(lake, views.all_landed(), views.table("population_cells"), as_of)
        report = lake.exposure.read().select(
            F.lit(run_no).alias("run_no"), *_EXPOSURE_REPORT_COLUMNS
        )
        reports.append(materialize(report))
    return union_all(reports)


def responses_to_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Run the full pipeline from saved responses to gold, and return the exposure report."""
    lake = open_lake(spark, out_dir)
    views = build_views(spark, data_dir)
    run_pipeline(
        lake, views.table("feed_responses"), views.table("population_cells"), as_of
    )
    return lake.exposure.read().select(*_EXPOSURE_REPORT_COLUMNS)


def publish_gold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: datetime = AS_OF,
    cutoffs: Sequence[datetime] = (CUTOFF,),
) -> DataFrame:
    """Publish two marts as of each cutoff and then in full, and summarise the published data."""
    root = open_lake(spark, out_dir).root
    population_columns = {
        "gold_event_exposure": "estimated_population_exposed",
        "gold_daily_summary": "total_population_exposed",
    }
    for loaded_before in (*cutoffs, None):
        exposure = materialize(
            build_views(spark, data_dir, as_of, loaded_before).exposure()
        )
        marts = dict(zip(population_columns, (exposure, gold.daily_summary(exposure))))
        publish(marts, f"{root}/published", mirrors=[f"{root}/mirror"])

    def read_published(destination: str, mart: str) -> DataFrame:
        return (
            Table(spark, f"{root}/{destination}", mart)
            .read()
            .select(
                F.lit(destination).alias("destination"),
                F.lit(mart).alias("mart"),
                "event_date",
                F.col(population_columns[mart]).alias("people"),
            )
        )

    published = union_all(
        read_published(destination, mart)
        for destination in ("published", "mirror")
        for mart in population_columns
    )
    return published.groupBy("destination", "mart", "event_date").agg(
        F.count("*").alias("row_count"), F.sum("people").alias("population_exposed")
    )


def evolve_schema(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge uploaded earthquakes into bronze, evolving its schema to include their new fields."""
    lake = open_lake(spark, out_dir)
    views = build_views(spark, data_dir)
    load_bronze(lake, USGS, views.landed(USGS))
    uploads = uploaded_rows(views.table("landing_uploads"), USGS, NEW_QUAKE_FIELDS)
    merge_bronze(
        lake, USGS, materialize(uploads).withColumn("from_upload", F.lit(True))
    )
    return (
        lake.bronze[USGS]
        .read()
        .select(
            "event_id",
            "magnitude",
            "event_time",
            "updated_at",
            "latitude",
            "longitude",
            "status",
            "raw_json",
            *NEW_QUAKE_FIELDS,
            F.col("from_upload").isNotNull().alias("from_upload"),
        )
    )


def merge_with_lookback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Load air quality readings up to a cutoff, then merge from the watermark minus lookback."""
    lake = open_lake(spark, out_dir)
    table = lake.bronze[OPENAQ]
    merge_bronze(
        lake, OPENAQ, build_views(spark, data_dir, loaded_before=cutoff).landed(OPENAQ)
    )
    watermark = high_water_mark(table.read(), "_ingested_at")
    landed = build_views(spark, data_dir).landed(OPENAQ)
    merge_bronze(
        lake,
        OPENAQ,
        filter_after_watermark(landed, "_ingested_at", watermark, lookback),
    )
    return table.read().select(
        *OPENAQ.key, "value", "latitude", "longitude", "_ingested_at", OPENAQ.day
    )


def upsert_quake_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Load earthquakes up to a cutoff, upsert later ones, and return the merge action per key."""
    table = open_lake(spark, out_dir).table("quake_revisions", USGS.day)
    table.replace(build_views(spark, data_dir, loaded_before=cutoff).bronze(USGS))
    updates = materialize(
        latest_versions(USGS, build_views(spark, data_dir).landed_since(USGS, cutoff))
    )
    conflicts = find_conflicting_keys(
        table.read(), updates, USGS.key, USGS.revision, carry=[USGS.day]
    )
    is_stale = F.col("_stale")
    action = (
        F.when(is_stale, "stale")
        .when(~is_stale, "updated")
        .otherwise("inserted")
        .alias("action")
    )
    flagged_updates = updates.join(conflicts, "event_id", "left")
    merge_actions = materialize(flagged_updates.select("event_id", action, "_stored"))
    table.merge(updates, USGS.key, USGS.revision)

    is_untouched = F.col("action").isNull()
    previous_date = F.when(is_untouched, F.col("event_date")).otherwise(
        F.col("_stored.event_date")
    )
    merged = table.read().join(merge_actions, "event_id", "left")
    return merged.select(
        "event_id",
        F.coalesce("action", F.lit("untouched")).alias("action"),
        "magnitude",
        "status",
        "updated_at",
        "event_date",
        previous_date.alias("previous_event_date"),
    )

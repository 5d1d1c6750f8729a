"""Load monitoring: landing latency and summaries of each store and table."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import FEEDS, WEATHER_SOURCE, Feed
from perilgrid.functions.numbers import or_zero
from perilgrid.functions.times import seconds_between, utc
from perilgrid.operators.combine import join_lookup, union_all
from perilgrid.operators.ordered import exact_percentiles, get_top_rows
from perilgrid.operators.versions import LOOKBACK, is_after_watermark
from perilgrid.plans.bronze import PerFeed, union_feeds
from perilgrid.plans.lake import Lake
from perilgrid.scratch import materialize
from perilgrid.sources import files
from perilgrid.sources.landing import file_date, file_source
from perilgrid.sources.raw import RETENTION_DAYS, RawStore
from perilgrid.sources.schemas import LINEAGE


def measure_landing_delays(
    landed_by_feed: PerFeed, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Compute exact delay percentiles and late row counts per feed and poll date.

    Delay is the seconds from poll to first load. A row is late if its delay exceeds ``lookback``.
    """
    group_keys = ["source", "poll_date"]
    polled_at = F.min_by("_ingested_at", "_loaded_at")
    file_delays = materialize(
        union_feeds(landed_by_feed)
        .groupBy("source", "raw_file_name", "raw_row_number")
        .agg(
            polled_at.cast("date").alias("poll_date"),
            seconds_between(polled_at, F.min("_loaded_at")).alias("delay"),
        )
        .groupBy(*group_keys, "raw_file_name", "delay")
        .agg(F.count("*").alias("rows"))
    )
    late_count = F.when(
        F.col("delay") > lookback.total_seconds(), F.col("rows")
    ).otherwise(0)
    totals = file_delays.groupBy(*group_keys).agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct("raw_file_name").alias("file_count"),
        F.sum(late_count).alias("late_rows"),
    )
    percentiles = {"median_delay": 50, "p95_delay": 95, "max_delay": 100}
    delay_counts = file_delays.groupBy(*group_keys, "delay").agg(
        F.sum("rows").alias("rows")
    )
    delays = exact_percentiles(delay_counts, group_keys, "delay", "rows", percentiles)
    return totals.join(delays, group_keys).select(
        *group_keys, "row_count", "file_count", *percentiles, "late_rows"
    )


def classify_by_watermark(
    landed_by_feed: PerFeed,
    watermarks: Mapping[Feed, datetime | None],
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Classify each row as after its feed's poll-time watermark, within the lookback, or missed."""
    polled_at = F.col("_ingested_at")
    watermark = F.col("mark")
    combined_df = union_all(
        union_feeds({feed: df}).withColumn("mark", utc(watermarks[feed]))
        for feed, df in landed_by_feed.items()
    )
    admitted_by = (
        F.when(is_after_watermark(polled_at, watermark), "mark")
        .when(is_after_watermark(polled_at, watermark, lookback), "lookback")
        .otherwise("none")
    )
    id_columns = ["source", "raw_file_name", "raw_row_number", "record_id"]
    return combined_df.select(
        *id_columns, polled_at, watermark, admitted_by.alias("admitted_by")
    )


def preview(feed: Feed, landed: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first rows of a landing table in file order, each with the total row count."""
    first_rows = get_top_rows(
        union_feeds({feed: landed}), list(LINEAGE), limit, "row_no"
    )
    return first_rows.select(
        "source",
        "row_no",
        "record_id",
        "latitude",
        "longitude",
        "_ingested_at",
        "raw_file_name",
        "raw_row_number",
        landed.agg(F.count("*")).scalar().alias("table_rows"),
    )


def summarise_raw(store: RawStore) -> DataFrame:
    """Count raw rows, responses and distinct record ids per polled source and poll date."""
    id_columns = {feed.name: feed.id_column for feed in FEEDS} | {
        WEATHER_SOURCE: "hazard_id"
    }
    raw_df = union_all(
        store.scan(source).select(
            "source", "date", "response_id", F.col(id_column).cast("string").alias("id")
        )
        for source, id_column in id_columns.items()
    )
    return raw_df.groupBy("source", F.col("date").alias("poll_date")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("response_id").alias("response_count"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def summarise_landing_growth(
    lake: Lake, sources: Sequence[str], load_times: Mapping[str, datetime]
) -> DataFrame:
    """Count landed rows per source and poll date: before the given loads, per load and in total."""
    loaded_at = F.col("_loaded_at")
    landed = union_all(lake.landing(source).read() for source in sources)
    return landed.groupBy(
        file_source().alias("source"), file_date().alias("poll_date")
    ).agg(
        F.count_if(loaded_at < utc(min(load_times.values()))).alias("rows_before"),
        *(
            F.count_if(loaded_at == utc(time)).alias(name)
            for name, time in load_times.items()
        ),
        F.count("*").alias("rows_after"),
    )


def summarise_load(lake: Lake, source: str) -> DataFrame:
    """Count a source's landed rows per poll date and list the raw files that produced no rows."""
    landing = lake.landing(source)
    poll_date = file_date().alias("poll_date")
    base_name = F.substring_index("raw_file_name", "/", -1).alias("barren_file")
    dfs = [
        landing.read().select(poll_date),
        landing.unloaded_files(lake.raw)
        .filter("rows_landed = 0")
        .select(poll_date, base_name),
    ]
    return (
        union_all(dfs)
        .groupBy("poll_date")
        .agg(
            F.count_if(F.col("barren_file").isNull()).alias("rows_loaded"),
            F.count("barren_file").alias("files_without_rows"),
            F.array_join(F.sort_array(F.collect_list("barren_file")), ",").alias(
                "file_names"
            ),
        )
    )


def summarise_layers(lake: Lake) -> DataFrame:
    """Return the row count and the sum of the main metric per stored table and day."""
    columns_by_table = {
        **{table: (feed.day, None) for feed, table in lake.bronze.items()},
        lake.population: (None, "population"),
        lake.silver: ("event_date", "severity_score"),
        lake.exposure: ("event_date", "estimated_population_exposed"),
        lake.summary: ("event_date", "total_population_exposed"),
        lake.alerts: ("event_date", "severity_score"),
    }
    combined_df = union_all(
        table.read().select(
            F.lit(table.name).alias("table_name"),
            *([F.col(date_column).alias("day")] if date_column else []),
            *([F.col(metric_column).alias("figure")] if metric_column else []),
        )
        for table, (date_column, metric_column) in columns_by_table.items()
    )
    return combined_df.groupBy("table_name", "day").agg(
        F.count("*").alias("row_count"), F.sum("figure").alias("total")
    )


def expire_raw(
    store: RawStore,
    sources: Sequence[str],
    today: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Apply retention and count the readable rows before and after, per source and poll date."""

    def count_readable_rows(count_column: str) -> DataFrame:
        existing_sources = (
            source
            for source in sources
            if files.exists(store.spark, store.folder(source))
        )
        reader = store.spark.read.schema("source string, date date").option(
            "basePath", store.root
        )
        df = reader.parquet(*map(store.folder, existing_sources)).withColumnRenamed(
            "date", "poll_date"
        )
        return df.groupBy("source", "poll_date").agg(F.count("*").alias(count_column))

    counts_before = materialize(count_readable_rows("rows_before"))
    store.expire(today, retention_days)
    return join_lookup(
        counts_before, count_readable_rows("rows_after"), ["source", "poll_date"]
    ).select(
        "source",
        "poll_date",
        (F.col("poll_date") < store.kept_from()).eqNullSafe(True).alias("expired"),
        "rows_before",
        or_zero("rows_after").alias("rows_after"),
    )

"""Streaming loads: responses to raw, raw files to landing, and landed rows to silver."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from perilgrid.feeds import Feed
from perilgrid.functions.times import utc, utc_now
from perilgrid.operators.combine import union_all
from perilgrid.plans.bronze import PerFeed
from perilgrid.plans.ingest import ingest_responses
from perilgrid.plans.lake import Lake, merge_bronze, update_silver
from perilgrid.session import run_concurrently
from perilgrid.sources import files
from perilgrid.sources.landing import to_landing_rows
from perilgrid.sources.schemas import LOAD_DATE, RAW, to_ddl
from perilgrid.streaming.runner import MAX_BATCH_BYTES, start_foreach_batch, start


def start_ingest(
    lake: Lake, responses: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Flatten a stream of responses into the raw store with exactly-once semantics."""
    return start_foreach_batch(
        responses,
        lambda batch_df, _: ingest_responses(lake, batch_df),
        lake.checkpoint("ingest"),
        every,
    )


def start_landing(
    lake: Lake, source: str, every: timedelta | None = None
) -> StreamingQuery:
    """Load a source's old and new raw files into landing exactly once, skipping corrupt files."""
    landing = lake.landing(source)
    raw_path = lake.raw.folder(source)
    files.make_folder(lake.spark, raw_path)
    raw_df = (
        lake.spark.readStream.schema(to_ddl(RAW[source] | {"date": "date"}))
        .option("ignoreCorruptFiles", True)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        # Copied files keep their original modification time and must still be picked up.
        .option("maxFileAge", "36500d")
        .parquet(raw_path)
        .filter(
            F.col("date").isNull() | (F.col("date") >= lake.raw.kept_from().isoformat())
        )
    )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Set the load time here, or a retried batch would reuse its first attempt's timestamp.
        now = utc(utc_now())
        landing.land(
            lake.raw,
            batch_df.withColumns({"_loaded_at": now, LOAD_DATE: now.cast("date")}),
        )

    writer = to_landing_rows(raw_df, utc(None)).writeStream.foreachBatch(load_batch)
    return start(writer, lake.checkpoint(f"landing_{source}"), every)


def start_upsert(
    lake: Lake,
    landed: PerFeed,
    as_of: datetime | None = None,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Upsert streams of landed rows into bronze and silver, regardless of arrival order.

    The tables are the only state, so late revisions are never dropped. All feeds share one query,
    which gives silver a single writer. Without ``as_of``, rows use their batch's processing time.
    The tables are registered in the catalog after each batch, making its rows queryable.
    """

    def upsert_feed(feed: Feed, batch_df: DataFrame) -> None:
        feed_df = batch_df.filter(F.col("source") == feed.name)
        merge_bronze(lake, feed, feed_df.select(*landed[feed].columns))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        run_concurrently(
            lake.spark, [partial(upsert_feed, feed, batch_df) for feed in landed]
        )
        update_silver(lake, lake.stored_bronze(), as_of or utc_now())
        lake.register([*(lake.bronze[feed] for feed in landed), lake.silver])

    tagged_streams = (
        df.withColumn("source", F.lit(feed.name)) for feed, df in landed.items()
    )
    return start_foreach_batch(
        union_all(tagged_streams), upsert_batch, lake.checkpoint("upsert"), every
    )

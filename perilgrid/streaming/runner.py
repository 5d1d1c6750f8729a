"""Utilities for starting streaming queries and replaying historical data through them."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from perilgrid.functions.times import utc
from perilgrid.scratch import materialize
from perilgrid.session import run_concurrently
from perilgrid.sources.schemas import INPUTS, to_ddl

# Approximate size limit for each micro-batch when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read a Parquet directory as a stream, using the input table's declared schema."""
    options = {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    return (
        spark.readStream.schema(to_ddl(INPUTS[table]))
        .options(**options)
        .parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, checkpoint: str, interval: timedelta | None
) -> StreamingQuery:
    """Start a query with the given trigger ``interval``, or with ``availableNow`` if it is None."""
    if interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def wait_for(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(timeout=1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``process_batch``.

    Each batch is materialized first, so it is computed only once and is read in the caller's
    session, where adaptive query execution is enabled. A batch may be reprocessed after a restart.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(
            materialize(batch_df, slot=checkpoint, spark=df.sparkSession), batch_id
        )

    writer = df.writeStream.outputMode("update").foreachBatch(materialize_and_process)
    return start(writer, checkpoint, interval)


def replay(
    tables: Mapping[str, DataFrame],
    arrival_column: str,
    cutoffs: Sequence[datetime],
    landing_dir: str,
    start_stream: Callable[[dict[str, DataFrame]], StreamingQuery],
) -> None:
    """Replay input tables through a streaming query in arrival order to simulate live ingestion.

    Rows between consecutive cutoffs are written together and processed as one micro-batch. The
    query stops after each batch and restarts from its checkpoint for the next.
    """
    spark = next(iter(tables.values())).sparkSession

    def write_batch(name: str, since: datetime | None, until: datetime | None) -> None:
        df = tables[name]
        df = df.filter(F.col(arrival_column) >= utc(since)) if since else df
        df = df.filter(F.col(arrival_column) < utc(until)) if until else df
        df.write.parquet(f"{landing_dir}/{name}", mode="append")

    for since, until in pairwise([None, *sorted(cutoffs), None]):
        run_concurrently(
            spark, [partial(write_batch, name, since, until) for name in tables]
        )
        streams = {
            name: read_stream(spark, f"{landing_dir}/{name}", name, None)
            for name in tables
        }
        start_stream(streams).awaitTermination()

"""Bronze layer: the latest valid version of each record, in its feed-specific schema."""

from collections.abc import Collection, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import Feed
from perilgrid.functions.numbers import nan_to_null
from perilgrid.functions.sphere import POSITION_COLUMNS, on_globe
from perilgrid.operators.combine import union_all
from perilgrid.operators.versions import latest_per_key
from perilgrid.sources.schemas import LINEAGE, LOAD_DATE, ORIGIN, POPULATION

# One DataFrame per feed.
PerFeed = Mapping[Feed, DataFrame]


@cache
def is_valid(feed: Feed) -> Column:
    """Return whether a landed row has a non-null id (empty is allowed) and valid coordinates."""
    return F.col(feed.id_column).isNotNull() & on_globe()


@cache
def record_id(feed: Feed) -> Column:
    """Return the feed's id column as a string, aliased to ``record_id`` for cross-feed reports."""
    return F.col(feed.id_column).cast("string").alias("record_id")


def union_feeds(landed_by_feed: PerFeed) -> DataFrame:
    """Union the landed rows of several feeds on their common columns."""
    return union_all(
        df.select(
            F.lit(feed.name).alias("source"),
            record_id(feed),
            *POSITION_COLUMNS,
            "_ingested_at",
            *LINEAGE
        )
        for feed, df in landed_by_feed.items()
    )


def version_columns(feed: Feed, available_columns: Collection[str]) -> list[str]:
    """Return the columns that order the versions of a record, highest precedence first.

    The feed's revision time takes precedence over poll time, so a stale revision polled later never
    replaces a newer one. Origin and lineage columns break ties, regardless of load order.
    """
    origin_columns = [name for name in ORIGIN if name in available_columns]
    return [*feed.revision, "_ingested_at", *origin_columns, *LINEAGE]


def record_columns(feed: Feed) -> list[str]:
    """Return the feed's declared bronze columns, excluding lineage columns."""
    renamed_columns = (feed.renames.get(name, name) for name in feed.fields)
    return list(dict.fromkeys([*renamed_columns, feed.day]))


@cache
def _cleaned_columns(feed: Feed) -> dict[str, Column]:
    double_columns = (
        name for name, spark_type in feed.fields.items() if spark_type == "double"
    )
    measures = {
        name: nan_to_null(F.col(name))
        for name in double_columns
        if name not in POSITION_COLUMNS
    }
    return measures | {
        "source": F.lit(feed.name),
        feed.day: F.col(feed.time).cast("date"),
    }


def valid_versions(feed: Feed, landed: DataFrame) -> DataFrame:
    """Return all valid landed rows in the bronze schema, with NaN measures converted to null."""
    valid_df = landed.filter(is_valid(feed)).drop(LOAD_DATE)
    return valid_df.withColumnsRenamed(feed.renames).withColumns(_cleaned_columns(feed))


def latest_versions(feed: Feed, landed: DataFrame) -> DataFrame:
    """Deduplicate a feed's landed rows to the latest valid version per key.

    Validation runs first, so an invalid revision never replaces a valid one.
    """
    return latest_per_key(
        valid_versions(feed, landed), feed.key, version_columns(feed, landed.columns)
    )


def clean_population(landed: DataFrame) -> DataFrame:
    """Select the population columns and convert NaN to null, without filtering or aggregating."""
    return landed.select(*POPULATION).withColumn(
        "population", nan_to_null(F.col("population"))
    )

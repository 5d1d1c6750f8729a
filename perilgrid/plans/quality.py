"""Post-build data quality checks and reconciliation of the rows that a build drops."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.feeds import USGS, Feed
from perilgrid.functions.numbers import nan_to_null, or_zero
from perilgrid.functions.severity import LEVELS, PLAUSIBLE_MAGNITUDE_RANGE
from perilgrid.functions.sphere import LATITUDE_RANGE, LONGITUDE_RANGE, POSITION_COLUMNS
from perilgrid.functions.times import utc
from perilgrid.operators import checks
from perilgrid.operators.combine import union_all
from perilgrid.plans.bronze import PerFeed, is_valid, record_id
from perilgrid.plans.silver import hazard_id


def _quake_checks() -> list[checks.Check]:
    return [checks.check_range("magnitude", *PLAUSIBLE_MAGNITUDE_RANGE)]


def _event_checks() -> list[checks.Check]:
    return [
        checks.check_not_null("hazard_id"),
        checks.check_not_null("event_date"),
        checks.check_accepted_values("severity_level", LEVELS),
        checks.check_range("latitude", *LATITUDE_RANGE),
        checks.check_range("longitude", *LONGITUDE_RANGE),
        checks.check_coordinates(),
    ]


def run_checks(quakes: DataFrame, silver: DataFrame, as_of: datetime) -> DataFrame:
    """Run the data quality checks on bronze earthquakes and silver events.

    Returns one row per check. Each table is scanned once.
    """
    results = {
        "bronze_usgs": checks.count_failures(quakes, _quake_checks()),
        "silver_hazard_events": checks.count_failures(
            silver, _event_checks(), unique="hazard_id"
        ),
    }
    combined_df = union_all(
        df.withColumn("table_name", F.lit(name)) for name, df in results.items()
    )
    return combined_df.select(
        "check_name",
        "table_name",
        "rows_checked",
        "failures",
        (F.col("failures") == 0).alias("passed"),
        utc(as_of).alias("checked_at"),
    )


def find_violations(quakes: DataFrame, silver: DataFrame) -> DataFrame:
    """Return the rows that fail the checks in :func:`run_checks`."""
    output_columns = [
        "check_name",
        "source",
        "hazard_id",
        *POSITION_COLUMNS,
        "bad_number",
        "bad_text",
    ]
    quakes_with_id = quakes.withColumn("hazard_id", hazard_id(USGS))
    duplicate_ids = checks.find_duplicate_values(silver, "hazard_id")
    return union_all(
        [
            checks.find_failing_rows(quakes_with_id, _quake_checks()).select(
                *output_columns
            ),
            checks.find_failing_rows(silver, _event_checks()).select(*output_columns),
            duplicate_ids.select(
                F.lit("hazard_id_unique").alias("check_name"), "hazard_id"
            ),
        ]
    )


def find_invalid_rows(feed: Feed, landed: DataFrame) -> DataFrame:
    """Return the landed rows that fail bronze validation, adding ``record_id`` and ``reasons``."""
    latitude, longitude = (nan_to_null(F.col(name)) for name in POSITION_COLUMNS)
    rules = {
        "null_id": F.col(feed.id_column).isNull(),
        "null_position": latitude.isNull() | longitude.isNull(),
        "latitude_range": ~latitude.between(*LATITUDE_RANGE),
        "longitude_range": ~longitude.between(*LONGITUDE_RANGE),
    }
    reasons = F.concat_ws(
        ",", *(F.when(violated, reason) for reason, violated in rules.items())
    )
    invalid_df = landed.filter(~is_valid(feed).eqNullSafe(True))
    return invalid_df.select("*", record_id(feed), reasons.alias("reasons"))


def find_duplicate_records(landed_by_feed: PerFeed) -> DataFrame:
    """Return records that landed more than once, with row and file counts and poll time range."""

    def find_feed_duplicates(feed: Feed, df: DataFrame) -> DataFrame:
        aggregations = {
            "row_count": F.count("*"),
            "file_count": F.count_distinct("raw_file_name"),
            "first_polled_at": F.min("_ingested_at"),
            "last_polled_at": F.max("_ingested_at"),
        }
        return (
            df.dropna(subset=list(feed.key))
            .groupBy(*feed.key)
            .agg(*(expr.alias(name) for name, expr in aggregations.items()))
            .filter(F.col("row_count") > 1)
            .select(
                hazard_id(feed).alias("hazard_id"),
                F.lit(feed.name).alias("source"),
                *aggregations
            )
        )

    return union_all(
        find_feed_duplicates(feed, df) for feed, df in landed_by_feed.items()
    )


def reconcile(
    landed_by_feed: PerFeed, bronze_by_feed: PerFeed, silver: DataFrame
) -> DataFrame:
    """Reconcile each feed's landed row count with its invalid, duplicate and retained rows.

    Each layer is counted independently, so ``balanced`` is false if rows were lost or duplicated.
    """

    def count_landed_rows(feed: Feed) -> DataFrame:
        counts_by_key = (
            landed_by_feed[feed]
            .groupBy(*feed.key)
            .agg(F.count("*").alias("rows"), F.count_if(is_valid(feed)).alias("valid"))
        )
        return counts_by_key.agg(
            F.lit(feed.name).alias("source"),
            F.sum("rows").alias("raw_rows"),
            F.sum(F.col("rows") - F.col("valid")).alias("invalid_rows"),
            F.sum(F.greatest(F.col("valid") - 1, F.lit(0))).alias("duplicate_rows"),
        )

    def count_by_source(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy("source").agg(F.count("*").alias(count_column))

    counts = union_all(
        [
            *map(count_landed_rows, landed_by_feed),
            *(count_by_source(df, "bronze_rows") for df in bronze_by_feed.values()),
            count_by_source(silver, "silver_rows"),
        ]
    )
    count_columns = [
        "raw_rows",
        "invalid_rows",
        "duplicate_rows",
        "bronze_rows",
        "silver_rows",
    ]
    n_raw, n_invalid, n_duplicate, n_bronze, n_silver = map(F.col, count_columns)
    totals = counts.groupBy("source").agg(
        *(or_zero(F.sum(name)).alias(name) for name in count_columns)
    )
    return totals.withColumn(
        "balanced",
        (n_raw == n_invalid + n_duplicate + n_bronze) & (n_bronze == n_silver),
    )

"""Record versioning: deduplication, upserts and high-water marks."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.functions.times import utc
from perilgrid.operators.combine import join_on, union_all

# How far before the watermark to reprocess, to pick up late-arriving files.
LOOKBACK = timedelta(hours=6)
NO_LOOKBACK = timedelta(0)


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Nulls sort lowest.

    Spark also applies the rank limit before the shuffle, so each task sends one row per key
    regardless of the number of duplicates. Unused columns are pruned from the scan.
    """
    ranked_df = rows.withColumn("_rank", _version_rank(tuple(keys), tuple(version)))
    return ranked_df.filter("_rank = 1").drop("_rank")


@cache
def _version_rank(keys: tuple[str, ...], version: tuple[str, ...]) -> Column:
    return F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, version))
    )


def find_conflicting_keys(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
    update_on_tie: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per key present in both the target and the updates, flagging stale updates.

    ``_stale`` marks updates to discard; without a ``version``, every match is a tie. ``_stored`` is
    a struct of the target row's key, version and ``carry`` columns. No other column is read.
    """
    stored_record = F.struct(*dict.fromkeys([*keys, *version, *carry])).alias("_stored")
    is_stale = F.lit(not update_on_tie)
    if version:
        new_version = F.struct(*version)
        old_version = F.struct(*(f"_stored.{name}" for name in version))
        is_stale = (
            new_version < old_version if update_on_tie else new_version <= old_version
        )
    matched_df = join_on(
        updates_df, target_df.select(*keys, stored_record), keys, "inner"
    )
    return matched_df.select(*keys, is_stale.alias("_stale"), "_stored")


def resolve_conflicts(
    target_df: DataFrame,
    updates_df: DataFrame,
    conflicts_df: DataFrame,
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return the target rows that aren't replaced and the updates that aren't stale.

    Most updates insert new keys. As long as there are few conflicts, Spark shuffles neither side.
    """
    unchanged_df = join_on(
        target_df, conflicts_df.filter("NOT _stale").select(*keys), keys, "left_anti"
    )
    return unchanged_df, join_on(
        updates_df, conflicts_df.filter("_stale").select(*keys), keys, "left_anti"
    )


def upsert(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    version: Sequence[str] = (),
) -> DataFrame:
    """Upsert rows into the target by key, skipping updates with a lower version.

    No keys or columns are dropped. Columns missing from either side are filled with null.
    """
    conflicts_df = find_conflicting_keys(target_df, updates_df, keys, version)
    return union_all(resolve_conflicts(target_df, updates_df, conflicts_df, keys))


def high_water_mark(rows: DataFrame, column: str) -> datetime | int | None:
    """Return the maximum value of a column, or ``None`` if there are no rows."""
    return rows.agg(F.max(column)).first()[0]


def is_after_watermark(
    timestamp: Column, watermark: Column, lookback: timedelta = NO_LOOKBACK
) -> Column:
    """Return whether ``timestamp > watermark - lookback``. Always true for a null watermark."""
    return watermark.isNull() | (timestamp > watermark - F.lit(lookback))


def filter_after_watermark(
    rows: DataFrame,
    column: str,
    watermark: datetime | None,
    lookback: timedelta = NO_LOOKBACK,
) -> DataFrame:
    """Keep rows where ``column > watermark - lookback``, or all rows if there is no watermark."""
    return rows.filter(is_after_watermark(F.col(column), utc(watermark), lookback))

"""Joins and unions by column name."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Broadcasting this many keys takes a few megabytes.
MAX_BROADCAST_KEYS = 100_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_on(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on key columns with null-safe equality, allowing Spark to split skewed keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    With plain equality, a side just grouped by the join keys keeps its partitioning, so all rows
    of a hot key end up in one task. Null-safe equality forces a separate shuffle for that side.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left_df.join(right_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def disable_broadcast_if_large(df: DataFrame, n_keys: int) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast if ``n_keys`` exceeds ``MAX_BROADCAST_KEYS``.

    Spark estimates size from the Parquet files, in which millions of keys can look small.
    """
    return df.hint("merge") if n_keys > MAX_BROADCAST_KEYS else df


def join_lookup(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table with one row per key, so no rows are dropped or duplicated."""
    return join_on(df, lookup_df, keys, "left")

"""Deduplication and exactly-once aggregation for streams with arbitrarily late duplicates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.operators.combine import union_all
from perilgrid.sources.table import Table


def aggregate_new_keys(
    batch_df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Compute ``agg_exprs`` for each key in the batch that is not in ``existing_df``.

    This is an anti-join written as a single aggregation, so duplicates are combined before the
    shuffle and the existing keys are never broadcast. Each batch scans all existing keys, so this
    suits small key sets; see :func:`deduplicate_batch` for deduplicating an entire feed.
    """
    return (
        union_all([batch_df, existing_df.select(*keys, F.lit(True).alias("_earlier"))])
        .groupBy(*keys)
        .agg((F.count("_earlier") == 0).alias("_is_new"), *agg_exprs)
        .filter("_is_new")
        .drop("_is_new")
    )


def deduplicate_batch(
    seen_table: Table, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the distinct rows not seen in earlier batches and add them to ``seen_table``.

    Each row includes its date, so only the batch's date partitions are read and no state store is
    needed. Rows are stored with the ID of their first batch, so a retry returns the same rows.
    """
    distinct_df = batch_df.distinct().withColumn(
        "batch_id", F.lit(batch_id).cast("bigint")
    )
    source_df = seen_table.merge(
        distinct_df, batch_df.columns, ties_win=False, key_fixes_partition=True
    )
    stored_df = seen_table.read(seen_table.partitions_of(source_df))
    return stored_df.filter(F.col("batch_id") == batch_id).drop("batch_id")


def update_running_totals(
    totals_table: Table,
    increments_df: DataFrame,
    batch_id: int,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge a batch into a table of running aggregates exactly once.

    Columns not in ``agg_funcs`` form the grouping key. The batch ID is committed together with the
    aggregates, so a batch that has already been applied is skipped.
    """
    totals_table.finish_swap()
    if batch_id <= totals_table.progress().get("batch_id", -1):
        return
    affected_partitions = totals_table.partitions_of(increments_df)
    if totals_table.exists():
        increments_df = increments_df.unionByName(
            totals_table.read(affected_partitions)
        )
    keys = [name for name in increments_df.columns if name not in agg_funcs]
    agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    totals_table.replace_partitions(
        increments_df.groupBy(*keys).agg(*agg_exprs),
        affected_partitions,
        batch_id=batch_id,
    )

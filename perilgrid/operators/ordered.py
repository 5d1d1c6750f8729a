"""Skew-resistant window operations over each key's ordered rows.

A window partitioned only by key sorts a hot station or feed on a single core. These operators
range-partition the rows into equal-sized blocks, one per shuffle partition, and apply windows
within each block. Windows over a whole key only sort one summary row per block.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.functions.numbers import or_zero
from perilgrid.operators.combine import join_on, join_lookup
from perilgrid.scratch import materialize

_START = Window.unboundedPreceding


def get_top_rows(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows with a leading 1-based rank, computed after the limit."""
    rank_window = Window.partitionBy(F.lit(0)).orderBy(*order_by)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .select(F.row_number().over(rank_window).alias(rank_col), "*")
    )


def _with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Range-partition the rows into roughly equal blocks and add the partition id as ``_block``.

    Boundaries adapt to the data, so hot keys and bursts in time don't produce oversized blocks.
    Spark picks them by sampling, so the result is materialized to keep blocks stable across reads.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn("_block", F.spark_partition_id()))


def _aggregate_boundary_keys(
    partitioned_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by key and block for keys that end a block, as only these can span blocks.

    Such a key is the first or last in every block containing it, so there are at most two rows per
    shuffle partition regardless of the data. This bound makes the result safe to broadcast.
    """
    last_keys_df = (
        partitioned_df.groupBy("_block")
        .agg(F.max(F.struct(*keys)).alias("key"))
        .select("key.*")
    )
    boundary_df = join_on(partitioned_df, F.broadcast(last_keys_df), keys, "left_semi")
    return boundary_df.groupBy(*keys, "_block").agg(*aggregates)


def with_total_before(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], amount: Column
) -> DataFrame:
    """Add ``total_before``, the running sum of ``amount`` per key, excluding the current row."""
    partitioned_df = _with_range_blocks(df, keys, order_by)
    block_keys = [*keys, "_block"]
    amount_sum = F.sum(amount)
    preceding_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(_START, -1)
    )
    preceding_rows = (
        Window.partitionBy(*block_keys).orderBy(*order_by).rowsBetween(_START, -1)
    )

    block_sums_df = _aggregate_boundary_keys(
        partitioned_df, keys, amount_sum.alias("sum")
    )
    offsets_df = block_sums_df.select(
        *block_keys, F.sum("sum").over(preceding_blocks).alias("_offset")
    )
    windowed_df = partitioned_df.withColumn("_within", amount_sum.over(preceding_rows))
    total = (or_zero("_offset") + or_zero("_within")).alias("total_before")
    return join_lookup(windowed_df, F.broadcast(offsets_df), block_keys).select(
        *df.columns, total
    )


def with_neighbours(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Add each row's 1-based ``position`` and its ``previous`` and ``following`` rows per key.

    The neighbours are structs of all non-key columns, or null where there is no such row.
    Timestamps must be unique within a key.
    """
    partitioned_df = _with_range_blocks(df, keys, [time_col])
    block_keys = [*keys, "_block"]
    record = F.struct(
        time_col, *(name for name in df.columns if name not in (*keys, time_col))
    )
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    within_block = Window.partitionBy(*block_keys).orderBy(time_col)

    aggregates = (
        F.count("*").alias("size"),
        F.min(record).alias("first"),
        F.max(record).alias("last"),
    )
    boundaries_df = _aggregate_boundary_keys(partitioned_df, keys, *aggregates).select(
        *block_keys,
        F.sum("size").over(across_blocks.rowsBetween(_START, -1)).alias("_offset"),
        F.lag("last").over(across_blocks).alias("_before"),
        F.lead("first").over(across_blocks).alias("_after"),
    )
    windowed_df = partitioned_df.select(
        "*",
        F.row_number().over(within_block).alias("_position"),
        F.lag(record).over(within_block).alias("_previous"),
        F.lead(record).over(within_block).alias("_following"),
    )
    return join_lookup(windowed_df, F.broadcast(boundaries_df), block_keys).select(
        *df.columns,
        (or_zero("_offset") + F.col("_position")).alias("position"),
        F.coalesce("_previous", "_before").alias("previous"),
        F.coalesce("_following", "_after").alias("following"),
    )


def sessionize_spans(
    spans_df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add ``stretch``, a per-key session id for consecutive spans at most ``max_gap`` apart.

    ``spans_df`` has ``started_at`` and ``ended_at``, with one row per key and time bucket. Buckets
    no wider than the gap cannot contain a session boundary, so their rows can be pre-aggregated.
    The number of rows per key is then bounded by the time range.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    is_same_session = F.col("started_at") <= F.lag("ended_at").over(window) + F.lit(
        max_gap
    )
    flagged_df = spans_df.withColumn("stretch", F.when(is_same_session, 0).otherwise(1))
    return flagged_df.withColumn(
        "stretch", F.sum("stretch").over(window.rowsBetween(_START, 0))
    )


def with_rolling_24h(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sums: Mapping[str, Column],
    minima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add per-key rolling sums and minima over the 24 hours up to and including each row.

    The window covers the current day up to the row's time of day, plus the previous day after it.
    Each row is duplicated into the next day, so one running aggregate in each direction computes
    all of a day's windows, whereas Spark's sliding frame would recompute each one. Nothing is
    subtracted, so large values leave no residual floating-point error. An empty sum is 0.
    """
    day = F.col(time_col).cast("date")
    is_carryover = F.col("_carried")
    exploded_df = df.select(
        "*", F.explode(F.lit([False, True])).alias("_carried")
    ).withColumns(
        {
            "_day": F.date_add(day, is_carryover.cast("int")),
            "_clock": F.col(time_col) - day.cast("timestamp_ntz"),
        }
    )
    day_window = Window.partitionBy(*keys, "_day")
    forward_window = day_window.orderBy("_clock").rangeBetween(
        _START, Window.currentRow
    )
    reverse_window = day_window.orderBy(F.desc("_clock"), "_carried").rowsBetween(
        _START, 0
    )

    def aggregate_both_days(agg_func: Callable, value: Column) -> tuple[Column, Column]:
        current_day = agg_func(F.when(~is_carryover, value)).over(forward_window)
        return current_day, agg_func(F.when(is_carryover, value)).over(reverse_window)

    rolling_exprs = {}
    for name, value in sums.items():
        current_day_sum, previous_day_sum = aggregate_both_days(F.sum, value)
        rolling_exprs[name] = or_zero(current_day_sum) + or_zero(previous_day_sum)
    for name, value in (minima or {}).items():
        rolling_exprs[name] = F.least(*aggregate_both_days(F.min, value))
    return (
        exploded_df.withColumns(rolling_exprs)
        .filter(~is_carryover)
        .drop("_carried", "_day", "_clock")
    )


def exact_percentiles(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return, per key, the smallest value whose cumulative weight reaches each percentile.

    Spark's exact percentile collects all of a key's values in one task. Here ``counts_df`` holds
    each distinct value with its weight, and the cumulative weights are computed in blocks.
    """
    totals_df = counts_df.groupBy(*keys).agg(F.sum(weight_col).alias("total"))
    cumulative_df = join_lookup(
        with_total_before(counts_df, keys, [value_col], F.col(weight_col)),
        totals_df,
        keys,
    )
    scaled_cumulative_weight = (F.col("total_before") + F.col(weight_col)) * 100
    return cumulative_df.groupBy(*keys).agg(
        *(
            F.min(
                F.when(
                    scaled_cumulative_weight >= F.col("total") * percentile,
                    F.col(value_col),
                )
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )

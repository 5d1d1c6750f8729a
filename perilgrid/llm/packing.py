"""Batch padded sequences using length buckets chosen to minimise padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.llm.arrays import lengths_to_offsets
from perilgrid.operators.ordered import with_total_before
from perilgrid.scratch import materialize

MAX_LENGTH = 4_096
MAX_BUCKETS = 16
TOKEN_BUDGET = 65_536


def compute_optimal_widths(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` bucket widths that minimise padding for a length histogram.

    Each sequence is padded to the smallest width that fits it, so only observed lengths are
    candidates. Uses dynamic programming: ``cost[k, end]`` is the minimum padded size of the ``end``
    shortest lengths in ``k`` buckets, taken over all start positions of the last bucket.
    """
    lengths = sorted(histogram)
    n_buckets = min(n_buckets, len(lengths))
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    cost[0, 0] = 0
    best_start = np.zeros_like(cost)
    for end, width in enumerate(lengths, start=1):
        candidates = cost[:-1, :end] + width * (cum_counts[end] - cum_counts[:end])
        cost[1:, end], best_start[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )

    widths, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        widths.append(lengths[end - 1])
        end = best_start[bucket, end]
    return widths[::-1]


def pack_sequences(
    encoded: DataFrame,
    max_length: int = MAX_LENGTH,
    n_buckets: int = MAX_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
) -> DataFrame:
    """Split documents into pieces and assign each piece to a batch and slot.

    ``encoded`` has ``doc_id``, ``n_tokens`` and optionally ``ids``. Pieces have at most
    ``max_length`` tokens. Returns one row per piece: ``doc_id``, ``piece``, ``start``,
    ``n_tokens``, ``ids`` (if provided), ``bucket``, ``padded_length``, ``batch_id`` and ``slot``.
    A batch contains as many padded pieces from one bucket as fit in ``token_budget``, in a
    deterministic pseudorandom order. Only a bucket's last batch may be partial.

    A document with a zero or null token count yields one empty piece, padded as if it had one
    token. Duplicate rows are preserved. Only the histogram (at most ``max_length`` rows) is
    collected to the driver, and no bucket has to be processed by a single task.
    """
    if not 1 <= max_length <= token_budget or n_buckets < 1:
        raise ValueError(
            "Packing needs a bucket, and a budget that holds the longest sequence."
        )
    pieces = materialize(_split_sequences(encoded, max_length))
    length = F.greatest("n_tokens", F.lit(1))
    histogram = dict(pieces.groupBy(length).count().collect())
    widths = np.array(compute_optimal_widths(histogram, n_buckets) or [max_length])

    bucket_sizes = np.zeros(len(widths), np.int64)
    np.add.at(
        bucket_sizes, np.searchsorted(widths, list(histogram)), list(histogram.values())
    )
    batch_sizes = token_budget // widths
    batch_offsets = lengths_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist()).cast("array<long>")[F.col("bucket")]

    smaller_widths = F.filter(F.lit(widths.tolist()), lambda width: width < length)
    bucketed = pieces.withColumns(
        {
            "bucket": F.size(smaller_widths),
            "draw": F.xxhash64("doc_id", "piece", "n_tokens"),
        }
    )
    ranked = with_total_before(
        bucketed, ["bucket"], ["draw", "doc_id", "piece"], F.lit(1)
    )
    batch_index = F.call_function(
        "div", F.col("total_before"), lookup_by_bucket(batch_sizes)
    )
    return ranked.select(
        *pieces.columns,
        "bucket",
        lookup_by_bucket(widths).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + batch_index).alias("batch_id"),
        (F.col("total_before") % lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def collate(packed: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per batch with ``doc_ids``, unpadded ``lengths`` and padded ``input_ids``."""
    pad_length = (F.col("padded_length") - F.col("n_tokens")).cast("int")
    padding = F.array_repeat(F.lit(pad_id), pad_length)
    row = F.struct("slot", "doc_id", "n_tokens", F.concat("ids", padding).alias("ids"))
    batches = packed.groupBy("batch_id", "bucket", "padded_length")
    return batches.agg(F.sort_array(F.collect_list(row)).alias("rows")).select(
        "batch_id",
        "bucket",
        "padded_length",
        F.col("rows.doc_id").alias("doc_ids"),
        F.col("rows.n_tokens").alias("lengths"),
        F.col("rows.ids").alias("input_ids"),
    )


def _split_sequences(encoded: DataFrame, max_length: int) -> DataFrame:
    ids_cols = [name for name in encoded.columns if name == "ids"]
    length = F.greatest(F.col("n_tokens").cast("long"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(length - 1, F.lit(0)), F.lit(max_length))
    pieces = encoded.select(
        "doc_id",
        F.posexplode(starts).alias("piece", "start"),
        length.alias("n_tokens"),
        *ids_cols,
    ).withColumn(
        "n_tokens", F.least(F.col("n_tokens") - F.col("start"), F.lit(max_length))
    )
    piece_tokens = F.slice(
        "ids", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int")
    )
    return (
        pieces.withColumn("ids", F.coalesce(piece_tokens, F.array()))
        if ids_cols
        else pieces
    )

"""Build word shingle sets ordered by corpus-wide document frequency.

Texts are hash-partitioned into chunks and shingles into buckets, both of bounded size. Each chunk
pre-aggregates its shingle counts and sends one packed array to each bucket, which sums the partial
counts and returns the totals to each chunk. A shingle present in every text therefore costs one
entry per chunk, and no single task holds all the counts. Shingles are compared by 64-bit hash.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from perilgrid.llm.arrays import lengths_to_offsets, pack, unpack
from perilgrid.llm.tasks import ship_package

# Target bytes of text per chunk. Each bucket counts about two chunks' worth of shingles.
CHUNK_BYTES = 4 << 20

# Per-row overhead added to the text size to bound the number of rows in a chunk.
_ROW_BYTES = 128

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_COUNTS_SCHEMA = "chunk long, bucket long, cells binary, counts binary"
_TOTALS_SCHEMA = "chunk long, bucket long, totals binary"
_SETS_SCHEMA = "node long, size long, shared array<long>, scan_cost long"


def build_shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's ``shingle_size``-word shingles.

    A shorter text yields one shingle, or none if it has no words. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = min(shingle_size, len(hashes))
    if not width:
        return hashes
    shingles = hashes[: len(hashes) - width + 1]
    for offset in range(1, width):
        next_hashes = hashes[offset : offset + len(shingles)]
        shingles = (shingles ^ (shingles >> 32)) * _HASH_MULTIPLIER + next_hashes
    shingles = np.sort(shingles)
    return shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def build_ordered_sets(
    texts: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Compute the set ``size`` and ``shared`` shingles for each ``node`` and binary ``text``.

    ``shared`` lists the shingles that may also occur in another text, rarest first. It is null if
    they make up less than ``threshold_pct`` percent of the set, since the text then cannot meet the
    similarity threshold. ``scan_cost`` is the total frequency of the shingles in the prefix that
    any match must overlap (prefix filtering).
    """
    spark = texts.sparkSession
    ship_package(spark)
    total_bytes = texts.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    n_chunks = max(
        math.ceil(total_bytes / chunk_bytes), 8 * spark.sparkContext.defaultParallelism
    )
    n_buckets = math.ceil(n_chunks / 2)

    def group_by_chunk():
        chunk_id = F.pmod(F.xxhash64("node"), n_chunks).alias("chunk")
        return texts.select(chunk_id, "node", "text").groupBy("chunk")

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _count_chunk(n_buckets, shingle_size, chunk)

    def order_shingles(chunk: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        return _order_chunk(
            n_buckets, shingle_size, threshold_pct, chunk, bucket_totals
        )

    partial_counts = group_by_chunk().applyInArrow(count_shingles, _COUNTS_SCHEMA)
    totals = partial_counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _TOTALS_SCHEMA
    )
    return (
        group_by_chunk()
        .cogroup(totals.groupBy("chunk"))
        .applyInArrow(order_shingles, _SETS_SCHEMA)
    )


def _shingle_chunk(
    chunk: pa.Table, n_buckets: int, shingle_size: int
) -> tuple[np.ndarray, ...]:
    """Return a chunk's shingles, per-text offsets, and each shingle's bucket and 32-bit cell.

    Shingles occasionally collide in a cell and are counted together. This changes their order, but
    the order stays consistent across sets, so the result is unaffected.
    """
    sets = [build_shingle_set(text, shingle_size) for text in chunk["text"].to_pylist()]
    shingles = np.concatenate(sets)
    buckets = ((shingles >> 32) * n_buckets) >> 32
    return (
        shingles,
        lengths_to_offsets(list(map(len, sets))),
        (buckets << 32) | (shingles & 0xFFFFFFFF),
    )


def _count_chunk(n_buckets: int, shingle_size: int, chunk: pa.Table) -> pa.Table:
    cells, counts = np.unique(
        _shingle_chunk(chunk, n_buckets, shingle_size)[2], return_counts=True
    )
    buckets, sizes = np.unique((cells >> 32).astype(np.int64), return_counts=True)
    return pa.table(
        {
            "chunk": np.full(len(buckets), chunk["chunk"][0].as_py()),
            "bucket": buckets,
            "cells": pack(cells.astype(np.uint32), lengths_to_offsets(sizes)),
            "counts": pack(counts.astype(np.uint32), lengths_to_offsets(sizes)),
        }
    )


def _sum_bucket_counts(sent: pa.Table) -> pa.Table:
    cells, offsets = unpack(sent["cells"], np.uint32)
    codes = pa.array(cells).dictionary_encode().indices.to_numpy()
    totals = np.bincount(codes, unpack(sent["counts"], np.uint32)[0])
    frequencies = np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32)[codes]
    return sent.select(["chunk", "bucket"]).append_column(
        "totals", pack(frequencies, offsets)
    )


def _order_chunk(
    n_buckets: int,
    shingle_size: int,
    threshold_pct: int,
    chunk: pa.Table,
    bucket_totals: pa.Table,
) -> pa.Table:
    shingles, offsets, cells = _shingle_chunk(chunk, n_buckets, shingle_size)
    totals = unpack(bucket_totals.sort_by("bucket")["totals"], np.uint32)[0]
    frequencies = totals[np.unique(cells, return_inverse=True)[1]]
    ordered_sets, scan_costs = [], []
    for start, end in pairwise(offsets.tolist()):
        shared = start + np.flatnonzero(frequencies[start:end] > 1)
        max_misses = len(shared) - math.ceil(threshold_pct * (end - start) / 100)
        if max_misses < 0 or start == end:
            ordered_sets.append(None)
            scan_costs.append(0)
            continue
        shared = shared[np.argsort(frequencies[shared], kind="stable")]
        ordered_sets.append(shingles[shared].view(np.int64))
        scan_costs.append(int(frequencies[shared[: max_misses + 1]].sum()))
    return pa.table(
        {
            "node": chunk["node"],
            "size": np.diff(offsets),
            "shared": pa.array(ordered_sets, pa.list_(pa.int64())),
            "scan_cost": scan_costs,
        }
    )

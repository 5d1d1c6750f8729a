"""K-way merge of the sorted index runs of many web archives into one globally sorted index.

Each archive has one run of captures, sorted by URL key and timestamp. Entries are range-partitioned
into ranges of bounded size, and one task per range merges its slice of every run with a loser tree
(Knuth, volume 3, section 5.4.1). The sort key ends in file and offset, so a hot URL can span ranges.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilgrid.llm.arrays import lengths_to_offsets
from perilgrid.llm.tasks import Batches, map_batches
from perilgrid.operators.combine import join_lookup

# Approximate maximum number of index entries per merge task.
ENTRIES_PER_RANGE = 100_000

SORT_COLUMNS = ("url_key", "timestamp", "file", "offset")

# Skips the scheme and user info; the capture groups are host, port, path and query.
_URL_PATTERN = r"(?s)^(?:[a-z][\w+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?$"


def url_key(url: Column) -> Column:
    """Canonicalise a URL to a lowercase SURT-style sort key: ``org,example)/path?a=1&b=2``.

    Drops the scheme, user info, ``www``, default ports and fragment, and sorts the query parameters,
    so that equivalent URLs share a capture history and a site's pages sort together.
    """
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, n) for n in range(1, 5)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.when(port.isin(":", ":80", ":443"), "").otherwise(port),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )


def loser_tree_merge(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge k sorted runs with one comparison per level of the tree for each item.

    Each internal node stores the run that lost its comparison. After the winning run advances to
    its next item, it is compared only with the losers on the path from its leaf to the root.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def sorts_before(run: int, other: int) -> bool:
        return heads[run] is not None and (
            heads[other] is None or heads[run] < heads[other]
        )

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1] if k else None
    while winner is not None and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]


def merge_runs(
    runs: DataFrame, entries_per_range: int = ENTRIES_PER_RANGE
) -> DataFrame:
    """Merge runs into global ``SORT_COLUMNS`` order, with each entry's ``range`` and ``rank`` in it.

    In ``runs``, ``file`` identifies an entry's run and ``rank`` its position in that run. Spark only
    range-partitions entries and restores each run's order; the loser tree compares keys across runs.
    """
    n_ranges = max(1, math.ceil(runs.count() / entries_per_range))
    partitioned = runs.repartitionByRange(n_ranges, *SORT_COLUMNS).sortWithinPartitions(
        "file", "rank"
    )
    columns = [name for name in runs.columns if name != "rank"]
    schema = runs.select(*columns, "rank").schema
    merged = map_batches(partitioned.select(*columns), _merge_range, schema)
    return merged.withColumn("range", F.spark_partition_id())


def _merge_range(batches: Batches) -> Iterator[list]:
    if not (batches := list(batches)):
        return
    entries = pa.concat_batches(batches)
    keys = list(
        zip(*(entries[name].to_pylist() for name in SORT_COLUMNS), range(len(entries)))
    )
    run_lengths = [
        sum(1 for _ in run) for _, run in groupby(entries["file"].to_pylist())
    ]
    merged = loser_tree_merge(
        [keys[start:end] for start, end in pairwise(lengths_to_offsets(run_lengths))]
    )
    yield [*entries.take([key[-1] for key in merged]).columns, range(len(entries))]


def build_capture_histories(index: DataFrame) -> DataFrame:
    """Add a 0-based global ``position`` and a 1-based per-URL ``capture_no`` to a merged index.

    ``n_captures`` is the URL's total capture count. The global window sorts only one row per range.
    """
    range_window = Window.partitionBy(F.lit(0)).orderBy("range")
    range_counts = index.groupBy("range").count()
    range_offsets = range_counts.select(
        "range", (F.sum("count").over(range_window) - F.col("count")).alias("start")
    )
    position = F.col("start") + F.col("rank")
    with_position = join_lookup(index, range_offsets, ["range"]).withColumn(
        "position", position
    )
    url_stats = with_position.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("n_captures")
    )
    return (
        join_lookup(with_position, url_stats, ["url_key"])
        .withColumn("capture_no", F.col("position") - F.col("first") + 1)
        .drop("range", "rank", "start", "first")
    )

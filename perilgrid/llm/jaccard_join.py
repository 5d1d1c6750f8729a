"""Exact Jaccard similarity self-join on word shingle sets, using the size-aware heavy-light method.

With shingles in a global order, rarest first, two similar sets must share one shingle in a short
prefix, and two in a prefix that is one shingle longer. Following Deng, Tao and Li (2018):

- *light* (small) sets enumerate the two-shingle subsets of their prefix and are joined on them;
- *heavy* (large) sets, which have too many subsets, scan the posting lists of their prefix;
- the size boundary between light and heavy is chosen to minimise the estimated cost.

Subsets and single shingles are both *signatures*, each with a posting list of the sets containing
it. Candidate pairs from a list are filtered by an overlap bound, then verified on the full sets.
"""

import itertools
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilgrid.functions.numbers import or_zero
from perilgrid.llm.rows import deduplicate_by_fingerprint, text_or_empty
from perilgrid.llm.shingles import build_ordered_sets
from perilgrid.operators.combine import join_on, join_lookup
from perilgrid.operators.graphs import with_component
from perilgrid.scratch import materialize, temporary_table

SHINGLE_WORDS = 5
JACCARD_THRESHOLD_PERCENT = 80

# Sets of at least this size are heavy regardless of cost, which caps the subsets per set.
ALWAYS_HEAVY_SIZE = 256

# Approximate cost of generating, shuffling and grouping one signature, measured in scan steps.
SIGNATURE_COST = 100

# If pivoting stalls and the mean posting list length exceeds LONG_LIST, retry before scanning.
LONG_LIST, PIVOT_RETRIES = 200, 4

# Long posting lists are self-joined in tiles of about this many sets per side.
TILE = 1_024

_POSTING_COLUMNS = (
    "signature",
    "node",
    "size",
    "largest_partner",
    "scans",
    "typicality",
)


def find_near_duplicate_groups(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    boundary: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and its group's smallest id as ``component_id``.

    A text's set contains its distinct shingles of ``words`` words; a shorter text is one shingle.
    Two texts are connected if their Jaccard similarity is at least ``percent`` percent. A text
    without words matches nothing, not even its exact duplicates. Null ids sort last.
    ``boundary`` overrides the minimum size of a heavy set and never changes the result.
    """
    members = _assign_groups(docs, words, percent, boundary)
    return members.select(
        "doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group (the smallest id), preserving all columns."""
    representatives = _assign_groups(docs, words, percent, None).select(
        "leader.doc_id", "leader.digest"
    )
    return deduplicate_by_fingerprint(
        docs, _digest(text_or_empty()), materialize(representatives.distinct())
    )


def find_similar_pairs(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = JACCARD_THRESHOLD_PERCENT,
    boundary: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``other_id``, ``overlap`` and ``union`` for each pair of similar texts.

    Identical texts are collapsed to their smallest id first. A group of n near duplicates has about
    n^2 / 2 pairs; ``find_near_duplicate_groups`` finds the groups without enumerating the pairs.
    """
    texts, sets = _prepare(docs, words, percent)
    postings = _build_postings(sets, percent, boundary).withColumn(
        "component", F.col("node")
    )
    edges = _verify(
        _scan_posting_lists(materialize(_filter_active_postings(postings, 0))),
        sets,
        percent,
    )
    for endpoint in ("source", "target"):
        ids = texts.select(
            F.col("node").alias(endpoint), F.col("doc_id").alias(f"{endpoint}_id")
        )
        edges = join_lookup(edges, ids, [endpoint])
    ids = F.array_sort(F.array("source_id", "target_id"))
    return edges.select(
        ids[0].alias("doc_id"), ids[1].alias("other_id"), "overlap", "union"
    )


def cheapest_boundary(costs: Sequence[tuple[int, float, float]]) -> int:
    """Return the lowest-cost heavy size threshold, given ``(size, light_cost, heavy_cost)``."""
    costs = sorted(costs)
    extra_cost = np.cumsum([0, *(light - heavy for _, light, heavy in costs)])
    return [0, *(size + 1 for size, _, _ in costs)][
        np.flatnonzero(extra_cost == extra_cost.min())[-1]
    ]


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _prepare(docs: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct texts with node ids, and the shingle sets of those that could match."""
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity must lie in (0, 100] percent."
        )
    distinct_texts = docs.groupBy(text_or_empty().cast("binary").alias("text")).agg(
        F.min("doc_id").alias("doc_id")
    )
    nodes = distinct_texts.withColumns(
        {"digest": _digest(F.col("text")), "node": F.monotonically_increasing_id()}
    )
    with temporary_table(nodes) as staged_nodes:
        sets = materialize(build_ordered_sets(staged_nodes, words, percent))
        texts = materialize(
            staged_nodes.drop("text").join(sets.select("node", "size"), "node")
        )
    return texts, sets.filter(F.col("shared").isNotNull())


def _assign_groups(
    docs: DataFrame, words: int, percent: int, boundary: int | None
) -> DataFrame:
    """Assign each row the id and text digest of its group's representative, as ``leader``."""
    texts, sets = _prepare(docs, words, percent)
    edges = _find_spanning_edges(
        sets, _build_postings(sets, percent, boundary), percent
    )
    texts = materialize(_label(texts, edges))
    doc_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "digest")
    representatives = texts.groupBy("component").agg(F.min(doc_key).alias("leader"))
    group_lookup = join_lookup(texts, representatives, ["component"]).select(
        "digest", "size", "leader"
    )
    members = join_lookup(
        docs.select("doc_id", _digest(text_or_empty()).alias("digest")),
        group_lookup,
        ["digest"],
    )
    representative = F.when(F.col("size") > 0, F.col("leader")).otherwise(doc_key)
    return members.select(
        "doc_id", F.col("size").alias("n_shingles"), representative.alias("leader")
    )


def _label(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return with_component(
        nodes, edges.select("source", "target", F.col("target").alias("block"))
    )


def _build_postings(sets: DataFrame, percent: int, boundary: int | None) -> DataFrame:
    """Build a posting for each signature of each set, with the largest set size it can match.

    Positional filter: if a signature is the first that two sets share, the rest of their overlap
    must come from the shingles after it.
    """
    size = F.col("size")
    n_shared = F.col("n_shared")
    position = F.col("place")
    min_overlap = F.ceil(size * percent / 100)
    slack = (n_shared - min_overlap).cast("int")
    prefixes = sets.withColumn("n_shared", F.size("shared"))
    prefixes = prefixes.withColumn("prefix", F.slice("shared", 1, slack + 2)).drop(
        "shared"
    )
    if boundary is None:
        boundary = cheapest_boundary(
            _estimate_costs_by_size(prefixes, slack + 1.0).collect()
        )

    def is_light(set_size: Column) -> Column:
        # If one shared shingle can meet the threshold, a match may share no two-shingle subset.
        return (set_size < boundary) & (set_size * percent > 100)

    def to_postings(
        df: DataFrame, signature: Column, max_overlap: Column, should_scan: Column
    ) -> DataFrame:
        max_match_size = (
            F.floor(max_overlap.cast("long") * (100 + percent) / percent) - size
        )
        return df.select(
            signature, "node", size, max_match_size, should_scan, n_shared / size
        ).toDF(*_POSTING_COLUMNS)

    subsets = (
        prefixes.filter(is_light(size))
        .select("*", F.posexplode("prefix").alias("place", "second"))
        .select("*", F.explode(F.slice("prefix", 1, position)).alias("first"))
    )
    # Also index a light set by single shingles if it could match a heavy set.
    matches_only_light = is_light(min_overlap) & is_light(F.floor(size * 100 / percent))
    singles = prefixes.filter(~matches_only_light).select(
        "*", F.posexplode(F.slice("prefix", 1, slack + 1)).alias("place", "first")
    )
    return to_postings(
        subsets, F.xxhash64("first", "second"), n_shared - position + 1, F.lit(True)
    ).union(to_postings(singles, F.col("first"), n_shared - position, ~is_light(size)))


def _estimate_costs_by_size(prefixes: DataFrame, n_singles: Column) -> DataFrame:
    """Estimate the light and heavy cost for each set size below ``ALWAYS_HEAVY_SIZE``.

    Both costs depend on the number of signatures and the length of their posting lists. Subsets
    only shorten the lists when shingles occur independently, which is not true of near duplicates.
    To measure this, one subset is sampled per set: of the sets that share its first shingle, the
    estimate uses the fraction that also share the second.
    """
    sorted_prefix = F.array_sort("prefix")
    n_sets = F.col("sets")
    subset_ratio = (n_singles + 1) / 2
    metrics = {
        "sets": F.lit(1.0),
        "singles": n_singles,
        "subsets": n_singles * subset_ratio,
        "single_scans": F.col("scan_cost").cast("double"),
        "subset_scans": F.col("scan_cost") * subset_ratio,
    }
    sums = [F.sum(name).alias(name) for name in metrics]
    pair_count = F.sum(n_sets * (n_sets - 1))
    return (
        prefixes.filter(F.col("size") < ALWAYS_HEAVY_SIZE)
        .withColumns(
            metrics | {"first": sorted_prefix[0], "second": F.get(sorted_prefix, 1)}
        )
        .groupBy("size", "first", "second")
        .agg(*sums)
        .groupBy("size", "first")
        .agg(pair_count.alias("on_both"), *sums)
        .groupBy("size")
        .agg(((F.sum("on_both") + 1) / (pair_count + 1)).alias("agreeing"), *sums)
        .select(
            "size",
            SIGNATURE_COST * F.col("subsets")
            + F.col("agreeing") * F.col("subset_scans"),
            SIGNATURE_COST * F.col("singles") + F.col("single_scans"),
        )
    )


def _find_spanning_edges(
    sets: DataFrame, postings: DataFrame, percent: int
) -> DataFrame:
    """Find a subset of the similarity edges that gives the same connected components.

    Sets already in the same component need no comparison. Each set is first compared with a single
    pivot, which connects a group of near duplicates in linear time. This repeats as long as it
    halves the remaining pairs, and long posting lists get a few retries with random pivots. Any
    pairs still in different components are then scanned.
    """
    edges = sets.sparkSession.range(0).select(
        F.col("id").alias("source"), F.lit(0).alias("target")
    )
    postings = postings.withColumn("component", F.col("node"))
    pair_budget = sets.count()
    prev_pending, n_stalls = math.inf, 0
    for attempt in itertools.count():
        postings = materialize(_filter_active_postings(postings, attempt))
        pair_count = or_zero(F.sum(F.col("length") - 1.0))
        n_pending, n_scans = (
            _exclude_largest_component(postings).agg(pair_count, F.count("*")).first()
        )
        n_stalls += n_pending > prev_pending / 2
        if n_pending <= pair_budget or n_stalls > (
            PIVOT_RETRIES if n_pending > LONG_LIST * n_scans else 0
        ):
            break
        new_edges = _verify(_build_pivot_pairs(postings), sets, percent).select(
            edges.columns
        )
        edges = materialize(edges.union(new_edges))
        prev_pending = n_pending
        postings = _label(postings.select(*_POSTING_COLUMNS), edges)
        if n_stalls:
            postings = postings.withColumn("typicality", F.lit(0.0))
    if not n_pending:
        return edges
    return edges.union(
        _verify(_scan_posting_lists(postings), sets, percent).select(edges.columns)
    )


def _filter_active_postings(postings: DataFrame, attempt: int) -> DataFrame:
    """Keep postings that could still connect two components, adding their list's ``length``.

    ``major`` describes the list's largest component: its set count in that list, and as ``pivot``
    the set with the lowest share of unique shingles. All statistics are aggregated map-side before
    the shuffle.
    """
    tiebreaker = F.xxhash64("node", F.lit(attempt)).alias("draw")
    pivot = F.struct(
        "typicality",
        tiebreaker,
        "node",
        "size",
        "largest_partner",
        "scans",
        "component",
    )
    bound_aggs = (
        F.min("size").alias("size"),
        F.max("largest_partner").alias("largest_partner"),
        F.max("scans").alias("scans"),
    )
    largest_component = F.max(F.struct("sets", "pivot")).alias("major")
    list_stats = (
        postings.groupBy("signature", "component")
        .agg(F.count("*").alias("sets"), F.max(pivot).alias("pivot"), *bound_aggs)
        .groupBy("signature")
        .agg(F.sum("sets").alias("length"), largest_component, *bound_aggs)
        .filter(F.col("scans") & (F.col("major.sets") < F.col("length")))
        .select("signature", "length", "major", _bounds().alias("best_case"))
    )
    with_stats = join_on(postings, list_stats, ["signature"], "inner")
    return with_stats.filter(_is_candidate_pair(_bounds(), F.col("best_case"))).drop(
        "best_case"
    )


def _bounds() -> Column:
    return F.struct("size", "largest_partner", "scans")


def _is_candidate_pair(left: Column, right: Column) -> Column:
    sizes_compatible = (left["size"] <= right["largest_partner"]) & (
        right["size"] <= left["largest_partner"]
    )
    return sizes_compatible & (left["scans"] | right["scans"])


def _exclude_largest_component(postings: DataFrame) -> DataFrame:
    return postings.filter(F.col("component") != F.col("major.pivot.component"))


def _build_pivot_pairs(postings: DataFrame) -> DataFrame:
    candidates = _exclude_largest_component(postings).filter(
        _is_candidate_pair(_bounds(), F.col("major.pivot"))
    )
    best_pivot = F.max("major")["pivot"]["node"]
    return candidates.groupBy(F.col("node").alias("source")).agg(
        best_pivot.alias("target")
    )


def _scan_posting_lists(postings: DataFrame) -> DataFrame:
    """Pair each set outside a list's largest component with its candidates in that list."""
    n_outside = F.col("length") - F.col("major.sets")
    length = F.col("length")

    def assign_tile(count: Column) -> Column:
        return F.pmod(F.xxhash64("node"), F.ceil(count / TILE))

    def explode_tiles(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(count / TILE) - 1))

    join_keys = ["signature", "row", "column"]
    member = F.struct("node", "component", "size", "largest_partner", "scans")
    left = _exclude_largest_component(postings).select(
        "signature", assign_tile(n_outside), explode_tiles(length), member
    )
    right = postings.select(
        "signature", explode_tiles(n_outside), assign_tile(length), member
    )
    left_set, right_set = F.col("one"), F.col("other")
    endpoints = (left_set["node"], right_set["node"])
    return (
        left.toDF(*join_keys, "one")
        .join(right.toDF(*join_keys, "other"), join_keys)
        .filter(
            (left_set["component"] != right_set["component"])
            & _is_candidate_pair(left_set, right_set)
        )
        .select(
            F.greatest(*endpoints).alias("source"), F.least(*endpoints).alias("target")
        )
        .distinct()
    )


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep pairs that meet the Jaccard threshold. Only ``shared`` shingles can overlap."""
    for endpoint in ("source", "target"):
        set_lookup = sets.select(
            F.col("node").alias(endpoint),
            F.struct("size", "shared").alias(f"{endpoint}_set"),
        )
        pairs = join_lookup(pairs, set_lookup, [endpoint])
    overlap = F.size(F.array_intersect("source_set.shared", "target_set.shared")).cast(
        "long"
    )
    union = F.col("source_set.size") + F.col("target_set.size") - F.col("overlap")
    scored_pairs = pairs.withColumn("overlap", overlap).withColumn("union", union)
    similar_pairs = scored_pairs.filter(
        100 * F.col("overlap") >= percent * F.col("union")
    )
    return similar_pairs.select("source", "target", "overlap", "union")

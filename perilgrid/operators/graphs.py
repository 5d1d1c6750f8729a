"""Connected components and tree roots, computed in a logarithmic number of iterations."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilgrid.operators.combine import join_on, join_lookup, union_all
from perilgrid.scratch import materialize

# Approximate limit on the number of edges a task holds in memory at once.
EDGES_PER_CHUNK = 1_000_000

_ENDPOINT_COLUMNS = ("source", "target")


def with_component(
    nodes_df: DataFrame, edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add each ``node``'s connected ``component``, labelled with the id of one of its nodes.

    ``edges_df`` has ``source``, ``target`` and ``block``. Tasks first find local components within
    bounded chunks of edges, leaving only those that share a node to be merged globally. The result
    is correct for any block assignment, but co-locating neighbours reduces the global work.
    """
    partitioned_df = edges_df.hint("rebalance", "block").sortWithinPartitions("block")
    local_components_df = materialize(
        _find_chunk_components(partitioned_df, edges_per_chunk)
        .groupBy("node")
        .agg(
            F.min("component").alias("component"),
            F.collect_set("component").alias("pieces"),
        )
    )
    component_edges_df = local_components_df.select(
        "component", F.explode("pieces")
    ).toDF(*_ENDPOINT_COLUMNS)
    labels_df = _relabel(
        local_components_df,
        "component",
        _contract_graph(component_edges_df, edges_per_chunk),
    )
    return _relabel(
        nodes_df.withColumn("component", F.col("node")), "component", labels_df
    )


def _contract_graph(
    edges_df: DataFrame, edges_per_chunk: int, seed: int = 0
) -> DataFrame:
    """Find connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

    Each iteration reseeds the hash and merges every node into the lowest-hashed node in its
    neighbourhood. This removes a constant fraction of the nodes, and repeats until the remaining
    edges fit into one chunk.
    """
    non_loop_df = edges_df.where(F.col("source") != F.col("target"))
    edges_df = materialize(
        non_loop_df.select(F.least(*_ENDPOINT_COLUMNS), F.greatest(*_ENDPOINT_COLUMNS))
        .toDF(*_ENDPOINT_COLUMNS)
        .distinct()
    )
    edge_count = edges_df.count()
    if edge_count == 0:
        return edges_df.toDF("node", "component").limit(0)
    if edge_count <= edges_per_chunk:
        return materialize(
            _find_chunk_components(edges_df.coalesce(1), edges_per_chunk)
        )

    hashed_endpoints = (
        F.struct(F.xxhash64(F.lit(seed), column), F.col(column).alias("id"))
        for column in _ENDPOINT_COLUMNS
    )
    labels_df = materialize(
        edges_df.select(
            F.explode(F.array(*_ENDPOINT_COLUMNS)).alias("node"),
            F.least(*hashed_endpoints).alias("lower_end"),
        )
        .groupBy("node")
        .agg(F.min("lower_end")["id"].alias("component"))
    )
    contracted_df = _relabel(
        _relabel(edges_df, "source", labels_df), "target", labels_df
    )
    return _relabel(
        labels_df,
        "component",
        _contract_graph(contracted_df, edges_per_chunk, seed + 1),
    )


def _relabel(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component labels, keeping unmatched ids."""
    labels_df = labels_df.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined_df = join_lookup(df, labels_df, [column])
    return joined_df.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _find_chunk_components(edges_df: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Label each node with the smallest node reachable within each chunk of a partition's edges."""

    # Nested so they are serialised with the task and executors don't need this package installed.
    def label_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        codes, nodes = pd.factorize(
            pd.concat([chunk["source"], chunk["target"]]), sort=True
        )
        sources, targets = np.split(codes, 2)
        parent = np.arange(len(nodes))
        while (unmerged := parent[sources] != parent[targets]).any():
            sources = parent[sources[unmerged]]
            targets = parent[targets[unmerged]]
            np.minimum.at(
                parent, np.maximum(sources, targets), np.minimum(sources, targets)
            )
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
        return pd.DataFrame({"node": nodes, "component": nodes[parent]})

    def label_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer = []
        for batch in batches:
            if sum(map(len, buffer)) >= edges_per_chunk:
                yield label_chunk(pd.concat(buffer))
                buffer = []
            buffer.append(batch)
        if buffer:
            yield label_chunk(pd.concat(buffer))

    node_type = edges_df.schema["source"].dataType.simpleString()
    return edges_df.select(*_ENDPOINT_COLUMNS).mapInPandas(
        label_partition, f"node {node_type}, component {node_type}"
    )


def trace_roots(nodes_df: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` and ``depth`` in a forest defined by ``parent`` (null for roots).

    Uses pointer jumping: each iteration doubles the distance traversed by unresolved nodes and
    materializes only those nodes.
    """
    has_parent = F.col("parent").isNotNull()
    initial_state = {
        "root": F.coalesce("parent", "node"),
        "depth": has_parent.cast("int"),
        "_climbing": has_parent,
    }
    next_state = {
        "root": F.col("_above.root"),
        "depth": F.col("depth") + F.col("_above.depth"),
        "_climbing": F.col("_above._climbing"),
    }
    resolved_dfs = []
    current_df = materialize(nodes_df.withColumns(initial_state))
    while not (unresolved_df := current_df.where("_climbing")).isEmpty():
        paths_df = union_all([*resolved_dfs, current_df])
        ancestors_df = paths_df.select(
            F.col("node").alias("root"), F.struct(*initial_state).alias("_above")
        )
        next_df = (
            join_on(unresolved_df, ancestors_df, ["root"], "inner")
            .withColumns(next_state)
            .drop("_above")
        )
        resolved_dfs.append(current_df.where(~F.col("_climbing")))
        current_df = materialize(next_df)
    return union_all([*resolved_dfs, current_df]).drop("_climbing")

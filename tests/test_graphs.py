"""Tests for connected components, tree roots and aftershock parents against Python references."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from perilgrid.analytics import quakes
from perilgrid.feeds import USGS
from perilgrid.operators.graphs import trace_roots, with_component
from tests.rows import time_at, create_df, values
from tests.test_geometry import great_circle_km


@pytest.mark.parametrize("edges_per_chunk", [10_000, 25])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, configure, edges_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    rng = random.Random(3)
    nodes = rng.sample(range(1000), 600)
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[200:300]),
    ]
    edges += [tuple(rng.sample(nodes[300:], 2)) for _ in range(150)]
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))

    labelled_df = with_component(
        create_df(spark, "node bigint", [(node,) for node in nodes]),
        create_df(
            spark,
            "source bigint, target bigint, block int",
            [(*e, rng.randrange(99)) for e in edges],
        ),
        edges_per_chunk,
    )
    result_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(result_df, "nodes") == sorted(
        map(sorted, set(map(frozenset, components.values())))
    )


def test_trace_roots_handles_deep_tree(spark):
    parent_links = [
        (0, None),
        *((n, n - 1) for n in range(1, 70)),
        (100, None),
        (101, 5),
    ]
    roots_df = trace_roots(create_df(spark, "node int, parent int", parent_links))
    expected = [*((n, 0, n) for n in range(70)), (100, 100, 0), (101, 0, 6)]
    assert values(roots_df, "node", "root", "depth") == expected


@pytest.mark.parametrize("max_crowding", [1e9, 3])
def test_aftershock_parents_are_independent_of_search_windows(spark, max_crowding):
    rng = random.Random(4)
    swarm = [
        (
            f"q{i}",
            rng.choice([2.0, 2.0, rng.randint(10, 60) / 10, rng.uniform(2, 2.2)]),
            time_at(minutes=rng.choice([rng.randrange(300), rng.randrange(30_000)])),
            rng.uniform(-0.5, 0.5),
            (rng.uniform(179.5, 180.5) + 180) % 360 - 180,
        )
        for i in range(500)
    ]
    swarm += [(f"copy-of-{event_id}", *rest) for event_id, *rest in swarm[:30]]

    def find_parent(magnitude, time, *coord) -> str | None:
        candidates = [
            (time - other[2], other[0])
            for other in swarm
            if other[1] > magnitude
            and timedelta(0) < time - other[2] <= timedelta(days=7)
            and great_circle_km(coord, other[3:]) <= 50
        ]
        return min(candidates)[1] if candidates else None

    columns = ("event_id", "magnitude", "event_time", "latitude", "longitude")
    schema = {name: USGS.fields[name] for name in columns}
    result_df = quakes.build_aftershock_sequences(
        create_df(spark, schema, swarm), max_crowding=max_crowding
    )
    assert values(result_df, "event_id", "parent_id") == sorted(
        (q[0], find_parent(*q[1:])) for q in swarm
    )

"""Test that the shard tree distributes rows by weight and minimizes movement on rebalancing."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from perilgrid.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, sort_rows
from tests.rows import values

KEYS = np.arange(40_000, dtype=np.uint64)

HETEROGENEOUS_SHARDS = [
    Shard(
        f"region {n % 3}",
        f"rack {n % 2}",
        n,
        weight=(1 + n % 4) / 2,
        capacity=2 + n % 3,
    )
    for n in range(18)
]


def assign_shard_numbers(tree: ShardTree) -> np.ndarray:
    return np.take([shard.number for shard in tree.shards], tree.place(KEYS))


def assert_weighted_distribution(assignments: np.ndarray, weights: list[float]) -> None:
    expected = len(KEYS) * np.array(weights) / sum(weights)
    assert (
        abs(np.bincount(assignments, minlength=len(weights)) - expected)
        <= 5 * expected**0.5
    ).all()


@pytest.mark.parametrize("count", [1, 3, 4, 16, 17, 40])
def test_adding_shard_rebalances_rows_only_to_new_shard(count):
    before = assign_shard_numbers(ShardTree.regular(count))
    after = assign_shard_numbers(ShardTree.regular(count + 1))
    assert set(after[before != after]) == {count}
    assert_weighted_distribution(before, [1] * count)
    assert_weighted_distribution(after, [1] * (count + 1))


def test_distribution_is_proportional_to_shard_weights():
    assert_weighted_distribution(
        assign_shard_numbers(ShardTree(HETEROGENEOUS_SHARDS)),
        [shard.weight for shard in HETEROGENEOUS_SHARDS],
    )


def test_draining_shard_moves_only_its_rows():
    before = assign_shard_numbers(ShardTree(HETEROGENEOUS_SHARDS))
    after = assign_shard_numbers(
        ShardTree(
            [
                *HETEROGENEOUS_SHARDS[:5],
                replace(HETEROGENEOUS_SHARDS[5], weight=0),
                *HETEROGENEOUS_SHARDS[6:],
            ]
        )
    )
    assert ((before != after) == (before == 5)).all()


def test_adding_rack_does_not_move_rows_between_other_regions():
    before = assign_shard_numbers(ShardTree(HETEROGENEOUS_SHARDS))
    after = assign_shard_numbers(
        ShardTree([Shard("region 0", "new rack", 18), *reversed(HETEROGENEOUS_SHARDS)])
    )
    moved = before != after
    assert moved.any() and ((before[moved] % 3 == 0) | (after[moved] % 3 == 0)).all()


@pytest.mark.parametrize(
    "shards", [[], HETEROGENEOUS_SHARDS[:1] * 2, [Shard("r", "k", 0, weight=2)]]
)
def test_rejects_invalid_shard_configuration(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_manifest_lists_all_rows_with_contiguous_slots(spark):
    rows = (
        [(n, "é" * n) for n in range(200)]
        + [(7, "hot id")] * 100
        + make_edge_case_rows()
    )
    manifest = assign_shards(
        create_documents_df(spark, rows), ShardTree.regular(3), ShardTree.regular(4)
    )
    manifest_rows = manifest.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(
        (row.doc_id, row.size, row.text_crc32) for row in manifest_rows
    ) == sort_rows(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded
    )
    for shard in range(3):
        slots = sorted(row.slot for row in manifest_rows if row.shard == shard)
        assert slots and slots == list(range(len(slots)))
    assert all(row.planned_shard in (row.shard, 3) for row in manifest_rows)
    assert len({(row.doc_id, row.shard) for row in manifest_rows}) == len(
        {row[0] for row in rows}
    )


def test_written_shards_match_input_and_manifest(spark, tmp_path):
    docs = create_documents_df(spark, make_edge_case_rows())
    tree = ShardTree(HETEROGENEOUS_SHARDS)
    write_shards(docs, tree, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored.select("row.*"), docs)
    manifest = assign_shards(docs, tree)
    shard_columns = ["region", "rack", "shard"]
    assert values(stored, "row.doc_id", *shard_columns) == values(
        manifest, "doc_id", *shard_columns
    )


def test_handles_empty_input(spark):
    assert assign_shards(create_documents_df(spark, []), ShardTree.regular(2)).isEmpty()

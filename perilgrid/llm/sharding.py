"""Assign documents to shards by weighted rendezvous hashing over a region/rack/shard tree.

At each level, every child's name is hashed with the document id to draw an exponential arrival
time whose rate is the child's capacity. The earliest arrival is selected, so selection probability
is proportional to capacity and each draw is independent of its siblings (Weil et al., 2006).

Weighting by active shards would let a new shard increase the weight of its region and rack, moving
rows to its siblings too. Draws are therefore weighted by *capacity*, including placeholder shards,
followed by rejection sampling: a shard accepts a row with probability ``weight / capacity``. On
rejection, only that shard's region advances to its next arrival time. As a result:

- each shard receives a share of rows proportional to its weight;
- changing a shard's weight, or activating a placeholder, moves rows only into or out of that shard;
- changing capacities in a region moves rows only into, out of or within that region.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from perilgrid.llm.rows import pack_columns, text_or_empty
from perilgrid.llm.tasks import Batches, map_batches
from perilgrid.operators.ordered import with_total_before
from perilgrid.scratch import materialize

# Bytes per record in addition to its text: an 8-byte id and an 8-byte length.
RECORD_OVERHEAD = 16


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. A weight of 0 marks a placeholder that can be activated later."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    capacity: float = 1.0


class ShardTree:
    """A hierarchy of shards, grouped by region and rack name."""

    def __init__(self, shards: Sequence[Shard]):
        if len({shard.number for shard in shards}) < len(shards):
            raise ValueError("Shard numbers must be distinct.")
        if not all(
            0 <= shard.weight <= shard.capacity and shard.capacity for shard in shards
        ):
            raise ValueError(
                "A shard's weight must lie between 0 and its positive capacity."
            )
        if not any(shard.weight for shard in shards):
            raise ValueError("At least one shard must have a weight.")
        self.shards = list(shards)
        self._regions: dict[str, dict[str, list[int]]] = {}
        for leaf, shard in enumerate(shards):
            self._regions.setdefault(shard.region, {}).setdefault(
                shard.rack, []
            ).append(leaf)

    @classmethod
    def regular(
        cls, n_shards: int, racks_per_region: int = 4, shards_per_rack: int = 4
    ):
        """Build a tree of equal shards 0 to ``n_shards - 1``, filling racks and regions in order.

        Increasing ``n_shards`` by one moves rows only into the new shard.
        """
        per_region = racks_per_region * shards_per_rack
        return cls(
            [
                Shard(
                    f"r{n // per_region}",
                    f"k{n // shards_per_rack}",
                    n,
                    float(n < n_shards),
                )
                for n in range(math.ceil(n_shards / per_region) * per_region)
            ]
        )

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the index in ``shards`` of the shard assigned to each 64-bit key."""
        regions = list(self._regions)
        rates = [
            sum(map(self._capacity, racks.values())) for racks in self._regions.values()
        ]
        accept_probs = np.array(
            [shard.weight / shard.capacity for shard in self.shards]
        )
        arrivals = np.array(
            [
                _hash_to_exponential(keys, name, rate)
                for name, rate in zip(regions, rates)
            ]
        )
        region_keys = np.array([_hash_keys(keys, f"turn {name}") for name in regions])
        leaves = np.full(len(keys), -1)
        while (unassigned := np.flatnonzero(leaves < 0)).size:
            selected_regions = arrivals[:, unassigned].argmin(axis=0)
            for region in np.unique(selected_regions):
                rows = unassigned[selected_regions == region]
                attempt_keys = region_keys[region, rows]
                candidates = self._descend(self._regions[regions[region]], attempt_keys)
                accepted = (
                    _hash_to_uniform(attempt_keys, "accept") < accept_probs[candidates]
                )
                leaves[rows] = np.where(accepted, candidates, -1)
                arrivals[region, rows] += _hash_to_exponential(
                    attempt_keys, "again", rates[region]
                )
                region_keys[region, rows] = _hash_keys(attempt_keys, "next")
        return leaves

    def _capacity(self, leaves: list[int]) -> float:
        return math.fsum(self.shards[leaf].capacity for leaf in leaves)

    def _descend(self, racks: dict[str, list[int]], keys: np.ndarray) -> np.ndarray:
        """For each key, select a rack in the region, then a shard in that rack."""
        arrivals = [
            _hash_to_exponential(keys, f"rack {name}", self._capacity(rack))
            for name, rack in racks.items()
        ]
        selected_racks = np.argmin(arrivals, axis=0)
        leaves = np.empty(len(keys), np.int64)
        for rack_index, rack in enumerate(racks.values()):
            rack_keys = keys[selected_racks == rack_index]
            shards = (self.shards[leaf] for leaf in rack)
            arrivals = [
                _hash_to_exponential(rack_keys, f"shard {shard.number}", shard.capacity)
                for shard in shards
            ]
            leaves[selected_racks == rack_index] = np.take(
                rack, np.argmin(arrivals, axis=0)
            )
        return leaves


def _hash_keys(keys: np.ndarray, salt: str) -> np.ndarray:
    """Hash keys with a salt, using the SplitMix64 shifts and multipliers."""
    mixed = keys ^ np.frombuffer(
        hashlib.blake2b(salt.encode(), digest_size=8).digest(), "<u8"
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def _hash_to_uniform(keys: np.ndarray, salt: str) -> np.ndarray:
    return ((_hash_keys(keys, salt) >> 12) + 0.5) / 2**52


def _hash_to_exponential(keys: np.ndarray, salt: str, rate: float) -> np.ndarray:
    return -np.log(_hash_to_uniform(keys, salt)) / rate


def assign_shards(
    docs: DataFrame, tree: ShardTree, planned: ShardTree | None = None
) -> DataFrame:
    """Build a manifest of each row's ``region``, ``rack``, ``shard``, ``slot``, size and checksum.

    ``doc_id`` is the shard key, so rows with the same id (including null) share a shard. Slots
    number each shard's rows from 0 in id order, nulls first, without moving a whole shard into one
    task. Null text counts as zero bytes. If a ``planned`` tree is given, ``planned_shard`` is the
    row's assignment in that tree.
    """
    text = text_or_empty().cast("binary")
    size = F.length(text).cast("long") + RECORD_OVERHEAD
    records = docs.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32")
    )
    if planned:
        records = _with_shard_placement(records, planned).select(
            "row.*", F.col("shard").alias("planned_shard")
        )
    assigned = materialize(
        _with_shard_placement(records, tree).select("row.*", "region", "rack", "shard")
    )
    ranked = with_total_before(
        assigned, ["shard"], ["doc_id", "text_crc32", "size"], F.lit(1)
    )
    return ranked.withColumnRenamed("total_before", "slot")


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write rows as ``row`` structs to a new Parquet dataset partitioned by region/rack/shard."""
    assigned = _with_shard_placement(docs, tree).hint("rebalance", "shard")
    assigned.write.partitionBy("region", "rack", "shard").parquet(path)


def _with_shard_placement(df: DataFrame, tree: ShardTree) -> DataFrame:
    shard_key = F.xxhash64(F.col("doc_id").cast("string"))
    keyed = df.select(pack_columns(df.columns).alias("row"), shard_key.alias("key"))
    placement_schema = StructType.fromDDL("region string, rack string, shard int")
    return map_batches(
        keyed,
        partial(_place_batches, tree),
        StructType([keyed.schema["row"], *placement_schema]),
    )


def _place_batches(tree: ShardTree, batches: Batches) -> Iterator[list]:
    levels = list(
        zip(*((shard.region, shard.rack, shard.number) for shard in tree.shards))
    )
    for batch in batches:
        leaves = tree.place(batch["key"].to_numpy().view(np.uint64))
        yield [batch["row"], *(np.take(names, leaves) for names in levels)]

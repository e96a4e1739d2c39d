"""Sharding with a fixed number of virtual slots.

Records are hashed into thousands of slots, and a small map assigns each slot to a shard. The hash
never changes. Rebalancing writes a new version of the map, so only records in reassigned slots
move, and readers of older versions are unaffected.
"""

import bisect
import heapq
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.ranking import with_row_index
from claimloom.operators.staging import new_scratch_path, stage
from claimloom.sources.folders import Folder

# Size of a record in bytes, excluding its text.
RECORD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard mapping, with the measured size of each slot in bytes.

    Records are assigned to slots by text hash, so identical texts are co-located. Duplicates that
    would overflow a shard are distributed by doc_id instead. `spread_texts` holds the hashes of
    these skewed texts and always has fewer entries than there are shards.
    """

    version: int
    shards: int
    shard_of_slot: list[int]
    slot_bytes: list[int]
    spread_texts: list[int]

    def shard_bytes(self) -> list[int]:
        """Return each shard's size in bytes at the time the map was built."""
        totals = [0] * self.shards
        for shard, size in zip(self.shard_of_slot, self.slot_bytes):
            totals[shard] += size
        return totals

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots that have been reassigned since `previous`."""
        pairs = zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        return [
            slot
            for slot, (old_shard, new_shard) in enumerate(pairs)
            if old_shard != new_shard
        ]

    def slot(self, text_hash: Column) -> Column:
        """Return a column expression for a record's virtual slot."""
        return _virtual_slot_column(
            text_hash, len(self.shard_of_slot), self.spread_texts
        )

    def shard(self, slot: Column) -> Column:
        """Return a column expression mapping a virtual slot to its shard."""
        return F.from_json(F.lit(json.dumps(self.shard_of_slot)), "array<int>")[slot]


class SlotMapStore:
    """Stores one JSON file per slot map version. Uses scratch space if no path is given."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._folder = Folder(spark, path or new_scratch_path(spark))

    def latest(self) -> SlotMap | None:
        """Return the latest version, or None if the store is empty."""
        names = self._folder.names()
        return self.read(int(names[-1].removesuffix(".json"))) if names else None

    def read(self, version: int) -> SlotMap:
        """Read the given version."""
        return SlotMap(**json.loads(self._folder.read_text(f"{version:08d}.json")))

    def add(self, slot_map: SlotMap) -> None:
        """Write a new version, which becomes visible only once fully written."""
        self._folder.add_text(
            f"{slot_map.version:08d}.json", json.dumps(asdict(slot_map))
        )


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    store: SlotMapStore,
    slots: int = 16_384,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign `docs` (doc_id, text) to size-balanced shards, creating or updating the stored map.

    Returns doc_id, size, text_crc32, virtual_slot, shard, position (zero-based and contiguous per
    shard) and map_version for every row. `slots` only applies when creating the first map. Slots
    are reassigned until all shards are within `tolerance` of each other or no move improves the
    balance. No version is added if the map is unchanged.

    Null text is treated as empty. Duplicate rows each get a position. Texts are never split, so one
    larger than the target shard size overflows its shard. Other columns are ignored.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = stage(
        docs.select(
            "doc_id",
            (
                F.octet_length(_text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES
            ).alias("size"),
            F.crc32(_text_or_empty()).alias("text_crc32"),
            F.xxhash64(_text_or_empty()).alias("text_hash"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    slot_map = _update_slot_map(records, num_shards, store, slots, tolerance)
    assigned = records.withColumn("virtual_slot", slot_map.slot(F.col("text_hash")))
    assigned = assigned.withColumn("shard", slot_map.shard(F.col("virtual_slot"))).drop(
        "text_hash"
    )
    indexed = with_row_index(
        assigned, "shard", ["virtual_slot", "doc_id", "text_crc32", "row"]
    )
    return indexed.drop("row").withColumn("map_version", F.lit(slot_map.version))


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write all rows and columns to a new directory as Parquet, partitioned by shard.

    Any existing shard column is replaced. Large shards are written by multiple tasks.
    """
    shard = slot_map.shard(slot_map.slot(F.xxhash64(_text_or_empty())))
    sharded = docs.withColumn("shard", shard).hint("rebalance", "shard")
    sharded.write.partitionBy("shard").parquet(path)


def rebalance_slots(
    sizes: list[int], assignments: list[int], num_shards: int, tolerance: float
) -> list[int]:
    """Return the shard for each slot, changing assignments only where needed for balance.

    Slots without a valid shard go to the least-loaded shard, largest first. The least-loaded shard
    then repeatedly receives the largest slot from a more loaded shard that is at most half the
    difference between their loads.
    """
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    unassigned = []
    for slot, (size, shard) in enumerate(zip(sizes, assignments, strict=True)):
        (shard_slots[shard] if 0 <= shard < num_shards else unassigned).append(
            (size, slot)
        )
    loads = [sum(size for size, _ in entries) for entries in shard_slots]
    load_heap = sorted(
        (loads[shard], len(shard_slots[shard]), shard) for shard in range(num_shards)
    )
    for size, slot in sorted(unassigned, reverse=True):
        # Distribute empty slots evenly to balance future records.
        shard = load_heap[0][-1] if size else slot % num_shards
        shard_slots[shard].append((size, slot))
        loads[shard] += size
        if size:
            heapq.heapreplace(load_heap, (loads[shard], len(shard_slots[shard]), shard))

    shard_slots, allowed_gap = [
        sorted(entries) for entries in shard_slots
    ], tolerance * sum(sizes) / num_shards
    while move := _find_next_move(shard_slots, loads, allowed_gap):
        source, index, target = move
        size, slot = shard_slots[source].pop(index)
        bisect.insort(shard_slots[target], (size, slot))
        loads[source] -= size
        loads[target] += size
    shard_of_slot = {
        slot: shard for shard, entries in enumerate(shard_slots) for _, slot in entries
    }
    return [shard_of_slot[slot] for slot in range(len(sizes))]


def _find_next_move(
    shard_slots: list[list[tuple[int, int]]], loads: list[int], allowed_gap: float
) -> tuple[int, int, int] | None:
    target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
    for source in reversed(sources):
        gap = loads[source] - loads[target]
        index = (
            bisect.bisect(shard_slots[source], gap // 2, key=lambda entry: entry[0]) - 1
        )
        if gap > allowed_gap and index >= 0 and shard_slots[source][index][0] > 0:
            return source, index, target
    return None


def _update_slot_map(
    records: DataFrame,
    num_shards: int,
    store: SlotMapStore,
    slots: int,
    tolerance: float,
) -> SlotMap:
    latest = store.latest() or SlotMap(0, 0, [-1] * slots, [], [])
    slots = len(latest.shard_of_slot)
    target_bytes = (records.agg(F.sum("size")).first()[0] or 0) / num_shards
    bytes_by_hash = records.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
    skewed_hashes = sorted(
        row.text_hash
        for row in bytes_by_hash.filter(F.col("bytes") > target_bytes).collect()
    )
    bytes_by_slot = dict(
        records.groupBy(_virtual_slot_column(F.col("text_hash"), slots, skewed_hashes))
        .sum("size")
        .collect()
    )
    sizes = [bytes_by_slot.get(slot, 0) for slot in range(slots)]
    fields = (
        num_shards,
        rebalance_slots(sizes, latest.shard_of_slot, num_shards, tolerance),
        sizes,
        skewed_hashes,
    )
    if SlotMap(latest.version, *fields) == latest:
        return latest
    updated = SlotMap(latest.version + 1, *fields)
    store.add(updated)
    return updated


def _virtual_slot_column(
    text_hash: Column, slots: int, skewed_hashes: list[int]
) -> Column:
    key = F.when(text_hash.isin(skewed_hashes), F.xxhash64("doc_id")).otherwise(
        text_hash
    )
    return F.pmod(key, F.lit(slots)).cast("int")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))

"""Partition records into size-balanced shards using a fixed set of virtual slots.

Records are hashed by content into a few thousand slots, so duplicates are co-located. A small,
versioned map assigns each slot to a shard. Rebalancing updates that map, and only records in
reassigned slots move. A skewed slot that exceeds the target shard size, for example because of
many duplicates, is marked as `spread`: its records are hashed by id instead.
"""

import heapq
import json
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    pmod,
    row_number,
    when,
    xxhash64,
)

from chaintill import storage
from chaintill.llm.frames import AliasedTable, hash_bucket

# Per-record overhead in addition to the text.
_HEADER_BYTES = 8


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping. `spread` lists the skewed slots whose records are hashed by id."""

    version: int
    shards: int
    shard_of_slot: list[int]
    spread: list[int]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write this version to `folder`. Existing versions are never overwritten."""
        path = f"{folder}/{self.version:08d}.json"
        if storage.exists(spark, path):
            raise FileExistsError(path)
        storage.write_text(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, version: int | None = None
    ) -> "SlotMap | None":
        """Load the given version (the latest by default), or return None if it doesn't exist."""
        suffix = ".json" if version is None else f"{version:08d}.json"
        names = [
            name for name in storage.list_names(spark, folder) if name.endswith(suffix)
        ]
        if not names:
            return None
        return cls(**json.loads(storage.read_text(spark, f"{folder}/{names[-1]}")))


def update_slot_map(
    docs: DataFrame,
    folder: str,
    shards: int,
    *,
    slots: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SlotMap:
    """Compute slot sizes, rebalance across `shards`, and save the next map version in `folder`.

    The first version fixes the number of `slots`. Later versions move only what is needed to
    restore balance. Only one total per slot is collected to the driver.
    """
    spark = docs.sparkSession
    text = col(text_column)
    previous = SlotMap.load(spark, folder) or SlotMap(0, 0, [-1] * slots, [])
    slots = len(previous.shard_of_slot)
    if not 0 < shards <= slots:
        raise ValueError(f"shards must be from 1 to the number of slots, {slots}")

    def compute_slot_sizes(skewed_slots: list[int]) -> list[int]:
        slot = _virtual_slot(col(id_column), text, slots, skewed_slots)
        totals = dict(docs.groupBy(slot).agg(F.sum(_size(text))).collect())
        return [totals.get(slot_id, 0) for slot_id in range(slots)]

    slot_sizes = compute_slot_sizes(previous.spread)
    target_size = sum(slot_sizes) / shards
    oversized_slots = [
        slot for slot, size in enumerate(slot_sizes) if size > target_size
    ]
    skewed_slots = sorted({*previous.spread, *oversized_slots})
    if skewed_slots != previous.spread:
        slot_sizes = compute_slot_sizes(skewed_slots)
    assignments = rebalance(previous.shard_of_slot, slot_sizes, shards)
    slot_map = SlotMap(previous.version + 1, shards, assignments, skewed_slots)
    slot_map.save(spark, folder)
    return slot_map


def rebalance(
    shard_of_slot: list[int], slot_sizes: list[int], shards: int
) -> list[int]:
    """Return updated slot assignments that make the shards roughly equal in size.

    Each shard releases the largest slots that fit within its excess load. Released and unassigned
    slots go to the least-loaded shard, largest first. Empty slots are assigned round-robin.
    """
    assignments = list(shard_of_slot)
    loads = [0] * shards
    for shard, size in zip(assignments, slot_sizes):
        if shard in range(shards):
            loads[shard] += size
    target_size = sum(slot_sizes) / shards
    slots_to_move = []
    for slot in sorted(range(len(slot_sizes)), key=lambda slot: -slot_sizes[slot]):
        if assignments[slot] not in range(shards):
            slots_to_move.append(slot)
        elif 0 < slot_sizes[slot] <= loads[assignments[slot]] - target_size:
            loads[assignments[slot]] -= slot_sizes[slot]
            slots_to_move.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in slots_to_move:
        load, shard = load_heap[0]
        assignments[slot] = shard if slot_sizes[slot] else slot % shards
        heapq.heapreplace(load_heap, (load + slot_sizes[slot], shard))
    return assignments


def assign_shards(
    docs: DataFrame,
    slot_map: SlotMap,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add each record's `size`, `virtual_slot`, `shard` and contiguous zero-based `position`.

    The size is the text's UTF-8 byte length (0 if null) plus 8. Positions within a shard follow a
    hash of the text and id, which randomizes the order and lets many tasks number the shard in
    parallel. Duplicate rows get adjacent positions, and null ids are treated like any other id.
    Other columns are preserved unless they share a name with an added column.
    """
    aliased = AliasedTable(docs)
    slots = len(slot_map.shard_of_slot)
    record_id = aliased[id_column]
    text = aliased[text_column]
    slot = _virtual_slot(record_id, text, slots, slot_map.spread)
    shard_of_slot = from_json(lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    assigned = aliased.rows.withColumns(
        {"size": _size(text), "virtual_slot": slot, "draw": xxhash64(text, record_id)}
    ).withColumns(
        {
            "shard": shard_of_slot[col("virtual_slot")],
            "lane": pmod("draw", lit(slots // slot_map.shards)),
        }
    )
    shard_window = Window.partitionBy("shard").orderBy("lane")
    offset = F.sum("count").over(shard_window) - col("count")
    # Safe to broadcast: there are no more lanes (shard sub-partitions) than slots.
    lanes = (
        assigned.groupBy("shard", "lane")
        .count()
        .select("shard", "lane", offset.alias("before"))
    )
    lane_row_number = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw")
    )
    numbered = assigned.join(broadcast(lanes), ["shard", "lane"]).withColumn(
        "position", col("before") + lane_row_number - 1
    )
    return aliased.restore(numbered, "size", "virtual_slot", "shard", "position")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new folder, partitioned by shard and sorted by position."""
    partitioned = assigned.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def _size(text: Column) -> Column:
    return coalesce(octet_length(text), lit(0)).cast("bigint") + _HEADER_BYTES


def _virtual_slot(
    record_id: Column, text: Column, slots: int, skewed_slots: list[int]
) -> Column:
    text_slot = hash_bucket(slots, text)
    return when(text_slot.isin(skewed_slots), hash_bucket(slots, record_id)).otherwise(
        text_slot
    )

"""Tests for sharding by virtual slots."""

import random
from collections import Counter, defaultdict

import pytest

from chaintill.llm.sharding import (
    SlotMap,
    assign_shards,
    rebalance,
    update_slot_map,
    write_shards,
)
from tests.builders import table, values
from tests.llm.corpora import generate_prose

SCHEMA = "doc_id bigint, text string, lane string, size string"


def test_shards_are_balanced_with_contiguous_positions_despite_skew(spark, folder):
    rng = random.Random(11)
    texts = [generate_prose(rng, rng.randint(1, 60)) for _ in range(1500)]
    texts += [texts[0]] * 3 + [generate_prose(rng, 30)] * 750 + [None, "", "é" * 9000]
    rows = [*enumerate(texts), (None, "x"), (0, texts[0])]
    docs_df = table(spark, SCHEMA, [(*row, "own") for row in rows])

    slot_map = update_slot_map(docs_df, f"{folder}/maps", 6, slots=512)
    write_shards(assign_shards(docs_df, slot_map), f"{folder}/shards")

    written_df = spark.read.parquet(f"{folder}/shards")
    assert values(written_df, "doc_id", "text", "lane") == values(docs_df.drop("size"))
    shard_sizes = Counter()
    positions_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in written_df.collect():
        assert row.size == len((row.text or "").encode()) + 8
        assert row.shard == slot_map.shard_of_slot[row.virtual_slot]
        shard_sizes[row.shard] += row.size
        positions_by_shard[row.shard].append(row.position)
        shards_by_text[row.text].add(row.shard)
    assert sorted(shard_sizes) == list(range(6)) and max(
        shard_sizes.values()
    ) < 1.01 * min(shard_sizes.values())
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert len(shards_by_text[texts[0]]) == len(slot_map.spread) == 1


def test_adding_a_shard_moves_minimal_data():
    weights = random.Random(12).choices(range(500, 1500), k=4096)
    before = rebalance([-1] * 4096, weights, 24)
    after = rebalance(before, weights, 25)

    moved_slots = [slot for slot in range(4096) if before[slot] != after[slot]]
    assert {after[slot] for slot in moved_slots} == {24}
    assert sum(weights[slot] for slot in moved_slots) == pytest.approx(
        sum(weights) / 25, rel=0.05
    )
    assert rebalance(after, weights, 25) == after
    assert set(rebalance(after, weights, 20)) == set(range(20))


def test_slot_map_versions_are_immutable_and_support_empty_input(spark, folder):
    docs_df = table(spark, SCHEMA, [])
    map_v1, map_v2 = [
        update_slot_map(docs_df, folder, num_shards, slots=16) for num_shards in (4, 2)
    ]
    assert (SlotMap.load(spark, folder, 1), SlotMap.load(spark, folder)) == (
        map_v1,
        map_v2,
    )
    assert map_v2.version == 2 and assign_shards(docs_df, map_v2).collect() == []
    with pytest.raises(FileExistsError):
        map_v1.save(spark, folder)

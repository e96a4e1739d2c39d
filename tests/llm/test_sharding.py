import random
import zlib
from collections import Counter, defaultdict

from claimloom.llm.__main__ import main
from claimloom.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance_slots,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows


def test_shards_are_balanced_under_skew_and_adding_a_shard_moves_little_data(
    scattered, tmp_path
):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 6)) for _ in range(600)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, *[texts[0]] * 3, *["flood " * 30] * 300]),
        (1, ""),
    ]
    docs = documents(scattered, rows, "size", "shard")
    store = SlotMapStore(scattered, f"{tmp_path}/maps")
    for version, num_shards in ((1, 5), (1, 5), (2, 6)):
        assignments = assign_shards(docs, num_shards, store, slots=2048).collect()
        shard_sizes, positions = Counter(), defaultdict(list)
        for row in assignments:
            shard_sizes[row.shard] += row.size
            positions[row.shard].append(row.position)
        assert {row.map_version for row in assignments} == {version}
        assert [
            shard_sizes[shard] for shard in range(num_shards)
        ] == store.latest().shard_bytes()
        assert max(shard_sizes.values()) < 1.02 * min(shard_sizes.values())
        assert all(
            sorted(shard_positions) == list(range(len(shard_positions)))
            for shard_positions in positions.values()
        )

    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_rows
    ]
    assert_same_rows((row[:3] for row in assignments), expected)
    small_group_crc = zlib.crc32(texts[0].encode())
    assert (
        len({row.shard for row in assignments if row.text_crc32 == small_group_crc})
        == 1
    )
    old_map, new_map = store.read(1), store.read(2)
    moved_slots = new_map.moved_slots(old_map)
    assert sum(new_map.slot_bytes[slot] for slot in moved_slots) < 0.18 * sum(
        new_map.slot_bytes
    )

    write_shards(docs, new_map, f"{tmp_path}/shards")
    written = scattered.read.parquet(f"{tmp_path}/shards")
    assert_same_rows(
        collect_sorted_rows(written, "doc_id", "shard"),
        ((r.doc_id, r.shard) for r in assignments),
    )


def test_scaling_down_moves_only_slots_of_removed_shards():
    slot_sizes = [10] * 60 + [0] * 6
    before = rebalance_slots(slot_sizes, [-1] * 66, 6, 0.01)
    after = rebalance_slots(slot_sizes, before, 5, 0.01)
    assert Counter(after[:60]) == dict.fromkeys(range(5), 12)
    assert all(old in (new, 5) and new < 5 for old, new in zip(before, after))


def test_oversized_document_gets_dedicated_shard(spark):
    docs = documents(spark, enumerate(["x" * 2_000_000, *"abcdef"]))
    assignments = assign_shards(docs, 3, SlotMapStore(spark))
    shards = [shard for _, shard in collect_sorted_rows(assignments, "doc_id", "shard")]
    assert (
        sorted(Counter(shards).values()) == [1, 3, 3] and shards.count(shards[0]) == 1
    )


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4, SlotMapStore(spark)).isEmpty()


def test_cli_writes_balanced_shard_assignment_report(spark, sample_dir, tmp_path):
    main(["shard_assignment", sample_dir, f"{tmp_path}/report"])
    shard_sizes = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/report").groupBy("shard").sum("size")
        )
    )
    assert list(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.02 * min(shard_sizes.values())

"""Tests for sharding: balanced sizes, minimal data movement and immutable slot map versions."""

import random
import zlib
from collections import Counter
from pathlib import Path

import pytest

from landfall.llm import queries, sharding
from tests.llm.corpus import (
    read_sample_rows,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, data_dir, collect_sorted


def compute_shard_sizes(slot_bytes, slot_map) -> list[int]:
    totals = Counter()
    for size, shard in zip(slot_bytes, slot_map):
        totals[shard] += size
    return [totals[shard] for shard in sorted(totals)]


def compute_sizes_and_checksums(rows) -> list[tuple]:
    encoded = [(row[0], (row[1] or "").encode()) for row in rows]
    return [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded]


def assert_contiguous_positions(positions: list[tuple[int, int]]) -> None:
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


@pytest.mark.parametrize("shards", [39, 41, 80])
def test_resharding_data_movement_is_near_minimal(shards):
    rng = random.Random(4)
    sizes = [rng.randrange(500, 1500) for _ in range(sharding.NUM_SLOTS)]
    before = sharding.balance_slots(sizes, 40)
    after = sharding.balance_slots(sizes, shards, before)
    assert len(compute_shard_sizes(sizes, after)) == shards
    assert max(compute_shard_sizes(sizes, after)) < 1.02 * min(
        compute_shard_sizes(sizes, after)
    )
    moved_bytes = sum(
        size for size, old, new in zip(sizes, before, after) if old != new
    )
    assert moved_bytes < 1.1 * sum(sizes) * abs(shards - 40) / max(shards, 40)
    assert sharding.balance_slots(sizes, shards, after) == after


def test_isolates_oversized_slot_and_distributes_empty_slots():
    uniform_map = sharding.balance_slots([0] * 100, 4)
    assert set(Counter(uniform_map).values()) == {25}
    sizes = [1000] + [1] * 99
    assert sorted(
        compute_shard_sizes(sizes, sharding.balance_slots(sizes, 4, uniform_map))
    ) == [33, 33, 33, 1000]


def test_sample_documents_are_balanced_across_forty_shards(spark):
    result = queries.document_shards(spark, data_dir("sf0.01"))
    expected = compute_sizes_and_checksums(
        read_sample_rows("documents", "doc_id", "text")
    )
    assert_rows(result.select("doc_id", "size", "text_crc32"), expected)
    assert_contiguous_positions(collect_sorted(result.select("shard", "slot")))
    totals = compute_shard_sizes(*zip(*collect_sorted(result.select("size", "shard"))))
    assert len(totals) == 40
    assert max(totals) <= max(
        1.02 * min(totals), 1.2 * max(size for _, size, _ in expected)
    )


def test_slot_map_versions_are_append_only(spark, tmp_path):
    store = sharding.SlotMapStore(spark, str(tmp_path / "map"))
    assignments = sharding.assign_shards(
        documents(spark, make_edge_case_rows()), store, 3
    )
    assert_rows(
        assignments.select("doc_id", "size", "text_crc32"),
        compute_sizes_and_checksums(make_edge_case_rows()),
    )
    assert_contiguous_positions(collect_sorted(assignments.select("shard", "position")))
    initial_map = store.load(1)

    # Simulate the incomplete version left by an interrupted write.
    Path(store.folder, "version=2").mkdir()
    new_docs = documents(
        spark, [(doc_id, generate_text(doc_id, 9), "s") for doc_id in range(200)]
    )
    new_map = sharding.write_shards(new_docs, str(tmp_path / "shards"), store, 4)
    assignments = sharding.assign_shards(new_docs, store, 4)
    assert (
        store.versions() == [1, 3]
        and store.load(1) == initial_map
        and store.load(3) == new_map
    )
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(
        written.select("doc_id", "shard"),
        collect_sorted(assignments.select("doc_id", "shard")),
    )
    with pytest.raises(ValueError, match="8192 slots"):
        sharding.assign_shards(new_docs, store, 4, slots=100)

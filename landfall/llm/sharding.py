"""Size-balanced sharding using a fixed set of virtual slots.

Each document's shard key hashes to a fixed slot, one of several thousand. A small, versioned map
assigns slots to shards. When the corpus grows or the shard count changes, rebalancing updates the
map and moves only the slots that need to move.

A document's size is the UTF-8 byte length of its text (0 if null) plus `RECORD_OVERHEAD_BYTES`.
Rows with equal keys, including duplicates, share a slot, and nulls hash like any other value. Empty
input produces a uniform map and an empty result. Columns other than the key and text are ignored.
"""

import heapq
from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, pmod, split, xxhash64

from landfall.llm import documents
from landfall.operators.numbering import number_rows
from landfall.runtime import storage
from landfall.runtime.scratch import materialize

NUM_SLOTS = 8192
RECORD_OVERHEAD_BYTES = 16
# Include the text in the key so rows with duplicate or null ids still spread across all slots.
SHARD_KEY = ("doc_id", "text")
# Rebalance until the largest and smallest shards differ by at most this fraction of the mean size.
BALANCE_TOLERANCE = 0.01

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from slots to shards, which are numbered 0 to `shards - 1`."""

    version: int
    shards: int
    key: tuple[str, ...]
    shard_of_slot: tuple[int, ...]

    def shard(self) -> Column:
        """Return a column expression for a document's shard."""
        return _array_literal(self.shard_of_slot, "int")[
            _hash_to_slot(self.key, len(self.shard_of_slot))
        ]


class SlotMapStore:
    """Stores each version of a slot map as a small Parquet table in `<folder>/version=<n>`.

    Versions are immutable and become visible only once committed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def versions(self) -> list[int]:
        """List the committed versions, oldest first."""
        return self._versions_with(f"/{_COMMIT_MARKER}")

    def load(self, version: int) -> SlotMap:
        """Load the given version of the slot map."""
        row = self.spark.read.parquet(f"{self.folder}/version={version}").first()
        return SlotMap(version, row.shards, tuple(row.key), tuple(row.shard_of_slot))

    def rebalance(
        self, slot_bytes: Sequence[int], num_shards: int, key: Sequence[str]
    ) -> SlotMap:
        """Rebalance the latest map for `slot_bytes` and commit a new version if it changed."""
        versions = self.versions()
        latest = self.load(versions[-1]) if versions else None
        if latest and (latest.key, len(latest.shard_of_slot)) != (
            tuple(key),
            len(slot_bytes),
        ):
            raise ValueError(
                f"{self.folder} hashes {latest.key} to {len(latest.shard_of_slot)} slots"
            )
        assignments = balance_slots(
            slot_bytes, num_shards, latest.shard_of_slot if latest else None
        )
        if latest and (latest.shards, latest.shard_of_slot) == (
            num_shards,
            assignments,
        ):
            return latest
        version = max(self._versions_with(""), default=0) + 1
        path = f"{self.folder}/version={version}"
        self.spark.range(0, 1, numPartitions=1).select(
            lit(num_shards).alias("shards"),
            lit(list(key)).alias("key"),
            _array_literal(assignments, "int").alias("shard_of_slot"),
            _array_literal(slot_bytes, "bigint").alias("slot_bytes"),
        ).write.parquet(path)
        storage.touch(self.spark, f"{path}/{_COMMIT_MARKER}")
        return SlotMap(version, num_shards, tuple(key), assignments)

    def _versions_with(self, suffix: str) -> list[int]:
        paths = storage.glob_paths(self.spark, f"{self.folder}/version=*{suffix}")
        return sorted(
            int(path.removesuffix(suffix).rpartition("=")[2]) for path in paths
        )


def assign_shards(
    docs: DataFrame,
    store: SlotMapStore,
    num_shards: int,
    key: Sequence[str] = SHARD_KEY,
    slots: int = NUM_SLOTS,
) -> DataFrame:
    """Rebalance `store` for `docs` and return each row's shard assignment.

    The output columns are `doc_id`, `size`, `text_crc32`, `virtual_slot`, `map_version`, `shard`
    and `position`, the row's zero-based index within its shard, ordered by id.
    """
    records = materialize(_build_slot_records(docs, key, slots))
    slot_rows, slot_bytes = _compute_slot_loads(records, slots)
    slot_map = store.rebalance(slot_bytes, num_shards, key)
    shard_rows = [0] * num_shards
    for shard, row_count in zip(slot_map.shard_of_slot, slot_rows):
        shard_rows[shard] += row_count

    shard = _array_literal(slot_map.shard_of_slot, "int")[col("virtual_slot")]
    assigned = records.withColumns(
        {"map_version": lit(slot_map.version), "shard": shard}
    )
    numbered, _ = number_rows(assigned, ["shard", "doc_id", "text_crc32"], "position")
    shard_start = _array_literal(list(accumulate(shard_rows, initial=1)), "bigint")[
        col("shard")
    ]
    return numbered.withColumn("position", col("position") - shard_start)


def write_shards(
    docs: DataFrame,
    path: str,
    store: SlotMapStore,
    num_shards: int,
    key: Sequence[str] = SHARD_KEY,
    slots: int = NUM_SLOTS,
) -> SlotMap:
    """Rebalance `store` and write `docs` to the new directory `path`, partitioned by `shard`.

    Any existing `shard` column in `docs` is overwritten.
    """
    _, slot_bytes = _compute_slot_loads(_build_slot_records(docs, key, slots), slots)
    slot_map = store.rebalance(slot_bytes, num_shards, key)
    assigned = docs.withColumn("shard", slot_map.shard()).hint("rebalance", "shard")
    assigned.write.partitionBy("shard").parquet(path)
    return slot_map


def balance_slots(
    slot_bytes: Sequence[int], num_shards: int, previous: Sequence[int] | None = None
) -> tuple[int, ...]:
    """Assign each slot to a shard, staying as close to `previous` as load balancing allows.

    Unassigned slots go to the least loaded shard, largest first. Slots then move from overloaded
    shards to the least loaded one while that improves the balance. Empty slots are free to move,
    so they are distributed to equalize slot counts, which spreads future data evenly.
    """
    if not 0 < num_shards <= len(slot_bytes):
        raise ValueError(f"{len(slot_bytes)} slots cannot make {num_shards} shards")
    assignments = [
        shard if shard < num_shards else None
        for shard in previous or [num_shards] * len(slot_bytes)
    ]
    shard_slots: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    unassigned = []
    for entry in sorted((size, slot) for slot, size in enumerate(slot_bytes) if size):
        (
            unassigned
            if assignments[entry[1]] is None
            else shard_slots[assignments[entry[1]]]
        ).append(entry)

    load_heap = [
        (sum(size for size, _ in entries), shard)
        for shard, entries in enumerate(shard_slots)
    ]
    heapq.heapify(load_heap)
    for size, slot in reversed(unassigned):
        load, shard = load_heap[0]
        insort(shard_slots[shard], (size, slot))
        heapq.heapreplace(load_heap, (load + size, shard))
    _rebalance_shards(shard_slots)
    for shard, entries in enumerate(shard_slots):
        for _, slot in entries:
            assignments[slot] = shard
    _distribute_empty_slots(
        slot_bytes, assignments, [len(entries) for entries in shard_slots]
    )
    return tuple(assignments)


def _rebalance_shards(shard_slots: list[list[tuple[int, int]]]) -> None:
    """Move (size, slot) entries between the sorted per-shard lists. Each move reduces imbalance."""
    loads = [sum(size for size, _ in entries) for entries in shard_slots]
    mean = sum(loads) / len(loads)
    while True:
        target, *sources = sorted(range(len(loads)), key=loads.__getitem__)
        for source in reversed(sources):
            imbalance = loads[source] - loads[target]
            if (
                imbalance > BALANCE_TOLERANCE * mean
                and shard_slots[source][0][0] < imbalance
            ):
                break
        else:
            return
        ideal_bytes = min(loads[source] - mean, mean - loads[target])
        entry = shard_slots[source].pop(
            max(0, bisect_left(shard_slots[source], (ideal_bytes + 1, 0)) - 1)
        )
        insort(shard_slots[target], entry)
        loads[source] -= entry[0]
        loads[target] += entry[0]


def _distribute_empty_slots(
    slot_bytes: Sequence[int], assignments: list, slot_counts: list[int]
) -> None:
    target_count = -(-len(assignments) // len(slot_counts))
    unassigned = []
    for slot in (slot for slot, size in enumerate(slot_bytes) if not size):
        if (
            assignments[slot] is not None
            and slot_counts[assignments[slot]] < target_count
        ):
            slot_counts[assignments[slot]] += 1
        else:
            unassigned.append(slot)
    count_heap = sorted((count, shard) for shard, count in enumerate(slot_counts))
    for slot in unassigned:
        count, assignments[slot] = count_heap[0]
        heapq.heapreplace(count_heap, (count + 1, assignments[slot]))


def _build_slot_records(docs: DataFrame, key: Sequence[str], slots: int) -> DataFrame:
    return docs.select(
        documents.doc_id(),
        (octet_length(documents.text()).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(documents.text_bytes()).alias("text_crc32"),
        _hash_to_slot(key, slots).alias("virtual_slot"),
    )


def _compute_slot_loads(records: DataFrame, slots: int) -> tuple[list[int], list[int]]:
    """Return the row count and total bytes of each slot."""
    slot_rows, slot_bytes = [0] * slots, [0] * slots
    loads = records.groupBy("virtual_slot").agg(F.count("*"), F.sum("size"))
    for slot, count, size in loads.collect():
        slot_rows[slot], slot_bytes[slot] = count, size
    return slot_rows, slot_bytes


def _hash_to_slot(key: Sequence[str], slots: int) -> Column:
    return pmod(xxhash64(*key), lit(slots)).cast("int")


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array literal from a single string to avoid one JVM call per value."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")

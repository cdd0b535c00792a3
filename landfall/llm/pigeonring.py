"""Hamming distance similarity search over 64-bit fingerprints, using the pigeonring principle.

Partition the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is
a starting segment from which every chain of l consecutive segments differs in at most l * d / m
bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded similarity search", 2018).

When m > d, that chain starts on a matching segment, and at least m - d segments match in total.
Fingerprints are therefore bucketed by every combination of m - d segments. A candidate pair gets
the full Hamming check only if the chains from one of its bucket's segments meet their thresholds.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from landfall.llm import buffers
from landfall.operators.shaping import union_all
from landfall.runtime.scratch import materialize
from landfall.runtime.tasks import Batches, map_batches

FINGERPRINT_BITS = 64
# Approximate number of fingerprints compared pairwise at once. Larger buckets are split into tiles.
TILE_SIZE = 512
# Key length is chosen so that at most this many unrelated fingerprints are expected per bucket.
_EXPECTED_BUCKET_SIZE = 128
_FINGERPRINT_BATCH_SIZE = 131_072


@dataclass(frozen=True)
class Ring:
    """A ring of `max_distance + key_segments` segments, with `key_segments` per bucket key."""

    max_distance: int
    key_segments: int = 1

    def __post_init__(self) -> None:
        if (
            self.max_distance < 0
            or not 0 < self.key_segments <= FINGERPRINT_BITS - self.max_distance
        ):
            raise ValueError(f"{self} does not fit into {FINGERPRINT_BITS} bits")

    @classmethod
    def for_size(cls, max_distance: int, num_fingerprints: int) -> "Ring":
        """Return the ring with the fewest keys that keeps buckets small for `num_fingerprints`."""
        ring = cls(max_distance)
        while (
            num_fingerprints
            >> FINGERPRINT_BITS * ring.key_segments // len(ring.segments)
            > _EXPECTED_BUCKET_SIZE
        ):
            ring = cls(max_distance, ring.key_segments + 1)
        return ring

    def finer(self) -> "Ring":
        """Return a ring with more keys, each covering more bits."""
        return Ring(self.max_distance, self.key_segments + (self.key_segments + 1) // 2)

    @cached_property
    def segments(self) -> list[int]:
        """The bit mask of each segment."""
        num_segments = self.max_distance + self.key_segments
        boundaries = [
            FINGERPRINT_BITS * index // num_segments
            for index in range(num_segments + 1)
        ]
        return [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]

    @cached_property
    def keys(self) -> list[tuple[int, ...]]:
        """All combinations of segment indices used as bucket keys."""
        return list(combinations(range(len(self.segments)), self.key_segments))

    def viable(self, diff_bits: np.ndarray, starts: Sequence[int]) -> np.ndarray:
        """Return indices of `diff_bits` whose chains from one of `starts` meet their thresholds.

        The chain covering the whole ring is skipped, since that is the full Hamming check.
        """
        is_viable = np.zeros(len(diff_bits), bool)
        for start in starts:
            indices = np.flatnonzero(~is_viable)
            rotated = self.segments[start:] + self.segments[:start]
            for length, chain_mask in enumerate(accumulate(rotated[:-1]), 1):
                distances = np.bitwise_count(diff_bits[indices] & np.uint64(chain_mask))
                indices = indices[
                    distances <= length * self.max_distance // len(rotated)
                ]
            is_viable[indices] = True
        return np.flatnonzero(is_viable)


def find_spanning_edges(
    fingerprints: DataFrame, ring: Ring, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges (`left`, `right`) spanning each connected component of near-duplicates.

    `fingerprints` must have distinct `fingerprint` values. Each task merges its matching pairs with
    union-find and emits one edge per member, so a dense cluster never emits all of its pairs.

    Near-duplicates cause bucket skew, and a bucket's tile count grows quadratically with its size.
    When tiling would cost more than longer keys, members of oversized buckets are re-bucketed on a
    finer ring. They include both endpoints of every skipped pair, so no edge is lost.
    """
    edge_dfs = []
    while True:
        entries = _assign_buckets(fingerprints, ring)
        bucket_sizes = entries.groupBy("key", "value").count()
        oversized = materialize(bucket_sizes.filter(col("count") > tile_size))
        entries = entries.join(oversized, ["key", "value"], "left")
        size = col("count").cast("double")
        num_members, tiling_cost = oversized.agg(
            F.sum(size), F.sum(2 * size * size / tile_size)
        ).first()
        if not num_members or tiling_cost <= num_members * len(ring.finer().keys):
            return union_all([*edge_dfs, _find_bucket_edges(entries, ring, tile_size)])
        edge_dfs.append(
            _find_bucket_edges(entries.filter(isnull("count")), ring, tile_size)
        )
        fingerprints = materialize(
            entries.dropna(subset="count").select("fingerprint").distinct()
        )
        ring = ring.finer()


def _assign_buckets(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Explode each fingerprint into one row per `key`, with its masked bits as `value`."""
    masks = [sum(ring.segments[index] for index in key) for key in ring.keys]
    key_and_mask = posexplode(lit(np.array(masks, np.uint64).view(np.int64))).alias(
        "key", "mask"
    )
    value = col("fingerprint").bitwiseAND(col("mask")).alias("value")
    return fingerprints.select("fingerprint", key_and_mask).select(
        "fingerprint", "key", value
    )


def _find_bucket_edges(entries: DataFrame, ring: Ring, tile_size: int) -> DataFrame:
    """Find edges within each bucket, tiling it so that every pair of members shares a tile.

    A bucket is hash-partitioned into blocks, and each pair of blocks forms a tile. A regular bucket
    has two blocks and thus one tile; an oversized bucket (non-null `count`) gets enough blocks to
    keep its tiles small.
    """
    num_blocks = coalesce(ceil(2 * col("count") / tile_size), lit(2))
    entries = entries.withColumn("step", explode(sequence(lit(1), num_blocks - 1)))
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = (block + col("step")) % num_blocks
    tiles = entries.groupBy(
        "key", "value", least(block, other_block), greatest(block, other_block)
    )
    tiles = tiles.agg(collect_list("fingerprint").alias("members"))
    tiles = tiles.filter(F.size("members") > 1).select("key", "members")
    return map_batches(
        tiles, partial(_find_tile_edges, ring=ring), "left long, right long"
    )


def _find_tile_edges(batches: Batches, ring: Ring) -> Batches:
    for tiles in buffers.slices(batches, "members", _FINGERPRINT_BATCH_SIZE):
        members, offsets = buffers.flatten(tiles["members"])
        nodes, node_ids = np.unique(members, return_inverse=True)
        sizes = np.diff(offsets)
        keys = np.repeat(tiles["key"].to_numpy(), sizes)
        tile_ends = np.repeat(offsets[1:], sizes)
        union_find = _UnionFind(len(nodes))
        for key in np.unique(keys):
            for left, right in _iter_candidate_pairs(
                np.flatnonzero(keys == key), tile_ends
            ):
                diff_bits = (members[left] ^ members[right]).view(np.uint64)
                candidates = ring.viable(diff_bits, ring.keys[key])
                matches = candidates[
                    np.bitwise_count(diff_bits[candidates]) <= ring.max_distance
                ]
                union_find.unite(node_ids[left[matches]], node_ids[right[matches]])
        roots = nodes[union_find.roots(np.arange(len(nodes)))]
        yield pa.record_batch(
            {"left": roots[roots != nodes], "right": nodes[roots != nodes]}
        )


def _iter_candidate_pairs(
    indices: np.ndarray, tile_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each of `indices` with every later index in its tile, yielding one batch per offset."""
    offset = 1
    while len(indices := indices[indices + offset < tile_ends[indices]]):
        yield indices, indices + offset
        offset += 1


class _UnionFind:
    """Disjoint sets over the integers in `range(size)`, with vectorised union and find."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def roots(self, nodes: np.ndarray) -> np.ndarray:
        parents = self.parent[nodes]
        while not np.array_equal(grandparents := self.parent[parents], parents):
            self.parent[nodes] = parents = grandparents
        return parents

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.roots(left), self.roots(right)
            np.minimum.at(self.parent, np.maximum(left, right), np.minimum(left, right))
            left, right = left[left != right], right[left != right]

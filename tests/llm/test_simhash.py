"""Tests for SimHash fingerprints and pigeonring edges against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm import queries, simhash
from landfall.llm.pigeonring import Ring, find_spanning_edges
from tests.llm.corpus import (
    read_sample_rows,
    documents,
    make_edge_case_rows,
    check_and_drop_colliding_columns,
    generate_text,
)
from tests.support import assert_rows, data_dir, create_df


def compute_reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64(" ".join(s).encode(), 42).intdigest() for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return set(components.values())


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


@settings(database=None, deadline=None)
@given(st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=60), st.integers(1, 70))
def test_fingerprint_is_independent_of_window_size(text, window_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(simhash, "_WINDOW_BYTES", window_bytes)
        assert simhash.fingerprint(text.encode()) == compute_reference_simhash(text)


@pytest.mark.parametrize(
    "ring", [Ring(4), Ring(4, 2), Ring(4, 4), Ring(3), Ring(1, 3)], ids=str
)
def test_chain_filter_has_no_false_negatives(ring):
    flips = (
        bits
        for n in range(ring.max_distance + 1)
        for bits in combinations(range(64), n)
    )
    differences = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64)
    is_candidate = np.zeros(len(differences), bool)
    for key in ring.keys:
        mask = np.uint64(sum(ring.segments[index] for index in key))
        in_bucket = np.flatnonzero(differences & mask == 0)
        is_candidate[in_bucket[ring.viable(differences[in_bucket], key)]] = True
    assert is_candidate.all()


def test_chain_filter_prunes_random_bucket_collisions():
    differences = (
        np.random.default_rng(0).integers(2**52, size=10_000, dtype=np.uint64) << 12
    )
    assert len(Ring(4).viable(differences, [0])) == 0


def test_key_segments_increase_with_corpus_size():
    assert [Ring.for_size(4, 10**n).key_segments for n in (0, 5, 8, 10, 11)] == [
        1,
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(
    ("key_segments", "tile_size"), [(1, 512), (1, 16), (1, 100), (3, 100)]
)
def test_edges_span_dense_cluster_without_emitting_all_pairs(
    spark, key_segments, tile_size
):
    rng = random.Random(2)
    dense_cluster = {
        -1 ^ sum(1 << bit for bit in rng.sample(range(0, 63, 3), 3)) for _ in range(900)
    }
    chain = [rng.getrandbits(63)]
    for _ in range(300):
        flips = rng.sample(range(63), rng.choice([4, 4, 4, 5]))
        chain.append(chain[-1] ^ sum(1 << bit for bit in flips))
    fingerprints = dense_cluster | set(chain)
    df = create_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])
    edges = find_spanning_edges(df, Ring(4, key_segments), tile_size)
    pairs = find_near_duplicate_pairs(fingerprints)
    edges = edges.collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert len(edges) < len(pairs) / 10


def test_sample_document_clusters_match_brute_force(spark):
    rows = read_sample_rows("documents", "doc_id", "text")
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in rows}
    nodes, expected = set(fingerprints.values()), []
    for component in find_connected_components(nodes, find_near_duplicate_pairs(nodes)):
        ids = [doc_id for doc_id in fingerprints if fingerprints[doc_id] in component]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(ids), doc_id == min(ids))
            for doc_id in ids
        ]
    assert_rows(queries.near_duplicates(spark, data_dir("sf0.01")), expected)


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    duplicate = (30, generate_text(30, 60), "s")
    near_duplicate = (31, "New " + generate_text(26, 1000).upper() * 3, "s")
    docs = documents(
        spark, [*make_edge_case_rows(), duplicate, duplicate, near_duplicate]
    )
    expected = [
        row
        for row in make_edge_case_rows()
        if row[0] not in (21, 24, 25) and row[:2] != (None, generate_text(2, 60))
    ]
    deduped = simhash.drop_near_duplicates(docs)
    assert check_and_drop_colliding_columns(deduped, docs) == sorted(
        [*expected, duplicate], key=repr
    )

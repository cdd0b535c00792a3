"""Tests that the worker cache matches the uncached function and stays within its capacity."""

from zlib import crc32

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.llm.flat_cache import FlatCache


def mirrored(key: bytes) -> bytes:
    return key + b"|" + key[::-1]


def look_up(cache: FlatCache, keys: list[bytes]) -> list[bytes]:
    return cache.look_up(pa.array(keys, pa.large_binary())).to_pylist()


@settings(deadline=None)
@given(st.lists(st.lists(st.binary(max_size=3))), st.sampled_from([50, 300, 1 << 20]))
def test_results_are_independent_of_cache_state(batches, capacity):
    cache = FlatCache(mirrored, capacity)
    for keys in batches:
        assert look_up(cache, keys) == list(map(mirrored, keys))
        assert cache.nbytes <= capacity


def test_checksum_collisions_return_correct_values():
    keys = [b"plumless", b"buckeroo"]
    cache = FlatCache(mirrored, 1 << 20)
    assert crc32(keys[0]) == crc32(keys[1])
    for batch in (keys[:1], keys[1:], keys, keys[::-1]):
        assert look_up(cache, batch) == list(map(mirrored, batch))


def test_early_keys_are_not_evicted_by_rare_keys():
    computed_keys = []
    cache = FlatCache(lambda key: computed_keys.append(key) or key, 2000)
    for start in range(0, 5000, 500):
        look_up(
            cache, [b"the", b"the", *(b"%d" % n for n in range(start, start + 500))]
        )
    assert computed_keys.count(b"the") == 1


def test_cache_is_usable_after_failed_lookup():
    cache = FlatCache(lambda key: key.decode().upper().encode(), 1 << 20)
    with pytest.raises(UnicodeDecodeError):
        look_up(cache, [b"a", b"\xff"])
    assert look_up(cache, [b"b", b"a"]) == [b"B", b"A"]

"""A size-bounded memoization cache for byte strings, backed by flat arrays.

Each worker caches about a million short words. A dict of Python objects would use four times as
much memory, allocated outside the executor heap and duplicated for each executor core.
"""

from array import array
from collections.abc import Callable
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm import buffers

# Each index element packs a key's checksum into the high bits and its entry id into the low bits.
_ENTRY_BITS = np.uint64(32)
_ENTRY_MASK = np.uint64(2**32 - 1)


class FlatCache:
    """Memoizes `compute`, retaining about `capacity` bytes of keys and values.

    Keys are looked up by checksum and then compared in full, so a collision is only a cache miss.
    """

    def __init__(self, compute: Callable[[bytes], bytes], capacity: int):
        self._compute, self._capacity = compute, capacity
        # Entry 0 is a sentinel with the maximum checksum, so binary search always stays in bounds.
        self._keys = _ByteStringBuffer([b""])
        self._values = _ByteStringBuffer([compute(b"")])
        self._index = np.array([_ENTRY_MASK << _ENTRY_BITS])

    @property
    def nbytes(self) -> int:
        """Current memory usage in bytes."""
        return self._keys.nbytes + self._values.nbytes + self._index.nbytes

    def look_up(self, keys: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the value for each key. `keys` may contain duplicates but not nulls."""
        unique_keys, inverse = buffers.distinct(keys)
        checksums = (
            np.fromiter(map(crc32, unique_keys), np.uint64, len(unique_keys))
            << _ENTRY_BITS
        )
        entry_ids = self._index[np.searchsorted(self._index, checksums)] & _ENTRY_MASK
        is_miss = pc.not_equal(
            self._keys.take(entry_ids), pa.array(unique_keys, pa.large_binary())
        )
        misses = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        entry_ids[misses] = self._add(
            [unique_keys[i] for i in misses.tolist()], checksums[misses]
        )
        values = self._values.take(entry_ids).take(inverse)
        self._forget_newest()
        return values

    def _add(self, keys: list[bytes], packed: np.ndarray) -> np.ndarray:
        entry_ids = np.arange(
            len(self._keys), len(self._keys) + len(keys), dtype=np.uint64
        )
        self._values.extend(list(map(self._compute, keys)))
        self._keys.extend(keys)
        packed = np.sort(packed | entry_ids)
        self._index = np.insert(
            self._index, np.searchsorted(self._index, packed), packed
        )
        return entry_ids

    def _forget_newest(self) -> None:
        """Evict the newest entries while over capacity, as frequent keys tend to appear early."""
        while self.nbytes > self._capacity and len(self._keys) > 1:
            num_retained = len(self._keys) * 9 // 10
            self._keys.truncate(num_retained)
            self._values.truncate(num_retained)
            self._index = self._index[self._index.astype(np.uint32) < num_retained]


class _ByteStringBuffer:
    """A growable buffer of contiguously stored byte strings."""

    def __init__(self, first: list[bytes]):
        self._data = bytearray()
        self._offsets = array("q", [0])
        self.extend(first)

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, strings: list[bytes]) -> None:
        self._offsets.extend(accumulate(map(len, strings), initial=self._offsets.pop()))
        self._data += b"".join(strings)

    def truncate(self, count: int) -> None:
        del self._data[self._offsets[count] :], self._offsets[count + 1 :]

    def take(self, indices: np.ndarray) -> pa.LargeBinaryArray:
        data = np.frombuffer(self._data, np.uint8)
        offsets = np.frombuffer(self._offsets, np.int64)
        return buffers.to_binary_array(data, offsets).take(indices)

"""Flat views of Arrow columns, through which tasks process many texts without a Python loop."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from landfall.runtime.tasks import Batches

SLICE_LENGTH = 1024 * 1024


def flatten(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes or list items of all rows end to end, and the offsets that bound each row."""
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return column.flatten().to_numpy(), lengths_to_offsets(lengths)
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets that bound consecutive runs of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The bytes between each two `offsets`, as a column that shares the memory of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(items: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The items between each two `offsets`, as a list column."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(items))


def distinct(column: pa.Array) -> tuple[list, np.ndarray]:
    """The different values of a column, and for each row the place of its value among them."""
    encoded = column.dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the values between each two `offsets`."""
    filled = np.diff(offsets) > 0
    sums = np.zeros(len(filled))
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=np.float64)
    return sums


def slices(batches: Batches, column: str, length: int = SLICE_LENGTH) -> Batches:
    """Cut batches between rows, so that a slice holds about `length` bytes or items of `column`.

    This bounds a task's working memory by `length` and the longest row. No row is shortened.
    """
    for batch in batches:
        _, offsets = flatten(batch[column])
        starts = np.flatnonzero(np.diff(offsets[:-1] // length, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)

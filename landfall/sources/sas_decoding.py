"""Executor-side functions that split SAS7BDAT files and decode each split into Arrow batches.

Parsing is delegated to pandas. A file is passed either as bytes or as a path. Given a path, a task
reads only the byte ranges it needs, so an uncompressed file is never fully loaded into memory.
"""

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pandas.io.sas.sas7bdat import SAS7BDATReader
from pandas.io.sas.sas_constants import magic
from pyarrow.fs import FileSystem

# A split is a file's first `head` bytes plus the byte range from `start` to `stop`, and can be
# parsed independently. `content` holds those bytes, or is null if they can be read from the path.
# `skip` is the number of leading records to discard, and `take` is the number to read after them
# (null if the split is the whole file).
SPLIT_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "content": pa.binary(),
        "head": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
        "first_record": pa.int64(),
        "skip": pa.int64(),
        "take": pa.int64(),
    }
)

_MIN_HEADER_BYTES = 288
_BUFFER_BYTES = 1024 * 1024
# Page type codes: data pages hold only records; mixed pages hold both metadata and records.
_DATA_PAGE, _MIXED_PAGE = 0x100, 0x200
# Exceptions the parser raises when a file's contents do not match its header.
_CORRUPT_FILE_ERRORS = (
    ValueError,
    LookupError,
    ArithmeticError,
    AssertionError,
    AttributeError,
    struct.error,
)


class _Layout(NamedTuple):
    """The page layout of a SAS7BDAT file, parsed from its header."""

    byte_order: str
    page_header_at: int
    header_size: int
    page_size: int
    pages: int

    @classmethod
    def of(cls, header: bytes) -> "_Layout":
        byte_order = "<" if header[37] == 1 else ">"
        is_64_bit = header[32:33] == b"3"
        is_padded = header[35:36] == b"3"
        struct_format = byte_order + ("IIQ" if is_64_bit else "III")
        sizes = struct.unpack_from(struct_format, header, 200 if is_padded else 196)
        return cls(byte_order, 32 if is_64_bit else 16, *sizes)

    def start_of(self, page: int) -> int:
        return self.header_size + page * self.page_size

    def kind_and_records(self, file: BinaryIO, page: int) -> tuple[int, int]:
        offset = self.start_of(page) + self.page_header_at
        header = struct.Struct(f"{self.byte_order}3H")
        page_type, blocks, metadata_blocks = header.unpack(
            _read(file, offset, offset + header.size)
        )
        return page_type, (
            blocks - metadata_blocks if page_type in (_DATA_PAGE, _MIXED_PAGE) else 0
        )

    def byte_ranges(self, first_data_page: int, page_range: range) -> dict[str, int]:
        pages = {
            "head": first_data_page,
            "start": page_range.start,
            "stop": page_range.stop,
        }
        return {name: self.start_of(page) for name, page in pages.items()}


def _open(file_name: str, content: bytes | None) -> BinaryIO:
    if content is not None:
        return io.BytesIO(content)
    file_system, path = FileSystem.from_uri(
        quote(file_name, "/:@").replace("s3a://", "s3://", 1)
    )
    return io.BufferedReader(file_system.open_input_file(path), _BUFFER_BYTES)


def _read(file: BinaryIO, start: int, stop: int) -> bytes:
    file.seek(start)
    return file.read(stop - start)


def _read_split_bytes(file: BinaryIO, split: dict) -> bytes:
    return _read(file, 0, split["head"]) + _read(file, split["start"], split["stop"])


def _read_validated_layout(file: BinaryIO) -> _Layout:
    header = _read(file, 0, _MIN_HEADER_BYTES)
    file_size = file.seek(0, io.SEEK_END)
    if not header.startswith(magic):
        raise ValueError("not a SAS7BDAT file")
    if file_size < _MIN_HEADER_BYTES:
        raise ValueError("cut short within its header")
    layout = _Layout.of(header)
    if file_size < layout.start_of(layout.pages):
        raise ValueError(
            f"cut short: {file_size} of {layout.start_of(layout.pages)} bytes"
        )
    return layout


def _create_reader(file: BinaryIO) -> SAS7BDATReader:
    file.seek(0)
    return SAS7BDATReader(file, convert_dates=False, convert_text=False)


def _plan_splits(file: BinaryIO, piece_bytes: int) -> list[dict]:
    """Group consecutive data pages into splits. Return an empty list if validation fails."""
    try:
        layout = _read_validated_layout(file)
        expected_rows = _create_reader(file).row_count
        page_types, counts = zip(
            *(layout.kind_and_records(file, n) for n in range(layout.pages))
        )
        first_data_page = page_types.index(_DATA_PAGE)
        data_pages = range(
            first_data_page, first_data_page + page_types.count(_DATA_PAGE)
        )
        head_rows = sum(counts[:first_data_page])
        fullest_page = max(data_pages, key=counts.__getitem__)
        # Records are fixed-width, so if the page with the most records decodes, all pages do.
        sample = _read_split_bytes(
            file,
            layout.byte_ranges(first_data_page, range(fullest_page, fullest_page + 1)),
        )
        _create_reader(io.BytesIO(sample)).read(head_rows + counts[fullest_page])
    except _CORRUPT_FILE_ERRORS:
        return []
    if (
        any(page_types[page] != _DATA_PAGE for page in data_pages)
        or sum(counts[: data_pages.stop]) != expected_rows
    ):
        return []
    pages_per_split = max(piece_bytes // layout.page_size, 1)
    splits = []
    first_record = 1
    for start in range(0, len(data_pages), pages_per_split):
        page_range = data_pages[start : start + pages_per_split]
        skip = head_rows if start else 0
        take = head_rows - skip + sum(counts[page_range.start : page_range.stop])
        record_range = {"first_record": first_record, "skip": skip, "take": take}
        splits.append(layout.byte_ranges(first_data_page, page_range) | record_range)
        first_record += take
    return splits


def _pieces(file_name: str, content: bytes | None, piece_bytes: int) -> Iterator[dict]:
    with _open(file_name, content) as file:
        splits = (
            _plan_splits(file, piece_bytes)
            if file.seek(0, io.SEEK_END) > piece_bytes
            else []
        )
        if not splits:
            yield {
                "file_name": file_name,
                "content": content,
                "first_record": 1,
                "skip": 0,
            }
        for split in splits:
            yield {
                "file_name": file_name,
                "content": content and _read_split_bytes(file, split),
                **split,
            }


def cut_files(
    files: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield one `SPLIT_SCHEMA` batch per split. Small, compressed or corrupt files are not split."""
    for batch in files:
        for file_name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            for split in _pieces(file_name, content.as_py(), piece_bytes):
                yield pa.RecordBatch.from_pylist([split], SPLIT_SCHEMA)


def _decode_column(
    values: np.ndarray, data_type: pa.DataType, encoding: str
) -> pa.Array:
    if values.dtype != object:
        return pa.array(values, from_pandas=True).cast(data_type)
    dict_array = pa.array(values, pa.binary(), from_pandas=True).dictionary_encode()
    decoded = [value.decode(encoding) for value in dict_array.dictionary.to_pylist()]
    if pa.types.is_floating(data_type):
        decoded = pd.to_numeric(decoded, errors="coerce").astype(float)
    return pa.array(decoded, data_type, from_pandas=True).take(dict_array.indices)


def _read_chunks(
    split: dict, variables: pa.Schema, encoding: str, chunk_size: int
) -> Iterator[dict]:
    with _open(split["file_name"], split["content"]) as file:
        is_whole_file = split["take"] is None
        if is_whole_file:
            _read_validated_layout(file)
        elif split["content"] is None:
            file = io.BytesIO(_read_split_bytes(file, split))
        reader = _create_reader(file)
        source_names = {name.lower(): name for name in reader.column_names}
        matched_fields = [
            field for field in variables if field.name.lower() in source_names
        ]
        if split["skip"]:
            reader.read(split["skip"])
        total_rows = reader.row_count if is_whole_file else split["take"]
        for offset in range(0, total_rows, chunk_size):
            num_rows = min(chunk_size, total_rows - offset)
            # The records in a page range were already counted during split planning.
            if (matched_fields or is_whole_file) and len(
                pdf := reader.read(num_rows)
            ) != num_rows:
                raise ValueError(f"cut short: fewer than {total_rows} records")
            chunk = {
                "record_no": pa.array(
                    np.arange(num_rows) + split["first_record"] + offset
                )
            }
            for field in matched_fields:
                values = pdf[source_names[field.name.lower()]].to_numpy()
                chunk[field.name] = _decode_column(values, field.type, encoding)
            yield chunk


def decode_pieces(
    splits: Iterator[pa.RecordBatch],
    variables: pa.Schema,
    output: pa.Schema,
    encoding: str,
    rows_per_batch: int = 65_536,
) -> Iterator[pa.RecordBatch]:
    """Yield each split's records. A file's first split adds a status row with a null `record_no`.

    Records are buffered until their split has been fully read, so a corrupt file yields only its
    status row, with the error in `problem`.
    """
    for batch in splits:
        for split in batch.to_pylist():
            try:
                chunks, error_message = (
                    list(_read_chunks(split, variables, encoding, rows_per_batch)),
                    None,
                )
            except _CORRUPT_FILE_ERRORS as error:
                if split["take"] is not None:
                    raise ValueError(
                        f"{split['file_name']} is readable only in part"
                    ) from error
                chunks, error_message = [], str(error) or type(error).__name__
            if split["first_record"] == 1:
                chunks.append({"problem": pa.array([error_message], pa.string())})
            for chunk in chunks:
                num_rows = len(next(iter(chunk.values())))
                chunk["file_name"] = pa.repeat(split["file_name"], num_rows)
                arrays = [
                    chunk.get(field.name) or pa.nulls(num_rows, field.type)
                    for field in output
                ]
                yield pa.record_batch(arrays, schema=output)

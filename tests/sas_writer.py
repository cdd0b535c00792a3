"""Build small uncompressed SAS7BDAT files with known rows for use in tests."""

import math
import struct
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pandas.io.sas.sas_constants import magic

HEADER_SIZE = 1024
PAGE_SIZE = 4096
NUMERIC = None


class Architecture(NamedTuple):
    """The platform byte order and word size declared in the file header."""

    byte_order: str = "<"
    word: int = 4

    def pack(self, fmt: str, *values: object) -> bytes:
        """Pack like `struct.pack`, with `w` for a word-sized int and `_` for a word of padding."""
        fmt = fmt.replace("w", "q" if self.word == 8 else "i").replace(
            "_", f"{self.word}x"
        )
        return struct.pack(self.byte_order + fmt, *values)


def _build_subheaders(
    variables: Mapping[str, int | None], row_count: int, early: int, arch: Architecture
) -> list[bytes]:
    pack = arch.pack
    widths = [width or 8 for width in variables.values()]
    text = bytes(64)
    name_pointers = b""
    attributes = b""
    for index, (name, width) in enumerate(variables.items()):
        name_pointers += pack("3H2x", 0, len(text), len(name))
        attributes += pack(
            "wI2xBx", sum(widths[:index]), widths[index], 2 if width else 1
        )
        text += name.encode()
    sizes = pack("____2w__w_____w", sum(widths), row_count, len(widths), early)
    return [
        (b"\xf7" * 4).ljust(arch.word, b"\0") + sizes + bytes(700),
        (b"\xf6" * 4).ljust(arch.word, b"\0") + pack("w_", len(widths)),
        pack("wH", -3, len(text)) + text[2:],
        pack("w8x", -1) + name_pointers + pack("_4x"),
        pack("w8x", -4) + attributes + pack("_4x"),
        *[pack("w60x", -1026)] * len(widths),
    ]


def _build_first_page(
    subheaders: list[bytes], records: list[bytes], arch: Architecture
) -> bytes:
    page = arch.pack(
        "____3H2x",
        0x200 if records else 0,
        len(subheaders) + len(records),
        len(subheaders),
    )
    pointers_size = 3 * arch.word * len(subheaders)
    body = bytes(pointers_size % 8) + b"".join(records)
    offset = len(page) + pointers_size + len(body)
    for subheader in subheaders:
        page += arch.pack("2w_", offset, len(subheader))
        offset += len(subheader)
    return page + body + b"".join(subheaders)


def build_sas_file(
    variables: Mapping[str, int | None],
    rows: Sequence[Sequence],
    early: int = 0,
    arch: Architecture = Architecture(),
) -> bytes:
    """Serialize `rows` as SAS7BDAT, storing the first `early` rows on the metadata page.

    `variables` maps each column name to its text width, or to `NUMERIC`.
    """

    def encode_field(value: float | str | None, width: int | None) -> bytes:
        if width is NUMERIC:
            return arch.pack("d", math.nan if value is None else value)
        return (value or "").encode("iso-8859-1").ljust(width)

    records = [b"".join(map(encode_field, row, variables.values())) for row in rows]
    rows_per_page = (PAGE_SIZE - 40) // sum(width or 8 for width in variables.values())
    subheaders = _build_subheaders(variables, len(records), early, arch)
    pages = [_build_first_page(subheaders, records[:early], arch)]
    for start in range(early, len(records), rows_per_page):
        page_records = records[start : start + rows_per_page]
        pages.append(
            arch.pack("____3H2x", 0x100, len(page_records), 0) + b"".join(page_records)
        )

    is_64_bit = arch.word == 8
    header = bytearray(magic.ljust(200 if is_64_bit else 196, b"\0"))
    header[32] = header[35] = ord("3") if is_64_bit else 0
    header[37] = arch.byte_order == "<"
    header += arch.pack("2Iw", HEADER_SIZE, PAGE_SIZE, len(pages))
    padded_pages = [page.ljust(PAGE_SIZE, b"\0") for page in pages]
    return b"".join([header.ljust(HEADER_SIZE, b"\0"), *padded_pages])

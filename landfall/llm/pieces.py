"""Tokenize texts by splitting them into pieces and caching each piece's token ids.

A tokenizer pre-tokenizes text into words and encodes each word independently. If a text is split
only where the tokenizer is guaranteed to split it too, concatenating the ids of the pieces gives
exactly the ids of the full text. Most pieces are cache hits, so few reach the tokenizer.
"""

import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa

from landfall.llm import buffers
from landfall.llm.flat_cache import FlatCache

# Token ids are stored as little-endian 32-bit integers.
ID_TYPE = np.dtype("<i4")
CACHE_BYTES = 48 * 1024 * 1024

# Byte-level vocabularies map printable bytes to themselves, and the rest to U+0100 onwards.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_TO_CHAR = "".join(
    chr(256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte)
    for byte in range(256)
)

# Matches pieces that are always a single word, regardless of the tokenizer's Unicode version.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Tokenizer steps that are known to preserve the split boundaries used in this module.
_SAFE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_SAFE_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# Added tokens such as <|endoftext|> stay intact, as text is never split before their punctuation.
_UNSPLIT_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9<|/_>]+")

_LETTER, _SIGN, _TOKEN_SIGN, _UNKNOWN, _BLANK, _BREAK = range(6)
_BYTE_TO_CHAR_CLASS = np.full(256, _UNKNOWN, np.uint8)
_BYTE_TO_CHAR_CLASS[list((string.ascii_letters + string.digits).encode())] = _LETTER
_BYTE_TO_CHAR_CLASS[list(string.punctuation.encode())] = _SIGN
_BYTE_TO_CHAR_CLASS[list(b"<|/_>")] = _TOKEN_SIGN
_BYTE_TO_CHAR_CLASS[list(b" \n")] = _BLANK, _BREAK
# UTF-8 encodes accented Latin-1 letters as this lead byte plus one continuation byte.
_LATIN_LEAD_BYTE = 0xC3
_IS_LATIN_LETTER = np.array(
    [byte >> 6 == 2 and chr(byte + 64).isalpha() for byte in range(256)]
)


def get_tokenizer_steps(spec: Mapping, component: str) -> list[dict]:
    """Return the steps of the `normalizer` or `pre_tokenizer` component of a tokenizer spec."""
    step = spec.get(component)
    if step and step["type"] == "Sequence":
        return step[component.replace("_", "") + "s"]
    return [step] if step else []


def splits_at_word_boundaries(spec: Mapping) -> bool:
    """Return whether the tokenizer is known to split wherever `find_safe_boundaries` does."""
    *split_steps, last_step = get_tokenizer_steps(spec, "pre_tokenizer") or [
        {"type": None}
    ]
    if last_step["type"] != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    options = ("lstrip", "rstrip", "single_word", "normalized")
    return (
        split_steps == ([] if last_step.get("use_regex", True) else [_SAFE_SPLIT])
        and all(
            step in _SAFE_NORMALIZERS
            for step in get_tokenizer_steps(spec, "normalizer")
        )
        and all(
            _UNSPLIT_TOKEN_PATTERN.fullmatch(token["content"])
            for token in spec["added_tokens"]
        )
        and not any(
            token[option] for token in spec["added_tokens"] for option in options
        )
    )


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the guaranteed word boundaries between adjacent UTF-8 bytes.

    Boundaries occur between an alphanumeric character and punctuation, before a space or newline
    that follows either of those, and between such a newline and an alphanumeric character.
    """
    char_classes = _BYTE_TO_CHAR_CLASS[data]
    lead_indices = np.flatnonzero(data[:-1] == _LATIN_LEAD_BYTE)
    lead_indices = lead_indices[_IS_LATIN_LETTER[data[lead_indices + 1]]]
    char_classes[lead_indices] = char_classes[lead_indices + 1] = _LETTER
    left, right = char_classes[:-1], char_classes[1:]
    is_boundary = (left == _LETTER) & (right == _SIGN) | (left <= _TOKEN_SIGN) & (
        right >= _BLANK
    )
    is_boundary[1:] |= is_boundary[:-1] & (left[1:] == _BREAK) & (right[1:] == _LETTER)
    return is_boundary


class PieceEncoder:
    """Encodes texts for the tokenizer defined by `spec`, caching the token ids of each piece.

    On a cache miss, a single word is normalised, mapped to the byte-level alphabet and passed to
    `encode_word`. Any other piece is passed unchanged to `encode_text`. If
    `splits_at_word_boundaries(spec)` is false, each text is treated as one piece.
    """

    def __init__(
        self,
        spec: Mapping,
        encode_word: Callable[[str], list[int]],
        encode_text: Callable[[str], list[int]],
        cache_bytes: int = CACHE_BYTES,
    ):
        self._encode_word = encode_word
        self._encode_text = encode_text
        self._knows_words = splits_at_word_boundaries(spec)
        self._lowers = {"type": "Lowercase"} in get_tokenizer_steps(spec, "normalizer")
        self._drops_blanks = _SAFE_SPLIT in get_tokenizer_steps(spec, "pre_tokenizer")
        self._known = FlatCache(self._packed_ids, cache_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 `texts` and the offsets of each text's ids."""
        data, offsets = buffers.flatten(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._knows_words:
            is_boundary[1:-1] = find_safe_boundaries(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        packed, piece_offsets = buffers.flatten(
            self._known.look_up(buffers.to_binary_array(data, boundaries))
        )
        return (
            packed.view(ID_TYPE),
            piece_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, piece: bytes) -> bytes:
        return array("i", self._encode(piece)).tobytes()

    def _encode(self, piece: bytes) -> list[int]:
        text = piece.decode(errors="replace")
        if not (self._knows_words and _PLAIN_WORD_PATTERN.fullmatch(text)):
            return self._encode_text(text)
        text = text.lower() if self._lowers else text
        text = text.lstrip() if self._drops_blanks else text
        return self._encode_word(
            charmap_decode(text.encode(), "strict", BYTE_TO_CHAR)[0]
        )

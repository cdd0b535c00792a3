"""Hashed n-gram extraction, and a Spark job that counts n-grams over a corpus.

An extractor takes a column of UTF-8 texts and a number of hash bits. It returns a flat array with
the hash bucket of every n-gram, and the offsets that delimit each text's n-grams.
"""

import string
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from landfall.llm import buffers
from landfall.runtime.tasks import Batches, map_batches

Extractor = Callable[[pa.Array, int], tuple[np.ndarray, np.ndarray]]

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel hashes for the start of a text and for a token that repeats the previous token.
_START, _DITTO = np.uint64(1), np.uint64(2)

_SPACE, _WORD, _SIGN = range(3)
_BYTE_TO_CHAR_CLASS = np.full(256, _WORD, np.uint8)
_BYTE_TO_CHAR_CLASS[list(string.punctuation.encode())] = _SIGN
_BYTE_TO_CHAR_CLASS[: ord(" ") + 1] = _SPACE

# Lowercases ASCII letters and maps all other ASCII characters to a space.
_BYTE_NORMALIZATION_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_BYTE_NORMALIZATION_TABLE[[byte for byte in range(128) if not chr(byte).isalpha()]] = (
    ord(" ")
)


def token_ngrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract hashed unigrams and bigrams. Tokens are case-sensitive words or punctuation runs.

    A token equal to the previous one is replaced with a sentinel. Repetitive text therefore maps
    to a few distinctive buckets instead of being masked by other n-grams in its words' buckets.
    """
    data, offsets = buffers.flatten(texts)
    char_classes = _BYTE_TO_CHAR_CLASS[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = char_classes[boundaries[:-1]] != _SPACE
    tokens, inverse = buffers.distinct(
        buffers.to_binary_array(data, boundaries).filter(is_token)
    )
    hashes = np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))[inverse]
    token_offsets = np.searchsorted(boundaries[:-1][is_token], offsets)

    unigrams = np.where(hashes == _lag_hashes(hashes, token_offsets), _DITTO, hashes)
    bigrams = _lag_hashes(unigrams, token_offsets) * _HASH_MULTIPLIER + unigrams
    return (
        _hash_to_buckets(np.column_stack([unigrams, bigrams]).ravel(), bits),
        2 * token_offsets,
    )


def letter_trigrams(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Extract a hashed trigram centred on each byte of a word, padding words with spaces."""
    data, offsets = buffers.flatten(texts)
    letters = np.insert(_BYTE_NORMALIZATION_TABLE[data], offsets, ord(" "))
    codes = letters.astype(np.uint32)
    starts = np.flatnonzero(letters[1:-1] != ord(" "))
    trigrams = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:])[starts]
    return _hash_to_buckets(trigrams, bits), np.searchsorted(
        starts, offsets + np.arange(len(offsets))
    )


def count_ngrams(
    texts: DataFrame, extract: Extractor, bits: int, classes: int = 1
) -> np.ndarray:
    """Count n-grams per class and hash bucket. `texts` needs a binary `text` and a `class` column.

    Each task pre-aggregates its rows, so at most `classes * 2**bits` counts are shuffled per task
    or collected to the driver, regardless of corpus size.
    """
    count_fn = partial(_count_batches, extract=extract, bits=bits, classes=classes)
    sums = map_batches(texts.select("text", "class"), count_fn, "cell long, count long")
    sums = sums.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(classes << bits, np.int64)
    counts[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return counts.reshape(classes, 1 << bits)


def _count_batches(
    batches: Batches, extract: Extractor, bits: int, classes: int
) -> Batches:
    counts = np.zeros(classes << bits, np.int64)
    for batch in buffers.slices(batches, "text"):
        buckets, offsets = extract(batch["text"], bits)
        class_offsets = batch["class"].to_numpy().astype(np.int64) << bits
        flat_indices = buckets + np.repeat(class_offsets, np.diff(offsets))
        counts += np.bincount(flat_indices, minlength=len(counts))
    flat_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": flat_indices, "count": counts[flat_indices]})


def _lag_hashes(hashes: np.ndarray, token_offsets: np.ndarray) -> np.ndarray:
    shifted = np.concatenate([[_START], hashes])
    shifted[token_offsets] = _START
    return shifted[:-1]


def _hash_to_buckets(values: np.ndarray, bits: int) -> np.ndarray:
    return (values * _HASH_MULTIPLIER >> np.uint64(64 - bits)).view(np.int64)

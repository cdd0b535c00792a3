"""Near-duplicate removal using SimHash fingerprints of word shingles.

Text is lowercased (A-Z only) and split on ASCII whitespace. Text with fewer words than the shingle
size forms a single shingle. Text that is null or has no words gets fingerprint zero and is matched
like any other. Documents match if the Hamming distance between their fingerprints is at most
`max_distance`, and each connected component of matches forms a group.

The row with the smallest `doc_id` identifies its group and is kept; a row with a null id is kept
only if all ids in its group are null. Rows that share an id are distinguished by text, and only one
copy of a duplicate row is kept. Empty input produces an empty result. Other columns are ignored.
"""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from landfall.llm import documents
from landfall.llm.pigeonring import FINGERPRINT_BITS, Ring, find_spanning_edges
from landfall.operators.graphs import connected_components
from landfall.runtime.scratch import materialize
from landfall.runtime.tasks import Batches, map_batches

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Long texts are split into words in windows of roughly this many bytes.
_WINDOW_BYTES = 1 << 20
_WHITESPACE_PATTERN = re.compile(rb"\s")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash of `text`: the bits set in over half of its shingles' XXH64 hashes."""
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    for window in _iter_shingles(text.lower(), shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, window, repeat(HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return `doc_id`, `text_hash` and `fingerprint` (as a signed long) for each row."""
    texts = docs.select(*documents.key_columns(), documents.text_bytes().alias("text"))
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    return map_batches(
        texts, fingerprint_fn, "doc_id long, text_hash long, fingerprint long"
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `kept` for each row.

    All copies of a kept row (same id and text) are marked as kept.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    edges = find_spanning_edges(distinct, Ring.for_size(max_distance, distinct.count()))
    components = connected_components(edges).toDF("fingerprint", "component")
    members = fingerprints.join(components, "fingerprint", "left")
    members = materialize(
        members.withColumn("component", coalesce("component", "fingerprint"))
    )

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    representatives = materialize(
        members.groupBy("component").agg(F.min(sort_key).alias("first"))
    )
    return members.join(representatives, "component").select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs` to one row per near-duplicate group, preserving all columns."""
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    groups = materialize(groups.select("doc_id", "text_hash", "kept"))
    retained_docs = documents.exclude_documents(docs, groups.filter(~col("kept")))
    duplicate_keys = (
        groups.filter("kept").groupBy("doc_id", "text_hash").count().filter("count > 1")
    )
    if duplicate_keys.isEmpty():
        return retained_docs
    key = documents.unique_column_name(docs, "identity")
    return (
        retained_docs.withColumn(key, struct(*documents.key_columns()))
        .dropDuplicates([key])
        .drop(key)
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield all shingles of `text`, as one iterator for each consecutive window."""
    words, start, word_count = [], 0, 0
    while start < len(text):
        boundary = _WHITESPACE_PATTERN.search(text, start + _WINDOW_BYTES)
        end = boundary.start() if boundary else len(text)
        new_words = text[start:end].split()
        words = words[max(0, len(words) - size + 1) :] + new_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
        start = end
        word_count = word_count + len(new_words)
    if 0 < word_count < size:
        yield iter([b" ".join(words)])


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        signed = pa.array(np.array(fingerprints, np.uint64).view(np.int64))
        yield batch.drop_columns("text").append_column("fingerprint", signed)

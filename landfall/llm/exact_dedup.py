"""Skew-aware exact deduplication that avoids shuffling the duplicates of very frequent texts.

A Misra-Gries summary finds candidate heavy hitters among the SHA-256 digests, and an exact count
verifies them and selects the row to keep for each. That small table is broadcast, so each task
deduplicates heavy hitters locally. Only the remaining digests, whose groups are known to be small,
are shuffled.

Texts are compared byte for byte, with null treated as an empty string. Among duplicates, the row
with the largest `doc_id` is kept, with null ids sorting lowest. If several rows tie, only one is
kept. Empty input produces empty output, and other columns do not affect deduplication.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    nth_value,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from landfall.llm import documents
from landfall.runtime.scratch import materialize

# The summary is sized to detect every group above this many rows, within the counter limits.
# MAX_COUNTERS also caps the number of broadcast rows, at about 20 MB.
MAX_SHUFFLED_GROUP_SIZE = 500_000
MIN_COUNTERS, MAX_COUNTERS = 256, 262_144
# Rows merged by one task at a time, as a multiple of the summary size.
_FAN_IN = 16


def mark_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Flag duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept` and `digest` per row."""
    digests = _compute_digests(docs)
    joined = digests.join(
        broadcast(_find_heavy_hitters(digests, counters)), "digest", "left"
    )
    is_heavy_hitter = col("group_size").isNotNull()
    window = Window.partitionBy("digest")
    infrequent = joined.filter(~is_heavy_hitter).withColumns(
        {
            "winner": F.max(_dedup_sort_key()).over(window),
            "group_size": count("*").over(window),
        }
    )
    return infrequent.unionByName(joined.filter(is_heavy_hitter)).select(
        "doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("winner.row") == col("row")).alias("kept"),
        "digest",
    )


def drop_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Deduplicate `docs` by text, preserving all columns."""
    digest_col, heavy_col, rank_col = (
        documents.unique_column_name(docs, n) for n in ("digest", "heavy", "place")
    )
    heavy_hitters = _find_heavy_hitters(_compute_digests(docs), counters)
    keep_ids = heavy_hitters.select(struct("digest", "winner.doc_id").alias(heavy_col))
    same_text = col(digest_col) == col(heavy_col)["digest"]
    is_duplicate = same_text & ~documents.doc_id().eqNullSafe(col(heavy_col)["doc_id"])
    filtered = docs.withColumn(digest_col, _text_digest()).join(
        broadcast(keep_ids), is_duplicate, "left_anti"
    )
    window = Window.partitionBy(digest_col).orderBy(desc_nulls_last("doc_id"))
    ranked = filtered.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, rank_col)


def misra_gries(digests: DataFrame, num_rows: int, counters: int) -> DataFrame:
    """Build a Misra-Gries summary of `digest` frequencies with at most `counters` entries.

    `digests` must have `num_rows` rows, each with a `digest` and a unique `row` id. Counts are
    underestimated by at most `num_rows / (counters + 1)`, so every digest more frequent than that
    is included. Rows are hash-partitioned into blocks, whose summaries are combined by tree
    aggregation (Agarwal et al., "Mergeable summaries", 2012).
    """
    num_blocks = max(1, ceil(num_rows / (_FAN_IN * counters)))
    summary = digests.select(
        xxhash64("row").alias("block"), "digest", lit(1).alias("count")
    )
    while True:
        summary = _merge_summaries(
            summary.withColumn("block", pmod("block", lit(num_blocks))), counters
        )
        if num_blocks == 1:
            return summary.drop("block")
        num_blocks = ceil(num_blocks / _FAN_IN)


def _merge_summaries(counts: DataFrame, counters: int) -> DataFrame:
    """Sum digest counts per block, then decrement them so at most `counters` remain positive."""
    totals = counts.repartition("block").groupBy("block", "digest")
    totals = totals.agg(F.sum("count").alias("count"))
    window = Window.partitionBy("block").orderBy(desc("count"))
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    decrement = coalesce(nth_value("count", counters + 1).over(window), lit(0))
    return totals.withColumn("count", col("count") - decrement).filter(col("count") > 0)


def _find_heavy_hitters(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return verified heavy hitters with their exact `group_size` and row to keep (`winner`)."""
    num_rows = digests.count()
    counters = min(
        counters or max(MIN_COUNTERS, num_rows // MAX_SHUFFLED_GROUP_SIZE), MAX_COUNTERS
    )
    candidates = misra_gries(digests, num_rows, counters).select("digest")
    grouped = digests.join(broadcast(candidates), "digest", "left_semi").groupBy(
        "digest"
    )
    counts = grouped.agg(
        count("*").alias("group_size"), F.max(_dedup_sort_key()).alias("winner")
    )
    return materialize(
        counts.filter(col("group_size") > max(1, num_rows // (counters + 1)))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    """Hash each text once and materialize the result so `row` ids are stable across retries."""
    row_id = monotonically_increasing_id().alias("row")
    return materialize(
        docs.select(documents.doc_id(), _text_digest().alias("digest"), row_id)
    )


def _text_digest() -> Column:
    return unhex(sha2(documents.text_bytes(), 256))


def _dedup_sort_key() -> Column:
    return struct("doc_id", "row")
